"""The stock replay settles chains of statements across products without a round for each link."""

from __future__ import annotations

import logging
import random

import pytest

from rowsentry.operators import inventory as inv
from seq_model import replay


@pytest.mark.parametrize("run_lines, most_rounds", [(250_000, 1), (300, 8)])
def test_rounds_do_not_follow_chains_of_statements(spark, caplog, run_lines, most_rounds):
    rng = random.Random(5)  # made-up orders and returns; a third of them is for one product
    floor = {p: rng.randint(-2, 60) for p in range(40)}
    stmts = {s: [(p, rng.randint(-3, 9)) for p in {0 if rng.random() < 0.33 else rng.randrange(45) for _ in range(rng.randint(1, 5))}]
             for s in range(900)}
    demand = spark.createDataFrame([(s, p, q) for s, lines in stmts.items() for p, q in lines], "stmt_id long, product_id long, demand long")
    with caplog.at_level(logging.INFO, "rowsentry.operators.inventory"):
        got = inv.replay_stock(demand, spark.createDataFrame(list(floor.items()), "product_id long, stock long"), run_lines=run_lines).collect()
    assert {r.stmt_id: r.accepted for r in got} == {s: code is None for s, code in replay(stmts, floor).items()}
    assert len([r for r in caplog.records if "stock replay round" in r.message]) <= most_rounds
