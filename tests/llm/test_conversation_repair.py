"""Repair of conversations against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from rowsentry.llm import conversation_repair as R


def cheapest(rows):
    """(cost, audit, turns) by a search that tries every edit; ``rows``: (role, text, fault)."""
    names = {"u": "user", "a": "assistant"}
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [":".join(t) for t in turns]
        if (at, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:]))
        if len(roles) < 2 * len(rows) + 3:
            for r in "ua":
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + r, (*turns, (names[r], ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, turns))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), (*turns, (role, text))))
                for r in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + r, (*turns, (names[r], text))))


def plain(rows):
    """All results of one conversation; ``rows``: (turn, role, text) in order."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0))
    seen, marked = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    faults = [m[2] for m in marked]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit, left = cheapest(marked)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, audit, "\n".join(left))


@pytest.mark.parametrize("chunk_rows", [1, 3, 100_000])
def test_same_as_a_search_over_all_edits(spark, chunk_rows):
    r = random.Random(chunk_rows)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Hi.", "Why?", "No! ", "open end", " ", "", None, "東京", "a "]
    conversations = {}
    for conv in range(120):
        many = roles[:r.choice([1, 2, 5, 8])]
        conversations[conv] = [(None if r.random() < 0.05 else turn, r.choice(many), r.choice(texts[:3]) + str(turn) + "." if r.random() < 0.6 else r.choice(texts))
                               for turn in sorted(r.sample(range(-3, 15), r.randint(1, 12)))]
    rows = [(c, *row) for c, x in conversations.items() for row in x] + [(None, 1, "user", "Lost.")]
    found, turns = R.repair(spark, spark.createDataFrame([(*x, "p") for x in rows], "conv_id long, turn long, role string, text string, place string")
                            .coalesce(1), chunk_rows)
    digests = {x.conv_id: x.sha256 for x in R.transcript_digests(turns).collect()}
    got = {x.conv_id: (*x[1:], digests.get(x.conv_id, hashlib.sha256().hexdigest())) for x in found.collect()}
    want = {c: plain(x) for c, x in conversations.items()}
    assert got == {c: (*x[:-1], hashlib.sha256(x[-1].encode()).hexdigest()) for c, x in want.items()}


def test_one_conversation_over_many_tasks(spark):
    """Users only: every chunk's costs depend on the number of turns after it."""
    rows = [(7, t, "user", f"Question {t}?") for t in range(2001)]
    found, turns = R.repair(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 400)
    codes = bytes([R.USER]) * 2001
    done, end = R.trace(codes, R.END, R.START)
    (row,) = found.collect()
    assert row.audit == "".join(done) + "I" * (R.END[end] // R.INSERT)
    assert row.cost == 3 * (row.audit.count("I") + row.audit.count("R")) + 4 * row.audit.count("D")
    assert re.fullmatch("(ua)+", "".join(x.role[0] for x in turns.orderBy("chunk", "number").collect()))


def test_empty_table(spark):
    found, turns = R.repair(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.collect() == [] and R.transcript_digests(turns).collect() == []
