"""Narrowing what earlier statements can have used of each product's stock, statement by statement.

Runs over the lines of a group of products in replay order. Which of the undecided statements are
accepted is open, so the used stock is an interval; every line narrows or widens it by what its own
outcome allows. A statement whose open lines all lie in the group is decided as soon as the stock is known.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module inside the UDF so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2
# What is read of a line, in this order, before its order columns; and what is known of it afterwards.
READ = ["_group", "stmt_id", "product_id", "_run", "_min", "_max", "open", "status", "fits", "d", "s"]
KNOWN = ["stmt_id", "product_id", "d", "s", "status", "fits", "short"]
_ROWS = 10_000


@dataclass(slots=True)
class Used:
    """The used stock of a product lies in [lo, hi]. ``held`` is an accepted line that was not passed on yet."""
    lo: int
    hi: int
    held: tuple | None = None

    def accept(self, d: int, s: int) -> None:
        self.lo, self.hi = self.lo + d, min(self.hi, s - d) + d

    def pass_open(self, d: int, s: int, fits: bool, alone: bool) -> None:
        """An undecided line that is not short. With ``alone`` all other lines of its statement fit."""
        if fits and alone:
            return self.accept(d, s)
        room = min(self.hi, s - d)  # the most that can be used if the line fits
        refused = max(self.lo, s - d + 1) if alone else self.lo
        self.lo, self.hi = min(self.lo + d, refused), max(room + d, room if fits else self.hi)


def _judged(lines: list[tuple], used: list[Used]) -> Iterator[tuple]:
    """The lines of one undecided statement; a single one, marked as ``short``, if it must be rejected."""
    if any(not fits and d > s - u.lo for (*_, fits, d, s, _), u in zip(lines, used)):
        stmt, product, _, _, d, s, order = lines[0]
        yield stmt, product, d, s, UNDECIDED, False, True, *order
        return
    elsewhere = lines[0][2] > sum(not line[3] for line in lines)
    fit = [fits or d <= s - u.hi for (*_, fits, d, s, _), u in zip(lines, used)]
    unsure = fit.count(False)
    for (stmt, product, _, _, d, s, order), u, fits in zip(lines, used, fit):
        if u.held:
            yield u.held
            u.held = None
        u.pass_open(d, s, fits, alone=not elsewhere and unsure == (not fits))
        yield stmt, product, d, s, UNDECIDED, fits, False, *order


def _narrowed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Accepted lines between two undecided ones of their product become one; those after its last one go."""
    for _, group in groupby(rows, itemgetter(0)):
        products: dict[tuple, Used] = {}
        for _, statement in groupby(group, itemgetter(1)):
            lines, used = [], []
            for _, stmt, product, run, least, most, open_lines, status, fits, d, s, *order in statement:
                u = products.get((product, run))
                if u is None:
                    # an accepted line leaves no less than zero in stock, so no more than ``s`` is ever used
                    u = products[product, run] = Used(least, min(most, max(s, 0)))
                if status == ACCEPTED:
                    u.accept(d, s)
                    u.held = (stmt, product, d + (u.held[2] if u.held else 0), s, ACCEPTED, True, False, *order)
                else:
                    lines.append((stmt, product, open_lines, fits, d, s, order))
                    used.append(u)
            if lines:
                yield from _judged(lines, used)
        # the later runs of a product need what this one used
        yield from (u.held for (_, run), u in products.items() if run is not None and u.held)


def narrow_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (columns ``READ`` and the order) sorted by group, order and statement, as ``KNOWN`` and the order."""
    schema: list[pa.Schema] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            if not schema:
                known = [pa.field("short", pa.bool_()) if n == "short" else batch.schema.field(n) for n in KNOWN]
                schema.append(pa.schema([*known, *list(batch.schema)[len(READ):]]))
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def batch_of(lines: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*lines), schema[0])], schema=schema[0])

    out: list[tuple] = []
    for line in _narrowed(rows()):
        out.append(line)
        if len(out) == _ROWS:
            yield batch_of(out)
            out = []
    if out:
        yield batch_of(out)
