"""Plain sequential models of the order-dependent rules, used as independent checks."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal


def replay(statements: dict, floor: dict, discount_bad: set | None = None) -> dict:
    """statements: stmt_id -> list of (product_id, qty), taken in stmt_id order.
    floor: product_id -> smallest location quantity. Returns stmt_id -> error code or None."""
    stock = dict(floor)
    out = {}
    for s in sorted(statements):
        if discount_bad and s in discount_bad:
            out[s] = 51000
            continue
        demand = defaultdict(int)
        for p, q in statements[s]:
            demand[p] += q
        if any(p in stock and d > stock[p] for p, d in demand.items()):
            out[s] = 53000
            continue
        for p, d in demand.items():
            if p in stock:
                stock[p] -= d
        out[s] = None
    return out


def deletions(requests: dict, employees: set, active: set) -> tuple[dict, dict]:
    """requests: stmt_id -> set of ids. Returns (stmt_id -> accepted, employee -> removing stmt)."""
    present = set(employees)
    verdicts, removed = {}, {}
    for s in sorted(requests):
        deleted = {e for e in requests[s] if e in present}
        if deleted & active:
            verdicts[s] = False
            continue
        verdicts[s] = True
        for e in deleted:
            present.discard(e)
            removed[e] = s
    return verdicts, removed


def violates(discount: Decimal, seller, titles: dict) -> bool:
    if discount is None or discount <= Decimal("0.30") or seller is None or seller not in titles:
        return False
    title = titles[seller]
    return title is not None and title.rstrip(" ").lower() != "sales manager"
