"""Stock rules for sales line inserts: check, replay in order, deduct, and alert.

``demand(s, p)`` is the summed order quantity of statement ``s`` for product ``p``.
A statement is short when some product's demand exceeds the quantity at any one of
its locations. Every location of a product falls by the same amount on deduction,
so the smallest location quantity (the product's *floor*) decides every check.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsentry.functions.ids import number_rows
from rowsentry.functions.rules import LOW_STOCK_MESSAGE, STOCK_ERROR, STOCK_SHORTAGE_MESSAGE
from rowsentry.functions.scan import order_chunks, running_sums_before
from rowsentry.functions.rules import reject_with, verdict_columns
from rowsentry.operators.gate import statement_verdicts
from rowsentry.functions.materialize import Scratch
from rowsentry.functions.narrowing import ACCEPTED, KNOWN, READ, REJECTED, UNDECIDED, narrow_in_order

log = logging.getLogger(__name__)


def statement_demand(lines: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One row per (stmt_id, product_id) with the summed ``demand`` (quantities as given)."""
    extra = [F.first(c).alias(c) for c in (order_cols or []) if c != "stmt_id"]
    return lines.groupBy("stmt_id", "product_id").agg(
        F.sum(F.col("order_qty").cast("long")).alias("demand"), *extra)


def stock_floor(inventory: DataFrame) -> DataFrame:
    """product_id -> smallest quantity over its locations (inventory without copies)."""
    return inventory.groupBy("product_id").agg(F.min(F.col("quantity").cast("long")).alias("stock"))


def stock_check(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each statement judged alone against the snapshot."""
    short = (statement_demand(lines).join(stock_floor(inventory), "product_id")
             .where(F.col("demand") > F.col("stock")))
    return statement_verdicts(lines, short, STOCK_ERROR)


def shortage_alerts(lines: DataFrame, verdicts: DataFrame, id_offset=0) -> DataFrame:
    """One alert per line of every statement rejected for stock, short or not."""
    rejected = verdicts.where(F.col("error_code") == STOCK_ERROR[0]).select("stmt_id")
    rows = lines.join(rejected, "stmt_id", "left_semi").select(
        "stmt_id", "row_no", "product_id", F.lit(None).cast("bigint").alias("location_id"),
        F.lit(None).cast("int").alias("current_quantity"), F.lit(None).cast("int").alias("reorder_point"),
        F.lit(STOCK_SHORTAGE_MESSAGE).alias("alert_message"), F.col("stmt_ts").alias("logged_date"))
    return number_rows(rows, ["stmt_id", "row_no"], "alert_id", id_offset).select(
        "alert_id", "stmt_id", "row_no", "product_id", "location_id", "current_quantity", "reorder_point",
        "alert_message", "logged_date")


def deduct(inventory: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Take each product's full accepted quantity from every one of its locations."""
    totals = accepted_lines.groupBy("product_id").agg(F.sum(F.col("order_qty").cast("long")).alias("_total"))
    return (inventory.join(totals, "product_id", "left")
            .select("product_id", "location_id",
                    (F.col("quantity") - F.coalesce(F.col("_total"), F.lit(0))).cast("int").alias("quantity")))


def missing_stock(inventory: DataFrame, demand: DataFrame, chunks: int = 1024) -> DataFrame:
    """Locations that cannot cover the largest running demand of their product, and what they lack."""
    keyed = demand.withColumn("_chunk", order_chunks(demand, "stmt_id", chunks))
    running = running_sums_before(keyed, ["product_id"], "_chunk", ["stmt_id"], {"_before": F.col("demand")})
    needed = running.groupBy("product_id").agg(F.max(F.col("_before") + F.col("demand")).alias("needed"))
    return (inventory.join(needed, "product_id").where(F.col("quantity") < F.col("needed"))
            .select("product_id", "location_id", "quantity", "needed",
                    (F.col("needed") - F.col("quantity")).alias("missing")))


def ledger(inventory: DataFrame, accepted: DataFrame, product: DataFrame, chunks: int = 1024) -> DataFrame:
    """Every movement of accepted statements at each location of their products, with the stock before and after it."""
    moves = accepted.groupBy("stmt_id", "product_id").agg(F.sum(F.col("order_qty").cast("long")).alias("moved"), F.min("stmt_ts").alias("moved_at"))
    keyed = Scratch(moves.sparkSession, "ledger").write(moves, "moves")
    running = running_sums_before(keyed.withColumn("_chunk", order_chunks(keyed, "stmt_id", chunks)), ["product_id"], "_chunk", ["stmt_id"],
                                  {"used": F.col("moved")})
    before = F.col("quantity") - F.col("used")
    after = before - F.col("moved")
    return (running.join(inventory.select("product_id", "location_id", "quantity"), "product_id")
            .join(product.select("product_id", "reorder_point"), "product_id", "left")
            .select("stmt_id", "product_id", "location_id", "moved_at", before.cast("int").alias("quantity_before"),
                    after.cast("int").alias("quantity_after"), F.coalesce(after < F.col("reorder_point"), F.lit(False)).alias("below_reorder_point")))


def low_stock(inventory: DataFrame, product: DataFrame) -> DataFrame:
    """Locations below their product's reorder point (equal is not low), over the whole inventory."""
    rp = product.where(F.col("reorder_point").isNotNull()).select("product_id", "reorder_point")
    return (inventory.join(rp, "product_id").where(F.col("quantity") < F.col("reorder_point"))
            .select("product_id", "location_id", F.col("quantity").alias("current_quantity"),
                    "reorder_point", F.lit(LOW_STOCK_MESSAGE).alias("alert_message")))


def alert_rows(lines: DataFrame, verdicts: DataFrame, stock: DataFrame, product: DataFrame) -> DataFrame:
    """All stock alerts: ``kind`` 0 for the lines of statements without enough stock, 1 for low ``stock`` left.

    Low stock is dated by the accepted statement with the largest stmt_id, which left it; without one there is none.
    Its lines are looked up only if the verdicts don't carry their statement's ``stmt_ts``.
    """
    shortages = lines.join(verdicts.where(F.col("error_code") == STOCK_ERROR[0]).select("stmt_id"), "stmt_id", "left_semi").select(
        F.lit(0).alias("kind"), "stmt_id", "row_no", "product_id", F.lit(STOCK_SHORTAGE_MESSAGE).alias("alert_message"),
        F.col("stmt_ts").alias("logged_date"))
    accepted = verdicts.where("accepted")
    timed = accepted if "stmt_ts" in verdicts.columns else lines.join(accepted.select("stmt_id"), "stmt_id", "left_semi")
    last = timed.agg(F.max_by("stmt_ts", "stmt_id").alias("logged_date")).where(F.col("logged_date").isNotNull())
    low = low_stock(stock, product).crossJoin(F.broadcast(last)).withColumn("kind", F.lit(1))  # one-row side
    return shortages.unionByName(low, allowMissingColumns=True)


ALERT_ORDER = ["kind", "stmt_id", "row_no", "product_id", "location_id"]


def replay_stock(demand: DataFrame, floor: DataFrame, order_cols: list[str] | None = None,
                 run_lines: int = 250_000) -> DataFrame:
    """Judge statements in order against a running stock; returns stmt_id, accepted.

    Sequential semantics: statement ``s`` is accepted when for every product ``p`` it
    orders, ``demand(s, p) <= floor(p) - consumed(p)``, where ``consumed`` sums the
    demand of earlier *accepted* statements. A running sum over all statements is
    wrong (rejected ones consume nothing) and a per-product fold is wrong (one
    statement spans products), so the decisions are narrowed in rounds:

    * products are dealt into groups of about ``run_lines`` lines, and a task passes the lines
      of a group in order, knowing what earlier statements used at least and at most;
    * a statement with a line short even in the best case is rejected; one whose
      lines all fit even in the worst case is accepted. Chains of statements within a
      group settle in one pass;
    * the lines of rejected statements leave the working set, and accepted lines are
      added up, so each round has far fewer lines and groups than the one before. The
      last one has a single group, in which every statement is decided.

    The earliest undecided statement always settles, so the loop ends; each round is
    written to the shared folder so lineage stays one round deep and a lost
    executor only costs the current round. Products without inventory, or with enough for
    all that is ever ordered, never constrain a statement, so their lines never enter the loop.
    """
    demand = Scratch(demand.sparkSession, "stock-demand").write(demand, "demand")
    return statement_verdicts(demand, short_statements(demand, floor, order_cols, run_lines), STOCK_ERROR).select("stmt_id", "accepted")


def short_statements(demand: DataFrame, floor: DataFrame, order_cols: list[str] | None = None,
                     run_lines: int = 250_000) -> DataFrame:
    """The stmt_id of each statement that ``replay_stock`` rejects. ``demand`` is read twice, so it should be stored."""
    order_cols = order_cols or ["stmt_id"]
    scratch = Scratch(demand.sparkSession, "stock-replay")
    extra = [c for c in order_cols if c != "stmt_id"]
    # one row per product; with its number of lines, the first round is laid out without a look at them
    scarce = scratch.write(
        demand.groupBy("product_id").agg(F.sum(F.greatest("demand", F.lit(0))).alias("_most"), F.count("demand").alias("n"))
        .join(floor, "product_id").where(F.col("_most") > F.col("stock")).select("product_id", "stock", "n"), "scarce")
    lines = scratch.write(demand.where(F.col("demand").isNotNull()).join(scarce, "product_id").select(
        "stmt_id", "product_id", F.col("demand").alias("d"), F.col("stock").alias("s"),
        F.lit(UNDECIDED).alias("status"), F.lit(False).alias("fits"), *extra), "lines")
    share = None
    rejected = demand.select("stmt_id").limit(0)
    for round_no in count(1):
        if round_no == 1:
            size = scarce.agg(*(F.coalesce(F.sum("n"), F.lit(0)).alias(c) for c in ("lines", "undecided"))).first()
        else:
            size = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == UNDECIDED).alias("undecided")).first()
        log.info("stock replay round %d (%d undecided lines)", round_no, size["undecided"])
        if not size["undecided"]:
            break
        groups = -(-size["lines"] // run_lines)
        if groups == 1:
            last = _narrowed(_in_runs(lines, None, None), order_cols).where("short").select("stmt_id")
            rejected = rejected.unionByName(scratch.write(last, f"round-{round_no}"))
            break
        if round_no == 1:
            lines = lines.withColumn("open", F.count(F.lit(1)).over(Window.partitionBy("stmt_id")))
        counted = scarce if round_no == 1 else lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        runs = scratch.write(_run_counts(counted, run_lines), f"runs-{round_no}")
        split = not runs.isEmpty()
        if split and share is None:
            share = _share_of_order(lines, order_cols[0])
        judged = _narrowed(_in_runs(lines, runs, share if split else None), order_cols, groups)
        written = scratch.write(_settled(judged), f"round-{round_no}")
        rejected = rejected.unionByName(written.where(F.col("status") == REJECTED).select("stmt_id"))
        lines = written.where(F.col("status") != REJECTED)
    return rejected


def _used(least: bool) -> Column:
    """The least or the most that a line can take from the stock."""
    status, d, bound = F.col("status"), F.col("d"), F.least if least else F.greatest
    return F.when(status == ACCEPTED, d).when(status == UNDECIDED, bound(d, F.lit(0))).otherwise(F.lit(0))


def _run_counts(counted: DataFrame, run_lines: int) -> DataFrame:
    """(product_id, runs) of products with more than ``run_lines`` lines: one for each ``run_lines`` of the table at most."""
    return counted.where(F.col("n") > run_lines).select("product_id", F.ceil(F.col("n") / run_lines).alias("runs"))


def _share_of_order(lines: DataFrame, column: str, steps: int = 1 << 20) -> Column:
    """How far along the order a line stands, from 0 to less than 1."""
    place = order_chunks(lines, column, steps)
    return place / F.lit(lines.agg(F.max(place)).first()[0] + 1)


def _in_runs(lines: DataFrame, runs: DataFrame | None, share: Column | None) -> DataFrame:
    """The lines with their run, and what the runs before it can have used (``_min`` to ``_max``).

    Only long products have several runs, so the table of runs is small beside the lines; the others have no
    run number. Without any, ``share`` is None.
    """
    if share is None:
        return lines.withColumns({"_run": F.lit(None).cast("bigint"), "_min": F.lit(0).cast("bigint"), "_max": F.lit(0).cast("bigint")})
    placed = lines.join(F.broadcast(runs), "product_id", "left").withColumn(
        "_run", F.when(F.col("runs").isNotNull(), F.coalesce(F.floor(share * F.col("runs")), F.lit(0))).cast("bigint"))
    before = Window.partitionBy("product_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = (placed.where("runs IS NOT NULL").groupBy("product_id", "_run").agg(F.sum(_used(True)).alias("least"), F.sum(_used(False)).alias("most"))
              .select("product_id", "_run", F.sum("least").over(before).alias("_min"), F.sum("most").over(before).alias("_max")))
    return (placed.drop("runs").join(F.broadcast(totals), ["product_id", "_run"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_min", "_max")}))


def _narrowed(lines: DataFrame, order_cols: list[str], groups: int = 1) -> DataFrame:
    """The lines with ``short`` (cannot fit) and an updated ``fits`` (fits whatever is decided before it).

    Products, or their runs, are dealt into ``groups``. With several, ``open`` must tell how many lines of the
    statement may not fit; in a single one they are all at hand.
    """
    extra = [c for c in order_cols if c != "stmt_id"]
    placed = lines.withColumns({"_group": F.pmod(F.xxhash64("product_id", "_run"), F.lit(groups)),
                                "open": F.col("open") if groups > 1 else F.lit(0).cast("bigint")}).select(*READ, *extra)
    types = {f.name: f.dataType for f in placed.schema.fields} | {"short": T.BooleanType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in [*KNOWN, *extra]])
    return (placed.repartition("_group").sortWithinPartitions("_group", *order_cols, *([] if "stmt_id" in order_cols else ["stmt_id"]))
            .mapInArrow(narrow_in_order, schema))


def _settled(judged: DataFrame) -> DataFrame:
    """The lines with the new ``status`` of their statement; of a rejected one, only those that are short."""
    statement = Window.partitionBy("stmt_id")
    undecided = F.col("status") == UNDECIDED
    return (judged.withColumns({"_short": F.max("short").over(statement), "open": F.count_if(undecided & ~F.col("fits")).over(statement)})
            .where(~F.col("_short") | F.col("short"))
            .withColumn("status", F.when(F.col("_short"), F.lit(REJECTED)).when(F.col("open") == 0, F.lit(ACCEPTED)).otherwise(F.col("status")))
            .drop("_short", "short"))


def stock_verdicts(replayed: DataFrame) -> DataFrame:
    code, message = reject_with(~F.col("accepted"), STOCK_ERROR)
    return replayed.select("stmt_id", *verdict_columns(code, message))
