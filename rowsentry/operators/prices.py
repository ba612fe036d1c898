"""List-price changes: audit log, review queue, merged product state and price history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows
from rowsentry.functions.scan import order_chunks, running_sums_before
from rowsentry.functions.rules import PRICE_DROP_RATIO, REVIEW_PENDING


def assigning(changes: DataFrame, column: str) -> DataFrame:
    """Feed rows of statements that assigned ``column`` (the changed-column guard)."""
    return changes.where(F.array_contains(F.col("assigned_columns"), F.lit(column)))


def actual_price_changes(changes: DataFrame) -> DataFrame:
    """Rows whose list price really changed; a NULL on either side is not a change."""
    return assigning(changes, "list_price").where(
        F.col("old_list_price").isNotNull() & F.col("new_list_price").isNotNull()
        & (F.col("old_list_price") != F.col("new_list_price")))


def audit_rows(changes: DataFrame) -> DataFrame:
    return actual_price_changes(changes).select(
        "stmt_id", "product_id", F.col("old_list_price").alias("old_price"),
        F.col("new_list_price").alias("new_price"), F.col("actor").alias("modified_by"),
        F.col("stmt_ts").alias("modified_date"))


def audit_log(changes: DataFrame, id_offset=0) -> DataFrame:
    return number_rows(audit_rows(changes), ["stmt_id", "product_id"], "audit_id", id_offset).select(
        "audit_id", "stmt_id", "product_id", "old_price", "new_price", "modified_by", "modified_date")


def review_rows(changes: DataFrame, ratio: Decimal = PRICE_DROP_RATIO) -> DataFrame:
    """Drops to below ``ratio`` of the old price, compared in exact decimal (a drop of
    exactly 20% is not queued)."""
    return (assigning(changes, "list_price")
            .where(F.col("new_list_price") < F.col("old_list_price") * F.lit(ratio))
            .select("stmt_id", "product_id", F.col("old_list_price").alias("old_price"),
                    F.col("new_list_price").alias("new_price"), F.col("actor").alias("changed_by"),
                    F.col("stmt_ts").alias("change_date"), F.lit(REVIEW_PENDING).alias("review_status")))


def review_queue(changes: DataFrame, ratio: Decimal = PRICE_DROP_RATIO, id_offset=0) -> DataFrame:
    return number_rows(review_rows(changes, ratio), ["stmt_id", "product_id"], "queue_id", id_offset).select(
        "queue_id", "stmt_id", "product_id", "old_price", "new_price", "changed_by", "change_date",
        "review_status")


def with_price_before(product: DataFrame, changes: DataFrame, chunks: int = 1024) -> DataFrame:
    """Stored prices and list-price rows (``price``, ``old_price``) with ``_prev``, the price before each in a struct.

    A product may hold a large share of all changes, so no window runs over a whole
    product: rows are cut into chunks of the stmt_id order, windows run per
    (product, chunk), and each chunk learns the last price of its neighbour from a
    table with one row per (product, chunk).
    """
    start = product.select("product_id", F.lit(None).cast("bigint").alias("stmt_id"),
                           F.lit(None).cast("int").alias("row_no"),
                           F.lit(None).cast("timestamp_ntz").alias("stmt_ts"),
                           F.col("list_price").alias("price"), F.lit(None).cast("decimal(19,4)").alias("old_price"))
    rows = (assigning(changes, "list_price")
            .join(product.select("product_id"), "product_id", "left_semi")
            .select("product_id", "stmt_id", "row_no", "stmt_ts", F.col("new_list_price").alias("price"), F.col("old_list_price").alias("old_price")))
    chunk = F.when(F.col("stmt_id").isNull(), F.lit(-1)).otherwise(order_chunks(rows, "stmt_id", chunks))
    order = [F.col("stmt_id").asc_nulls_first(), F.col("row_no").asc_nulls_first()]
    seq = start.unionByName(rows).withColumn("_chunk", chunk).withColumn(
        "_ord", F.struct(F.coalesce("stmt_id", F.lit(-(2 ** 63))), F.coalesce("row_no", F.lit(-1))))
    in_chunk = Window.partitionBy("product_id", "_chunk").orderBy(*order)
    per_product = Window.partitionBy("product_id").orderBy("_chunk")

    # inside its chunk, else the last price of the previous chunk
    last_of_chunk = (seq.groupBy("product_id", "_chunk")
                     .agg(F.max(F.struct("_ord", F.struct("price").alias("p"))).alias("_last"))
                     .select("product_id", "_chunk", F.lag("_last.p").over(per_product).alias("_before")))
    return (seq.withColumn("_prev", F.lag(F.struct("price")).over(in_chunk))
            .join(last_of_chunk, ["product_id", "_chunk"])
            .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_before"))))


def price_gaps(product: DataFrame, changes: DataFrame) -> DataFrame:
    """List-price changes that the audit log can't show.

    'Outside': a row's old price isn't what the row before it left, so something else changed it.
    'Unlogged': the row changed the price to or from NULL. A row may be both.
    """
    rows = with_price_before(product, changes).where("stmt_id IS NOT NULL")
    expected, old, new = F.col("_prev.price"), F.col("old_price"), F.col("price")

    def gap(name: str, applies: Column, before: Column, after: Column) -> Column:
        return F.when(applies, F.struct(F.lit(name).alias("gap"), before.alias("price_before"), after.alias("price_after")))

    gaps = F.array(gap("Outside", ~old.eqNullSafe(expected), expected, old), gap("Unlogged", old.isNull() != new.isNull(), old, new))
    return (rows.select("stmt_id", "row_no", "product_id", F.explode(F.array_compact(gaps)).alias("g"))
            .select("stmt_id", "row_no", "product_id", "g.gap", "g.price_before", "g.price_after"))


def price_versions(product: DataFrame, changes: DataFrame, chunks: int = 1024) -> DataFrame:
    """Intervals during which each list price was in force.

    Version 1 is the stored price (valid_from NULL); a list-price row whose new image
    differs NULL-safely from the price before it opens the next version.
    """
    marked = with_price_before(product, changes, chunks)
    in_chunk = Window.partitionBy("product_id", "_chunk").orderBy(F.col("stmt_id").asc_nulls_first(), F.col("row_no").asc_nulls_first())
    per_product = Window.partitionBy("product_id").orderBy("_chunk")
    opens = marked.where(F.col("_prev").isNull() | ~F.col("_prev.price").eqNullSafe(F.col("price"))).select(
        "product_id", "stmt_id", "row_no", "stmt_ts", "price", "_chunk", "_ord")

    # 1. version number: opening rows before this one, plus one
    numbered = running_sums_before(opens, ["product_id"], "_chunk", ["_ord"], {"_n": F.lit(1)})

    # 2. valid_to: the next opening row's time, inside the chunk or in a later chunk
    first_of_chunk = (opens.groupBy("product_id", "_chunk")
                      .agg(F.min(F.struct("_ord", F.struct("stmt_ts").alias("t"))).alias("_first"))
                      .select("product_id", "_chunk", F.lead("_first.t").over(per_product).alias("_after")))
    return (numbered.withColumn("_next", F.lead(F.struct("stmt_ts")).over(in_chunk))
            .join(first_of_chunk, ["product_id", "_chunk"])
            .select("product_id", (F.col("_n") + 1).cast("int").alias("version"),
                    F.col("price").alias("list_price"), F.col("stmt_ts").alias("valid_from"),
                    F.coalesce(F.col("_next"), F.col("_after")).getField("stmt_ts").alias("valid_to")))


def price_at(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join: the version in force at each line's ``stmt_ts``.

    Versions are few per product but a hot product has many lines, so instead of a
    per-product sort the join is an equi-join on (product_id, month): each version
    is repeated for the months it covers (at most one more than its length in
    months, clipped to the lines' range), lines match on their own month plus the
    interval test, and AQE splits a hot (product, month) partition of lines.
    """
    def month(c: str):
        return F.trunc(F.to_date(c), "month")

    bounds = lines.agg(F.min(month("stmt_ts")).alias("lo"), F.max(month("stmt_ts")).alias("hi"))
    first = F.greatest(F.coalesce(month("valid_from"), F.col("lo")), F.col("lo"))
    last = F.least(F.coalesce(month("valid_to"), F.col("hi")), F.col("hi"))
    spans = (versions.crossJoin(F.broadcast(bounds))  # one-row side
             .select("product_id", "list_price", "valid_from", "valid_to",
                     first.alias("_first"), last.alias("_last"))
             .where(F.col("_first") <= F.col("_last"))
             .select("product_id", "list_price", "valid_from", "valid_to",
                     F.explode(F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MONTH")))
                     .alias("month")))
    keyed = lines.withColumn("month", month("stmt_ts"))
    cond = ((keyed.product_id == spans.product_id) & (keyed.month == spans.month)
            & (spans.valid_from.isNull() | (spans.valid_from <= keyed.stmt_ts))
            & (spans.valid_to.isNull() | (keyed.stmt_ts < spans.valid_to)))
    return (keyed.join(spans, cond, "left")
            .select(keyed["*"], spans.list_price.alias("list_price_at_sale")).drop("month"))


def undo_changes(changes: DataFrame, actor: str, since: dt.datetime) -> DataFrame:
    """Each product's latest list-price rows, as far back as all are by ``actor`` and not before ``since``.

    One row per product with such rows: current_price, restored_price (before the first of them) and
    undone_changes. Two aggregations find them: the last row that ends the series, and what follows it.
    """
    place = F.struct("stmt_id", "row_no")
    rows = assigning(changes, "list_price").select("product_id", place.alias("at"), "old_list_price", "new_list_price", (
        (F.col("actor") == actor) & (F.col("stmt_ts") >= F.lit(since).cast("timestamp_ntz"))).alias("mine"))
    ended = rows.where(~F.col("mine")).groupBy("product_id").agg(F.max("at").alias("ended"))
    series = (rows.where("mine").join(ended, "product_id", "left").where(F.col("ended").isNull() | (F.col("at") > F.col("ended")))
              .groupBy("product_id").agg(F.max(F.struct("at", F.col("new_list_price").alias("price"))).alias("last"),
                                         F.min(F.struct("at", F.col("old_list_price").alias("price"))).alias("first"),
                                         F.count(F.lit(1)).alias("undone_changes")))
    return series.select("product_id", F.col("last.price").alias("current_price"), F.col("first.price").alias("restored_price"),
                         "undone_changes").where(~F.col("current_price").eqNullSafe(F.col("restored_price")))


# Merge state: per product, the last assignment of each column as (stmt_id, row_no, value).
MERGE_STATE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("lp", T.StructType([T.StructField("stmt_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                                      T.StructField("v", T.DecimalType(19, 4))])),
    T.StructField("rp", T.StructType([T.StructField("stmt_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                                      T.StructField("v", T.IntegerType())])),
    T.StructField("ts", T.StructType([T.StructField("stmt_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                                      T.StructField("v", T.TimestampNTZType())])),
])


def merge_state(changes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Fold a batch of product changes into the merge state (an associative max per column)."""
    order = [F.col("stmt_id"), F.col("row_no")]
    rows = changes.select(
        "product_id",
        F.when(F.array_contains("assigned_columns", "list_price"),
               F.struct(*order, F.col("new_list_price").alias("v"))).alias("lp"),
        F.when(F.array_contains("assigned_columns", "reorder_point"),
               F.struct(*order, F.col("new_reorder_point").alias("v"))).alias("rp"),
        F.struct(*order, F.col("stmt_ts").alias("v")).alias("ts"))
    if previous is not None:
        rows = rows.unionByName(previous)
    return rows.groupBy("product_id").agg(F.max("lp").alias("lp"), F.max("rp").alias("rp"), F.max("ts").alias("ts"))


def apply_merge_state(product: DataFrame, state: DataFrame) -> DataFrame:
    """The full product table with the merged columns; products absent from it are ignored."""
    merged = product.join(state, "product_id", "left").select(
        *[F.col(c) for c in product.columns if c not in ("list_price", "reorder_point", "modified_date")],
        F.when(F.col("lp").isNotNull(), F.col("lp.v")).otherwise(F.col("list_price")).alias("list_price"),
        F.when(F.col("rp").isNotNull(), F.col("rp.v")).otherwise(F.col("reorder_point")).alias("reorder_point"),
        F.when(F.col("ts").isNotNull(), F.col("ts.v")).otherwise(F.col("modified_date")).alias("modified_date"))
    return merged.select(*product.columns)
