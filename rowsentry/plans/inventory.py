"""Inventory queries over a folder of tables: stock checks, ordered replay, final stock."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows
from rowsentry.functions.materialize import Scratch
from rowsentry.operators import discount as disc
from rowsentry.operators import inventory as ops
from rowsentry.operators.gate import first_rejection, split_by_verdict
from rowsentry.plans.common import Tables
from rowsentry.plans.discount import DISCOUNT_INSERT_GATE_SQL


HOURLY_DEMAND_SQL = """
SELECT date_trunc('hour', stmt_ts) AS window_start, product_id, count(*) AS lines, sum(order_qty) AS qty
FROM (SELECT DISTINCT * FROM sales_line_change WHERE op = 'I') GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_DEMAND_SQL = """
SELECT product_id, sum(order_qty) AS est_qty
FROM (SELECT DISTINCT * FROM sales_line_change WHERE op = 'I' AND order_qty > 0)
GROUP BY product_id ORDER BY est_qty DESC, product_id LIMIT 20
"""


RESTOCK_PLAN_SQL = f"""
WITH gate AS ({DISCOUNT_INSERT_GATE_SQL}),
lines AS (SELECT DISTINCT f.* FROM sales_line_change f JOIN gate g USING (stmt_id) WHERE f.op = 'I' AND g.accepted),
inv AS (SELECT DISTINCT ON (product_id, location_id) * FROM product_inventory),
demand AS (SELECT stmt_id, product_id, sum(order_qty) AS d FROM lines GROUP BY stmt_id, product_id),
running AS (SELECT product_id, sum(d) OVER (PARTITION BY product_id ORDER BY stmt_id) AS total FROM demand),
need AS (SELECT product_id, CAST(max(total) AS BIGINT) AS needed FROM running GROUP BY product_id)
SELECT product_id, location_id, quantity, needed, needed - quantity AS missing
FROM inv JOIN need USING (product_id) WHERE quantity < needed
"""


# Columns the discount and stock rules read from an insert row.
RULE_COLUMNS = ["stmt_id", "row_no", "sales_order_id", "product_id", "order_qty", "unit_price_discount",
                "stmt_ts", "received_at"]


SNAPSHOT_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_line_change WHERE op = 'I'),
inv AS (SELECT DISTINCT ON (product_id, location_id) * FROM product_inventory),
floor AS (SELECT product_id, min(quantity) AS stock FROM inv GROUP BY product_id),
demand AS (SELECT stmt_id, product_id, sum(order_qty) AS d FROM lines GROUP BY stmt_id, product_id),
short AS (SELECT DISTINCT stmt_id FROM demand JOIN floor USING (product_id) WHERE d > stock)
"""

STOCK_CHECK_SQL = SNAPSHOT_CHECK_SQL + """
SELECT s.stmt_id, r.stmt_id IS NULL AS accepted, CASE WHEN r.stmt_id IS NOT NULL THEN 53000 END AS error_code,
       CASE WHEN r.stmt_id IS NOT NULL THEN 'Inventory transaction failed: insufficient stock.' END AS error_message
FROM (SELECT DISTINCT stmt_id FROM lines) s LEFT JOIN short r ON r.stmt_id = s.stmt_id
"""

STOCK_SHORTAGE_LOG_SQL = SNAPSHOT_CHECK_SQL + """
SELECT CAST(row_number() OVER (ORDER BY stmt_id, row_no) AS BIGINT) AS alert_id, stmt_id, row_no, product_id,
       CAST(NULL AS BIGINT) AS location_id, CAST(NULL AS INTEGER) AS current_quantity,
       CAST(NULL AS INTEGER) AS reorder_point, 'Order quantity exceeds available inventory.' AS alert_message,
       stmt_ts AS logged_date
FROM lines WHERE stmt_id IN (SELECT stmt_id FROM short)
"""

INVENTORY_DEDUCT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_line_change WHERE op = 'I' AND CAST(stmt_ts AS DATE) = DATE '2026-03-02'),
inv AS (SELECT DISTINCT ON (product_id, location_id) * FROM product_inventory),
total AS (SELECT product_id, sum(order_qty) AS t FROM lines GROUP BY product_id)
SELECT i.product_id, i.location_id, CAST(i.quantity - coalesce(t.t, 0) AS INTEGER) AS quantity
FROM inv i LEFT JOIN total t USING (product_id)
"""


def insert_lines(t: Tables, columns: list[str] | None = None) -> DataFrame:
    return t.feed("sales_line_change", where=F.col("op") == "I", columns=columns)


def replay_inserts(lines: DataFrame, header: DataFrame, employee: DataFrame, inventory: DataFrame,
                   order_cols: list[str] | None = None, violations: DataFrame | None = None, timed: bool = False) -> DataFrame:
    """Verdicts of insert statements under the discount rule, then the stock rule in order.

    A statement the discount rule rejects (51000) never reaches the stock rule and
    uses no stock; the others are replayed against the running stock (53000).
    Stored ``violations`` of the lines name the rejected statements by themselves, which
    saves two passes over the lines. ``timed`` adds each statement's ``stmt_ts``.
    """
    discount = disc.discount_gate(lines, header, employee, violations=violations, timed=timed)
    refused = discount if violations is None else disc.discount_gate(violations, header, employee, violations=violations)
    passing, _ = split_by_verdict(lines, refused)
    replayed = ops.replay_stock(ops.statement_demand(passing, order_cols), ops.stock_floor(inventory),
                                order_cols)
    return first_rejection(discount, ops.stock_verdicts(replayed))


def sales_replay(t: Tables) -> DataFrame:
    return replay_inserts(insert_lines(t, RULE_COLUMNS), t.sales_order_header, t.employee, t.inventory())


def stock_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each insert statement judged alone against the opening stock."""
    t = Tables(spark, base_dir)
    return ops.stock_check(insert_lines(t, RULE_COLUMNS), t.inventory())


def stock_shortage_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for every line of each statement that fails the snapshot stock check."""
    t = Tables(spark, base_dir)
    lines = insert_lines(t, RULE_COLUMNS)
    return ops.shortage_alerts(lines, ops.stock_check(lines, t.inventory()))


def inventory_deduct(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """One day's inserts taken as accepted and deducted from every location, unchecked."""
    t = Tables(spark, base_dir)
    start = dt.datetime.combine(day, dt.time())
    of_day = (F.col("stmt_ts") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("stmt_ts") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz"))
    day_lines = t.feed("sales_line_change", where=(F.col("op") == "I") & of_day, columns=RULE_COLUMNS)
    return ops.deduct(t.inventory(), day_lines)


def restock_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock each location lacked to serve every insert statement that the discount rule accepts."""
    t = Tables(spark, base_dir)
    lines = insert_lines(t, RULE_COLUMNS)
    passing, _ = split_by_verdict(lines, disc.discount_gate(lines, t.sales_order_header, t.employee))
    demand = Scratch(spark, "restock-plan").write(ops.statement_demand(passing), "demand")
    return ops.missing_stock(t.inventory(), demand)


def stock_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert statements replayed in stmt_id order under the stock rule alone."""
    t = Tables(spark, base_dir)
    lines = insert_lines(t, RULE_COLUMNS)
    replayed = ops.replay_stock(ops.statement_demand(lines), ops.stock_floor(t.inventory()))
    return ops.stock_verdicts(replayed)


def sales_line_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert statements replayed in order under the discount rule, then the stock rule."""
    return sales_replay(Tables(spark, base_dir))


def _accepted_insert_lines(t: Tables, verdicts: DataFrame) -> DataFrame:
    accepted, _ = split_by_verdict(insert_lines(t, RULE_COLUMNS), verdicts)
    return accepted


def final_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory after all accepted insert statements."""
    t = Tables(spark, base_dir)
    return ops.deduct(t.inventory(), _accepted_insert_lines(t, sales_replay(t)))


def low_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations ending below their product's reorder point after the replay."""
    t = Tables(spark, base_dir)
    final = ops.deduct(t.inventory(), _accepted_insert_lines(t, sales_replay(t)))
    return ops.low_stock(final, t.product)


def shortage_demand_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: statements and quantity turned away for lack of stock."""
    t = Tables(spark, base_dir)
    verdicts = sales_replay(t)
    short = verdicts.where(F.col("error_code") == ops.STOCK_ERROR[0]).select("stmt_id")
    return (insert_lines(t, RULE_COLUMNS).join(short, "stmt_id", "left_semi").groupBy("product_id")
            .agg(F.count_distinct("stmt_id").alias("rejected_statements"),
                 F.sum(F.col("order_qty").cast("long")).alias("rejected_qty")))


def approx_daily_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products ordered per day, from a HyperLogLog++ sketch (1% standard error)."""
    raw = Tables(spark, base_dir).raw("sales_line_change")  # copies cannot change a distinct count
    return (raw.where(F.col("op") == "I").groupBy(F.to_date("stmt_ts").alias("day"))
            .agg(F.approx_count_distinct("product_id", 0.01).cast("bigint").alias("products")))


def approx_top_products_by_demand(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k products with the largest ordered quantity.

    The per-product sums are exact (a partial aggregation per task, then one row per
    product), and the top k is taken with a per-partition top-k merge.
    """
    lines = Tables(spark, base_dir).feed("sales_line_change", where=(F.col("op") == "I") & (F.col("order_qty") > 0))
    totals = lines.groupBy("product_id").agg(F.sum(F.col("order_qty").cast("long")).alias("est_qty"))
    return totals.orderBy(F.desc("est_qty"), F.asc("product_id")).limit(k)


def sales_line_replay_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert statements under the discount rule, then the stock rule, taken in arrival
    order (received_at, then stmt_id) instead of statement order: what a continuously
    running intake decides when late statements meet the stock left at their arrival."""
    t = Tables(spark, base_dir)
    return replay_inserts(insert_lines(t, RULE_COLUMNS), t.sales_order_header, t.employee, t.inventory(),
                          order_cols=["received_at", "stmt_id"])


def stock_replay_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock rule alone in arrival order beside its verdict in statement order, per
    statement and product: what late delivery changes in who gets the stock."""
    t = Tables(spark, base_dir)
    lines, floor = insert_lines(t, RULE_COLUMNS), ops.stock_floor(t.inventory())
    order = ["received_at", "stmt_id"]
    by_arrival = ops.replay_stock(ops.statement_demand(lines, order), floor, order)
    by_statement = ops.replay_stock(ops.statement_demand(lines), floor)
    return (ops.statement_demand(lines).join(by_arrival, "stmt_id")
            .join(by_statement.withColumnRenamed("accepted", "accepted_in_stmt_order"), "stmt_id")
            .select("stmt_id", "product_id", "demand", "accepted", "accepted_in_stmt_order"))


def stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock movement by accepted insert statements, per location, with the stock before and after."""
    t = Tables(spark, base_dir)
    verdicts = Scratch(spark, "ledger-verdicts").write(sales_replay(t), "verdicts")
    return ops.ledger(t.inventory(), _accepted_insert_lines(t, verdicts), t.product)


LIMITS = tuple(map(Decimal, ("0.10", "0.20", "0.30", "0.40", "1.00")))


def discount_limit_backtest(spark: SparkSession, base_dir: str, limits: tuple[Decimal, ...] = LIMITS) -> DataFrame:
    """What other discount limits would have meant for the insert statements, stock effects included.

    All limits are replayed together: under each, statements and products get ids of their own, so one
    replay decides them all. A statement fails the discount rule under every limit below its highest
    discount by a seller who may not grant it.
    """
    t, n = Tables(spark, base_dir), len(limits)
    # money in hundred-millionths, so sums are exact whole numbers
    units = (F.col("order_qty").cast("decimal(10,0)") * (F.col("unit_price") * 10000).cast("decimal(19,0)")
             * ((1 - F.col("unit_price_discount")) * 10000).cast("decimal(9,0)"))
    inserts = t.raw("sales_line_change").where(F.col("op") == "I")
    highest = (disc.find_violations(inserts, t.sales_order_header, t.employee, min(limits))
               .groupBy("stmt_id").agg(F.max("unit_price_discount").alias("highest")))
    # dealt out by statement once: copies are dropped, lines summed and discounts joined where they are
    lines = inserts.select("stmt_id", "row_no", "product_id", "order_qty", "unit_price", "unit_price_discount").repartition("stmt_id").distinct()
    sold = Scratch(spark, "limits").write(
        lines.groupBy("stmt_id", "product_id").agg(F.sum(F.col("order_qty").cast("long")).alias("demand"), F.sum(units).alias("units"))
        .join(highest, "stmt_id", "left"), "sold")
    cases = F.explode(F.array(*(F.struct(F.lit(i).alias("case"), F.lit(limit).cast("decimal(5,2)").alias("discount_limit"))
                                for i, limit in enumerate(limits)))).alias("c")
    refused = F.coalesce(F.col("highest") > F.col("c.discount_limit"), F.lit(False))

    def own(column: str) -> Column:
        return (F.col(column) * n + F.col("c.case")).alias(column)

    demand = sold.select("stmt_id", "product_id", "demand", "highest", cases).where(~refused).select(own("stmt_id"), own("product_id"), "demand")
    floor = ops.stock_floor(t.inventory()).select("product_id", "stock", cases).select(own("product_id"), "stock")
    short = (ops.short_statements(demand, floor).groupBy(F.expr(f"stmt_id DIV {n}").alias("stmt_id"))
             .agg(F.collect_set(F.pmod("stmt_id", F.lit(n)).cast("int")).alias("short")))
    statements = sold.groupBy("stmt_id").agg(F.sum("demand").alias("qty"), F.sum("units").alias("units"), F.max("highest").alias("highest"))
    verdicts = statements.join(short, "stmt_id", "left").select("qty", "units", "highest", "short", cases).select(
        "c.discount_limit", "qty", "units", refused.alias("refused"),
        (~refused & F.coalesce(F.array_contains("short", F.col("c.case")), F.lit(False))).alias("short"))
    accepted = ~F.col("refused") & ~F.col("short")
    totals = verdicts.groupBy("discount_limit").agg(
        F.count_if(accepted).alias("accepted_statements"), F.count_if("refused").alias("rejected_for_discount"),
        F.count_if("short").alias("rejected_for_stock"), F.coalesce(F.sum(F.when(accepted, F.col("qty"))), F.lit(0)).alias("sold_qty"),
        F.coalesce(F.sum(F.when(accepted, F.col("units"))), F.lit(0)).cast("decimal(38,0)").alias("units"))
    return totals.withColumn("revenue", (F.round("units", -4) * F.lit(Decimal("0.00000001"))).cast("decimal(38,4)")).drop("units")


def inventory_alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock alert of the insert statements: lines turned away for lack of stock, then
    the locations that end below their reorder point, numbered in this order."""
    t = Tables(spark, base_dir)
    scratch = Scratch(spark, "alert-log")
    lines = scratch.write(insert_lines(t, RULE_COLUMNS), "lines")
    verdicts = scratch.write(replay_inserts(lines, t.sales_order_header, t.employee, t.inventory()), "verdicts")
    accepted, _ = split_by_verdict(lines, verdicts)
    rows = ops.alert_rows(lines, verdicts, ops.deduct(t.inventory(), accepted), t.product)
    return number_rows(rows, ops.ALERT_ORDER, "alert_id").select(
        "alert_id", "stmt_id", "row_no", "product_id", F.col("location_id").cast("bigint"),
        F.col("current_quantity").cast("int"), F.col("reorder_point").cast("int"), "alert_message", "logged_date")
