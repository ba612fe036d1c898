"""Discount queries over a folder of tables: violation log, statement gates and seller reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.functions.rules import DISCOUNT_LIMIT, exceeds
from rowsentry.operators import discount as rules
from rowsentry.operators.reports import quantile_rows
from rowsentry.operators.topk import top_k_per_group
from rowsentry.plans.common import Tables

# Feed rows (copies dropped) that violate the discount rule, with their seller.
VIOLATIONS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_line_change),
violations AS (
  SELECT l.stmt_id, l.row_no, l.sales_order_id, h.sales_person_id, l.unit_price_discount, l.stmt_ts
  FROM lines l
  JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id AND h.sales_person_id IS NOT NULL
  JOIN employee e ON e.business_entity_id = h.sales_person_id
  WHERE l.unit_price_discount > 0.30 AND e.job_title IS NOT NULL
    AND lower(rtrim(e.job_title, ' ')) <> 'sales manager')
"""

DISCOUNT_VIOLATION_LOG_SQL = VIOLATIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY stmt_id, row_no) AS BIGINT) AS log_id, stmt_id, row_no,
       sales_order_id, sales_person_id,
       'Unauthorized discount greater than 30% detected.' AS violation_message,
       CAST(unit_price_discount AS DECIMAL(5,2)) AS attempted_discount, stmt_ts AS created_date
FROM violations
"""


def _gate_sql(op: str) -> str:
    return VIOLATIONS_SQL + f"""
SELECT s.stmt_id, v.stmt_id IS NULL AS accepted,
       CASE WHEN v.stmt_id IS NOT NULL THEN 51000 END AS error_code,
       CASE WHEN v.stmt_id IS NOT NULL THEN
         'Discount exceeds 30% and salesperson is not authorized. Transaction rolled back.' END AS error_message
FROM (SELECT DISTINCT stmt_id FROM lines WHERE op = '{op}') s
LEFT JOIN (SELECT DISTINCT stmt_id FROM violations) v ON v.stmt_id = s.stmt_id
"""


DISCOUNT_INSERT_GATE_SQL = _gate_sql("I")
DISCOUNT_UPDATE_GATE_SQL = _gate_sql("U")

DAILY_VIOLATIONS_SQL = VIOLATIONS_SQL + """
SELECT CAST(stmt_ts AS DATE) AS day, sales_person_id, count(*) AS violations FROM violations GROUP BY 1, 2
"""

HIGH_DISCOUNT_LINES_SQL = """
SELECT d.sales_order_detail_id, d.sales_order_id, h.sales_person_id, e.job_title, d.unit_price_discount
FROM sales_order_detail d
JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN employee e ON e.business_entity_id = h.sales_person_id
WHERE d.unit_price_discount > 0.30
"""

ORDERS_WITH_SALESPERSON_SQL = """
SELECT sales_order_id, sales_person_id FROM sales_order_header WHERE sales_person_id IS NOT NULL
"""

EMPLOYEE_LOOKUP_SQL = """
SELECT business_entity_id, job_title FROM employee WHERE business_entity_id = 5003
"""

DISCOUNT_VIOLATIONS_BY_SALESPERSON_SQL = VIOLATIONS_SQL + """
SELECT sales_person_id, count(*) AS violations, count(DISTINCT stmt_id) AS statements,
       min(stmt_ts) AS first_at, max(stmt_ts) AS last_at,
       max(CAST(unit_price_discount AS DECIMAL(5,2))) AS max_discount
FROM violations GROUP BY sales_person_id
"""

TOP_DISCOUNTING_SALESPEOPLE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_line_change),
counts AS (
  SELECT h.sales_person_id, count(*) AS high_discount_lines
  FROM lines l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
  WHERE l.unit_price_discount > 0.30 AND h.sales_person_id IS NOT NULL
  GROUP BY h.sales_person_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY high_discount_lines DESC, sales_person_id) AS INT) AS rank,
         sales_person_id, high_discount_lines FROM counts)
SELECT r.rank, r.sales_person_id, e.job_title, r.high_discount_lines
FROM ranked r LEFT JOIN employee e ON e.business_entity_id = r.sales_person_id
WHERE r.rank <= 10
"""

SALESPERSON_DISCOUNT_ROLLING_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_line_change),
daily AS (
  SELECT h.sales_person_id, CAST(l.stmt_ts AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE l.unit_price_discount > 0.30) AS high
  FROM lines l JOIN sales_order_header h ON h.sales_order_id = l.sales_order_id
  WHERE h.sales_person_id IS NOT NULL
  GROUP BY 1, 2)
SELECT a.sales_person_id, a.day, CAST(sum(b.n) AS BIGINT) AS lines_7d, CAST(sum(b.high) AS BIGINT) AS high_7d,
       CAST(sum(b.high) AS DOUBLE) / CAST(sum(b.n) AS DOUBLE) AS high_rate_7d
FROM daily a JOIN daily b ON b.sales_person_id = a.sales_person_id
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.sales_person_id, a.day
"""


def _lines(t: Tables) -> DataFrame:
    return t.feed("sales_line_change", columns=DISCOUNT_COLUMNS + ["product_id"])


# Columns of a feed row the discount rule and its reports read.
DISCOUNT_COLUMNS = ["stmt_id", "row_no", "op", "sales_order_id", "unit_price_discount", "stmt_ts"]


def _high_lines(t: Tables, op: str | None = None) -> DataFrame:
    """Feed rows above the discount limit (copies dropped after the filter)."""
    cond = exceeds(F.col("unit_price_discount"), DISCOUNT_LIMIT)
    if op is not None:
        cond = cond & (F.col("op") == op)
    return t.feed("sales_line_change", where=cond, columns=DISCOUNT_COLUMNS)


def gate_for(t: Tables, op: str) -> DataFrame:
    """Discount verdicts of the statements with ``op``; the statement list needs no
    copy removal (distinct ids) and the violation branch filters at the scan."""
    statements = t.raw("sales_line_change").where(F.col("op") == op).select("stmt_id")
    return rules.discount_gate(statements, t.sales_order_header, t.employee, high=_high_lines(t, op))


def discount_violation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row (insert or update) carrying a discount its seller could not grant."""
    t = Tables(spark, base_dir)
    return rules.violation_log(rules.find_violations(_high_lines(t), t.sales_order_header, t.employee))


def discount_insert_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per insert statement under the discount rule alone."""
    return gate_for(Tables(spark, base_dir), "I")


def discount_update_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per update statement: every after-image is checked, changed or not."""
    return gate_for(Tables(spark, base_dir), "U")


def high_discount_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines above the limit with their seller and title (managers included, not rounded)."""
    t = Tables(spark, base_dir)
    lines = t.sales_order_detail.where(exceeds(F.col("unit_price_discount"), DISCOUNT_LIMIT))
    sellers = rules.order_sellers(t.sales_order_header)
    emp = t.employee.select(F.col("business_entity_id").alias("sales_person_id"), "job_title")
    return (lines.join(sellers, "sales_order_id").join(emp, "sales_person_id")
            .select("sales_order_detail_id", "sales_order_id", "sales_person_id", "job_title",
                    "unit_price_discount"))


def orders_with_salesperson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that name a seller (the seller need not be a known employee)."""
    return rules.order_sellers(Tables(spark, base_dir).sales_order_header)


def employee_lookup(spark: SparkSession, base_dir: str, employee_id: int = 5003) -> DataFrame:
    """One employee's title by key; the equality filter is pushed into the parquet scan."""
    return (Tables(spark, base_dir).employee
            .where(F.col("business_entity_id") == F.lit(employee_id))
            .select("business_entity_id", "job_title"))


def discount_violations_by_salesperson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: violations, statements, first and last time, largest logged discount."""
    t = Tables(spark, base_dir)
    v = rules.find_violations(_high_lines(t), t.sales_order_header, t.employee)
    return (v.groupBy("sales_person_id")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.count_distinct("stmt_id").alias("statements"),
                 F.min("stmt_ts").alias("first_at"), F.max("stmt_ts").alias("last_at"),
                 F.max(F.col("unit_price_discount").cast("decimal(5,2)")).alias("max_discount")))


def top_discounting_salespeople(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k sellers with the most high-discount feed rows, managers included."""
    t = Tables(spark, base_dir)
    high = _high_lines(t)
    counts = (high.join(rules.order_sellers(t.sales_order_header), "sales_order_id")
              .groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("high_discount_lines")))
    # Top-k of a per-seller aggregate: Spark plans orderBy+limit as TakeOrderedAndProject,
    # a per-partition top-k followed by a merge of k rows per partition.
    top = counts.orderBy(F.desc("high_discount_lines"), F.asc("sales_person_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("high_discount_lines"), F.asc("sales_person_id"))).cast("int"))
    emp = t.employee.select(F.col("business_entity_id").alias("sales_person_id"), "job_title")
    return (ranked.join(emp, "sales_person_id", "left")
            .select("rank", "sales_person_id", "job_title", "high_discount_lines"))


def salesperson_discount_rolling(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Per seller and active day: trailing ``days``-day line count, high-discount count and share."""
    t = Tables(spark, base_dir)
    lines = _lines(t).join(rules.order_sellers(t.sales_order_header), "sales_order_id")
    # Pre-aggregate to one row per (seller, day) so the window sees at most one row
    # per day, however hot a seller is.
    daily = (lines.groupBy("sales_person_id", F.to_date("stmt_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count(F.when(exceeds(F.col("unit_price_discount"), DISCOUNT_LIMIT), 1)).alias("high")))
    w = (Window.partitionBy("sales_person_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "sales_person_id", "day",
        F.sum("n").over(w).cast("bigint").alias("lines_7d"),
        F.sum("high").over(w).cast("bigint").alias("high_7d"),
        (F.sum("high").over(w) / F.sum("n").over(w)).cast("double").alias("high_rate_7d"))


def discount_quantiles(spark: SparkSession, base_dir: str,
                       qs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99, 0.999)) -> DataFrame:
    """Approximate percentiles of non-zero discounts (rank error well under 1% of n)."""
    t = Tables(spark, base_dir)
    pop = t.feed("sales_line_change", where=F.col("unit_price_discount") > 0,
                 columns=["stmt_id", "row_no", "unit_price_discount"]).select(
        F.col("unit_price_discount").cast("double").alias("v"))
    return quantile_rows(pop, "v", qs)


def sampled_violation_audit(spark: SparkSession, base_dir: str, per_seller: int = 5,
                            seed: int = 17) -> DataFrame:
    """A uniform random sample of at most ``per_seller`` violations per seller (fixed seed)."""
    t = Tables(spark, base_dir)
    log = rules.violation_log(rules.find_violations(_high_lines(t), t.sales_order_header, t.employee))
    # A seeded hash of the row key is a random permutation within each seller; the
    # smallest ``per_seller`` keys form a uniformly chosen subset.
    keyed = log.drop("log_id").withColumn("_r", F.xxhash64(F.lit(seed), "stmt_id", "row_no"))
    sample = top_k_per_group(keyed, ["sales_person_id"], [F.col("_r"), F.col("stmt_id"), F.col("row_no")],
                             per_seller)
    return sample.drop("_r")


def _medians(counts: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Each group's median (the lower of two middle values) of a ``value`` that occurs ``n`` times."""
    of_group = Window.partitionBy(group)
    up_to = F.sum("n").over(of_group.orderBy(value))  # with all rows of an equal value
    middle = counts.select(group, value, (2 * up_to >= F.sum("n").over(of_group)).alias("_reached")).where("_reached")
    return middle.groupBy(group).agg(F.min(value).alias(name))


def discount_anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score feed rows for unusual discounting, beyond the fixed limit.

    Three signals, each robust to the hot product and the hot seller because they
    come from aggregates rather than per-group sorts:

    * ``product_z``: distance of the discount from the product's median discount, in
      units of the product's median absolute deviation (MAD);
    * ``seller_z``: the same against the seller's own discounts;
    * ``seller_high_rate``: the seller's share of rows above the limit.

    ``score`` = max(product_z, seller_z) + 2 * seller_high_rate, higher is more unusual.
    """
    t = Tables(spark, base_dir)
    lines = _lines(t).join(rules.order_sellers(t.sales_order_header), "sales_order_id", "left")
    disc = F.col("unit_price_discount").cast("double")
    lines = Scratch(spark, "anomaly-score").write(lines.withColumn("d", disc).select(
        "stmt_id", "row_no", "op", "product_id", "sales_person_id", "unit_price_discount", "d"), "lines")

    def robust(group: str, prefix: str) -> DataFrame:
        # few discounts differ, so both medians come from how often each occurs
        counts = lines.where(F.col("d").isNotNull()).groupBy(group, "d").agg(F.count(F.lit(1)).alias("n"))
        med = _medians(counts, group, "d", f"{prefix}_median")
        deviations = counts.join(med, group).withColumn("_ad", F.abs(F.col("d") - F.col(f"{prefix}_median")))
        return med.join(_medians(deviations, group, "_ad", f"{prefix}_mad"), group)

    prod = robust("product_id", "product")
    seller = robust("sales_person_id", "seller").join(
        lines.groupBy("sales_person_id").agg(
            F.avg(F.when(exceeds(F.col("unit_price_discount"), DISCOUNT_LIMIT), 1.0).otherwise(0.0))
            .alias("seller_high_rate")), "sales_person_id")
    scored = (lines.join(prod, "product_id", "left").join(seller, "sales_person_id", "left")
              .withColumn("product_z", (F.col("d") - F.col("product_median"))
                          / F.greatest(F.col("product_mad") * 1.4826, F.lit(0.01)))
              .withColumn("seller_z", (F.col("d") - F.col("seller_median"))
                          / F.greatest(F.col("seller_mad") * 1.4826, F.lit(0.01))))
    score = (F.greatest(F.coalesce("product_z", F.lit(0.0)), F.coalesce("seller_z", F.lit(0.0)))
             + 2 * F.coalesce("seller_high_rate", F.lit(0.0)))
    return scored.select("stmt_id", "row_no", "op", "product_id", "sales_person_id", "unit_price_discount",
                         "product_median", "product_z", "seller_median", "seller_z", "seller_high_rate",
                         score.alias("score"))
