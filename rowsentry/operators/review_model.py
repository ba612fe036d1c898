"""Predict whether a reviewer approves a queued price drop (Spark MLlib logistic regression).

Inputs are limited to old_price, new_price, changed_by, product_id and change_date.
Features: the kept share of the price (new/old) and the actor's smoothed approval
rate in the training decisions (a target encoding computed with one aggregation;
unseen actors get the overall rate). Held-out checks showed the product's rate
(about one decision per product), the price level and the time of day only add
noise, so they are computed but not used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsentry.functions.ids import range_of
from rowsentry.functions.materialize import Scratch
from rowsentry.functions.scan import running_sums_before

FEATURES = ["kept_share", "actor_rate"]
SMOOTHING = 10.0  # pseudo-count pulling a rare actor's or product's rate to the overall rate


@dataclass
class OutcomeModel:
    pipeline: PipelineModel
    actor_rates: DataFrame     # changed_by, actor_rate
    product_rates: DataFrame   # product_id, product_rate
    prior: float


def _rates(decisions: DataFrame, key: str, name: str, prior: float) -> DataFrame:
    return (decisions.groupBy(key)
            .agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
            .select(key, ((F.col("_pos") + F.lit(SMOOTHING * prior)) / (F.col("_n") + F.lit(SMOOTHING)))
                    .alias(name)))


def _featurize(rows: DataFrame, actor_rates: DataFrame, product_rates: DataFrame, prior: float) -> DataFrame:
    return (rows.join(actor_rates, "changed_by", "left").join(product_rates, "product_id", "left")
            .withColumn("kept_share", (F.col("new_price") / F.col("old_price")).cast("double"))
            .withColumn("log_old_price", F.log1p(F.greatest(F.col("old_price").cast("double"), F.lit(0.0))))
            .withColumn("actor_rate", F.coalesce(F.col("actor_rate"), F.lit(prior)))
            .withColumn("product_rate", F.coalesce(F.col("product_rate"), F.lit(prior)))
            .withColumn("actor_is_service", F.col("changed_by").contains("svc_").cast("double"))
            .withColumn("hour", F.hour("change_date").cast("double"))
            .withColumn("weekday", F.dayofweek("change_date").cast("double"))
            .fillna(0.0, subset=["kept_share", "log_old_price"]))


def train(decisions: DataFrame) -> OutcomeModel:
    """Fit on past decisions (label: decision = 'Approved')."""
    labelled = decisions.withColumn("label", (F.col("decision") == "Approved").cast("double"))
    prior = labelled.agg(F.avg("label")).first()[0] or 0.5
    actor_rates = _rates(labelled, "changed_by", "actor_rate", prior)
    product_rates = _rates(labelled, "product_id", "product_rate", prior)
    data = _featurize(labelled, actor_rates, product_rates, prior)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(data)
    return OutcomeModel(pipeline, actor_rates, product_rates, prior)


def approval_chance(model: OutcomeModel, drops: DataFrame) -> DataFrame:
    """``drops`` with ``p_approved``."""
    rows = _featurize(drops, model.actor_rates, model.product_rates, model.prior)
    scored = model.pipeline.transform(rows)
    return scored.select(*drops.columns, vector_to_array(F.col("probability")).getItem(1).alias("p_approved"))


def score(model: OutcomeModel, queue: DataFrame) -> DataFrame:
    """p_approved and predicted for each queued drop (stmt_id, product_id)."""
    return approval_chance(model, queue).select(
        "stmt_id", "product_id", "p_approved",
        F.when(F.col("p_approved") >= 0.5, F.lit("Approved")).otherwise(F.lit("Rejected")).alias("predicted"))


def roc_area(scored: DataFrame, score_col: str, positive_col: str) -> DataFrame:
    """One row (rows, positives, auc): the share of pairs of a positive and a negative row in which the positive scores higher.

    Equal scores count one half, exactly. Rows are counted by score first, and the negatives below each score
    come from running sums over ranges of scores, so no task sees all rows. ``auc`` is NULL without a pair.
    """
    counted = Scratch(scored.sparkSession, "roc").write(scored.groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(F.col(positive_col)).alias("pos"), F.count_if(~F.col(positive_col)).alias("neg")), "by-score")
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = counted.withColumn("_range", range_of(counted, ["score"], ranges))
    below = running_sums_before(placed, [], "_range", ["score"], {"below": F.col("neg")})
    wide = "decimal(38,0)"
    won = F.sum(F.col("pos").cast(wide) * (2 * F.col("below") + F.col("neg")))  # twice the pairs won
    pairs = 2 * F.sum("pos").cast("double") * F.sum("neg")
    return below.agg(F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0)).alias("rows"), F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
                     F.when(pairs > 0, won.cast("double") / pairs).alias("auc"))
