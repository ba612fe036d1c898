"""The review outcome model separates approvals from rejections on held-out decisions."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from table_helpers import sf_dir
from rowsentry.operators import review_model
from rowsentry.plans.common import Tables


def test_held_out_auc(spark):
    decisions = Tables(spark, sf_dir("sf0.1")).price_review_decision
    train = decisions.where(F.col("queue_ref") % 5 != 0)
    held = decisions.where(F.col("queue_ref") % 5 == 0)
    model = review_model.train(train)
    scored = (review_model.score(model, held.withColumn("stmt_id", F.col("queue_ref")))
              .join(held.select(F.col("queue_ref").alias("stmt_id"), "decision"), "stmt_id")
              .withColumn("label", (F.col("decision") == "Approved").cast("double"))
              .withColumn("rawPrediction", F.col("p_approved")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert held.count() >= 150
    assert auc >= 0.65, auc
    again = review_model.score(review_model.train(train), held.withColumn("stmt_id", F.col("queue_ref")))
    first = sorted((r.stmt_id, r.p_approved) for r in review_model.score(model, held.withColumn(
        "stmt_id", F.col("queue_ref"))).collect())
    assert first == sorted((r.stmt_id, r.p_approved) for r in again.collect())
