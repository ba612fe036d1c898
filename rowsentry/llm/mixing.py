"""Mixing documents so that the expected tokens of each domain match target shares.

A classifier learned from a table of labelled documents gives every document its probability of each
domain, rather than one domain. Documents then get non-negative rates (how often to use them) that fit
the targets in the least-squares sense, by projected gradient steps. Everything is DataFrame
operations; the only things that reach the driver are sums for each domain or pair of domains.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.ids import hash_sample
from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import read_corpus

SAMPLE_ROWS = 20_000  # labelled documents that the classifier is learned from, at most
VOCABULARY = 20_000   # words with the most evidence that the classifier knows; the table is broadcast
SIGNIFICANT = 15.0, 160  # least likelihood ratio of a word that the classifier uses; it rises by 1 for so many texts
LIFT = 2.0  # and how much more often some domain has it than all do; others only tell long texts from short ones
TARGETS = {"clean": 0.88, "rough": 0.08, "toxic": 0.04}
STEPS = 30
TOLERANCE = 1e-4


def words(text: str) -> Column:
    """The words of a text column, lower case, and the runs of signs between them; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+|(?<=\p{L})(?=[^\p{L}\s])|(?<=[^\p{L}\s])(?=\p{L})"),
                    lambda w: w != "")


def learned_evidence(labelled: DataFrame, domains: list[str], vocabulary: int = VOCABULARY) -> tuple[DataFrame, list[float]]:
    """What a word's presence says for each domain: a table (word, e0, e1, ...) and the log odds without any.

    Learned from rows (text, domain) as naive Bayes does. Words whose spread over the domains may well
    be chance (a likelihood ratio below ``SIGNIFICANT``), or is slight (below ``LIFT``), are left out.
    """
    total = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    every, k = sum(total.values()), len(domains)
    sizes = [total.get(d, 0) for d in domains]
    prior = [float(np.log((n + 1) / (every + k))) for n in sizes]
    seen = (labelled.select("domain", F.explode(F.array_distinct(words("text"))).alias("word"))
            .groupBy("word").agg(*(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)),
                                 F.count(F.lit(1)).alias("n")).where("n >= 3"))
    significant = max(SIGNIFICANT[0], every / SIGNIFICANT[1])  # copies among many texts look like evidence
    strength = sum((2 * F.col(f"n{i}") * F.log(F.greatest(F.col(f"n{i}"), F.lit(1)) * every / (F.col("n") * max(sizes[i], 1)))
                    for i in range(k)), F.lit(0.0))
    lift = F.greatest(*(F.col(f"n{i}") * every / (F.col("n") * max(sizes[i], 1)) for i in range(k)), F.lit(0.0))
    chosen = seen.withColumn("strength", strength).where((F.col("strength") >= significant) & (lift >= LIFT)).orderBy(F.desc("strength"), "word").limit(vocabulary)
    share = [(F.col(f"n{i}") + F.col("n") / max(every, 1)) / (sizes[i] + 2) for i in range(k)]
    table = chosen.select("word", *(F.log(p / (1 - p)).alias(f"e{i}") for i, p in enumerate(share)),
                          *(F.log(1 - p).alias(f"absent{i}") for i, p in enumerate(share)))
    absent = table.agg(*(F.coalesce(F.sum(f"absent{i}"), F.lit(0.0)) for i in range(k))).first()
    return table.select("word", *(f"e{i}" for i in range(k))), [a + b for a, b in zip(prior, absent)]


def memberships(docs: DataFrame, evidence: DataFrame, start: list[float]) -> DataFrame:
    """(doc_id, n_tokens, p0, p1, ...): words of each document and its probability of each domain.

    The evidence is halved, because words of a text come together and say the same thing twice.
    """
    k = len(start)
    split = docs.select(F.col("doc_id").cast("bigint"), words("text").alias("words"))
    known = (split.select("doc_id", F.explode(F.array_distinct("words")).alias("word")).join(F.broadcast(evidence), "word")
             .groupBy("doc_id").agg(*(F.sum(f"e{i}").alias(f"s{i}") for i in range(k))))
    both = split.select("doc_id", F.size("words").cast("bigint").alias("n_tokens")).join(known, "doc_id", "left")
    odds = [(F.coalesce(F.col(f"s{i}"), F.lit(0.0)) + start[i]) / 2 for i in range(k)]
    return both.select("doc_id", "n_tokens", *(
        (1 / sum((F.exp(F.least(other - own, F.lit(500.0))) for other in odds), F.lit(0.0))).alias(f"p{i}") for i, own in enumerate(odds)))


def rate(steps: list[list[float]], domains: int) -> Column:
    """A document's rate after the given steps: each moves it against its domains' errors, not below zero."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    return F.aggregate(moves, F.lit(1.0), lambda r, g: F.greatest(
        F.lit(0.0), r - sum((F.col(f"p{i}") * g[i] for i in range(domains)), F.lit(0.0))))


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """``members`` with ``rate``: the rates nearest to 1 found whose domain totals match ``targets``.

    The total stays that of the input. Each step projects the gradient of the squared errors, scaled by
    the domains' overlap among documents still in use, on rates of zero or more; the steps end when all
    errors are below ``TOLERANCE`` of the total. Targets of domains that no document belongs to stay
    unmet.
    """
    k = len(targets)
    share = np.array(targets, float) / sum(targets)
    steps: list[list[float]] = []
    for _ in range(STEPS):
        r = members.withColumn("r", rate(steps, k))
        sums = r.agg(F.sum(F.col("n_tokens").cast("double")),
                     *(F.sum(F.col("r") * F.col("n_tokens") * F.col(f"p{i}")) for i in range(k)),
                     *(F.sum(F.when(F.col("r") > 0, F.col("n_tokens") * F.col(f"p{i}") * F.col(f"p{j}")).otherwise(0.0))
                       for i in range(k) for j in range(k))).first()
        if not sums[0]:
            break
        error = np.array(sums[1:k + 1]) / sums[0] - share
        if np.abs(error).max() < TOLERANCE:
            break
        overlap = np.array(sums[k + 1:]).reshape(k, k) / sums[0]
        steps.append(np.linalg.solve(overlap + 1e-4 * np.eye(k), error).tolist())
    return members.withColumn("rate", rate(steps, k))


def domain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, domain) from the table of labels: toxic, else rough (low quality), else clean."""
    return (read_corpus(spark, tables_dir, "labels").where("doc_id is not null and toxic is not null and quality is not null")
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
            .select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").otherwise("clean").alias("domain")))


def rated(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(doc_id, n_tokens, p0, p1, ..., rate) of ``docs`` (doc_id, text), with ``labels`` (doc_id, domain)."""
    domains, scratch = sorted(targets), Scratch(spark, "mixing")
    sample = hash_sample(labels.where(F.col("domain").isin(domains)), ["doc_id"], SAMPLE_ROWS)
    labelled = scratch.write(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "domain"), "labelled")
    members = scratch.write(memberships(docs, *learned_evidence(labelled, domains)), "members")
    return fit_rates(members, [targets[d] for d in domains])


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's domain probabilities and how often to use it to reach the target shares."""
    rows = rated(spark, read_corpus(spark, tables_dir, "documents"), domain_labels(spark, tables_dir), TARGETS)
    return rows.withColumnsRenamed({f"p{i}": f"p_{d}" for i, d in enumerate(sorted(TARGETS))})


def mixed(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` repeated or left out by their rates: 1.3 gives one copy, and a second one for 3 of 10 documents."""
    rates = rated(spark, docs, labels, targets).select("doc_id", "rate")
    luck = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    copies = rates.select("doc_id", F.floor(F.col("rate") + luck).cast("int").alias("_copies")).where("_copies > 0")
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
