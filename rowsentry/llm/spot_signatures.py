"""Document fingerprints from spot signatures, with DataFrame operations only.

A spot signature is a common word (the anchor) with the chain of content words that follows it.
Common words are everywhere in running text and rare in menus or boilerplate, so the set of a text's
signatures says which running text it holds. Long stretches without an anchor, as in tables and lists,
are cut into chains as well, so that texts made of them stay comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsentry.functions.ids import range_of
from rowsentry.llm.common import read_corpus

# Common words of English, French, German and Spanish.
ANCHORS = ("the of and to in is that for et le la les un une des du que der die das und von mit ist ein "
           "el los las en por para una con").split()
CHAIN = 3
SIMILARITY = 0.8


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted distinct signature hashes of a text.

    A chain ends after ``chain`` content words or before the next anchor. Content words
    after it form chains of their own, each as long as another whole one follows. A text without
    signatures has one made of all its words, or of the text itself if it has none.
    """
    line = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    common = "(?:" + "|".join(dict.fromkeys(ANCHORS)) + ") "
    content = f"(?:(?!{common})[^ ]+ )"
    stretch = f"{content}{{{chain}}}(?={content}{{{chain}}})"
    found = F.regexp_extract_all(line, F.lit(f"(?<= )({common}{content}{{1,{chain}}}|{stretch})"), F.lit(1))
    hashes = F.transform(found, lambda s: F.xxhash64(s))
    whole = F.xxhash64(F.when(F.trim(line) == "", text).otherwise(line))
    return F.array_sort(F.array_distinct(F.when(F.size(hashes) > 0, hashes).otherwise(F.array(whole))))


def likeness(a: str, b: str, least: float = 0.0) -> Column:
    """The Jaccard similarity of two signature sets; 0 without comparing them if their sizes rule out ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(F.col(a) == F.col(b), 1.0).when(small < least * large, 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def fingerprint(signature_column: str) -> Column:
    """The signatures as text, 16 hex digits each in order; the ``likeness`` of two texts follows from theirs."""
    return F.array_join(F.transform(signature_column, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def similar_texts(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(a, b, likeness): pairs of texts with different signature sets whose likeness is ``least`` or more.

    Documents with equal sets count once, by their smallest doc_id. Sets are partitioned by length, each
    also visiting the next partition, beyond which no set can be alike enough. In a partition, two sets
    meet only at a signature that both have among their first few, as many as ``least`` lets differ.
    """
    sets = (docs.select("doc_id", signatures(F.coalesce("text", F.lit(""))).alias("own"))
            .groupBy("own").agg(F.min("doc_id").alias("id")))
    band = F.floor(F.log(F.size("own").cast("double")) / F.log(F.lit(1 / least)))
    spots = F.slice("own", 1, (F.size("own") - F.ceil(F.size("own") * least - 1e-9) + 1).cast("int"))
    keys = sets.select("id", "own", band.alias("band"), F.explode(spots).alias("spot"))
    visits = keys.select(F.col("id").alias("b"), F.col("own").alias("other"), "spot",
                         F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    return (keys.withColumnRenamed("id", "a").join(visits, ["band", "spot"]).where("a < b")
            .withColumn("likeness", likeness("own", "other", least)).where(F.col("likeness") >= least)
            .select("a", "b", "likeness").distinct())


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document with the next larger doc_id; the last has the first's.

    Documents are cut into ranges of ids with about as many documents each, however uneven the ids. The
    first one of each range also visits the range before, so every neighbour is found inside a range.
    """
    own_range = range_of(docs, ["doc_id"], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = docs.withColumn("_range", own_range)
    heads = docs.select("doc_id", own_range.alias("r")).groupBy("r").agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("r")
    last = heads.agg(F.max("r").alias("last"))
    visits = heads.select("doc_id", F.lag("r").over(order).alias("before")).crossJoin(F.broadcast(last)).select(
        "doc_id", F.coalesce("before", "last").alias("_visit"))
    # one row for each range, so the broadcast is small and spares the texts a shuffle
    placed = ranged.join(F.broadcast(visits), "doc_id", "left").withColumn("_at", F.explode(F.when(
        F.col("_visit").isNull(), F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")), F.struct(F.col("_visit").alias("r"), F.lit(True).alias("guest"))))))
    order = Window.partitionBy("_at.r").orderBy("_at.guest", "doc_id")
    return (placed.select(*docs.columns, "_at", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where("not _at.guest").drop("_at"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it are an edited version's and the next document's.

    In the edited version, the last half of the characters gives way to the beginning of the next document.
    """
    docs = read_corpus(spark, tables_dir, "documents").select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("own", signatures(F.col("text"))), ["text", "own"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (pairs.withColumn("n_chars", F.length("text").cast("bigint"))
              .withColumn("edited", F.concat(F.col("text").substr(F.lit(1), (F.col("n_chars") - half).cast("int")), F.col("next_text").substr(F.lit(1), half)))
              .withColumn("changed", signatures(F.col("edited"))))
    return edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         fingerprint("own").alias("fingerprint"), fingerprint("changed").alias("edited_fingerprint"),
                         likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"))
