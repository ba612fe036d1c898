"""Near-duplicate embeddings by neighbour descent.

Similar vectors stand close in several random orders. All links seen there join groups, and each vector
lists its most similar neighbours, those of its own group apart from those of others, so that a crowd of
near copies does not hide looser links. Neighbours of neighbours in different groups are compared until
no link joins two groups. New random orders follow, with large groups thinned out, until they join
nothing either and an audit, which compares a sample with all vectors, finds hardly any vector that
misses a link. Links are then counted exactly inside each group, block against block, so that a large
group neither meets in one task nor is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsentry.functions.ids import hash_sample
from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import components, read_corpus

THRESHOLD = 0.9
NEIGHBOURS = 10   # length of a vector's neighbour lists, one inside its group and one outside
BLOCK = 256       # vectors of a random order that are compared with each other
CROWD = 32        # about so many vectors of a known group take part in a random order
GROUP_BLOCK = 1024  # vectors of a group that are compared with another such block at a time
AUDIT = 500       # vectors that the audit compares with all
RECALL = 0.99     # share of the audited vectors whose links the groups must all hold


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit_vectors(rows: DataFrame) -> DataFrame:
    """(id, vector, copies) of distinct directions; ``rows`` has vec_id and embedding.

    Vectors that are null, empty, zero, or hold null or non-finite components are left out. Equal ones
    become one row with the smallest id and the list's length, so no crowd of copies goes further.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    top = F.array_max(F.transform("v", lambda x: F.abs(x)))
    good = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (top > 0)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))

    def divided(by: Column) -> Column:  # as an argument ``by`` is computed once, inside the lambda for every component
        return F.zip_with("v", F.array_repeat(by, F.size("v")), lambda x, d: x / d)

    return (rows.select(F.col("vec_id").cast("bigint"), vector.alias("v")).where(good)
            .withColumn("v", divided(top))  # first, so that squares neither overflow nor vanish
            .select("vec_id", F.transform(divided(norm), lambda x: x + 0.0).alias("vector")))


def first_graph(vectors: DataFrame, orders: range, least: float, threshold: float) -> DataFrame:
    """(a, b, likeness): for each vector the most similar ones that stand near it in random orders.

    An order sorts by the signs of random projections. ``vectors`` has id, vector, group and the group's
    size. Pairs less alike than ``least`` are left out: they cannot lead to a link over a common neighbour.
    Rows without likeness say that links lead from a to b, which were in different groups.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids, sizes = _matrix(batch.column("vector")), batch.column("id").to_numpy(), batch.column("size").to_numpy()
            for order in orders:
                planes = np.random.default_rng(order).normal(size=(x.shape[1], 62))
                key = ((x @ planes > 0) * (1 << np.arange(62, dtype=np.int64))).sum(1)
                mixed = (ids.astype(np.uint64) + np.uint64(order * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
                here = (mixed >> np.uint64(32)).astype(np.int64) % sizes < CROWD
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(here.sum(), order, np.int32)), pa.array(key[here]),
                     *(batch.column(c).filter(pa.array(here)) for c in ("id", "group", "vector"))],
                    names=["turn", "key", "id", "group", "vector"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = np.zeros((0, 2), np.int64), None
        for batch in batches:
            own = _matrix(batch.column(2))
            ids = np.r_[ids, np.c_[batch.column(0).to_numpy(), batch.column(1).to_numpy()]]
            x, at = own if x is None else np.concatenate([x, own]), 0
            while len(ids) - at >= 2 * BLOCK:
                yield _best(*ids[at:at + 2 * BLOCK].T, x[at:at + 2 * BLOCK], least, threshold)
                at += BLOCK
            ids, x = ids[at:], x[at:]
        if len(ids) > 1:
            yield _best(*ids.T, x, least, threshold)

    return (vectors.select("id", "group", "size", "vector")
            .mapInArrow(keys, "turn int, key bigint, id bigint, group bigint, vector array<double>")
            .repartitionByRange("turn", "key", "id").sortWithinPartitions("turn", "key", "id").select("id", "group", "vector")
            .mapInArrow(near, "a bigint, b bigint, likeness double").distinct())


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that links lead to."""
    first = np.arange(len(linked))
    while True:
        new = np.minimum(first, np.where(linked, first, len(first)).min(1))
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _best(ids: np.ndarray, groups: np.ndarray, x: np.ndarray, least: float, threshold: float) -> pa.RecordBatch:
    alike = x @ x.T
    alike[ids[:, None] == ids] = -2
    first = _joined((alike >= threshold) | (groups[:, None] == groups))
    new = groups != groups[first]
    a, b, score = [ids[new]], [ids[first[new]]], [np.full(new.sum(), np.nan)]
    k = min(NEIGHBOURS, len(ids) - 1)
    for seen in (alike, np.where(first[:, None] == first, -2, alike)):
        to = np.argpartition(-seen, k - 1, 1)[:, :k]
        likeness = np.take_along_axis(seen, to, 1).ravel()
        keep = likeness >= least
        a.append(np.repeat(ids, k)[keep]), b.append(ids[to].ravel()[keep]), score.append(np.round(likeness[keep], 12))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b)), pa.array(np.concatenate(score), from_pandas=True)],
                                      names=["a", "b", "likeness"])


def grouped(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the groups ``ga`` and ``gb`` of a and b; a vector without links is its own group."""
    for end in "ab":
        own = groups.select(F.col("id").alias(end), F.col("component_id").alias(f"g{end}"))
        pairs = pairs.join(own, end, "left").withColumn(f"g{end}", F.coalesce(f"g{end}", end))
    return pairs


def nearest(graph: DataFrame) -> DataFrame:
    """The most similar neighbours of every vector, as many of its own group as of others."""
    order = Window.partitionBy("a", F.col("ga") == F.col("gb")).orderBy(F.desc("likeness"), "b")
    return graph.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= NEIGHBOURS).drop("_n")


def next_pairs(graph: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """(a, b, likeness): new pairs of different groups that have a common neighbour in ``graph``."""
    both = graph.select("a", "b", "ga", "gb").unionByName(graph.select(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("gb").alias("ga"), F.col("ga").alias("gb"))).distinct()
    hops = nearest(both.withColumn("likeness", -F.abs(F.xxhash64("a", "b") % 1_000_003)))
    pairs = (hops.alias("x").join(hops.alias("y"), F.col("x.a") == F.col("y.a")).where("x.b < y.b and x.gb != y.gb")
             .select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()
             .join(both.select("a", "b"), ["a", "b"], "left_anti"))
    dot = F.aggregate(F.zip_with("va", "vb", lambda p, q: p * q), F.lit(0.0), lambda s, x: s + x)
    return (pairs.join(vectors.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a")
            .join(vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b")
            .select("a", "b", dot.alias("likeness")).where(F.col("likeness") >= least))


def audited_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """(a, b): all links of a fixed sample of ``AUDIT`` vectors, from a comparison with every vector."""
    sample = hash_sample(vectors, ["id"], AUDIT).select("id", "vector").toPandas()
    ids, x = sample["id"].to_numpy(np.int64), np.array(sample["vector"].tolist())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            i, j = np.nonzero(_matrix(batch.column(1)) @ x.T >= threshold)
            other = own[i] != ids[j]
            yield pa.RecordBatch.from_arrays([pa.array(ids[j][other]), pa.array(own[i][other])], names=["a", "b"])

    return vectors.select("id", "vector").mapInArrow(compare, "a bigint, b bigint")


def counted(members: DataFrame, threshold: float) -> DataFrame:
    """(id, linked): for each vector of ``members`` (group, id, vector, copies) the copies of others linked to it."""
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sent = placed.withColumn("other", other).select("group", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), "id", "vector", "copies") \
        .unionByName(placed.withColumn("other", other).select("group", F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"), "id", "vector", "copies"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        asks = table.column("asks").to_numpy()
        ids, x = table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks())
        copies = table.column("copies").to_numpy()
        linked = (x[asks] @ x[~asks].T >= threshold) & (ids[asks][:, None] != ids[~asks])
        yield pa.RecordBatch.from_arrays([pa.array(ids[asks]), pa.array((linked * copies[~asks]).sum(1).astype(np.int64))], names=["id", "linked"])

    # the join left all blocks of a group together
    return sent.repartition("group", "i", "j").groupBy("group", "i", "j").applyInArrow(count, "id bigint, linked bigint").groupBy("id").agg(F.sum("linked").alias("linked"))


def near_duplicates(spark: SparkSession, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``rows`` (vec_id unique and not null, embedding).

    Vectors are linked if their cosine is ``threshold`` or more. ``component_id`` is the smallest vec_id
    that links lead to. A vector without a direction has no link and is its own component.
    Where lengths differ, shorter vectors count as if zeros followed.
    """
    scratch = Scratch(spark, "neighbours")
    every = scratch.write(unit_vectors(rows), "units")
    shortest, longest = every.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        every = every.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))
    vectors = scratch.write(every.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    n = max(vectors.count(), 2)
    least = 2 * threshold ** 2 - 1  # what two vectors linked to a third have at least
    # chance that two linked vectors get the same signs down to a block, and the orders needed for RECALL
    together = (1 - np.arccos(threshold) / np.pi) ** max(0.0, log2(n / BLOCK))
    orders = ceil(log(1 - RECALL) / log(1 - min(together, 0.99)))
    audit = scratch.write(audited_links(vectors, threshold), "audit")
    groups = spark.createDataFrame([], "id bigint, component_id bigint")
    begin, graph = 0, spark.createDataFrame([], "a bigint, b bigint, likeness double")

    def joined(links: DataFrame) -> DataFrame:
        return components(spark, links.select("a", "b").unionByName(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))

    while True:
        placed = vectors.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
        sizes = groups.groupBy(F.col("component_id").alias("group")).agg(F.count(F.lit(1)).alias("size"))
        placed = placed.join(sizes, "group", "left").withColumn("size", F.coalesce("size", F.lit(1)))
        seen = scratch.write(first_graph(placed, range(begin, begin + orders), least, threshold), f"seen-{begin}")
        links, found, turn = seen.where("likeness is null"), seen.where("likeness is not null"), 0
        settled = links.isEmpty()
        while turn == 0 or not links.isEmpty():
            groups = groups if turn == 0 and settled else scratch.write(joined(links), f"groups-{begin}-{turn}")
            known = graph.select("a", "b", "likeness").unionByName(found).groupBy("a", "b").agg(F.max("likeness").alias("likeness"))
            graph = scratch.write(nearest(grouped(known, groups)), f"graph-{begin}-{turn}")
            new = scratch.write(next_pairs(graph, vectors, least), f"new-{begin}-{turn}")
            links, turn = new.where(F.col("likeness") >= threshold), turn + 1
            found = new.unionByName(new.select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"))
        whole = grouped(audit, groups).groupBy("a").agg(F.bool_and(F.col("ga") == F.col("gb")).alias("whole"))
        audited, held = whole.agg(F.count(F.lit(1)), F.count_if("whole")).first()
        if settled and turn == 1 and held >= RECALL * audited:
            break
        begin, orders = begin + orders, orders if held >= RECALL * audited else 2 * orders
    groups = scratch.write(joined(audit), "groups")  # links that only the audit has seen count as well
    members = vectors.join(groups, "id").select(F.col("component_id").alias("group"), "id", "vector", "copies")
    found = vectors.join(groups, "id", "left").join(counted(members, threshold), "id", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    own = every.join(found, "vector").select("vec_id", "n_links", "component_id")
    return rows.select(F.col("vec_id").cast("bigint")).join(own, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of links, its group of near duplicates, and whether it stays as the group's first."""
    found = near_duplicates(spark, read_corpus(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
