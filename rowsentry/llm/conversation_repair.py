"""Repair of conversations: the cheapest edits that leave turns of a user and an assistant by turns.

The cheapest edits are a shortest path over four states: nothing yet, and after a system, user or
assistant turn. A conversation of any length is cut into chunks that run at once. A chunk does not know
what the rows after it cost, so it starts from a guess; costs that differ only by a constant lead to the
same edits, so a chunk runs again only if its guess was wrong by more than that. The edits then follow
from the state in which each chunk begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch

CHUNK_ROWS = 100_000
BLANKS = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
# states, which are also the codes of the first letter of a role (0: any other)
START, SYSTEM, USER, ASSISTANT = range(4)
MUST_GO, CUT_SHORT = 4, 8  # added to the code of a row
ROLE = {USER: "user", ASSISTANT: "assistant"}
_NEXT = (USER, USER, ASSISTANT, USER)  # the turn that may follow each state, apart from a system turn at the start
END = (0, 2 * INSERT, INSERT, 0)       # what each state costs after the last row


@cache
def before_row(after: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """Costs of the states before a row from those after it: (costs over the least one, that one, edits).

    The edits of a state are those up to and including the row's own, and the state they lead to. Of equally
    cheap ones the first by alphabet is taken.
    """
    own = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", state)]
        if not code & MUST_GO:
            extra, letter = (TRUNCATED if code & CUT_SHORT else 0), code & 3
            if letter and (letter == _NEXT[state] or state == START and letter == SYSTEM):
                ways.append((extra + after[letter], "K", letter))
            ways.append((extra + REROLE + after[_NEXT[state]], "R", _NEXT[state]))
        own.append(min(ways))
    cost = [way[0] for way in own]
    for _ in range(3):
        cost = [min(c, INSERT + cost[_NEXT[state]]) for state, c in enumerate(cost)]
    edits = []
    for state in range(4):
        done = ""
        while own[state][0] > cost[state] or own[state][1] > "I" and INSERT + cost[_NEXT[state]] == cost[state]:
            done, state = done + "I", _NEXT[state]
        edits.append((done + own[state][1], own[state][2]))
    least = min(cost)
    return tuple(c - least for c in cost), least, tuple(edits)


def run_back(codes: bytes, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Costs before the first row, and the state after the last one for each state before the first."""
    exits = (0, 1, 2, 3)
    for code in reversed(codes):
        after, _, edits = before_row(after, code)
        exits = tuple(exits[state] for _, state in edits)
    return after, exits


def trace(codes: bytes, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits up to and including those of each row from ``state`` on, and the state after them."""
    moves = []
    for code in reversed(codes):
        after, _, edits = before_row(after, code)
        moves.append(edits)
    found = []
    for edits in reversed(moves):
        done, state = edits[state]
        found.append(done)
    return found, state


def coded_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text, place) with ``code`` and the row's first fault.

    A row is blank, or repeats an earlier one of its conversation, or does not end in a full stop, question
    or exclamation mark.
    """
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    marked = rows.select("conv_id", "turn", "place", "role", F.sha2("text", 256).alias("digest"), (end == "").alias("blank"),
                         (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open"))
    firsts = (marked.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    known = marked.join(firsts, ["conv_id", "role", "digest"], "left")
    duplicate = ~F.col("blank") & F.col("first").isNotNull() & (F.struct("turn", "place") != F.col("first"))
    letter = F.left("role", F.lit(1))
    code = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(0)
    return known.withColumn("duplicate", duplicate).withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("open")).select(
        "conv_id", "turn", "place", "blank", "duplicate", "truncated",
        (code + F.when(F.col("blank") | F.col("duplicate"), MUST_GO).when(F.col("truncated"), CUT_SHORT).otherwise(0)).cast("int").alias("code"))


def _chunks(coded: DataFrame, chunk_rows: int) -> DataFrame:
    """(conv_id, chunk, codes, places): each conversation's rows in order, in chunks of bounded length.

    Rows are ordered over all conversations at once, so a very long one lies in many tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        conv, codes, places = None, b"", []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([number]), pa.array([codes]), pa.array([np.concatenate(places)])],
                                              names=["conv_id", "chunk", "codes", "places"])

        for batch in batches:
            ids, code, place = (c.to_numpy() for c in batch.columns)
            begins = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            for begin, end in zip(begins, np.r_[begins[1:], len(ids)].astype(int)):
                for at in range(begin, end, chunk_rows):
                    part = slice(at, min(at + chunk_rows, end))
                    if codes and (ids[at] != conv or len(codes) + part.stop - part.start > chunk_rows):
                        yield row()
                        number, codes, places = number + 1, b"", []
                    conv, codes = int(ids[at]), codes + code[part].astype(np.uint8).tobytes()
                    places.append(place[part])
        if codes:
            yield row()

    order = ["conv_id", "turn", "place"]
    return (coded.select(*order, "code").repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "code", "place")
            .mapInArrow(run, "conv_id bigint, chunk bigint, codes binary, places array<bigint>"))


_COSTS = "conv_id bigint, chunk bigint, after array<int>, before array<int>, exits array<int>"


def _run_chunks(chunks: DataFrame) -> DataFrame:
    """Costs before each chunk from those after it (``after``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            after = batch.column(3).to_pylist()
            found = [run_back(codes, tuple(a)) for codes, a in zip(batch.column(2).to_pylist(), after)]
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(after, ints), pa.array([list(b) for b, _ in found], ints),
                                              pa.array([list(e) for _, e in found], ints)], names=["conv_id", "chunk", "after", "before", "exits"])

    return chunks.select("conv_id", "chunk", "codes", "after").mapInArrow(run, _COSTS)


def settled_costs(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, chunk, after, exits) with the true costs after every chunk, up to a constant.

    All chunks first run as if they were the last one. Those for which that was wrong run again, until none
    is left. A chunk of ordinary turns forgets what follows it, so two passes mostly do.
    """
    end = F.array(*map(F.lit, END))
    costs = scratch.write(_run_chunks(chunks.withColumn("after", end)), "costs-0")
    number = 0
    while True:
        # one row for each chunk, so a conversation's window is short
        told = costs.withColumn("told", F.coalesce(F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk")), end))
        wrong = scratch.write(told.where("told != after").select("conv_id", "chunk", F.col("told").alias("after")), f"wrong-{number}")
        if wrong.isEmpty():
            return costs
        number += 1
        again = _run_chunks(chunks.join(wrong, ["conv_id", "chunk"]))
        costs = scratch.write(costs.join(wrong, ["conv_id", "chunk"], "left_anti").unionByName(again), f"costs-{number}")


def _entries(costs: DataFrame) -> DataFrame:
    """``costs`` with ``entry``, the state in which each chunk begins, and whether it is the conversation's last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, START
        for batch in batches:
            entries = []
            for own, exits in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                state = START if own != conv else state
                conv = own
                entries.append(state)
                state = exits[state]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), pa.array(entries, pa.int32())],
                                             names=["conv_id", "chunk", "after", "last", "entry"])

    last = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk")).isNull()
    return (costs.select("conv_id", "chunk", "after", "exits", last.alias("last")).repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
            .mapInArrow(run, "conv_id bigint, chunk bigint, after array<int>, last boolean, entry int"))


def _edits(chunks: DataFrame) -> DataFrame:
    """Each chunk's edits, their cost, and the turns that result: the place of a kept row, the role of a changed or new one."""
    def edited(codes: bytes, places: list[int], after: list[int], last: bool, state: int) -> tuple[str, int, list[dict]]:
        done, end = trace(codes, tuple(after), state)
        if last:
            done, places = [*done, "I" * (END[end] // INSERT)], [*places, None]
        cost, turns = 0, []
        for edits, place, code in zip(done, places, codes + b"\0"):
            for edit in edits:
                cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
                if edit == "D":
                    continue
                kept = code & 3 if edit == "K" else None
                state = kept or _NEXT[state]
                cost += TRUNCATED if edit in "KR" and code & CUT_SHORT else 0
                turns.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLE[state]})
        return "".join(done), cost, turns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                conv, chunk, *rest = (c[0].as_py() for c in batch.slice(row, 1).columns)
                audit, cost, turns = edited(*rest)
                yield pa.RecordBatch.from_pylist([{"conv_id": conv, "chunk": chunk, "audit": audit, "cost": cost, "turns": turns}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()),
                        ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))])
    return chunks.select("conv_id", "chunk", "codes", "places", "after", "last", "entry").mapInArrow(
        run, "conv_id bigint, chunk bigint, audit string, cost bigint, turns array<struct<place:bigint,role:string>>")


def repair(spark: SparkSession, rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest edits of every conversation, and its turns after them.

    ``rows`` needs conv_id, turn, role and text. Rows of one turn stay in the order given, and those without
    a turn come first. A null role or text counts as one space; rows without a conv_id are left out.

    First table: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose
    roles don't follow each other), cost and audit: a letter for each edit in turn (Keep, Rerole, Delete,
    Insert). Second table: conv_id, chunk, number, role, text, in the order of the first three.
    """
    scratch = Scratch(spark, "conversations")
    space = F.lit(" ")
    given = scratch.write(rows.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"), F.monotonically_increasing_id().alias("place")), "rows")
    coded = scratch.write(coded_rows(given), "coded")
    chunks = scratch.write(_chunks(coded, chunk_rows), "chunks")
    entries = _entries(settled_costs(chunks, scratch))
    edited = scratch.write(_edits(chunks.join(entries, ["conv_id", "chunk"])), "edited")

    faults = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    # a conversation's result is as long as the conversation, and so are these strings together
    audits = edited.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("chunk", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    found = faults.join(_illegal(chunks), "conv_id").join(audits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    turns = edited.select("conv_id", "chunk", F.posexplode("turns").alias("number", "turn")).select(
        "conv_id", "chunk", "number", "turn.place", F.col("turn.role").alias("new_role"))
    return found, turns.join(given.select("place", "role", "text"), "place", "left").select(
        "conv_id", "chunk", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _illegal(chunks: DataFrame) -> DataFrame:
    """(conv_id, illegal): neighbours other than system and user, user and assistant, assistant and user."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes in batch.column(1).to_pylist():
                letters = np.frombuffer(codes, np.uint8) & 3
                pairs = letters[:-1] * 4 + letters[1:]
                found.append((int(letters[0]), int(letters[-1]), int((~np.isin(pairs, legal)).sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(x, pa.int64()) for x in zip(*found))],
                                             names=["conv_id", "chunk", "head", "tail", "inside"])

    legal = [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]
    ends = chunks.where("length(codes) > 0").select("conv_id", "codes", "chunk").mapInArrow(
        run, "conv_id bigint, chunk bigint, head bigint, tail bigint, inside bigint")
    joint = F.lag("tail").over(Window.partitionBy("conv_id").orderBy("chunk")) * 4 + F.col("head")
    return ends.withColumn("joint", joint).groupBy("conv_id").agg(
        (F.sum("inside") + F.count_if(~F.col("joint").isin(legal))).alias("illegal"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns as lines of role, colon and text.

    The digest depends on all turns in order, so a conversation is streamed through one task, a turn at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(conv: int, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

        conv, digest = None, None
        for batch in batches:
            for own, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if own != conv:
                    if digest:
                        yield out(conv, digest)
                    conv, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield out(conv, digest)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "number").select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id bigint, sha256 string"))
