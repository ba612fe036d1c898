"""Removal of byte strings that an earlier document already holds, by a hash-compared suffix sort.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere in a document
with a smaller id. The work is laid out so that only strings which can have a partner are sorted:

1. Every string of ``length`` bytes has an *anchor*: the place of its smallest hashed k-gram. Equal
   strings have equal anchors, so anchors are dealt out by hash, and those seen in one document only
   are dropped.
2. For the rest, a *block* (the bytes of all neighbouring strings that share an anchor) is dealt out
   by the same hash. Equal blocks, compared byte for byte, settle most copies at once.
3. The suffixes of the remaining blocks are merge-sorted. Two suffixes are compared by their longest
   common extension, found by binary search over prefix polynomial hashes; strings that the hashes
   call equal are compared byte for byte before they count.

Copies that meet in one batch are settled there, and only the earliest is sent on, so a passage that
a third of all documents hold costs one row for each batch, not for each document. At the passage's
ends every document still has a block of its own: anchors that occur that often have their strings
dealt out one by one, by the hash of the whole string, instead of by the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import read_corpus

LENGTH = 50
CHUNK = 1 << 20  # bytes hashed at a time, which bounds the memory of a task whatever a document's length
HOT = 10_000  # places of an anchor above which its strings are dealt out one by one
MOST_HOT = 1_000_000  # such anchors at most; with more, the places needed rise
SENT_PLACES, SENT_BYTES = 1 << 20, 16 << 20  # dealt out at a time, so that rows stay long however many buckets there are
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)  # odd multipliers of the polynomial hash
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class PrefixHashes:
    """Polynomial hashes (modulo 2^64) of every prefix, from which any substring's hash follows."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        powers = np.full(len(data) + 1, base, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.inverse = None
        self.back = pow(base, -1, 1 << 64)
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=prefix[1:])
        self.prefix = prefix
        self.data = data

    def of_length(self, k: int) -> np.ndarray:
        """The hash of the k bytes from every position."""
        inverse = np.full(len(self.data) - k + 1, self.back, np.uint64)
        inverse[0] = 1
        return (self.prefix[k:] - self.prefix[:-k]) * np.multiply.accumulate(inverse)

    def value(self, i: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """The hash of the n bytes from i; equal strings have equal values anywhere."""
        if self.inverse is None:
            self.inverse = np.full(len(self.data) + 1, self.back, np.uint64)
            self.inverse[0] = 1
            self.inverse = np.multiply.accumulate(self.inverse)
        return (self.prefix[i + n] - self.prefix[i]) * self.inverse[i]

    def same(self, i: np.ndarray, j: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the n bytes from i and from j hash alike."""
        a, b = self.prefix[i + n] - self.prefix[i], self.prefix[j + n] - self.prefix[j]
        return a * self.powers[np.maximum(j - i, 0)] == b * self.powers[np.maximum(i - j, 0)]

    def common(self, i: np.ndarray, j: np.ndarray, most: int) -> np.ndarray:
        """The longest common extension of i and j up to ``most`` bytes, by binary search."""
        low, high = np.zeros(len(i), np.int64), np.full(len(i), most, np.int64)
        for _ in range(int(most).bit_length()):
            mid = (low + high + 1) // 2
            same = self.same(i, j, mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """The order that sorts suffixes by group, then by their first ``most`` bytes.

    A bottom-up merge sort: in each pass every suffix finds its rank in the neighbouring run by
    binary search, all suffixes at once.
    """
    order = np.argsort(group, kind="stable")
    if not len(order):
        return order
    ordered = group[order]
    new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[new, len(order)])
    first, size = np.repeat(new, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(order)) - first
    width = 1
    while width < sizes.max():
        at = np.flatnonzero(size > width)
        run = place[at] // width
        other = (run ^ 1) * width
        low, high = np.minimum(other, size[at]), np.minimum(other + width, size[at])
        begin, own = low.copy(), starts[order[at]]
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            i, j = own[open_], starts[order[first[at[open_]] + mid]]
            shared = hashes.common(i, j, most)
            tie = shared == most
            step = np.minimum(shared, most - 1)
            before = np.where(tie, run[open_] & 1 == 1, hashes.data[j + step] < hashes.data[i + step])
            low[open_] = np.where(before, mid + 1, low[open_])
            high[open_] = np.where(before, high[open_], mid)
        target = first[at] + (run // 2) * 2 * width + place[at] % width + (low - begin)
        merged = order.copy()
        merged[target] = order[at]
        order, width = merged, 2 * width
    return order


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of neighbouring strings that share an anchor: first start, last start, anchor hash."""
    k = max(1, length // 2)
    h = PrefixHashes(data).of_length(k)
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h ^= h >> np.uint64(29)
    wide = length - k + 1
    best, where, span = h, np.arange(len(h), dtype=np.int32), 1
    while span < wide:  # the leftmost smallest of ever wider windows
        step = min(span, wide - span)
        right = best[step:] < best[:-step]
        where = np.where(right, where[step:], where[:-step])
        best = np.where(right, best[step:], best[:-step])
        span += step
    new = np.flatnonzero(np.r_[True, where[1:] != where[:-1]])
    return new, np.r_[new[1:], len(where)] - 1, best[new]


def _pieces(ids: np.ndarray, texts: pa.Array, length: int, chunk: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of rows as (bytes, row of each document, start in the bytes, start in the document)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    flat = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        if offsets[row + 1] - offsets[row] > chunk:  # overlapping parts of one long document
            for a in range(0, int(offsets[row + 1] - offsets[row]) - length + 1, chunk):
                part = flat[offsets[row] + a:min(offsets[row] + a + chunk + length - 1, offsets[row + 1])]
                yield part, np.array([row]), np.array([0, len(part)]), np.array([a])
            row += 1
            continue
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1)
        yield (flat[offsets[row]:offsets[end]], np.arange(row, end), offsets[row:end + 1] - offsets[row],
               np.zeros(end - row, np.int64))
        row = end


def _runs(part: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchored runs of strings that lie within one document: document, first, last start, hash."""
    if len(part) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    first, last, h = anchors(part, length)
    doc = np.searchsorted(bounds, first, "right") - 1
    until = np.searchsorted(bounds, last, "right") - 1
    out = [(doc, first, np.minimum(last, bounds[doc + 1] - length), h)]
    more = np.flatnonzero(until > doc)  # a run over a border goes on in the next documents
    step = 1
    while more.size:
        d = doc[more] + step
        out.append((d, bounds[d], np.minimum(last[more], bounds[d + 1] - length), h[more]))
        more, step = more[until[more] > doc[more] + step], step + 1
    doc, first, last, h = (np.concatenate(x) for x in zip(*out))
    keep = first <= last
    return doc[keep], first[keep], last[keep], h[keep]


def _binary(texts: pa.ChunkedArray | pa.Array) -> pa.Array:
    out = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return out.cast(pa.binary()).fill_null(b"")


_PACKED = "part int, doc array<bigint>, at array<bigint>"


def _parts(buckets: int) -> int:
    """Parts of the documents; places are shorter than text, so fewer than buckets do."""
    return max(32, buckets // 2)


def _packed(parts: int, ids: np.ndarray, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part of the documents: their ids, and the values that belong to each, interleaved."""
    part = ids % parts
    order = np.argsort(part, kind="stable")
    full, count = np.unique(part, return_counts=True)
    ends = np.r_[0, np.cumsum(count)].astype(np.int32)
    flat = np.stack([v[order] for v in values], 1).astype(np.int64).ravel()
    yield pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(ids[order], pa.int64())),
         pa.ListArray.from_arrays(ends * len(values), pa.array(flat))], names=["part", "doc", "at"])


def _by_document(packed: DataFrame, values: int) -> DataFrame:
    """(doc_id, at): all values of each document, from rows of ``_packed``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        ids, at = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("doc", "at"))
        yield from _rows(ids, *at.reshape(-1, values).T)

    return packed.where("part is not null").groupBy("part").applyInArrow(gather, "doc_id bigint, at array<bigint>")


def _rows(ids: np.ndarray, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, array of values) of values interleaved as they belong together."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    new = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
    flat = np.stack([v[order] for v in values], 1).astype(np.int64).ravel()
    offsets = (np.r_[new, len(ids)] * len(values)).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(ids[new], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                                     names=["doc_id", "at"])


_SENT = "bucket int, hash array<bigint>, doc array<bigint>, at array<bigint>"


def _deal(buckets: int, bucket: np.ndarray, h: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
    full = np.flatnonzero(counts)
    ends = np.r_[offsets[full], offsets[-1]].astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (h.view(np.int64), doc, at)]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *lists], names=["bucket", "hash", "doc", "at"])


def shared_anchors(docs: DataFrame, length: int, buckets: int, chunk: int, hot: int) -> DataFrame:
    """Where documents have anchored runs whose hash another document has as well, packed.

    A row without a part lists hashes that occur in ``hot`` or more places.

    A hash that several documents of one batch have is settled there: all its places pass through
    marked, and one row tells the other batches.
    """
    parts = _parts(buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, places = [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), _binary(batch.column(1))
            for part, rows, bounds, start in _pieces(ids, texts, length, chunk):
                doc, first, _, h = _runs(part, bounds, length)
                if not len(h):
                    continue
                order = np.argsort(h, kind="stable")
                own, hs = ids[rows[doc[order]]], h[order]
                at = first[order] - bounds[doc[order]] + start[doc[order]]
                new = np.flatnonzero(np.r_[True, hs[1:] != hs[:-1]])
                sizes = np.diff(np.r_[new, len(hs)])
                many = np.repeat(np.minimum.reduceat(own, new) != np.maximum.reduceat(own, new), sizes)
                head = np.zeros(len(hs), bool)
                head[new] = True
                # a negative place counts those of a hash that more than one document has; the places go anywhere
                told = many & head
                bucket = np.where(many, at + own, (hs % np.uint64(buckets)).astype(np.int64)) % buckets
                waiting.append((np.r_[bucket, (hs[told] % np.uint64(buckets)).astype(np.int64)],
                                np.r_[np.where(many, np.uint64(0), hs), hs[told]], np.r_[own, own[told]],
                                np.r_[at, -np.repeat(sizes, sizes)[told]]))
                places += len(waiting[-1][0])
                if places >= SENT_PLACES:
                    yield _deal(buckets, *(np.concatenate(x) for x in zip(*waiting)))
                    waiting, places = [], 0
        if waiting:
            yield _deal(buckets, *(np.concatenate(x) for x in zip(*waiting)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        h, doc, at = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in (1, 2, 3))
        order = np.argsort(h, kind="stable")
        h, doc, at = h[order], doc[order], at[order]
        new = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
        many = (np.minimum.reduceat(doc, new) != np.maximum.reduceat(doc, new)) | (np.minimum.reduceat(at, new) < 0)
        keep = (np.repeat(many, np.diff(np.r_[new, len(h)])) | (h == 0)) & (at >= 0)
        yield from _packed(parts, doc[keep], at[keep])
        often = np.add.reduceat(np.where(at < 0, -at, 1), new) >= hot
        frequent = h[new[often & (h[new] != 0)]]
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int32()), *(pa.array([x], pa.list_(pa.int64())) for x in ([], frequent))],
                                         names=["part", "doc", "at"])

    sent = docs.select("doc_id", "text").mapInArrow(send, _SENT)
    return sent.groupBy("bucket").applyInArrow(meet, _PACKED)


_BLOCKS = "bucket int, doc array<bigint>, at array<int>, size array<smallint>, anchor array<bigint>, bytes binary"


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all pieces [start, start + size), one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def earlier_spans(marked: DataFrame, length: int, buckets: int, chunk: int, frequent: np.ndarray) -> DataFrame:
    """Begin and end, in turn, of bytes that an earlier document holds, packed.

    ``marked`` has doc_id, text and the places from ``shared_anchors``; ``frequent`` its hot hashes, sorted.
    """
    parts = _parts(buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), _binary(batch.column(1))
            wanted = batch.column(2)
            for part, rows, bounds, start in _pieces(ids, texts, length, chunk):
                doc, first, last, h = _runs(part, bounds, length)
                if not len(h):
                    continue
                place = first - bounds[doc] + start[doc]
                marks = wanted.take(pa.array(rows))
                row = np.repeat(np.arange(len(rows)), np.diff(marks.offsets.to_numpy()))
                limit = np.int64(int(place.max()) + 2)
                marked_at = np.minimum(marks.flatten().to_numpy(zero_copy_only=False), limit - 1)
                take = np.isin(doc * limit + place, row * limit + marked_at)
                doc, first, h, place, size = doc[take], first[take], h[take], place[take], (last - first)[take] + length
                if not len(h):
                    continue
                whole = PrefixHashes(part)
                single = _among(h, frequent)
                n = np.where(single, size - length + 1, 1)
                of = np.repeat(np.arange(len(n)), n)
                step = _flat(np.zeros(len(n), np.int64), n)
                doc, first, place = doc[of], first[of] + step, place[of] + step
                size = np.where(single, length, size)[of]
                h = np.where(single[of], whole.value(first, length), h[of])
                own = ids[rows[doc]]
                key = whole.value(first, size)
                order = np.lexsort((own, size, key, h))
                same = np.r_[False, (h[order][1:] == h[order][:-1]) & (key[order][1:] == key[order][:-1])
                             & (size[order][1:] == size[order][:-1])]
                # the earliest document's blocks go on; later ones follow it without their bytes
                head = np.flatnonzero(~same)[np.cumsum(~same) - 1]
                late = own[order] > own[order][head]
                pairs = np.flatnonzero(late)
                a, b, n = first[order][pairs], first[order][head][pairs], size[order][pairs]
                equal = np.ones(len(pairs), bool)
                if len(pairs):
                    differs = part[_flat(a, n)] != part[_flat(b, n)]
                    equal = np.add.reduceat(differs, np.r_[0, np.cumsum(n)[:-1]]) == 0
                late[pairs] = equal
                done, go = order[late], order[~late]
                bucket = (h[go] % np.uint64(buckets)).astype(np.int64)
                by_bucket = np.argsort(bucket, kind="stable")
                x = go[by_bucket]
                waiting.append((bucket[by_bucket], own[x], place[x], size[x], h[x], part[_flat(first[x], size[x])]))
                held += len(waiting[-1][-1])
                if held >= SENT_BYTES:
                    yield _block_rows(waiting)
                    waiting, held = [], 0
                if len(done):
                    yield _settled_row(int(own[done[0]] % buckets), own[done], place[done], size[done])
        if waiting:
            yield _block_rows(waiting)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, begin, end, blocks = [], [], [], []
        for batch in batches:
            settled = pc.equal(pc.list_value_length(batch.column(4)), 0)
            for rows, out in ((batch.filter(settled), None), (batch.filter(pc.invert(settled)), blocks)):
                doc, at, size, h = (rows.column(c).flatten().to_numpy(zero_copy_only=False) for c in (1, 2, 3, 4))
                at, size = at.astype(np.int64), size.astype(np.int64)
                if out is None:
                    ids.append(doc), begin.append(at), end.append(at + size)
                elif len(h):
                    out.append((doc, at, size, h, _bytes(rows.column(5))))
        if blocks:
            found = _earlier(*(np.concatenate(x) for x in zip(*blocks)), length)
            ids.append(found[0]), begin.append(found[1]), end.append(found[2])
        yield from _packed(parts, *(np.concatenate(x) for x in (ids, begin, end)))

    sent = marked.select("doc_id", "text", "at").mapInArrow(send, _BLOCKS)
    return sent.groupBy("bucket").applyInArrow(meet, _PACKED)


def _among(h: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the ``known``, which are sorted."""
    if not len(known):
        return np.zeros(len(h), bool)
    return known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h


def _bytes(column: pa.Array) -> np.ndarray:
    """All bytes of a binary column, one value after another."""
    ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]


def _block_rows(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each bucket, from pieces whose blocks (bucket, document, place, size, anchor) and bytes are in bucket order."""
    bucket, doc, at, size, h = (np.concatenate([piece[i] for piece in waiting]) for i in range(5))
    order = np.argsort(bucket, kind="stable")
    full, count = np.unique(bucket, return_counts=True)
    ends = np.r_[0, np.cumsum(count)].astype(np.int32)
    cuts = []
    for piece in waiting:
        reach = np.r_[0, np.cumsum(piece[3])]
        cuts.append(reach[np.searchsorted(piece[0], np.r_[full, full[-1:] + 1])])
    data = [b"".join(piece[5][cut[i]:cut[i + 1]] for piece, cut in zip(waiting, cuts)) for i in range(len(full))]
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (doc, at.astype(np.int32), size.astype(np.int16), h.view(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *lists, pa.array(data, pa.binary())],
                                      names=["bucket", "doc", "at", "size", "anchor", "bytes"])


def _settled_row(bucket: int, doc: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Blocks known to be copies, which need neither anchor nor bytes."""
    lists = [pa.array([x], pa.list_(t)) for x, t in ((doc, pa.int64()), (at.astype(np.int32), pa.int32()), (size.astype(np.int16), pa.int16()),
                                                     (np.zeros(0, np.int64), pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *lists, pa.array([b""], pa.binary())],
                                      names=["bucket", "doc", "at", "size", "anchor", "bytes"])


def _earlier(doc, at, size, anchor, data, length: int, base: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and byte ranges, of the given blocks, that a smaller document id has as well."""
    start = np.cumsum(size) - size
    whole = PrefixHashes(data, BASES[base])
    key = whole.value(start, size)
    order = np.lexsort((doc, size, key, anchor))
    doc, at, size, anchor, start, key = (x[order] for x in (doc, at, size, anchor, start, key))
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]) | (size[1:] != size[:-1])]
    head = np.flatnonzero(new)
    kind = np.cumsum(new) - 1
    again = np.flatnonzero(~new)
    if (data[_flat(start[again], size[again])] != data[_flat(start[head[kind[again]]], size[again])]).any():
        return _earlier(doc, at, size, anchor, *_gathered(data, start, size), length, base + 1)
    late = doc > doc[head[kind]]
    out = [(doc[late], at[late], at[late] + size[late])]
    # distinct blocks with a common anchor: sort their suffixes
    group = np.cumsum(np.r_[True, anchor[head][1:] != anchor[head][:-1]]) - 1
    open_ = np.flatnonzero(np.bincount(group)[group] > 1)
    n = size[head[open_]] - length + 1
    suffix, of = _flat(start[head[open_]], n), np.repeat(open_, n)
    if len(suffix):
        # suffixes with a common anchor and other first bytes need no comparison
        word = data[suffix[:, None] + np.arange(min(8, length))]
        word = np.pad(word, ((0, 0), (0, 8 - word.shape[1]))).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, group[of]))
        alike = np.cumsum(np.r_[True, (np.diff(group[of][order]) != 0) | (word[order][1:] != word[order][:-1])])
        suffix, of = suffix[order], of[order]
        order = sort_suffixes(whole, suffix, alike, length)
        suffix, of = suffix[order], of[order]
        tie = (group[of[1:]] == group[of[:-1]]) & whole.same(suffix[1:], suffix[:-1], np.full(len(suffix) - 1, length))
        i = np.flatnonzero(tie)
        for part in np.array_split(i, len(i) // 200_000 + 1):
            if (data[suffix[part, None] + np.arange(length)] != data[suffix[part + 1, None] + np.arange(length)]).any():
                return _earlier(doc, at, size, anchor, *_gathered(data, start, size), length, base + 1)
        same = np.flatnonzero(np.r_[True, ~tie])
        earliest = np.repeat(np.minimum.reduceat(doc[head[of]], same), np.diff(np.r_[same, len(of)]))
        hit = earliest < doc[head[of]]
        of, offset = of[hit], suffix[hit] - start[head[of[hit]]]
        order = np.lexsort((offset, of))
        of, offset = of[order], offset[order]
        if len(of):
            new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (offset[1:] != offset[:-1] + 1)])
            kinds, begin, end = of[new], offset[new], offset[np.r_[new[1:], len(of)] - 1] + length
            # every place where the earliest document has the block
            holders = np.flatnonzero(~late)
            a, b = np.searchsorted(kind[holders], kinds), np.searchsorted(kind[holders], kinds, "right")
            place, which = holders[_flat(a, b - a)], np.repeat(np.arange(len(kinds)), b - a)
            out.append((doc[place], at[place] + begin[which], at[place] + end[which]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray]:
    return (data[_flat(start, size)],)


def _merged(at: np.ndarray | None) -> np.ndarray:
    """Sorted, disjoint (begin, end) rows that cover what the given ones cover."""
    spans = np.asarray([] if at is None else at, np.int64).reshape(-1, 2)
    if len(spans) < 2:
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.r_[new[1:], len(spans)] - 1]], 1)


def removable_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, at) for each document with bytes to remove: begins and ends in turn, perhaps overlapping.

    ``docs`` needs doc_id (unique, not null) and text; other columns are ignored. A null text counts
    as empty. Texts shorter than ``length`` neither lose nor take anything.
    """
    scratch = Scratch(spark, "repeated-strings")
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(32, size // (4 << 20))
    hot = max(HOT, size // MOST_HOT)
    shared = scratch.write(shared_anchors(docs, length, buckets, chunk, hot), "anchors")
    frequent = shared.where("part is null").select(F.explode("at").alias("h")).toPandas()["h"].to_numpy(np.int64)
    frequent = np.sort(frequent.view(np.uint64))
    marked = docs.join(_by_document(shared, 1), "doc_id")
    return _by_document(scratch.write(earlier_spans(marked, length, buckets, chunk, frequent), "spans"), 2)


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, chunk: int = CHUNK) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``spans`` (begin and end of the removed ones)."""
    spans = removable_spans(spark, docs, length, chunk)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(1), batch.column(2)
            for row in range(0, batch.num_rows, 500):
                ids, kept, removed = [], [], []
                for i in range(row, min(row + 500, batch.num_rows)):
                    data = (texts[i].as_py() or "").encode()
                    spans = _merged(at[i].values.to_numpy(zero_copy_only=False) if at[i].is_valid else None)
                    edges = [0, *spans.ravel().tolist(), len(data)]
                    ids.append(batch.column(0)[i].as_py())
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append(spans.ravel())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(kept, pa.binary()),
                                                  pa.array(removed, pa.list_(pa.int64()))], names=["doc_id", "kept", "spans"])

    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id bigint, kept binary, spans array<bigint>"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its length, and what is left after removing 50-byte strings of earlier documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    gone = "aggregate(sequence(1, cast(size(spans) / 2 as int)), 0L, (n, i) -> n + spans[2 * i - 1] - spans[2 * i - 2])"
    removed = F.when(F.size("spans") > 0, F.expr(gone)).otherwise(F.lit(0).cast("bigint"))
    return remove_repeats(spark, docs).select(
        "doc_id", (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
        (F.size("spans") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, chunk: int = CHUNK) -> DataFrame:
    """``docs`` with each text cut to what no earlier document holds; emptied documents go.

    A cut can split a character of several bytes; what is left of such a character goes too.
    """
    kept = remove_repeats(spark, docs, length).select("doc_id", F.col("kept").alias("_kept"), F.size("spans").alias("_cuts"))
    left = F.regexp_replace(F.make_valid_utf8(F.col("_kept").cast("string")), "\ufffd", "")
    return (docs.join(kept, "doc_id").withColumn("text", F.when(F.col("_cuts") == 0, F.col("text")).otherwise(left))
            .where((F.col("_cuts") == 0) | (F.trim("text") != "")).select(*docs.columns))
