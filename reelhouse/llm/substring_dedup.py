"""Remove passages that an earlier document already has, with suffix automata of the reference texts.

Comparing every document with every automaton would square the work, so
fingerprints first find where to look: each window of words is hashed, windows
meet by hash, and a window whose hash an earlier document has names the
earliest such document as its reference.  Reference texts are then dealt out in
shards; each shard turns one text at a time into a suffix automaton of its
words and streams the passages that point to it for matching statistics: the
longest match that ends at each word.  Only words inside a match of at least
the threshold are removed, so a fingerprint collision removes nothing.

A reference that very many passages point to is copied to several shards, and
repeats inside one block of documents are settled there: at most one document
per block and window is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored
from reelhouse.llm.word_arrays import WordHasher, mix, text_blocks, window_hashes, word_ends

PASSAGES_PER_SHARD = 2_000
#: Texts are hashed in parts of about ``PART_BYTES`` and sent on in blocks of about ``BLOCK_BYTES``.
PART_BYTES = 1 << 19
BLOCK_BYTES = 1 << 22
_PACKED = "bucket int, settled boolean, docs binary, counts binary, windows binary, values binary"
_CLAIMS = "doc_id long, refs array<long>, counts binary, windows binary"
_ITEMS = "ref long, doc_id long, first int, text string"


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers stored byte plane by byte plane; the mostly empty high planes compress to almost nothing."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal neighbours."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(values)))


def _packed(bucket: np.ndarray, settled: bool, docs: np.ndarray, windows: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows of documents, each with a value, as one row per bucket."""
    order = np.lexsort((windows, docs, bucket))
    bucket, docs, windows, values = bucket[order], docs[order], windows[order].astype(np.int64), values[order]
    for a, n in zip(*_runs(bucket), strict=True):
        own = slice(a, a + n)
        at, counts = _runs(docs[own])
        steps = np.diff(windows[own], prepend=0)
        steps[at] = windows[own][at]
        row = {"bucket": pa.array([bucket[a]], pa.int32()), "settled": [settled], "docs": [docs[own][at].astype("<i8").tobytes()]}
        row |= {"counts": [_planes(counts)], "windows": [_planes(steps)], "values": [values[own].astype("<i8").tobytes()]}
        yield pa.RecordBatch.from_pydict(row)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, windows and values of a packed row."""
    counts, steps = _unplanes(row["counts"]), _unplanes(row["windows"])
    total, begin = np.cumsum(steps), np.cumsum(counts) - counts
    windows = total - np.repeat(total[begin] - steps[begin], counts)
    return np.repeat(np.frombuffer(row["docs"], "<i8"), counts), windows.astype(np.int32), np.frombuffer(row["values"], "<i8")


def _entries(size: int, buckets: int):
    """Deal each window's hash to its bucket, packed per block.

    A window that an earlier document of the same block has is settled there: it carries that document in place of its hash.
    """

    def hashed(hasher: WordHasher, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        words, _, first = hasher(data, offsets)
        hashes, at = window_hashes(words, first, size)
        text = np.searchsorted(first, at, "right") - 1
        return hashes, ids[text], (at - first[text]).astype(np.int32)

    def dealt(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, docs, windows = (np.concatenate(c) for c in zip(*parts, strict=True))
        if not len(hashes):
            return
        earliest = _earliest(hashes, docs)
        settled, open_ = earliest < docs, earliest == docs
        if settled.any():
            somewhere = np.full(settled.sum(), docs[0] % buckets)
            yield from _packed(somewhere, True, docs[settled], windows[settled], earliest[settled])
        bucket = (hashes[open_] >> np.uint64(32)) % np.uint64(buckets)
        yield from _packed(bucket, False, docs[open_], windows[open_], hashes[open_].view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = WordHasher(room=PART_BYTES), [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, data, offsets in text_blocks(batch.column(1), PART_BYTES):
                parts.append(hashed(hasher, ids[start:], data, offsets))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield from dealt(parts)
                    parts, held = [], 0
        if parts:
            yield from dealt(parts)

    return run


def _earliest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window the first document that has its hash."""
    order = np.argsort(hashes)
    begin, n = _runs(hashes[order])
    earliest = np.empty_like(docs)
    earliest[order] = np.repeat(np.minimum.reduceat(docs[order], begin), n)
    return earliest


def _meet(buckets: int):
    """Find the earliest document of each window hash of a bucket; what later documents have of it is dealt out by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, claims = [], []
        for batch in batches:
            for row in batch.to_pylist():
                (claims if row["settled"] else parts).append(_unpacked(row))
        if parts:
            docs, windows, hashes = (np.concatenate(c) for c in zip(*parts, strict=True))
            del parts
            earliest = _earliest(hashes, docs)
            later = np.flatnonzero(earliest < docs)
            claims.append((docs[later], windows[later], earliest[later]))
            del docs, windows, hashes, earliest
        if claims:
            docs, windows, refs = (np.concatenate(c) for c in zip(*claims, strict=True))
            yield from _packed(mix(docs.astype(np.uint64)) % np.uint64(buckets), True, docs, windows, refs)

    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: which windows an earlier document has, and the earliest such document."""
    parts = [_unpacked(row) for batch in batches for row in batch.to_pylist()]
    if not parts:
        return
    docs, windows, refs = (np.concatenate(c) for c in zip(*parts, strict=True))
    del parts
    order = np.lexsort((windows, docs))
    docs, refs, windows = docs[order], refs[order], windows[order].astype(np.int64)
    kinds = pa.schema([("doc_id", pa.int64()), ("refs", pa.list_(pa.int64())), ("counts", pa.binary()), ("windows", pa.binary())])
    rows: list[dict] = []
    for a, n in zip(*_runs(docs), strict=True):
        at, counts = _runs(refs[a : a + n])
        steps = np.diff(windows[a : a + n], prepend=0)
        rows.append({"doc_id": docs[a], "refs": refs[a : a + n][at], "counts": _planes(counts), "windows": _planes(steps)})
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, kinds)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, kinds)


def _passages(size: int):
    """Cut the claimed passages, and the whole text of each document that others point to, out of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, claims, cited = batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for start, data, offsets in text_blocks(batch.column(1)):
                _, begins, first = hasher(data, offsets)
                ends, raw = word_ends(data, offsets), data.tobytes()
                rows = []
                for i in range(len(offsets) - 1):
                    doc, own = ids[start + i], claims[start + i]
                    if cited[start + i]:
                        rows.append((doc, None, 0, raw[offsets[i] : offsets[i + 1]].decode()))
                    if not own:
                        continue
                    refs = np.repeat(np.array(own["refs"], np.int64), _unplanes(own["counts"]))
                    windows = np.cumsum(_unplanes(own["windows"]))
                    breaks = np.flatnonzero((np.diff(windows) != 1) | (np.diff(refs) != 0)) + 1
                    for a, b in zip(np.append(0, breaks), np.append(breaks, len(windows)), strict=True):
                        x, y = first[i] + windows[a], first[i] + windows[b - 1] + size - 1
                        rows.append((int(refs[a]), doc, int(windows[a]), raw[begins[x] : ends[y]].decode()))
                if rows:
                    columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.string()), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["ref", "doc_id", "first", "text"])

    return run


class SuffixAutomaton:
    """All word runs of one text; ``matches`` gives the longest one that ends at each word of another."""

    def __init__(self, words: list[bytes]):
        self.arcs: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        arcs, link, length, last = self.arcs, self.link, self.length, 0
        for word in words:
            new = len(arcs)
            arcs.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and word not in arcs[p]:
                arcs[p][word] = new
                p = link[p]
            if p >= 0:
                q = arcs[p][word]
                if length[p] + 1 != length[q]:
                    copy = len(arcs)
                    arcs.append(dict(arcs[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and arcs[p].get(word) == q:
                        arcs[p][word] = copy
                        p = link[p]
                    link[q] = copy
                    q = copy
                link[new] = q
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        arcs, link, length = self.arcs, self.link, self.length
        state = size = 0
        found = []
        for word in words:
            while state and word not in arcs[state]:
                state = link[state]
                size = length[state]
            if word in arcs[state]:
                state = arcs[state][word]
                size += 1
            found.append(size)
        return found


def _covered(matches: list[int], size: int) -> list[tuple[int, int]]:
    """Maximal spans of words (from, to) that lie in matches of at least ``size`` words."""
    spans: list[tuple[int, int]] = []
    for end, n in enumerate(matches, 1):
        if n >= size:
            begin = end - n
            while spans and spans[-1][1] >= begin:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, end))
    return spans


def _confirm(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, known = None, None, {}
        for batch in batches:
            rows = []
            for ref, doc, first, text in zip(*(batch.column(k).to_pylist() for k in ("ref", "doc_id", "first", "text")), strict=True):
                if doc is None:
                    current, automaton, known = ref, SuffixAutomaton(text.encode().split()), {}
                elif ref == current:
                    if text not in known:
                        known = known if len(known) < 1000 else {}
                        known[text] = _covered(automaton.matches(text.encode().split()), size)
                    rows += [(doc, first + a, first + b) for a, b in known[text]]
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "begin", "end"])

    return run


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for s in spans or ():
                keep[s["begin"] : s["end"]] = False
            kept = text if text is None or keep.all() else b" ".join(np.array(words, object)[keep]).decode()
            digest = hashlib.sha256(b" ".join(words if keep.all() else [kept.encode()])).hexdigest()
            rows.append((doc, len(words), int((~keep).sum()), digest, kept))
        for at in range(0, len(rows), 1000):
            columns = zip(zip(*rows[at : at + 1000], strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Drop every word covered by ``size`` consecutive words that also occur in a document with a smaller id.

    ``docs`` has ``doc_id`` (never null, no value twice) and ``text``; other columns are ignored.  Returns per document ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and the remaining ``text``, which is the
    text itself where nothing was removed.  Null texts stay null and count as no words.
    """
    docs = docs.select("doc_id", "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = docs.mapInArrow(_entries(size, buckets), _PACKED).repartitionById(buckets, "bucket")
    found = entries.mapInArrow(_meet(buckets), _PACKED).repartitionById(buckets, "bucket")
    claims = stored(found.mapInArrow(_gather, _CLAIMS), "claims")
    own = claims.select("doc_id", F.struct("refs", "counts", "windows").alias("claims"))
    cited = claims.select(F.explode("refs").alias("doc_id")).distinct().withColumn("cited", F.lit(True))
    marked = docs.join(own.join(cited, "doc_id", "full"), "doc_id").select("doc_id", "text", "claims", "cited")
    items = stored(marked.mapInArrow(_passages(size), _ITEMS), "passages")
    passages, texts = items.where("doc_id is not null"), items.where("doc_id is null")
    shards = passages.groupBy("ref").agg(F.ceil(F.count("*") / PASSAGES_PER_SHARD).cast("int").alias("shards"))
    copies = texts.join(shards, "ref").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    dealt = passages.join(shards, "ref").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.col("shards")).cast("int"))
    sharded = copies.unionByName(dealt).repartition("ref", "shard").sortWithinPartitions("ref", "shard", F.col("doc_id").asc_nulls_first())
    spans = stored(sharded.select("ref", "doc_id", "first", "text").mapInArrow(_confirm(size), "doc_id long, begin int, end int"), "spans")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _remaining, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    )
