"""Pack tokenised documents into fixed-length training sequences.

Only the number of pieces of each length reaches the driver, at most one row
per possible length.  There the instance is first shrunk by Martello and Toth's
dominance rule: where some longest piece has a companion set that is at least
as good as any other set it could share a sequence with, the two are fixed
together for good.  Best-fit decreasing places the remainder.  Both work on
whole runs of equal lengths, so their cost does not depend on the corpus, and
they return a slot table that Spark joins with the numbered pieces.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored

SALTS = 64
CACHED_WORDS = 1 << 19
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers.

    Takes a ``tokenizers`` file that reads text in lower case, splits by a pattern that never spans white space and keeps
    letters together, and then merges bytes.  So each distinct word is split, and each distinct piece merged, only once;
    the memory for known words is bounded.  Texts that hold an added token, such as an end mark, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.added = [(t.content, t.normalized) for t in self.whole.get_added_tokens_decoder().values()]
        self.merger = Tokenizer.from_file(path)
        self.merger.encode_special_tokens = True
        split, _ = json.loads(self.merger.to_str())["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.normal = self.whole.normalizer.normalize_str
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}

    def _lowered(self, words: list[str]) -> list[str]:
        """The words as the tokenizer reads them."""
        odd = [w for w in words if not w.isascii()]
        # One call for all words, unless one of them holds the character that parts them here.
        read = self.normal("\0".join(odd)).split("\0")
        if len(read) != len(odd):
            read = map(self.normal, odd)
        read = iter(read)
        return [w.lower() if w.isascii() else next(read) for w in words]

    def _learn(self, words: list[str]) -> None:
        """Find the tokens of new words."""
        lowered, merged = self._lowered(words), self.merged
        several = {low: self.pieces(low) for low in lowered if not (low.isascii() and low.isalpha())}
        new = {low for low in lowered if low not in several}
        new.update(p for pieces in several.values() for p in pieces)
        new = list(new - merged.keys())
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            found = [got.ids for got in self.merger.encode_batch_fast(some, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            tokens = np.fromiter(chain.from_iterable(found), "<u4", sizes.sum()).tobytes()
            ends = (4 * np.cumsum(sizes)).tolist()
            merged.update((piece, tokens[a:b]) for piece, a, b in zip(some, [0, *ends], ends, strict=False))
        for word, low in zip(words, lowered, strict=True):
            self.known[word] = b"".join([merged[p] for p in several[low]]) if low in several else merged[low]
        if len(merged) > CACHED_WORDS:
            self.merged = {}

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The tokens of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        marked = np.zeros(len(texts), bool)
        for token, any_case in self.added:
            marked |= pc.match_substring(texts, token, ignore_case=any_case).to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(pc.if_else(pa.array(marked), "", texts))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        fresh = [w for w in distinct if w not in self.known]
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known, fresh = {}, distinct
        self._learn(fresh)
        found = [self.known[w] for w in distinct]
        # Tokens of the distinct words lie in one array; every word of the texts takes its run from there.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        runs = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word])
        tokens = np.frombuffer(b"".join(found), "<u4")[runs + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy()]
        out = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for at in np.flatnonzero(marked).tolist():
            out[at] = np.array(self.whole.encode(texts[at].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return out


def _cut(tokenizer_path: str, limit: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, end = WordTokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at in range(0, len(ids), 500):
                rows = []
                for doc, data in zip(ids[at : at + 500], tokens(batch.column(1).slice(at, 500)), strict=True):
                    data += end
                    for piece, start in enumerate(range(0, len(data), 4 * limit)):
                        part = data[start : start + 4 * limit]
                        rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _reduce(counts: dict[int, int], limit: int) -> tuple[dict[int, int], list[tuple[int, int, int]]]:
    """Fix dominating sets: the lengths left over, and (longer, shorter or 0, how many sequences).

    For the longest piece, let ``k`` be the longest companion that fits.  The pair dominates every other choice
    if it fills the sequence or if no two pieces fit beside the longest one.  A piece that nothing fits beside stands alone.
    """
    left, fixed = dict(counts), []
    lengths = sorted(left)
    for long in sorted(left, reverse=True):
        while left.get(long):
            at = bisect.bisect_right(lengths, limit - long) - 1
            while at >= 0 and left[lengths[at]] - (lengths[at] == long) <= 0:
                at -= 1
            if at < 0:
                fixed.append((long, 0, left[long]))
                left[long] = 0
                break
            mate, room = lengths[at], limit - long
            small = next(n for n in lengths if left[n] - (n == long) > 0)
            second = small if left[small] - (small == long) > 1 else next((n for n in lengths if n > small and left[n] - (n == long) > 0), limit)
            if mate != room and small + second <= room:
                break
            pairs = left[long] // 2 if mate == long else min(left[long], left[mate])
            fixed.append((long, mate, pairs))
            left[long] -= pairs
            left[mate] -= pairs
    return {n: c for n, c in left.items() if c}, fixed


def plan_slots(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, how many, first sequence, offset).

    ``counts`` has the number of pieces by length, 1 to ``limit``.  The piece of rank ``first rank + i`` goes to
    sequence ``first sequence + i`` at ``offset``.  Deterministic.
    """
    left, fixed = _reduce(counts, limit)
    slots, ranks, sequences = [], dict.fromkeys(counts, 0), 0

    def put(length: int, many: int, sequence: int, offset: int) -> None:
        slots.append((length, ranks[length], many, sequence, offset))
        ranks[length] += many

    for long, mate, many in fixed:
        put(long, many, sequences, 0)
        if mate:
            put(mate, many, sequences, long)
        sequences += many
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    rooms: list[int] = []
    for length in sorted(left, reverse=True):
        many = left[length]
        while many:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, size = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
                used = min(size, many)
                if used < size:
                    if room not in open_runs:
                        open_runs[room] = []
                        bisect.insort(rooms, room)
                    open_runs[room].append((first + used, size - used))
            else:
                fit = limit // length
                room, first, used = limit, sequences, -(-many // fit)
                sequences += used
            put(length, used, first, limit - room)
            many -= used
            if room - length:
                if room - length not in open_runs:
                    open_runs[room - length] = []
                    bisect.insort(rooms, room - length)
                open_runs[room - length].append((first, used))
    return slots


def pack(pieces: DataFrame, limit: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` from 1 to ``limit``)."""
    spark = pieces.sparkSession
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    groups = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, limit), "length long, first long, many long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # Equal lengths are numbered in salted groups, so that one very common length is not one task's work.
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("own", own).join(F.broadcast(groups), ["length", "salt"]).withColumn("rank", F.col("own") + F.col("base"))
    place = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("many"))
    placed = ranked.join(F.broadcast(slots.withColumnRenamed("length", "size")), (F.col("length") == F.col("size")) & place)
    return placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first")).drop(
        "salt", "own", "base", "rank", "size", "first", "many", "sequence"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``text``, end each document with ``end_id``, cut those over ``limit`` tokens, and pack all pieces.

    ``tokenizer_path`` names a ``tokenizers`` file that every executor can read; it must split texts at white space.
    A null or empty text is the end token alone.  Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``offset``, ``sequence_id``.  Columns other than ``doc_id`` (never null) and ``text`` are ignored.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, limit, end_id), _PIECES)
    return pack(stored(pieces, "pieces"), limit)
