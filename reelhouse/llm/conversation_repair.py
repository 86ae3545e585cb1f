"""Repair of conversations whose turns are lost, empty, repeated, cut short or given to the wrong speaker.

A training conversation reads: at most one system turn, then user and assistant
in turn, ending with the assistant.  Each row is kept, given another role or
deleted, and empty turns may be inserted; the cheapest such edits win.

A path of edits has one whole number as its weight.  Its high digits are the
cost.  Its low digits spell the edits' initials from left to right in fixed
width, zeros after the end, so that among equal costs the smaller number is the
first in ASCII order.  The minimum over a small graph of (rows read, last role)
then decides cost and order at once.

Conversations are read as sorted streams.  After every ``BLOCK`` rows at most four
paths are left; their order takes the place of the digits behind them, and their
text goes into running hashes, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows settled at once.
BLOCK = 64
#: The edits in ASCII order; 0 is the padding after the last one.
EDITS = "0DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5
SPACES = " \t\n\x0b\f\r"

#: What may follow the last role left standing ("" before the first), by initial.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_DIGITS = 3
_WIDTH = _DIGITS * (2 * BLOCK + 1)
_ORDER = 3

REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _put(weight: int, used: int, edit: int, extra: int = 0) -> int:
    """The weight with one more edit, ``used`` letters after the start of the block."""
    return weight + ((COST[edit] + extra) << (_WIDTH + _ORDER)) + (edit << (_WIDTH - _DIGITS * (used + 1)))


@lru_cache(maxsize=4096)
def cheapest(rows: str, paths: tuple[tuple[str, int], ...], last: bool) -> tuple[tuple[str, int, str, str], ...]:
    """Lightest paths through a block of rows: last role, weight, role before the block, edits in the block.

    ``rows`` has two characters a row: the role's initial and its fault (``-``, ``x`` for
    one that must go, ``t`` for text cut short).  ``paths`` are the last roles and weights
    before the block.  One insertion between two rows is enough: two inserted neighbours
    could both be left out, or a lone system turn deleted, for less.  After the ``last`` block only
    complete conversations count.
    """
    reached = {role: (weight, 0, role) for role, weight in paths}

    def offer(found: dict, role: str, path: tuple[int, int, str]) -> None:
        if role not in found or path[0] < found[role][0]:
            found[role] = path

    def with_insertions(found: dict) -> dict:
        more = dict(found)
        for role, (weight, used, start) in found.items():
            offer(more, NEXT[role][-1], (_put(weight, used, INSERT), used + 1, start))
        return more

    for at in range(0, len(rows), 2):
        initial, fault = rows[at], rows[at + 1]
        extra, found = CUT_SHORT * (fault == "t"), {}
        for role, (weight, used, start) in with_insertions(reached).items():
            offer(found, role, (_put(weight, used, DELETE), used + 1, start))
            if fault != "x":
                offer(found, NEXT[role][-1], (_put(weight, used, REROLE, extra), used + 1, start))
                if initial in NEXT[role]:
                    offer(found, initial, (_put(weight, used, KEEP, extra), used + 1, start))
        reached = found
    if last:
        whole = {role: path for role, path in with_insertions(reached).items() if role in ("", "a")}
        reached = dict([min(whole.items(), key=lambda item: item[1][0])])
    spell = lambda weight, used: "".join(EDITS[weight >> (_WIDTH - _DIGITS * (i + 1)) & 7] for i in range(used))
    return tuple((role, weight, start, spell(weight, used)) for role, (weight, used, start) in reached.items())


@dataclass
class _Path:
    """A way through the rows so far: its edits, and the hash of the repaired turns."""

    edits: tuple = ()
    digest: object = field(default_factory=hashlib.sha256)
    empty: bool = True

    def followed_by(self, role: str, edits: str, turns: list[tuple[str, str]]) -> _Path:
        digest, empty, left = self.digest.copy(), self.empty, iter(turns)
        for edit in edits:
            own, text = ("", "") if edit == "I" else next(left)
            if edit == "D":
                continue
            role = own[:1] if edit == "K" else NEXT[role][-1]
            name = own if edit == "K" else "user" if role == "u" else "assistant"
            digest.update(f"{'' if empty else chr(10)}{name}:{text}".encode())
            empty = False
        return _Path((self.edits, edits), digest, empty)

    def audit(self) -> str:
        parts, edits = [], self.edits
        while edits:
            edits, part = edits
            parts.append(part)
        return "".join(reversed(parts))


class _Conversation:
    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"b": 0, "d": 0, "t": 0, "-": 0}
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.before = None
        self.rows, self.texts = [], []
        self.paths = {"": (0, _Path())}

    def add(self, turn: int | None, initial: str, fault: str, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if len(self.rows) == BLOCK:
            self._settle(last=False)
        self.rows.append((initial or " ") + ("x" if fault in "bd" else fault))
        self.texts.append((role, text))

    def _settle(self, last: bool) -> None:
        before = tuple((role, weight) for role, (weight, _) in self.paths.items())
        found = cheapest("".join(self.rows), before, last)
        low = (1 << (_WIDTH + _ORDER)) - 1
        ranked = sorted(found, key=lambda path: path[1] & low)
        self.paths = {
            role: ((weight >> (_WIDTH + _ORDER) << _ORDER | rank) << _WIDTH, self.paths[start][1].followed_by(start, edits, self.texts))
            for rank, (role, weight, start, edits) in enumerate(ranked)
        }
        self.rows, self.texts = [], []

    def result(self) -> tuple:
        self._settle(last=True)
        ((weight, path),) = self.paths.values()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = (gaps, self.faults["b"], self.faults["d"], self.faults["t"], self.illegal, weight >> (_WIDTH + _ORDER))
        return (self.conv_id, *counts, path.audit(), path.digest.hexdigest())


def _settle_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
    current, done = None, []
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                done += [current.result()] if current else []
                current = _Conversation(conv_id)
            current.add(*row)
        if len(done) >= 1000:
            yield as_batch(done)
            done = []
    if current:
        yield as_batch([*done, current.result()])


def _plain(rows: DataFrame) -> DataFrame:
    """The four columns read, with a role or text that is null as one space."""
    filled = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``conv_id``: ``gaps`` (turn numbers missing between the first and the
    last), rows that are ``blank``, a ``duplicate`` of an earlier turn or ``truncated`` (counted under the
    first that holds), ``illegal`` neighbours by role, and the repair: its ``cost``, its edits as
    ``audit`` (Keep, Rerole, Delete, Insert) and ``repaired_sha256`` of the repaired ``role:text`` lines.

    Turns are read in order, nulls first, equal numbers by role and text.  A null role or text is one space,
    a null ``conv_id`` a conversation of its own.  Other columns are ignored; no rows give no rows.
    The hash runs over the whole conversation in order, so each conversation is one task's stream, sorted on disk where it is long.
    """
    kept = F.rtrim(F.col("text"), F.lit(SPACES))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(kept == "", "b").when(F.col("copy") > 1, "d").when(~F.substring(kept, -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    )
    dealt = _plain(rows).repartition("conv_id").withColumn("copy", F.row_number().over(copies))
    ordered = dealt.sortWithinPartitions("conv_id", *_order(), "copy")
    columns = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "role", "text")
    return columns.mapInArrow(_settle_sorted, REPAIRS)


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` (from 0), ``role``, ``text``, by the edits that ``plan_repairs`` found."""
    in_order = Window.partitionBy("conv_id").orderBy(*_order())
    numbered = _plain(rows).withColumn("row", F.row_number().over(in_order)).drop("turn")
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.withColumn("row", F.when(F.col("edit") != "I", F.count(F.when(F.col("edit") != "I", 1)).over(so_far)))
    left, right = edits.alias("e"), numbered.alias("r")
    same = F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.row") == F.col("r.row"))
    turns = left.join(right, same, "left").where("edit <> 'D'").select("e.conv_id", "at", "edit", "role", "text")
    turns = turns.withColumn("turn", F.row_number().over(so_far) - 1)
    opening = F.max(F.when((F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(so_far)
    speaker = F.when((F.col("turn") - opening) % 2 == 0, "user").otherwise("assistant")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(speaker)
    return turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
