"""Per-user ordered computations that stay balanced when one user is huge.

A window partitioned by user alone sends all of a user's events to one task;
an account holding a third of all rows would then stall the job.  These
helpers split each user's timeline into fixed time chunks and partition the
row-level windows by ``(user, chunk)``.  What crosses a chunk boundary (the
previous row) is carried through a per-chunk summary table, which has one row
per user and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


def seconds_since_epoch(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a zone-less time, with no time-zone conversion."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def time_chunks(df: DataFrame, ts: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``_chunk``, the number of the fixed time chunk that holds ``ts``."""
    return df.withColumn("_chunk", F.floor(seconds_since_epoch(F.col(ts)) / F.lit(chunk_seconds)).cast("long"))


def _join_chunks(rows: DataFrame, chunks: DataFrame, key: str) -> DataFrame:
    """Attach per-chunk values to rows; both sides are hashed on (key, chunk)."""
    chunks = chunks.withColumnRenamed(key, "_chunk_key").withColumnRenamed("_chunk", "_chunk_no")
    cond = rows[key].eqNullSafe(chunks["_chunk_key"]) & (rows["_chunk"] == chunks["_chunk_no"])
    return rows.join(chunks, cond, "left").drop("_chunk_key", "_chunk_no")


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[str],
    carry: list[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column and ``has_prev``, per ``key`` in time order.

    Rows are ordered by ``ts`` then ``tiebreak`` (ascending, NULLs last).  The
    first row of a chunk takes its predecessor from the last row of the
    nearest earlier non-empty chunk of the same key.
    """
    order_cols = [ts] + tiebreak
    d = time_chunks(df, ts, chunk_seconds)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])

    # Last row of each chunk under the same order: a struct max where a NULL
    # sorts above every value, matching "NULLs last".
    order_fields = [F.col(ts).alias("_o_ts")]
    for i, c in enumerate(tiebreak):
        order_fields += [F.col(c).isNull().alias(f"_o_null{i}"), F.col(c).alias(f"_o_val{i}")]
    last_key = F.struct(*order_fields, *[F.col(c).alias(f"_carry_{c}") for c in carry])
    chunks = d.groupBy(key, "_chunk").agg(F.max(last_key).alias("_last"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.select(
        key,
        "_chunk",
        F.lag("_last").over(by_chunk).alias("_prev_chunk_last"),
    )

    d = _join_chunks(d, chunks, key)
    first_in_chunk = F.row_number().over(in_chunk) == 1
    out = d
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(first_in_chunk, F.col("_prev_chunk_last")[f"_carry_{c}"]).otherwise(F.lag(c).over(in_chunk)),
        )
    out = out.withColumn(
        "has_prev", F.when(first_in_chunk, F.col("_prev_chunk_last").isNotNull()).otherwise(F.lit(True))
    )
    return out.drop("_prev_chunk_last")
