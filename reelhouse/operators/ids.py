"""Dense integer ids for the distinct values of a column, computed without a single-task step.

Values are hashed into buckets, numbered within each bucket by a window
partitioned by bucket, and shifted by the number of values in all earlier
buckets (a prefix sum over one row per bucket).  No task ever holds more than
one bucket, and nothing but the bucket counts is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(values: DataFrame, col: str, id_col: str, buckets: int | None = None) -> DataFrame:
    """``(col, id_col)`` with ids 0..n-1 for the n distinct non-NULL values of ``col``."""
    spark = values.sparkSession
    buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    keyed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(col), F.lit(buckets)))
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)) - 1)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the global window below orders only `buckets` rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return ranked.join(offsets, "_bucket").select(col, (F.col("_offset") + F.col("_rank")).cast("int").alias(id_col))
