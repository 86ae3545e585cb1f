"""Feature rows for a store that answers requests: the latest day of each user, and what changed in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.dedupe import latest_events
from reelhouse.operators.features import FEATURE_COLUMNS, user_features
from reelhouse.operators.ranking import top_n_per_group


def serving_rows(features: DataFrame) -> DataFrame:
    """Each known user's features of their latest day; users and days that are NULL have none.

    Users and days are tested after ranking and as one value.  Spark would move earlier tests into only one of the two
    branches over the deduplicated events, and could not reuse its shuffle for the other.
    """
    latest = top_n_per_group(features, ["user_id"], [F.col("event_date").desc_nulls_last()], 1)
    return latest.where(F.when(F.col("user_id").isNotNull(), F.col("event_date")).isNotNull())


def serving_feature_delta(silver: DataFrame, increment: DataFrame) -> DataFrame:
    """Serving rows that ``increment`` (cleaned, not in Silver yet) inserts or updates.

    Features depend on the user's own events only, so the old and the new rows are built for
    the users of the increment alone.  Rows that stay the same are left out.

    These users are found by hash, as sorting would put a very active user's whole history in order in one task.
    """
    touched = increment.select("user_id").where("user_id is not null").distinct().hint("shuffle_hash")
    rows = lambda events: serving_rows(user_features(latest_events(events.join(touched, "user_id", "left_semi"))))
    values = [c for c in FEATURE_COLUMNS if c != "user_id"]
    before = rows(silver).select("user_id", F.struct(*values).alias("before"))
    after = rows(silver.unionByName(increment)).select("user_id", F.struct(*values).alias("after"))
    changed = after.join(before, "user_id", "left").where(~F.col("after").eqNullSafe(F.col("before")))
    return changed.select("user_id", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"), "after.*")
