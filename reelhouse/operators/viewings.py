"""Viewings as intervals of time: how many are on at once, and on how many devices.

An event with watch seconds is one viewing that ends at the event's time.  A
valid viewing lasts an hour at most, so it is cut at full hours into two pieces
or one.  Each hour then holds all that is on in it and is swept alone: no day
and no user is one task's work, and nothing has to be carried from hour to hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Valid watch seconds of one viewing.
SHORTEST, LONGEST = 1, 3600

_HOUR = ["day", "hour"]


def hourly_pieces(events: DataFrame, *keep: str) -> DataFrame:
    """Each valid viewing as pieces ``[began, ended)`` within one hour, with ``day``, ``hour`` and the columns ``keep``."""
    valid = events.where(F.col("event_ts").isNotNull() & F.col("watch_seconds").between(SHORTEST, LONGEST))
    began = F.col("event_ts") - F.make_dt_interval(secs=F.col("watch_seconds"))
    spans = valid.select(*keep, began.alias("began"), F.col("event_ts").alias("ended"))
    full = F.to_date("ended").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("ended"))
    piece = lambda a, b: F.struct(a.alias("began"), b.alias("ended"))
    cut = F.array(piece(F.col("began"), F.least("full", "ended")), piece(F.greatest("full", "began"), F.col("ended")))
    pieces = spans.withColumn("full", full).select(*keep, F.explode(cut).alias("piece")).where("piece.began < piece.ended")
    return pieces.select(*keep, "piece.*", F.to_date("piece.began").alias("day"), F.hour("piece.began").alias("hour"))


def _steps(pieces: DataFrame, *keys: str) -> DataFrame:
    """``step``: by how much the number of pieces that are on changes at each ``time``."""
    change = F.explode(F.array(F.struct(F.col("began").alias("time"), F.lit(1).alias("by")), F.struct(F.col("ended").alias("time"), F.lit(-1).alias("by"))))
    changes = pieces.select(*keys, *_HOUR, change.alias("change")).select(*keys, *_HOUR, "change.*")
    return changes.groupBy(*keys, *_HOUR, "time").agg(F.sum("by").alias("step"))


def _running(step: str | Column, *keys: str) -> Column:
    return F.sum(step).over(Window.partitionBy(*keys, *_HOUR).orderBy("time"))


def peak_concurrent_viewings(events: DataFrame) -> DataFrame:
    """Per day: the most viewings on at one time, and when that was first reached.

    Steps are added up per second before any window sees them, so an hour has 3,600 rows
    however many people watch.
    """
    on = _steps(hourly_pieces(events)).withColumn("on", _running("step"))
    highest = F.min(F.struct((-F.col("on")).alias("below"), F.col("time")))
    days = on.where("on > 0").groupBy(F.col("day").alias("event_date")).agg(highest.alias("peak"))
    return days.select("event_date", (-F.col("peak.below")).alias("peak_viewings"), F.col("peak.time").alias("peak_at"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users watching on two or more devices at the same time: how many devices, for how long, on how many days.

    Overlapping viewings of one device are merged first.  Users and devices count as exact text; unknown devices
    don't count.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("device").isNotNull() & ~F.col("device").isin("unknown", ""))
    # One exchange by user and hour serves every step below; a busy user is spread over hours.  Its partitions are
    # numbered, as Spark would else merge these short rows into few partitions that need gigabytes to sort.
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = hourly_pieces(known, "user_id", "device").repartition(partitions, "user_id", *_HOUR)
    devices = _steps(pieces, "user_id", "device").withColumn("on", _running("step", "user_id", "device"))
    before = F.col("on") - F.col("step")
    switch = (F.col("on") > 0).cast("int") - (before > 0).cast("int")
    switches = devices.withColumn("step", switch).where("step <> 0").groupBy("user_id", *_HOUR, "time").agg(F.sum("step").alias("step"))
    hour = Window.partitionBy("user_id", *_HOUR).orderBy("time")
    shared = switches.withColumns({"on": _running("step", "user_id"), "until": F.lead("time").over(hour)}).where("on >= 2")
    # Between two times of one hour: seconds and their fraction.
    lasting = (F.col("until") - F.col("time")).cast("interval second").cast("decimal(18,6)")
    return shared.groupBy("user_id").agg(
        F.max("on").alias("max_devices"),
        F.floor(F.sum(lasting)).cast("long").alias("shared_seconds"),
        F.count_distinct("day").alias("shared_days"),
    )
