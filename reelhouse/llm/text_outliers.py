"""Quality rules for texts: fixed limits first, then outliers among texts of the same language and source.

Each text becomes a vector of transformed statistics.  Per language and source a
minimum-covariance-determinant estimate describes the bulk of the texts: of all
subsets with half of the rows, the one whose covariance has the smallest
determinant, found by concentration steps (keep the half nearest to the current
centre, estimate again, repeat while a determinant falls).  Junk cannot pull such an
estimate towards itself.  Texts far from their group's centre by Mahalanobis
distance are rejected.

Everything is built from column expressions and grouped aggregates.  A group's rows are never
brought together: a pass takes partial quantiles and moments of them wherever they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Groups of fewer texts than this are described together.
MIN_TEXTS = 200
#: Rejected beyond this distance, in standard deviations of the bulk.
FARTHEST = 10.0
#: Median of the squared distance of five independent normal variables.
_MEDIAN = 4.351
#: Rank error of quantiles: one in this many rows.
_RANKS = 100_000

#: Transformed statistics, each with the deviation below which differences mean nothing.
STATISTICS: dict[str, tuple[str, float]] = {
    "size": ("ln(1 + n_words)", 0.1),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("ln(1 + 1000 * n_symbols / word_chars)", 0.5),
    "same_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repetition": ("sqrt(n_repeat_words / n_words)", 0.05),
}
_X = list(STATISTICS)
_GROUP = ["group_lang", "group_source"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole ``text``, all long and 0 for a null one.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols`` of ``#*$%&|<>``; ``n_dup_lines``, lines with a word
    that equal an earlier line; ``n_repeat_words``, words inside three-word windows that the text has more than once.
    Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    worded = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != "")
    rows = docs.withColumns({"_words": F.array_remove(F.split(spaced, " "), ""), "_lines": worded})
    # Windows as sorted numbers: a hash above, the place in the text in the low bits, as many as the text needs.
    places = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size("_words"))))
    rows = rows.withColumn("_hash", places)
    window = lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(F.col("_hash")).bitwiseOR(i.cast("long"))
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    rows = rows.withColumn("_windows", F.sort_array(F.transform(starts, window)))
    same = lambda key, other: F.coalesce(key.bitwiseXOR(other).bitwiseAND(F.col("_hash")) == 0, F.lit(False))
    again = F.filter("_windows", lambda key, i: same(key, F.get("_windows", i - 1)) | same(key, F.get("_windows", i + 1)))
    rows = rows.withColumn("_again", F.transform(again, lambda key: key.bitwiseAND(F.bitwise_not("_hash"))))
    covered = F.concat("_again", F.transform("_again", lambda at: at + 1), F.transform("_again", lambda at: at + 2))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.size(F.array_distinct(covered)),
    }
    return rows.withColumns({name: count.cast("long") for name, count in counts.items()}).drop(
        "_words", "_lines", "_hash", "_windows", "_again"
    )


def _distance(rows: DataFrame) -> DataFrame:
    """``rows`` (statistics, centre and Cholesky factor) with the squared Mahalanobis distance ``_far``."""
    for i, x in enumerate(_X):
        rest = sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", (F.col(x) - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return rows.withColumn("_far", sum((F.col(f"z{i}") ** 2 for i in range(len(_X))), F.lit(0.0)))


def _factored(groups: DataFrame, keys: list[str], covariance: dict[tuple[int, int], Column]) -> DataFrame:
    """Cholesky factor and log determinant of each group's covariance; ``m0``.. are kept as the centre."""
    size = range(len(_X))
    groups = groups.select(*keys, *[f"m{i}" for i in size], *[c.alias(f"v{i}{j}") for (i, j), c in covariance.items()])
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"v{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    volume = sum((F.log(f"l{i}{i}") for i in size), F.lit(0.0))
    return groups.select(*keys, *[f"m{i}" for i in size], *[f"l{i}{j}" for i in size for j in range(i + 1)], volume.alias("volume"))


def _floor(i: int) -> float:
    return STATISTICS[_X[i]][1] ** 2


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and factored covariance of each group, taken about the centre that the rows bring along where there is one."""
    size = range(len(_X))
    off = [F.col(x) - (F.col(f"m{i}") if f"m{i}" in rows.columns else F.lit(0.0)) for i, x in enumerate(_X)]
    centre = [F.first(f"m{i}") if f"m{i}" in rows.columns else F.lit(0.0) for i in size]
    sums = [F.avg(off[i]).alias(f"s{i}") for i in size]
    products = [F.avg(off[i] * off[j]).alias(f"p{i}{j}") for i in size for j in range(i + 1)]
    groups = rows.groupBy(*keys).agg(*sums, *products, *[c.alias(f"c{i}") for i, c in enumerate(centre)])
    groups = groups.withColumns({f"m{i}": F.col(f"c{i}") + F.col(f"s{i}") for i in size})
    spread = lambda i, j: F.col(f"p{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}")
    return _factored(groups, keys, {(i, j): spread(i, j) + (F.lit(_floor(i)) if i == j else 0) for i in size for j in range(i + 1)})


def _medians(rows: DataFrame) -> DataFrame:
    """Median and median deviation of each statistic alone, as a first centre and covariance."""
    size = range(len(_X))
    middle = lambda c: F.percentile_approx(c, 0.5, _RANKS)
    centre = rows.groupBy(*_GROUP).agg(*[middle(F.col(x)).alias(f"m{i}") for i, x in enumerate(_X)])
    off = rows.join(centre, _GROUP).groupBy(*_GROUP)
    spread = off.agg(*[F.first(f"m{i}").alias(f"m{i}") for i in size], *[middle(F.abs(F.col(x) - F.col(f"m{i}"))).alias(f"d{i}") for i, x in enumerate(_X)])
    zero = F.lit(0.0)
    return _factored(
        spread, _GROUP, {(i, j): (1.4826 * F.col(f"d{i}")) ** 2 + _floor(i) if i == j else zero for i in size for j in range(i + 1)}
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and factored covariance of the densest half of each group of statistics, with the ``scale`` of its distances."""
    starts = _medians(rows).withColumn("start", F.lit(0)).unionByName(_estimate(rows, _GROUP).withColumn("start", F.lit(1)))
    keys = [*_GROUP, "start"]
    now = stored(starts, "densest-half")
    falling, step = True, 0
    while falling:
        step += 1
        far = _distance(rows.join(now, _GROUP))
        half = far.groupBy(*keys).agg(F.percentile_approx("_far", 0.5, _RANKS).alias("half"))
        following = stored(_estimate(far.join(half, keys).where("_far <= half"), keys), "densest-half")
        # The first step leaves the start, which was no estimate of a half, behind.
        fall = F.col("before.volume") - F.col("after.volume")
        falling = step == 1 or not following.alias("after").join(now.alias("before"), keys).where(fall > 1e-3).isEmpty()
        now = following
    best = now.groupBy(*_GROUP).agg(F.min_by(F.struct(*[c for c in now.columns if c not in keys]), F.struct("volume", "start")).alias("best"))
    best = stored(best.select(*_GROUP, "best.*"), "densest-half")
    scale = _distance(rows.join(best, _GROUP)).groupBy(*_GROUP).agg((F.percentile_approx("_far", 0.5, _RANKS) / _MEDIAN).alias("scale"))
    return best.join(scale, _GROUP)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every text of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (under 50 words, or over half of the words in
    repeated windows) and ``kept``: false if ``base_failed``, else whether the text is within ``FARTHEST`` of the texts of its
    language and source.  Only texts that pass the fixed limits are described.  Groups of under ``MIN_TEXTS`` such texts are
    described together; if even these are fewer, they are kept.  A null language or source is a group like any other, a null
    text has no words.  Other columns are ignored; no rows give no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = [F.coalesce(c, F.lit("")).alias(g) for c, g in zip(("lang", "source"), _GROUP, strict=True)]
    counted = text_statistics(docs.select("doc_id", "text", *names)).drop("text")
    counted = stored(counted.withColumn("base_failed", failed), "text-statistics")
    passed = counted.where("not base_failed")
    large = passed.groupBy(*_GROUP).count().where(F.col("count") >= MIN_TEXTS).select(*_GROUP, F.lit(True).alias("large"))
    own = lambda g: F.when(F.col("large"), F.col(g)).alias(g)
    # Small groups share the empty name, which a real group may bear too.
    grouped = counted.join(large, _GROUP, "left").select(*[c for c in counted.columns if c not in _GROUP], *[F.coalesce(own(g), F.lit("")).alias(g) for g in _GROUP])
    values = {x: F.when(~F.col("base_failed"), F.expr(value)) for x, (value, _) in STATISTICS.items()}
    grouped = stored(grouped.withColumns(values), "text-statistics")
    passed = grouped.where("not base_failed").select(*_GROUP, *_X)
    enough = passed.groupBy(*_GROUP).count().where(F.col("count") >= MIN_TEXTS).select(*_GROUP)
    estimates = robust_estimates(passed.join(enough, _GROUP, "left_semi"))
    judged = _distance(grouped.join(estimates, _GROUP, "left"))
    near = F.coalesce(F.col("_far") <= FARTHEST**2 * F.greatest("scale", F.lit(1.0)), F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & near).alias("kept"), F.sqrt(F.col("_far") / F.greatest("scale", F.lit(1.0))).alias("distance"))
