"""Title pairs against a count over every user's own pairs."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from reelhouse.operators.cooccurrence import co_watched_title_pairs
from reelhouse.schemas import SILVER_SCHEMA


@pytest.mark.parametrize("blocks", [1, 7])
def test_pairs_with_one_user_who_saw_every_title(spark, blocks):
    # Made-up viewing: 40 titles; U0 has seen all of them, the others a few each.
    seen = {f"U{u}": [f"C{t:02d}" for t in range(40) if u == 0 or (t * 7 + u) % 9 < 2] for u in range(12)}
    at = dt.datetime(2026, 6, 1)
    rows = [(u, c, "t", "drama", "pause", 60, "web", at, at, "r", at, "f", at) for u, titles in seen.items() for c in titles]
    rows += [("U1", "C39", "t", "drama", "pause", 0, "web", at, at, "r", at, "f", at), (None, "C01", "t", "drama", "pause", 9, "web", at, at, "r", at, "f", at)]
    shared = Counter(pair for titles in seen.values() for pair in combinations(titles, 2))
    got = co_watched_title_pairs(spark.createDataFrame(rows, SILVER_SCHEMA), min_users=3, blocks=blocks).collect()
    assert {(r.title_a, r.title_b): r.shared_users for r in got} == {p: n for p, n in shared.items() if n >= 3}
    assert len(got) > 10
