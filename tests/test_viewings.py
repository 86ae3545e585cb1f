"""Simultaneous viewings against a second-by-second count, on events made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

from reelhouse.operators.viewings import peak_concurrent_viewings, shared_accounts

SCHEMA = "user_id string, device string, event_ts timestamp_ntz, watch_seconds long"
MIDNIGHT = dt.datetime(2026, 6, 2)
DEVICES = ["tv", "TV", "phone", "unknown", "", None]


def rows():
    rng = random.Random(8)
    at = lambda: MIDNIGHT + dt.timedelta(seconds=rng.randint(-9000, 9000))
    out = [(rng.choice(["a", "b", "c", None]), rng.choice(DEVICES), at(), rng.choice([1, 60, 900, 3600])) for _ in range(120)]
    # Ends as another begins; ends at midnight; lasts a full clock hour; invalid lengths and times.
    day = dt.timedelta(days=3)
    out += [("d", "tv", MIDNIGHT + day, 600), ("d", "phone", MIDNIGHT + day + dt.timedelta(seconds=600), 600)]
    out += [("e", device, MIDNIGHT + 2 * day + dt.timedelta(hours=1), 3600) for device in ("tv", "tv", "phone")]
    return out + [("a", "tv", None, 60), ("a", "tv", MIDNIGHT, None), ("a", "tv", MIDNIGHT, 0), ("a", "phone", MIDNIGHT, 3601)]


def seconds(ended, length):
    return [ended - dt.timedelta(seconds=s) for s in range(1, length + 1)]


def valid(events):
    return [e for e in events if e[2] and e[3] and 1 <= e[3] <= 3600]


def test_peaks(spark):
    on = Counter(t for _, _, ended, length in valid(rows()) for t in seconds(ended, length))
    expected = {}
    for t in sorted(on):
        if on[t] > expected.get(t.date(), (0,))[0]:
            expected[t.date()] = (on[t], t)
    got = peak_concurrent_viewings(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert {r.event_date: (r.peak_viewings, r.peak_at) for r in got} == expected and len(got) == len(expected)


def test_shared_accounts(spark):
    on = defaultdict(set)
    for user, device, ended, length in valid(rows()):
        if user and device not in ("unknown", "", None):
            for t in seconds(ended, length):
                on[user, t].add(device)
    expected = {}
    for user in {u for u, _ in on}:
        shared = {t: len(d) for (u, t), d in on.items() if u == user and len(d) > 1}
        if shared:
            expected[user] = (max(shared.values()), len(shared), len({t.date() for t in shared}))
    got = shared_accounts(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and {"e"} < set(expected) and "d" not in expected
