"""The daily job on real landing files, stopped at every stage and run again. All events are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from reelhouse.plans import daily
from reelhouse.plans.daily import GOLD_JOB, DailyLayers, DailyRun
from reelhouse.schemas import SILVER_JOB
from reelhouse.sources.marks import MarkStore

START = dt.datetime(2026, 7, 10, 3)


class Stopped(Exception):
    """Stands for a lost session."""


def write_file(folder, name, events, extra=()):
    folder.mkdir(parents=True, exist_ok=True)
    lines = [json.dumps(dict(zip(("user_id", "content_id", "event_type", "watch_seconds", "event_ts"), e, strict=True))) for e in events]
    (folder / name).write_text("\n".join([*lines, *extra]) + "\n")


def events(seed, n=40):
    rng = random.Random(seed)
    pick = lambda: (f"U{rng.randint(1, 5)}", f"C{rng.randint(1, 4)}", "play_complete", rng.randint(1, 900), f"2026-07-0{rng.randint(1, 5)}T10:00:{rng.randint(0, 59):02}")
    return [pick() for _ in range(n)]


def gold_rows(layers):
    return sorted((tuple(r) for r in layers.gold().collect()), key=repr)


def plain_total(*files):
    """Seconds over distinct events, the copy of the latest file counting, then the longest."""
    best = {}
    for day, rows in enumerate(files):
        for user, title, kind, seconds, at in rows:
            best[user, title, kind, at] = max(best.get((user, title, kind, at), (-1, 0)), (day, seconds))
    return sum(seconds for _, seconds in best.values())


def test_runs_continue_from_each_other(spark, tmp_path):
    landing, layers = tmp_path / "landing", DailyLayers(spark, str(tmp_path / "tables"))
    assert layers.run(str(landing), START) == DailyRun(0, 0, 0, 0, None)
    first, second = events(1), events(2)
    write_file(landing, "events_1.json", first, extra=["", "  ", "{broken"])
    run = layers.run(str(landing), START)
    assert (run.files_loaded, run.bronze_rows, run.gold_watch_seconds) == (1, len(first) + 1, plain_total(first))
    # The second day brings some events again, with other seconds.
    again = [(*e[:3], e[3] + 5, e[4]) for e in first[:10]]
    write_file(landing / "day2", "events_2.json", second + again)
    with pytest.raises(ValueError, match="not after"):
        layers.run(str(landing), START)
    run = layers.run(str(landing), START + dt.timedelta(days=1))
    assert (run.files_loaded, run.bronze_rows) == (1, len(second) + 10)
    assert run.gold_watch_seconds == plain_total(first, second + again)
    idle = layers.run(str(landing), START + dt.timedelta(days=2))
    assert idle == DailyRun(0, 0, 0, run.gold_rows, run.gold_watch_seconds)


def test_several_folders_are_loaded_and_features_read_only_what_they_need(spark, tmp_path, monkeypatch):
    read, build = [], daily.user_features

    def recorded(rows):
        read.append(set(rows.columns))
        return build(rows)

    monkeypatch.setattr(daily, "user_features", recorded)
    folders, layers = [tmp_path / "day1", tmp_path / "day2"], DailyLayers(spark, str(tmp_path / "tables"))
    for number, folder in enumerate(folders):
        write_file(folder, f"events_{number}.json", events(number))
    run = layers.run([str(folder) for folder in folders], START)
    assert (run.files_loaded, run.bronze_rows) == (2, 80)
    assert not read[0] & {"content_title", "source_file", "ingestion_run_id", "silver_processed_at"}


@pytest.mark.parametrize("stage", ["bronze rows", "silver rows", "silver mark", "gold rows"])
def test_a_stopped_run_is_finished_by_the_next(spark, tmp_path, monkeypatch, stage):
    landing = tmp_path / "landing"
    layers, whole = (DailyLayers(spark, str(tmp_path / name)) for name in ("stopped", "whole"))
    write_file(landing, "events_1.json", events(3))
    for each in (layers, whole):
        each.run(str(landing), START)
    write_file(landing, "events_2.json", events(4) + events(3)[:9])
    before = gold_rows(layers)

    with monkeypatch.context() as patch:
        write, save = daily.write_load, MarkStore.save

        def write_then_stop(*args, **kwargs):
            write(*args, **kwargs)
            raise Stopped

        def stop_at(job, after):
            def saved(store, name, *args):
                if name == job and not after:
                    raise Stopped
                save(store, name, *args)
                if name == job:
                    raise Stopped

            return saved

        if stage == "bronze rows":
            patch.setattr(daily, "write_load", write_then_stop)
        else:
            job = GOLD_JOB if stage == "gold rows" else SILVER_JOB
            patch.setattr(MarkStore, "save", stop_at(job, after=stage == "silver mark"))
        with pytest.raises(Stopped):
            layers.run(str(landing), START + dt.timedelta(days=1))
    # Readers keep the old table until the new one is complete.
    assert gold_rows(layers) == before
    # Another file comes in before the retry.
    write_file(landing, "events_3.json", events(5))
    for each in (layers, whole):
        each.run(str(landing), START + dt.timedelta(days=2))
    assert gold_rows(layers) == gold_rows(whole)
    assert layers.bronze().count() == whole.bronze().count()
    assert layers.loaded_files().count() == 3
