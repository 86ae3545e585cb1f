"""The typed load by field name against a plain-Python reading of every landing line."""

import collections
import datetime as dt
import json
import re

import duckdb
import pytest

from reelhouse.plans import layers
from reelhouse.schemas import EVENT_FIELDS, TYPED_BRONZE_SCHEMA
from reelhouse.session import new_work_dir
from reelhouse.sources.tables import read_table
from tests import support

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}")
WHOLE = re.compile(r"[+-]?[0-9]+")


def as_time(v):
    if not isinstance(v, str) or not TIME.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def as_whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and WHOLE.fullmatch(v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def expected(lines):
    """Rows the typed load should produce, and the rejected lines per file."""
    out, rejected = [], collections.Counter()
    for source_file, line in lines:
        if line is None or line.strip() == "":
            rejected[source_file] += 1
            continue
        try:
            pairs = json.loads(line, object_pairs_hook=list)
        except ValueError:
            rejected[source_file] += 1
            continue
        if not isinstance(pairs, list):
            rejected[source_file] += 1
            continue
        record = dict(pairs)
        row, bad = {}, False
        for field in EVENT_FIELDS:
            if field in record:
                value = record[field]
            else:
                matches = [k for k in record if k.lower() == field]
                if len(matches) > 1:
                    bad = True
                    break
                value = record[matches[0]] if matches else None
            if field == "watch_seconds":
                row[field] = as_whole(value)
            elif field in ("event_ts", "ingestion_batch_ts"):
                row[field] = as_time(value)
            else:
                row[field] = as_text(value)
        if bad:
            rejected[source_file] += 1
            continue
        row["source_file"] = source_file
        out.append(row)
    return out, rejected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_by_name_matches_brute_force(spark, scale):
    tables = support.tables_dir(scale)
    path = f"{tables}/landing_lines.parquet"
    lines = duckdb.sql(f"SELECT source_file, line FROM read_parquet('{path}')").fetchall()
    want_rows, want_rejects = expected(lines)
    work = new_work_dir(spark, "test_load_brute")
    at = dt.datetime(2026, 7, 9)
    layers.load_by_name_job(read_table(spark, tables, "landing_lines"), f"{work}/typed", f"{work}/rejects", at)
    got = layers.read_layer(spark, f"{work}/typed", TYPED_BRONZE_SCHEMA)
    cols = EVENT_FIELDS + ["source_file"]
    want = collections.Counter(tuple(support.norm(r[c]) for c in cols) for r in want_rows)
    have = collections.Counter(support.spark_rows(got, cols))
    assert have == want, support.diff(list(have.elements()), list(want.elements()))
    rejects = {r.source_file: r.rejected_lines for r in spark.read.parquet(f"{work}/rejects").collect() if r.rejected_lines}
    assert rejects == dict(want_rejects)
    assert {r.bronze_ingested_at for r in got.select("bronze_ingested_at").distinct().collect()} == {at}
