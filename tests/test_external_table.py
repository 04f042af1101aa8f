"""The external table of landed files grows run by run. The lines are made up for the tests."""

import datetime as dt
import os
from collections import Counter

from cadence.plans import loads

SCHEMA = "source_file string, line_number long, line string, landed_at timestamp_ntz"
GOOD = "shop|1|2025-01-02 03:04:05.000000|{}"


def _file(name, day, lines, landed):
    return [(f"landing/year=2025/month=1/day={day}/{name}.csv", n + 1, line, landed) for n, line in enumerate(["app_id|...", *lines])]


def _write(spark, root, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(os.path.join(root, "landing_lines.parquet"))


def _found(table):
    return Counter((r.source_file.split("/")[-1], r.line_number, r.day) for r in table.read().collect())


def test_runs_add_new_files_and_leave_the_rest(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "table_a")
    jan, feb, march = (dt.datetime(2025, m, 5) for m in (1, 2, 3))
    _write(spark, root, _file("a", 1, [GOOD, "bad"], jan) + _file("empty", 2, ["bad"], jan))
    first = loads.refresh_external_events_job(spark, root, out)
    assert _found(first) == {("a.csv", 2, 1): 1}
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(first.path) for f in names}

    _write(spark, root, _file("a", 1, [GOOD, GOOD], feb) + _file("late", 1, [GOOD], feb) + _file("c", 3, [GOOD], march) + _file("c", 3, [GOOD], march.replace(day=9)))
    second = loads.refresh_external_events_job(spark, root, out)
    want = {("a.csv", 2, 1): 1, ("late.csv", 2, 1): 1, ("c.csv", 2, 3): 1}
    assert _found(second) == want
    assert all(os.path.getmtime(f) == t for f, t in files.items())

    runs = second.files.latest()
    assert _found(loads.refresh_external_events_job(spark, root, out)) == want and second.files.latest() == runs
    assert _found(loads.refresh_external_events_job(spark, root, out, full_refresh=True)) == want
    spark.sql(f"DROP TABLE {second.name}")  # as in a new session without a lasting catalog
    assert _found(loads.refresh_external_events_job(spark, root, out)) == want


def test_the_table_equals_the_one_loaded_at_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    got = loads.refresh_external_events_job(spark, root, str(tmp_path / "table_b")).read()
    want = loads.app_events(spark, root)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(got.columns).collect()))
