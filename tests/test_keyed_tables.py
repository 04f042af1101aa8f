"""Keyed tables rewrite only the parts that a batch touches."""

import tempfile
import os

from cadence.operators.keyed import KeyedTable


def _files(folders):
    return {part: sorted(os.listdir(path)) for part, path in folders.items()}


def test_an_upsert_leaves_other_parts_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["device", "customer"], ["device"], parts=16)
    rows = [(f"d{i}", c, i) for i in range(200) for c in "ab"] + [(None, "a", 0)]
    schema = "device string, customer string, n long"
    table.upsert(1, spark.createDataFrame(rows, schema))
    before = _files(table.folders(1))
    batch = [("d3", "a", -1), ("new", None, 5), (None, "a", -2)]
    out = table.upsert(2, spark.createDataFrame(batch, schema), ["today"])

    want = {r[:2]: r[2] for r in [*rows, *batch]}
    assert {(r.device, r.customer): r.n for r in out.collect()} == want and out.count() == len(want)
    changed = table.changed_parts(1, 2)
    assert 1 <= len(changed) <= 3 and changed == table.touched(spark.createDataFrame(batch, schema))
    assert all(table.folders(1)[p] == table.folders(2)[p] for p in table.folders(1) if p not in changed)
    assert _files(table.folders(1)) == before and table.committed_batches() == {"today"}

    again = KeyedTable(spark, str(tmp_path), ["device", "customer"], ["device"], parts=3)
    assert again.parts == 16 and again.upsert(2, spark.createDataFrame([], schema)).count() == len(want)
    assert again.upsert(3, spark.createDataFrame([], schema)).count() == len(want) and again.changed_parts(2, 3) == []


def test_a_table_that_starts_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert table.read(1) is None
    assert table.upsert(1, spark.createDataFrame([], "id long")).count() == 0
    assert table.upsert(2, spark.range(3)).count() == 3


def test_the_latest_row_of_a_batch_wins_and_rows_are_dealt_out_once(spark, capsys):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-"), ["id"])
    rows = lambda *r: spark.createDataFrame(r, "id string, v int, day int")
    table.upsert(1, rows(("a", 9, 1), ("a", 1, 2), ("b", 5, 1), (None, 3, 1)), newest_by="day")
    after = table.upsert(2, rows(("b", 6, 3), ("c", 7, 3), (None, 4, 3)), newest_by="day")
    assert {tuple(r) for r in after.collect()} == {("a", 1), ("b", 6), ("c", 7), (None, 4)}
    table._merged(table.read(1), rows(("b", 6, 3)), "day").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
