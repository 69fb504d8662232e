"""Upsert semantics on a partitioned Parquet table."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkstream.sources import storage
from inkstream.sources.storage import upsert, write_once, write_table

SCHEMA = "k string, v string, d date"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _table(spark, path):
    return sorted((r.k, r.v, r.d) for r in spark.read.parquet(path).collect())


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", "1", D1), ("b", "2", D1), ("c", "3", D2)], SCHEMA),
                path, ("d",))
    return path


def test_incoming_wins_new_keys_added_nothing_deleted(spark, table):
    report = upsert(spark.createDataFrame([("a", None, D1), ("z", "9", D2)], SCHEMA), table, ["k"], ["d"])
    assert _table(spark, table) == [("a", None, D1), ("b", "2", D1), ("c", "3", D2), ("z", "9", D2)]
    assert (report.incoming, report.matched, report.stored_after) == (2, 1, 4)


def test_key_moving_partition_appears_once_and_emptied_partition_holds_no_rows(spark, table):
    upsert(spark.createDataFrame([("c", "new", D3)], SCHEMA), table, ["k"], ["d"])
    assert _table(spark, table) == [("a", "1", D1), ("b", "2", D1), ("c", "new", D3)]
    assert spark.read.parquet(table).where("d = date'2024-01-02'").count() == 0


def test_empty_incoming_changes_nothing(spark, table):
    before = _table(spark, table)
    report = upsert(spark.createDataFrame([], SCHEMA), table, ["k"], ["d"])
    assert _table(spark, table) == before and report.incoming == 0


def test_later_stored_row_kept_when_guarded(spark, table):
    upsert(spark.createDataFrame([("c", "older", D1), ("a", "same-day", D1)], SCHEMA), table, ["k"], ["d"],
           keep_later="d")
    assert _table(spark, table) == [("a", "same-day", D1), ("b", "2", D1), ("c", "3", D2)]


def test_unpartitioned_table(spark, tmp_path):
    path = str(tmp_path / "u")
    upsert(spark.createDataFrame([("a", "1", D1)], SCHEMA), path, ["k"])
    upsert(spark.createDataFrame([("a", "2", D2), ("b", "3", D2)], SCHEMA), path, ["k"])
    assert _table(spark, path) == [("a", "2", D2), ("b", "3", D2)]


rows = st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from(["x", "y", None]),
                          st.sampled_from([D1, D2, D3])), max_size=6, unique_by=lambda r: r[0])


@settings(max_examples=6, deadline=None)
@given(stored=rows, incoming=rows)
def test_matches_dictionary_merge_and_is_idempotent(spark, tmp_path_factory, stored, incoming):
    path = str(tmp_path_factory.mktemp("p") / "t")
    if stored:
        write_table(spark.createDataFrame(stored, SCHEMA), path, ("d",))
    upsert(spark.createDataFrame(incoming, SCHEMA), path, ["k"], ["d"])
    expected = {k: (k, v, d) for k, v, d in stored}
    expected.update({k: (k, v, d) for k, v, d in incoming})
    if not expected:
        return
    assert _table(spark, path) == sorted(expected.values(), key=lambda r: (r[0], str(r[1]), r[2]))
    upsert(spark.createDataFrame(incoming, SCHEMA), path, ["k"], ["d"])
    assert _table(spark, path) == sorted(expected.values(), key=lambda r: (r[0], str(r[1]), r[2]))


def test_table_without_marker_file_is_kept(spark, table):
    (Path(table) / "_SUCCESS").unlink()
    upsert(spark.createDataFrame([("z", "9", D2)], SCHEMA), table, ["k"], ["d"])
    assert _table(spark, table) == [("a", "1", D1), ("b", "2", D1), ("c", "3", D2), ("z", "9", D2)]


def test_null_is_a_partition_like_any_other(spark, tmp_path):
    path = str(tmp_path / "n")
    write_table(spark.createDataFrame([("a", "1", None), ("b", "2", None), ("c", "3", D1)], SCHEMA), path, ("d",))
    report = upsert(spark.createDataFrame([("a", "new", None), ("z", "9", None)], SCHEMA), path, ["k"], ["d"])
    assert {(r.k, r.v, r.d) for r in spark.read.parquet(path).collect()} == {
        ("a", "new", None), ("b", "2", None), ("c", "3", D1), ("z", "9", None)}
    assert (report.incoming, report.matched, report.stored_after) == (2, 1, 4)


def test_batch_with_null_partitions_only_makes_a_table(spark, tmp_path):
    path = str(tmp_path / "o")
    for value in ("1", "2"):
        upsert(spark.createDataFrame([("a", value, None)], SCHEMA), path, ["k"], ["d"])
    assert [(r.k, r.v, r.d) for r in spark.read.parquet(path).collect()] == [("a", "2", None)]


@pytest.mark.parametrize("partition_by", [(), ("d",)])
def test_rows_survive_a_swap_that_breaks_off(spark, tmp_path, monkeypatch, partition_by):
    path = str(tmp_path / "f")
    write_table(spark.createDataFrame([("a", "1", D1), ("b", "2", D1)], SCHEMA), path, partition_by)
    swap = storage._swap

    def broken(spark, path, *rest):
        spark.createDataFrame([], "k string, v string").write.mode("overwrite").parquet(path)  # half-written table
        raise OSError("made up for this test")

    monkeypatch.setattr(storage, "_swap", broken)
    with pytest.raises(OSError):
        upsert(spark.createDataFrame([("b", "new", D1)], SCHEMA), path, ["k"], partition_by)
    monkeypatch.setattr(storage, "_swap", swap)
    if partition_by:  # the other partitions are not part of the swap, so put the test's damage right
        storage.recover(spark, path)
    upsert(spark.createDataFrame([("z", "9", D1)], SCHEMA), path, ["k"], partition_by)
    assert _table(spark, path) == [("a", "1", D1), ("b", "new", D1), ("z", "9", D1)]


def test_untouched_partitions_keep_their_files(spark, table):
    before = {p: p.stat().st_mtime_ns for p in Path(table).glob("d=2024-01-02/*.parquet")}
    upsert(spark.createDataFrame([("a", "new", D1)], SCHEMA), table, ["k"], ["d"])
    assert before and {p: p.stat().st_mtime_ns for p in Path(table).glob("d=2024-01-02/*.parquet")} == before


def test_write_once_leaves_an_existing_table(spark, table, tmp_path):
    other = spark.createDataFrame([("q", "0", D1)], SCHEMA)
    assert not write_once(other, table) and len(_table(spark, table)) == 3
    assert write_once(other, str(tmp_path / "new")) and _table(spark, str(tmp_path / "new")) == [("q", "0", D1)]


def test_partitions_that_cannot_hold_an_incoming_key_are_not_read(spark, tmp_path, monkeypatch):
    path, days = str(tmp_path / "t"), [dt.date(2024, 1, d) for d in range(1, 9)]
    rows = [(f"k{i}", "old", day) for i, day in enumerate(days)] + [("n", "old", None)]
    write_table(spark.createDataFrame(rows, SCHEMA), path, ("d",))
    read = []
    holding = storage.partitions_holding
    monkeypatch.setattr(storage, "partitions_holding", lambda *a: read.append(holding(*a)) or read[-1])
    incoming = [("k3", "new", days[3]), ("n", "new", days[0]), ("x", "new", days[1])]
    report = upsert(spark.createDataFrame(incoming, SCHEMA), path, ["k"], ["d"])
    assert read == [["2024-01-04", storage.NULL_PARTITION]] and (report.matched, report.stored_after) == (2, 10)
    expected = {k: (k, v, d) for k, v, d in rows + incoming}
    assert _table(spark, path) == sorted(expected.values())

    # Another writer's rows are found as well, and what moved is found where it is now.
    spark.createDataFrame([("late", "old", days[7])], SCHEMA).write.mode("append").partitionBy("d").parquet(path)
    upsert(spark.createDataFrame([("late", "new", days[7]), ("n", "again", days[5])], SCHEMA), path, ["k"], ["d"])
    assert read[1] == ["2024-01-01", "2024-01-08"]
    expected |= {"late": ("late", "new", days[7]), "n": ("n", "again", days[5])}
    assert _table(spark, path) == sorted(expected.values())
    found = storage.rows_with_keys(spark.createDataFrame([("k2",), ("none",)], "k string"), path, ["k"], "d")
    assert [r.k for r in found.collect()] == ["k2"]
