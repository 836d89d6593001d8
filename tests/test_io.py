"""Sinks write to a fresh folder and read back what was written."""

from pagetables.sources.storage import VersionedTable, sink_csv, sink_parquet


def test_rebuild_replaces_without_touching_earlier_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "run_id long, v string"), partition_by=["run_id"])
    table.commit(spark.createDataFrame([(2, "c")], "run_id long, v string"), partition_by=["run_id"])
    assert sorted(tuple(r) for r in table.read().select("run_id", "v").collect()) == [(2, "c")]
    assert (tmp_path / "t" / "version=0" / "run_id=1").exists()  # nothing was deleted
    # Partition values keep their written type and place (not int, not last).
    stored = table.commit(spark.createDataFrame([(2026100400, "d")], "run_id long, v string"), partition_by=["run_id"])
    assert stored.dtypes == [("run_id", "bigint"), ("v", "string")]


def test_sinks_refuse_to_write_into_an_existing_folder(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    path = str(tmp_path / "once")
    sink_parquet(spark.createDataFrame([(1,)], "x long"), path)
    with pytest.raises(AnalysisException):
        sink_parquet(spark.createDataFrame([(2,)], "x long"), path)


def test_a_stopped_write_is_skipped_by_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "s"))
    table.commit(spark.createDataFrame([(1,)], "x long"))
    sink_parquet(spark.createDataFrame([(9,)], "x long"), table.begin())  # written but never committed
    assert [r.x for r in table.read().collect()] == [1]
    table.commit(spark.createDataFrame([(2,)], "x long"))
    assert [r.x for r in table.read().collect()] == [2]


def test_csv_round_trip_keeps_quotes_and_empty_strings(spark, tmp_path):
    path = str(tmp_path / "c")
    # Made-up values with quotes, commas and empty text.
    rows = [(0, 'say "hi", ok', ""), (1, "plain", "x")]
    sink_csv(spark.createDataFrame(rows, "row_index long, a string, b string"), path)
    back = spark.read.option("header", True).option("escape", '"').csv(path).orderBy("row_index").collect()
    assert [(int(r.row_index), r.a, r.b or "") for r in back] == rows
    header = spark.read.text(path).first()[0]
    assert header == "row_index,a,b"


def test_versioned_table_commits_new_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "x long"))
    table.commit(spark.createDataFrame([(2,)], "x long"))
    assert table.current_version() == 1
    assert [r.x for r in table.read().collect()] == [2]
