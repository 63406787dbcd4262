"""Tests for checkpoint directories, broadcast size checks and output tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hireloom import runtime
from hireloom.functions.text import to_sql_literals
from hireloom.operators.numbering import add_row_numbers
from hireloom.schemas import LONG, build_struct
from hireloom.sources.output import OutputTable
from hireloom.sources.tables import open_table
from tests.support import rows

ID_SCHEMA = build_struct(id=LONG)


def ids(df):
    return sorted(row_id for (row_id,) in rows(df, "id"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert runtime.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert runtime.scratch_path(spark, "x") != runtime.scratch_path(spark, "x")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_size_checks_enforce_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    small_df = spark.range(10)
    long_df = spark.range(11)
    wide_df = spark.range(2).selectExpr("repeat('x', 600) AS text")
    for df, is_small in ((small_df, True), (long_df, False), (wide_df, False)):
        assert (runtime.collect_if_small(df) is not None) == is_small
        plan = (
            runtime.broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
        )
        assert ("broadcast" in plan) == is_small


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = add_row_numbers(
            spark.range(1000).selectExpr("-id AS key").repartition(5), ["key"], "number"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered.rows == 1000 and numbered.frame.rdd.getNumPartitions() > 1
    assert sorted(rows(numbered.frame)) == [(n - 999, n) for n in range(1000)]


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["", "it's", "\\", "\\'", "a\\nb", "a\nb", "${spark.master}"]
    texts += ["%_", '"', "--", "/*", "数😀", "\\u0041", "\0"]
    assert (
        spark.range(1).selectExpr(f"array({to_sql_literals(texts)})").first()[0]
        == texts
    )


def test_replace_overwrites_all_rows_and_append_extends_base(spark, tmp_path):
    table = OutputTable(spark, tmp_path, ID_SCHEMA, base=spark.range(2))
    assert ids(table.read()) == [0, 1]
    assert table.append(spark.range(5, 7)).rows == 2
    snapshot_df = table.read()
    assert ids(snapshot_df) == [0, 1, 5, 6] and ids(table.written()) == [5, 6]
    table.replace(spark.range(8, 9))
    table.append(spark.range(9, 10))
    assert ids(table.read()) == ids(open_table(spark, str(tmp_path))) == [8, 9]
    assert ids(snapshot_df) == [0, 1, 5, 6]


@pytest.mark.parametrize("write", [OutputTable.replace, OutputTable.append])
def test_failed_write_leaves_table_intact(spark, tmp_path, write):
    table = OutputTable(spark, tmp_path, ID_SCHEMA)
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        write(
            table,
            spark.range(100, numPartitions=4).selectExpr(
                "IF(id = 99, raise_error('stop'), id) AS id"
            ),
        )
    assert ids(table.read()) == [0, 1, 2]
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 2, 3]


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = OutputTable(spark, tmp_path, ID_SCHEMA)
    table.append(spark.range(1))
    uncommitted_writer = spark.range(1, 2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "00000002-added"))
    assert ids(table.read()) == [0]


def test_json_output_includes_null_fields(spark, tmp_path):
    table = OutputTable(spark, tmp_path, file_format="json")
    table.replace(spark.range(1).withColumn("title", F.lit(None).cast("string")))
    text = "".join(
        path.read_text() for path in Path(table.current_paths()[0]).glob("*.json")
    )
    assert json.loads(text) == {"id": 0, "title": None}


def test_json_table_preserves_schema_on_read(spark, tmp_path):
    source_df = spark.range(3).selectExpr(
        "int(id)", "string(NULL) AS title", "array(map('a', 1D)) AS nested"
    )
    OutputTable(spark, tmp_path, file_format="json").replace(source_df)
    loaded_df = open_table(spark, str(tmp_path))
    assert loaded_df.dtypes == source_df.dtypes and ids(loaded_df) == [0, 1, 2]


def test_compaction_bounds_directory_count_and_write_amplification(spark, tmp_path):
    table = OutputTable(spark, tmp_path, ID_SCHEMA)
    table.replace(spark.range(-500, 0))
    for batch_id in range(50):
        assert (
            table.append_batch(spark.range(batch_id, batch_id + 1, numPartitions=1))
            == 1
        )
        assert len(table.current_paths()) <= 11
    paths_before = sorted(tmp_path.iterdir())
    assert (
        table.append_batch(spark.range(0)) == 0
        and sorted(tmp_path.iterdir()) == paths_before
    )
    assert ids(open_table(spark, str(tmp_path))) == list(range(-500, 50))
    assert spark.read.parquet(f"{tmp_path}/*added*").count() <= 3 * 50


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    table = OutputTable(spark, tmp_path, key=["key"])
    for batch_id in range(8):
        table.append_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
                "id % 5 AS key", "id"
            )
        )
    assert ids(table.read()) == ids(open_table(spark, str(tmp_path))) == [3, 4, 5, 6, 7]
