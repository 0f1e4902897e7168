"""Tests for keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterloom.errors import MissingMasterError, RosterError
from rosterloom.primitives.scratch import materialize, scratch_path
from rosterloom.sources.keyed_table import KeyedTable, Master
from tests.helpers import create_df, collect_rows

SCHEMA = "key int, value string"


def test_upserts_read_the_same_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    expected = {}
    for step in range(5):
        changes = {step: "new", 0: None if step % 2 else str(step)}
        table.upsert(create_df(spark, SCHEMA, changes.items()))
        expected |= changes
        assert dict(collect_rows(table.read())) == expected
        assert len(table.versions()) == step % 3 + 1


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    expected = dict.fromkeys(range(100), "old")
    table.replace(create_df(spark, SCHEMA, expected.items()))
    for step in range(6):
        changes = {0: str(step), 98 + step: "new"}
        table.upsert(create_df(spark, SCHEMA, changes.items()))
        expected |= changes
    assert dict(collect_rows(table.read())) == expected
    assert table.versions() == [
        "0000000001-snapshot",
        "0000000006-folded",
        "0000000007-changes",
    ]


def test_failed_or_uncommitted_write_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_df(spark, SCHEMA, [(1, "old"), (2, "old")]))
    failing_col = F.when(F.col("key") == 2, F.raise_error("disk full")).otherwise("new")
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(table.read().withColumn("value", failing_col))
    create_df(spark, SCHEMA, [(1, "written but never marked")]).write.parquet(
        str(tmp_path / "0000000007-snapshot")
    )
    assert collect_rows(table.read()) == [(1, "old"), (2, "old")]
    table.upsert(create_df(spark, SCHEMA, [(1, "new")]))
    assert collect_rows(table.read()) == [(1, "new"), (2, "old")]


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(1, "a")])
    KeyedTable(spark, str(tmp_path), ["key"]).replace(df)
    second_run_table = KeyedTable(spark, str(tmp_path), ["key"])
    for _ in range(4):
        second_run_table.replace(df)
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [1, 4, 5]


def test_master_read_raises_if_missing_and_adds_absent_result_columns(spark, tmp_path):
    master = Master(spark, str(tmp_path / "master"))
    with pytest.raises(MissingMasterError):
        master.read()
    master.replace(create_df(spark, "row_id bigint, room string", [(1, "B12")]))
    assert collect_rows(master.read(), "room", "fit", "justificativa") == [
        ("B12", None, None)
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RosterError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))
