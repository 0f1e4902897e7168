"""Tests for the on-disk output of the batch file and maintenance jobs. All data is synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterloom.errors import MissingMasterError
from rosterloom.operators import duplicates, facets
from rosterloom.operators.selections import Selection, list_selected_rows
from rosterloom.plans import batch_files, maintenance
from rosterloom.sources.batch_folder import read_folder, write_files
from rosterloom.sources.keyed_table import Master
from rosterloom.sources.master_csv import read_master_csv, write_master_csv
from tests.datasets import timestamp_at
from tests.helpers import create_df, collect_rows, create_table_df, written_tables

CSV_FILES = {
    "professores_data1.csv": (
        'nome, FIT ,analise_llm,website,x\r\nA,High,r1,http://a,N/A\r\nB,,"r\n2",http://b\r\n'
    ),
    "professores_data2.csv": "Website,Professor,fit,analise_llm\r\nhttp://a/,A2,,orphan\r\n",
    "professores_data3.csv": "nome\nNo Label\n",
    "professores_data4.csv": "fit\nHigh,too many\n",
    "professores_data5.csv": "",
    "novos_1.csv": "WEBSITE,sala\nhttp://b,1\nhttp://c,2\nhttp://c,3\nhttp://d,\n",
    "other.csv": "fit\nHigh\n",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "batches").mkdir()
    for name, text in CSV_FILES.items():
        (tmp_path / "batches" / name).write_bytes(text.encode())
    return tmp_path / "batches"


@pytest.fixture
def master(spark, tmp_path):
    return Master(spark, str(tmp_path / "master"))


def report(spark, tmp_path, report_name):
    return collect_rows(spark.read.parquet(str(tmp_path / report_name / "*")))


def snapshot_file_stats(folder):
    return {
        file.name: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in folder.iterdir()
    }


def test_clean_folder_rewrites_only_files_with_removed_labels(spark, tmp_path, folder):
    stats_before = snapshot_file_stats(folder)
    batch_files.clean_folder(spark, str(folder), str(tmp_path))
    stats_after = snapshot_file_stats(folder)
    assert {name for name, _ in stats_after.items() ^ stats_before.items()} == {
        "professores_data1.csv"
    }
    expected_csv = "nome, FIT ,analise_llm,website,x\nA,,,http://a,N/A\nB,,,http://b\n"
    assert (folder / "professores_data1.csv").read_text() == expected_csv
    assert report(spark, tmp_path, "labels_removed")[0] == (
        "professores_data1.csv",
        " FIT ",
        1,
        0,
        1,
        2,
    )
    batch_files.clean_folder(spark, str(folder), str(tmp_path))
    assert snapshot_file_stats(folder) == stats_after


def test_clean_folder_leaves_non_utf8_file_unchanged(spark, tmp_path):
    latin1_bytes = "nome,fit\nJosé,High\n".encode("latin-1")
    (tmp_path / "professores_data.csv").write_bytes(latin1_bytes)
    batch_files.clean_folder(spark, str(tmp_path), str(tmp_path))
    assert (tmp_path / "professores_data.csv").read_bytes() == latin1_bytes
    assert report(spark, tmp_path, "unreadable_files") == [
        ("professores_data.csv", "not_utf8")
    ]


def test_read_folder_reads_each_file_once_and_skips_subfolders(spark, tmp_path):
    names = ["_a.csv", ".b.csv", "novos_10:30.csv", "c d%20+é[1]{x}*.csv", "e.csv.gz"]
    files = [*zip(names, names), ("empty.csv", "")]
    write_files(
        create_df(spark, "file_name string, csv_text string", files), str(tmp_path)
    )
    (tmp_path / "backup").mkdir()
    (tmp_path / "backup" / "novos_old.csv").write_text("website")
    assert collect_rows(
        read_folder(spark, str(tmp_path)), "file_name", "csv_text"
    ) == sorted(files)
    assert collect_rows(read_folder(spark, str(tmp_path), "new"), "csv_text") == [
        ("novos_10:30.csv",)
    ]


def test_migration_writes_seven_columns_and_reports_every_file(
    spark, tmp_path, folder, master
):
    batch_files.migrate_folder(
        spark, str(folder), str(tmp_path / "csv"), str(tmp_path), master
    )
    headers = {
        part_file.read_text().splitlines()[0]
        for part_file in (tmp_path / "csv").glob("part-*")
    }
    assert headers == {"Professor,Universidade,Area,Website,Email,Fit,Justificativa"}
    for stored_df in (master.read(), read_master_csv(spark, str(tmp_path / "csv"))):
        assert collect_rows(stored_df, "row_id", "professor") == [
            (1, "B"),
            (2, "A2"),
            (3, "No Label"),
        ]
    assert report(spark, tmp_path, "migration_counts")[0] == ("*", 4, 3, 1, 0)
    assert report(spark, tmp_path, "unreadable_files") == [
        ("professores_data4.csv", "too_many_fields"),
        ("professores_data5.csv", "no_header"),
    ]


def test_migration_without_readable_files_does_not_write_master(
    spark, tmp_path, master
):
    (tmp_path / "professores_data.csv").write_text('"unclosed')
    batch_files.migrate_folder(
        spark, str(tmp_path), str(tmp_path / "csv"), str(tmp_path / "reports"), master
    )
    assert not master.exists() and not (tmp_path / "csv").exists()


def test_ingest_appends_new_rows_with_ids_and_extras_and_is_idempotent(
    spark, tmp_path, folder, master
):
    with pytest.raises(MissingMasterError):
        batch_files.ingest_folder(master, str(folder), str(tmp_path))
    schema = "row_id bigint, website string, note string"
    master.replace(
        create_df(spark, schema, [(5, "http://b", "mine"), (40, "http://b", "twin")])
    )
    assert batch_files.ingest_folder(master, str(folder), str(tmp_path)) == 2
    assert collect_rows(master.read(), "row_id", "website", "note", "extras") == [
        (5, "http://b", "mine", None),
        (40, "http://b", "twin", None),
        (41, "http://c", None, [("Sala", "2")]),
        (42, "http://d", None, None),
    ]
    versions = master.versions()
    assert batch_files.ingest_folder(master, str(folder), str(tmp_path)) == 0
    assert master.versions() == versions


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_df(
        spark, "file_name string, csv_text string", [("../escaped.csv", "a")]
    )
    with pytest.raises(PySparkException, match="Not a plain file name"):
        write_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped.csv").exists()


def test_reset_keeps_latest_backup_and_invalidates_older_results(
    spark, tmp_path, master
):
    backup_path = str(tmp_path / "backup")
    with pytest.raises(MissingMasterError):
        maintenance.reset(master, backup_path)
    for fit in ("Fit Alto", "N/A"):
        master.replace(
            create_table_df(
                spark, "roster", [{"row_id": 1, "fit": fit, "justificativa": ""}]
            )
        )
        maintenance.reset(master, backup_path)
        assert collect_rows(
            spark.read.parquet(backup_path), "fit", "justificativa"
        ) == [(fit, "")]
    stale_result = {
        "result_id": 1,
        "row_id": 1,
        "saved_at": timestamp_at(),
        "fit": "Fit Baixo",
    }
    maintenance.merge_results(
        master, create_table_df(spark, "saved_results", [stale_result])
    )
    assert collect_rows(master.read(), "fit", "justificativa") == [(None, None)]


def test_failed_reset_preserves_previous_backup(spark, tmp_path, master):
    backup_path = str(tmp_path / "backup")
    master.replace(create_table_df(spark, "roster", [{"row_id": 1, "fit": "Fit Alto"}]))
    failing_df = master.read().withColumn(
        "email", F.raise_error("disk full").cast("string")
    )
    maintenance.reset(master, backup_path)
    with pytest.raises(PySparkException, match="disk full"):
        maintenance.reset(
            Master(spark, str(tmp_path / "other"), seed=failing_df), backup_path
        )
    assert collect_rows(spark.read.parquet(backup_path), "fit") == [("Fit Alto",)]


def test_export_supports_many_extra_columns(spark, tmp_path):
    df = spark.range(1001).selectExpr(
        "id AS row_id", "map(concat('H', id), 'v') AS extras"
    )
    write_master_csv(df.coalesce(1), str(tmp_path))
    header, *records = next(tmp_path.glob("part-*")).read_text().splitlines()
    assert (
        len(header.split(",")) == 1002
        and [record.count("v") for record in records] == [1] * 1001
    )


def test_clean_folder_materializes_records_once_and_only_for_changed_files(
    spark, tmp_path, folder
):
    with written_tables() as writes:
        cleaned_df = batch_files.clean_folder(spark, str(folder), str(tmp_path))
    assert sum("records" in df.columns for dfs in writes.values() for df in dfs) == 1
    assert collect_rows(cleaned_df.dropna(subset="records"), "file_name") == [
        ("professores_data1.csv",)
    ]


def test_reset_hand_labelled_rows_is_noop_without_manual_labels(spark, master):
    master.replace(
        create_table_df(spark, "roster", [{"row_id": 1, "justificativa": "orphan"}])
    )
    versions = master.versions()
    assert maintenance.reset_hand_labelled_rows(master) == 0
    assert master.versions() == versions


@pytest.mark.parametrize("keep", [duplicates.keep_first, duplicates.keep_last])
def test_deduplication_can_treat_null_websites_as_distinct(spark, keep):
    df = create_df(
        spark, "row_id int, website string", [(1, None), (2, None), (3, "a"), (4, "a")]
    )
    assert collect_rows(keep(df), "copies") == [(2,), (2,)]
    assert collect_rows(keep(df, keep_siteless=True), "copies") == [(1,), (1,), (2,)]


def test_filters_skip_missing_columns_and_optionally_trim_whitespace(spark):
    df = create_df(
        spark, "row_id int, fit string, universidade string", [(1, None, "North ")]
    )
    exact_selection = Selection(1, areas=["ML"], universities=["North"])
    trimmed_selection = Selection(
        2, areas=["ML"], universities=["North"], trim_universities=True
    )
    assert collect_rows(
        list_selected_rows(df, [exact_selection, trimmed_selection])
    ) == [(2, 1, "North ", None)]
    assert collect_rows(
        list_selected_rows(df.drop("universidade"), [exact_selection])
    ) == [(1, 1, None)]
    assert collect_rows(facets.area_options(df)) == []
