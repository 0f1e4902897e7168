"""Tests for reading and writing CSV. Inputs are synthetic, and many are intentionally malformed."""

import random

import pytest
from pyspark.sql import functions as F

from rosterloom.errors import MissingMasterError, RosterError
from rosterloom.operators.csv_text import NULL_TOKENS, parse_files, render_file
from rosterloom.schemas import FIELDS
from rosterloom.sources.master_csv import read_master_csv, write_master_csv
from tests.brute_force import files
from tests.helpers import create_df, collect_rows, create_table_df

EDGE_CASE_CHARS = [
    *'a ,"\\\t#\n\r\xa0é🔬',
    "\r\n",
    "\N{BYTE ORDER MARK}",
    "\N{LINE SEPARATOR}",
    "\x85",
    "\x00",
]


def generate_edge_case_text(rng):
    return "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(5)))


def parse_csv_texts(spark, texts):
    parsed_df = parse_files(
        create_df(spark, "n int, csv_text string", enumerate(texts))
    )
    return [
        row[1:] for row in collect_rows(parsed_df, "n", "status", "header", "records")
    ]


def test_parse_files_matches_standard_csv_reader(spark):
    rng = random.Random(0)
    cells = ["", "a", " b ", "NA", 'c"d', "e\\", '""', '"f,\n\n""g"""', '"\r\n"', ' "h']

    def generate_csv_text():
        records = (",".join(rng.choices(cells, k=rng.randint(1, 3))) for _ in range(3))
        return rng.choice(["\n", "\r\n"]).join(records) + rng.choice(
            ["", "\n", "\n", ',"x""\n']
        )

    texts = [generate_csv_text() for _ in range(3000)] + [
        "",
        "\N{BYTE ORDER MARK}\n\r\n",
        '"',
        "only,header",
    ]
    for text, (status, header, records) in zip(texts, parse_csv_texts(spark, texts)):
        expected = files.parse_csv(text)
        assert status == expected[0], text
        if status == "ok":
            padded_records = [
                cells + [""] * (len(header) - len(cells)) for cells in records
            ]
            values = [
                [None if cell in NULL_TOKENS else cell for cell in row]
                for row in padded_records
            ]
            assert (header, values) == expected[1:3], text


def test_large_fields_and_wide_records_do_not_overflow_stack(spark):
    wide_header = "," * 50_000
    ((status, header, records),) = parse_csv_texts(
        spark, [f'{wide_header}\n"' + 'a""\n' * 200_000 + '"']
    )
    assert (status, len(header), records) == ("ok", 50_001, [['a"\n' * 200_000]])


def test_render_and_parse_round_trip(spark):
    rng = random.Random(1)
    tables = [
        [[generate_edge_case_text(rng) for _ in range(width)] for width in (2, 1, 2)]
        for _ in range(1000)
    ]
    schema = "n int, header array<string>, records array<array<string>>"
    tables_df = create_df(
        spark, schema, [(n, table[0], table[1:]) for n, table in enumerate(tables)]
    )
    texts = [
        text
        for _, text in collect_rows(
            tables_df, "n", render_file(F.col("header"), F.col("records"))
        )
    ]
    assert parse_csv_texts(spark, texts) == [
        ("ok", table[0], table[1:]) for table in tables
    ]


def test_master_csv_round_trip_preserves_values_except_null_tokens(spark, tmp_path):
    rng = random.Random(2)
    rows = [(n, *(generate_edge_case_text(rng) for _ in FIELDS)) for n in range(2000)]
    rows += [
        (-n, *[token] * len(FIELDS)) for n, token in enumerate([None, *NULL_TOKENS], 1)
    ]
    roster_df = create_table_df(
        spark, "roster", (dict(zip(("row_id", *FIELDS), row)) for row in rows)
    )
    for _ in range(2):
        write_master_csv(roster_df, str(tmp_path / "csv"))
    expected = [
        tuple(None if value in NULL_TOKENS else value for value in row) for row in rows
    ]
    assert collect_rows(read_master_csv(spark, str(tmp_path / "csv"))) == sorted(
        expected
    )


def test_read_master_csv_assigns_missing_ids_in_file_order_and_keeps_extra_columns(
    spark, tmp_path
):
    text = '\N{BYTE ORDER MARK}Professor,Website,Sala.Nº\r\n"Z\r\nz",http://z,"7"\r\n\r\nA,NA,\r\n'
    (tmp_path / "master.csv").write_bytes(text.encode())
    loaded_df = read_master_csv(spark, str(tmp_path / "master.csv"))
    assert collect_rows(loaded_df) == [
        (1, "Z\r\nz", "http://z", [("Sala.Nº", "7")]),
        (2, "A", None, []),
    ]
    write_master_csv(loaded_df, str(tmp_path / "again"))
    assert collect_rows(
        read_master_csv(spark, str(tmp_path / "again"))
    ) == collect_rows(loaded_df)


def test_read_master_csv_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(MissingMasterError):
        read_master_csv(spark, str(tmp_path / "nothing"))


def test_export_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(RosterError, match="notes.txt"):
        write_master_csv(create_table_df(spark, "roster", []), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
