"""Parse CSV text into arrays of records and serialize it back, using built-in expressions.

Spark's CSV reader applies one header to all files in a scan, cannot distinguish records with too
few fields from those with too many, and does not detect unclosed quotes. Batch files need per-file
headers and both checks, so they are parsed here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.primitives.keyed import expand_struct_once

# Exact cell values treated as null, as written by spreadsheets and pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_BARE_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_BARE_TEXT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_BARE_TEXT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text``, replacing it with ``status``, ``header`` and ``records``.

    The status is ``ok``, ``not_utf8``, ``no_header``, ``unclosed_quote`` or ``too_many_fields``.
    Cells are unquoted but otherwise unchanged; use ``cell_value`` to convert null tokens to null.
    """
    text = F.regexp_replace("csv_text", rf"\A{_BYTE_ORDER_MARK}", "")
    lines = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")
    table = F.col("_table")
    header = F.get("_table", 0)
    # An unclosed quote consumes the rest of the file, so only the last record needs checking.
    status = (
        F.when(~F.is_valid_utf8("csv_text"), "not_utf8")
        .when(header.isNull(), "no_header")
        .when(
            ~F.try_element_at("_lines", F.lit(-1)).rlike(_CLOSED_RECORD),
            "unclosed_quote",
        )
        .when(
            F.array_max(F.transform(table, F.size)) > F.size(header), "too_many_fields"
        )
        .otherwise("ok")
    )
    parsed = F.struct(
        status.alias("status"),
        header.alias("header"),
        F.slice(table, 2, F.size(table)).alias("records"),
    )
    return (
        files.withColumn("_lines", lines)
        .withColumn("_table", F.transform("_lines", _split_record))
        .select(
            *(name for name in files.columns if name != "csv_text"),
            expand_struct_once(parsed),
        )
    )


def cell_value(cell: Column) -> Column:
    """Return the cell's text, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def render_file(header: Column, records: Column) -> Column:
    """Serialize a header and records to CSV text that round-trips through ``parse_files``."""
    lines = F.transform(F.concat(F.array(header), records), _render_record)
    return F.concat(F.array_join(lines, "\n"), F.lit("\n"))


def _split_record(line: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _render_record(cells: Column) -> Column:
    line = F.array_join(F.transform(cells, _quote), ",")
    return F.when(line == "", '""').otherwise(line)


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(rf'[",\r\n{_BYTE_ORDER_MARK}]'), quoted).otherwise(cell)
