"""Map parsed batch files with varying headers to records in the master schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.text import trim_and_lower
from rosterloom.operators.csv_text import cell_value
from rosterloom.schemas import FIELDS

# Case-sensitive file name patterns for each batch kind.
FILE_NAME_PATTERNS = {"legacy": "professores_data*.csv", "new": "novos_*.csv"}

# Maps trimmed, lower-cased legacy headers to master fields.
LEGACY_HEADERS = {
    "nome": "professor",
    "professor": "professor",
    "university": "universidade",
    "universidade": "universidade",
    "area": "area",
    "website": "website",
    "email": "email",
    "fit": "fit",
    "analise_llm": "justificativa",
}


def classify_file(file_name: str = "file_name") -> Column:
    """Classify a file as ``legacy``, ``new`` or ``other`` by pattern-matching its full name."""
    matches = (
        F.when(
            F.col(file_name).like(pattern.replace("_", r"\_").replace("*", "%")), kind
        )
        for kind, pattern in FILE_NAME_PATTERNS.items()
    )
    return F.coalesce(*matches, F.lit("other"))


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return the parsed files with status ``ok``."""
    return files.filter(F.col("status") == "ok")


def audit_files(files: DataFrame) -> DataFrame:
    """Return each parsed file's kind and status, with column and record counts if it is readable."""
    is_readable = F.col("status") == "ok"
    short_records = F.filter("records", lambda cells: F.size(cells) < F.size("header"))
    return files.select(
        "file_name",
        classify_file().alias("kind"),
        "status",
        F.when(is_readable, F.size("header")).alias("column_count"),
        F.when(is_readable, F.size("records")).cast("bigint").alias("record_count"),
        F.when(is_readable, F.size(short_records))
        .cast("bigint")
        .alias("short_records"),
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode readable files into one row per record, with a 1-based ``record_no`` and its ``cells``."""
    records = filter_readable_files(files).select(
        "*", F.posexplode("records").alias("record_no", "cells")
    )
    return records.withColumn("record_no", F.col("record_no").cast("bigint") + 1).drop(
        "records"
    )


def explode_cells(files: DataFrame) -> DataFrame:
    """Explode readable files into one row per cell, padding short records with nulls."""
    cells = explode_records(files).select(
        "file_name",
        "record_no",
        "cells",
        F.posexplode("header").alias("index", "header"),
    )
    return cells.select(
        "file_name",
        "record_no",
        (F.col("index") + 1).alias("column_no"),
        "header",
        cell_value(F.get("cells", "index")).alias("cell"),
    )


def legacy_field(header: Column) -> Column:
    """Map a legacy header to its master field, or null if the column is dropped."""
    header_mapping = F.map_from_arrays(
        F.lit([*LEGACY_HEADERS]), F.lit([*LEGACY_HEADERS.values()])
    )
    return F.try_element_at(header_mapping, trim_and_lower(header))


def map_new_file_header(header: Column) -> Column:
    """Map a new file's header to its master field. Matching ignores case but is otherwise exact."""
    return F.when(F.lower(header).isin(*FIELDS), F.lower(header))


def extract_legacy_records(files: DataFrame) -> DataFrame:
    """Map legacy file records to the master schema, dropping unmapped columns."""
    records = _with_named_cells(files, F.transform("header", legacy_field))
    return records.select("file_name", "record_no", *_field_columns())


def extract_new_records(files: DataFrame) -> DataFrame:
    """Map new file records to the master schema, collecting unmapped values in ``extras``."""

    def normalize_header(header: Column) -> Column:
        first = F.substring(header, 1, 1)
        rest = F.substr(header, F.lit(2))
        return F.coalesce(
            map_new_file_header(header), F.concat(F.upper(first), F.lower(rest))
        )

    records = _with_named_cells(files, F.transform("header", normalize_header))
    extra_headers = F.array_sort(F.array_except("filled.names", F.lit([*FIELDS])))
    extras = F.when(
        F.size(extra_headers) > 0,
        F.map_from_arrays(
            extra_headers, F.transform(extra_headers, _first_non_null_value)
        ),
    )
    return records.select(
        "file_name",
        "record_no",
        "modified_at",
        *_field_columns(),
        extras.alias("extras")
    )


def format_extras(extras: str = "extras") -> Column:
    """Format an ``extras`` map as ``Header=value`` lines sorted by header."""
    entries = F.array_sort(F.map_entries(extras))
    return F.array_join(
        F.transform(entries, lambda e: F.concat_ws("=", e.key, e.value)), "\n"
    )


def summarize_header_drift(files: DataFrame) -> DataFrame:
    """Return the mapped field, file count and non-null cell count per batch kind and raw header."""

    def build_column_stats(header: Column, index: Column) -> Column:
        non_null_records = F.filter(
            "records", lambda cells: cell_value(F.get(cells, index)).isNotNull()
        )
        return F.struct(
            header.alias("header"), F.size(non_null_records).alias("filled")
        )

    batches = (
        filter_readable_files(files)
        .withColumn("kind", classify_file())
        .filter(F.col("kind") != "other")
    )
    header = F.col("header")
    field = F.when(F.col("kind") == "legacy", legacy_field(header)).otherwise(
        map_new_file_header(header)
    )
    return (
        batches.select(
            "kind", "file_name", F.inline(F.transform(header, build_column_stats))
        )
        .groupBy("kind", "header")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.sum("filled").alias("filled_cells"),
        )
        .select("kind", "header", field.alias("field"), "file_count", "filled_cells")
    )


def _with_named_cells(files: DataFrame, column_names: Column) -> DataFrame:
    """Explode records and add ``filled``: the non-null cells paired with their names, in column order."""
    records = explode_records(files.withColumn("names", column_names))
    pairs = F.arrays_zip("names", "cells")
    return records.withColumn(
        "filled", F.filter(pairs, lambda p: cell_value(p.cells).isNotNull())
    )


def _first_non_null_value(name: Column | str) -> Column:
    """Return the leftmost non-null cell with the given column name."""
    return F.get("filled.cells", F.array_position("filled.names", name).cast("int") - 1)


def _field_columns() -> list[Column]:
    return [_first_non_null_value(field).alias(field) for field in FIELDS]
