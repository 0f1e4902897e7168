"""CSV import and export of the master table, for use with spreadsheets and other tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.errors import MissingMasterError
from rosterloom.operators.csv_text import cell_value
from rosterloom.primitives.filesystem import HadoopPath
from rosterloom.primitives.ordering import with_row_numbers
from rosterloom.primitives.outputs import safe_overwrite_writer
from rosterloom.primitives.scratch import materialize
from rosterloom.schemas import FIELDS

# Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_master_csv(df: DataFrame, path: str) -> None:
    """Write master rows to a directory of CSV files with headers, overwriting any previous export.

    ``row_id`` is the first column if present, and each key in ``extras`` becomes a column.
    """
    columns = [F.col("row_id")] if "row_id" in df.columns else []
    columns += [
        F.col(name).alias(name.capitalize()) for name in FIELDS if name in df.columns
    ]
    if "extras" in df.columns:
        extra_headers = df.select(F.explode(F.map_keys("extras"))).distinct().collect()
        columns += [
            F.col("extras")[header].alias(header) for (header,) in sorted(extra_headers)
        ]
    safe_overwrite_writer(df.select(columns), path).csv(path, **_CSV_OPTIONS)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a master CSV file, or a directory of files with the same header, with values as strings.

    Non-standard columns are collected into the ``extras`` map. If there is no ``row_id`` column,
    rows are numbered in file order.
    """
    if not HadoopPath(spark, path).exists():
        raise MissingMasterError(path)
    scan, cells = _scan_csv(spark, path)
    row_id = cells.pop("row_id", None)
    columns = [
        cells.pop(name).alias(name.lower())
        for name in [*cells]
        if name.lower() in FIELDS
    ]
    if cells:
        extras = F.map_from_arrays(F.lit([*cells]), F.array(*cells.values()))
        columns.append(
            F.map_filter(extras, lambda _, cell: cell.isNotNull()).alias("extras")
        )
    if row_id is not None:
        return scan.select(row_id.cast("bigint").alias("row_id"), *columns)
    # With multiLine, each file is read by a single task, so these ids increase in file order.
    position = F.struct("_metadata.file_path", F.monotonically_increasing_id()).alias(
        "_position"
    )
    numbered = with_row_numbers(
        materialize(scan.select(position, *columns)), ["_position"], "row_id"
    )
    return numbered.select("row_id", *numbered.drop("row_id", "_position").columns)


def _scan_csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Column]]:
    """Return the CSV records and a mapping from each header to its column expression."""
    # With default options, the parser drops NUL characters and normalizes line endings inside values.
    reader = spark.read.options(
        charToEscapeQuoteEscaping='"', lineSep="\n", multiLine=True
    )
    scan = reader.csv(path, enforceSchema=False, **_CSV_OPTIONS)
    cells = {name: F.col("`" + name.replace("`", "``") + "`") for name in scan.columns}
    if cells and spark.read.text(path, lineSep="\n").first().value.endswith("\r"):
        scan = scan.filter(F.concat_ws("", *cells.values()) != "\r")
        cells = {
            name.removesuffix("\r"): F.regexp_replace(cell, r"\r\z", "")
            for name, cell in cells.items()
        }
    return scan, {name: cell_value(cell) for name, cell in cells.items()}
