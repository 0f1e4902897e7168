"""Clear manually entered labels so that a model grades those rows instead.

When any label is cleared, all reports without a label in the same file or table are cleared too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_manual_label
from rosterloom.functions.text import trim_and_lower
from rosterloom.operators.batches import explode_records
from rosterloom.operators.csv_text import cell_value, render_file

LABEL_HEADER = "fit"
REPORT_HEADER = "analise_llm"


def clean_files(files: DataFrame) -> DataFrame:
    """Clean the ``records`` of parsed legacy files and add per-file change counts."""

    def count_records(condition) -> Column:
        return F.size(F.filter("records", condition)).cast("bigint")

    def should_clear_report(cells: Column) -> Column:
        is_unlabelled = _label_value(cells).isNull() | should_clear_label(cells)
        return (
            (F.col("labels_removed") > 0)
            & is_unlabelled
            & _report_value(cells).isNotNull()
        )

    def should_clear_label(cells: Column) -> Column:
        return is_manual_label(F.get(cells, "label_at"))

    def clean_record(cells: Column) -> Column:
        def clean_cell(cell: Column, index: Column) -> Column:
            clear_label = (index == F.col("label_at")) & should_clear_label(cells)
            clear_report = (index == F.col("report_at")) & should_clear_report(cells)
            return F.when(clear_label | clear_report, "").otherwise(cell)

        return F.transform(cells, clean_cell)

    with_counts = _with_column_indexes(files).withColumns(
        {
            "label_header": F.get("header", "label_at"),
            "labels_before": count_records(
                lambda cells: _label_value(cells).isNotNull()
            ),
            "labels_removed": count_records(should_clear_label),
        }
    )
    return with_counts.withColumns(
        {
            "reports_cleared": count_records(should_clear_report),
            "records": F.transform("records", clean_record),
        }
    )


def summarize_cleaning(cleaned_files: DataFrame) -> DataFrame:
    """Return each file's label counts before and after cleaning and its cleared report count."""
    labels_after = (F.col("labels_before") - F.col("labels_removed")).alias(
        "labels_after"
    )
    return cleaned_files.select(
        "file_name",
        "label_header",
        "labels_before",
        labels_after,
        "labels_removed",
        "reports_cleared",
    )


def render_changed_files(cleaned_files: DataFrame) -> DataFrame:
    """Return the name and new ``csv_text`` of each file that had a label removed."""
    csv_text = render_file(F.col("header"), F.col("records")).alias("csv_text")
    return cleaned_files.filter(F.col("labels_removed") > 0).select(
        "file_name", csv_text
    )


def extract_labels_and_reports(files: DataFrame) -> DataFrame:
    """Return the label and report of every record in the readable legacy files."""
    cells = F.col("cells")
    return explode_records(_with_column_indexes(files)).select(
        "file_name",
        "record_no",
        _label_value(cells).alias("fit"),
        _report_value(cells).alias(REPORT_HEADER),
    )


def clear_hand_labels(master: DataFrame) -> DataFrame:
    """Clear manual labels and unlabelled reports, returning only the changed master rows."""
    has_orphaned_report = F.col("fit").isNull() & F.col("justificativa").isNotNull()
    return clear_results(master.filter(is_manual_label("fit") | has_orphaned_report))


def clear_results(master: DataFrame) -> DataFrame:
    """Null out each row's label and report, updating ``saved_at`` to invalidate older results."""
    null_string = F.lit(None).cast("string")
    return master.withColumns(
        {
            "fit": null_string,
            "justificativa": null_string,
            "saved_at": F.current_timestamp(),
            "result_id": F.lit(None).cast("bigint"),
        }
    )


def _with_column_indexes(files: DataFrame) -> DataFrame:
    """Add the indexes of each file's label and report columns, or -1 for a missing column."""
    normalized_headers = F.transform("header", lambda header: trim_and_lower(header))
    return files.withColumns(
        {
            "label_at": F.array_position(normalized_headers, LABEL_HEADER).cast("int")
            - 1,
            "report_at": F.array_position("header", REPORT_HEADER).cast("int") - 1,
        }
    )


def _label_value(cells: Column) -> Column:
    return cell_value(F.get(cells, "label_at"))


def _report_value(cells: Column) -> Column:
    return cell_value(F.get(cells, "report_at"))
