"""Filter the master by label, area and institution, for one or many selections at once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_high_fit, is_pending
from rosterloom.functions.text import contains_any, strip
from rosterloom.primitives.keyed import first_per_key, union_all
from rosterloom.primitives.ordering import with_row_numbers
from rosterloom.schemas import DISPLAY_FIELDS

# Maximum number of selection predicates evaluated in a single scan of the master.
SELECTIONS_PER_SCAN = 200


@dataclass(frozen=True)
class Selection:
    """One combination of dashboard filter values.

    ``fits=None`` matches every label and an empty list matches none; a ``None`` element matches rows
    without a label. Empty ``areas`` or ``universities`` match every row. An area matches as a
    substring. An institution matches exactly, or after trimming with ``trim_universities``.
    ``professor`` is the name selected for the detail view.
    """

    selection_id: int = 0
    fits: Sequence[str | None] | None = None
    areas: Sequence[str | None] | None = None
    universities: Sequence[str | None] | None = None
    professor: str | None = None
    trim_universities: bool = False

    def passes(self, columns: Sequence[str]) -> Column:
        """Build the predicate for a master with these columns, skipping filters on missing columns."""
        condition = F.lit(True)
        if self.fits is not None:
            condition = F.col("fit").isin(_drop_nulls(self.fits))
            if None in self.fits:
                condition |= F.col("fit").isNull()
        if self.areas and "area" in columns:
            condition &= contains_any(F.col("area"), _drop_nulls(self.areas))
        if self.universities and "universidade" in columns:
            university = (
                strip("universidade")
                if self.trim_universities
                else F.col("universidade")
            )
            condition &= university.isin(_drop_nulls(self.universities))
        return condition


def list_selected_rows(master: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Return the display fields of the rows matching each selection."""
    fields = [name for name in DISPLAY_FIELDS if name in master.columns]
    return _filter_by_selections(master, selections).select(
        "selection_id", "row_id", *fields
    )


def compute_selection_metrics(
    master: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Compute the row count, high-fit row count and completion percentage of each selection."""
    flagged = master.withColumns({"_high": is_high_fit(), "_done": ~is_pending()})
    selection_ids = F.lit([selection.selection_id for selection in selections]).cast(
        "array<bigint>"
    )
    all_selections = master.sparkSession.range(1).select(
        F.explode(selection_ids).alias("selection_id")
    )
    matched = _filter_by_selections(flagged, selections).select(
        "selection_id", "_high", "_done"
    )
    total = F.count("_done")
    return (
        union_all([matched, all_selections])
        .groupBy("selection_id")
        .agg(
            total.alias("total_rows"),
            F.count_if("_high").alias("high_fit_rows"),
            F.try_divide(F.count_if("_done") * 100.0, total).alias("completed_pct"),
        )
    )


def list_name_options(master: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Return the distinct professor names of each selection, numbered in first-seen order."""
    names = (
        _filter_by_selections(master, selections)
        .groupBy("selection_id", "professor")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("row_count"))
    )
    numbered = with_row_numbers(
        names, ["first_row_id"], "option_no", keys=["selection_id"]
    )
    return numbered.select(
        "selection_id", "option_no", "professor", "first_row_id", "row_count"
    )


def get_selection_detail(
    master: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Return each selection's first matching row whose name equals the selected ``professor``."""
    detail_selections = [selection for selection in selections if selection.professor]
    name, columns = F.col("professor"), master.columns
    rows = _tag_rows(
        master.filter(
            name.isin([selection.professor for selection in detail_selections])
        ),
        {
            s.selection_id: s.passes(columns) & (name == s.professor)
            for s in detail_selections
        },
    )
    fields = [
        field
        for field in DISPLAY_FIELDS
        if field in columns and field != "universidade"
    ]
    return first_per_key(
        rows.select("selection_id", "row_id", *fields), ["selection_id"], ["row_id"]
    )


def _filter_by_selections(
    master: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    columns = master.columns
    return _tag_rows(master, {s.selection_id: s.passes(columns) for s in selections})


def _tag_rows(master: DataFrame, conditions: dict[int, Column]) -> DataFrame:
    """Emit each row once per matching condition, without a join. Large sets of conditions are batched."""
    if len(conditions) > SELECTIONS_PER_SCAN:
        items = list(conditions.items())
        batch_size = SELECTIONS_PER_SCAN
        batches = (
            dict(items[start : start + batch_size])
            for start in range(0, len(items), batch_size)
        )
        return union_all(_tag_rows(master, batch) for batch in batches)
    if len(conditions) == 1:
        master = master.filter(*conditions.values())
    matched_ids = F.array(
        *(
            F.when(condition, selection_id)
            for selection_id, condition in conditions.items()
        )
    )
    tagged = master.withColumn(
        "selection_id", F.explode(matched_ids.cast("array<bigint>"))
    )
    return tagged.filter(F.col("selection_id").isNotNull())


def _drop_nulls(values: Sequence[str | None]) -> list[str]:
    return [value for value in values if value is not None]
