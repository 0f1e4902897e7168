"""Expressions for the label column, which holds both a row's grade and its processing state."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterloom.functions.text import (
    map_first_matching_term,
    trim_and_lower,
    null_to_false,
)

# Grades from best to worst, then the two labels that mark an unsuccessful analysis.
GRADES = ("Fit Muito Alto", "Fit Alto", "Fit Baixo", "Fit Muito Baixo")
ERROR_LABEL = "Erro"
NO_CONTENT_LABEL = "N/A"
HIGH_GRADES = GRADES[:2]
DISPLAY_ORDER = (*GRADES, ERROR_LABEL, NO_CONTENT_LABEL)

# The order in which grades are matched in a response, and the default if none matches.
GRADE_PRIORITY = ("Fit Muito Alto", "Fit Alto", "Fit Muito Baixo", "Fit Baixo")
DEFAULT_GRADE = "Fit Baixo"

# Trimmed, lowercased labels that mark a row as pending analysis.
PENDING_LABELS = ("nan", "none", "", "erro")

# Trimmed, lowercased labels that were entered manually before model grading was introduced.
MANUAL_LABELS = (
    "high",
    "very high",
    "veryhigh",
    "low",
    "very low",
    "verylow",
    "medium",
    "fit medium",
)


def is_pending(label_col: str = "fit") -> Column:
    """Return whether a row with this label still needs analysis. Never null."""
    label = F.col(label_col)
    return (
        label.isNull()
        | (label == NO_CONTENT_LABEL)
        | trim_and_lower(label).isin(*PENDING_LABELS)
    )


def is_graded(label_col: str = "fit") -> Column:
    """Return whether the label exactly matches one of the four grades; null for a null label."""
    return F.col(label_col).isin(*GRADES)


def is_high_fit(label_col: str = "fit") -> Column:
    """Return whether the label exactly matches one of the top two grades; null for a null label."""
    return F.col(label_col).isin(*HIGH_GRADES)


def is_manual_label(label: Column | str) -> Column:
    """Return whether the label was entered manually. Never null."""
    return null_to_false(trim_and_lower(label).isin(*MANUAL_LABELS))


def label_rank(label: Column, order: tuple[str, ...] = GRADES) -> Column:
    """Return the label's 1-based position in ``order``, or null if it is not listed."""
    return F.nullif(F.array_position(F.lit(list(order)), label), F.lit(0))


def extract_mentioned_grade(response: Column | str) -> Column:
    """Return the highest-priority grade mentioned anywhere in a response, or null if there is none."""
    return map_first_matching_term(
        F.lower(response), {grade.lower(): grade for grade in GRADE_PRIORITY}
    )


def resolve_grade(response: Column | str) -> Column:
    """Return the grade to store for a response, falling back to ``DEFAULT_GRADE``."""
    return F.coalesce(extract_mentioned_grade(response), F.lit(DEFAULT_GRADE))
