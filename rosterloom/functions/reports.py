"""Expressions that parse the five numbered sections of a model's Markdown report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterloom.functions.labels import GRADE_PRIORITY
from rosterloom.functions.text import WHITE_SPACE, map_first_matching_term, strip

PART_NUMBERS = {"score": 1, "strengths": 2, "gaps": 3, "verdict": 4, "label_text": 5}
MAX_SCORE = 100

# A heading is a line that starts with "1." to "5.", after any Markdown markers, and contains a colon.
_HEADING_START = r"\n[ #*]*+(?=[1-5]\.[^:\n]*+:)"


def split_report(report: Column | str) -> Column:
    """Split a report before each heading, so that each section starts with its number."""
    return F.split(F.concat(F.lit("\n"), report), _HEADING_START)


def extract_part_text(sections: Column | str, part: str) -> Column:
    """Return the text after the colon in the first section for ``part``, or null if there is none."""
    first_section = F.get(
        F.filter(sections, lambda text: text.startswith(str(PART_NUMBERS[part]))), 0
    )
    return strip(F.split(first_section, ":", 2)[1], also="*")


def extract_section_score(sections: Column | str) -> Column:
    """Return the first number in the score section, or null if it is missing or over 100."""
    score_pattern = r"\A[^0-9]*+0*(100|[0-9]{1,2})(?![0-9])"
    return F.regexp_extract(
        extract_part_text(sections, "score"), score_pattern, 1
    ).try_cast("int")


def extract_report_score(report: Column | str) -> Column:
    """Extract the score from a full report."""
    return extract_section_score(split_report(report))


def extract_stated_grade(report: Column | str) -> Column:
    """Extract the grade from the report's final section, where the "Fit" prefix is optional."""
    label = F.lower(extract_part_text(split_report(report), "label_text"))
    grades_by_term = {
        grade.removeprefix("Fit ").lower(): grade for grade in GRADE_PRIORITY
    }
    # Wrap the label in a single-element array so it is evaluated once rather than once per grade.
    label_array = F.array(F.regexp_replace(label, f"[{WHITE_SPACE}]+", " "))
    return F.transform(
        label_array, lambda text: map_first_matching_term(text, grades_by_term)
    )[0]
