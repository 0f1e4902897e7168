"""Normalize whitespace and case, and extract words and email addresses from free text."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# All characters treated as whitespace. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
WORD = r"[\p{L}\p{N}]+"
EMAIL_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"


def strip(text: Column | str, also: str = "") -> Column:
    """Remove whitespace, and any of the characters in ``also``, from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE + also))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase text, the normalized form used to compare labels and headers."""
    return F.lower(strip(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_to_false(condition: Column) -> Column:
    """Replace a null condition with false."""
    return F.coalesce(condition, F.lit(False))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal terms, even inside a word."""
    return _balanced_or([text.contains(term) for term in terms])


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    """Return whether the text ends with any of the literal suffixes."""
    return _balanced_or([text.endswith(suffix) for suffix in suffixes])


def map_first_matching_term(text: Column, values_by_term: dict[str, str]) -> Column:
    """Return the value of the first term, in mapping order, found in the text; null if none matches."""
    return F.coalesce(
        *(F.when(text.contains(term), v) for term, v in values_by_term.items())
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters or numbers, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def extract_email_addresses(text: Column | str) -> Column:
    """Extract the distinct lowercased addresses from a free-text email field."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(EMAIL_ADDRESS), 0), F.lower)
    )


def split_area_tags(area: Column | str) -> Column:
    """Split a comma-separated list into distinct trimmed tags, including any empty tag."""
    return F.array_distinct(F.transform(F.split(area, ","), lambda tag: strip(tag)))


def normalize_person_name(name: Column | str) -> Column:
    """Normalize a name to lowercase NFC with collapsed whitespace; null if the result is empty."""
    normalized = F.regexp_replace(
        F.lower(_normalize_nfc(name)), f"[{WHITE_SPACE}]+", " "
    )
    return F.nullif(F.trim(normalized), F.lit(""))


@F.pandas_udf(StringType())
def _normalize_nfc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, to limit expression depth for long lists."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
