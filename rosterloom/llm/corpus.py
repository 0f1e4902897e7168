"""Input handling shared by all corpus operators.

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated. Each text only has to fit in a single task.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the one with the greatest (text, lang, source).
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with all columns. Texts are shuffled only if there are duplicate ids."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    sort_key = F.struct(
        *(name for name in ("text", "lang", "source") if name in docs.columns)
    )
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized non-null ``text`` and any extra ``columns`` for each unique document."""
    return deduplicate_documents(docs).select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *columns
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_docs``, with their columns unchanged."""
    rows = deduplicate_documents(docs).select("doc_id", F.struct("*").alias("row"))
    return join_findings(rows, excluded_docs.select("doc_id"), "left_anti").select(
        "row.*"
    )


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to their findings on ``doc_id``, using a sort-merge join regardless of input size.

    Findings grow with the corpus. Their files compress so well that, without the hint, the planner
    would broadcast them even when they are many times larger than its size estimate.
    """
    return texts.join(findings.hint("merge"), "doc_id", how)


def extract_words(text: Column | str, pattern: str = WORD) -> Column:
    """Return the words of a text as an array, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column) -> Column:
    """Evaluate a column once per row. Spark would otherwise inline it into lambdas and recompute it per element."""
    return F.explode(F.array(value))
