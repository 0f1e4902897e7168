"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count size start end id seed kept fingerprint anchor lines words block trains".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words\x1cstay ÀÉ İ K",
    "😀\x00 x\n\n",
    "a a a a",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, length):
    """Generate ``length`` random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 7)))
        for _ in range(length)
    )


def substitute_words(text, positions):
    return " ".join(
        "swapped" if i in positions else word for i, word in enumerate(words(text))
    )


def generate_overlapping_texts(seed, count, alphabet, length):
    """Generate texts over a small alphabet, copying slices within and across texts so repeats nest and branch."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = rng.choices(alphabet, k=rng.randint(0, length))
        for source in rng.choices([*texts, text], k=rng.randint(0, 2)):
            source_start = rng.randint(0, len(source))
            insert_pos = rng.randint(0, len(text))
            text[insert_pos:insert_pos] = source[
                source_start : source_start + rng.randint(1, length)
            ]
        texts.append(text)
    return ["".join(text) for text in texts]


def table(spark, rows):
    """Create a documents DataFrame from texts or row dicts. ``doc_id`` defaults to the zero-based row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    rows = [
        {"doc_id": doc_id, "lang": "en", "source": "web", **row}
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)


def create_dirty_table(spark, rows):
    """Create the same documents as ``table``, plus duplicate rows, a null ``doc_id`` and conflicting columns."""
    docs = table(spark, rows)
    extra_rows = [
        {"doc_id": None, "text": generate_text(0, 60)},
        {"doc_id": 0, "lang": None, "source": None},
    ]
    docs = docs.union(docs.filter("doc_id < 2")).union(table(spark, extra_rows))
    return docs.selectExpr(
        "*", *(f"map('clash', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_in_doc_order(df, *columns):
    """Collect ``columns`` as tuples ordered by ``doc_id``, asserting that IDs are contiguous from 0."""
    rows_by_id = collect_by_id(df)
    assert sorted(rows_by_id) == list(range(len(rows_by_id)))
    return [
        tuple(rows_by_id[doc_id][name] for name in columns)
        for doc_id in sorted(rows_by_id)
    ]
