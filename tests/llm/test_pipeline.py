"""Tests that each pipeline stage is applied to the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterloom.primitives.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_in_doc_order,
    generate_text,
    table,
    create_dirty_table,
)

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_clean_documents_are_mixed(
    spark, folder
):
    clean_texts = [
        f"{generate_text(n, 400)}\nRead issue {n} of our newsletter" for n in range(40)
    ]
    # The low-quality, duplicate and contaminated documents are synthetic.
    low_quality_texts = [None, generate_text("junk", 80).replace(" ", "### ")]
    duplicate_texts = [generate_text("copied", 90)] * 12
    texts = (
        clean_texts
        + low_quality_texts
        + duplicate_texts
        + [
            generate_text(3, 400).replace("a", "A", 1),
            f"{generate_text('leak', 90)} {BENCHMARK_ITEM}",
        ]
    )
    docs = create_dirty_table(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    remaining_ids = set(range(len(texts)))
    expected_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, set(range(43, 54)), {54}, {55}]
    ):
        docs = materialize(stage(spark, docs, folder))
        remaining_ids = remaining_ids - dropped_ids
        assert (
            docs.dtypes == expected_dtypes and set(collect_by_id(docs)) == remaining_ids
        )
    rows_by_id = collect_by_id(docs)
    assert [rows_by_id[n]["text"] for n in range(40)] == [
        clean_texts[0],
        *(generate_text(n, 400) for n in range(1, 40)),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_id.values())

    blocks = corpus_pipeline.run(spark, folder).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == remaining_ids
    assert sum(block.n_words for block in blocks) == 1.5 * (40 * 400 + 6 + 90)


def test_downstream_stages_handle_unfiltered_dirty_input(spark, folder):
    texts = [generate_text("long", 100_000), *EDGE_CASE_TEXTS]
    docs = materialize(create_dirty_table(spark, texts))
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_contaminated):
        assert collect_in_doc_order(stage(spark, docs, folder), "text") == [
            (text,) for text in texts
        ]
    assert sorted(
        collect_by_id(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    ) == [0, 1, 4, 5, 6, 7]


def test_empty_input_returns_no_blocks(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
