"""Tests for grouping lines by template and dropping recurring templates."""

import pytest

from rosterloom.llm import line_templates
from rosterloom.llm.line_templates import TemplateRules, drop_template_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    table,
    generate_overlapping_texts,
    create_dirty_table,
)


def test_generalises_variable_fields_and_keeps_other_lines(spark):
    def make_page(n):
        author = ["Ana", "Bo", "Cy", "Di"][n % 4]
        section = ["news", "arts", "sport"][n % 3]
        return [
            f"Posted by {author} in the {section} section of our site",
            f"Posted by {generate_text(n, 8)}",
            "",
            f"Page {n}  of 12 at https://example.org/{author}\r",
            f"{n} {n + 1} {n + 2}",
            f"Thanks to {generate_text(-n - 1, 1)} for the tip",
            "Accept cookies",
        ]

    pages = list(map(make_page, range(12)))
    result = drop_template_lines(table(spark, map("\n".join, pages)))
    templates = [
        "Accept cookies",
        "Page <*> of <*> at <*>",
        "Posted by <*> in the <*> section of our site",
        "Thanks to <*> for the tip",
    ]
    expected = [
        ("\n".join([lines[1], "", lines[4]]), [0, 3, 5, 6], templates, 7)
        for lines in pages
    ]
    assert (
        collect_in_doc_order(result, "text", "dropped_lines", "templates", "n_lines")
        == expected
    )


def test_dropped_lines_match_brute_force_on_overlapping_texts(spark):
    texts = generate_overlapping_texts(3, 60, ["a ", "a ", "a ", "b ", "c ", "d\n"], 50)
    result = drop_template_lines(table(spark, texts), TemplateRules(min_documents=3))
    assert collect_in_doc_order(result, "dropped_lines") == list(
        zip(brute_force.find_template_lines(texts, 3))
    )


def make_templated_line(length, fill_fn):
    """Build a line of fixed words in which the last word of each eighth comes from ``fill_fn``."""
    fixed_words = generate_text(f"form {length}", length).split()
    return " ".join(
        fill_fn(i) if (i + 1) % (length // 8) == 0 else word
        for i, word in enumerate(fixed_words)
    )


def test_detects_long_templates_with_evenly_spaced_variable_words(spark):
    lengths = (24, 32, 80)
    templated_docs = [
        [
            make_templated_line(length, lambda i: generate_text(f"{n} {i}", 1))
            for length in lengths
        ]
        for n in range(12)
    ]
    unique_lines = [
        f"{generate_text('form 24', 2)} {generate_text(n, 22)}" for n in range(12)
    ]
    result = drop_template_lines(
        table(
            spark,
            (
                "\n".join([*lines, line])
                for lines, line in zip(templated_docs, unique_lines)
            ),
        )
    )
    templates = sorted(
        make_templated_line(length, lambda i: "<*>") for length in lengths
    )
    assert collect_in_doc_order(result, "text", "templates") == [
        (line, templates) for line in unique_lines
    ]


@pytest.mark.parametrize("gathered_fields", [0, 40])
def test_templates_are_independent_of_gathered_fields_threshold(
    spark, monkeypatch, gathered_fields
):
    monkeypatch.setattr(line_templates, "GATHERED_FIELDS", gathered_fields)
    texts = generate_overlapping_texts(3, 60, ["a ", "a ", "a ", "b ", "c ", "d\n"], 50)
    result = drop_template_lines(table(spark, texts), TemplateRules(min_documents=3))
    assert collect_in_doc_order(result, "dropped_lines") == list(
        zip(brute_force.find_template_lines(texts, 3))
    )


def test_counts_distinct_documents_and_respects_keep_first(spark):
    texts = [
        "twice here\n" * 5 + "all three",
        "twice here\nall three",
        "all three\nall three",
    ]
    result = drop_template_lines(
        table(spark, texts), TemplateRules(min_documents=3, keep_first=True)
    )
    assert collect_in_doc_order(result, "text") == [(texts[0],), ("twice here",), ("",)]


def test_handles_dirty_input_and_very_long_texts(spark):
    long_line = generate_text(1, 50_000)
    many_lines = "\n".join(generate_text(f"line {n}", 4) for n in range(20_000))
    texts = [f"{long_line}\nfirst", f"{many_lines}\n{long_line}", *EDGE_CASE_TEXTS]
    result = drop_template_lines(
        create_dirty_table(spark, texts), TemplateRules(min_documents=2)
    )
    assert collect_in_doc_order(result, "text") == [
        ("first",),
        (many_lines,),
        *((text or "",) for text in EDGE_CASE_TEXTS),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(table(spark, [])).collect() == []
