"""Tests for positional matching of licence templates and their required key phrases."""

import pytest

from rosterloom.llm.licence_templates import TEMPLATES, LicenceTemplate
from rosterloom.llm.licences import scan_licences
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    table,
    generate_overlapping_texts,
    create_dirty_table,
)


def scores(df):
    return [
        {match["label"]: match["score"] for match in matches}
        for (matches,) in collect_in_doc_order(df, "matches")
    ]


def test_every_template_matches_its_own_notice(spark):
    texts = [
        f"{generate_text(n, n)} {template.notice}\n{generate_text(-n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    result = collect_in_doc_order(scan_licences(table(spark, texts)), "matches")
    for start, (template, (matches,)) in enumerate(zip(TEMPLATES, result)):
        assert {
            "start": start,
            "label": template.label,
            "base": template.base,
            "score": 1.0,
        } in matches


def test_edits_lower_score_but_key_phrases_and_order_are_required(spark):
    notice = next(
        template.notice for template in TEMPLATES if "obtaining" in template.notice
    )
    texts = [
        notice.replace("hereby ", "").replace("this software", "the said program"),
        notice.replace("free of charge", "free of any charge"),
        "any person obtaining a copy, free of charge",
        "free of charge to any person obtaining it",
    ]
    edited_scores, *other_scores = scores(scan_licences(table(spark, texts)))
    assert 0.6 <= edited_scores["mit"] < 1 and other_scores == [{}, {}, {}]


def test_finds_all_licence_name_occurrences_in_dirty_input(spark):
    texts = ["CC-BY cc_by " * 3000, f"{generate_text(1, 100_000)} MIT\nLicense"]
    texts += ["mİt license apache licenses cc byé"]
    texts += generate_overlapping_texts(
        2,
        30,
        ["cc ", "BY-", "mit ", "license.", "gnu general ", "public ", "apache\n"],
        60,
    )
    texts += EDGE_CASE_TEXTS
    result = collect_in_doc_order(
        scan_licences(create_dirty_table(spark, texts)), "n_words", "matches"
    )
    counts = [
        (n_words, sum(match["base"] for match in matches))
        for n_words, matches in result
    ]
    assert counts == [brute_force.licence_names(text)[:2] for text in texts]


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="separate parts"):
        scan_licences(
            table(spark, []),
            [LicenceTemplate("own", "Use it as you like", ("at will",))],
        )


def test_empty_input_returns_no_matches(spark):
    assert scan_licences(table(spark, [])).collect() == []
