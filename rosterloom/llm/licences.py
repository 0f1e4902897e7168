"""Licence detection using a positional index of rare words, implemented with DataFrame functions only.

A single pass records the positions of licence template words in each document. Their inverse document
frequencies (IDF) are computed over the whole corpus. Only high-IDF anchor words are looked up: a
template's anchor is the rarest word of its key phrases, which every match must contain. The template's
other postings are then intersected with the words around the anchor by relative position.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.corpus import lower_ascii, select_texts, extract_words
from rosterloom.llm.licence_templates import TEMPLATES, LicenceTemplate
from rosterloom.llm.steps import materialize_to_scratch, stored_step

LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTING_SCHEMA = (
    "template int, label string, base boolean, place int, word string, phrase int"
)


@stored_step
def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches``, an array of (start, label, base, score), per document.

    A template matches where each of its key phrases occurs within ``slack`` words of its expected
    position, and the words found within that slack account for at least ``min_score`` of the template's
    total IDF. That fraction is the score, and ``start`` is the zero-based word index at which the notice
    would begin.

    All occurrences are reported in order, and ties between equally rare words are broken by position.
    A null or empty text has no words and no matches. See ``corpus.py`` for the handling of long texts,
    null and duplicate ids, extra columns and empty input. The broadcast index has one row per template.
    """
    postings = [
        row
        for template_id, template in enumerate(templates)
        for row in _build_postings(template_id, template)
    ]
    radius = max(posting["place"] for posting in postings) + slack
    doc_hits = materialize_to_scratch(
        _find_vocabulary_hits(
            select_texts(docs), sorted({posting["word"] for posting in postings})
        )
    )
    index = materialize_to_scratch(
        _index_templates_by_anchor(
            _create_postings_df(docs.sparkSession, postings), doc_hits
        )
    )
    anchors = [row["anchor"] for row in index.select("anchor").collect()]
    candidates = _collect_nearby_hits(doc_hits, anchors, radius).join(
        F.broadcast(index), "anchor"
    )
    match = F.struct(
        F.greatest(F.col("at") - F.col("anchor_place"), F.lit(0))
        .cast("long")
        .alias("start"),
        "label",
        "base",
        _match_score(slack).alias("score"),
    )
    matches = (
        candidates.filter(_has_key_phrases(slack))
        .select("doc_id", match.alias("match"))
        .filter(F.col("match.score") >= min_score)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    scanned_docs = doc_hits.select("doc_id", "n_words").join(matches, "doc_id", "left")
    return scanned_docs.withColumn("matches", F.coalesce("matches", F.array()))


def _build_postings(template_id: int, template: LicenceTemplate) -> list[dict]:
    """Return one posting per template word, with its position and the index of its key phrase, if any."""
    words, phrase_id_by_pos = _tokenise(template.notice), {}
    for phrase_id, phrase in enumerate(
        map(_tokenise, template.key_phrases or [template.notice])
    ):
        start = next(
            (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ),
            None,
        )
        if (
            start is None
            or not phrase
            or phrase_id_by_pos.keys() & range(start, start + len(phrase))
        ):
            raise ValueError(
                f"The key phrases of {template.label} must be separate parts of its notice."
            )
        phrase_id_by_pos |= dict.fromkeys(range(start, start + len(phrase)), phrase_id)
    template_fields = {
        "template": template_id,
        "label": template.label,
        "base": template.base,
    }
    return [
        template_fields
        | {"place": pos, "word": word, "phrase": phrase_id_by_pos.get(pos)}
        for pos, word in enumerate(words)
    ]


def _tokenise(text: str) -> list[str]:
    return re.findall(LICENCE_WORD, text.encode().lower().decode())


def _create_postings_df(spark: SparkSession, postings: list[dict]) -> DataFrame:
    rows = F.from_json(F.lit(json.dumps(postings)), f"array<struct<{_POSTING_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _find_vocabulary_hits(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each document's word count and its ``hits``: the (at, word) occurrences of ``vocabulary`` words."""
    words = texts.select(
        "doc_id", extract_words(lower_ascii("text"), LICENCE_WORD).alias("words")
    )
    hits = F.transform(
        "words", lambda word, pos: F.when(word.isin(vocabulary), _hit_struct(pos, word))
    )
    return words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(hits).alias("hits"),
    )


def _index_templates_by_anchor(postings: DataFrame, doc_hits: DataFrame) -> DataFrame:
    """Index each template by its rarest key phrase word, with its postings weighted by IDF."""
    doc_frequencies = (
        doc_hits.select(F.explode(F.array_distinct("hits.word")).alias("word"))
        .groupBy("word")
        .count()
    )
    weighted_postings = postings.join(doc_frequencies, "word", "left").withColumn(
        "idf", F.log1p((doc_hits.count() + 1) / (F.zeroifnull("count") + 1))
    )
    anchor_sort_key = F.when(F.col("phrase").isNotNull(), F.struct("idf", "place"))
    return weighted_postings.groupBy("template", "label", "base").agg(
        F.max_by("word", anchor_sort_key).alias("anchor"),
        F.max_by("place", anchor_sort_key).alias("anchor_place"),
        F.max_by("phrase", anchor_sort_key).alias("anchor_phrase"),
        F.collect_set("phrase").alias("phrases"),
        F.sort_array(F.collect_list(F.struct("place", "word", "phrase", "idf"))).alias(
            "postings"
        ),
    )


def _collect_nearby_hits(
    doc_hits: DataFrame, anchors: list[str], radius: int
) -> DataFrame:
    """Return one row per anchor occurrence, with a ``nearby`` array that includes all hits within ``radius`` words."""

    def build_anchor_context(hit: Column, hit_index: Column) -> Column:
        nearby = F.slice(
            "hits", F.greatest(hit_index - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        row = F.struct(
            hit["word"].alias("anchor"), hit["at"].alias("at"), nearby.alias("nearby")
        )
        return F.when(hit["word"].isin(anchors), row)

    return doc_hits.select(
        "doc_id", F.inline(F.array_compact(F.transform("hits", build_anchor_context)))
    )


def _has_key_phrases(slack: int) -> Column:
    """Check that every key phrase occurs verbatim. The anchor's phrase gets no slack, so it must contain the anchor."""

    def is_phrase_matched(phrase_id: Column) -> Column:
        phrase_postings = F.filter(
            "postings", lambda posting: posting["phrase"] == phrase_id
        )
        max_shift = F.when(phrase_id == F.col("anchor_phrase"), 0).otherwise(slack)
        return F.exists(
            F.sequence(-max_shift, max_shift),
            lambda shift: F.forall(
                phrase_postings, lambda posting: _is_posting_matched(posting, shift)
            ),
        )

    return F.forall("phrases", is_phrase_matched)


def _match_score(slack: int) -> Column:
    def sum_idf(postings: Column) -> Column:
        return F.aggregate(
            postings, F.lit(0.0), lambda acc, posting: acc + posting["idf"]
        )

    shifts = F.sequence(F.lit(-slack), F.lit(slack))
    matched_postings = F.filter(
        "postings",
        lambda posting: F.exists(
            shifts, lambda shift: _is_posting_matched(posting, shift)
        ),
    )
    return sum_idf(matched_postings) / sum_idf(F.col("postings"))


def _is_posting_matched(posting: Column, shift: Column) -> Column:
    expected_pos = F.col("at") + posting["place"] - F.col("anchor_place") + shift
    return F.array_contains("nearby", _hit_struct(expected_pos, posting["word"]))


def _hit_struct(pos: Column, word: Column) -> Column:
    return F.struct(pos.alias("at"), word.alias("word"))
