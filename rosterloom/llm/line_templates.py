"""Line deduplication using log template mining.

Lines are routed through a fixed-depth parse tree, as in He et al., "Drain" (2017): first by token count,
then by leading tokens. Within a leaf, fields that vary between lines are replaced with wildcards.

Drain merges lines sequentially. Here each field is classified by how many lines in the leaf share its
token, so the templates are independent of line order and no leaf has to fit in one task. Small leaves
are each collected into a single task, which avoids shuffling one row per word; large leaves use a
distributed aggregation. Both paths compare every line and produce the same templates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import flag_run_starts
from rosterloom.llm.corpus import (
    join_findings,
    evaluate_once,
    select_texts,
    extract_words,
)
from rosterloom.llm.steps import materialize_to_scratch
from rosterloom.primitives.keyed import lookup_join

WILDCARD = "<*>"
# Tokens treated as variable in any position: numbers, dates, ids, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"\d|.@.|://"
# Maximum total field count, over all its lines, for a leaf to be collected into a single task.
GATHERED_FIELDS = 1 << 18


@dataclass(frozen=True)
class TemplateRules:
    """Parse tree settings and the thresholds for treating a template as recurring."""

    leading_tokens: int = 2
    # Minimum fraction of a line's fields to keep; the rest may become wildcards.
    similarity: float = 0.6
    min_documents: int = 10
    # Keep each template's lines in its first document, so heavily duplicated text is not removed entirely.
    keep_first: bool = False


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *passthrough_columns: Column
) -> DataFrame:
    """Remove lines that match a recurring template.

    Returns ``doc_id``, the remaining ``text``, ``dropped_lines``, their ``templates`` and ``n_lines``.
    The ``passthrough_columns`` of ``docs`` are also returned, which avoids joining them back.

    Lines are split on line feeds and numbered from 0. A line is dropped if its template occurs in at least
    ``rules.min_documents`` documents; repeats within one document do not count. Blank lines are always
    kept, and a null or empty text is a single blank line. Fields with equal support are treated the same.
    See ``corpus.py`` for the handling of long texts, null and duplicate ids, extra columns and empty input.
    """
    texts = select_texts(docs, *passthrough_columns)
    dropped_by_doc = (
        _find_recurring_lines(texts, rules)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("dropped_lines"),
            F.sort_array(F.collect_set("template")).alias("templates"),
        )
    )
    annotated_texts = _with_lines(
        join_findings(texts, dropped_by_doc, "left")
    ).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("dropped_lines", "templates")}
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return annotated_texts.withColumns(
        {"text": text, "n_lines": F.size("lines").cast("long")}
    ).drop("lines")


def _find_recurring_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``template`` for each line to drop."""
    candidates = _select_candidate_lines(texts, rules)
    candidates_with_text = F.transform(
        "wanted", lambda line: line.withField("line", F.col("lines")[line["line_no"]])
    )
    lines = _with_lines(join_findings(texts, candidates)).select(
        "doc_id", F.inline(candidates_with_text)
    )
    lines = materialize_to_scratch(lines.withColumn("line", _mask_line(F.col("line"))))
    is_small_leaf = F.col("leaf_fields") <= GATHERED_FIELDS
    occurrences = _assign_small_leaf_templates(lines.filter(is_small_leaf), rules)
    occurrences = occurrences.union(
        _assign_large_leaf_templates(lines.filter(~is_small_leaf), rules)
    )
    occurrences = materialize_to_scratch(
        occurrences.withColumn("key", _md5_digest("template"))
    )
    recurring_templates = (
        occurrences.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_doc"),
        )
        .filter(F.col("documents") >= rules.min_documents)
    )
    lines_to_drop = lookup_join(occurrences, recurring_templates, "key", "inner")
    if rules.keep_first:
        lines_to_drop = lines_to_drop.filter("doc_id > first_doc")
    return lines_to_drop.select("doc_id", "line_no", "template")


def _select_candidate_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return, per document, the lines whose leaf is large enough to contain a recurring template."""
    tokens = F.posexplode(
        F.transform(F.split("text", "\n"), lambda line: extract_words(line))
    )
    leaf_key = F.xxhash64(
        F.size("tokens"),
        F.transform(F.slice("tokens", 1, rules.leading_tokens), _mask_token),
    )
    lines = texts.select("doc_id", tokens.alias("line_no", "tokens")).filter(
        F.size("tokens") > 0
    )
    lines = materialize_to_scratch(
        lines.select(
            "doc_id",
            "line_no",
            leaf_key.alias("leaf"),
            F.size("tokens").alias("fields"),
        )
    )
    leaf_stats = lines.groupBy("leaf").agg(
        F.count("*").alias("count"), F.sum("fields").alias("leaf_fields")
    )
    frequent_leaves = leaf_stats.filter(F.col("count") >= rules.min_documents)
    candidates = F.collect_list(F.struct("line_no", "leaf", "leaf_fields")).alias(
        "wanted"
    )
    return (
        lookup_join(lines, frequent_leaves, "leaf", "inner")
        .groupBy("doc_id")
        .agg(candidates)
    )


def _assign_small_leaf_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``template`` for lines whose template has enough lines to be recurring."""
    members = F.collect_list(F.struct("doc_id", "line_no", "line")).alias("members")
    leaves = lines.groupBy("leaf", "leaf_fields").agg(members)
    return leaves.mapInArrow(
        partial(_match_leaves, rules), "doc_id long, line_no int, template string"
    )


def _match_leaves(
    rules: TemplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = np.cumsum(batch["leaf_fields"].to_numpy()) // GATHERED_FIELDS
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(block_ids)), len(batch)]
        ):
            members = batch["members"][start:end]
            doc_ids, line_nos, lines = members.flatten().flatten()
            encoded_lines = lines.dictionary_encode()
            leaf_ids = np.empty(len(encoded_lines.dictionary), np.int64)
            leaf_ids[encoded_lines.indices.to_numpy()] = (
                members.value_parent_indices().to_numpy()
            )
            templates = _mine_templates_in_memory(
                encoded_lines.dictionary, leaf_ids, rules.similarity
            ).take(encoded_lines.indices)
            # Safe to prefilter: a template belongs to one leaf, and its line count bounds its document count.
            template_ids = templates.dictionary_encode().indices.to_numpy()
            occurrences = pa.record_batch(
                {"doc_id": doc_ids, "line_no": line_nos, "template": templates}
            )
            yield occurrences.filter(
                np.bincount(template_ids)[template_ids] >= rules.min_documents
            )


def _mine_templates_in_memory(
    distinct_lines: pa.Array, leaf_ids: np.ndarray, similarity: float
) -> pa.Array:
    """Apply the ``_mine_templates`` algorithm in memory to all distinct lines of the given leaves."""
    token_lists = pc.split_pattern(distinct_lines, " ")
    tokens = token_lists.flatten()
    bounds = token_lists.offsets.to_numpy().astype(np.int64)
    line_indices = token_lists.value_parent_indices().to_numpy().astype(np.int64)
    # Identify each (leaf, position) pair by the index of the token at that position in the leaf's first line.
    _, first_line_indices, inverse = np.unique(
        leaf_ids, return_index=True, return_inverse=True
    )
    position_ids = (
        np.arange(len(tokens))
        + (bounds[first_line_indices[inverse]] - bounds[:-1])[line_indices]
    )
    field_keys = position_ids << 32 | tokens.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(field_keys, return_inverse=True, return_counts=True)
    supports = counts[inverse]
    ranks = np.maximum(np.ceil(np.diff(bounds) * similarity), 1).astype(np.int64)
    support_levels = (
        np.sort(line_indices << 32 | supports)[bounds[1:] - ranks] & 0xFFFFFFFF
    )
    tokens = pc.if_else(2 * supports > support_levels[line_indices], tokens, WILDCARD)
    return pc.binary_join(
        pa.ListArray.from_arrays(token_lists.offsets, tokens),
        pa.scalar(" ", tokens.type),
    )


def _assign_large_leaf_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``template`` for every line, without collecting any leaf into one task."""
    lines = lines.withColumn("shape", _md5_digest("line"))
    templates = _mine_templates(
        lines.select("shape", "leaf", "line").distinct(), rules.similarity
    )
    return lookup_join(lines, templates, "shape", "inner").select(
        "doc_id", "line_no", "template"
    )


def _mine_templates(distinct_lines: DataFrame, similarity: float) -> DataFrame:
    """Return the ``template`` of each distinct masked line.

    A field's support is the number of distinct lines in the leaf with the same token at the same
    position. A line's support level is the highest support reached by at least a fraction ``similarity``
    of its fields. Fields with at most half that support become wildcards, so a line that resembles no
    other is its own template.
    """
    fields = distinct_lines.select(
        "shape", "leaf", F.posexplode(F.split("line", " ")).alias("place", "token")
    )
    fields = fields.withColumn("field", F.xxhash64("leaf", "place", "token"))
    shared_fields = (
        fields.groupBy("field").agg(F.count("*").alias("support")).filter("support > 1")
    )
    lines = (
        lookup_join(fields, shared_fields, "field")
        .fillna({"support": 1})
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "fields"
            )
        )
    )
    rank = F.greatest(F.ceil(F.size("fields") * similarity), F.lit(1)).cast("int")
    support_level = F.element_at(F.sort_array("fields.support", asc=False), rank)
    tokens = F.transform(
        "fields",
        lambda field: F.when(2 * field["support"] > F.col("level"), field["token"]),
    )
    return lines.select("*", evaluate_once(support_level).alias("level")).select(
        "shape", F.array_join(tokens, " ", null_replacement=WILDCARD).alias("template")
    )


def _mask_line(line: Column) -> Column:
    """Replace a line's variable tokens with wildcards, unless that would leave the line without any letters."""
    masked = F.array_join(F.transform(extract_words(line), _mask_token), " ")
    with_letters = F.filter(F.array(masked), lambda text: text.rlike(r"\p{L}"))
    return F.coalesce(F.get(with_letters, 0), F.array_join(extract_words(line), " "))


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.select("*", evaluate_once(F.split("text", "\n")).alias("lines"))


def _md5_digest(text: str) -> Column:
    return F.unhex(F.md5(text))
