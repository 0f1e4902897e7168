"""Brute-force reference implementations of the corpus operators over lists of texts."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash
from tokenizers.models import WordPiece

from tests.llm.corpora import lower, words

LICENCE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def build_coverage_mask(length, starts, width):
    mask = bytearray(length)
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask


def fingerprint(text):
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    distances = (
        (a, b, (x ^ y).bit_count())
        for (a, x), (b, y) in combinations(enumerate(fingerprints), 2)
    )
    return [pair for pair in distances if pair[2] <= max_distance]


def label_connected_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for a, b, _ in close_pairs(fingerprints, max_distance):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def text_statistics(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    n_repeat_words = sum(
        build_coverage_mask(
            len(tokens),
            (i for i, w in enumerate(sliding_windows(tokens, 8)) if counts[w] > 1),
            8,
        )
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def find_template_lines(texts, min_documents):
    """Return each text's line numbers whose template occurs in at least ``min_documents`` texts."""
    lines = {
        (doc_id, line_no): tuple(words(line))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
        if words(line)
    }

    def infer_template(tokens):
        leaf = {
            other
            for other in lines.values()
            if (len(other), other[:2]) == (len(tokens), tokens[:2])
        }
        supports = [
            sum(other[i] == token for other in leaf) for i, token in enumerate(tokens)
        ]
        reference_support = sorted(supports)[-math.ceil(0.6 * len(tokens))]
        return tuple(
            token if 2 * support > reference_support else None
            for token, support in zip(tokens, supports)
        )

    keys_by_template = defaultdict(list)
    for line_key, tokens in lines.items():
        keys_by_template[infer_template(tokens)].append(line_key)
    dropped = sorted(
        line_key
        for keys in keys_by_template.values()
        if len(dict(keys)) >= min_documents
        for line_key in keys
    )
    return [
        [line_no for line_doc_id, line_no in dropped if line_doc_id == doc_id]
        for doc_id in range(len(texts))
    ]


def without_repeated_bytes(texts, width):
    """Yield (byte length, removed spans, remaining bytes) for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, width)
    )
    for text in texts:
        starts = (
            i
            for i, window in enumerate(sliding_windows(text, width))
            if counts[hash(window)] > 1
        )
        removal_mask = build_coverage_mask(len(text), starts, width)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield len(text), spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def without_earlier_passages(texts, width):
    """Yield (word count, removed word count, remaining text) for each text."""
    seen = set()
    for tokens in map(tuple, map(words, texts)):
        removal_mask = build_coverage_mask(
            len(tokens),
            (i for i, w in enumerate(sliding_windows(tokens, width)) if w in seen),
            width,
        )
        seen.update(sliding_windows(tokens, width))
        yield len(tokens), sum(removal_mask), " ".join(
            token for token, removed in zip(tokens, removal_mask) if not removed
        )


def bare_words(text):
    return re.sub(r"[^\w\s]", "", (text or "").lower()).split()


def find_benchmark_overlaps(
    texts, items, window=13, max_substitutions=2, min_item_words=7
):
    """Yield (doc_id, item_id, start, end, window count, minimum substitutions) for each matching alignment."""
    matches_by_alignment = defaultdict(list)
    texts = list(map(bare_words, texts))
    for item_id, item in enumerate(map(bare_words, items)):
        width, limit = (
            (window, max_substitutions)
            if len(item) >= window
            else (max(len(item), min_item_words), 0)
        )
        for item_start, item_window in enumerate(sliding_windows(item, width)):
            for doc_id, text in enumerate(texts):
                for doc_start, doc_window in enumerate(sliding_windows(text, width)):
                    if (
                        substitutions := sum(
                            a != b for a, b in zip(item_window, doc_window)
                        )
                    ) <= limit:
                        matches_by_alignment[
                            doc_id, item_id, doc_start - item_start
                        ].append((doc_start, doc_start + width, substitutions))
    for (doc_id, item_id, _), matches in matches_by_alignment.items():
        starts, ends, substitutions = zip(*matches)
        yield doc_id, item_id, min(starts), max(ends), len(matches), min(substitutions)


def licence_names(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (start, label)
        for name, label in LICENCE_NAMES.items()
        for start, window in enumerate(sliding_windows(tokens, len(name.split())))
        if window == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def tokens_of(text):
    return [*words(lower(text)), "\n"]


def compute_unigram_scores(texts, train_mask):
    counts = Counter(
        token
        for text, is_train in zip(texts, train_mask)
        if is_train
        for token in tokens_of(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), score


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def build_word_piece_model(pieces):
    entries = [
        "[UNK]",
        *(piece[1:] if piece.startswith(" ") else f"##{piece}" for piece in pieces),
    ]
    return WordPiece(
        {entry: token_id for token_id, entry in enumerate(entries)},
        max_input_chars_per_word=1 << 30,
    )


def count_word_pieces(model, text):
    tokens = [token.value for word in words(text) for token in model.tokenize(word)]
    return len(words(text)), len(tokens), tokens.count("[UNK]")
