"""Error-bound and held-out accuracy checks for queries with approximate results.

Each check takes the query's output rows and the dataset directory, and returns the metric it validated.
"""

import math
import re
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.brute_force import scoring, web
from tests.brute_force.common import (
    FIT_LABELS,
    is_crawlable,
    is_failed_fetch,
    group_by,
    page_url,
    is_pending,
    table,
)


def count_words(text):
    return Counter(re.findall(r"[^\W_]+", text.lower()))


def build_tfidf_vectors(data_dir):
    """Return the L2-normalized TF-IDF vector per site, skipping zero vectors, and the word-to-index map."""
    term_counts = {
        site: count_words(text) for site, text in web.home_texts(data_dir).items()
    }
    doc_freq = Counter(word for words in term_counts.values() for word in words)
    word_index = {word: index for index, word in enumerate(doc_freq)}
    vectors = {}
    for site, words in term_counts.items():
        vector = np.zeros(len(doc_freq))
        for word, count in words.items():
            vector[word_index[word]] = count * math.log(
                len(term_counts) / doc_freq[word]
            )
        if vector.any():
            vectors[site] = vector / np.linalg.norm(vector)
    return vectors, word_index


def group_rows_by_site(data_dir):
    return group_by(table(data_dir, "roster"), lambda row: row.website)


def assign_split(label_id):
    return "unlabelled" if label_id is None else "train" if label_id % 5 else "test"


def assert_same_text_same_output(outputs, data_dir):
    texts = web.home_texts(data_dir)
    for sites in group_by(outputs, texts.get).values():
        assert len({outputs[site] for site in sites}) == 1


def required(sample_size, thresholds, default):
    """Return the threshold for the largest listed size not exceeding ``sample_size``, or ``default``."""
    return next(
        (thresholds[size] for size in sorted(thresholds)[::-1] if sample_size >= size),
        default,
    )


def approx_crawl_coverage(rows, data_dir):
    fetches_by_day = group_by(
        table(data_dir, "page_fetches"), lambda fetch: fetch.fetched_at.date()
    )
    assert sorted(row[0] for row in rows) == sorted(fetches_by_day)
    all_urls = set()
    all_hosts = set()
    max_relative_error = 0
    for day, *estimates in sorted(rows):
        urls = {f.url for f in fetches_by_day[day]}
        hosts = {f.host for f in fetches_by_day[day]} - {None}
        all_urls |= urls
        all_hosts |= hosts
        for estimate, exact in zip(
            estimates, map(len, (urls, hosts, all_urls, all_hosts))
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
            max_relative_error = max(
                max_relative_error, abs(estimate - exact) / max(exact, 1)
            )
    return max_relative_error


def approx_fetch_latency(rows, data_dir):
    timed_fetches = (
        fetch
        for fetch in table(data_dir, "page_fetches")
        if fetch.elapsed_ms is not None
    )
    fetches_by_host = group_by(timed_fetches, lambda fetch: fetch.host or "")
    assert sorted(row[0] for row in rows) == sorted(fetches_by_host)
    for host, count, *estimates in rows:
        latencies = sorted(fetch.elapsed_ms for fetch in fetches_by_host[host])
        assert count == len(latencies) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                estimate
                in latencies[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )
    return len(rows)


def approx_top_link_hosts(rows, data_dir):
    exact_counts = Counter(link[3] for link in web.resolve_links(data_dir) if link[3])
    total = exact_counts.total()
    assert {
        host for host, count in exact_counts.items() if count >= 0.005 * total
    } <= dict(rows).keys()
    for host, estimate in rows:
        assert (
            exact_counts[host] >= 0.004 * total
            and abs(estimate - exact_counts[host]) <= 0.001 * total
        )
    return len(rows)


def crawl_until_quota(rows, data_dir):
    statuses = {row[0]: row[1] for row in scoring.enrich_until_quota(data_dir)}
    queue = [
        row
        for row in table(data_dir, "roster")
        if is_pending(row.fit) and is_crawlable(row.website)
    ]
    cutoff = sum(statuses[row.row_id] != "not_reached" for row in queue)
    expected_by_url = {}
    for position, row in enumerate(queue, 1):
        target_urls = [
            request[1] for request in web.visit(data_dir, row.website).requests
        ]
        for url in map(page_url, [row.website, *target_urls]):
            fetch = web.latest_fetches(data_dir).get(url)
            outcome = (
                "missing"
                if fetch is None
                else "failed" if is_failed_fetch(fetch) else "ok"
            )
            expected_by_url.setdefault(
                url,
                (url, position, fetch and fetch.fetch_id, outcome, position > cutoff),
            )
    limits = (cutoff, cutoff + max(250, cutoff / 4))
    required_rows, allowed_rows = (
        {row for row in expected_by_url.values() if row[1] <= limit} for limit in limits
    )
    assert len(set(rows)) == len(rows) and required_rows <= set(rows) <= allowed_rows
    return len(rows) - len(required_rows)


def rank_sites_for_profiles(rows, data_dir):
    documents = {
        site: count_words(text) for site, text, _ in web.crawl_sites(data_dir) if text
    }
    doc_freq = Counter(word for words in documents.values() for word in words)
    avg_doc_length = sum(words.total() for words in documents.values()) / max(
        len(documents), 1
    )

    def bm25_term_score(word, words):
        idf = math.log(
            1 + (len(documents) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
        )
        return (
            idf
            * 2.2
            * words[word]
            / (words[word] + 0.3 + 0.9 * words.total() / avg_doc_length)
        )

    expected = []
    for profile in table(data_dir, "candidate_profiles"):
        terms = count_words(profile.profile_text or "").keys()
        scores = {
            site: sum(bm25_term_score(word, words) for word in terms & words.keys())
            for site, words in documents.items()
            if terms & words.keys()
        }
        top_sites = sorted(scores, key=lambda site: (-round(scores[site], 6), site))[
            :100
        ]
        for rank, site in enumerate(top_sites, 1):
            expected.append(
                (profile.profile_id, rank, site, pytest.approx(scores[site]))
            )
    assert sorted(rows) == expected
    return len(rows)


def similar_sites(rows, data_dir):
    vectors = build_tfidf_vectors(data_dir)[0]
    roster = group_rows_by_site(data_dir)
    sources = {
        site
        for site in vectors
        if any(row.fit in FIT_LABELS[:2] for row in roster[site])
    }
    candidates = [
        s for s in vectors.keys() - sources if any(is_pending(r.fit) for r in roster[s])
    ]
    neighbors_by_source = group_by(sorted(rows), lambda row: row[0])
    assert neighbors_by_source.keys() == (sources if candidates else set())
    matrix = np.array([vectors[site] for site in candidates])
    optimal_total = 0
    for source, neighbors in neighbors_by_source.items():
        cosines = dict(zip(candidates, matrix @ vectors[source]))
        _, ranks, neighbor_sites, similarities = zip(*neighbors)
        assert ranks == tuple(range(1, min(5, len(candidates)) + 1))
        assert (
            len(set(neighbor_sites)) == len(neighbor_sites)
            and list(similarities) == sorted(similarities)[::-1]
        )
        assert similarities == pytest.approx(
            [cosines[site] for site in neighbor_sites], abs=1e-6
        )
        optimal_total += sum(sorted(cosines.values())[-5:])
    similarity_ratio = (
        sum(row[3] for row in rows) / optimal_total if optimal_total else 1
    )
    assert similarity_ratio >= 0.9
    return similarity_ratio


def cluster_research_topics(rows, data_dir):
    vectors, word_index = build_tfidf_vectors(data_dir)
    assert sorted(row[0] for row in rows) == sorted(vectors)
    assert_same_text_same_output({site: topic for site, topic, _ in rows}, data_dir)
    cohesion = 0
    for topic, members in group_by(rows, lambda row: row[1]).items():
        vector_sum = sum(vectors[site] for site, _, _ in members)
        (top_words,) = {row[2] for row in members}
        top_weights = [weight for weight in np.sort(vector_sum)[::-1][:5] if weight > 0]
        assert 0 <= topic < 20
        assert [
            vector_sum[word_index[word]] for word in top_words.split()
        ] == pytest.approx(top_weights)
        cohesion += np.linalg.norm(vector_sum)
    cohesion_ratio = cohesion / np.linalg.norm(sum(vectors.values())) if rows else 0
    assert cohesion_ratio >= required(len(rows), {300: 1.6}, 0)
    return cohesion_ratio


def predict_high_fit(rows, data_dir):
    roster = group_rows_by_site(data_dir)
    test_probs = defaultdict(list)
    assert sorted(row[0] for row in rows) == sorted(web.home_texts(data_dir))
    assert_same_text_same_output({row[0]: row[3] for row in rows}, data_dir)
    for site, split, is_high, probability in rows:
        labeled_row = next((row for row in roster[site] if row.fit in FIT_LABELS), None)
        assert (
            split == assign_split(labeled_row and labeled_row.row_id)
            and 0 <= probability <= 1
        )
        assert is_high == (labeled_row and labeled_row.fit in FIT_LABELS[:2])
        test_probs[is_high] += [probability] * (split == "test")
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for pos in test_probs[True]
        for neg in test_probs[False]
    ]
    auc = mean(pair_scores or [1])
    assert auc >= required(
        len(test_probs[True] + test_probs[False]), {30: 0.6, 300: 0.72}, 0
    )
    return auc


def predict_report_score(rows, data_dir):
    labels_by_site = {
        call.website: (call.call_id, score)
        for call in scoring.answers(data_dir)
        if (score := scoring.parse_report(call.response)[0]) is not None
    }
    assert sorted(row[0] for row in rows) == sorted(web.home_texts(data_dir))
    assert_same_text_same_output({row[0]: row[3] for row in rows}, data_dir)
    for site, split, score, predicted in rows:
        call_id, expected_score = labels_by_site.get(site, (None, None))
        assert (split, score) == (
            assign_split(call_id),
            expected_score,
        ) and 0 <= predicted <= 100
    train_mean = mean([row[2] for row in rows if row[1] == "train"] or [0])
    test_pairs = [row[2:] for row in rows if row[1] == "test"]
    total_abs_error = sum(abs(score - predicted) for score, predicted in test_pairs)
    relative_mae = total_abs_error / (
        sum(abs(score - train_mean) for score, _ in test_pairs) or 1
    )
    assert relative_mae <= required(len(test_pairs), {40: 0.95, 300: 0.8}, math.inf)
    return relative_mae


def suggest_area_tags(rows, data_dir):
    roster = group_rows_by_site(data_dir)
    tags = {
        site: {
            tag.strip() for row in roster[site] for tag in (row.area or "").split(",")
        }
        - {""}
        for site in web.home_texts(data_dir)
    }
    splits = {
        site: assign_split(roster[site][0].row_id if site_tags else None)
        for site, site_tags in tags.items()
    }
    train_tag_counts = Counter(
        tag for site in tags if splits[site] == "train" for tag in tags[site]
    )
    baseline_tags = sorted(
        train_tag_counts, key=lambda tag: (-train_tag_counts[tag], tag)
    )[:3]
    rows_by_site = group_by(sorted(rows), lambda row: row[0])
    suggestions = {}
    for site in tags:
        suggestions[site] = tuple(row[3] for row in rows_by_site[site])
        assert [row[1:3] for row in rows_by_site[site]] == [
            (n + 1, splits[site]) for n in range(len(baseline_tags))
        ]
        assert len(train_tag_counts.keys() & suggestions[site]) == len(baseline_tags)
    assert len(rows) == len(tags) * len(baseline_tags)
    assert_same_text_same_output(suggestions, data_dir)
    test_sites = [site for site in tags if splits[site] == "test"]
    hits = sum(not tags[site].isdisjoint(suggestions[site]) for site in test_sites)
    lift = hits / (
        sum(not tags[site].isdisjoint(baseline_tags) for site in test_sites) or 1
    )
    assert lift >= required(len(test_sites), {40: 1.2, 300: 1.5}, 0)
    return lift
