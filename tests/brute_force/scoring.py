"""Row-by-row reference implementations of report parsing, model fallback and enrichment."""

import re
from functools import cache
from itertools import takewhile

from tests.brute_force import files, web
from tests.brute_force.common import (
    FIT_LABELS,
    is_crawlable,
    group_by,
    is_pending,
    table,
)

PERSISTED_STATUSES = ("fetch_failed", "too_short", "ok", "error", "all_failed")


def parse_fit_label(response):
    labels_by_priority = ("Fit Muito Alto", "Fit Alto", "Fit Muito Baixo")
    return next(
        (label for label in labels_by_priority if label.lower() in response.lower()),
        "Fit Baixo",
    )


def parse_heading_number(line):
    stripped = line.lstrip(" #*")
    return (
        int(stripped[0])
        if stripped[:2] in ("1.", "2.", "3.", "4.", "5.") and ":" in line
        else None
    )


def parse_report(report):
    """Parse a report into its score and the text of sections 2 to 5."""
    lines, sections = (report or "").split("\n"), {}
    for i, line in enumerate(lines):
        if parse_heading_number(line):
            body_lines = takewhile(
                lambda next_line: not parse_heading_number(next_line), lines[i + 1 :]
            )
            section = "\n".join([line.partition(":")[2], *body_lines])
            while section != section.strip().strip("*"):
                section = section.strip().strip("*")
            sections.setdefault(parse_heading_number(line), section)
    numbers = [int(digits) for digits in re.findall("[0-9]+", sections.get(1, ""))]
    score = numbers[0] if numbers and numbers[0] <= 100 else None
    return score, *(sections.get(number) for number in range(2, 6))


def load_sorted_calls(data_dir):
    return sorted(
        table(data_dir, "model_calls"), key=lambda call: (call.called_at, call.call_id)
    )


def answers(data_dir):
    return [
        c
        for c in load_sorted_calls(data_dir)
        if c.error_text is None and c.response is not None
    ]


def parse_report_parts(data_dir):
    return [(call.call_id, *parse_report(call.response)) for call in answers(data_dir)]


def label_conflicts(data_dir):
    for row in table(data_dir, "roster"):
        score, *_, label_text = parse_report(row.justificativa)
        normalized = " ".join((label_text or "").lower().split())
        matches = [
            level
            for level in ("muito alto", "alto", "muito baixo", "baixo")
            if level in normalized
        ]
        if row.fit in FIT_LABELS and matches and f"Fit {matches[0].title()}" != row.fit:
            yield row.row_id, row.website, row.fit, f"Fit {matches[0].title()}", score


def top_matches_per_university(data_dir):
    def sort_key(row):
        score = parse_report(row.justificativa)[0]
        return FIT_LABELS.index(row.fit), 1 if score is None else -score, row.row_id

    high_fit_rows = sorted(
        (row for row in table(data_dir, "roster") if row.fit in FIT_LABELS[:2]),
        key=sort_key,
    )
    for university, rows in group_by(
        high_fit_rows, lambda row: (row.universidade or "").strip()
    ).items():
        rows_by_person = group_by(
            rows, lambda row: row.website if is_crawlable(row.website) else row.row_id
        )
        for rank, (row, *_) in zip(range(1, 11), rows_by_person.values()):
            score = parse_report(row.justificativa)[0]
            yield university, rank, row.row_id, row.professor, row.website, row.fit, score


@cache
def verdicts(data_dir):
    models = sorted(
        table(data_dir, "scoring_models"), key=lambda m: (m.fallback_rank, m.model_name)
    )
    verdict_by_website = {}
    for website, calls in group_by(
        load_sorted_calls(data_dir), lambda call: call.website
    ).items():
        latest_calls = {call.model_name: call for call in calls}
        replies = [
            latest_calls[model.model_name]
            for model in models
            if model.model_name in latest_calls
        ]
        for attempt, reply in enumerate(replies, 1):
            error = reply.error_text
            if error is None and reply.response is not None:
                outcome = "ok", parse_fit_label(reply.response), reply.response
            elif error is None:
                outcome = (
                    "error",
                    "Erro",
                    "Erro na análise: " + (reply.finish_reason or ""),
                )
            elif re.search("429|quota|resource exhausted", error.lower()):
                outcome = "deferred", None, None
            else:
                outcome = (
                    "all_failed",
                    "Erro",
                    "Erro na análise (Todos modelos falharam): " + error,
                )
            verdict_by_website[website] = (reply.model_name, attempt, *outcome)
            if outcome[0] != "all_failed":
                break
    return verdict_by_website


def score_with_fallback(data_dir):
    return [(website, *verdict) for website, verdict in verdicts(data_dir).items()]


def build_prompts(data_dir):
    pending_websites = {
        row.website for row in table(data_dir, "roster") if is_pending(row.fit)
    }
    for website, content, _ in web.crawl_sites(data_dir):
        for profile in (
            table(data_dir, "candidate_profiles")
            if content and website in pending_websites
            else ()
        ):
            parts = (
                profile.role_text,
                profile.profile_text,
                content[:8000],
                profile.instructions,
            )
            prompt = "\n\n".join(part or "" for part in parts)
            status_and_prompt = (
                ("too_short", None) if len(content) < 50 else ("ready", prompt)
            )
            yield profile.profile_id, website, *status_and_prompt, len(content) > 8000


def handle(data_dir, website, fit, report):
    """Return the status, label and report of one master row after an enrichment run."""
    if not is_pending(fit):
        return "finished", fit, report
    if not is_crawlable(website):
        return "invalid_url", fit, report
    content = web.visit(data_dir, website).content
    if content is None:
        return "fetch_failed", "Erro", "Erro ao acessar site"
    if len(content) < 50:
        return "too_short", "N/A", "Conteúdo insuficiente para análise."
    outcome = verdicts(data_dir).get(website, ())[2:]
    return (
        outcome
        if outcome and outcome[0] in PERSISTED_STATUSES
        else ("deferred", fit, report)
    )


def enrich_master(data_dir):
    for (
        source,
        row_number,
        _,
        _,
        _,
        website,
        _,
        fit,
        report,
        _,
    ) in files.ingest_new_files(data_dir):
        yield source, row_number, website, *handle(data_dir, website, fit, report)


def enrich_until_quota(data_dir):
    wait_seconds, quota_exhausted = 0, False
    for row in filter(lambda row: is_pending(row.fit), table(data_dir, "roster")):
        status, fit, report = handle(data_dir, row.website, row.fit, row.justificativa)
        if quota_exhausted:
            yield row.row_id, "not_reached", row.fit, row.justificativa, None
            continue
        quota_exhausted = status == "deferred" and row.website in verdicts(data_dir)
        yield row.row_id, (
            "quota_stop" if quota_exhausted else status
        ), fit, report, wait_seconds
        wait_seconds += 10 * (status in PERSISTED_STATUSES[1:])


def resume_enrichment(data_dir):
    results = sorted(
        table(data_dir, "saved_results"), key=lambda r: (r.saved_at, r.result_id)
    )
    latest_results = {result.row_id: result for result in results}
    for row in table(data_dir, "roster"):
        initial_state = latest_results.get(row.row_id, row)
        status, fit, report = handle(
            data_dir, row.website, initial_state.fit, initial_state.justificativa
        )
        is_recovered = status == "finished" and row.row_id in latest_results
        yield row.row_id, "recovered" if is_recovered else status, fit, report


def reset_and_rescore(data_dir):
    for row in table(data_dir, "roster"):
        status, fit, _ = handle(data_dir, row.website, None, None)
        if fit in FIT_LABELS and row.fit in FIT_LABELS:
            rank_delta = FIT_LABELS.index(row.fit) - FIT_LABELS.index(fit)
            movement = "up" if rank_delta > 0 else "down" if rank_delta < 0 else "same"
        else:
            movement = (
                "gained"
                if fit in FIT_LABELS
                else "lost" if row.fit in FIT_LABELS else "ungraded"
            )
        yield row.row_id, row.fit, status, fit, movement


def stream_enrich_rows(data_dir):
    for row in table(data_dir, "roster"):
        outcome = handle(data_dir, row.website, row.fit, row.justificativa)
        if outcome[0] in PERSISTED_STATUSES:
            yield row.row_id, row.website, *outcome
