"""Column names and schemas for the master, log and configuration tables."""

# Master table fields in file order. CSV headers use the capitalized form.
FIELDS = (
    "professor",
    "universidade",
    "area",
    "website",
    "email",
    "fit",
    "justificativa",
)
PERSON_FIELDS = ("professor", "universidade", "area", "email")
RESULT_FIELDS = ("fit", "justificativa")
DISPLAY_FIELDS = (
    "professor",
    "universidade",
    "fit",
    "area",
    "website",
    "justificativa",
)

# Columns populated by jobs. Any that are missing from the master table are added as nulls on read.
MANAGED_COLUMNS = {
    "fit": "string",
    "justificativa": "string",
    "saved_at": "timestamp",
    "result_id": "bigint",
    "file_name": "string",
    "record_no": "bigint",
    "arrived_at": "timestamp",
    "extras": "map<string, string>",
}

TABLE_SCHEMAS = {
    "roster": "row_id bigint, " + ", ".join(f"{field} string" for field in FIELDS),
    "batch_files": "file_name string, modified_at timestamp, csv_text string",
    "page_fetches": (
        "fetch_id bigint, url string, host string, fetched_at timestamp, http_status int, "
        "error_text string, elapsed_ms int, html string"
    ),
    "redirects": (
        "hop_id bigint, from_url string, to_url string, http_status int, seen_at timestamp"
    ),
    "model_calls": (
        "call_id bigint, run_id bigint, website string, model_name string, called_at timestamp, "
        "latency_ms int, prompt_tokens int, output_tokens int, finish_reason string, "
        "response string, error_text string"
    ),
    "saved_results": (
        "result_id bigint, row_id bigint, saved_at timestamp, fit string, justificativa string"
    ),
    "scoring_models": "model_name string, fallback_rank int",
    "blocked_domains": "suffix string",
    "candidate_profiles": (
        "profile_id bigint, role_text string, profile_text string, instructions string"
    ),
    "filter_selections": (
        "selection_id bigint, fits array<string>, areas array<string>, "
        "universities array<string>, professor string"
    ),
}
