"""SQL fragments shared by the ``*_sql`` modules, which reimplement queries in DuckDB to validate them."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
HIGH_GRADES = "('Fit Muito Alto', 'Fit Alto')"
GRADES = "('Fit Muito Alto', 'Fit Alto', 'Fit Baixo', 'Fit Muito Baixo')"
IS_CRAWLABLE = "coalesce(contains(website, 'http'), false)"
IS_FETCH_FAILED = (
    "(error_text IS NOT NULL OR coalesce(http_status BETWEEN 400 AND 599, false))"
)
IS_ANSWERED = "(error_text IS NULL AND response IS NOT NULL)"
IS_QUOTA_ERROR = (
    "coalesce(regexp_matches(lower(error_text), '429|quota|resource exhausted'), false)"
)
EMAIL_ADDRESSES = (
    r"regexp_extract_all(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')"
)
RESPONSE_GRADE = """CASE
    WHEN contains(lower(response), 'fit muito alto') THEN 'Fit Muito Alto'
    WHEN contains(lower(response), 'fit alto') THEN 'Fit Alto'
    WHEN contains(lower(response), 'fit muito baixo') THEN 'Fit Muito Baixo'
    ELSE 'Fit Baixo' END"""

CALLS = "(SELECT DISTINCT * FROM model_calls)"
FETCHES = "(SELECT DISTINCT * FROM page_fetches)"
RESULTS = "(SELECT DISTINCT * FROM saved_results)"
MERGED_ROSTER = """(
    SELECT r.* REPLACE (
               if(s.result_id IS NULL, r.fit, s.fit) AS fit,
               if(s.result_id IS NULL, r.justificativa, s.justificativa) AS justificativa),
           s.result_id, s.saved_at
    FROM roster r LEFT JOIN saved_results s ON r.row_id = s.row_id
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY s.saved_at DESC, s.result_id DESC) = 1
)"""


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_pending_sql(fit: str = "fit") -> str:
    normalized_fit = f"lower({strip_sql(fit)})"
    return f"({fit} IS NULL OR {fit} = 'N/A' OR {normalized_fit} IN ('', 'nan', 'none', 'erro'))"


def normalize_name_sql(name: str) -> str:
    return f"nullif(trim(regexp_replace(lower(nfc_normalize({name})), '{WHITESPACE_PATTERN}+', ' ', 'g')), '')"


def utc_day_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"
