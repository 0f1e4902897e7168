"""In-memory table loading and helpers shared by the reference implementations."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

FIELDS = (
    "professor",
    "universidade",
    "area",
    "website",
    "email",
    "fit",
    "justificativa",
)
FIT_LABELS = ("Fit Muito Alto", "Fit Alto", "Fit Baixo", "Fit Muito Baixo")


@cache
def table(data_dir, name):
    """Load a Parquet table as a list of records, deduplicated and sorted by its first column."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    rows_by_id = {next(iter(row.values())): row for row in rows}
    return [SimpleNamespace(**rows_by_id[key]) for key in sorted(rows_by_id)]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_field_values(row):
    return tuple(getattr(row, field) for field in FIELDS)


def is_pending(fit):
    return (
        fit is None
        or fit == "N/A"
        or fit.strip().lower() in ("", "nan", "none", "erro")
    )


def is_crawlable(website):
    return website is not None and "http" in website


def normalize_site_key(website):
    return None if website is None else website.strip().rstrip("/")


def page_url(address):
    return address.partition("#")[0]


def is_failed_fetch(fetch):
    return fetch.error_text is not None or 400 <= (fetch.http_status or 0) <= 599


def find_connected_components(members_by_value):
    """Map each member to its connected component, where members that share a value are connected."""
    components = {}
    for members in members_by_value.values():
        merged = set().union(*(components.get(member, {member}) for member in members))
        components.update(dict.fromkeys(merged, merged))
    return components
