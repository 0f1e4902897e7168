"""Row-by-row reference implementations of the batch file jobs."""

import csv
import io
from collections import Counter, defaultdict
from fnmatch import fnmatchcase
from types import SimpleNamespace

from pandas._libs.parsers import STR_NA_VALUES

from tests.brute_force.common import (
    FIELDS,
    get_field_values,
    is_pending,
    normalize_site_key,
    table,
)

MANUAL_LABELS = (
    "high",
    "very high",
    "veryhigh",
    "low",
    "very low",
    "verylow",
    "medium",
    "fit medium",
)
HEADER_ALIASES = {
    "nome": "professor",
    "university": "universidade",
    "analise_llm": "justificativa",
}


def parse_csv(text):
    """Parse CSV text and return its status, header, null-padded records and number of short records."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""), strict=True
    )
    try:
        rows = [row for row in reader if row]
    except csv.Error:
        return "unclosed_quote", None, None, None
    if not rows:
        return "no_header", None, None, None
    header, *records = rows
    if any(len(record) > len(header) for record in records):
        return "too_many_fields", None, None, None
    padded_records = [
        [None if cell in STR_NA_VALUES else cell for cell in record]
        + [None] * (len(header) - len(record))
        for record in records
    ]
    return (
        "ok",
        header,
        padded_records,
        sum(len(record) < len(header) for record in records),
    )


def classify_file(name):
    if fnmatchcase(name, "professores_data*.csv"):
        return "legacy"
    return "new" if fnmatchcase(name, "novos_*.csv") else "other"


def iter_valid_files(data_dir, kind=None):
    for file in table(data_dir, "batch_files"):
        status, header, records, _ = parse_csv(file.csv_text)
        if status == "ok" and kind in (None, classify_file(file.file_name)):
            yield SimpleNamespace(
                name=file.file_name,
                modified_at=file.modified_at,
                header=header,
                records=records,
            )


def map_header_to_field(kind, header):
    if kind == "new":
        return header.lower() if header.lower() in FIELDS else None
    name = header.strip().lower()
    return name if name in FIELDS[:-1] else HEADER_ALIASES.get(name)


def iter_mapped_records(files, kind):
    for file in files:
        for record_number, cells in enumerate(file.records, 1):
            values, extras = {}, {}
            for header, cell in zip(file.header, cells):
                if cell is not None and map_header_to_field(kind, header):
                    values.setdefault(map_header_to_field(kind, header), cell)
                elif cell is not None:
                    extras.setdefault(header[:1].upper() + header[1:].lower(), cell)
            yield SimpleNamespace(
                place=(file.name, record_number),
                modified_at=file.modified_at,
                extras="\n".join(f"{name}={extras[name]}" for name in sorted(extras))
                or None,
                **{field: values.get(field) for field in FIELDS},
            )


def dedup_last_per_site(files):
    return list(
        {
            normalize_site_key(r.website): r
            for r in iter_mapped_records(files, "legacy")
        }.values()
    )


def iter_unseen_records(records, master):
    seen = {row.website for row in master}
    for record in records:
        if record.website not in seen:
            seen.add(record.website)
            yield record


def load_new_records(data_dir):
    return list(iter_mapped_records(iter_valid_files(data_dir, "new"), "new"))


def iter_cleaned_files(data_dir):
    for file in iter_valid_files(data_dir, "legacy"):
        normalized_headers = [name.strip().lower() for name in file.header]
        file.label = (
            normalized_headers.index("fit") if "fit" in normalized_headers else None
        )
        file.report = (
            file.header.index("analise_llm") if "analise_llm" in file.header else None
        )
        file.before = file.removed = file.cleared = 0
        for cells in file.records if file.label is not None else ():
            file.before += cells[file.label] is not None
            if (cells[file.label] or "").strip().lower() in MANUAL_LABELS:
                cells[file.label] = None
                file.removed += 1
        for cells in file.records if file.removed and file.report is not None else ():
            if cells[file.label] is None and cells[file.report] is not None:
                cells[file.report] = None
                file.cleared += 1
        yield file


def read_batch_files(data_dir):
    for file in iter_valid_files(data_dir):
        for record_number, cells in enumerate(file.records, 1):
            for column_number, (header, cell) in enumerate(zip(file.header, cells), 1):
                yield file.name, record_number, column_number, header, cell


def batch_file_audit(data_dir):
    for file in table(data_dir, "batch_files"):
        status, header, records, num_short_records = parse_csv(file.csv_text)
        counts = (
            (len(header), len(records), num_short_records)
            if status == "ok"
            else (None,) * 3
        )
        yield file.file_name, classify_file(file.file_name), status, *counts


def header_drift_report(data_dir):
    for kind in ("legacy", "new"):
        files_by_header = defaultdict(set)
        non_null_counts = Counter()
        for file in iter_valid_files(data_dir, kind):
            for column_index, header in enumerate(file.header):
                files_by_header[header].add(file.name)
                non_null_counts[header] += sum(
                    cells[column_index] is not None for cells in file.records
                )
        for header, file_names in files_by_header.items():
            yield kind, header, map_header_to_field(kind, header), len(
                file_names
            ), non_null_counts[header]


def migrate_legacy_files(data_dir):
    return [
        (*r.place, *get_field_values(r))
        for r in dedup_last_per_site(iter_valid_files(data_dir, "legacy"))
    ]


def migration_audit(data_dir):
    files = list(iter_valid_files(data_dir, "legacy"))
    retained_keys = {record.place for record in dedup_last_per_site(files)}
    rows = []
    for file in files:
        duplicates = [
            r
            for r in iter_mapped_records([file], "legacy")
            if r.place not in retained_keys
        ]
        num_read = len(file.records)
        num_null_websites = sum(r.website is None for r in duplicates)
        rows.append(
            (
                file.name,
                num_read,
                num_read - len(duplicates),
                len(duplicates),
                num_null_websites,
            )
        )
    return [
        *rows,
        (
            "*",
            *(sum(row[column_index] for row in rows) for column_index in range(1, 5)),
        ),
    ]


def clean_legacy_files(data_dir):
    for file in iter_cleaned_files(data_dir):
        for record_number, cells in enumerate(file.records, 1):
            fit, report = (
                None if index is None else cells[index]
                for index in (file.label, file.report)
            )
            yield file.name, record_number, fit, report, file.removed > 0


def cleaning_audit(data_dir):
    for file in iter_cleaned_files(data_dir):
        header = None if file.label is None else file.header[file.label]
        yield file.name, header, file.before, file.before - file.removed, file.removed, file.cleared


def ingest_new_files(data_dir):
    roster = table(data_dir, "roster")
    for row in roster:
        yield "roster", row.row_id, *get_field_values(row), None
    for record in iter_unseen_records(load_new_records(data_dir), roster):
        yield *record.place, *get_field_values(record), record.extras


def ingest_decisions(data_dir):
    roster = table(data_dir, "roster")
    records = load_new_records(data_dir)
    roster_by_website = {row.website: row for row in reversed(roster)}
    added_keys = {record.place for record in iter_unseen_records(records, roster)}
    for record in records:
        if row := roster_by_website.get(record.website):
            conflicting_fields = [
                field
                for field in ("professor", "universidade", "area", "email")
                if getattr(record, field) not in (None, getattr(row, field))
            ]
            yield *record.place, record.website, "known", row.row_id, ",".join(
                conflicting_fields
            )
        else:
            decision = "added" if record.place in added_keys else "repeat"
            yield *record.place, record.website, decision, None, None


def rebuild_master(data_dir):
    master = dedup_last_per_site(iter_cleaned_files(data_dir))
    for record in [*master, *iter_unseen_records(load_new_records(data_dir), master)]:
        yield *record.place, *get_field_values(record), is_pending(record.fit)


def stream_ingest_files(data_dir):
    records = sorted(load_new_records(data_dir), key=lambda r: (r.modified_at, r.place))
    return [
        (*r.place, *get_field_values(r))
        for r in iter_unseen_records(records, table(data_dir, "roster"))
    ]


def master_csv_round_trip(data_dir):
    for row in table(data_dir, "roster"):
        yield row.row_id, *(
            None if value in STR_NA_VALUES else value for value in get_field_values(row)
        )
