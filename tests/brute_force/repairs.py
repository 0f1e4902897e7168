"""Row-by-row reference implementations of the master table repair jobs."""

import re
import unicodedata
from collections import Counter, defaultdict

from tests.brute_force import scoring, web
from tests.brute_force.common import group_by, page_url, is_pending, table


def loose(address):
    return re.sub(r"\Ahttps?://", "", page_url(address or "").strip().lower()).rstrip(
        "/"
    )


def normalize_text(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().split())


def recover_paid_answers(data_dir):
    calls_by_website = {call.website: call for call in scoring.answers(data_dir)}
    resets = group_by(
        (r for r in table(data_dir, "saved_results") if r.fit is None),
        lambda r: r.row_id,
    )
    for row in table(data_dir, "roster"):
        call, unchanged = calls_by_website.get(row.website), (
            None,
            row.fit,
            row.justificativa,
        )
        if not is_pending(row.fit) or call is None:
            yield row.row_id, (
                "unanswered" if is_pending(row.fit) else "finished"
            ), *unchanged
        elif any(call.called_at <= reset.saved_at for reset in resets[row.row_id]):
            yield row.row_id, "outdated", *unchanged
        else:
            yield row.row_id, "recovered", call.call_id, scoring.parse_fit_label(
                call.response
            ), call.response


def repair_websites(data_dir):
    valid_urls = (
        url
        for url in web.pages(data_dir)
        if re.match("https?://", url) and "#" not in url
    )
    url_variants = group_by(
        sorted(valid_urls, key=lambda url: (not url.startswith("https"), url)), loose
    )
    working_sites = web.home_texts(data_dir)
    for row in table(data_dir, "roster"):
        if (
            row.website not in working_sites
            and loose(row.website)
            and url_variants[loose(row.website)]
        ):
            yield row.row_id, row.website, "repaired", url_variants[loose(row.website)][
                0
            ], is_pending(row.fit)
        else:
            status = "working" if row.website in working_sites else "unrepaired"
            yield row.row_id, row.website, status, row.website, False


def fill_roster_gaps(data_dir):
    def get_host(row):
        return re.split("[/?:]", loose(row.website))[0]

    def extract_emails(row):
        links = (
            web.pages(data_dir)[page_url(row.website)][1]
            if row.website in home_texts
            else ()
        )
        mailto_text = " ".join(
            href.partition("?")[0]
            for href, _ in links
            if href.lower().startswith("mailto:")
        )
        return set(
            re.findall(
                r"[a-z0-9._%+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+", mailto_text.lower()
            )
        )

    home_texts = web.home_texts(data_dir)
    university_counts = defaultdict(Counter)
    for row in table(data_dir, "roster"):
        if "." in get_host(row) and (row.universidade or "").strip():
            university_counts[get_host(row)][row.universidade.strip()] += 1
    for row in table(data_dir, "roster"):
        counts = university_counts[get_host(row)]
        majority_names = [
            name
            for name, count in counts.items()
            if count >= 2 and 2 * count > counts.total()
        ]
        pairs = (
            (row.universidade, majority_names),
            (row.email, [*extract_emails(row)]),
        )
        fill_flags = [
            len(candidates) == 1 and not (value or "").strip()
            for value, candidates in pairs
        ]
        yield row.row_id, *(
            candidates[0] if fill else value
            for (value, candidates), fill in zip(pairs, fill_flags)
        ), *fill_flags


def final_urls(data_dir):
    hops = sorted(
        table(data_dir, "redirects"), key=lambda hop: (hop.seen_at, hop.hop_id)
    )
    redirect_map = {hop.from_url: hop.to_url for hop in hops}
    for site in web.sites(data_dir):
        url = page_url(site.website)
        for _ in range(30):
            url = url if redirect_map.get(url) is None else redirect_map[url]
        if redirect_map.get(url) is None:
            yield url


def discover_professors(data_dir):
    roster = table(data_dir, "roster")
    pages = web.pages(data_dir)
    websites = [row.website for row in roster if row.website is not None]
    known_urls = set(map(loose, [*websites, *final_urls(data_dir)]))
    inbound_links = defaultdict(set)
    for url, link_number, target, _, _ in web.resolve_links(data_dir):
        page, name = page_url(target), normalize_text(pages[url][1][link_number - 1][1])
        if (
            page in pages
            and page != url
            and " " in name
            and loose(page) not in known_urls
        ):
            if f"{normalize_text(pages[page][0])} ".startswith(f"{name} "):
                inbound_links[page].add((name, url))
    known_names = {normalize_text(row.professor) for row in roster}
    for page, links in inbound_links.items():
        ((name, _),) = Counter(name for name, _ in sorted(links)).most_common(1)
        yield page, name, len({url for _, url in links}), name in known_names
