"""Reference implementations of the crawl queries, processing sites and links sequentially."""

import re
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from types import SimpleNamespace
from urllib.parse import urljoin, urlparse

from tests.brute_force.common import (
    FIT_LABELS,
    find_connected_components,
    is_crawlable,
    is_failed_fetch,
    group_by,
    page_url,
    table,
)

HIDDEN_TAGS = ("script", "style", "nav", "footer", "iframe")
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
SOCIAL_DOMAINS = (
    "linkedin.com twitter.com x.com facebook.com instagram.com youtube.com google.com "
    "researchgate.net"
).split()


class HtmlTreeBuilder(HTMLParser):
    """Parse HTML into nested (tag, attributes, children) tuples, with text nodes as plain strings."""

    def __init__(self, html):
        super().__init__()
        self.path = [(None, {}, [])]
        self.in_text = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self.path[-1][2].append((tag, dict(attrs), []))
        if tag not in VOID_TAGS:
            self.path.append(self.path[-1][2][-1])

    def handle_endtag(self, tag):
        self.in_text = False
        if any(element[0] == tag for element in self.path):
            while self.path.pop()[0] != tag:
                pass

    def handle_data(self, data):
        children = self.path[-1][2]
        children.append((children.pop() if self.in_text else "") + data)
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = handle_comment


def iter_visible_nodes(element):
    for child in element[2]:
        if isinstance(child, str):
            yield child
        elif child[0] not in HIDDEN_TAGS:
            yield child
            yield from iter_visible_nodes(child)


def get_text_nodes(element):
    return [
        node for node in iter_visible_nodes(element) if isinstance(node, str) and node
    ]


def parse_page(html):
    """Extract a page's visible text and its links as (href, anchor) pairs."""
    root = HtmlTreeBuilder(html).path[0]
    chunks = re.split("  |\n", "\n".join(" ".join(get_text_nodes(root)).splitlines()))
    links = [
        (node[1]["href"] or "", "".join(get_text_nodes(node)).strip().lower())
        for node in iter_visible_nodes(root)
        if not isinstance(node, str) and node[0] == "a" and "href" in node[1]
    ]
    return "\n".join(filter(None, map(str.strip, chunks))), links


def resolve_href(base, href):
    """Resolve ``href`` against ``base`` and return (target, netloc, path), or None if malformed."""
    try:
        target = urljoin(page_url(base), re.sub(r"\A[\x00- ]+|[\t\r\n]", "", href))
        url_parts = urlparse(target)
    except ValueError:
        return None
    return target, url_parts.netloc, url_parts.path


def load_sorted_fetches(data_dir):
    return sorted(
        table(data_dir, "page_fetches"), key=lambda f: (f.fetched_at, f.fetch_id)
    )


@cache
def latest_fetches(data_dir):
    return {fetch.url: fetch for fetch in load_sorted_fetches(data_dir)}


@cache
def pages(data_dir):
    return {
        url: parse_page(f.html)
        for url, f in latest_fetches(data_dir).items()
        if not is_failed_fetch(f)
    }


def classify_link(website, size, href, anchor, url_parts, blocked_suffixes):
    if size == "long":
        return "long_page"
    if url_parts is None:
        return "malformed"
    target, netloc, path = url_parts
    rules = {
        "self": target == website or href[:1] in ("", "#"),
        "no_anchor": not anchor,
        "blocked_domain": netloc.endswith(blocked_suffixes),
        "blocked_file": path.lower().endswith(
            (".pdf", ".doc", ".docx", ".zip", ".png", ".jpg")
        ),
        "keyword": re.search(
            "research|publication|project|lab|group|pesquisa|projeto",
            f"{anchor} {href.lower()}",
        ),
        "short_page": size == "short"
        and len(anchor) > 2
        and not re.search("home|contact|email|login|sign in|back", anchor),
    }
    return next(
        (decision for decision, applies in rules.items() if applies), "irrelevant"
    )


def request_rounds(data_dir, site):
    candidates = [
        link for link in site.links if link.decision in ("keyword", "short_page")
    ]
    queue = [
        group[0] for group in group_by(candidates, lambda link: link.target).values()
    ]
    round_no = 0
    while queue and (remaining_budget := site.budget - len(site.kept)):
        round_no += 1
        batch = queue[:remaining_budget]
        queue = queue[remaining_budget:]
        for link in batch:
            url = page_url(link.target)
            outcome = "failed" if url in latest_fetches(data_dir) else "missing"
            if url in pages(data_dir):
                link.text = pages(data_dir)[url][0]
                outcome = "kept" if len(link.text) > 200 else "thin"
            site.requests.append((link.number, link.target, round_no, outcome))
            site.kept += [link] * (outcome == "kept")


@cache
def visit(data_dir, website):
    fetch = latest_fetches(data_dir).get(page_url(website))
    site = SimpleNamespace(
        website=website, fetch=fetch, content=None, links=[], kept=[], requests=[]
    )
    if fetch is None or is_failed_fetch(fetch):
        return site
    site.text, links = pages(data_dir)[fetch.url]
    site.size = ("short", "medium", "long")[
        (len(site.text) >= 1000) + (len(site.text) > 5000)
    ]
    site.budget = {"short": 3, "medium": 2, "long": 0}[site.size]
    blocked_suffixes = (
        *SOCIAL_DOMAINS,
        *(row.suffix for row in table(data_dir, "blocked_domains")),
    )
    for link_no, (href, anchor) in enumerate(links, 1):
        url_parts = resolve_href(website, href)
        decision = classify_link(
            website, site.size, href, anchor, url_parts, blocked_suffixes
        )
        target = url_parts and url_parts[0]
        site.links.append(
            SimpleNamespace(
                number=link_no,
                href=href,
                target=target,
                anchor=anchor,
                decision=decision,
            )
        )
    request_rounds(data_dir, site)
    site.sections = [
        f"\n--- CONTEÚDO EXTRA ({link.anchor.upper()}) ---\nLink: {link.target}\n{link.text}"
        for link in site.kept
    ]
    site.uncut = (
        f"--- CONTEÚDO DA HOME PAGE ({website}) ---\n{site.text}\n"
        + "\n".join(site.sections)
    )
    site.content = site.uncut[: 15000 if site.size == "long" else 25000]
    return site


def sites(data_dir):
    websites = {
        row.website for row in table(data_dir, "roster") if is_crawlable(row.website)
    }
    return [visit(data_dir, website) for website in sorted(websites)]


def home_texts(data_dir):
    return {site.website: site.text for site in sites(data_dir) if site.content}


def page_text(data_dir):
    return [(url, text, len(text)) for url, (text, _) in pages(data_dir).items()]


def page_links(data_dir):
    for url, (_, links) in pages(data_dir).items():
        for link_no, link in enumerate(links, 1):
            yield url, link_no, *link


@cache
def resolve_links(data_dir):
    return [
        (url, link_no, *url_parts)
        for url, link_no, href, _ in page_links(data_dir)
        if (url_parts := resolve_href(url, href))
    ]


def fetch_home_pages(data_dir):
    for site in sites(data_dir):
        if site.content:
            yield site.website, site.fetch.fetch_id, "ok", len(
                site.text
            ), site.size, site.budget
        elif site.fetch:
            yield site.website, site.fetch.fetch_id, "failed", None, None, None
        else:
            yield site.website, None, "missing", None, None, None


def link_decisions(data_dir):
    for site in sites(data_dir):
        for link in site.links:
            yield site.website, link.number, link.target, link.decision


def followed_links(data_dir):
    for site in sites(data_dir):
        for slot, link in enumerate(site.kept, 1):
            yield site.website, slot, link.number, link.target, link.anchor, len(
                link.text
            )


def crawl_sites(data_dir):
    return [(site.website, site.content, len(site.kept)) for site in sites(data_dir)]


def prompt_coverage(data_dir):
    for site in sites(data_dir):
        for slot, link in enumerate(site.kept, 1):
            section = site.sections[slot - 1]
            included_text = site.uncut[:8000][site.uncut.index(section) :][
                : len(section)
            ]
            yield site.website, slot, link.target, len(section), len(included_text)


def crawl_in_rounds(data_dir):
    return [
        (site.website, *request)
        for site in sites(data_dir)
        for request in site.requests
    ]


def keyword_yield(data_dir):
    keyword_counts = {
        word: Counter()
        for word in "research publication project lab group pesquisa projeto".split()
    }
    for site in sites(data_dir):
        outcomes = {link_no: outcome for link_no, _, _, outcome in site.requests}
        for link in (link for link in site.links if link.decision == "keyword"):
            matches = [
                word
                for word in keyword_counts
                if word in link.anchor or word in link.href.lower()
            ]
            outcome = outcomes.get(link.number)
            for word in matches:
                keyword_counts[word].update(
                    {
                        "all": 1,
                        outcome: 1,
                        "sole": outcome == "kept" and len(matches) == 1,
                    }
                )
    for word, counts in keyword_counts.items():
        outcome_counts = [
            counts[outcome] for outcome in ("kept", "thin", "failed", "missing")
        ]
        keep_rate = (
            counts["kept"] / sum(outcome_counts) if sum(outcome_counts) else None
        )
        yield word, counts["all"], sum(outcome_counts), *outcome_counts, int(
            counts["sole"]
        ), keep_rate


def extraction_audit(data_dir):
    row_counts = Counter(row.website for row in table(data_dir, "roster"))
    for website, content, _ in crawl_sites(data_dir):
        status = (
            "failed"
            if content is None
            else "very_short" if len(content) < 200 else "fine"
        )
        yield website, status, len(content or ""), content and content[
            :500
        ], row_counts[website]


def crawl_frontier(data_dir):
    websites_by_missing_url = defaultdict(set)
    home_urls = set()
    for site in sites(data_dir):
        if site.fetch is None:
            home_urls.add(page_url(site.website))
            websites_by_missing_url[page_url(site.website)].add(site.website)
        for _, target, _, outcome in site.requests:
            if outcome == "missing":
                websites_by_missing_url[page_url(target)].add(site.website)
    for url, websites in websites_by_missing_url.items():
        if url.startswith(("http://", "https://")):
            yield url, len(websites), url in home_urls


def broken_links(data_dir):
    last_success_at = {
        f.url: f.fetched_at
        for f in load_sorted_fetches(data_dir)
        if not is_failed_fetch(f)
    }
    for url, links in group_by(
        resolve_links(data_dir), lambda link: page_url(link[2])
    ).items():
        fetch = latest_fetches(data_dir).get(url)
        if fetch and is_failed_fetch(fetch):
            counts = len(links), len({link[0] for link in links})
            yield url, fetch.http_status, fetch.error_text, *counts, last_success_at.get(
                url
            )


def versions(data_dir):
    return group_by(
        (f for f in load_sorted_fetches(data_dir) if not is_failed_fetch(f)),
        lambda f: f.url,
    )


def changed_pages(data_dir):
    for url, fetches in versions(data_dir).items():
        for old, new in pairwise(fetches):
            old_text = parse_page(old.html)[0]
            new_text = parse_page(new.html)[0]
            change_type = "markup" if old_text == new_text else "text"
            if (old.html or "") == (new.html or ""):
                change_type = "none"
            yield new.fetch_id, url, old.fetch_id, change_type, len(new_text) - len(
                old_text
            )


def stale_reports(data_dir):
    calls = sorted(table(data_dir, "model_calls"), key=lambda call: call.called_at)
    scored_at = {
        c.website: c.called_at
        for c in calls
        if c.error_text is None and c.response is not None
    }
    fetches_by_url = versions(data_dir)
    for row in table(data_dir, "roster"):
        if row.fit in FIT_LABELS and row.website in scored_at:
            fetches = fetches_by_url[page_url(row.website)]
            prior_fetches = [
                fetch for fetch in fetches if fetch.fetched_at <= scored_at[row.website]
            ]
            if (
                prior_fetches
                and parse_page(prior_fetches[-1].html)[0]
                != parse_page(fetches[-1].html)[0]
            ):
                fetch_ids = prior_fetches[-1].fetch_id, fetches[-1].fetch_id
                yield row.row_id, row.website, scored_at[row.website], *fetch_ids


def reset_stale_reports(data_dir):
    stale_row_ids = {row[0] for row in stale_reports(data_dir)}
    for row in table(data_dir, "roster"):
        new_values = (
            (None, None, row.fit)
            if row.row_id in stale_row_ids
            else (row.fit, row.justificativa, None)
        )
        yield row.row_id, *new_values


def build_adjacency_map(data_dir):
    graph = {url: set() for url in pages(data_dir)}
    for url, _, target, _, _ in resolve_links(data_dir):
        if page_url(target) in graph and page_url(target) != url:
            graph[url].add(page_url(target))
    return graph


def crawl_depth(data_dir):
    graph = build_adjacency_map(data_dir)
    depth_and_root = {
        page_url(website): (0, page_url(website)) for website in home_texts(data_dir)
    }
    queue = sorted(depth_and_root)
    for url in queue:
        for target in graph[url] - depth_and_root.keys():
            depth_and_root[target] = (
                depth_and_root[url][0] + 1,
                depth_and_root[url][1],
            )
            queue.append(target)
    return [(url, *entry) for url, entry in depth_and_root.items()]


def page_authority(data_dir):
    graph = build_adjacency_map(data_dir)
    page_rank = dict.fromkeys(graph, 1.0)
    for _ in range(20):
        dangling_share = sum(
            page_rank[url] / len(graph) for url in graph if not graph[url]
        )
        contributions = dict.fromkeys(graph, dangling_share)
        for url, targets in graph.items():
            for target in targets:
                contributions[target] += page_rank[url] / len(targets)
        page_rank = {url: 0.15 + 0.85 * contributions[url] for url in graph}
    in_degree = Counter(target for targets in graph.values() for target in targets)
    return [(url, in_degree[url], len(graph[url]), page_rank[url]) for url in graph]


def research_circles(data_dir):
    websites_by_target = defaultdict(set)
    for website, _, target, decision in link_decisions(data_dir):
        if decision == "keyword" and page_url(target) in pages(data_dir):
            websites_by_target[page_url(target)].add(website)
    components = find_connected_components(websites_by_target)
    for website in home_texts(data_dir):
        component = components.get(website, {website})
        yield website, min(component), len(component)
