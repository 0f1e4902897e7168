"""Crawl rules: which home page links to follow and how much text to keep per site."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.text import contains_any, ends_with_any
from rosterloom.operators.pages import resolve_links
from rosterloom.primitives.keyed import lookup_join

FOLLOWED_DECISIONS = ("keyword", "short_page")

# A blocklist up to this size is inlined in the query plan; a larger one is joined.
MAX_INLINE_SUFFIXES = 64


@dataclass(frozen=True)
class CrawlRules:
    """Term lists and limits for the crawl. Lengths are in code points; terms match as substrings."""

    # Keywords in an anchor or href that indicate research content.
    keywords: tuple[str, ...] = (
        "research",
        "publication",
        "project",
        "lab",
        "group",
        "pesquisa",
        "projeto",
    )
    # Host and path suffixes that are never requested.
    blocked_domains: tuple[str, ...] = (
        "linkedin.com",
        "twitter.com",
        "x.com",
        "facebook.com",
        "instagram.com",
        "youtube.com",
        "google.com",
        "researchgate.net",
    )
    blocked_extensions: tuple[str, ...] = (
        ".pdf",
        ".doc",
        ".docx",
        ".zip",
        ".png",
        ".jpg",
    )
    # Terms that mark an anchor as a navigation link.
    stop_terms: tuple[str, ...] = (
        "home",
        "contact",
        "email",
        "login",
        "sign in",
        "back",
    )

    short_page_below: int = 1_000
    long_page_above: int = 5_000
    short_page_budget: int = 3
    medium_page_budget: int = 2
    min_anchor_chars: int = 3
    thin_page_chars: int = 200
    long_page_content_chars: int = 15_000
    content_chars: int = 25_000

    @property
    def max_budget(self) -> int:
        return max(self.short_page_budget, self.medium_page_budget)

    def size_class(self, text_chars: Column) -> Column:
        return (
            F.when(text_chars > self.long_page_above, "long")
            .when(text_chars < self.short_page_below, "short")
            .otherwise("medium")
        )

    def is_substantial(self, text_chars: Column) -> Column:
        """Return whether a sub-page has enough text to be kept."""
        return text_chars > self.thin_page_chars

    def link_budget(self, size_class: Column) -> Column:
        """Return the number of sub-pages to add. Shorter home pages get a larger budget."""
        return (
            F.when(size_class == "short", self.short_page_budget)
            .when(size_class == "medium", self.medium_page_budget)
            .when(size_class == "long", 0)
        )


def classify_links(
    home_pages: DataFrame, blocklist: DataFrame | None, rules: CrawlRules
) -> DataFrame:
    """Return each home page link with the ``decision`` of the first matching rule.

    ``blocklist`` holds additional host suffixes to block in its ``suffix`` column.
    """
    # Links on long pages are never followed, so skip building their nested anchor text.
    shared_text = F.when(F.col("size_class") != "long", F.col("shared_text")).alias(
        "shared_text"
    )
    pages = home_pages.select(
        "website", "size_class", "link_budget", "links", shared_text
    )
    links = _flag_blocked_hosts(resolve_links(pages, base="website"), blocklist, rules)
    size_class, target, href, anchor = map(
        F.col, ("size_class", "target", "href", "anchor")
    )
    has_keyword = contains_any(anchor, rules.keywords) | contains_any(
        F.lower(href), rules.keywords
    )
    is_descriptive = (F.length(anchor) >= rules.min_anchor_chars) & ~contains_any(
        anchor, rules.stop_terms
    )
    decision = (
        F.when(size_class == "long", "long_page")
        .when(target.isNull(), "malformed")
        .when(
            (target == F.col("website")) | (href == "") | href.startswith("#"), "self"
        )
        .when(anchor == "", "no_anchor")
        .when(F.col("blocked"), "blocked_domain")
        .when(ends_with_any(F.lower("path"), rules.blocked_extensions), "blocked_file")
        .when(has_keyword, "keyword")
        .when((size_class == "short") & is_descriptive, "short_page")
        .otherwise("irrelevant")
    )
    return links.select(
        "website",
        "link_budget",
        "link_no",
        "href",
        "target",
        "anchor",
        decision.alias("decision"),
    )


def _flag_blocked_hosts(
    links: DataFrame, blocklist: DataFrame | None, rules: CrawlRules
) -> DataFrame:
    netloc = F.col("netloc")
    suffixes = (
        []
        if blocklist is None
        else [row.suffix for row in blocklist.take(MAX_INLINE_SUFFIXES + 1)]
    )
    if len(suffixes) <= MAX_INLINE_SUFFIXES:
        return links.withColumn(
            "blocked", ends_with_any(netloc, [*rules.blocked_domains, *suffixes])
        )
    blocked_hosts = (
        links.select(netloc)
        .distinct()
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.length(netloc))))
        .join(blocklist, F.right(netloc, "length") == F.col("suffix"), "left_semi")
        .select(netloc, F.lit(True).alias("listed"))
        .distinct()
    )
    is_blocked = (
        ends_with_any(netloc, rules.blocked_domains) | F.col("listed").isNotNull()
    )
    return lookup_join(links, blocked_hosts, "netloc").withColumn("blocked", is_blocked)
