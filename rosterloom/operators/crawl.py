"""One-hop crawl implemented as joins against the fetch log."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.text import null_to_empty
from rosterloom.functions.urls import is_crawlable, strip_fragment
from rosterloom.operators.link_rules import (
    FOLLOWED_DECISIONS,
    CrawlRules,
    classify_links,
)
from rosterloom.operators.pages import look_up_pages, lookup_outcome
from rosterloom.primitives.keyed import top_n_per_key, union_all
from rosterloom.primitives.scratch import materialize

# Site text section templates. Arguments: (website, home text) and (anchor, target, sub-page text).
HOME_SECTION_TEMPLATE = "--- CONTEÚDO DA HOME PAGE (%s) ---\n%s\n"
SUB_PAGE_SECTION_TEMPLATE = "\n--- CONTEÚDO EXTRA (%s) ---\nLink: %s\n%s"
SECTION_SEPARATOR = "\n"

SHORT_CONTENT_THRESHOLD = 200
PREVIEW_CHARS = 500


def get_crawlable_sites(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the distinct crawlable websites in master rows, with optional per-site aggregates."""
    crawlable = rows.filter(is_crawlable())
    if aggregates:
        return crawlable.groupBy("website").agg(*aggregates)
    return crawlable.select("website").distinct()


@dataclass(frozen=True)
class StoredCrawl:
    """A crawl over the pages stored in ``fetches``.

    ``sites`` arguments must have one row per ``website``. Windows are partitioned by website, so
    partition size is bounded by the number of links on one home page.
    """

    fetches: DataFrame
    blocked_domains: DataFrame | None = None
    rules: CrawlRules = CrawlRules()

    # Each batch (wave) of an enrichment run rescans the fetch log, so use large batches.
    wave_rows: ClassVar[int] = 100_000

    def for_one_run(self) -> "StoredCrawl":
        """Return ``self``, since a stored crawl has no per-run state."""
        return self

    def home_pages(self, sites: DataFrame, with_links: bool = False) -> DataFrame:
        """Add each site's ``outcome`` and, if it is ``ok``, its text, size class and link budget."""
        homes = look_up_pages(
            sites.withColumn("url", strip_fragment("website")), self.fetches, with_links
        )
        is_ok = F.col("ok")
        text_chars = F.col("text_chars")
        classified = homes.withColumns(
            {
                "outcome": lookup_outcome("ok"),
                "text_chars": F.when(is_ok, text_chars),
                "size_class": F.when(is_ok, self.rules.size_class(text_chars)),
            }
        )
        return classified.withColumn(
            "link_budget", self.rules.link_budget(F.col("size_class"))
        )

    def home_texts(self, sites: DataFrame) -> DataFrame:
        """Return the sites whose home page was fetched successfully, with its ``text``."""
        return self.home_pages(sites).filter("ok").select(*sites.columns, "text")

    def parsed_homes(self, sites: DataFrame, keep_text: bool = False) -> DataFrame:
        """Materialize ``home_pages`` with links so that downstream steps do not re-parse them."""
        homes = self.home_pages(sites, with_links=True)
        return materialize(homes if keep_text else homes.drop("text"))

    def link_decisions(self, homes: DataFrame) -> DataFrame:
        """Classify each home page link by whether it may be followed and why."""
        return classify_links(homes, self.blocked_domains, self.rules)

    def link_queue(self, homes: DataFrame) -> DataFrame:
        """Return the first followable link per home page and target, with the ``url`` to fetch."""
        decisions = self.link_decisions(homes.filter(F.col("link_budget") > 0))
        followable = decisions.filter(F.col("decision").isin(*FOLLOWED_DECISIONS))
        first_links = top_n_per_key(followable, ["website", "target"], ["link_no"], 1)
        return materialize(
            first_links.drop("href", "decision", "place").withColumn(
                "url", strip_fragment("target")
            )
        )

    def probe(self, queue: DataFrame) -> DataFrame:
        """Add each queued link's page and ``outcome``: missing, failed, thin or kept."""
        is_substantial = self.rules.is_substantial(F.col("text_chars"))
        outcome = lookup_outcome(F.when(is_substantial, "kept").otherwise("thin"))
        return look_up_pages(queue, self.fetches).withColumn("outcome", outcome)

    def sub_pages(self, homes: DataFrame) -> DataFrame:
        """Return each home page's ``kept`` links up to its link budget, numbered by ``slot``."""
        kept_links = self.probe(self.link_queue(homes)).filter(
            F.col("outcome") == "kept"
        )
        ranked = top_n_per_key(
            kept_links, ["website"], ["link_no"], self.rules.max_budget, "slot"
        )
        return ranked.filter(F.col("slot") <= F.col("link_budget"))

    def site_texts(self, sites: DataFrame) -> DataFrame:
        """Add each site's ``content`` (null without a home page) and ``sub_pages`` count."""
        homes = self.parsed_homes(sites, keep_text=True)
        section = F.format_string(
            SUB_PAGE_SECTION_TEMPLATE, F.upper("anchor"), "target", "text"
        )
        sections = F.sort_array(
            F.collect_list(F.struct("slot", section.alias("section")))
        )
        sub_page_text = F.array_join(sections["section"], SECTION_SEPARATOR).alias(
            "extra"
        )
        sub_page_texts = (
            self.sub_pages(homes)
            .groupBy("website")
            .agg(sub_page_text, F.count("*").alias("sub_pages"))
        )
        full_text = F.concat(
            F.format_string(HOME_SECTION_TEMPLATE, "website", "text"),
            null_to_empty("extra"),
        )
        char_limit = F.when(
            F.col("size_class") == "long", self.rules.long_page_content_chars
        )
        content = F.when(
            F.col("ok"),
            F.left(full_text, char_limit.otherwise(self.rules.content_chars)),
        )
        return homes.join(sub_page_texts, "website", "left").select(
            *sites.columns,
            content.alias("content"),
            F.zeroifnull("sub_pages").cast("int").alias("sub_pages"),
        )

    def section_coverage(self, homes: DataFrame, read_chars: int) -> DataFrame:
        """Return each sub-page's ``section_chars`` and how many fall in the site text's first ``read_chars``."""
        empty, text_chars = F.lit(""), F.col("text_chars")
        home_chars = (
            F.length(F.format_string(HOME_SECTION_TEMPLATE, "website", empty))
            + text_chars
        )
        chars = (
            F.length(
                F.format_string(
                    SUB_PAGE_SECTION_TEMPLATE, F.upper("anchor"), "target", empty
                )
            )
            + text_chars
        )
        preceding = (
            Window.partitionBy("website")
            .orderBy("slot")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        start_offset = F.col("home_chars") + F.zeroifnull(
            F.sum(chars + len(SECTION_SEPARATOR)).over(preceding)
        )
        covered_chars = F.greatest(F.least(chars, read_chars - start_offset), F.lit(0))
        return (
            self.sub_pages(homes)
            .join(homes.select("website", home_chars.alias("home_chars")), "website")
            .withColumns({"section_chars": chars, "chars_read": covered_chars})
        )

    def requests(self, homes: DataFrame) -> DataFrame:
        """Return the queued links up to the one that exhausts the budget, numbered by ``position``."""
        site_window = Window.partitionBy("website").orderBy("link_no")
        preceding = site_window.rowsBetween(Window.unboundedPreceding, -1)
        probed = self.probe(self.link_queue(homes)).drop("text")
        return probed.withColumns(
            {
                "position": F.row_number().over(site_window),
                "kept_before": F.count_if(F.col("outcome") == "kept").over(preceding),
            }
        ).filter(F.col("kept_before") < F.col("link_budget"))

    def request_rounds(self, homes: DataFrame) -> DataFrame:
        """Return ``requests`` with the ``round_no`` in which each link is requested.

        In each round, a site requests as many links as its remaining budget. The round size only
        changes after a page is kept, which happens at most once per unit of budget. The round number
        can therefore be derived from the positions of the kept pages without simulating every round.
        """
        position = F.col("position")
        is_kept = F.col("outcome") == "kept"
        kept_positions = F.collect_list(F.when(is_kept, position)).over(
            Window.partitionBy("website")
        )
        rows = self.requests(homes).withColumns(
            {"finds": kept_positions, "asked": F.lit(0), "round_no": F.lit(0)}
        )
        requested_count = F.col("asked")
        remaining_positions = F.filter(
            "finds", lambda kept_position: kept_position > requested_count
        )
        round_size = (
            F.col("link_budget") - F.size("finds") + F.size(remaining_positions)
        )
        distance = F.least(F.array_min(remaining_positions), position) - requested_count
        num_rounds = F.greatest(
            F.ceil(F.try_divide(distance, round_size)).cast("int"), F.lit(0)
        )
        for _ in range(self.rules.max_budget):
            rows = rows.withColumn("round_no", F.col("round_no") + num_rounds)
            rows = rows.withColumn("asked", requested_count + num_rounds * round_size)
        return rows

    def keyword_yield(self, homes: DataFrame) -> DataFrame:
        """Count the matching links, requested links and request outcomes for each keyword."""
        keywords = F.lit(list(self.rules.keywords))
        outcome = F.col("outcome")
        search_text = F.concat_ws("\n", "anchor", F.lower("href"))
        matched_keywords = F.filter(
            keywords, lambda keyword: search_text.contains(keyword)
        )
        links = (
            self.link_decisions(homes)
            .filter(F.col("decision") == "keyword")
            .select("website", "link_no", matched_keywords.alias("keywords"))
            .join(self.requests(homes), ["website", "link_no"], "left")
            .select(
                F.explode("keywords").alias("keyword"),
                F.size("keywords").alias("keywords"),
                outcome,
            )
        )
        all_keywords = homes.sparkSession.range(1).select(
            F.explode(keywords).alias("keyword")
        )
        outcomes = ("kept", "thin", "failed", "missing")
        return (
            union_all([links, all_keywords])
            .groupBy("keyword")
            .agg(
                F.count("keywords").alias("matched_links"),
                F.count(outcome).alias("requested_links"),
                *(
                    F.count_if(outcome == name).alias(f"{name}_links")
                    for name in outcomes
                ),
                F.count_if((outcome == "kept") & (F.col("keywords") == 1)).alias(
                    "sole_kept_links"
                ),
                F.try_divide(F.count_if(outcome == "kept"), F.count(outcome)).alias(
                    "yield_rate"
                ),
            )
        )

    def first_needs(self, sites: DataFrame, order_col: str) -> DataFrame:
        """Return each requested ``url`` with the minimum ``order_col`` of the sites requesting it."""
        homes = self.parsed_homes(sites)
        requested_urls = homes.select("website", "url").union(
            self.requests(homes).select("website", "url")
        )
        return (
            requested_urls.join(sites, "website")
            .groupBy("url")
            .agg(F.min(order_col).alias(order_col))
        )

    def frontier(self, homes: DataFrame) -> DataFrame:
        """Return the HTTP(S) URLs that have never been fetched and could change a site's text."""
        columns = ("website", "url", "outcome")
        requested_urls = homes.select(
            *columns, F.lit(True).alias("is_home")
        ).unionByName(
            self.requests(homes).select(*columns, F.lit(False).alias("is_home"))
        )
        return (
            requested_urls.filter(
                (F.col("outcome") == "missing") & F.col("url").rlike(r"\Ahttps?://")
            )
            .groupBy("url")
            .agg(
                F.count_distinct("website").alias("waiting_sites"),
                F.bool_or("is_home").alias("is_home"),
            )
        )


def diagnose_extraction(site_texts: DataFrame) -> DataFrame:
    """Add each site text's ``status``, ``content_chars`` and ``preview``."""
    length = F.length("content")
    status = (
        F.when(length.isNull(), "failed")
        .when(length < SHORT_CONTENT_THRESHOLD, "very_short")
        .otherwise("fine")
    )
    return site_texts.withColumns(
        {
            "status": status,
            "content_chars": F.zeroifnull(length).cast("bigint"),
            "preview": F.substring("content", 1, PREVIEW_CHARS),
        }
    )
