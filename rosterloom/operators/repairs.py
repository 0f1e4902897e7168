"""Repair the master from the logs: backfill answers, fix websites, fill missing fields and find new professors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import resolve_grade, is_pending
from rosterloom.functions.text import (
    normalize_person_name,
    extract_email_addresses,
    null_to_empty,
    strip,
)
from rosterloom.functions.urls import is_crawlable, normalize_url, strip_fragment
from rosterloom.operators.crawl import StoredCrawl, get_crawlable_sites
from rosterloom.operators.link_graph import follow_redirects
from rosterloom.operators.pages import (
    LINK_COLUMNS,
    get_current_pages,
    explode_links,
    get_latest_fetch_outcomes,
    resolve_links,
)
from rosterloom.operators.scoring import get_latest_answers
from rosterloom.primitives.keyed import first_per_key, lookup_join
from rosterloom.primitives.scratch import materialize

MIN_HOST_VOTES = 2


def backfill_logged_answers(
    master: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    reset_at: datetime | None = None,
) -> DataFrame:
    """Backfill pending rows with the latest answer for their website, unless they were reset after it.

    A row's reset time is the latest of its unlabelled saved results, the master's own ``saved_at`` if
    its label is null, and ``reset_at``. Adds ``status`` (finished, unanswered, outdated or recovered)
    and ``call_id``.
    """
    is_unlabelled = F.col("fit").isNull()
    resets = (
        results.filter(is_unlabelled)
        .groupBy("row_id")
        .agg(F.max("saved_at").alias("_reset_at"))
    )
    answers = get_latest_answers(calls).select(
        "website", F.struct("*").alias("_answer")
    )
    last_reset = F.greatest(
        "_reset_at", F.when(is_unlabelled, F.col("saved_at")), F.lit(reset_at)
    )
    status = (
        F.when(~is_pending(), "finished")
        .when(F.col("_answer").isNull(), "unanswered")
        .when(F.col("_answer.called_at") <= last_reset, "outdated")
        .otherwise("recovered")
    )
    is_recovered = F.col("status") == "recovered"
    response = F.col("_answer.response")
    updates = {
        "fit": resolve_grade(response),
        "justificativa": response,
        "saved_at": F.now(),
        "result_id": None,
    }
    return (
        lookup_join(master.join(resets, "row_id", "left"), answers, "website")
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(is_recovered, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .withColumn("call_id", F.when(is_recovered, F.col("_answer.call_id")))
        .drop("_reset_at", "_answer")
    )


def with_repaired_websites(master: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replace websites that have no home page with a fetched URL that normalizes to the same value.

    HTTPS URLs are preferred. Adds ``old_website``, ``status`` (working, repaired or unrepaired) and
    ``unblocked``, which flags pending rows that were repaired.
    """
    url = F.col("url")
    working_urls = materialize(
        get_latest_fetch_outcomes(fetches).filter("ok").select(url)
    )
    canonical_urls = (
        working_urls.filter(
            url.rlike(r"\Ahttps?://") & ~url.contains("#") & (normalize_url(url) != "")
        )
        .groupBy(normalize_url(url).alias("_form"))
        .agg(F.min_by(url, F.struct(~url.startswith("https"), url)).alias("_spelling"))
    )
    rows = master.withColumns(
        {
            "_url": F.when(is_crawlable(), strip_fragment("website")),
            "_form": normalize_url("website"),
        }
    )
    rows = lookup_join(
        lookup_join(
            rows, working_urls.selectExpr("url AS _url", "true AS _works"), "_url"
        ),
        canonical_urls,
        "_form",
    )
    is_repaired = F.col("_works").isNull() & F.col("_spelling").isNotNull()
    columns = {
        "old_website": F.col("website"),
        "status": F.when(F.col("_works"), "working")
        .when(is_repaired, "repaired")
        .otherwise("unrepaired"),
        "website": F.when(is_repaired, F.col("_spelling")).otherwise(F.col("website")),
        "unblocked": is_repaired & is_pending(),
    }
    return rows.withColumns(columns).drop("_url", "_form", "_works", "_spelling")


def fill_missing_fields(master: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fill blank institutions by majority vote per web host, and blank emails from the home page.

    Adds ``university_filled`` and ``email_filled``.
    """
    host = F.regexp_extract(normalize_url("website"), r"\A[^/?:]*+", 0)
    rows = master.withColumn("_host", F.when(host.contains("."), host))
    rows = lookup_join(rows, _infer_host_universities(rows), "_host")
    rows = lookup_join(
        rows,
        _extract_home_page_emails(master.filter(_is_blank("email")), fetches),
        "website",
    )
    for field, flag in {
        "universidade": "university_filled",
        "email": "email_filled",
    }.items():
        fill_value = F.col(f"_{field}")
        rows = rows.withColumn(flag, _is_blank(field) & fill_value.isNotNull())
        rows = rows.withColumn(
            field, F.when(F.col(flag), fill_value).otherwise(F.col(field))
        )
    return rows.drop("_host", "_universidade", "_email")


def find_unlisted_professors(
    master: DataFrame, fetches: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Find pages missing from the master whose text starts with the anchor text of an inbound link.

    Returns each ``website`` with its most frequent name as ``professor``, its ``linking_pages`` count,
    and ``name_known``, which is true if the master has that name under another website.
    """
    pages = materialize(get_current_pages(fetches, with_links=True))
    final_urls = follow_redirects(get_crawlable_sites(master), redirects).select(
        "final_url"
    )
    known_urls = (
        master.select("website")
        .union(final_urls)
        .select(normalize_url("website").alias("form"))
        .distinct()
    )
    unlisted = pages.join(
        known_urls, normalize_url("url") == F.col("form"), "left_anti"
    )
    unlisted = unlisted.select(
        F.col("url").alias("website"), normalize_person_name("text").alias("text")
    )

    links = resolve_links(pages.select("url", *LINK_COLUMNS)).select(
        "url",
        strip_fragment("target").alias("website"),
        normalize_person_name("anchor").alias("professor"),
    )
    links = materialize(
        links.filter("url != website AND contains(professor, ' ')").distinct()
    )
    names = lookup_join(
        links.groupBy("website", "professor").count(), unlisted, "website", "inner"
    )
    names = materialize(
        names.filter("startswith(text || ' ', professor || ' ')").drop("text")
    )
    links_by_website = lookup_join(
        links, names, ["website", "professor"], "left_semi"
    ).groupBy("website")
    known_names = master.select(
        normalize_person_name("professor").alias("professor"),
        F.lit(True).alias("name_known"),
    )
    candidates = first_per_key(names, ["website"], [-F.col("count"), "professor"]).drop(
        "count"
    )
    candidates = candidates.join(
        links_by_website.agg(F.count_distinct("url").alias("linking_pages")), "website"
    )
    return lookup_join(candidates, known_names.distinct(), "professor").fillna(
        {"name_known": False}
    )


def _is_blank(field: str) -> Column:
    return strip(null_to_empty(field)) == ""


def _infer_host_universities(rows: DataFrame) -> DataFrame:
    eligible_rows = rows.filter(F.col("_host").isNotNull() & ~_is_blank("universidade"))
    votes = (
        eligible_rows.groupBy("_host", strip("universidade").alias("name"))
        .count()
        .groupBy("_host")
    )
    has_majority = (F.max("count") >= MIN_HOST_VOTES) & (
        2 * F.max("count") > F.sum("count")
    )
    return votes.agg(
        F.when(has_majority, F.max_by("name", "count")).alias("_universidade")
    )


def _extract_home_page_emails(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each website's email if its home page's ``mailto:`` links hold exactly one distinct address."""
    home_pages = StoredCrawl(fetches).home_pages(
        get_crawlable_sites(rows), with_links=True
    )
    links = explode_links(home_pages.select("website", *LINK_COLUMNS))
    address = F.explode(
        extract_email_addresses(F.substring_index("href", "?", 1))
    ).alias("address")
    addresses = links.filter(F.col("href").rlike(r"(?i)\Amailto:")).select(
        "website", address
    )
    unique_address = F.when(F.min("address") == F.max("address"), F.min("address"))
    return addresses.groupBy("website").agg(unique_address.alias("_email"))
