"""Graph algorithms over redirects and the links between stored pages.

Each algorithm checkpoints its intermediate state to scratch tables, so query plans stay short and
losing an executor requires recomputing at most the current job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.urls import strip_fragment
from rosterloom.operators.pages import (
    LINK_COLUMNS,
    get_current_pages,
    get_latest_fetch_outcomes,
    resolve_links,
)
from rosterloom.primitives.components import label_components
from rosterloom.primitives.keyed import last_per_key, lookup_join, union_all
from rosterloom.primitives.scratch import (
    AppendableScratchTable,
    materialize,
    materialize_with_aggregate,
)

MAX_REDIRECTS = 30
_ITERATIONS_PER_JOB = 4
_FIRST_LEVELS, _MOST_LEVELS = 3, 12


def build_page_nodes(fetches: DataFrame) -> DataFrame:
    """Return each current page's ``url`` and ``node`` (its fetch id) without reading page bodies."""
    return (
        get_latest_fetch_outcomes(fetches)
        .filter("ok")
        .select("url", F.col("fetch_id").alias("node"))
    )


def build_page_edges(fetches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build adjacency lists: each ``node`` linking to other current pages and its distinct ``targets``."""
    pages = get_current_pages(fetches, with_links=True).select(
        "url", "fetch_id", *LINK_COLUMNS
    )
    links = resolve_links(pages).select(
        "fetch_id", strip_fragment("target").alias("url")
    )
    return (
        lookup_join(links, nodes, "url", "inner")
        .filter(F.col("fetch_id") != F.col("node"))
        .groupBy("fetch_id")
        .agg(F.collect_set("node"))
        .toDF("node", "targets")
    )


def compute_click_depths(sites: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return every page reachable from a home page, with its ``depth`` and ``nearest_home``.

    Uses breadth-first search. Each iteration traverses several levels with one shuffle of the unvisited
    pages and stores those that remain, so the long tail of a deep site never rescans most of the graph.
    """
    nodes = materialize(build_page_nodes(fetches))
    unvisited = materialize(
        nodes.join(build_page_edges(fetches, nodes), "node", "left")
    )
    homes = nodes.join(
        sites.select(strip_fragment("website").alias("url")), "url", "left_semi"
    )
    seeds = homes.select(
        "node", F.struct(F.lit(0).alias("depth"), "url").alias("route")
    )
    scratch_table = AppendableScratchTable(nodes.sparkSession)
    depth = -1
    num_levels = _FIRST_LEVELS
    while True:
        pages = scratch_table.add(_traverse_levels(unvisited, seeds, num_levels))
        depth = depth + num_levels
        frontier = pages.filter(F.col("route.depth") == depth)
        if not frontier.count():
            break
        unvisited = pages.filter(F.col("route").isNull()).drop("route")
        seeds = _expand_frontier(frontier)
        num_levels = min(2 * num_levels, _MOST_LEVELS)
    visited = scratch_table.read().filter(F.col("route").isNotNull())
    return visited.select(
        "url", "route.depth", F.col("route.url").alias("nearest_home")
    )


def _traverse_levels(pages: DataFrame, seeds: DataFrame, num_levels: int) -> DataFrame:
    """Add the shortest ``route`` to each page reachable from ``seeds`` within ``num_levels`` levels."""
    edges = pages.select("node", "targets")
    frontiers = [seeds]
    for _ in range(num_levels - 1):
        frontiers.append(
            _expand_frontier(edges.join(frontiers[-1].hint("shuffle_hash"), "node"))
        )
    shortest_routes = (
        union_all(frontiers).groupBy("node").agg(F.min("route").alias("route"))
    )
    return pages.join(shortest_routes, "node", "left")


def _expand_frontier(pages: DataFrame) -> DataFrame:
    route = F.col("route").withField("depth", F.col("route.depth") + 1)
    targets = pages.select(F.explode("targets").alias("node"), route.alias("route"))
    return (
        targets.dropna(subset="node").groupBy("node").agg(F.min("route").alias("route"))
    )


def compute_page_rank(
    fetches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each current page's PageRank, scaled to a mean of 1, with its in-degree and out-degree.

    Each iteration propagates rank one hop and redistributes the remainder uniformly. The result is
    therefore a weighted sum of a uniform vector propagated 0, 1, 2, ... hops. These steps do not depend
    on each other's totals, so several run in one job and the weights are derived from the totals later.
    """
    nodes, num_nodes = materialize_with_aggregate(
        build_page_nodes(fetches), F.count("*")
    )
    edges = materialize(build_page_edges(fetches, nodes))
    contributions = _propagate_rank(edges, iterations, damping)
    step_totals = dict(contributions.groupBy("step").sum("value").take(iterations))
    weights = [1.0]
    for _ in range(iterations):
        propagated_mass = sum(
            weight * step_totals.get(step, 0) for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, 1 - propagated_mass / max(num_nodes, 1))
    links = edges.select(F.explode("targets").alias("node"))
    inbound_by_node = union_all([contributions, links]).groupBy("node")
    inbound_totals = inbound_by_node.agg(
        F.count_if(F.col("step").isNull()).alias("in_links"),
        F.sum(F.col("value") * F.get(F.lit(weights), "step")).alias("received"),
    )
    return (
        nodes.join(inbound_totals, "node", "left")
        .join(
            edges.select("node", F.size("targets").alias("out_links")), "node", "left"
        )
        .select(
            "url",
            F.zeroifnull("in_links").alias("in_links"),
            F.zeroifnull("out_links").cast("bigint").alias("out_links"),
            (F.zeroifnull("received") + weights[0]).alias("authority"),
        )
    )


def _propagate_rank(edges: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Return the rank ``value`` that each node receives at each ``step``."""
    scratch_table = AppendableScratchTable(edges.sparkSession)
    pending_steps = []
    sources = edges.withColumn("value", F.lit(1.0))
    contribution = (damping * F.col("value") / F.size("targets")).alias("share")
    for step in range(1, num_steps + 1):
        ranks = (
            sources.select(contribution, F.explode("targets").alias("node"))
            .groupBy("node")
            .agg(F.sum("share").alias("value"))
        )
        pending_steps.append(ranks.withColumn("step", F.lit(step)))
        if step % _ITERATIONS_PER_JOB == 0 or step == num_steps:
            ranks = scratch_table.add(union_all(pending_steps)).filter(
                F.col("step") == step
            )
            pending_steps = []
        sources = edges.join(ranks, "node")
    return scratch_table.read()


def cluster_sites_by_shared_links(
    homes: DataFrame, decisions: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Cluster sites into connected components based on keyword links to the same current pages."""
    node = F.col("website").alias("node")
    keyword_links = decisions.filter(F.col("decision") == "keyword")
    linked_pages = lookup_join(
        keyword_links.select(node, strip_fragment("target").alias("url")),
        build_page_nodes(fetches).withColumnRenamed("node", "value"),
        "url",
        "inner",
    )
    components = label_components(
        homes.filter("ok").select(node), linked_pages.drop("url")
    )
    return components.toDF("website", "circle", "circle_size")


def follow_redirects(
    sites: DataFrame, redirects: DataFrame, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Resolve each website's final URL and count the websites that share it.

    Uses pointer jumping: each iteration self-joins the redirect chains, doubling their length. Chains
    longer than ``max_hops``, including redirect loops, are marked as unresolved.
    """
    latest_redirects = last_per_key(
        redirects.drop("http_status"), ["from_url"], ["seen_at", "hop_id"]
    )
    chains = latest_redirects.filter(F.col("to_url").isNotNull()).select(
        F.col("from_url").alias("url"),
        F.col("to_url").alias("final_url"),
        F.lit(1).alias("hops"),
    )
    for _ in range(max_hops.bit_length()):
        extended_chains = lookup_join(
            chains, chains.toDF("final_url", "further", "more"), "final_url"
        ).select(
            "url",
            F.coalesce("further", "final_url").alias("final_url"),
            (F.col("hops") + F.zeroifnull("more")).alias("hops"),
        )
        chains = materialize(extended_chains)
    hops = F.zeroifnull("hops")
    is_resolved = hops <= max_hops
    outcome = (
        F.when(hops == 0, "direct")
        .when(is_resolved, "redirected")
        .otherwise("unresolved")
    )
    destinations = lookup_join(
        sites.withColumn("url", strip_fragment("website")), chains, "url"
    ).select(
        "website",
        outcome.alias("outcome"),
        F.when(is_resolved, hops).alias("hops"),
        F.when(is_resolved, F.coalesce("final_url", "url")).alias("final_url"),
    )
    by_final_url = destinations.dropna(subset="final_url").groupBy("final_url")
    return lookup_join(
        destinations,
        by_final_url.agg(F.count("*").alias("sites_at_target")),
        "final_url",
    )
