"""Bipartite graph operations on tables that link members (inventors, applications) to hubs (patents, examiners).

A hub can have millions of members, so these operations never enumerate the member pairs of a large hub.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, explode, lit, sort_array

from patentloom.operators.joins import (
    semi_join,
    lookup_join,
    can_broadcast,
    estimate_size_bytes,
)
from patentloom.session import checkpoint

# Union and checkpoint the BFS levels once this many accumulate, to keep the query plan small.
LEVELS_PER_UNION = 32
# A hub is large if it has more than this many members on both sides of the join.
LARGE_HUB_THRESHOLD = 100
# Target number of links per deduplication task.
LINKS_PER_TASK = 1_000_000


def deduplicate_links(links: DataFrame, n_links: int | None = None) -> DataFrame:
    """Deduplicate links with a bounded number of rows per task. Counts the rows unless ``n_links`` is given.

    A plain ``distinct`` runs a partial aggregation in the task that produces the rows. Spark sizes that task by its
    input, ignoring any fan-out from an explode or a join.
    """
    n_tasks = (links.count() if n_links is None else n_links) // LINKS_PER_TASK + 1
    if n_tasks == 1:
        return links.distinct()
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    return links.repartition(max(n_tasks, n_cores), *links.columns).distinct()


def _checkpoint_frontier(ids: DataFrame) -> DataFrame | None:
    """Checkpoint the frontier and add a broadcast hint if it is small. Return ``None`` if it is empty."""
    ids = checkpoint(ids)
    size_bytes = estimate_size_bytes(ids)
    if size_bytes == 0:
        return None
    return broadcast(ids) if can_broadcast(ids, size_bytes) else ids


def bfs_distances(
    seeds: DataFrame, links: DataFrame, member_col: str, hub_col: str
) -> DataFrame:
    """Return all members reachable from the seeds, with ``hops``: the number of hubs on the shortest path.

    The breadth-first search alternates between members and hubs. While the frontier is small, a step only scans
    the links and shuffles the matches. A level's neighbours are all in the previous or the next level, so only
    the previous level has to be excluded, rather than the whole visited set.
    """
    seeds = seeds.select(member_col).dropna().distinct()
    members = _checkpoint_frontier(seeds)
    hubs = None
    if members is None:
        return seeds.withColumn("hops", lit(0))
    links = checkpoint(links.select(member_col, hub_col).dropna().distinct())

    def expand(
        frontier: DataFrame, previous: DataFrame | None, src_col: str, dst_col: str
    ) -> DataFrame | None:
        neighbours = (
            lookup_join(links, frontier, src_col, "left_semi")
            .select(dst_col)
            .distinct()
        )
        return _checkpoint_frontier(
            neighbours
            if previous is None
            else neighbours.join(previous, dst_col, "left_anti")
        )

    levels = []
    for hops in count():
        levels.append(members.withColumn("hops", lit(hops)))
        hubs = expand(members, hubs, member_col, hub_col)
        members = None if hubs is None else expand(hubs, members, hub_col, member_col)
        if members is None:
            return reduce(DataFrame.union, levels)
        if len(levels) == LEVELS_PER_UNION:
            levels = [checkpoint(reduce(DataFrame.union, levels))]


def count_partners(
    actors: DataFrame,
    partners: DataFrame,
    hub_col: str,
    name: str,
    crowd_size: int = LARGE_HUB_THRESHOLD,
) -> DataFrame:
    """Return the exact count of distinct partners sharing a hub with each actor, omitting actors with none.

    Both inputs must have two columns, ``hub_col`` and an id, with no nulls or duplicates. Small hubs are joined
    directly, which yields at most ``crowd_size`` pairs per link. Large hubs are not: actors with the same set of
    large hubs have the same partners through them, so those partners are counted once per set.
    """
    (actor_col,), (partner_col,) = (
        df.drop(hub_col).columns for df in (actors, partners)
    )
    hub_sizes = actors.groupBy(hub_col).agg(F.count("*").alias("_actors"))
    hub_sizes = hub_sizes.join(
        partners.groupBy(hub_col).agg(F.count("*").alias("_partners")), hub_col
    )
    is_large = f"least(_actors, _partners) > {int(crowd_size)}"
    totals = hub_sizes.selectExpr(
        f"count_if({is_large})",
        f"coalesce(sum(if({is_large}, 0, _actors * _partners)), 0)",
    )
    n_large_hubs, n_pairs = totals.first()

    def build_pairs(small_hub_partners: DataFrame) -> DataFrame:
        return deduplicate_links(
            lookup_join(actors, small_hub_partners, hub_col, "inner").drop(hub_col),
            n_pairs,
        )

    if not n_large_hubs:
        return build_pairs(partners).groupBy(actor_col).agg(F.count("*").alias(name))
    large_hubs = checkpoint(hub_sizes.filter(is_large).select(hub_col))

    def collect_large_hubs(links: DataFrame, key: str, alias: str) -> DataFrame:
        large_hub_links = semi_join(links, large_hubs, hub_col)
        return checkpoint(
            large_hub_links.groupBy(key).agg(
                sort_array(collect_list(hub_col)).alias(alias)
            )
        )

    def count_by_hub_set(hub_sets: DataFrame, alias: str) -> DataFrame:
        member_counts = hub_sets.groupBy(alias).agg(F.count("*").alias(f"{alias}_size"))
        return member_counts.withColumn(hub_col, explode(alias))

    actor_hubs = collect_large_hubs(actors, actor_col, "_mine")
    partner_hubs = collect_large_hubs(partners, partner_col, "_theirs")
    overlaps = (
        lookup_join(
            count_by_hub_set(actor_hubs, "_mine"),
            count_by_hub_set(partner_hubs, "_theirs"),
            hub_col,
            "inner",
        )
        .drop(hub_col)
        .distinct()
    )
    partners_per_set = overlaps.groupBy("_mine").agg(F.sum("_theirs_size").alias(name))
    large_hub_counts = lookup_join(
        actor_hubs, partners_per_set, "_mine", "inner"
    ).select(actor_col, name)

    pairs = build_pairs(partners.join(large_hubs, hub_col, "left_anti"))
    pairs = lookup_join(
        lookup_join(pairs, actor_hubs, actor_col), partner_hubs, partner_col
    )
    small_hub_counts = pairs.filter(
        "arrays_overlap(_mine, _theirs) IS NOT TRUE"
    ).selectExpr(f"`{actor_col}`", "1L")
    return (
        large_hub_counts.union(small_hub_counts)
        .groupBy(actor_col)
        .agg(F.sum(name).alias(name))
    )
