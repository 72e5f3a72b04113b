"""Build the analysis table: patent-inventor links enriched with patent, assignee, location and sex attributes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, lit

from patentloom.functions.names import UNDETERMINED
from patentloom.operators.joins import anti_join, semi_join, lookup_join
from patentloom.operators.ordering import first_per_key
from patentloom.plans.inventors.places import normalize_location_codes
from patentloom.plans.inventors.sexes import inventor_sexes
from patentloom.session import checkpoint
from patentloom.sources.clustered import ClusteredTables
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

LINK_COLUMNS = ("patent_id", "inventor_id", "location_id")
PATENT_COLUMNS = ("patent_type", "patent_date", "kind_code", "num_claims", "withdrawn")
OWNER_COLUMNS = ("assignee_id", "organization", "assignee_type")
LOCATION_COLUMNS = ("country", "county_fips")
SEX_COLUMNS = ("name_sex", "flag_sex", "sex")
TEAM_COLUMNS = ("n_inventors", "n_countries")
ENRICHED_COLUMNS = (
    *LINK_COLUMNS,
    *PATENT_COLUMNS,
    *OWNER_COLUMNS,
    *LOCATION_COLUMNS,
    *SEX_COLUMNS,
    *TEAM_COLUMNS,
)

# The source omits the country for some domestic locations.
HOME_COUNTRY = "US"
LINKS_PER_BUCKET = 2_000_000


def first_organizations(patent_assignees: DataFrame) -> DataFrame:
    """Return each patent's first-listed assignee, if that assignee is an organization."""
    first_assignees = patent_assignees.filter(
        "sequence_no = 0 AND organization IS NOT NULL"
    ).select("patent_id", *OWNER_COLUMNS)
    return first_per_key(
        first_assignees, "patent_id", [asc_nulls_last(name) for name in OWNER_COLUMNS]
    )


def _links_with_locations(tables: Tables) -> DataFrame:
    locations = (
        normalize_location_codes(tables)
        .fillna(HOME_COUNTRY, ["country"])
        .select("location_id", *LOCATION_COLUMNS)
    )
    return lookup_join(tables["patent_inventors"], locations, "location_id")


def _aggregate_teams(links: DataFrame) -> DataFrame:
    teams = links.groupBy("patent_id")
    return teams.agg(
        count("*").alias("n_inventors"), count_distinct("country").alias("n_countries")
    )


def _join_all(dfs: Sequence[DataFrame], key: str, how: str) -> DataFrame:
    return reduce(lambda left, right: left.join(right, key, how), dfs)


def enrich_links(
    tables: Tables,
    columns: Sequence[str] = ENRICHED_COLUMNS,
    only: DataFrame | None = None,
    patent_lookups: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the ``patent_inventors`` rows that have a known location, enriched with the requested ``columns``.

    ``only`` filters the links to the patent or inventor IDs in its first column; its other columns are joined in.
    ``patent_lookups`` are additional tables with one row per patent. ``n_inventors`` counts a patent's links after
    the ``only`` filter, including those without a location.

    Lookup tables that supply no requested column are skipped, and those sharing a join key are combined first.
    The links are filtered once and reused for both the team counts and the result.
    """
    links = _links_with_locations(tables)
    requested_columns = set(columns)
    lookups_by_key = {"patent_id": [], "inventor_id": []}
    if requested_columns & set(PATENT_COLUMNS):
        lookups_by_key["patent_id"].append(
            tables["patents"].select("patent_id", *PATENT_COLUMNS)
        )
    if requested_columns & set(OWNER_COLUMNS):
        lookups_by_key["patent_id"].append(
            first_organizations(tables["patent_assignees"])
        )
    lookups_by_key["patent_id"] += patent_lookups
    if sex_columns := [name for name in SEX_COLUMNS if name in requested_columns]:
        lookups_by_key["inventor_id"].append(
            inventor_sexes(tables).select("inventor_id", *sex_columns)
        )

    if only is not None:
        join_key = only.columns[0]
        links = lookup_join(
            links,
            _join_all([only, *lookups_by_key.pop(join_key)], join_key, "left"),
            join_key,
            "inner",
        )
    if with_teams := bool(requested_columns & set(TEAM_COLUMNS)):
        links = links if only is None else checkpoint(links)
        lookups_by_key["patent_id"] = [
            _aggregate_teams(links),
            *lookups_by_key.get("patent_id", ()),
        ]
    links = links.filter("country IS NOT NULL")
    for join_key, lookups in lookups_by_key.items():
        if lookups:
            links = lookup_join(
                links,
                _join_all(lookups, join_key, "left" if with_teams else "full"),
                join_key,
            )
    return links.select(*columns).fillna(UNDETERMINED, sex_columns)


def enriched_patent_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patent-inventor links that have a known location, with patent, assignee, location and sex attributes."""
    return enrich_links(Tables(spark, data_dir))


def get_bucketed_tables(
    tables: Tables, output: OutputFolder, n_buckets: int | None = None
) -> dict[str, DataFrame]:
    """Return patents, assignees and links co-bucketed by ``patent_id``, writing them to ``by_patent`` if needed.

    Links are saved with their locations, because joining those later would shuffle them out of their ``patent_id``
    partitioning. Only each patent's first organization is saved from the assignees. Links of skewed patents (more
    than ``LINKS_PER_BUCKET`` links) are saved separately as ``crowded_links``.
    """
    clustered = ClusteredTables(tables.spark, f"{output.path}/by_patent", "patent_id")
    if output.overwrite or not clustered.exists():
        min_buckets = tables.spark.sparkContext.defaultParallelism
        n_buckets = n_buckets or max(
            tables["patent_inventors"].count() // LINKS_PER_BUCKET, min_buckets
        )
        owners = first_organizations(tables["patent_assignees"]).withColumn(
            "sequence_no", lit(0)
        )
        links = _links_with_locations(tables)
        team_sizes = tables["patent_inventors"].groupBy("patent_id").count()
        output_tables = {
            "patents": tables["patents"],
            "patent_assignees": owners,
            "patent_inventors": links,
        }
        if not (
            skewed_patents := checkpoint(
                team_sizes.filter(col("count") > LINKS_PER_BUCKET)
            )
        ).isEmpty():
            output_tables["patent_inventors"] = anti_join(
                links, skewed_patents, "patent_id"
            )
            output_tables["crowded_links"] = semi_join(
                links, skewed_patents, "patent_id"
            )
        clustered.replace(output_tables, n_buckets, scattered=["crowded_links"])
    return clustered.read()


def clustered_patent_inventors(
    spark: SparkSession,
    data_dir: str,
    *,
    n_buckets: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build the enriched links from tables bucketed by ``patent_id``, so later runs avoid a shuffle on that key.

    Returns the same rows as ``enriched_patent_inventors``. Only the links of skewed patents, which are too large for
    one bucket, use a regular lookup join that Spark can split across tasks.
    """
    tables = Tables(spark, data_dir)
    bucketed = get_bucketed_tables(
        tables, OutputFolder(spark, out_dir, overwrite), n_buckets
    )
    links = bucketed["patent_inventors"]
    patents = bucketed["patents"].select("patent_id", *PATENT_COLUMNS)
    lookups = [patents, first_organizations(bucketed["patent_assignees"])]
    enriched = _join_all(
        [links.filter("country IS NOT NULL"), _aggregate_teams(links), *lookups],
        "patent_id",
        "left",
    )
    if (skewed_links := bucketed.get("crowded_links")) is not None:
        skewed_lookup = _join_all(
            [_aggregate_teams(skewed_links), *lookups], "patent_id", "left"
        )
        enriched = enriched.unionByName(
            lookup_join(
                skewed_links.filter("country IS NOT NULL"), skewed_lookup, "patent_id"
            )
        )
    enriched = lookup_join(
        enriched,
        inventor_sexes(tables).select("inventor_id", *SEX_COLUMNS),
        "inventor_id",
    )
    return enriched.select(*ENRICHED_COLUMNS).fillna(UNDETERMINED, list(SEX_COLUMNS))
