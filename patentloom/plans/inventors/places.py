"""Latest locations of female and male inventors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from patentloom.functions.text import zero_pad
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import first_per_key
from patentloom.operators.sexing import SEX_LEVELS
from patentloom.operators.shares import contingency_table, compare_shares
from patentloom.operators.summaries import unpivot_columns
from patentloom.plans.inventors.sexes import inventors_with_sex
from patentloom.sources.tables import Tables

LOCATION_LEVELS = {"country": "country", "state": "state_fips", "county": "county_fips"}


def normalize_location_codes(tables: Tables) -> DataFrame:
    """Return each location's country and FIPS codes, restoring the leading zeros dropped by the source."""
    return tables["locations"].select(
        "location_id",
        "country",
        zero_pad("state_fips", 2).alias("state_fips"),
        zero_pad("county_fips", 5).alias("county_fips"),
    )


def _get_latest_links(tables: Tables) -> DataFrame:
    dated_links = lookup_join(
        tables["patent_inventors"],
        tables["patents"].select("patent_id", "patent_date"),
        "patent_id",
    )
    sort_order = [
        desc_nulls_last("patent_date"),
        desc("patent_id"),
        asc_nulls_last("location_id"),
    ]
    return first_per_key(dated_links, "inventor_id", sort_order).join(
        inventors_with_sex(tables), "inventor_id"
    )


def inventor_last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location on the latest patent of each inventor with an estimated sex.

    Inventors whose latest patent has no known location are dropped, with no fallback to an earlier patent.
    """
    tables = Tables(spark, data_dir)
    return lookup_join(
        _get_latest_links(tables),
        normalize_location_codes(tables),
        "location_id",
        "inner",
    ).select(
        "inventor_id",
        "name_sex",
        "patent_id",
        "patent_date",
        "location_id",
        *LOCATION_LEVELS.values(),
    )


def place_sex_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    large_above: int = 10_000,
    cap_above: int = 50_000,
    cap_value: int = 100_000,
) -> DataFrame:
    """Compare the shares of female and male inventors by latest location, at country, state and county level.

    ``capped_total`` replaces totals above ``cap_above`` with ``cap_value``, so that outliers do not dominate a map's
    colour scale.
    """
    tables = Tables(spark, data_dir)
    location_counts = contingency_table(
        _get_latest_links(tables), "location_id", "name_sex", SEX_LEVELS
    )
    locations = (
        normalize_location_codes(tables)
        .join(location_counts, "location_id", "left")
        .fillna(0)
    )
    unpivoted = unpivot_columns(
        locations, LOCATION_LEVELS, "place_level", "place", keep=list(SEX_LEVELS)
    ).filter("place IS NOT NULL")
    counts = unpivoted.groupBy("place_level", "place").agg(
        *[F.sum(name).alias(name) for name in SEX_LEVELS]
    )
    return compare_shares(counts, *SEX_LEVELS, within="place_level").selectExpr(
        "*",
        "female + male AS total",
        f"female + male > {int(large_above)} AS is_large",
        f"if(female + male > {int(cap_above)}, {int(cap_value)}, female + male) AS capped_total",
    )
