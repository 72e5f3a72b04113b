"""Comparisons between the two search sets, and between their female and male inventors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, least

from patentloom.functions.names import FEMALE, MALE
from patentloom.functions.statistics import fraction_where
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import first_per_key, top_n_per_key
from patentloom.operators.shares import contingency_table
from patentloom.operators.summaries import group_profile, unpivot_columns
from patentloom.plans.search_sets.names import score_inventors
from patentloom.plans.search_sets.sets import (
    SEARCH_SETS,
    SearchSets,
    get_search_set_inventors,
)
from patentloom.sources.html_pages import open_class_schedules
from patentloom.sources.tables import Tables

# SQL expressions averaged in each profile. Null values are excluded from the average.
PROFILE_MEASURES = {
    "share_us": "country = 'US'",
    "share_california": "if(country = 'US', state_code = 'CA', NULL)",
    "mean_year": "year(publication_date)",
    "share_utility": "category = 'Utility'",
    "share_small_business": "business != 'UNDISCOUNTED'",
    "share_inventor_first": "first_inventor = 'true'",
    "mean_team_size": "team_size",
    "mean_classification_days": "classification_days",
    "mean_first_action_days": "first_action_days",
    "mean_rounds": "nullif(n_actions, 0)",
    "share_accepted": "any_accept",
    "share_patented": "status = 'Patented Case'",
}


def _profile_measures() -> dict[str, Column]:
    return {
        name: expr(f"avg(double({expression}))")
        for name, expression in PROFILE_MEASURES.items()
    }


def _with_team_size(inventors: DataFrame) -> DataFrame:
    """Add the inventor count per application. Each window partition comes from one source row, so its size is bounded."""
    return inventors.withColumn(
        "team_size", count("*").over(Window.partitionBy("appl_id"))
    )


def search_set_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Check how balanced the sets are on twelve features, representing each application by its first inventor.

    The ``difference`` row is the second set minus the first.
    """
    inventors = _with_team_size(
        get_search_set_inventors(Tables(spark, data_dir), sets, out_dir)
    )
    first_set, second_set = sets
    applications = first_per_key(inventors, "appl_id", ["inventor_no"])
    return group_profile(
        applications, "search_set", _profile_measures(), second_set, first_set
    )


def inventor_sex_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare the sets' female, male and unassigned inventors on thirteen features of their applications.

    Inventors are deduplicated by name and country. The ``difference`` row is female minus male.
    """
    inventors = _with_team_size(score_inventors(Tables(spark, data_dir), sets, out_dir))
    first_set, _ = sets
    unique_inventors = first_per_key(
        inventors, ["first_name", "last_name", "country"], ["appl_id", "inventor_no"]
    )
    measures = {
        f"share_{first_set}": fraction_where(col("search_set") == first_set),
        **_profile_measures(),
    }
    return group_profile(unique_inventors, "sex_in_country", measures, FEMALE, MALE)


def search_set_class_highlights(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
) -> DataFrame:
    """List the US classes in which each set most outnumbers the other, and those in which they overlap most."""
    tables = Tables(spark, data_dir)
    inventors = get_search_set_inventors(tables, sets, out_dir)
    first_set, second_set = sets
    applications = inventors.selectExpr(
        "appl_id", "search_set", "substring(classification, 4, 3) AS class_id"
    )
    levels = {second_set: second_set, first_set: first_set}
    counts = contingency_table(
        applications.filter("class_id != ''").distinct(),
        "class_id",
        "search_set",
        levels,
    )
    count_diff = col(first_set) - col(second_set)
    criteria = {
        first_set: count_diff,
        second_set: -count_diff,
        "overlapping": least(first_set, second_set),
    }
    scored = unpivot_columns(
        counts, criteria, "criterion", "score", keep=counts.columns
    )
    top_classes = top_n_per_key(
        scored, "criterion", [desc("score"), "class_id"], n, "class_rank"
    )
    schedules = open_class_schedules(tables["class_catalog"].filter("scheme = 'uspc'"))
    titles = schedules.selectExpr(
        "class_id", "if(size(subclasses) > 0, class_title, NULL) AS class_title"
    )
    return lookup_join(top_classes, titles, "class_id").select(
        "criterion", "class_id", "class_rank", *levels, "class_title"
    )
