"""Estimate people's sex from dictionaries of given names.

The estimates are meant for comparing groups. They are often wrong for individuals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from patentloom.functions.names import (
    NEUTRAL_PROBABILITY,
    name_key,
    probability_from_male_flag,
    sex_from_probability,
    sex_with_fallback,
)
from patentloom.functions.statistics import comparable, weighted_mean
from patentloom.functions.text import capitalize
from patentloom.operators.joins import lookup_join

NAME_SOURCES = ("world", "births", "census", "social")
# The country code for a dictionary's overall statistics, and the dictionary that also has per-country statistics.
ALL_COUNTRIES = "ALL"
BY_COUNTRY_SOURCE = "world"
SEX_LEVELS = {"female": "F", "male": "M"}


def _source_probabilities(sources: Sequence[str]) -> dict[str, Column]:
    return {
        f"prob_{source}": F.max(when(col("name_source") == source, col("prob_fem")))
        for source in sources
    }


def _with_name_statistics(
    people: DataFrame, given_names: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Add aggregates of the overall dictionary entries per ``given_name``, defaulting to ``NEUTRAL_PROBABILITY``."""
    per_name = given_names.filter(f"country = '{ALL_COUNTRIES}'").groupBy("given_name")
    name_stats = per_name.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return lookup_join(people, name_stats, "given_name").fillna(
        NEUTRAL_PROBABILITY, list(aggregates)
    )


def assign_sex(
    inventors: DataFrame, given_names: DataFrame, sources: Sequence[str] = NAME_SOURCES
) -> DataFrame:
    """Standardise each inventor's names and assign three sex labels.

    ``name_sex`` is derived from ``prob_fem``, the mean of the dictionaries' female probabilities weighted by name count.
    ``flag_sex`` is the source's own estimate, and ``sex`` is ``flag_sex`` with ``name_sex`` as the fallback.
    """
    aggregates = {
        **_source_probabilities(sources),
        "prob_fem": weighted_mean("prob_fem", "name_count"),
    }
    valid_names = given_names.filter("name_count > 0 AND prob_fem IS NOT NULL")
    scored = _with_name_statistics(
        inventors.withColumn("given_name", name_key("name_first")),
        valid_names,
        aggregates,
    )
    return scored.select(
        "inventor_id",
        capitalize("given_name").alias("given"),
        capitalize(name_key("name_last")).alias("family"),
        *aggregates,
        sex_from_probability(comparable("prob_fem")).alias("name_sex"),
        sex_from_probability(probability_from_male_flag("male_flag")).alias("flag_sex"),
    ).withColumn("sex", sex_with_fallback("flag_sex", "name_sex"))


def score_first_names(
    people: DataFrame, given_names: DataFrame, sources: Sequence[str] = NAME_SOURCES
) -> DataFrame:
    """Add the female probability of the full ``first_name``, per dictionary and for the person's ``country``."""
    keyed_df = people.withColumn("given_name", lower("first_name"))
    by_country = given_names.filter(f"name_source = '{BY_COUNTRY_SOURCE}'").selectExpr(
        "given_name", "country", "prob_fem AS prob_in_country"
    )
    scored = _with_name_statistics(
        keyed_df, given_names, _source_probabilities(sources)
    )
    scored = lookup_join(scored, by_country, ["given_name", "country"]).drop(
        "given_name"
    )
    return scored.withColumn("sex_in_country", sex_from_probability("prob_in_country"))
