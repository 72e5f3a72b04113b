"""Descriptive statistics: quantiles, correlation matrices, group profiles and agreement between predictors."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    regr_count,
    struct,
    when,
)

from patentloom.functions.columns import ColumnLike, Names, as_column, as_list
from patentloom.functions.statistics import pearson, fraction_where, weighted_mean
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import with_cumulative_sum

QUANTILES = {"minimum": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1.0}


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, ColumnLike],
    label_column: str,
    value_column: str,
    keep: Names = (),
) -> DataFrame:
    """Unpivot columns of the same type into ``label_column`` and ``value_column``, retaining the ``keep`` columns."""
    entries = [
        struct(lit(name).alias(label_column), as_column(column).alias(value_column))
        for name, column in columns.items()
    ]
    return df.select(*as_list(keep), inline(array(*entries)))


def unpivot_measures(df: DataFrame, measures: Mapping[str, ColumnLike]) -> DataFrame:
    """Unpivot numeric measures into ``measure`` and ``value``. An extra null row ensures every measure appears."""
    return unpivot_columns(
        _cast_measures_to_double(df, measures),
        {name: name for name in measures},
        "measure",
        "value",
    )


def _cast_measures_to_double(
    df: DataFrame, measures: Mapping[str, ColumnLike]
) -> DataFrame:
    """Cast the measures to double and append an all-null row, so that empty input still produces result rows."""
    values = df.select(
        *[
            as_column(column).cast("double").alias(name)
            for name, column in measures.items()
        ]
    )
    return values.union(
        df.sparkSession.sql("SELECT " + ", ".join(["double(NULL)"] * len(measures)))
    )


def five_number_summary(values: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum, maximum and exact, linearly interpolated quartiles of each ``measure``.

    Spark's built-in exact percentile collects all distinct values of a group in one task. To avoid that, this uses a
    distributed sort of the value counts and looks up each quantile's position in the cumulative counts.
    """
    histogram = values.groupBy("measure", "value").agg(count("value").alias("n"))
    cumulative = with_cumulative_sum(histogram, ["measure", "value"], "n", "end")
    measure_offsets = cumulative.groupBy("measure").agg(
        expr("min(end - n) AS before"), expr("sum(n) AS n_values")
    )
    ranked = lookup_join(cumulative, measure_offsets, "measure").withColumn(
        "end", expr("end - before")
    )

    def value_at_sql(position: str) -> str:
        return f"max(if({position} BETWEEN end - n AND end - 1, value, NULL))"

    def quantile_expr(name: str, p: float) -> Column:
        position = f"({p}D * (n_values - 1))"
        lower = value_at_sql(f"floor{position}")
        upper = value_at_sql(f"ceil{position}")
        return expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor{position}) AS {name}"
        )

    quantiles = [quantile_expr(name, p) for name, p in QUANTILES.items()]
    summary = ranked.groupBy("measure", "n_values").agg(
        weighted_mean("value", "n").alias("mean"), *quantiles
    )
    return summary.select(
        "measure", "n_values", "minimum", "q1", "median", "mean", "q3", "maximum"
    )


def correlation_matrix(
    df: DataFrame, measures: Mapping[str, ColumnLike], prefix: str
) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, using the rows where both measures are non-null.

    The result is symmetric and has the columns ``<prefix>_a``, ``<prefix>_b``, ``n_pairs`` and ``correlation``.
    """
    pairs_sql = ", ".join(
        f"named_struct('a', '{a}', 'b', '{b}', 'x', `{a}`, 'y', `{b}`)"
        for a, b in combinations_with_replacement(measures, 2)
    )
    return (
        _cast_measures_to_double(df, measures)
        .selectExpr(f"inline(array({pairs_sql}))")
        .groupBy("a", "b")
        .agg(
            regr_count("y", "x").alias("n_pairs"),
            pearson("x", "y").alias("correlation"),
        )
        .selectExpr(
            "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair",
            "n_pairs",
            "correlation",
        )
        .selectExpr(
            f"pair[0] AS {prefix}_a", f"pair[1] AS {prefix}_b", "n_pairs", "correlation"
        )
    )


def group_profile(
    df: DataFrame,
    group_column: str,
    measures: Mapping[str, Column],
    group_a: str,
    group_b: str,
) -> DataFrame:
    """Aggregate ``measures`` per group and append a ``difference`` row holding ``group_a`` minus ``group_b``."""
    group_name = col("group_name")
    profile = df.groupBy(col(group_column).alias("group_name")).agg(
        *[m.alias(key) for key, m in measures.items()]
    )
    measures_a, measures_b = (
        F.max(when(group_name == group, struct(*measures)))
        for group in (group_a, group_b)
    )
    difference = profile.agg(measures_a.alias("a"), measures_b.alias("b")).selectExpr(
        "'difference'", *[f"a.`{key}` - b.`{key}`" for key in measures]
    )
    return profile.union(difference)


def predictor_agreement(
    df: DataFrame,
    predictions: Mapping[str, Column],
    baseline: Column,
    abstain_label: str,
) -> DataFrame:
    """Measure each predictor's agreement with a baseline, returning one row per ``predictor``.

    ``share_decided`` is the fraction of predictions other than ``abstain_label``, ``share_equal`` the fraction that
    match the baseline, and ``share_decided_equal`` the fraction that meet both conditions.
    """

    def build_metrics(name: str, prediction: Column) -> Column:
        is_decided = prediction != abstain_label
        matches_baseline = prediction == baseline
        return struct(
            lit(name).alias("predictor"),
            count("*").alias("n_rows"),
            fraction_where(is_decided).alias("share_decided"),
            fraction_where(matches_baseline).alias("share_equal"),
            fraction_where(is_decided & matches_baseline).alias("share_decided_equal"),
        )

    metrics = df.agg(
        array(
            *[
                build_metrics(name, prediction)
                for name, prediction in predictions.items()
            ]
        ).alias("scores")
    )
    return metrics.select(inline("scores"))
