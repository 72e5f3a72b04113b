"""Build the table of inventors' estimated sex used by downstream comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patentloom.functions.names import UNDETERMINED, sex_from_probability
from patentloom.functions.statistics import comparable
from patentloom.operators.joins import lookup_join
from patentloom.operators.sexing import NAME_SOURCES, assign_sex
from patentloom.operators.summaries import predictor_agreement
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

INVENTOR_SEXES_TABLE = "inventor_sexes"


def inventor_sexes(tables: Tables) -> DataFrame:
    """Return all inventors with standardised names, name dictionary probabilities and the three sex labels.

    Reuses the table saved by :func:`inventor_sex_table` if it exists in one of the data directories.
    """
    saved = tables.find(INVENTOR_SEXES_TABLE)
    return (
        assign_sex(tables["inventors"], tables["given_names"])
        if saved is None
        else saved
    )


def inventors_with_sex(tables: Tables) -> DataFrame:
    """Return ``inventor_id`` and ``name_sex`` for inventors whose sex can be estimated from their given name."""
    return (
        inventor_sexes(tables)
        .filter(f"name_sex != '{UNDETERMINED}'")
        .select("inventor_id", "name_sex")
    )


def links_with_sex(tables: Tables) -> DataFrame:
    """Inner join ``patent_inventors`` to :func:`inventors_with_sex`, adding ``name_sex``."""
    return lookup_join(
        tables["patent_inventors"], inventors_with_sex(tables), "inventor_id", "inner"
    )


def inventor_sex_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Standardise inventor names, estimate sex from name dictionaries and the source's flag, and save the result.

    Analyses that include ``out_dir`` in their data directories then read this table instead of recomputing it.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    return output.keep(
        INVENTOR_SEXES_TABLE,
        lambda: assign_sex(tables["inventors"], tables["given_names"]),
    )


def sex_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the individual and pooled name dictionaries on coverage and agreement with the source's flag."""
    probability_columns = {
        **{source: f"prob_{source}" for source in NAME_SOURCES},
        "aggregate": "prob_fem",
    }
    predictions = {
        method: sex_from_probability(comparable(column))
        for method, column in probability_columns.items()
    }
    scores = predictor_agreement(
        inventor_sexes(Tables(spark, data_dir)),
        predictions,
        col("flag_sex"),
        UNDETERMINED,
    )
    return scores.selectExpr(
        "predictor AS method",
        "n_rows AS n_inventors",
        "share_decided AS share_sexed",
        "share_decided_equal AS share_agreeing",
    )
