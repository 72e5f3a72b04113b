"""Group-level, name-based demographic estimates for search set inventors, and agreement between name sources."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, lower, trim

from patentloom.functions.columns import Names, as_list
from patentloom.functions.names import UNDETERMINED, full_name, sex_from_probability
from patentloom.operators.joins import anti_join, semi_join
from patentloom.operators.name_origins import score_name_origins
from patentloom.operators.ordering import random_sample
from patentloom.operators.sexing import NAME_SOURCES, score_first_names
from patentloom.operators.summaries import correlation_matrix, predictor_agreement
from patentloom.plans.examination.records import inventors_from_records
from patentloom.plans.search_sets.sets import (
    SEARCH_SETS,
    SearchSets,
    materialize_documents,
    get_search_set_inventors,
    study_folder,
    with_row_ids,
)
from patentloom.session import checkpoint
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table

PROBABILITY_COLUMNS = {
    source: f"prob_{source}" for source in (*NAME_SOURCES, "in_country")
}
ETHNICITIES = ("asian", "black", "hispanic", "white")


def score_inventors(
    tables: Tables, sets: SearchSets = SEARCH_SETS, out_dir: str | None = None
) -> DataFrame:
    """Return the search set inventors with their probability of being female according to each name dictionary."""
    return score_first_names(
        get_search_set_inventors(tables, sets, out_dir), tables["given_names"]
    )


def _materialize_inventors(
    tables: Tables, sets: SearchSets, out_dir: str | None, overwrite: bool
) -> DataFrame:
    return study_folder(tables.spark, sets, out_dir, overwrite).keep_apart(
        {f"{name}_inventors": col("search_set") == name for name in sets},
        lambda: with_row_ids(
            score_inventors(tables, sets, None if overwrite else out_dir)
        ),
        "csv.gz",
    )


def search_set_inventor_sexing(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Add name dictionary probabilities to the search set inventors and save each set as a separate compressed CSV."""
    inventors = _materialize_inventors(
        Tables(spark, data_dir), sets, out_dir, overwrite
    )
    return inventors.select(
        "appl_id",
        "inventor_no",
        "search_set",
        *PROBABILITY_COLUMNS.values(),
        "sex_in_country",
    )


def saved_search_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load the exported search results and inventors, and count results, applications and inventors per set.

    Reads the four CSV exports from ``out_dir``, creating only the missing ones. An inventor is counted if
    either search matched the application. The ``all`` group combines both sets.
    """
    tables = Tables(spark, data_dir)
    out_dir = OutputFolder(spark, out_dir).path
    folder = study_folder(spark, sets, out_dir, overwrite)
    documents = materialize_documents(tables, sets, folder)
    matched_inventors = semi_join(
        _materialize_inventors(tables, sets, out_dir, overwrite), documents, "appl_id"
    )

    def explode_with_all_group(group: Column) -> Column:
        return explode(array(group, lit("all"))).alias("group_name")

    dfs = [
        spark.range(1).select(explode(lit([*sets, "all"])).alias("group_name")),
        matched_inventors.select(
            explode_with_all_group(col("search_set")), "appl_id", "guid", "full_name"
        ),
    ]
    for name in sets:
        results = folder.table(f"{name}_documents").read()
        dfs.append(
            results.select(
                explode_with_all_group(lit(name)), col("guid").alias("result")
            )
        )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined.groupBy("group_name").agg(
        expr("count(DISTINCT result) AS n_results"),
        expr("count(appl_id) AS n_inventor_rows"),
        expr("count(DISTINCT guid) AS n_applications"),
        expr("count(DISTINCT full_name) AS n_inventors"),
    )


def name_source_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the correlation matrix of the probabilities that the name dictionaries assign to the same inventors."""
    return correlation_matrix(
        score_inventors(Tables(spark, data_dir), sets, out_dir),
        PROBABILITY_COLUMNS,
        "source",
    )


def name_source_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Measure how often each dictionary gives a determinate prediction and agrees with the inventor's country dictionary."""
    predictions = {
        source: sex_from_probability(column)
        for source, column in PROBABILITY_COLUMNS.items()
    }
    inventors = score_inventors(Tables(spark, data_dir), sets, out_dir)
    return predictor_agreement(
        inventors, predictions, col("sex_in_country"), UNDETERMINED
    ).selectExpr(
        "predictor AS name_source",
        "share_equal AS accuracy",
        "share_decided AS share_determinate",
    )


def unscored_name_sample(
    spark: SparkSession, data_dir: str, *, n: int = 1000, seed: int = 0
) -> DataFrame:
    """Randomly sample inventor names that have no dictionary entry for their country, for external lookup."""
    inventors = inventors_from_records(spark, data_dir).withColumn(
        "given_name", lower("first_name")
    )
    dictionaries = read_table(spark, data_dir, "given_names")
    unscored = anti_join(
        inventors.filter("first_name != ''"), dictionaries, ["given_name", "country"]
    )
    name_query = trim(full_name("first_name", "middle_name", "last_name", "country"))
    return random_sample(unscored.select(name_query.alias("name_query")), n, seed)


def inventor_ethnicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    examples: DataFrame | None = None,
    ethnicities: Names = ETHNICITIES,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Add name-based ethnicity probabilities to the search set inventors, for group-level comparisons.

    The model is trained on ``examples`` (default: the ``labelled_names`` table), which holds ``first_name``,
    ``last_name`` and self-reported ``ethnicity``. Only labels that exactly match one of ``ethnicities`` are used; if
    none match, the probabilities are uniform. Every run overwrites each set's compressed CSV. The probabilities are
    not reliable for individuals.
    """
    tables = Tables(spark, data_dir)
    origins = as_list(ethnicities)
    examples = tables["labelled_names"].distinct() if examples is None else examples
    examples = checkpoint(
        examples.select("first_name", "last_name", col("ethnicity").alias("origin"))
    )
    columns = ["appl_id", "inventor_no", "search_set", "first_name", "last_name"]
    scored = checkpoint(
        score_name_origins(
            get_search_set_inventors(tables, sets, out_dir).select(*columns),
            examples,
            origins,
        )
    )
    export_filters = {f"{name}_ethnicities": col("search_set") == name for name in sets}
    return study_folder(spark, sets, out_dir, overwrite=True).keep_apart(
        export_filters, lambda: scored, "csv.gz"
    )
