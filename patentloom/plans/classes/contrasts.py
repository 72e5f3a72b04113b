"""Classes that are over- or underrepresented among patents with a female inventor, overall and by year.

A patent is included if sex can be inferred from the given name of at least one of its inventors.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, lit

from patentloom.functions.statistics import comparable, pearson
from patentloom.operators.class_matrix import class_memberships, with_class_titles
from patentloom.operators.grids import fill_grid
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import rank_extremes
from patentloom.operators.shares import contingency_table, compare_shares
from patentloom.plans.classes.files import load_class_files
from patentloom.plans.inventors.sexes import links_with_sex
from patentloom.session import checkpoint
from patentloom.sources.delimited import ESCAPED_TSV, landed_delimited, read_delimited
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

TEAM_LEVELS = {"any_female": True, "no_female": False}
_CONTRAST_COLUMNS = (*TEAM_LEVELS, "any_female_pct", "no_female_pct", "difference")


def _flag_female_teams(tables: Tables) -> DataFrame:
    return (
        links_with_sex(tables)
        .groupBy("patent_id")
        .agg(expr("bool_or(name_sex = 'F') AS has_female"))
    )


def _compare_class_shares(tables: Tables, *schemes: str) -> DataFrame:
    patents = lookup_join(
        class_memberships(tables["patent_classes"], *schemes),
        _flag_female_teams(tables),
        "patent_id",
    )
    counts = contingency_table(
        patents, ["scheme", "class_id"], "has_female", TEAM_LEVELS
    )
    return with_class_titles(
        compare_shares(counts, *TEAM_LEVELS, within="scheme"), tables["class_catalog"]
    )


def class_sex_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distributions of patents with and without a female inventor within each scheme."""
    return _compare_class_shares(Tables(spark, data_dir)).select(
        "scheme", "class_id", "title", *_CONTRAST_COLUMNS
    )


def class_files_to_contrast(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load class files into the ``patent_classes`` table and return each class's assignment counts and sex contrast.

    Reads the landed ``class_tsv`` files, or the files in ``folder``, where the file or subfolder name identifies the
    table. Loading is incremental: each run appends the files with a new name or new content. Other class analyses
    also read the loaded table when ``out_dir`` is their first data folder.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    if folder is None:
        load_class_files(
            partial(landed_delimited, tables.landed("class_tsv"), ESCAPED_TSV), output
        )
    else:
        load_class_files(partial(read_delimited, spark, folder, ESCAPED_TSV), output)
    tables = Tables(spark, [output.path, *tables.folders])
    classes = tables["patent_classes"].groupBy("scheme", "class_id")
    assignment_counts = classes.agg(
        expr("count(*) AS n_assignments"),
        expr("count_if(sequence_no = 0) AS n_primary"),
    )
    contrasts = _compare_class_shares(tables).join(
        assignment_counts, ["scheme", "class_id"]
    )
    return contrasts.select(
        "scheme", "class_id", "title", "n_assignments", "n_primary", *_CONTRAST_COLUMNS
    )


def class_contrast_extremes(
    spark: SparkSession, data_dir: str, *, n: int = 20, rare_up_to: int = 5
) -> DataFrame:
    """Return the most over- and underrepresented US and CPC classes among patents with a female inventor.

    CPC classes that are rare or missing from the catalog are not ranked, but still count in the percentages.
    """
    classes = _compare_class_shares(Tables(spark, data_dir), "uspc", "cpc")
    candidates = classes.filter(
        f"scheme = 'uspc' OR (catalogued AND any_female + no_female > {int(rare_up_to)})"
    )
    order_by = [comparable("difference").desc(), "class_id"]
    return rank_extremes(
        candidates.filter("difference IS NOT NULL"), order_by, n, "class_rank", "scheme"
    ).selectExpr(
        "scheme",
        "explode(array_compact(array(if(is_top, 'top', NULL), if(is_bottom, 'bottom', NULL)))) AS side",
        "class_id",
        "int(class_rank) AS class_rank",
        "title",
        *TEAM_LEVELS,
        "difference",
    )


def class_yearly_contrast(
    spark: SparkSession, data_dir: str, *, scheme: str = "uspc"
) -> DataFrame:
    """Compute a scheme's contrast by grant year, with one row for every combination of year and class.

    If either group has no patents in a year, the difference is undefined and is reported as 0.
    """
    tables = Tables(spark, data_dir)
    dated_patents = tables["patents"].filter("patent_date IS NOT NULL")
    teams = _flag_female_teams(tables).join(
        dated_patents.selectExpr("patent_id", "year(patent_date) AS grant_year"),
        "patent_id",
    )
    patents = lookup_join(
        class_memberships(tables["patent_classes"], scheme), teams, "patent_id", "inner"
    )
    counts = checkpoint(
        contingency_table(
            patents, ["grant_year", "class_id"], "has_female", TEAM_LEVELS
        )
    )
    grid = fill_grid(
        counts,
        counts.select("class_id").distinct(),
        counts.select("grant_year").distinct(),
        TEAM_LEVELS,
    )
    shares = compare_shares(grid, *TEAM_LEVELS, within="grant_year").fillna(0)
    return shares.select("grant_year", "class_id", *_CONTRAST_COLUMNS)


def class_contrast_trend(
    spark: SparkSession, data_dir: str, *, scheme: str = "uspc"
) -> DataFrame:
    """Correlate each class's yearly contrast, and its share of patents with a female inventor, with the grant year."""
    trends = (
        class_yearly_contrast(spark, data_dir, scheme=scheme)
        .groupBy("class_id")
        .agg(
            bool_or(
                (comparable("difference") != 0) | (comparable("any_female_pct") != 0)
            ).alias("ever_shows"),
            pearson("difference", "grant_year").alias("difference_trend"),
            pearson("any_female_pct", "grant_year").alias("female_trend"),
        )
        .filter("ever_shows")
        .withColumn("scheme", lit(scheme))
    )
    trends_with_titles = with_class_titles(
        trends, Tables(spark, data_dir)["class_catalog"]
    )
    return trends_with_titles.select(
        "class_id", "title", "difference_trend", "female_trend"
    )
