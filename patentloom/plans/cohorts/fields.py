"""The field cohort: inventors in two technology fields, by default two with very different shares of women.

``fields`` maps a short name, used in result column names, to a WIPO field title. Reports read the cohort from
``out_dir`` if it has been saved there, and otherwise derive only the columns they need.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit, when, year

from patentloom.functions.names import FEMALE, MALE, UNDETERMINED
from patentloom.functions.statistics import percent
from patentloom.operators.class_matrix import (
    class_memberships,
    sum_over_classes,
    with_class_titles,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import first_per_key
from patentloom.operators.sexing import SEX_LEVELS
from patentloom.operators.shares import contingency_table, level_counts
from patentloom.plans.inventors.enrichment import (
    ENRICHED_COLUMNS,
    LINK_COLUMNS,
    SEX_COLUMNS,
    TEAM_COLUMNS,
    enrich_links,
)
from patentloom.session import checkpoint
from patentloom.sources.store import OutputFolder, SavedTable
from patentloom.sources.tables import Tables

FOCAL_FIELDS = {"pharma": "Pharmaceuticals", "civil": "Civil engineering"}
SEXING_METHODS = {"flag": "flag_sex", "name": "name_sex", "combined": "sex"}


def field_membership(
    tables: Tables, fields: Mapping[str, str] = FOCAL_FIELDS
) -> DataFrame:
    """Return the patents in either field. ``field_group`` is the field's short name, or ``both`` with a null title."""
    if len(set(fields.values())) != 2 or len(fields) != 2:
        raise ValueError(f"exactly two different fields are needed, not {dict(fields)}")
    (first, first_title), (second, second_title) = fields.items()
    catalog = (
        tables["class_catalog"]
        .filter("scheme = 'wipo'")
        .filter(col("title").isin(first_title, second_title))
    )
    focal_classes = catalog.select(
        "class_id", (col("title") == first_title).alias("is_first")
    )
    memberships = lookup_join(
        tables["patent_classes"].filter("scheme = 'wipo'"),
        focal_classes,
        "class_id",
        "inner",
    )
    only_first = bool_and("is_first")
    only_second = ~bool_or("is_first")
    return memberships.groupBy("patent_id").agg(
        when(only_first, first)
        .when(only_second, second)
        .otherwise("both")
        .alias("field_group"),
        when(only_first, first_title)
        .when(only_second, second_title)
        .alias("field_title"),
    )


def _derive_cohort(
    tables: Tables, fields: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    single_field = (
        field_membership(tables, fields)
        .filter("field_title IS NOT NULL")
        .select("patent_id", "field_title")
    )
    return enrich_links(tables, columns, only=single_field)


def _cohort_table(
    spark: SparkSession, out_dir: str | None, fields: Mapping[str, str]
) -> SavedTable:
    return (
        OutputFolder(spark, out_dir)
        .for_request("field_cohort", titles=sorted(fields.values()))
        .table("rows")
    )


def field_cohort(
    tables: Tables,
    columns: Sequence[str],
    fields: Mapping[str, str] = FOCAL_FIELDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the requested cohort columns from the saved table if it exists, or derive them from the input tables."""
    saved = _cohort_table(tables.spark, out_dir, fields)
    return (
        saved.read().select(*columns)
        if saved.exists()
        else _derive_cohort(tables, fields, columns)
    )


def field_contrast_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, str] = FOCAL_FIELDS,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and save enriched inventor rows for patents that belong to exactly one of the two fields."""
    cohort = _cohort_table(spark, out_dir, fields).read_or_build(
        lambda: _derive_cohort(
            Tables(spark, data_dir), fields, [*ENRICHED_COLUMNS, "field_title"]
        ),
        overwrite,
    )
    context_cols = [
        "field_title",
        "patent_date",
        "assignee_id",
        "organization",
        "country",
    ]
    return cohort.select(*LINK_COLUMNS, *context_cols, *SEX_COLUMNS, *TEAM_COLUMNS)


def field_sex_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, str] = FOCAL_FIELDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Cross-tabulate inventor sex by field for each of the three sex inference methods."""
    cohort = field_cohort(
        Tables(spark, data_dir), ["field_title", *SEX_COLUMNS], fields, out_dir
    )
    cells_sql = ", ".join(
        f"named_struct('method', '{method}', 'sex', '{sex}', 'n_rows', count_if({column} = '{sex}'))"
        for method, column in SEXING_METHODS.items()
        for sex in (FEMALE, MALE, UNDETERMINED)
    )
    per_field = cohort.groupBy("field_title").agg(
        count("*").alias("total"), expr(f"array({cells_sql}) AS cells")
    )
    return per_field.selectExpr("field_title", "total", "inline(cells)").select(
        "method",
        "field_title",
        "sex",
        "n_rows",
        percent("n_rows", "total").alias("pct"),
    )


def field_cpc_prevalence(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, str] = FOCAL_FIELDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare CPC class prevalence between the two fields and between the two sexes.

    The denominator is all patents in the field, or all rows for the sex, including those without a CPC class. A
    patent can have several classes, so the percentages do not sum to 100.
    """
    tables = Tables(spark, data_dir)
    groups = [*fields, *SEX_LEVELS]
    cohort = field_cohort(tables, ["patent_id", "field_title", "sex"], fields, out_dir)
    field_flags = [
        bool_or(col("field_title") == title).cast("int").alias(name)
        for name, title in fields.items()
    ]
    patents = checkpoint(
        cohort.groupBy("patent_id").agg(*field_flags, *level_counts("sex", SEX_LEVELS))
    )
    totals = patents.agg(*[F.sum(name).alias(name) for name in groups]).first()
    class_counts = sum_over_classes(
        patents, class_memberships(tables["patent_classes"], "cpc"), groups
    )
    shares = class_counts.withColumns(
        {f"{name}_pct": percent(name, lit(totals[name] or 0)) for name in groups}
    )
    first_pct, second_pct = (f"`{name}_pct`" for name in fields)
    return with_class_titles(shares, tables["class_catalog"]).selectExpr(
        "class_id",
        "title",
        first_pct,
        second_pct,
        f"{first_pct} - {second_pct} AS field_difference",
        "female_pct",
        "male_pct",
        "female_pct - male_pct AS sex_difference",
    )


def _cohort_with_grant_year(
    spark: SparkSession, data_dir: str, fields: Mapping[str, str], out_dir: str | None
) -> DataFrame:
    columns = ["patent_id", "inventor_id", "patent_date", "field_title", "sex"]
    cohort = field_cohort(Tables(spark, data_dir), columns, fields, out_dir)
    return cohort.filter("patent_date IS NOT NULL").withColumn(
        "grant_year", year("patent_date")
    )


def field_yearly_series(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, str] = FOCAL_FIELDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Count patents by field and first-time inventors by sex for each grant year."""
    cohort = checkpoint(_cohort_with_grant_year(spark, data_dir, fields, out_dir))
    patents = cohort.select("grant_year", "patent_id", "field_title").distinct()
    first_grants = cohort.groupBy("inventor_id", "sex").agg(
        F.min("grant_year").alias("grant_year")
    )
    field_cols = {f"{name}_patents": title for name, title in fields.items()}
    sex_cols = {"new_female": FEMALE, "new_male": MALE, "new_unknown": UNDETERMINED}
    series = contingency_table(patents, "grant_year", "field_title", field_cols)
    return series.join(
        contingency_table(first_grants, "grant_year", "sex", sex_cols),
        "grant_year",
        "left",
    ).fillna(0)


def new_inventor_field_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, str] = FOCAL_FIELDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Count first-time inventors in each field by grant year and sex.

    ``balance`` ranges from 100 (all in the first field) to -100 (all in the second).
    """
    cohort = _cohort_with_grant_year(spark, data_dir, fields, out_dir).filter(
        f"sex != '{UNDETERMINED}'"
    )
    first_grants = first_per_key(cohort, "inventor_id", ["patent_date", "patent_id"])
    first_count, second_count = map(col, fields)
    counts = contingency_table(
        first_grants, ["grant_year", "sex"], "field_title", fields
    )
    return counts.withColumn(
        "balance", percent(first_count - second_count, first_count + second_count)
    )
