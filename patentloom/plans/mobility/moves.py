"""Moves between counties and states. A move is a change of location between an inventor's consecutive patents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, median

from patentloom.functions.names import UNDETERMINED
from patentloom.functions.statistics import comparable
from patentloom.operators.grids import fill_grid
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import number_rows
from patentloom.operators.sexing import SEX_LEVELS
from patentloom.operators.shares import contingency_table, compare_shares
from patentloom.operators.transitions import find_state_changes
from patentloom.plans.cohorts.active import ACTIVE_AFTER, active_cohort
from patentloom.plans.inventors.places import normalize_location_codes
from patentloom.plans.inventors.sexes import links_with_sex
from patentloom.session import checkpoint
from patentloom.sources.store import OutputFolder, SavedTable
from patentloom.sources.tables import Tables

MOVED_AFTER = "2018-12-31"


def state_migration_matrix(
    spark: SparkSession, data_dir: str, *, major_above: int = 10_000
) -> DataFrame:
    """Count interstate moves for all inventors with an estimated sex, and rank states by outbound moves."""
    tables = Tables(spark, data_dir)
    links = lookup_join(
        lookup_join(links_with_sex(tables), tables["patents"], "patent_id"),
        normalize_location_codes(tables),
        "location_id",
    )
    location_history = links.filter(
        "patent_date IS NOT NULL AND state_fips IS NOT NULL"
    ).select("inventor_id", "patent_date", "patent_id", "state_fips")
    flows = checkpoint(
        find_state_changes(
            location_history, "inventor_id", "state_fips", ["patent_date", "patent_id"]
        )
        .groupBy(
            F.expr("previous.state_fips AS from_state"),
            F.expr("state_fips AS to_state"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("inventor_id").alias("n_inventors"),
        )
    )
    outbound_totals = flows.groupBy("from_state").agg(
        F.sum("moves").alias("from_total")
    )
    origins = number_rows(
        outbound_totals, [desc("from_total"), "from_state"], "from_rank"
    )
    destinations = origins.selectExpr(
        "from_state AS to_state", "from_total AS to_total"
    )
    return lookup_join(
        lookup_join(flows, origins, "from_state"), destinations, "to_state"
    ).selectExpr(
        *flows.columns,
        "from_total",
        "int(from_rank) AS from_rank",
        f"least(from_total, coalesce(to_total, 0)) > {int(major_above)} AS is_major",
    )


def _derive_moves(
    tables: Tables, active_after: str, out_dir: str | None, with_assignees: bool
) -> DataFrame:
    move_columns = {
        "county": "county_fips",
        "patent": "patent_id",
        **({"assignee": "assignee_id"} if with_assignees else {}),
    }
    cohort = active_cohort(
        tables,
        ["inventor_id", "sex", "patent_date", *move_columns.values()],
        active_after,
        out_dir,
    )
    location_history = cohort.filter(
        f"sex != '{UNDETERMINED}' AND county_fips IS NOT NULL AND patent_date IS NOT NULL"
    )
    from_to_exprs = [
        expr
        for name, column in move_columns.items()
        for expr in (f"previous.{column} AS from_{name}", f"{column} AS to_{name}")
    ]
    changes = find_state_changes(
        location_history, "inventor_id", "county_fips", ["patent_date", "patent_id"]
    )
    return changes.selectExpr(
        "inventor_id", "visit_no", "sex", "patent_date AS move_date", *from_to_exprs
    )


def _moves_table(
    spark: SparkSession, out_dir: str | None, active_after: str
) -> SavedTable:
    return (
        OutputFolder(spark, out_dir)
        .for_request("county_moves", active_after=active_after)
        .table("moves")
    )


def county_moves(
    tables: Tables,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
    with_assignees: bool = True,
) -> DataFrame:
    """Return county moves for the active cohort's female and male inventors, reusing the saved table if it exists."""
    saved = _moves_table(tables.spark, out_dir, active_after)
    return (
        saved.read()
        if saved.exists()
        else _derive_moves(tables, active_after, out_dir, with_assignees)
    )


def inventor_county_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Extract and save active inventors' moves between counties, with the patent and assignee before and after each.

    With ``overwrite``, any cohort saved in ``out_dir`` is also ignored.
    """

    def build_moves() -> DataFrame:
        cohort_dir = None if overwrite else out_dir
        moves = _derive_moves(
            Tables(spark, data_dir), active_after, cohort_dir, with_assignees=True
        )
        detail_columns = moves.drop("inventor_id", "visit_no").columns
        numbered_moves = number_rows(
            moves, ["visit_no"], "move_no", within="inventor_id"
        )
        return numbered_moves.selectExpr(
            "inventor_id", "int(move_no) AS move_no", *detail_columns
        )

    return _moves_table(spark, out_dir, active_after).read_or_build(
        build_moves, overwrite
    )


def recent_state_move_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    moved_after: str = MOVED_AFTER,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare recent state-to-state flows by sex, including moves between counties in the same state."""
    moves = county_moves(
        Tables(spark, data_dir), active_after, out_dir, with_assignees=False
    )
    recent_moves = moves.filter(col("move_date") > moved_after).selectExpr(
        "left(from_county, 2) AS from_state", "left(to_county, 2) AS to_state", "sex"
    )
    return compare_shares(
        contingency_table(recent_moves, ["from_state", "to_state"], "sex", SEX_LEVELS),
        *SEX_LEVELS,
        if_empty=0,
    )


def state_move_core_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    core_above: float = 1.0,
    moved_after: str = MOVED_AFTER,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the dense matrix of flow share differences among the states whose outbound moves differ most by sex.

    A state is core if the absolute differences of its outbound flows sum to more than ``core_above`` percentage
    points. The sum over all states is at most 200, which bounds the size of the matrix.
    """
    date_filters = dict(moved_after=moved_after, active_after=active_after)
    flows = recent_state_move_shares(spark, data_dir, **date_filters, out_dir=out_dir)
    state_differences = flows.groupBy("from_state").agg(
        comparable(F.sum(F.abs("difference"))).alias("gap")
    )
    core_states = checkpoint(
        state_differences.filter(col("gap") > core_above).select("from_state")
    )
    matrix = compare_shares(
        fill_grid(flows, core_states, core_states.toDF("to_state"), SEX_LEVELS),
        *SEX_LEVELS,
        if_empty=0,
    )
    from_median = median("difference").over(Window.partitionBy("from_state"))
    return matrix.drop(*SEX_LEVELS).withColumn("from_median", from_median)
