"""Link office actions to their examiners and applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from patentloom.functions.columns import first_element
from patentloom.functions.letters import (
    MAIL_DOMAIN,
    contact_name,
    first_application_id,
    examiner_id,
    signed_name,
)
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.operators.ordering import number_rows
from patentloom.session import checkpoint


def linked_actions(actions: DataFrame) -> DataFrame:
    """Add ``examiner_id`` and ``appl_id``, keeping only the actions that have both."""
    with_ids = actions.withColumns(
        {"examiner_id": examiner_id(), "appl_id": first_application_id()}
    )
    return with_ids.filter("examiner_id IS NOT NULL AND appl_id IS NOT NULL")


def filter_actions_by_keys(
    actions: DataFrame, keys: DataFrame, join_key: str
) -> DataFrame:
    """Return the distinct linked actions whose ``join_key`` (``examiner_id`` or ``appl_id``) appears in ``keys``."""
    distinct_keys = broadcast_if_small(keys.select(join_key).distinct())
    return lookup_join(
        linked_actions(actions), distinct_keys, join_key, "left_semi"
    ).dropDuplicates(["action_id"])


def extract_examiner_names(
    actions: DataFrame, mail_domain: str = MAIL_DOMAIN
) -> DataFrame:
    """Extract ``examiner_id``, the contact name (``intext``) and ``signed_name`` for each distinct action.

    Names are extracted before deduplication to avoid shuffling the letter bodies.
    """
    body = first_element("body_text")
    names = actions.select(
        "action_id",
        examiner_id().alias("examiner_id"),
        contact_name(body).alias("intext"),
        signed_name(body, mail_domain).alias("signed_name"),
    )
    return names.dropDuplicates(["action_id"])


def _longest_name(column: str) -> Column:
    return expr(
        f"min_by({column}, if({column} IS NULL, NULL, struct(-length({column}), action_id))) AS {column}"
    )


def aggregate_examiners(names: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_examiner_names` to one row per examiner, keeping the longest name of each kind.

    Actions without an examiner ID cannot be assumed to share an author, so each gets its own placeholder
    ID: NA1, NA2 and so on.
    """
    names = checkpoint(names)
    unidentified = number_rows(
        names.filter("examiner_id IS NULL"), ["action_id"], "examiner_id"
    )
    return (
        names.filter("examiner_id IS NOT NULL")
        .unionByName(
            unidentified.withColumn(
                "examiner_id", expr("concat('NA', string(examiner_id))")
            )
        )
        .groupBy("examiner_id")
        .agg(
            _longest_name("intext"),
            _longest_name("signed_name"),
            count("*").alias("n_actions"),
        )
    )
