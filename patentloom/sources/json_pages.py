"""Parse landed JSON responses.

Each file kind has an ``open_*`` function, which parses every file once and reports errors in ``problem``, and a
function that explodes the valid pages into rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    posexplode,
    posexplode_outer,
    substring,
    when,
)

from patentloom.functions.columns import first_element
from patentloom.functions.parsing import (
    is_json,
    iso_day,
    iso_time,
    parse_as,
    parse_json,
)
from patentloom.sources.files import FILE_IDENTITY
from patentloom.sources.schemas import (
    CASE_METADATA_SCHEMA,
    ENTITY_FIELDS,
    HISTORY_BAG_SCHEMA,
)

EXAM_RECORD_SCHEMA = f"struct<patentCaseMetadata: {CASE_METADATA_SCHEMA}, prosecutionHistoryDataBag: {HISTORY_BAG_SCHEMA}>"
EXAM_BUNDLE_SCHEMA = f"PatentData array<{EXAM_RECORD_SCHEMA}>"
ACTION_PAGE_SCHEMA = """response struct<numFound: bigint, docs: array<struct<
    id: bigint, submissionDate: string, patentApplicationNumber: array<string>,
    examinerEmployeeNumber: array<string>, bodyText: array<string>>>>"""
SEARCH_PAGE_SCHEMA = """patents array<struct<
    guid: string, type: string, inventionTitle: string, datePublished: string, applicationNumber: string,
    assigneeName: array<string>, governmentInterest: array<string>, score: double, collapsed: boolean,
    lastChild: boolean, familyCount: int>>"""

# The closing brackets missing from a bundle that was truncated right after a record.
BUNDLE_REPAIR_SUFFIX = "]}"

_LINEAGE_COLUMNS = (*FILE_IDENTITY, "request_key", "page_no")


def _open(
    files: DataFrame, schema: str, entries_path: str, *details: Column | str
) -> DataFrame:
    """Parse the files flagged as ``valid`` and extract the array at ``entries_path`` into ``entries``."""
    pages = files.withColumn(
        "page", when(col("valid"), parse_json("file_text", schema))
    )
    error = expr(f"""CASE
        WHEN file_text IS NULL THEN 'no content'
        WHEN NOT valid THEN 'not valid JSON'
        WHEN page.{entries_path} IS NULL THEN 'no {entries_path} array'
    END AS problem""")
    return pages.select(
        *_LINEAGE_COLUMNS, *details, expr(f"page.{entries_path} AS entries"), error
    )


def _flag_valid_json(files: DataFrame) -> DataFrame:
    return files.withColumn("valid", is_json("file_text"))


def _explode_entries(pages: DataFrame) -> DataFrame:
    return pages.select("*", posexplode("entries").alias("index", "entry"))


def open_exam_bundles(files: DataFrame) -> DataFrame:
    """Parse bundles of examination records. A bundle truncated after a record is closed and flagged ``repaired``."""
    is_repaired = col("repaired")
    repaired_files = (
        files.withColumn("repaired", ~is_json("file_text"))
        .withColumn(
            "file_text",
            concat("file_text", when(is_repaired, BUNDLE_REPAIR_SUFFIX).otherwise("")),
        )
        .withColumn("valid", ~is_repaired | is_json("file_text"))
    )
    return _open(
        repaired_files, EXAM_BUNDLE_SCHEMA, "PatentData", "repaired", "landed_at"
    )


def bundled_records(bundles: DataFrame, *details: str) -> DataFrame:
    """Return one row per record, nested as in ``exam_records``, plus the bundle columns listed in ``details``."""
    return _explode_entries(bundles).selectExpr(
        *FILE_IDENTITY,
        "index + 1 AS record_no",
        "request_key",
        "repaired",
        "entry.patentCaseMetadata AS case_metadata",
        "entry.prosecutionHistoryDataBag AS history_bag",
        *details,
    )


def open_action_pages(files: DataFrame) -> DataFrame:
    """Parse pages of office actions. ``num_found`` is the total result count that a page reports for its request."""
    return _open(
        _flag_valid_json(files),
        ACTION_PAGE_SCHEMA,
        "response.docs",
        expr("page.response.numFound AS num_found"),
    )


def paged_actions(pages: DataFrame) -> DataFrame:
    """Return one row per action, with ``office_actions`` column names. An empty page keeps a row for ``num_found``."""
    return (
        pages.select("*", posexplode_outer("entries").alias("index", "entry"))
        .withColumn("submitted_at", iso_time("entry.submissionDate"))
        .selectExpr(
            *_LINEAGE_COLUMNS,
            "index + 1 AS entry_no",
            "entry.id AS action_id",
            "submitted_at",
            "entry.patentApplicationNumber AS application_numbers",
            "entry.examinerEmployeeNumber AS examiner_numbers",
            "entry.bodyText AS body_text",
            "num_found",
        )
    )


def open_search_pages(files: DataFrame) -> DataFrame:
    """Parse pages of document search results."""
    return _open(_flag_valid_json(files), SEARCH_PAGE_SCHEMA, "patents")


def search_hits(pages: DataFrame) -> DataFrame:
    """Return one flat row per hit. The API omits the family fields when a document is its family's only member."""
    return (
        _explode_entries(pages)
        .withColumn("date_published", iso_day(substring("entry.datePublished", 1, 10)))
        .selectExpr(
            *FILE_IDENTITY,
            "index + 1 AS hit_no",
            "request_key",
            "entry.guid AS guid",
            "entry.type AS source_db",
            "entry.inventionTitle AS invention_title",
            "date_published",
            "entry.applicationNumber AS application_number",
            "if(size(entry.assigneeName) > 0, array_join(entry.assigneeName, '; '), NULL) AS assignee_name",
            "if(size(entry.governmentInterest) > 0, array_join(entry.governmentInterest, '; '), NULL)"
            " AS government_interest",
            "entry.score AS score",
            "coalesce(entry.collapsed, true) AS collapsed",
            "coalesce(entry.lastChild, true) AS last_child",
            "coalesce(entry.familyCount, 1) AS family_count",
        )
    )


def entity_fields(entities: Sequence[str]) -> dict[str, str]:
    """Return the union of the given entities' declared fields, mapped to their types."""
    if unknown := sorted(set(entities) - set(ENTITY_FIELDS)):
        raise ValueError(
            f"unknown entities {unknown}; known entities are {sorted(ENTITY_FIELDS)}"
        )
    return {
        name: data_type
        for entity in entities
        for name, data_type in ENTITY_FIELDS[entity].items()
    }


def open_entity_pages(files: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Parse entity responses. ``entity`` is the only top-level key that is not a count, total or error flag."""
    fields_ddl = ", ".join(f"`{name}`: string" for name in entity_fields(entities))
    schema = ", ".join(
        [
            "error boolean",
            *(f"{entity} array<struct<{fields_ddl}>>" for entity in entities),
        ]
    )
    payload_keys = "filter(json_object_keys(file_text), key -> key NOT IN ('error', 'count') AND instr(key, 'total_') = 0)"
    pages = (
        _flag_valid_json(files)
        .withColumns(
            {"page": parse_json("file_text", schema), "payloads": expr(payload_keys)}
        )
        .withColumns(
            {
                "entity": first_element("payloads"),
                "entries": coalesce(*[f"page.{name}" for name in entities]),
            }
        )
    )
    error = expr("""CASE
        WHEN file_text IS NULL THEN 'no content'
        WHEN NOT valid THEN 'not valid JSON'
        WHEN page.error THEN 'error response'
        WHEN entries IS NULL OR size(payloads) != 1 THEN 'no array of an expected entity'
    END AS problem""")
    return pages.select(*_LINEAGE_COLUMNS, "entity", "entries", error)


def entity_rows(pages: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Return the typed rows of each request, deduplicated because adjacent pages overlap."""
    typed_columns = [
        parse_as(f"entry.{name}", data_type).alias(name)
        for name, data_type in entity_fields(entities).items()
    ]
    return (
        _explode_entries(pages)
        .select("request_key", "entity", *typed_columns)
        .distinct()
    )
