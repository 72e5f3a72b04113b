"""Parse landed HTML: result pages from the legacy full-text search, and class schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    explode,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
)

from patentloom.functions.columns import let
from patentloom.functions.parsing import whole_number
from patentloom.functions.text import collapse_whitespace
from patentloom.sources.files import FILE_IDENTITY

# Hit list patterns: the heading of a successful response, a hit's table row, its index cell and its links.
HIT_LIST_HEADING = "Results of Search"
HIT_ROW = r"(?msd)^(?=(<TR><TD.*?</TR>))"
HIT_INDEX = r"\A<TR><TD[^>]*>\s*(\d+)\s*</TD>"
HIT_LINK = r"(?s)<A(?:\s[^>]*)?>(.*?)</A>"

# Class schedule patterns: the markers on its first and last lines, text between tags, and the
# subclass code and description inside their cells.
SCHEDULE_START = "<table summary"
SCHEDULE_END = "Start global footer"
TAGGED_TEXT = r">([^<]+)</"
SUBCLASS_CODE = r"', '([0-9.]+)'"
SUBCLASS_DESCRIPTION = r"> *([A-Za-z][^>]+)<"


def open_hit_pages(files: DataFrame) -> DataFrame:
    """Split each hit list into its HTML table rows and report page errors in ``problem``."""
    text = col("file_text")
    return files.select(
        *FILE_IDENTITY,
        "request_key",
        "page_no",
        regexp_extract_all(text, lit(HIT_ROW), 1).alias("entries"),
        when(text.isNull(), "no content")
        .when(~text.contains(HIT_LIST_HEADING), "no hit list")
        .alias("problem"),
    )


def fulltext_hits(pages: DataFrame) -> DataFrame:
    """Return one row per hit that has an index, a document number link and a title link."""
    hits = pages.withColumn("hit", explode("entries")).withColumns(
        {
            "hit_index": whole_number(regexp_extract("hit", HIT_INDEX, 1)),
            "links": regexp_extract_all("hit", lit(HIT_LINK), 1),
        }
    )
    return hits.filter("hit_index IS NOT NULL AND size(links) >= 2").select(
        *FILE_IDENTITY,
        "request_key",
        "page_no",
        "hit_index",
        get("links", 0).alias("doc_number"),
        rtrim(collapse_whitespace(get("links", 1))).alias("title"),
    )


def _parse_subclass(cells: Column) -> Column:
    code = regexp_extract(get(cells, 1), SUBCLASS_CODE, 1)
    description = regexp_extract(get(cells, 4), SUBCLASS_DESCRIPTION, 1)
    entry = struct(
        code.try_cast("double").alias("subclass"),
        rtrim(description).alias("description"),
    )
    return when((size(cells) > 5) & (code != "") & (description != ""), entry)


def open_class_schedules(pages: DataFrame) -> DataFrame:
    """Parse ``schedule_html`` into ``class_title`` and a ``subclasses`` array, reporting errors in ``problem``.

    The first two table rows of a schedule hold its title and column headers, and are skipped.
    """
    # The lookahead commits to the first line with the start marker, so a page with no end marker is scanned only once.
    schedule_pattern = rf"(?sd)\A(?>(?:.*?\n)??(?=[^\n]*{SCHEDULE_START}))([^\n]*+\n.*?{SCHEDULE_END}[^\n]*)"
    lines = pages.withColumn(
        "lines", split(regexp_extract("schedule_html", schedule_pattern, 1), "\n")
    )
    table_rows = F.slice(
        F.filter("lines", lambda line: line.contains("<tr")), 3, array_size("lines")
    )
    parsed = lines.withColumns(
        {
            "class_title": get(
                regexp_extract_all(get("lines", 0), lit(TAGGED_TEXT), 1), 1
            ),
            "subclasses": array_compact(
                transform(
                    table_rows, lambda row: let(split(row, "</td>"), _parse_subclass)
                )
            ),
        }
    )
    error = when(isnull("schedule_html"), "no content").when(
        isnull("class_title"), "no complete schedule"
    )
    return parsed.select(
        "class_id", "class_title", "subclasses", error.alias("problem")
    )
