"""Parse and normalize document ids, application numbers, file names and URLs, whose formats vary by source."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

from patentloom.functions.columns import ColumnLike, as_column
from patentloom.functions.text import empty_to_null, extract_first_group

# A well-formed document id: country, number and kind code, as in US-20040216465-A1.
DOCUMENT_ID = r"[A-Z]{2}-\d+-[A-Z]\d+"


def is_document_id(guid: ColumnLike) -> Column:
    """Check whether the string contains a well-formed document id."""
    return as_column(guid).rlike(DOCUMENT_ID)


def document_id(number: ColumnLike) -> Column:
    """Insert hyphens around the first digit sequence: ``US2004A1`` becomes ``US-2004-A1``."""
    return regexp_replace(number, r"^(\D*?)-?(\d+)-?", "$1-$2-")


def repair_document_id(guid: ColumnLike) -> Column:
    """Hyphenate ids that contain no hyphens, leaving other ids unchanged."""
    guid = as_column(guid)
    return when(guid.contains("-"), guid).otherwise(document_id(guid))


def document_number(guid: ColumnLike) -> Column:
    """Extract the number between the country and kind code of a document id."""
    return extract_first_group(guid, r"^[A-Z]{2}-([^-]+)-")


def normalize_application_id(number: ColumnLike) -> Column:
    """Remove slashes from an application number to match the key format of examination records."""
    return replace(number, lit("/"))


def slashed_application_number(
    number: ColumnLike, *, allow_prefix: bool = False
) -> Column:
    """Insert a slash after the two-digit series: ``10612573`` becomes ``10/612573``.

    The digits must be at the start of the string unless ``allow_prefix`` is set.
    """
    prefix = ".*?" if allow_prefix else ""
    return regexp_replace(number, rf"(?s)^({prefix}\d{{2}})/?", "$1/")


def prefixed_number(number: ColumnLike, series: str = "US") -> Column:
    """Remove slashes and commas, then prepend ``series`` unless the number starts with two uppercase letters."""
    cleaned = translate(number, "/,", "")
    return when(cleaned.rlike("^[A-Z]{2}"), cleaned).otherwise(
        concat(lit(series), cleaned)
    )


def series_code(patent_id: ColumnLike) -> Column:
    """Return the first two characters of a patent number, or null if it is empty."""
    return empty_to_null(substring(patent_id, 1, 2))


def file_id(file_name: ColumnLike) -> Column:
    """Strip the directory and all extensions from a file name."""
    return substring_index(substring_index(file_name, "/", -1), ".", 1)


def url_host(url: ColumnLike) -> Column:
    """Extract the lowercased host, without user info or port. Unlike ``parse_url``, this tolerates malformed URLs."""
    authority = regexp_extract(url, r"://([^/?#]*)", 1)
    return empty_to_null(
        lower(regexp_replace(substring_index(authority, "@", -1), r":\d+\z", ""))
    )
