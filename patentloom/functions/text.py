"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    upper,
)

from patentloom.functions.columns import ColumnLike

WHITE_SPACE = " \t\n\x0b\f\r"
TAG_PATTERN = r"<[^>]*+>"
WORD_CHARACTER = r"[\p{L}\p{N}]"

# Patterns for paragraph numbers and figure references in full text, paired with their replacement tokens.
DOCUMENT_MARKERS = (
    (r"\[(\d+)\]", "SECID SEC$1"),
    (r'<figref idref="([^"]+)">FIG\. (\d+)</figref>', "FIGREF FIGTYPE$1 FIGID$2"),
)


def strip_tags(html: ColumnLike) -> Column:
    """Replace each ``<...>`` tag with a space."""
    # An unclosed "<" consumes the rest of the input. Otherwise every later "<" would rescan the remaining text.
    return regexp_replace(html, rf"(?s){TAG_PATTERN}|(<.*+)", " $1")


def words(text: ColumnLike) -> Column:
    """Extract alphanumeric tokens, preserving case: lowercasing first would split words such as İzmir in two."""
    return regexp_extract_all(text, lit(WORD_CHARACTER + "+"), 0)


def collapse_whitespace(text: ColumnLike) -> Column:
    """Collapse consecutive whitespace into a single space."""
    return regexp_replace(text, r"\s+", " ")


def trim_whitespace(text: ColumnLike) -> Column:
    """Strip leading and trailing whitespace, including the tabs and line breaks that ``trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def trim_end(text: ColumnLike, characters: str = WHITE_SPACE) -> Column:
    """Strip any of ``characters`` from the end of the string."""
    return rtrim(text, lit(characters))


def empty_to_null(text: ColumnLike) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def extract_first_group(text: ColumnLike, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def capitalize(text: ColumnLike) -> Column:
    """Uppercase the first character, leaving the rest unchanged."""
    return overlay(text, upper(substring(text, 1, 1)), 1, 1)


def zero_pad(code: ColumnLike, width: int) -> Column:
    """Left-pad the code with zeros to ``width``. Unlike ``lpad``, this does not truncate longer codes."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def spell_out_markers(html: ColumnLike) -> Column:
    """Convert paragraph numbers and figure references to plain tokens so that tokenization preserves them."""
    for pattern, replacement in DOCUMENT_MARKERS:
        html = regexp_replace(html, pattern, replacement)
    return html


def content_hash(text: ColumnLike) -> Column:
    """Return the SHA-256 hex digest of the text."""
    return sha2(text, 256)
