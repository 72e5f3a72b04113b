"""Extract examiner and application details from examiner letters (office actions)."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    when,
)

from patentloom.functions.columns import ColumnLike, first_element, let
from patentloom.functions.identifiers import normalize_application_id
from patentloom.functions.text import (
    empty_to_null,
    collapse_whitespace,
    trim_end,
    trim_whitespace,
)

# Patterns for letter boilerplate: the contact sentence and the titles within it; page tags and dates in the
# signature block; the title that follows a signature; and trailing noise after the signed name.
CONTACT_SENTENCE_PATTERN = r"directed to (?:primary )?(?:examiner )?([A-Z][^/\n\t]+?) who(?: may be reached|se (?:telephone )?number)"
CONTACT_TITLE_PATTERN = r"(?:Primary\s|Petitions\s)?Examiner\s|,$"
SIGNATURE_NOISE_PATTERN = r"number='\d+'|[A-Z][a-z]+ \d+, \d{4}"
SIGNATURE_TITLE_PATTERN = (
    r"(?:[^\w\s]\W*|[\d/\t\n-]+)(?:Examiner|Primary\s+Examiner|Petitions\s+Examiner)"
    r"\s?(?:[A-Z]{2}|Art|Unit|[\d\n,]+|XX)"
)
NAME_NOISE_PATTERN = r"_x000d_.*|\s+$"

# Number of trailing characters treated as the signature block; earlier titles belong to quoted letters.
SIGNATURE_LENGTH = 2001
# Sentinel appended to the signature block so that a title at the very end still matches.
END_MARKER = "XXEE"
MAIL_DOMAIN = "office.example"


def examiner_id(examiner_numbers: ColumnLike = "examiner_numbers") -> Column:
    """Return the first employee number, trimmed, or null if it is missing or blank."""
    return empty_to_null(trim_whitespace(first_element(examiner_numbers)))


def first_application_id(
    application_numbers: ColumnLike = "application_numbers",
) -> Column:
    """Return the normalized id of the first application, or null if it is missing or empty."""
    return empty_to_null(normalize_application_id(first_element(application_numbers)))


def contact_name(body: ColumnLike) -> Column:
    """Extract the name from the letter's contact sentence, or null if there is none."""
    return empty_to_null(
        regexp_replace(
            regexp_extract(body, CONTACT_SENTENCE_PATTERN, 1),
            "(?d)" + CONTACT_TITLE_PATTERN,
            "",
        )
    )


def signed_name(body: ColumnLike, mail_domain: str = MAIL_DOMAIN) -> Column:
    """Extract the name preceding the first examiner title in the signature block, or null if there is none.

    Email addresses at ``mail_domain`` often appear between the name and the title, and are ignored.
    """

    def remove_noise(text: Column) -> Column:
        # The email regex is slow because any word could start a match, so only run it on text containing "@".
        without_emails = regexp_replace(
            text, rf"\s+[\w.]+@{re.escape(mail_domain)}|{SIGNATURE_NOISE_PATTERN}", ""
        )
        return when(text.contains("@"), without_emails).otherwise(
            regexp_replace(text, SIGNATURE_NOISE_PATTERN, "")
        )

    signature_block = substring(trim_end(body), -SIGNATURE_LENGTH, SIGNATURE_LENGTH)
    first_gap_collapsed = array_join(split(signature_block, r"\s{10,}", 2), " ")
    cleaned = let(concat(first_gap_collapsed, lit(END_MARKER)), remove_noise)
    before_title = let(
        split(cleaned, SIGNATURE_TITLE_PATTERN, 2),
        lambda parts: when(size(parts) == 2, parts[0]),
    )
    last_line = substring_index(
        trim_end(replace(before_title, lit("/"), lit("\n")), "\n"), "\n", -1
    )
    return empty_to_null(
        regexp_replace(collapse_whitespace(last_line), "(?d)" + NAME_NOISE_PATTERN, "")
    )
