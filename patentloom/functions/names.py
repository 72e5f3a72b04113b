"""Normalize person and organization names, and derive sex labels: F, M, or U for undetermined."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from patentloom.functions.columns import ColumnLike, as_column
from patentloom.functions.text import collapse_whitespace

FEMALE = "F"
MALE = "M"
UNDETERMINED = "U"
NEUTRAL_PROBABILITY = 0.5

# Stripped from a name before lookup: leading initials and particles, and all words after the first. The
# possessive quantifier prevents backtracking, so no name can cause a stack overflow.
NAME_CLEANUP_PATTERN = r"^(?:[a-z]{0,6}[.-])++ | +.*"


def name_key(name: ColumnLike) -> Column:
    """Build a lowercase lookup key: ``J. Robert Paul`` becomes ``robert``, and null becomes an empty string."""
    return regexp_replace(
        lower(coalesce(name, lit(""))), "(?d)" + NAME_CLEANUP_PATTERN, ""
    )


def full_name(*parts: ColumnLike) -> Column:
    """Concatenate the non-null name parts with single spaces."""
    return collapse_whitespace(concat_ws(" ", *parts))


def short_name(organization: ColumnLike) -> Column:
    """Extract the leading ASCII letters of an organization name for use as a label."""
    return regexp_extract(organization, "^[A-Za-z]*", 0)


def letter_groups(name: ColumnLike, size: int = 3) -> Column:
    """Return character n-grams of length ``size`` from the lowercased name, padded with a space at each end."""
    padded = concat(lit(" "), lower(trim(name)), lit(" "))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def sex_from_probability(female_probability: ColumnLike) -> Column:
    """Map a female probability to F if above 0.5, M if below, and U if exactly 0.5 or null."""
    probability = as_column(female_probability)
    return (
        when(probability > NEUTRAL_PROBABILITY, FEMALE)
        .when(probability < NEUTRAL_PROBABILITY, MALE)
        .otherwise(UNDETERMINED)
    )


def probability_from_male_flag(male_flag: ColumnLike) -> Column:
    """Convert a 0/1 male flag to a female probability, defaulting to 0.5 for any other value."""
    flag = as_column(male_flag)
    return when(flag.isin(0, 1), 1.0 - flag).otherwise(NEUTRAL_PROBABILITY)


def sex_with_fallback(primary: ColumnLike, fallback: ColumnLike) -> Column:
    """Return the primary label, or the fallback if the primary is null or undetermined."""
    return coalesce(nullif(primary, lit(UNDETERMINED)), fallback)
