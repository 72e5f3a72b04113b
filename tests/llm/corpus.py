"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import read_sample_table

# Null, blank and very short texts, and texts with multi-byte characters or ones that tools mistake for whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "\ufeffİ ß é 😀 \x1f\x85 K",
    "123 456 !?",
    "a" * 300,
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("clash") for name in names.split()})


def prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo pe du"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def sample_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    table = read_sample_table(name, scale)
    return list(zip(*(table[column].to_pylist() for column in columns)))


def to_span_tuples(spans: Sequence) -> list[tuple]:
    return list(map(tuple, spans))


def sort_rows(rows) -> list:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
