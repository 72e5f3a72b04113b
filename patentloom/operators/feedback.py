"""Query a word index by example using relevance feedback (Robertson and Spärck Jones, 1976).

A term's *weight* is the log odds ratio of it occurring in an example versus any other document. The top terms by
weight times number of matching examples form the query, and documents are scored by BM25 with these weights in place
of IDF. Documents are never compared pairwise, so the cost does not grow with the number of examples.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    count_distinct,
    lit,
    log,
    map_from_arrays,
    size,
    sort_array,
    struct,
)

from patentloom.functions.relevance import saturated
from patentloom.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
)
from patentloom.operators.word_index import MAX_LOOKUPS, WordIndex
from patentloom.session import checkpoint_to_parquet


def select_discriminative_terms(
    index: WordIndex, examples: DataFrame, n_terms: int = 25
) -> dict[str, float]:
    """Return the terms that best distinguish ``examples`` (matched by ``guid``) from other documents, with weights.

    Terms are ranked best first, with ties broken alphabetically. A term qualifies if its weight is positive and it also
    occurs outside the examples. Guids are deduplicated, and null or unknown ones are ignored. This scans the terms and
    guids of all postings, but not positions, and shuffles only the examples' postings unless there are too many guids
    to broadcast.
    """
    if not 1 <= n_terms <= MAX_LOOKUPS:
        raise ValueError(f"n_terms must be from 1 to {MAX_LOOKUPS}")
    indexed_examples = checkpoint_to_parquet(
        semi_join(index.documents().select("guid"), examples, "guid")
    )
    n_examples = indexed_examples.count()
    example_postings = lookup_join(
        index.postings(), broadcast_if_small(indexed_examples), "guid", "left_semi"
    )
    term_stats = (
        example_postings.groupBy("term")
        .agg(count_distinct("guid").alias("in_examples"))
        .join(index.terms(), "term")
    )

    example_freq = col("in_examples")
    other_freq = col("doc_count") - col("in_examples")
    example_odds = (example_freq + 0.5) / (n_examples - example_freq + 0.5)
    other_odds = (other_freq + 0.5) / (
        index.n_documents - n_examples - other_freq + 0.5
    )
    weighted = term_stats.filter(other_freq > 0).withColumn(
        "weight", log(example_odds / other_odds)
    )
    ranked = weighted.filter("weight > 0").orderBy(
        F.round(example_freq * col("weight"), 9).desc(), "term"
    )
    return dict(ranked.limit(n_terms).select("term", "weight").collect())


def find_similar_documents(
    index: WordIndex, examples: DataFrame, n_terms: int = 25
) -> DataFrame:
    """Return non-example documents matching any term from :func:`select_discriminative_terms`, with their index columns.

    A higher ``score`` means greater similarity to the examples, and ``shared_terms`` lists the matching terms
    alphabetically. The result is empty if there are no examples.
    """
    weights = select_discriminative_terms(index, examples, n_terms)
    terms = lit(list(weights)).cast("array<string>")
    values = lit(list(weights.values())).cast("array<double>")
    weight_map = map_from_arrays(terms, values)
    relative_length = col("n_words") / (index.mean_words or 1)

    term_counts = (
        index.postings(weights)
        .groupBy("guid", "term")
        .agg(F.sum(size("positions")).alias("n_hits"))
    )
    hits = term_counts.groupBy("guid").agg(
        sort_array(collect_list(struct("term", "n_hits"))).alias("hits")
    )
    score = aggregate(
        "hits",
        lit(0.0),
        lambda acc, hit: acc
        + weight_map[hit["term"]] * saturated(hit["n_hits"], relative_length),
    )
    matches = index.documents().join(anti_join(hits, examples, "guid"), "guid")
    return matches.withColumns(
        {"score": score, "shared_terms": array_join("hits.term", " ")}
    ).drop("hits")
