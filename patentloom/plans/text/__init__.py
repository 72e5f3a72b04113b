"""Text analysis of application abstracts: term associations, classification and topic modelling."""

from patentloom.plans.text.terms import (
    abstract_term_matrix,
    art_unit_classifier,
    art_unit_confusion,
    art_unit_top_terms,
    seed_term_similarity,
    term_timing_association,
)
from patentloom.plans.text.topics import (
    kmeans_topics,
    nmf_topics,
    simple_term_topics,
    topic_document_scores,
    topic_set_similarity,
    topic_trends_by_art_unit,
)

__all__ = [
    "abstract_term_matrix",
    "art_unit_classifier",
    "art_unit_confusion",
    "art_unit_top_terms",
    "kmeans_topics",
    "nmf_topics",
    "seed_term_similarity",
    "simple_term_topics",
    "term_timing_association",
    "topic_document_scores",
    "topic_set_similarity",
    "topic_trends_by_art_unit",
]
