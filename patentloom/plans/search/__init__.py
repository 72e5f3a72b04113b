"""Searches over documents, patents and their entities, examination records and office actions."""

from patentloom.plans.search.documents import (
    corpus_match_counts,
    corpus_search,
    family_representatives,
    legacy_fulltext_search,
    patent_text_by_ids,
    proximity_search,
    section_text_search,
    seed_set_search,
    variant_search_highlight,
)
from patentloom.plans.search.entities import entity_search
from patentloom.plans.search.indexed_records import indexed_record_search
from patentloom.plans.search.related import (
    assignee_entity_search,
    citation_search,
    class_entity_search,
    inventor_entity_search,
)

__all__ = [
    "assignee_entity_search",
    "citation_search",
    "class_entity_search",
    "corpus_match_counts",
    "corpus_search",
    "entity_search",
    "family_representatives",
    "indexed_record_search",
    "inventor_entity_search",
    "legacy_fulltext_search",
    "patent_text_by_ids",
    "proximity_search",
    "section_text_search",
    "seed_set_search",
    "variant_search_highlight",
]
