"""Searchable summaries of inventors, assignees, classes and citations."""

from patentloom.plans.entities.patents import patent_entity_search, patent_entity_table
from patentloom.plans.entities.tables import (
    approx_class_entity_counts,
    assignee_entity_table,
    entity_yearly_patents,
    inventor_entity_table,
    patent_citation_counts,
)

__all__ = [
    "approx_class_entity_counts",
    "assignee_entity_table",
    "entity_yearly_patents",
    "inventor_entity_table",
    "patent_citation_counts",
    "patent_entity_search",
    "patent_entity_table",
]
