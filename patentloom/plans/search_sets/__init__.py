"""Compare the inventors in two search sets, by default a pharmaceutical set and a mechanical set."""

from patentloom.plans.search_sets.comparisons import (
    inventor_sex_profile,
    search_set_class_highlights,
    search_set_profile,
)
from patentloom.plans.search_sets.names import (
    inventor_ethnicity_scores,
    name_source_agreement,
    name_source_correlations,
    saved_search_overview,
    search_set_inventor_sexing,
    unscored_name_sample,
)
from patentloom.plans.search_sets.sets import (
    search_set_documents,
    search_set_inventor_table,
)

__all__ = [
    "inventor_ethnicity_scores",
    "inventor_sex_profile",
    "name_source_agreement",
    "name_source_correlations",
    "saved_search_overview",
    "search_set_class_highlights",
    "search_set_documents",
    "search_set_inventor_sexing",
    "search_set_inventor_table",
    "search_set_profile",
    "unscored_name_sample",
]
