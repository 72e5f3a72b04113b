"""Plans covering all inventors: estimated sex, latest location and enriched patent-inventor links."""

from patentloom.plans.inventors.enrichment import (
    clustered_patent_inventors,
    enriched_patent_inventors,
)
from patentloom.plans.inventors.places import (
    inventor_last_location,
    place_sex_breakdown,
)
from patentloom.plans.inventors.sexes import inventor_sex_table, sex_method_comparison

__all__ = [
    "clustered_patent_inventors",
    "enriched_patent_inventors",
    "inventor_last_location",
    "inventor_sex_table",
    "place_sex_breakdown",
    "sex_method_comparison",
]
