"""Two study cohorts: active inventors, and inventors in two contrasting technology fields."""

from patentloom.plans.cohorts.active import (
    active_inventor_cohort,
    cohort_country_proportions,
    cohort_summary,
)
from patentloom.plans.cohorts.concentration import (
    country_class_cumulative,
    country_class_shares,
    organization_class_cumulative,
    organization_sex_contrast,
)
from patentloom.plans.cohorts.fields import (
    field_contrast_cohort,
    field_cpc_prevalence,
    field_sex_breakdown,
    field_yearly_series,
    new_inventor_field_balance,
)

__all__ = [
    "active_inventor_cohort",
    "cohort_country_proportions",
    "cohort_summary",
    "country_class_cumulative",
    "country_class_shares",
    "field_contrast_cohort",
    "field_cpc_prevalence",
    "field_sex_breakdown",
    "field_yearly_series",
    "new_inventor_field_balance",
    "organization_class_cumulative",
    "organization_sex_contrast",
]
