"""Patent examination analyses: application timing, examiners and seed set expansion."""

from patentloom.plans.examination.examiners import (
    examiner_directory,
    examiner_examination_times,
    examiner_name_in_text,
    examiner_name_signed,
    office_action_rejections,
)
from patentloom.plans.examination.expansion import (
    coinventor_expansion_closure,
    seed_examiner_expansion,
    seed_expansion_closure,
)
from patentloom.plans.examination.records import (
    application_features,
    application_timing_summary,
    approx_span_quartiles,
    event_span_timing,
    event_table_timing,
    exam_bundles_to_timing,
    grant_processing_times,
    inventors_from_documents,
    inventors_from_records,
    timing_correlations,
)

__all__ = [
    "application_features",
    "application_timing_summary",
    "approx_span_quartiles",
    "coinventor_expansion_closure",
    "event_span_timing",
    "event_table_timing",
    "exam_bundles_to_timing",
    "examiner_directory",
    "examiner_examination_times",
    "examiner_name_in_text",
    "examiner_name_signed",
    "grant_processing_times",
    "inventors_from_documents",
    "inventors_from_records",
    "office_action_rejections",
    "seed_examiner_expansion",
    "seed_expansion_closure",
    "timing_correlations",
]
