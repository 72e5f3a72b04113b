"""Ingest landed files into typed, persisted tables."""

from patentloom.plans.ingest.all_fields import json_all_fields_ingest, json_field_table
from patentloom.plans.ingest.bulk import (
    bulk_release_merge,
    bulk_series_dataset,
    bulk_table_ingest,
    partition_column_choice,
)
from patentloom.plans.ingest.headed import bulk_header_ingest
from patentloom.plans.ingest.inventory import (
    landed_file_manifest,
    page_source_hosts,
    request_id_batches,
)
from patentloom.plans.ingest.pages import (
    class_schedule_ingest,
    entity_page_ingest,
    exam_bundle_ingest,
    fulltext_hit_ingest,
    office_action_page_ingest,
    search_result_ingest,
)
from patentloom.plans.ingest.stores import document_landing, exam_record_store

__all__ = [
    "bulk_header_ingest",
    "json_all_fields_ingest",
    "json_field_table",
    "bulk_release_merge",
    "bulk_series_dataset",
    "bulk_table_ingest",
    "class_schedule_ingest",
    "document_landing",
    "entity_page_ingest",
    "exam_bundle_ingest",
    "exam_record_store",
    "fulltext_hit_ingest",
    "landed_file_manifest",
    "office_action_page_ingest",
    "page_source_hosts",
    "partition_column_choice",
    "request_id_batches",
    "search_result_ingest",
]
