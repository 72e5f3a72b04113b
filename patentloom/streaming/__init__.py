"""Streaming jobs that incrementally update saved tables as files arrive."""

from patentloom.streaming.jobs import (
    stream_class_matrix,
    stream_document_landing,
    stream_exam_timing_upsert,
    stream_examiner_caseload,
)

__all__ = [
    "stream_class_matrix",
    "stream_document_landing",
    "stream_exam_timing_upsert",
    "stream_examiner_caseload",
]
