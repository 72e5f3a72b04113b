"""Patent and patent-examination analytics on Spark.

``functions``  column expressions: identifiers, names, search predicates, event timelines
``sources``    schemas, raw file readers, and saved tables
``operators``  skew-resistant DataFrame transformations
``plans``      batch jobs, each a function of ``(spark, data_dir)``
``streaming``  jobs that incrementally update saved tables as rows arrive
"""

from patentloom.session import build_session
from patentloom.sources.store import OutputFolder, SavedTable
from patentloom.sources.tables import Tables

__all__ = ["OutputFolder", "SavedTable", "Tables", "build_session"]
