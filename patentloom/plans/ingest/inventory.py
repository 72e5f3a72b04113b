"""Download tracking: the landed file manifest, source hosts and ID batches for upcoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from patentloom.functions.identifiers import normalize_application_id, file_id, url_host
from patentloom.functions.text import content_hash
from patentloom.operators.ordering import assign_batches
from patentloom.sources.tables import Tables, read_table

# Maximum number of IDs that fit in one request.
IDS_PER_REQUEST = 750


def landed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of landed files with each file's ID (parsed from its name), length and content hash."""
    return read_table(spark, data_dir, "landed_files").select(
        "file_name",
        file_id("file_name").alias("file_id"),
        "file_kind",
        "request_key",
        length("file_text").cast("bigint").alias("n_chars"),
        content_hash("file_text").alias("text_hash"),
    )


def page_source_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source host from the URL of each fetched web page."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", url_host("url").alias("host")
    )


def request_id_batches(
    spark: SparkSession, data_dir: str, *, size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Split the sorted application numbers and patent numbers into request batches of at most ``size`` IDs."""
    tables = Tables(spark, data_dir)
    applications = tables["publications"].select(
        lit("application"), normalize_application_id("application_number")
    )
    patents = tables["patents"].select(lit("patent"), "patent_id")
    ids = (
        applications.distinct()
        .union(patents)
        .toDF("id_kind", "request_id")
        .filter("request_id != ''")
    )
    return assign_batches(ids, ["request_id"], size, "id_no", within="id_kind")
