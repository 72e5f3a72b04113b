"""Jobs that build and save patent-by-class matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from patentloom.operators.class_matrix import class_matrix, dense_matrix
from patentloom.plans.classes.files import read_class_files
from patentloom.sources.delimited import ESCAPED_TSV, landed_delimited, read_delimited
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table


def class_matrix_build(
    spark: SparkSession,
    data_dir: str,
    *,
    class_column: str = "class_id",
    document_column: str = "patent_id",
    rank_column: str = "sequence_no",
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build a sparse patent-by-class matrix for each scheme and save the result partitioned by scheme.

    Rows with a null class or document are dropped, and their count per scheme is saved in ``dropped_rows``.
    """
    assignments = read_table(spark, data_dir, "patent_classes")
    cells = class_matrix(
        assignments, class_column, document_column, rank_column, within="scheme"
    )
    columns = [class_column, document_column, rank_column]
    output = OutputFolder(spark, out_dir, overwrite).for_request(
        "class_matrix", columns=columns
    )

    def build() -> DataFrame:
        dropped = assignments.filter(isnull(class_column) | isnull(document_column))
        output.table("dropped_rows").replace(
            dropped.groupBy("scheme").agg(count("*").alias("n_rows"))
        )
        return cells

    return output.keep("cells", build, partition_by="scheme")


def class_matrix_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and save one matrix per class table directly from its source files, inferring the class column.

    Reads the landed ``class_tsv`` files, or the files in ``folder``, where the file or subfolder name identifies the
    table. Matrices built from ``folder`` are saved under a hash of the file names and content, so they are reused only
    for identical input. Rejected files and records go to ``class_file_matrices_quarantine``.
    """
    output = OutputFolder(spark, out_dir, overwrite)
    if folder_source := folder is not None and read_delimited(
        spark, folder, ESCAPED_TSV
    ):
        output = output.for_request(
            "class_files", fingerprint=folder_source.fingerprint()
        )

    def build() -> DataFrame:
        source = folder_source or landed_delimited(
            Tables(spark, data_dir).landed("class_tsv"), ESCAPED_TSV
        )
        assignments, errors = read_class_files(source)
        output.table("class_file_matrices_quarantine").replace(errors)
        return class_matrix(assignments, "class_id", within="table_name")

    return output.keep("class_file_matrices", build, partition_by="table_name")


def class_matrix_dense(
    spark: SparkSession, data_dir: str, *, scheme: str = "wipo"
) -> DataFrame:
    """Return one scheme's dense matrix: for each patent, one value per class in sorted order, including zeros."""
    assignments = read_table(spark, data_dir, "patent_classes").filter(
        col("scheme") == scheme
    )
    return dense_matrix(class_matrix(assignments, "class_id"))
