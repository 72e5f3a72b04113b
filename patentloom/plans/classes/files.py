"""Load class assignments from TSV files, inferring the class column from each table's name and header."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, isnull, lit, map_from_arrays

from patentloom.functions.parsing import whole_number
from patentloom.operators.class_matrix import class_column_expr
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.delimited import (
    DelimitedFiles,
    get_field,
    validate_fields,
    find_header_index,
)
from patentloom.sources.files import FILE_IDENTITY
from patentloom.sources.store import OutputFolder

# Maps each class column to its classification scheme.
SCHEMES = {
    "field_id": "wipo",
    "group_id": "cpc",
    "section": "ipc",
    "subcategory_id": "nber",
    "mainclass_id": "uspc",
}

_REJECTION_REASON_SQL = """CASE
    WHEN header IS NULL THEN 'no content'
    WHEN NOT array_contains(header, 'patent_id') THEN 'no patent_id column'
    WHEN array_contains(header, class_column) IS NOT TRUE THEN 'no class column'
END"""


def read_class_files(source: DelimitedFiles) -> tuple[DataFrame, DataFrame]:
    """Return the valid class assignments and a report of rejected files and invalid records."""
    inferred_columns = {
        "table_name": col("request_key"),
        "class_column": class_column_expr("header", "request_key"),
    }
    files_df, records_df = (df.withColumns(inferred_columns) for df in source)
    records_df = records_df.filter(f"{_REJECTION_REASON_SQL} IS NULL").withColumns(
        {
            "patent_id": get_field(find_header_index("patent_id")),
            "class_id": get_field(
                expr("int(array_position(header, class_column)) - 1")
            ),
            "sequence": whole_number(
                get_field(find_header_index("sequence")), "bigint"
            ),
        }
    )
    error = validate_fields({}, {}).when(
        isnull("patent_id") | isnull("class_id"), "empty patent_id or class"
    )
    columns = [
        "table_name",
        *FILE_IDENTITY,
        "class_column",
        "patent_id",
        "class_id",
        "sequence",
    ]
    records_df = records_df.withColumn("problem", error)
    records_df = checkpoint(
        records_df.selectExpr(
            *columns, "problem", "if(problem IS NULL, NULL, record) AS record"
        )
    )
    header = array_join("header", "\t").alias("record")
    file_status_df = files_df.select(
        "table_name",
        *FILE_IDENTITY,
        expr(_REJECTION_REASON_SQL).alias("problem"),
        header,
    )
    rejected_df = file_status_df.union(
        records_df.select(*file_status_df.columns)
    ).filter("problem IS NOT NULL")
    return records_df.filter("problem IS NULL").select(*columns), rejected_df


def load_class_files(
    open_files: Callable[..., DelimitedFiles], output: OutputFolder
) -> None:
    """Incrementally load class assignments from new files into the ``patent_classes`` table.

    ``open_files`` accepts a ``choose`` callback that selects the files to read. Files are identified by name and
    content fingerprint, because every release names its files after their tables: a file with an existing name but
    new content is loaded, while an identical file is skipped. Rejected files and invalid records are listed in
    ``patent_classes_quarantine``.
    """
    store = output.table("patent_classes")
    quarantine = output.table("patent_classes_quarantine")
    is_full_load = output.overwrite or not store.exists()
    source = open_files(
        choose=(
            None
            if is_full_load
            else lambda files_df: store.unseen(files_df, FILE_IDENTITY)
        )
    )
    assignments_df, rejected_df = read_class_files(source)
    patent_classes_df = assignments_df.select(
        "patent_id",
        map_from_arrays(lit(list(SCHEMES)), lit(list(SCHEMES.values())))[
            col("class_column")
        ].alias("scheme"),
        "class_id",
        lit(None).cast("string").alias("subclass_id"),
        col("sequence").try_cast("int").alias("sequence_no"),
        *FILE_IDENTITY,
    )
    if output.overwrite:
        run_concurrently(
            output.spark,
            lambda: quarantine.replace(rejected_df),
            lambda: store.replace(patent_classes_df),
        )
    else:
        quarantine.rewrite(source.files.select(*FILE_IDENTITY), rejected_df)
        store.append(patent_classes_df)
