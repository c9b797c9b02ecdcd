"""Read and write CSV files with a header, multiline quoted fields and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.files import SharedPath
from reelpulse.sources.tables import ensure_parallelism

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file or directory. Without ``schema``, columns are named from the header and read as strings.

    Multiline CSV files are not splittable, so each file is read by a single task.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, recursiveFileLookup=True
    )


def read_header_schema(spark: SparkSession, path: str) -> str | None:
    """Return an all-string DDL schema from one file's header, or None if no header is found."""
    sample_file = SharedPath(spark, path).any_data_file()
    return (
        (spark.read.options(**CSV_OPTIONS).csv(sample_file).schema.toDDL() or None)
        if sample_file
        else None
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` as CSV to ``<output_dir>/<name>``, overwriting existing data, and return the path.

    All values round-trip through ``read_csv`` except empty strings, which are read back as null.
    """
    path = f"{output_dir}/{name}"
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    writer.csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def land_files(files: DataFrame, folder: str) -> None:
    """Append each row's ``content`` to ``folder`` as a separate newline-terminated file."""
    ensure_parallelism(files.select("content")).write.mode("append").option(
        "maxRecordsPerFile", 1
    ).text(folder)
