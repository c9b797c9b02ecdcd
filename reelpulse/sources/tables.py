"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILM_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
)

FILMS_SCHEMA = ", ".join(f"{name} string" for name in FILM_COLUMNS)
MESSAGES_SCHEMA = (
    "arrival_seq bigint, received_at timestamp, topic string, payload binary"
)
READINGS_SCHEMA = (
    "sensor_id string, seq bigint, temperature double, humidity double, voltage double, "
    "edge_node string, sent_at timestamp"
)
VISITS_SCHEMA = "arrival_seq bigint, received_at timestamp, forwarded_for string, remote_addr string"

SCHEMAS = {
    "films": FILMS_SCHEMA,
    "film_files": "file_id bigint, landed_at timestamp, content string",
    "sensor_messages": MESSAGES_SCHEMA,
    "sensor_readings": READINGS_SCHEMA,
    "site_visits": VISITS_SCHEMA,
    "topic_filters": "filter_id bigint, subscriber string, topic_filter string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate (total file size for a scan). PySpark has no public API for this."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Otherwise return it unchanged.

    The shuffle only pays off before expensive per-row work, such as parsing, tokenizing or writing a file.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores < 2 * num_partitions <= 4 * num_cores:
        # Count non-empty partitions: files are split by size, so a split may not contain a row group.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df


def replace_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in a job's output folder with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(f"{output}/{name}")
    return read_with_schema_of(df, f"{output}/{name}")


def replace_partitions(
    df: DataFrame, output: str, name: str, *partition_cols: str
) -> None:
    """Write ``df`` with dynamic partition overwrite, leaving all other partitions unchanged.

    Rebalancing produces one file for a small partition and splits a large one across multiple tasks.
    """
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        f"{output}/{name}"
    )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of ``df``, as inference can fail on an empty table."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
