"""Read and write WARC/1.1 files through Spark's text source, on any storage that Spark supports.

A collection is a directory with one file per archive, each in a partition directory ``archive=<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.sources.files import SharedPath
from reelpulse.sources.scratch import shuffle_cleanup, stage
from reelpulse.sources.tables import empty_table

RECORD_START = "WARC/1."
RECORD_END = "\r\n\r\n"
INDEX_SCHEMA = "archive string, offset long, length long, digest binary, record_id string, target_uri string"

_RECORD_DELIMITER = RECORD_END + RECORD_START


def build_response_record(
    record_key: Column, url: Column, html: Column, fetched_at: str
) -> Column:
    """Format a page as a WARC response record, without the trailing blank lines.

    The record id is derived from ``record_key`` and ``url``. ``fetched_at`` is a timestamp such as
    ``2025-03-01T00:00:00Z``. Null HTML gives an empty body, a null URL becomes ``about:blank``, and line breaks in a
    URL are percent-encoded.
    """
    response = F.concat_ws(
        "",
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
        html,
    )
    uuid = F.regexp_replace(
        F.md5(F.concat_ws(" ", record_key, url)),
        r"(.{8})(.{4}).(.{3}).(.{3})",
        "$1-$2-3$3-8$4-",
    )
    escaped_url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    lines = [
        F.lit(f"{RECORD_START}1\r\nWARC-Type: response\r\nWARC-Date: {fetched_at}"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
        F.concat(
            F.lit("WARC-Target-URI: "), F.coalesce(escaped_url, F.lit("about:blank"))
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(response).cast("string")),
        F.lit(""),
        response,
    ]
    return F.concat_ws("\r\n", *lines)


def write_archives(records: DataFrame, output_dir: str, gzip: bool = False) -> None:
    """Write each ``record`` to its ``archive`` file in a new directory, ordered by ``position``.

    Each file is written by a single task, so the caller controls file size through the archive names it assigns.
    ``gzip`` compresses each file as a whole, at the fastest level.
    """
    typed_df = records.select(
        F.col("archive").cast("string"), "position", F.col("record").cast("string")
    )
    sorted_df = (
        typed_df.repartition("archive")
        .sortWithinPartitions("archive", "position", "record")
        .drop("position")
    )
    options = {
        "lineSep": RECORD_END,
        "compression": "gzip" if gzip else "none",
        "zlib.compress.level": "BEST_SPEED",
    }
    with shuffle_cleanup(records.sparkSession):
        sorted_df.write.partitionBy("archive").options(
            **options, maxRecordsPerFile="0"
        ).text(output_dir)


def index_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index every record in the plain or gzipped files under a directory, using ``INDEX_SCHEMA``.

    ``archive`` comes from the file's ``archive=`` partition directory, falling back to the file name; either must be
    unique. ``offset`` and ``length`` are in uncompressed bytes and cover the file without gaps, and ``digest`` is the
    SHA-256 of the record.

    Content lengths are unreliable in corrupt files, so records are split wherever a blank line is followed by a version
    line. A record containing that delimiter is indexed as several, and one with a corrupt version line is merged into
    the previous record. A gzip stream is read up to the point of corruption. Missing headers are null. Uncompressed
    files are read in splits.
    """
    if SharedPath(spark, input_dir).any_data_file() is None:
        return empty_table(spark, INDEX_SCHEMA)
    reader = spark.read.options(
        lineSep=_RECORD_DELIMITER, recursiveFileLookup="true", ignoreCorruptFiles="true"
    )
    path = F.col("_metadata.file_path")
    raw_record = F.col("value").cast("binary")
    # After splitting, only a file's first record keeps its version prefix, and only its last the trailing blank lines.
    # Both count towards the length but are not hashed, so a record's digest is independent of its position.
    prefix_length = F.startswith(raw_record, F.lit(RECORD_START.encode())).cast(
        "int"
    ) * len(RECORD_START)
    suffix_length = F.endswith(raw_record, F.lit(RECORD_END.encode())).cast(
        "int"
    ) * len(RECORD_END)
    content = F.substring(
        raw_record,
        prefix_length + 1,
        F.length(raw_record) - prefix_length - suffix_length,
    )
    partition_value = F.nullif(
        F.regexp_extract(path, "/archive=([^/]+)/[^/]+$", 1), F.lit("")
    )
    records = reader.text(input_dir).select(
        F.coalesce(partition_value, "_metadata.file_name").alias("archive"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.length(raw_record) + len(_RECORD_DELIMITER)).cast("long").alias("stride"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        _extract_header("WARC-Record-ID").alias("record_id"),
        _extract_header("WARC-Target-URI").alias("target_uri"),
    )
    return _with_offsets(stage(records))


def _extract_header(name: str) -> Column:
    headers = F.substring_index("value", RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(headers, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _with_offsets(records: DataFrame) -> DataFrame:
    """Compute byte offsets and lengths from cumulative record sizes per split and split sizes per file.

    A record starts at the version line that ends the preceding delimiter, and includes its trailing blank lines.
    """
    file_window = Window.partitionBy("archive")
    splits = records.groupBy("archive", "split").agg(F.sum("stride").alias("bytes"))
    splits = splits.select(
        "archive",
        "split",
        (F.sum("bytes").over(file_window.orderBy("split")) - F.col("bytes")).alias(
            "before"
        ),
        (F.sum("bytes").over(file_window) - len(_RECORD_DELIMITER)).alias("file_bytes"),
    )
    cumulative_bytes = F.col("before") + F.sum("stride").over(
        Window.partitionBy("archive", "split").orderBy("place")
    )
    joined = records.join(splits, ["archive", "split"]).withColumn(
        "end", cumulative_bytes - len(RECORD_START)
    )
    offset = F.greatest(F.col("end") - F.col("stride"), F.lit(0))
    length = F.least("end", "file_bytes") - offset
    return joined.select(
        "archive",
        offset.alias("offset"),
        length.alias("length"),
        "digest",
        "record_id",
        "target_uri",
    )
