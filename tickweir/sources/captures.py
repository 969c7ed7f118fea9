"""Batch and streaming readers for captured input files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweir import schemas
from tickweir.operators.exposition import parse_scrapes, split_samples
from tickweir.session import broadcast_if_small, materialize

# Text files up to this size are read in wholetext mode. Frame IDs are the same in either mode.
WHOLE_FILE_BYTES = 64 * 2**20

_LINE_BREAK_PATTERN = r"\r\n|\n|\r"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    format: str = "parquet",
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Read files recursively from ``path``. Options such as ``maxBytesPerTrigger`` are passed to Spark's reader."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(schema)
        .format(format)
        .options(recursiveFileLookup="true", **options)
        .load(str(path))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def read_frames(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Read captured frames from ``parquet``, ``json`` lines, or ``text`` with one raw message per line.

    Text messages are assigned to feed 0 and have no arrival time. Their ID is a 62-bit hash of the file path plus
    the line number, so it increases within a file and is deterministic across batch and streaming reads. Streaming
    reads load each file whole, so the recorder should rotate files well before they reach a gigabyte.
    """
    if format != "text":
        return read_files(spark, path, schemas.FRAMES, format, streaming, **options)
    files = read_files(
        spark, path, "value STRING", format, streaming, wholetext="true", **options
    )
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    lines = _number_whole_file_lines(files if streaming else files.filter(~is_large))
    if not streaming:
        large_file_lines = read_files(
            spark, path, "value STRING", format, **options
        ).filter(is_large)
        lines = (
            lines
            if large_file_lines.isEmpty()
            else lines.union(_number_split_file_lines(large_file_lines))
        )
    frame_id = "shiftrightunsigned(xxhash64(file_path), 2) + line_no AS frame_id"
    return lines.selectExpr(
        frame_id, "0L AS feed_id", "raw", "timestamp(NULL) AS received_at"
    )


def write_frames(frames: DataFrame, path: str) -> None:
    """Append frames to a JSON Lines capture, preserving arrival times with microsecond precision."""
    frames.write.mode("append").options(**_JSON_TIMESTAMP_OPTIONS).json(str(path))


def read_samples(
    spark: SparkSession,
    path: str,
    targets: DataFrame,
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Parse captured scrapes into samples, each labelled with its target's job and instance."""
    scrapes = read_files(spark, path, schemas.SCRAPES, streaming=streaming, **options)
    samples, _ = split_samples(
        parse_scrapes(scrapes if streaming else spread(scrapes), targets)
    )
    return samples


def _number_whole_file_lines(files: DataFrame) -> DataFrame:
    """Split whole files into ``(file_path, line_no, raw)`` rows, matching Spark's line reader."""
    lines = F.split(
        F.regexp_replace("value", rf"\A\uFEFF|({_LINE_BREAK_PATTERN})\z", ""),
        _LINE_BREAK_PATTERN,
    )
    return files.select(
        "_metadata.file_path", F.posexplode(lines).alias("line_no", "raw")
    )


def _number_split_file_lines(lines: DataFrame) -> DataFrame:
    """Return ``(file_path, line_no, raw)``, offsetting each split's line numbers by the file's preceding line count.

    Spark may split a file differently between scans, so the lines are materialized first.
    """
    split_keys = "file_path", "file_block_start"
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_lines = materialize(
        lines.select(*(f"_metadata.{name}" for name in split_keys), row_id, "value")
    )
    split_stats = indexed_lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("serial").alias("lowest")
    )
    prior_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("lines")
    offsets = broadcast_if_small(
        materialize(
            split_stats.select(
                *split_keys, (prior_count - F.col("lowest")).alias("shift")
            )
        )
    )
    return indexed_lines.join(offsets, list(split_keys)).selectExpr(
        "file_path", "serial + shift AS line_no", "value AS raw"
    )
