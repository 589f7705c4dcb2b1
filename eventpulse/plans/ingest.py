"""Ingest jobs over the raw feed: decoding, file selection, parsing into the
event schema, the quarantine of ragged lines and the conversion to a columnar
event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpulse.session import new_work_dir
from eventpulse.sources import files, raw
from eventpulse.sources.schema import EVENT_SCHEMA
from eventpulse.sources.tables import read_event_lines

# A default day to load; any ``YYYYMMDD`` (or shorter) prefix can be passed.
DEFAULT_DAY = "20160513"
# Default prefix of the scan: one year of files.
DEFAULT_SCAN_PREFIX = "2016"


def sanitize_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line decoded to text, with a flag for lines that were not
    valid UTF-8."""
    return raw.sanitize(read_event_lines(spark, data_dir))


def scan_raw_by_prefix(spark: SparkSession, data_dir: str,
                       prefix: str = DEFAULT_SCAN_PREFIX) -> DataFrame:
    """Lines of the files whose names start with ``prefix``, split into fields."""
    return raw.split_fields(raw.select_files(read_event_lines(spark, data_dir), prefix))


def scan_events_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty feed line as a row of the 58 nullable string columns."""
    return raw.parse_events(read_event_lines(spark, data_dir))


def quarantine_ragged_lines(spark: SparkSession, data_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Write the lines whose field count is not 58, with file name, line
    number and reason, to a quarantine table and return that table."""
    target = quarantine_dir or new_work_dir(spark, "ragged_lines")
    raw.ragged_lines(read_event_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def convert_lines(lines: DataFrame, target: str, partition_by: str | None = None) -> None:
    """Write parsed lines as a Parquet event table, replacing any earlier
    output at ``target`` (a rerun overwrites, never appends)."""
    writer = raw.parse_events(lines).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def events_tsv_to_parquet(spark: SparkSession, data_dir: str,
                          target: str | None = None) -> DataFrame:
    """Convert every feed line into the columnar event table and read it back.

    The output goes to ``target`` or a fresh folder under the work root, never
    under the input folder, so a rerun can never read its own output."""
    target = target or new_work_dir(spark, "news_events_parquet")
    if target.rstrip("/").startswith(data_dir.rstrip("/") + "/"):
        raise ValueError("the event table must not be written inside the input folder")
    convert_lines(read_event_lines(spark, data_dir), target)
    return spark.read.schema(EVENT_SCHEMA).parquet(target)


def convert_feed_files(spark: SparkSession, source: str, target: str,
                       partition_by: str | None = None) -> DataFrame:
    """Convert published feed files (a folder, file or glob of tab-separated
    text) into the columnar event table at ``target`` and read it back.
    The output must not lie under the source, so a rerun never reads it."""
    if target.rstrip("/").startswith(source.rstrip("/*") + "/"):
        raise ValueError("the event table must not be written inside the input folder")
    writer = files.read_feed_tsv(spark, source).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return spark.read.schema(EVENT_SCHEMA).parquet(target)
