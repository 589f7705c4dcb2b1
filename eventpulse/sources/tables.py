"""Readers for the event tables and dictionaries.

Every table of a data set lives as ``<data_dir>/<name>.parquet``. Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpulse.sources.schema import EVENT_SCHEMA, SERVED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str, name: str = "news_events") -> DataFrame:
    """The event table under the fixed 58-column string schema (never inferred)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path(data_dir, name))


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("file_name string, line_no int, line binary").parquet(
        table_path(data_dir, "event_lines"))


def read_served(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SERVED_SCHEMA).parquet(table_path(data_dir, "served_summaries"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(
        "request_id bigint, received_at timestamp, country string, period string, date string"
    ).parquet(table_path(data_dir, "lookup_requests"))


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A ``(code, label)`` dictionary.

    Joins against dictionaries are left to Catalyst's size check: a side whose
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` is
    broadcast, anything larger falls back to a shuffle join, and adaptive
    execution revisits the choice with the sizes actually read. No hint
    forces a broadcast, so a dictionary that grows by mistake cannot exhaust
    executor memory."""
    return spark.read.schema("code string, label string").parquet(table_path(data_dir, name))


class Dimensions:
    """The three dictionaries the summaries decode against.

    ``countries`` maps two-letter place codes to country names, ``actor_types``
    three-letter actor types to labels and ``root_actions`` ``C01``..``C20`` to
    action verbs. Any ``(code, label)`` DataFrames can be passed in; codes
    must be unique within a dictionary, so the decoding joins never multiply
    event rows.
    """

    def __init__(self, countries: DataFrame, actor_types: DataFrame, root_actions: DataFrame):
        self.countries = countries
        self.actor_types = actor_types
        self.root_actions = root_actions

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Dimensions:
        return cls(read_dimension(spark, data_dir, "geo_countries"),
                   read_dimension(spark, data_dir, "actor_types"),
                   read_dimension(spark, data_dir, "root_actions"))
