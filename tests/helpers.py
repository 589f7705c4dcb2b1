"""Builders of small in-memory tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpulse.sources.schema import EVENT_COLUMNS, EVENT_SCHEMA
from eventpulse.sources.tables import Dimensions

# Small dictionaries for hand-built events; codes absent here (ZZ, MOD, SET,
# 99) stay unknown.
COUNTRIES = [("US", "United States"), ("UK", "United Kingdom"), ("HR", "Croatia"),
             ("YI", "Croatia"), ("IV", "Cote d'Ivoire"), ("GM", "Germany"), ("KN", "Korea, North")]
ACTOR_TYPES = [("GOV", "Government Policy"), ("MIL", "Military Operation"),
               ("COP", "Police Force Involvement"), ("BUS", "Business"), ("MED", "Media"),
               ("EDU", "Education"), ("CVL", "Civilian"), ("REB", "Rebel Activity")]
ROOT_ACTIONS = [("C01", "MAKE PUBLIC STATEMENT"), ("C02", "APPEAL"), ("C04", "DISCUSS"),
                ("C05", "DIPLOMATIC COOPERATION"), ("C14", "PROTEST"), ("C19", "FIGHT")]


def dictionary(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "code string, label string")


def dims(spark: SparkSession) -> Dimensions:
    return Dimensions(dictionary(spark, COUNTRIES), dictionary(spark, ACTOR_TYPES),
                      dictionary(spark, ROOT_ACTIONS))


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Event rows from dicts of the columns that matter; other columns ''."""
    full = [tuple(r.get(c, "") for c in EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)
