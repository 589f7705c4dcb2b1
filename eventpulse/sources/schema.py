"""The fixed layout of the news-event feed.

Every published feed line carries 58 tab-separated fields in a fixed order and
the event table keeps them as 58 nullable strings. Typing happens later, in the
cleaning operators, so that the raw table never loses a value it cannot parse.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 feed fields, in feed order.
EVENT_COLUMNS: tuple[str, ...] = (
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode", "Actor1EthnicCode",
    "Actor1Religion1Code", "Actor1Religion2Code", "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode", "Actor2EthnicCode",
    "Actor2Religion1Code", "Actor2Religion2Code", "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode", "Actor1Geo_ADM1Code",
    "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode", "Actor2Geo_ADM1Code",
    "Actor2Geo_Lat", "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_ADM1Code",
    "ActionGeo_Lat", "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
)

EVENT_FIELD_COUNT = len(EVENT_COLUMNS)

# A line needs this many fields before the daily summary can read its place
# country, the last field it uses.
MIN_SUMMARY_FIELDS = EVENT_COLUMNS.index("ActionGeo_CountryCode") + 1

EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_COLUMNS])

# Serving form of one summary: category label -> {metric name -> value}.
SUMMARY_MAP_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))

SERVED_SCHEMA = T.StructType([
    T.StructField("grain", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("date", T.IntegerType(), True),
    T.StructField("events", SUMMARY_MAP_TYPE, True),
    T.StructField("written_at", T.TimestampType(), True),
])

GRAINS: tuple[str, ...] = ("daily", "monthly", "yearly")

# Which stored column carries the period of each grain; any other grain name
# falls back to the year.
PERIOD_COLUMN = {"daily": "SQLDATE", "monthly": "MonthYear", "yearly": "Year"}


def period_column(grain: str) -> str:
    return PERIOD_COLUMN.get(grain, "Year")
