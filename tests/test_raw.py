"""Raw feed decoding, splitting, parsing and quarantine. Lines are made up for
the test, including deliberately broken bytes."""

from __future__ import annotations

from eventpulse.plans.export import delimited_line
from eventpulse.sources.schema import EVENT_COLUMNS


def lines(spark, items):
    return spark.createDataFrame([(f, i + 1, b) for i, (f, b) in enumerate(items)],
                                 "file_name string, line_no int, line binary")


def tsv(n: int, first: str = "1") -> bytes:
    return "\t".join([first] + [f"f{i}" for i in range(1, n)]).encode()


def test_delimited_line_writes_null_as_empty_and_text_verbatim(spark):
    df = spark.createDataFrame([("a", None, "b,c", 1.5, 2)], "x string, y string, z string, d double, n long")
    line = df.select(delimited_line(["x", "y", "z", "d", "n"], ",").alias("l")).first().l
    assert line == "a,,b,c,1.5,2"


def test_field_positions_follow_the_feed_order():
    assert len(EVENT_COLUMNS) == 58
    assert EVENT_COLUMNS[51] == "ActionGeo_CountryCode" and EVENT_COLUMNS[33] == "NumArticles"
