"""Delimited text export of the per-category statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.plans.country import category_stats_all
from eventpulse.session import new_work_dir

EXPORT_COLUMNS = ("country", "date", "category", "mentions", "avg_score", "avg_tone", "events")


def delimited_line(columns, delimiter: str = "\t") -> Column:
    """Fields joined verbatim by ``delimiter``: no quoting, escaping or
    trimming; NULL becomes an empty field (``concat_ws`` alone would skip it,
    shifting the fields). Numbers are the shortest that read back to the same
    value, in plain digits whatever their size."""
    return F.concat_ws(delimiter, *[F.coalesce(plain_digits(F.col(c).cast("string")), F.lit("")) for c in columns])


def plain_digits(number: Column) -> Column:
    """Text as it is, but ``1.25E8`` as ``125000000.0`` and ``1.0E-4`` as ``0.0001``."""
    written = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    sign, point = F.regexp_extract(number, written, 1), F.regexp_extract(number, written, 4).try_cast("int") + 1
    digits = F.concat(F.regexp_extract(number, written, 2), F.regexp_replace(F.regexp_extract(number, written, 3), r"0+\z", ""))
    whole = F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0"))
    rest = F.substring(digits, point + 1, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    return F.when(number.rlike(written), F.when(point > 0, large).otherwise(small)).otherwise(number)


def export_lines(df: DataFrame, target: str, columns=EXPORT_COLUMNS, delimiter: str = "\t") -> None:
    """Write one text line per row to ``target`` (replacing earlier output). A
    line break within a label stays, so such a row fills two lines of a file."""
    df.select(delimited_line(columns, delimiter).alias("value")).write.mode("overwrite").text(target)


def export_delimited(spark: SparkSession, data_dir: str, delimiter: str = "\t",
                     target: str | None = None) -> DataFrame:
    """Export the daily per-category statistics as delimited text files and
    return the lines, one for each row."""
    stats = new_work_dir(spark, "category_stats")
    category_stats_all(spark, data_dir, "daily").write.parquet(stats)
    rows = spark.read.parquet(stats)
    export_lines(rows, target or new_work_dir(spark, "category_stats_export"), delimiter=delimiter)
    return rows.select(delimited_line(EXPORT_COLUMNS, delimiter).alias("line"))
