"""Decoding of the coded event columns with the code tables.

Code tables may list a code more than once with different labels; they are
first reduced to one label per (kind, code) — the smallest label in code-point
order — so that every decode is a many-to-one join and never multiplies event
rows. The reduced tables are small (bounded by the code lists), so Catalyst's
size check broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Actor attribute columns: output name suffix, event column suffix, code kind.
ACTOR_ATTRIBUTES = (
    ("country", "CountryCode", "country"),
    ("group", "KnownGroupCode", "knowngroup"),
    ("ethnic", "EthnicCode", "ethnic"),
    ("religion1", "Religion1Code", "religion"),
    ("religion2", "Religion2Code", "religion"),
    ("type1", "Type1Code", "type"),
    ("type2", "Type2Code", "type"),
    ("type3", "Type3Code", "type"),
)


def dedup_code_table(codes: DataFrame) -> DataFrame:
    """One row per exact (kind, code): the smallest label and how many rows
    listed it."""
    return codes.groupBy("kind", "code").agg(F.min("label").alias("label"),
                                             F.count(F.lit(1)).cast("int").alias("listed"))


def decode_attributes(events: DataFrame, codes: DataFrame, actors=(1, 2),
                      attributes=ACTOR_ATTRIBUTES, keep=()) -> DataFrame:
    """``event_id``, the ``keep`` columns and one label column per actor
    attribute (``a1_country``, ...). One left join per attribute against that
    kind's deduplicated codes; NULL, blank or unlisted codes give NULL. The
    row count never changes.

    Each kind's lookup is one DataFrame, joined under a different alias for
    every attribute that uses it, so the lookups of one kind plan identically
    and share a single broadcast."""
    table = dedup_code_table(codes).select("kind", "code", "label")
    by_kind = {kind: table.filter(F.col("kind") == kind).select("code", "label")
               for kind in {k for _, _, k in attributes}}
    out = events.alias("e")
    labels = []
    for n in actors:
        for name, suffix, kind in attributes:
            col = f"a{n}_{name}"
            lookup = by_kind[kind].alias(col)
            out = out.join(lookup, F.col(f"e.Actor{n}{suffix}") == F.col(f"{col}.code"), "left")
            labels.append(F.col(f"{col}.label").alias(col))
    return out.select(F.col("e.GLOBALEVENTID").alias("event_id"),
                      *[F.col(f"e.{k}") for k in keep], *labels)


def decode_event_codes(events: DataFrame, cameo_codes: DataFrame, cameo_scores: DataFrame
                       ) -> DataFrame:
    """Descriptions of each event's event, base and root codes and the event
    code's nominal stability score; exact string matches, NULL when unlisted."""
    desc = cameo_codes.select("cameo_code", "description")
    score = cameo_scores.select("cameo_code", "goldstein")
    out = events
    for col, name in (("EventCode", "event_desc"), ("EventBaseCode", "base_desc"),
                      ("EventRootCode", "root_desc")):
        d = desc.select(F.col("cameo_code").alias(f"_k_{name}"), F.col("description").alias(name))
        out = out.join(d, F.col(col) == F.col(f"_k_{name}"), "left")
    s = score.select(F.col("cameo_code").alias("_k_score"),
                     F.col("goldstein").alias("nominal_goldstein"))
    out = out.join(s, F.col("EventCode") == F.col("_k_score"), "left")
    return out.drop("_k_event_desc", "_k_base_desc", "_k_root_desc", "_k_score")
