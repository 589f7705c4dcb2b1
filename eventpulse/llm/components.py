"""Connected components and bucket linking as Spark jobs.

Nothing here is collected: links, labels and buckets stay in tables that are
cut from their lineage with ``checkpoint()`` in the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.bitmaps import rows_with_keys
from eventpulse.session import work_root

#: Growth of the number of others that an id is compared with.
WIDENING = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is the
    smallest id reachable.

    Alternates two steps until every id points to a root: each node points its
    larger neighbours to the smallest one it knows, then its smaller ones. The
    number of steps grows with the logarithm of a component's size. Minima are
    combined before the shuffle, so a node with very many links is no burden.
    """
    work_root(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    unsettled = True
    while unsettled:
        both = down.unionByName(down.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (both.where("low > node").join(smallest, "node")
                 .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        smallest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(smallest, "node").where("low <> least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")))
        down = small.unionByName(smallest.withColumnRenamed("least", "low")).distinct().checkpoint()
        roots = down.select(F.col("low").alias("node")).distinct()
        unsettled = not down.select("node").unionByName(roots).groupBy("node").count().where("count > 1").isEmpty()
    return down.select(F.col("node").alias("id"), F.col("low").alias("component")).unionByName(
        roots.select(F.col("node").alias("id"), F.col("node").alias("component")))


def link_buckets(members: DataFrame, sketches: DataFrame, distance: Callable[[Column, Column], Column], most: int,
                 evidence: Callable[[DataFrame], DataFrame], agree: Callable[[Column, Column], Column]) -> DataFrame:
    """Components of all ids that share a bucket and agree.

    ``members`` holds ``(bucket, id)``, no row twice, and ``sketches`` ``(id,
    sketch)`` for each id. A pair is ruled out unless the ``distance`` of its
    sketches is at most ``most``; the join of a bucket's members tests that
    itself, so only likely pairs leave it. ``evidence`` gets ids and returns
    ``(id, evidence)``; ``agree`` tells from the evidence of two ids whether
    they are linked. Returns ``(id, component)`` for ids with a link.

    The result is that of comparing all pairs within each bucket, without
    making them: a pair inside one component can change nothing. First, all
    members meet the smallest one of their bucket, then ``link_members`` goes on.
    A large group of copies becomes one component in the first steps and costs
    little more than a small one.
    """
    shared = shared_buckets(members, sketches)
    components = link_to_first(shared, distance, most, evidence, agree)
    return link_members(shared.where("size > 2"), components, distance, most, evidence, agree)


def shared_buckets(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(bucket, id, size, first, sketch)`` for the buckets of several members."""
    work_root(members.sparkSession)
    shared = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1").checkpoint()
    # Most buckets have one member; these needn't be shuffled again.
    return rows_with_keys(members, "bucket", shared).join(shared, "bucket").join(sketches, "id").checkpoint()


def link_to_first(shared: DataFrame, distance: Callable[[Column, Column], Column], most: int,
                  evidence: Callable[[DataFrame], DataFrame], agree: Callable[[Column, Column], Column]) -> DataFrame:
    """Components after all members have met the smallest one of their bucket."""
    alone = shared.withColumn("component", F.col("id")).withColumn("turn", F.when(F.col("id") == F.col("first"), 0).otherwise(1))
    return _link(_meet(alone, alone.where("id = first"), distance, most), alone.where("false").select("id", "component"), evidence, agree)


def link_members(shared: DataFrame, components: DataFrame, distance: Callable[[Column, Column], Column], most: int,
                 evidence: Callable[[DataFrame], DataFrame], agree: Callable[[Column, Column], Column]) -> DataFrame:
    """``components`` after all members of ``shared(bucket, id, size, sketch)`` have met.

    Members that lie in different components meet about 16 others of the
    bucket, then 256 and so on until the whole bucket has been met. Of the pairs
    that a meeting gives, each id's nearest is checked first, then those that
    still divide components.
    """
    met, reach = 0, WIDENING
    while True:
        # An id's turn is the same in all buckets, so the same pairs recur and are checked once.
        turn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) * F.col("size")
        left = divided(shared.where(F.col("size") > met), components).withColumn("turn", turn).checkpoint()
        if left.isEmpty():
            return components
        pairs = _meet(left, left.where((F.col("turn") >= met) & (F.col("turn") < reach)), distance, most)
        components = _link(pairs, components, evidence, agree)
        met, reach = reach, reach * WIDENING


def divided(shared: DataFrame, components: DataFrame) -> DataFrame:
    """``(bucket, id, size, sketch, component)`` for buckets whose members lie in different components."""
    labelled = shared.join(components, "id", "left").select("bucket", "id", "size", "sketch", F.coalesce("component", "id").alias("component"))
    buckets = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low <> high").select("bucket"))
    return labelled.join(buckets, "bucket")


def _meet(some: DataFrame, others: DataFrame, distance: Callable[[Column, Column], Column], most: int) -> DataFrame:
    """Likely pairs ``(a, b, distance)`` of different components that share a bucket."""
    others = others.select("bucket", F.col("id").alias("other"), F.col("sketch").alias("other_sketch"),
                           F.col("component").alias("other_component"), F.col("turn").alias("other_turn"))
    far = distance(F.col("sketch"), F.col("other_sketch"))
    # Of two members, the one whose turn is later meets the other, so that a pair is made once.
    later = (F.col("turn") > F.col("other_turn")) | ((F.col("turn") == F.col("other_turn")) & (F.col("id") > F.col("other")))
    return (some.join(others, "bucket").where((F.col("component") != F.col("other_component")) & later & (far <= most))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), far.alias("distance")))


def _link(pairs: DataFrame, components: DataFrame, evidence: Callable[[DataFrame], DataFrame],
          agree: Callable[[Column, Column], Column]) -> DataFrame:
    """``components`` with those joined that have ``pairs`` that agree."""
    nearest = Window.partitionBy("b").orderBy("distance", "a")
    pairs = pairs.distinct().withColumn("place", F.row_number().over(nearest)).checkpoint()
    if pairs.isEmpty():
        return components
    known = evidence(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()).checkpoint()
    for turn in ("place = 1", "place > 1"):
        divided = (pairs.where(turn).join(components.toDF("a", "component_a"), "a", "left")
                   .join(components.toDF("b", "component_b"), "b", "left")
                   .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))
        confirmed = (divided.join(known.toDF("a", "evidence_a"), "a").join(known.toDF("b", "evidence_b"), "b")
                     .where(agree(F.col("evidence_a"), F.col("evidence_b"))).select("a", "b").checkpoint())
        if not confirmed.isEmpty():
            components = connected_components(components.toDF("b", "a").unionByName(confirmed)).checkpoint()
    return components
