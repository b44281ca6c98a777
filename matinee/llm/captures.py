"""Reassemble web archive (WARC) records into one row per capture.

Crawlers link a capture's records by ``WARC-Concurrent-To`` in either direction and may write
them to different files, so records are joined by id and input order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join, semi_join
from matinee.sources.scratch import materialize

# A record's parent is a linked record with a lower rank.
_RECORD_TYPE_RANKS = {
    "response": 0,
    "revisit": 0,
    "resource": 0,
    "request": 1,
    "metadata": 2,
}
_RESPONSE, _REQUEST, _METADATA, _ORIGINAL = range(4)


def assemble_captures(
    records: DataFrame, *, max_companions: int | None = None
) -> DataFrame:
    """Group WARC records into captures.

    Returns ``capture_id``, ``part``, ``response``, ``original``, ``requests`` and ``metadata``.
    ``records`` requires ``record_type``, ``record_id``, ``concurrent_to`` and ``refers_to``; all
    input columns are nested in the result. ``response`` is the response, revisit or resource record
    that provides the capture id, and ``original`` is the record a revisit refers to. ``requests``
    and ``metadata`` are arrays sorted by id. Metadata may link to a response through its request.

    A record linked to several responses is assigned to the smallest id. Orphaned records form a
    capture with a null response. Records are deduplicated by id, a missing id is replaced by a
    content hash, and other record types are dropped. Empty input produces empty output.

    By default each capture is one row with ``part`` 0. If ``max_companions`` is set, a capture with
    more request and metadata records than that is split into parts of roughly that size.
    """
    ranks = F.create_map(
        *(F.lit(item) for pair in _RECORD_TYPE_RANKS.items() for item in pair)
    )
    nodes = materialize(
        records.select(
            F.coalesce("record_id", F.sha2(F.to_json(F.struct("*")), 256)).alias("id"),
            ranks[F.col("record_type")].alias("rank"),
            F.struct("*").alias("record"),
        ).filter(F.isnotnull("rank"))
    )
    responses = nodes.filter(F.col("rank") == _RESPONSE)
    companions = nodes.filter(F.col("rank") > _RESPONSE).dropDuplicates(["id"])
    assigned = companions.join(
        _assign_companion_records(nodes, max_companions), "id", "left"
    )
    members = assigned.unionByName(
        responses.union(_resolve_revisits(responses)), allowMissingColumns=True
    )

    def first_record(rank: int) -> Column:
        return F.first(F.when(F.col("rank") == rank, F.col("record")), ignorenulls=True)

    def collect_records(rank: int) -> Column:
        collected = F.collect_list(
            F.when(F.col("rank") == rank, F.struct("id", "record"))
        )
        return F.array_sort(
            collected, lambda a, b: F.when(a.id < b.id, -1).otherwise(1)
        ).record

    return members.groupBy(
        F.coalesce("capture_id", "id").alias("capture_id"),
        F.coalesce("part", F.lit(0)).alias("part"),
    ).agg(
        first_record(_RESPONSE).alias("response"),
        first_record(_ORIGINAL).alias("original"),
        collect_records(_REQUEST).alias("requests"),
        collect_records(_METADATA).alias("metadata"),
    )


def _assign_companion_records(
    nodes: DataFrame, max_companions: int | None
) -> DataFrame:
    """Map each linked request or metadata record's ``id`` to a ``capture_id`` and ``part``."""
    links = nodes.select("id", "rank", F.explode("record.concurrent_to").alias("other"))
    rank_lookup = nodes.groupBy(F.col("id").alias("other")).agg(
        F.min("rank").alias("other_rank")
    )
    bidirectional_edges = F.array(
        F.struct(
            "id",
            "rank",
            F.col("other").alias("parent"),
            F.col("other_rank").alias("above"),
        ),
        F.struct(
            F.col("other").alias("id"),
            F.col("other_rank").alias("rank"),
            F.col("id").alias("parent"),
            F.col("rank").alias("above"),
        ),
    )
    # Treat a dangling reference as the response, unless an existing record can be the parent.
    parents = materialize(
        skew_join(links.filter(F.isnotnull("other")), rank_lookup, "other")
        .select(F.inline(bidirectional_edges))
        .filter(F.coalesce("above", F.lit(_RESPONSE)) < F.col("rank"))
        .groupBy("id")
        .agg(
            F.min(F.struct(F.isnull("above"), "above", "parent")).parent.alias("parent")
        )
    )
    assigned = skew_join(
        parents, parents.toDF("parent", "grandparent"), "parent"
    ).select("id", F.coalesce("grandparent", "parent").alias("capture_id"))
    if max_companions is None:
        return assigned.withColumn("part", F.lit(0))
    oversized = (
        assigned.groupBy("capture_id").count().filter(F.col("count") > max_companions)
    )
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / max_companions)).cast("int")
    return skew_join(assigned, oversized, "capture_id").select(
        "id", "capture_id", part.alias("part")
    )


def _resolve_revisits(responses: DataFrame) -> DataFrame:
    """Return the original ``record`` for each revisit, keyed by the revisit's ``id``."""
    revisits = responses.filter("record.record_type = 'revisit'").select(
        "id", "record.refers_to"
    )
    targets = responses.select(F.col("id").alias("refers_to"), "record")
    originals = semi_join(targets, revisits, "refers_to").dropDuplicates(["refers_to"])
    resolved = skew_join(revisits, originals, "refers_to", "inner")
    return resolved.select("id", F.lit(_ORIGINAL).alias("rank"), "record")
