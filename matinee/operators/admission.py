"""FIFO admission control for all-or-nothing requests that compete for limited resources.

A running total is not enough, because a rejected request consumes nothing and leaves capacity for
a later, smaller one. The input has one *claim* per request and resource:

=============  ================================================================================
``lane``       partition key; different lanes share no resources (derived if omitted)
``request``    the request id, which also defines the processing order
``resource``   the resource being claimed
``available``  the resource's capacity before any of these requests
``need``       the remaining capacity required to grant the request
``use``        the amount a granted request consumes; a negative amount releases capacity
=============  ================================================================================
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.operators.folds import walk_groups
from matinee.operators.graph import connected_components
from matinee.operators.groups import get_max_group_size
from matinee.operators.joins import skew_join, semi_join, anti_join
from matinee.operators.running import with_running_aggregates
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize, materialize_with_count

CLAIM_COLUMNS = ["lane", "request", "resource", "available", "need", "use"]
_RESOURCE_KEY = ["lane", "resource"]


def find_rejected_requests(
    claims: DataFrame, *, at_most: int | None = None
) -> DataFrame:
    """Return the ``request`` ids that would be rejected if requests were processed sequentially.

    Claims on uncontended resources are dropped, then lanes that fit in a task are replayed in
    parallel. Larger lanes are reduced iteratively. Each pass replays only the earliest requests,
    and resolves in parallel any later request whose outcome does not depend on the pending ones
    before it. This always includes the lane's first request, so every pass makes progress.

    ``at_most`` is an upper bound on the number of claims. If that many fit in a single task,
    claims that already have lanes are replayed directly.
    """
    limit = rows_per_task(claims.sparkSession)
    if at_most is None or at_most > limit:
        claims, at_most = materialize_with_count(_filter_contended_claims(claims))
    if "lane" not in claims.columns:
        claims = materialize(with_lanes(claims))
    rejections = []
    while at_most > limit and get_max_group_size(claims, "lane") > limit:
        decisions = _replay_requests(
            _take_earliest_requests(claims, limit)
        ).unionByName(_grant_guaranteed_requests(claims))
        decisions = materialize(decisions.distinct())
        pending = materialize(_get_pending_claims(claims, decisions))
        infeasible = pending.filter("hopeless").select("request").distinct()
        rejections += [
            decisions.filter(~F.col("granted")).select("request"),
            infeasible,
        ]
        claims, at_most = materialize_with_count(
            _filter_contended_claims(anti_join(pending, infeasible, "request"))
        )
    return union_all(
        [
            *rejections,
            _replay_requests(claims).filter(~F.col("granted")).select("request"),
        ]
    )


def with_lanes(claims: DataFrame) -> DataFrame:
    """Add a ``lane`` column: the connected component of requests linked by shared resources."""
    components = connected_components(
        claims.selectExpr("request AS member", "resource AS `group`")
    )
    joined = skew_join(claims, components.toDF("request", "lane"), "request")
    return joined.withColumn("lane", F.coalesce("lane", "request"))


def _filter_contended_claims(claims: DataFrame) -> DataFrame:
    """Keep claims on resources where some claim would fail if all the others were granted."""
    consumed = F.greatest("use", F.lit(0))
    max_safe_usage = F.min(F.col("available") - F.col("need") + consumed)
    resource_key, columns = (
        [name for name in names if name in claims.columns]
        for names in (_RESOURCE_KEY, CLAIM_COLUMNS)
    )
    contention = claims.groupBy(*resource_key).agg(
        (F.sum(consumed) > max_safe_usage).alias("scarce")
    )
    return skew_join(claims, contention.filter("scarce"), resource_key, "inner").select(
        *columns
    )


def _take_earliest_requests(claims: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of each lane's earliest claims, without splitting a request."""
    claim_counts = claims.groupBy("lane", "request").count()
    queue = with_running_aggregates(
        claim_counts, "lane", "request", sums={"ahead": F.col("count")}
    )
    earliest = queue.filter(F.col("ahead") + F.col("count") <= limit)
    return semi_join(claims, earliest, "request", unique=True)


def _grant_guaranteed_requests(claims: DataFrame) -> DataFrame:
    """Grant the requests that fit even if every earlier request consumes its full claim."""
    worst_case = with_running_aggregates(
        claims, _RESOURCE_KEY, "request", sums={"gone": F.greatest("use", F.lit(0))}
    )
    has_capacity = F.col("need") <= F.col("available") - F.col("gone")
    return (
        worst_case.groupBy("request")
        .agg(F.bool_and(has_capacity).alias("granted"))
        .filter("granted")
    )


def _get_pending_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return undecided claims, with earlier grants deducted from ``available``.

    The ``hopeless`` column flags claims that can no longer be satisfied.
    """
    is_pending = F.col("granted").isNull()
    amounts = {
        "taken": F.when(F.col("granted"), F.col("use")),
        "refundable": F.when(is_pending & (F.col("use") < 0), -F.col("use")),
    }
    return (
        with_running_aggregates(
            skew_join(claims, decisions, "request"),
            _RESOURCE_KEY,
            "request",
            sums=amounts,
        )
        .filter(is_pending)
        .withColumn("available", F.col("available") - F.col("taken"))
        .withColumn(
            "hopeless", F.col("need") > F.col("available") + F.col("refundable")
        )
        .select(*CLAIM_COLUMNS, "hopeless")
    )


def _replay_requests(claims: DataFrame) -> DataFrame:
    """Process each lane sequentially and return whether each request is granted."""
    columns = [
        "request",
        "resource",
        (F.col("available") - F.col("need")).alias("slack"),
        "use",
    ]
    output_schema = "request BIGINT, granted BOOLEAN"
    return walk_groups(
        claims, "lane", "request", columns, _admit_in_order, output_schema
    ).drop("lane")


def _admit_in_order(claims: Iterator[tuple]) -> Iterator[tuple[int, bool]]:
    usage = defaultdict(int)
    for request, group in groupby(claims, key=itemgetter(0)):
        request_claims = list(group)
        granted = all(
            usage[resource] <= slack for _, resource, slack, _ in request_claims
        )
        if granted:
            for _, resource, _, amount in request_claims:
                usage[resource] += amount
        yield request, granted
