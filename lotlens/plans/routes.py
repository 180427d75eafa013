"""The usual order of processes, learned from all lots, and where lots leave it.

Routes form a tree: lots stay together as long as their routes are equal.  No route is ever collected.  A
lot's route up to a place is known by a 128-bit fingerprint of its steps and their places, kept as a running total, so
the few lots with endless routes are spread over many tasks like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.ordering import Key
from lotlens.operators.sequence import HOUR_MICROS, previous_in_sequence, running_before
from lotlens.sources.schemas import LOT

#: A lot leaves the usual order where fewer than one in so many of its company go with it.
USUAL_SHARE = 20
_ORDER = (Key("start_ts", nullable=False), Key("process_code", nullable=False))
_DAY = 24 * HOUR_MICROS


def route_steps(history: DataFrame) -> DataFrame:
    """Each lot's route: ``place`` (from 1) and ``process_code``, with ``a`` and ``b``, a fingerprint of the route before that place.

    Visits are in order of start, ties by process code as text.  Successive visits to a process are one step.
    """
    visits = history.select(*LOT, "start_ts", "process_code")
    moved = previous_in_sequence(visits, LOT, _ORDER, ["process_code"], bucket_micros=_DAY)
    steps = moved.where(~F.col("previous.process_code").eqNullSafe(F.col("process_code"))).drop("previous")
    placed = running_before(steps.withColumn("place", F.lit(1).cast("long")), LOT, _ORDER, sums=["place"])
    marked = placed.withColumn("a", F.xxhash64("process_code", "place")).withColumn("b", F.xxhash64("place", F.lit("route"), "process_code"))
    return running_before(marked, LOT, _ORDER, xors=["a", "b"]).withColumn("place", F.col("place") + 1)


def route_patterns(history: DataFrame) -> DataFrame:
    """Per lot: the length of its route, and the first place where it left the usual order, if it did.

    Its company at a place are the lots of the department whose routes are equal so far and reach it.  The lot leaves the usual order
    where less than 5% of its company go to the same process; ``usual_process`` is where most go.
    """
    steps = route_steps(history)
    fork = ["department", "place", "a", "b"]
    branches = steps.groupBy(*fork, "process_code").agg(F.count(F.lit(1)).alias("lots"))
    forks = branches.groupBy(*fork).agg(
        F.sum("lots").alias("company"), F.min(F.struct((-F.col("lots")).alias("less"), "process_code")).alias("usual")
    )
    # With fewer lots, even a lone one is too many to be unusual.
    crowded = forks.where(F.col("company") > USUAL_SHARE)
    unusual = branches.join(crowded, fork).where(F.col("lots") * USUAL_SHARE < F.col("company"))
    leaving = steps.join(unusual.select(*fork, "process_code", "company", F.col("usual.process_code").alias("usual_process")), [*fork, "process_code"])
    first = leaving.groupBy(*LOT).agg(F.min(F.struct("place", "process_code", "usual_process", "company")).alias("at"))
    lots = steps.groupBy(*LOT).agg(F.max("place").alias("places"))
    return lots.join(first, LOT, "left").select(
        *LOT, "places", F.col("at.place").alias("leaves_at"), F.col("at.process_code").alias("process_code"), "at.usual_process", "at.company"
    )
