"""Damped random-walk ranking (PageRank) of zones in the trip-flow graph.

With dangling zones spreading their rank uniformly, which is also the
teleport distribution, the ranking is proportional to the solution x of
x = (1 - d) / N + d * P^T x, where P holds each zone's outgoing trip
shares.  That iteration needs no global sum per step: each step is one
join of the edge shares with the current values and one aggregation by
target zone, and the result is normalised to sum 1 at the end.  Lineage
is cut with reliable checkpoints into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def flow_edges(fact: DataFrame) -> DataFrame:
    """Trips from zone u to zone v, self-loops kept, both zones present."""
    return fact.filter(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    ).groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def zone_flow_rank(fact: DataFrame, damping: float = DAMPING, tol: float = 1e-12,
                   max_iter: int = 300, check_every: int = 10) -> DataFrame:
    edges = flow_edges(fact).checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("zone_id")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("zone_id", F.lit(0.0).alias("flow_rank"), F.lit(0).cast("bigint").alias(
            "out_trips"), F.lit(0).cast("bigint").alias("in_trips"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    shares = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p")).checkpoint()
    base = (1.0 - damping) / n
    x = nodes.select("zone_id", F.lit(1.0 / n).alias("x"))
    # Every node contributes a zero, so nodes without in-edges keep a row.
    zeros = nodes.select("zone_id", F.lit(0.0).alias("v"))
    for i in range(1, max_iter + 1):
        flows = shares.join(x.withColumnRenamed("zone_id", "src"), "src").select(
            F.col("dst").alias("zone_id"), (F.col("x") * F.col("p")).alias("v"))
        nxt = flows.unionByName(zeros).groupBy("zone_id").agg(
            (F.lit(base) + F.lit(damping) * F.sum("v")).alias("x"))
        if i % check_every == 0:
            nxt = nxt.checkpoint()
            diff = nxt.join(x.withColumnRenamed("x", "old"), "zone_id").agg(
                F.max(F.abs(F.col("x") - F.col("old")))).first()[0]
            x = nxt
            if diff is not None and diff < tol:
                break
        else:
            x = nxt
    else:
        raise RuntimeError(f"the ranking did not settle within {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    ins = edges.groupBy(F.col("dst").alias("zone_id")).agg(F.sum("w").alias("in_trips"))
    outs = out_w.select(F.col("src").alias("zone_id"), F.col("out_total").alias("out_trips"))
    return x.join(outs, "zone_id", "left").join(ins, "zone_id", "left").select(
        "zone_id", (F.col("x") / F.lit(total)).alias("flow_rank"),
        F.coalesce("out_trips", F.lit(0)).cast("bigint").alias("out_trips"),
        F.coalesce("in_trips", F.lit(0)).cast("bigint").alias("in_trips"),
    ).orderBy(F.desc("flow_rank"), "zone_id")
