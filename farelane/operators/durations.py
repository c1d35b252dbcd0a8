"""Trip durations predicted from what is known at pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the effects are learnt for, one after another: each explains what those
#: before it leave over.
FEATURES: dict[str, list[str]] = {
    "pickup": ["pickup_location_id"],
    "dropoff": ["dropoff_location_id"],
    "route": ["pickup_location_id", "dropoff_location_id"],
    "time": ["dayofweek(pickup_date)", "substring(pickup_datetime_id, 9, 2)"],
    "passengers": ["passenger_count"],
}
#: An effect counts half if it is learnt from so many trips.
PRIOR_TRIPS = 50


def _keyed(trips: DataFrame) -> DataFrame:
    """The trips as ``row``, with one text key for each feature; null is a value too."""
    keys = [F.concat_ws(",", *[F.coalesce(F.expr(part).cast("string"), F.lit("none")) for part in parts]).alias(name)
            for name, parts in FEATURES.items()]
    return trips.select(F.struct("*").alias("row"), *keys)


def _add_effect(trips: DataFrame, effects: DataFrame, name: str) -> DataFrame:
    """Trips with the effect of their key added to ``level``; unseen keys have none."""
    return trips.join(effects, name, "left").withColumn(
        "level", F.col("level") + F.coalesce("effect", F.lit(0.0))).drop("effect")


def predict_durations(past: DataFrame, trips: DataFrame) -> DataFrame:
    """Every row of ``trips``, in the fact's layout, with ``predicted_minutes``.

    A regression of log durations on zones, route, hour of the week and passengers,
    fitted to ``past`` in stages.  A feature's effect is the mean of what the stages
    before leave over, drawn towards zero where few trips have the value.  So a new
    route gets the estimate of its zones, and a new zone the overall one.  Without
    past trips every prediction is 0.  Only one row per value of a feature is joined.
    """
    mean = past.agg(F.avg(F.log1p("trip_duration_minutes"))).first()[0] or 0.0
    known, asked = (_keyed(rows).withColumn("level", F.lit(mean)) for rows in (past, trips))
    for name in FEATURES:
        rest = F.log1p("row.trip_duration_minutes") - F.col("level")
        effects = known.groupBy(name).agg((F.sum(rest) / (F.count(rest) + PRIOR_TRIPS)).alias("effect"))
        known, asked = (_add_effect(rows, effects, name) for rows in (known, asked))
    return asked.select("row.*", F.greatest(F.expm1("level"), F.lit(0.0)).alias("predicted_minutes"))
