"""Map-ready aircraft positions per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Map bounding box (degrees, bounds included) and the per-snapshot cap.
LAT_RANGE = (24.0, 50.0)
LON_RANGE = (-125.0, -66.0)
MAX_AIRCRAFT = 400
FEET_PER_METRE = 3.28084
KNOTS_PER_MS = 1.94384


def flight_positions(states: DataFrame, limit: int = MAX_AIRCRAFT) -> DataFrame:
    """Box, first ``limit`` in state order, positions present, feet and knots."""
    box = states.where(F.col("lat").between(*LAT_RANGE) & F.col("lon").between(*LON_RANGE))
    w = Window.partitionBy("fetched_at").orderBy("pos")
    first = box.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= limit)
    kept = first.where((F.col("lat") != 0) & (F.col("lon") != 0))
    cs = F.col("callsign")
    callsign = F.when(cs.isNull() | (cs == ""), F.lit("N/A")).otherwise(F.trim(cs))
    alt = F.col("altitude_m") * F.lit(FEET_PER_METRE)
    spd = F.col("speed_ms") * F.lit(KNOTS_PER_MS)
    zero = F.lit(0).cast("bigint")
    return kept.select(
        "fetched_at", "pos", callsign.alias("callsign"), "origin", "lat", "lon",
        F.when(F.col("altitude_m").isNull() | (F.col("altitude_m") == 0), zero)
        .otherwise(F.floor(alt + F.lit(0.5))).cast("bigint").alias("altitude_ft"),
        F.when(F.col("speed_ms").isNull() | (F.col("speed_ms") == 0), zero)
        .otherwise(F.floor(spd + F.lit(0.5))).cast("bigint").alias("speed_kt"),
        F.coalesce("heading", F.lit(0.0)).alias("heading"))
