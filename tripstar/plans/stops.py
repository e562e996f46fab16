"""Stops for shared vehicles: busy locations, so that every trip starts and ends near one.

Locations lie on a sphere. A grid of cubes as wide as the greatest distance asked for puts any two
locations that near into the same or touching cubes, at the poles and the date line too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators.endpoints import location_endpoint_stats
from tripstar.plans.places import on_map
from tripstar.session import stored
from tripstar.sources.star import Star

EARTH_RADIUS = 6_371_000.0
CUBE = ("cx", "cy", "cz")


def distance(a: str, b: str) -> Column:
    """Great-circle metres between two positions, given as structs with ``lon`` and ``lat`` in radians."""
    lon_a, lat_a, lon_b, lat_b = (F.col(f"{p}.{c}") for p in (a, b) for c in ("lon", "lat"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def in_cubes(points: DataFrame, width: float) -> DataFrame:
    """Add the cube of ``width`` metres that holds each position ``at``."""
    lon, lat = F.col("at.lon"), F.col("at.lat")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    # A little wider, so that rounding never puts neighbours two cubes apart.
    return points.withColumns({
        c: F.floor(axis * EARTH_RADIUS / (width * 1.001)).cast("bigint") for c, axis in zip(CUBE, axes, strict=True)
    })


def around(points: DataFrame) -> DataFrame:
    """Each row once for every cube that touches its own, that one included."""
    steps = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    for c in CUBE:
        points = points.withColumn("_step", F.explode(steps)).withColumn(c, F.col(c) + F.col("_step"))
    return points.drop("_step")


def place_stops(star: Star, metres: float = 500.0) -> DataFrame:
    """Stops more than ``metres`` apart, with every location in use at most that far from one.

    From most to least traffic (ties by lower id) a location becomes a stop unless one chosen before
    is near. This order is kept without going through it one by one: in each round, every location that
    comes first among all open ones in its own and the touching cubes becomes a stop, as no open
    location that could rule it out is left. Then locations near the new stops are closed.

    Each location belongs to its nearest stop, ties to the lower id. Locations without trips or without
    a position on the map take no part.
    """
    traffic = location_endpoint_stats(star.fact).select(F.col("location_id").alias("id"), "n_matches")
    placed = on_map(star.location).join(traffic, "id").select(
        "id", "n_matches",
        F.struct(*[F.radians(F.col(c).cast("double")).alias(c) for c in ("lon", "lat")]).alias("at"),
    )
    points = stored(in_cubes(placed, max(metres, 1.0)), "places-in-use")
    turn = F.struct("n_matches", (-F.col("id")).alias("order"), "at")
    still, chosen = points, None
    while not still.isEmpty():
        # One row per cube from here on, however many locations it holds.
        first = still.groupBy(*CUBE).agg(F.max(turn).alias("first"))
        best = around(first).groupBy(*CUBE).agg(F.max("first").alias("best"))
        new = stored(first.join(best, list(CUBE)).where("first = best").select(
            (-F.col("first.order")).alias("stop_id"), F.col("first.at").alias("stop_at"), *CUBE
        ), "new-stops")
        chosen = new if chosen is None else chosen.unionAll(new)
        near = still.join(around(new), list(CUBE)).where(distance("at", "stop_at") <= metres).select("id").distinct()
        still = stored(still.join(near, "id", "left_anti"), "open-places")
    if chosen is None:
        chosen = points.select(F.col("id").alias("stop_id"), F.col("at").alias("stop_at"), *CUBE)
    pairs = points.join(around(chosen), list(CUBE)).withColumn("away", distance("at", "stop_at"))
    nearest = pairs.groupBy("id").agg(
        F.min(F.struct("away", "stop_id")).alias("stop"), F.first("n_matches").alias("n_matches")
    )
    stops = nearest.groupBy(F.col("stop.stop_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_locations"), F.sum("n_matches").cast("bigint").alias("n_endpoints")
    )
    return stops.join(star.location, "id").select(
        F.col("id").alias("location_id"), "region", "longitude", "latitude", "n_locations", "n_endpoints"
    )
