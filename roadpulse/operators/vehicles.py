"""Trips of vehicles, and road segments for reports that lack one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.positions import EARTH_RADIUS_KM, cube, distance_km, is_position

#: Edges of the search grid on the unit sphere: from 1.5 km up to the whole earth.
SEARCH_EDGES = (2.0**-12, 2.0**-9, 2.0**-6, 2.0**-3, 2.0)


def vehicle_trips(reports: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Trips of each vehicle: reports at most ``gap_minutes`` apart belong together.

    ``reports`` has vehicle_id, event_time, road_segment_id, lat and lon.  Reports in
    one slot of the clock as long as the gap always share a trip.  So reports are
    summed up by vehicle and slot, and only these sums are put in order for each
    vehicle; one that reports very often is spread over many tasks.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_time")
    located = is_position(F.col("lat"), F.col("lon"))
    rows = reports.select(
        "vehicle_id", "event_time", "road_segment_id", F.when(located, F.col("lat")).alias("lat"),
        F.when(located, F.col("lon")).alias("lon"), (at - F.pmod(at, F.lit(gap))).alias("slot"),
    )
    # Reports without a position come last, so they never stand between two positions.
    in_slot = Window.partitionBy("vehicle_id", "slot").orderBy(F.col("lat").isNull(), "event_time", "lat", "lon")
    step = distance_km(F.lag("lat").over(in_slot), F.lag("lon").over(in_slot), F.col("lat"), F.col("lon"))
    point = F.when(F.col("lat").isNotNull(), F.struct("event_time", "lat", "lon"))
    slots = rows.withColumn("step", step).groupBy("vehicle_id", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.min(F.struct("event_time", "road_segment_id")).alias("from"),
        F.min(F.struct(-F.unix_micros("event_time"), "road_segment_id")).alias("to"),
        F.collect_set("road_segment_id").alias("segments"),
        F.min(point).alias("first_point"), F.max(point).alias("last_point"), F.sum("step").alias("inside"),
    )

    by_time = Window.partitionBy("vehicle_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    slots = slots.withColumn("begins", F.when(pause.isNull() | (pause > gap), F.col("first")))
    slots = slots.withColumn("trip_start", F.max("begins").over(by_time))
    before = Window.partitionBy("vehicle_id", "trip_start").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("left", F.last("last_point", ignorenulls=True).over(before))
    between = distance_km(F.col("left.lat"), F.col("left.lon"), F.col("first_point.lat"), F.col("first_point.lon"))
    way = F.when(F.col("first_point").isNotNull(), F.coalesce("inside", F.lit(0.0)) + F.coalesce(between, F.lit(0.0)))
    return slots.withColumn("way", way).groupBy("vehicle_id", "trip_start").agg(
        F.max("last").alias("trip_end"), F.min("from")["road_segment_id"].alias("from_segment"),
        F.min("to")["road_segment_id"].alias("to_segment"),
        F.size(F.array_distinct(F.flatten(F.collect_list("segments")))).cast("long").alias("segments"),
        F.sum("way").alias("distance_km"),
    )


def segment_centres(reports: DataFrame) -> DataFrame:
    """Mean position of each road segment's reports: road_segment_id, lat, lon."""
    known = reports.where(F.col("road_segment_id").isNotNull() & is_position(F.col("lat"), F.col("lon")))
    return known.groupBy("road_segment_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def nearest_segments(positions: DataFrame, centres: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The segment with the nearest centre for each of the distinct ``positions`` (lat, lon).

    Returns lat, lon, road_segment_id and distance_km; of centres equally near, the
    smallest id counts.  Each position meets only the centres in its own and the
    neighbouring cubes of a grid.  The nearest of them is the nearest of all if it is
    no further than a cube's edge; the other positions go on to a coarser grid.
    ``stored`` keeps a table between the steps and returns it.
    """
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    found, left = [], positions
    for edge in SEARCH_EDGES:
        near = centres.select("road_segment_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
        for axis, place in zip("xyz", cube(F.col("c_lat"), F.col("c_lon"), edge)):
            near = near.withColumn("by", F.explode(offsets)).withColumn(axis, place + F.col("by")).drop("by")
        own = left.select("lat", "lon", *[p.alias(a) for a, p in zip("xyz", cube(F.col("lat"), F.col("lon"), edge))])
        km = distance_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
        pairs = own.join(near, ["x", "y", "z"], "left").select("lat", "lon", F.struct(km.alias("km"), "road_segment_id").alias("centre"))
        best = stored(pairs.groupBy("lat", "lon").agg(F.min(F.when(F.col("centre.km").isNotNull(), F.col("centre"))).alias("best")))
        # The straight line through the earth, a little shortened for rounding.
        sure = F.lit(edge == SEARCH_EDGES[-1]) | (2 * F.sin(F.col("best.km") / (2 * EARTH_RADIUS_KM)) < 0.999 * edge)
        sure = F.coalesce(sure, F.lit(False))
        found.append(best.where(sure).select("lat", "lon", "best.road_segment_id", F.col("best.km").alias("distance_km")))
        left = best.where(~sure).select("lat", "lon")
        if left.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
