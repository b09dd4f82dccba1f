"""Jobs about vehicles over the archived telemetry topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import text_to_timestamp
from roadpulse.functions.positions import is_position
from roadpulse.operators import vehicles as V
from roadpulse.operators.parse import SOURCE_COLUMNS, parse_telemetry
from roadpulse.operators.quality import classify_telemetry, clean_normalize, split_dead_letters, strip_text
from roadpulse.plans.telemetry import TELEMETRY_MESSAGES_SQL
from roadpulse.session import run_dir, use_utc
from roadpulse.sources.tables import read_table


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle was under way, from which road segment to which, and how far."""
    use_utc(spark)
    valid, _ = split_dead_letters(classify_telemetry(read_table(spark, data_dir, "telemetry_log")))
    return V.vehicle_trips(valid)


def repair_missing_segments(spark: SparkSession, log: DataFrame, folder: str) -> None:
    """Give reports that lack only their road segment the one of their key, or the nearest one.

    Writes under ``folder``: ``recovered``, messages with the segment filled in, as an
    archived topic that the metrics jobs read; and ``dead_letters``, the messages for
    which there is no segment.  Both keep the source of each message.
    """
    fields = schemas.TELEMETRY.fieldNames()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    key = strip_text(F.col("key").cast("string"))
    sent = log.select("*", F.col("value").alias("payload"), F.col("timestamp").alias("arrival"), F.when(key != "", key).alias("key_text"))
    keep = ("key", "payload", "arrival", "key_text", *SOURCE_COLUMNS)
    reports = clean_normalize(parse_telemetry(sent, keep), schemas.TELEMETRY)
    timed = reports.where(F.col("vehicle_id").isNotNull() & text_to_timestamp("timestamp").isNotNull())
    lost = stored(timed.where(F.col("road_segment_id").isNull()).drop("road_segment_id"), "lost")

    placed = lost.where(F.col("key_text").isNull() & is_position(F.col("lat"), F.col("lon")))
    centres = stored(V.segment_centres(timed), "centres")
    steps = iter(range(len(V.SEARCH_EDGES)))
    near = V.nearest_segments(placed.select("lat", "lon").distinct(), centres, lambda df: stored(df, f"nearest_{next(steps)}"))
    near = near.withColumnRenamed("road_segment_id", "near_segment")
    same = lost["key_text"].isNull() & (lost["lat"] == near["lat"]) & (lost["lon"] == near["lon"])
    joined = lost.join(near, same, "left").select(lost["*"], "near_segment", "distance_km")
    found_by = F.when(F.col("key_text").isNotNull(), "key").when(F.col("near_segment").isNotNull(), "position")
    joined = joined.withColumns({"road_segment_id": F.coalesce("key_text", "near_segment"), "found_by": found_by})
    joined = stored(joined, "searched")

    source = [F.col(c).alias(f"source_{c}") for c in SOURCE_COLUMNS]
    value = F.to_json(F.struct(*fields)).cast("binary")
    envelope = [
        F.col("road_segment_id").cast("binary").alias("key"), value.alias("value"), "topic", "partition", "offset",
        F.col("arrival").alias("timestamp"), F.lit(0).alias("timestampType"),
    ]
    recovered = joined.where(F.col("found_by").isNotNull()).select(*envelope, "road_segment_id", "found_by", "distance_km")
    recovered.write.parquet(f"{folder}/recovered")
    dead = joined.where(F.col("found_by").isNull())
    dead = dead.select("key", F.col("payload").alias("value"), *source, F.lit("missing_required").alias("reason"))
    dead.write.parquet(f"{folder}/dead_letters")


def missing_segment_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports without a road segment, and the segment under which they count after all."""
    use_utc(spark)
    folder = run_dir(spark, "missing_segment_repair")
    repair_missing_segments(spark, read_table(spark, data_dir, "telemetry_log"), folder)
    recovered = spark.read.parquet(f"{folder}/recovered").select(*SOURCE_COLUMNS, "road_segment_id", "found_by", "distance_km")
    dead = spark.read.parquet(f"{folder}/dead_letters").select(*[F.col(f"source_{c}").alias(c) for c in SOURCE_COLUMNS])
    return recovered.unionByName(dead, allowMissingColumns=True)


# Reference SQL (DuckDB, tables registered as views by name).
VEHICLE_TRIPS_SQL = TELEMETRY_MESSAGES_SQL + """
, valid AS (
  SELECT vehicle_id, event_time, road_segment_id, lat, lon,
         coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located
  FROM events WHERE vehicle_id IS NOT NULL AND road_segment_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) <= INTERVAL 10 MINUTE, false) AS goes_on
  FROM valid
), trips AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM marked
), steps AS (
  SELECT vehicle_id, trip, lat, lon, lag(lat) OVER w AS a, lag(lon) OVER w AS b
  FROM trips WHERE located WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY event_time, lat, lon)
), ways AS (
  SELECT vehicle_id, trip, coalesce(sum(2 * 6371 * asin(sqrt(least(1, sin(radians(lat - a) / 2) ** 2
         + cos(radians(a)) * cos(radians(lat)) * sin(radians(lon - b) / 2) ** 2)))) FILTER (WHERE a IS NOT NULL), 0) AS distance_km
  FROM steps GROUP BY ALL
), ends AS (
  SELECT vehicle_id, trip, min(event_time) AS trip_start, max(event_time) AS trip_end, count(DISTINCT road_segment_id) AS segments
  FROM trips GROUP BY ALL
)
SELECT e.vehicle_id, trip_start, trip_end,
  (SELECT min(road_segment_id) FROM valid v WHERE v.vehicle_id = e.vehicle_id AND v.event_time = e.trip_start) AS from_segment,
  (SELECT min(road_segment_id) FROM valid v WHERE v.vehicle_id = e.vehicle_id AND v.event_time = e.trip_end) AS to_segment,
  segments, distance_km
FROM ends e LEFT JOIN ways w ON w.vehicle_id = e.vehicle_id AND w.trip = e.trip
"""

MISSING_SEGMENT_REPAIR_SQL = TELEMETRY_MESSAGES_SQL.replace(
    'SELECT "topic", "partition", "offset", "timestamp" AS arrival,',
    'SELECT "topic", "partition", "offset", "timestamp" AS arrival, CASE WHEN "key" IS NOT NULL THEN decode("key") END AS key_text,',
).replace("arrival, txt, j IS NOT NULL", "arrival, key_text, txt, j IS NOT NULL") + r"""
, stripped AS (
  SELECT "topic", "partition", "offset", lat, lon,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located,
    nullif(regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g'), '') AS vehicle_id,
    nullif(regexp_replace(road_segment_id, '^\s+|\s+$', '', 'g'), '') AS segment,
    nullif(regexp_replace(key_text, '^\s+|\s+$', '', 'g'), '') AS key_text,
    regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS ts
  FROM events
), timed AS (
  SELECT * FROM stripped
  WHERE vehicle_id IS NOT NULL AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    AND try_cast(ts AS TIMESTAMPTZ) IS NOT NULL
), centres AS (
  SELECT segment AS centre, avg(lat) AS a, avg(lon) AS b FROM timed WHERE segment IS NOT NULL AND located GROUP BY segment
), near AS (
  SELECT "topic", "partition", "offset", min({km: 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - a) / 2) ** 2
         + cos(radians(a)) * cos(radians(lat)) * sin(radians(lon - b) / 2) ** 2))), centre: centre}) AS best
  FROM timed, centres WHERE segment IS NULL AND key_text IS NULL AND located GROUP BY ALL
)
SELECT "topic", "partition", "offset", coalesce(key_text, best.centre) AS road_segment_id,
  CASE WHEN key_text IS NOT NULL THEN 'key' WHEN best IS NOT NULL THEN 'position' END AS found_by, best.km AS distance_km
FROM timed LEFT JOIN near USING ("topic", "partition", "offset") WHERE segment IS NULL
"""
