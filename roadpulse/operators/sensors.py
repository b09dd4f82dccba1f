"""Roll-ups and analytics of roadside sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import epoch_to_timestamp, time_key
from roadpulse.functions.windows import duration_seconds, windowed_agg

ROLLUP_KEYS = ["serial_number", "timestamp_seconds", "vehicle_class"]
# Payload fields the roll-ups read.
ROLLUP_INPUT = ("serial_number", "timestamp_seconds", "vehicle_class", "vehicle_volume", "vehicle_avg_speed")


def sensor_rollup(sensor: DataFrame, counted: bool = False) -> DataFrame:
    """total_volume and plain mean avg_speed per device, second and class.

    Lanes merge into one row; idle zero speeds are included in the mean, which
    is not weighted by volume.  Null keys group together.  With ``counted``,
    ``record_count`` gives the number of readings merged.
    """
    measures = [
        F.sum("vehicle_volume").cast("bigint").alias("total_volume"),
        F.avg("vehicle_avg_speed").alias("avg_speed"),
    ]
    if counted:
        measures.append(F.count(F.lit(1)).alias("record_count"))
    return sensor.groupBy(*ROLLUP_KEYS).agg(*measures)


def with_event_time(sensor: DataFrame, target: str = "event_time") -> DataFrame:
    """Add the event time from epoch seconds, keeping one (and its watermark) if present."""
    if target in sensor.columns:
        return sensor
    return sensor.withColumn(target, epoch_to_timestamp(F.col("timestamp_seconds")))


def sensor_windowed_rollup(sensor: DataFrame, duration: str = "5 seconds") -> DataFrame:
    """Volume, plain mean speed and record count per device, class and window."""
    events = with_event_time(sensor)
    measures = [
        F.sum("vehicle_volume").cast("bigint").alias("total_volume"),
        F.avg("vehicle_avg_speed").alias("avg_speed"),
        F.count(F.lit(1)).alias("record_count"),
    ]
    return windowed_agg(events, "event_time", duration, ["serial_number", "vehicle_class"], measures)


def lane_flow(sensor: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Vehicles per device, lane and window, and the equivalent hourly rate."""
    events = with_event_time(sensor)
    per_hour = 3600 // duration_seconds(duration)
    flow = windowed_agg(
        events, "event_time", duration, ["serial_number", "lane"],
        [F.sum("vehicle_volume").cast("bigint").alias("vehicles")],
    )
    return flow.select(
        "serial_number", "lane", "window_start", "vehicles",
        (F.col("vehicles") * F.lit(per_hour)).cast("bigint").alias("hourly_rate"),
    )


def speed_trend(sensor: DataFrame, duration: str = "1 minute", span: int = 3) -> DataFrame:
    """Per device and window: plain and volume-weighted mean speed, the change
    from the device's previous observed window and a trailing mean.

    The trailing mean covers the windows starting up to ``span - 1`` window
    lengths before this one.  The analytic step runs over the per-minute
    aggregate, so each device contributes one row per window, not per reading.
    Batch only.
    """
    width = duration_seconds(duration)
    rows = with_event_time(sensor.where(F.col("serial_number").isNotNull() & F.col("timestamp_seconds").isNotNull()))
    both = F.col("vehicle_volume").isNotNull() & F.col("vehicle_avg_speed").isNotNull()
    per_window = windowed_agg(
        rows, "event_time", duration, ["serial_number"],
        [
            F.avg("vehicle_avg_speed").alias("mean_speed"),
            F.sum(F.when(both, F.col("vehicle_volume") * F.col("vehicle_avg_speed"))).alias("_vs"),
            F.sum(F.when(both, F.col("vehicle_volume"))).alias("_v"),
        ],
    )
    by_device = Window.partitionBy("serial_number").orderBy("window_start")
    trailing = (
        Window.partitionBy("serial_number")
        .orderBy(F.unix_seconds(F.col("window_start")))
        .rangeBetween(-(span - 1) * width, 0)
    )
    return per_window.select(
        "serial_number",
        "window_start",
        "mean_speed",
        F.try_divide(F.col("_vs"), F.col("_v").cast("double")).alias("weighted_speed"),
        (F.col("mean_speed") - F.lag("mean_speed").over(by_device)).alias("change"),
        F.avg("mean_speed").over(trailing).alias("trailing_mean"),
    )


READING = ("id", "serial_number", "timestamp_seconds", "lane", "vehicle_class", "vehicle_volume", "vehicle_avg_speed")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each reading once, however often and by whatever way it arrived; NaN speeds are null."""
    speed = F.col("vehicle_avg_speed")
    return readings.select(*READING[:-1], F.when(~F.isnan(speed), speed).alias(READING[-1])).distinct()


def device_row_counts(readings: DataFrame) -> DataFrame:
    """Rows loaded per device file tag, repeated rows included."""
    return readings.groupBy("device").agg(F.count(F.lit(1)).alias("row_count"))


def add_time_key(readings: DataFrame) -> DataFrame:
    return readings.withColumn("time_key", time_key(F.col("timestamp_seconds")))


def time_of_day_slice(readings: DataFrame, hhmmss: str = "07:30:00") -> DataFrame:
    """Readings taken at one UTC second of the day, on any date."""
    h, m, s = (int(p) for p in hhmmss.split(":"))
    second_of_day = h * 3600 + m * 60 + s
    return readings.where(F.pmod(F.col("timestamp_seconds"), F.lit(86400)) == F.lit(second_of_day))
