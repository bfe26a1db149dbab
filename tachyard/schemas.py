"""Schemas of the stored topics and of the typed tables derived from them."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# One record of the readings topic: partition, offset, append time, raw text.
READING_LINES = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("broker_time", TimestampType()),
    StructField("line", StringType()),
])

# One record of the alerts topic: partition, offset, append time, JSON text.
ALERT_MESSAGES = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("broker_time", TimestampType()),
    StructField("payload", StringType()),
])

# The vehicles the dashboard tracks.
FLEET_ROSTER = StructType([
    StructField("car_id", StringType()),
    StructField("depot", StringType()),
    StructField("vehicle_class", StringType()),
])

# A typed reading.
READING = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("car_id", StringType()),
    StructField("speed", IntegerType()),
    StructField("acceleration", DoubleType()),
    StructField("event_time", TimestampType()),
])

# A vehicle-window report; an alert is a report above the speed limit.
REPORT = StructType([
    StructField("car_id", StringType()),
    StructField("avg_speed", DoubleType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
])

TABLES = {
    "reading_lines": READING_LINES,
    "alert_messages": ALERT_MESSAGES,
    "fleet_roster": FLEET_ROSTER,
}
