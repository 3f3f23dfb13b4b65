"""Column names and schemas shared by every layer.

Layers: the feed (landed, all text), bronze (the feed plus ``batch`` and
``_seq``), silver and the incident store (typed), the daily table, the panel,
the feature table and the audit table.
"""

from __future__ import annotations

from pyspark.sql import types as T

AREA = "community_area"
LABEL = "crime_count"

# Landed feed record keys, in landing order.
FEED_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

LOCATION_TYPE = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("human_address", T.StringType()),
])

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.BooleanType() if c in ("arrest", "domestic") else
                   LOCATION_TYPE if c == "location" else T.StringType())
     for c in FEED_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    FEED_SCHEMA.fields + [T.StructField("batch", T.StringType()),
                          T.StructField("_seq", T.LongType())])

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Columns a batch must carry before it is cleaned. updated_on is among them
# because every cleaned batch reads it: a batch without it fails up front.
REQUIRED_COLUMNS = [
    "id", "case_number", "date", "primary_type", "community_area", "district",
    "beat", "latitude", "longitude", "arrest", "domestic", "updated_on",
]

TIMESTAMP_COLUMNS = ["date", "updated_on"]
DOUBLE_COLUMNS = ["latitude", "longitude", "x_coordinate", "y_coordinate"]
INTEGER_COLUMNS = ["community_area", "district", "ward", "beat", "year"]

# Rows lacking any of these after typing are not incidents we can count.
COMPLETE_COLUMNS = ["date", "primary_type", "community_area"]

# Warehouse (silver and store) columns, in storage order.
INCIDENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("district", T.LongType()),
    T.StructField("ward", T.LongType()),
    T.StructField("beat", T.LongType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("year", T.LongType()),
    T.StructField("updated_on", T.TimestampNTZType()),
])
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("crime_count", T.LongType()),
])
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]

# Counts that add up: those of two loads make those of both together.
TALLY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("incidents", T.LongType()),
    T.StructField("arrests", T.LongType()),
    T.StructField("domestics", T.LongType()),
])
TALLY_COLUMNS = [f.name for f in TALLY_SCHEMA.fields]

PANEL_COLUMNS = DAILY_COLUMNS + ["arrest_rate", "domestic_rate"]

CALENDAR_FEATURES = ["day_of_week", "month", "day", "quarter", "week_of_year",
                     "is_weekend", "season"]
LAG_FEATURES = ["lag_1", "lag_7", "lag_30"]
ROLLING_FEATURES = ["rolling_avg_7", "rolling_avg_30"]
RATE_FEATURES = ["arrest_rate", "domestic_rate"]

# The model's 15 inputs, in the order the model sees them.
FEATURES = [AREA] + CALENDAR_FEATURES + LAG_FEATURES + ROLLING_FEATURES + RATE_FEATURES

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_date", T.TimestampNTZType()),
    T.StructField("process", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_fetched", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("duration_sec", T.DoubleType()),
])
