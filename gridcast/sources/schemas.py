"""Explicit schemas of the raw signal-service tables.

Reading with a declared schema keeps a job independent of schema inference and
fails fast when a file drifts from its declared layout.
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

MARKET_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("ts", _NTZ),
    T.StructField("periodType", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("scheduledGeneration", T.DoubleType()),
    T.StructField("ingested_ts", _NTZ),
])

WEATHER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("ts", _NTZ),
    T.StructField("description", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("rainProb", T.DoubleType()),
    T.StructField("windSpeed", T.DoubleType()),
    T.StructField("windDirection", T.DoubleType()),
    T.StructField("cloudCover", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("ingested_ts", _NTZ),
])

DATASETS = T.StructType([
    T.StructField("dataset_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("list_price", T.IntegerType()),
    T.StructField("created_ts", _NTZ),
])

DATASET_SIGNALS = T.StructType([
    T.StructField("dataset_id", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("created_ts", _NTZ),
])

SIGNAL_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HOLIDAYS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

UPLOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("list_price", T.IntegerType()),
    T.StructField("submitted_ts", _NTZ),
])

SIGNAL_VALUE = T.StructType([
    T.StructField("signal", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

UPLOAD_RECORDS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("t", _NTZ),
    T.StructField("signal_values", T.ArrayType(SIGNAL_VALUE)),
])

TABLES = {
    "market_events": MARKET_EVENTS,
    "weather_events": WEATHER_EVENTS,
    "datasets": DATASETS,
    "dataset_signals": DATASET_SIGNALS,
    "signal_csv_lines": SIGNAL_CSV_LINES,
    "holidays": HOLIDAYS,
    "upload_batches": UPLOAD_BATCHES,
    "upload_records": UPLOAD_RECORDS,
}
