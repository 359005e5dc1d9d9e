"""Declared schemas and column names shared by all jobs (never inferred)."""

from pyspark.sql import types as T

# Statistics-service field names and the result columns they fill, in result column order.
COUNTER_FIELDS = [
    ("TotalCases", "total_cases_count"),
    ("TotalDeaths", "total_deaths_count"),
    ("TotalRecovered", "total_recovered_count"),
    ("NewCases", "new_cases_count"),
    ("NewDeaths", "new_deaths_count"),
    ("NewRecovered", "new_recovered_count"),
    ("ActiveCases", "active_cases_count"),
    ("Serious,Critical", "critical_cases_count"),
]
COUNTER_COLUMNS = [c for _, c in COUNTER_FIELDS]
REGION_FIELD = "Country,Other"

RAW_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("collector", T.StringType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

STAT_SNAPSHOTS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The wire form of one event: three strings.
EVENT = T.StructType([
    T.StructField("tweet_hash", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

RESULT = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("content", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS]
)
RESULT_COLUMNS = [f.name for f in RESULT.fields]

WINDOW_RESULTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("content", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS]
)

TABLES = {
    "raw_lines": RAW_LINES,
    "topic_records": TOPIC_RECORDS,
    "stat_snapshots": STAT_SNAPSHOTS,
    "stored_results": RESULT,
    "window_results": WINDOW_RESULTS,
}
