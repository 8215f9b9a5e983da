"""Declared schemas of the input tables and of every table the engine writes."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS, D, B = StringType(), IntegerType(), LongType(), TimestampNTZType(), DateType(), BooleanType()
DEC = DecimalType(18, 7)

# ---- input tables -------------------------------------------------------

AUDIT_MESSAGES = _schema(
    ("topic", S), ("partition", I), ("offset", L), ("ingest_time", TS), ("msg_key", S), ("value", S)
)
PAGE_EVENT_MESSAGES = _schema(("partition", I), ("offset", L), ("ingest_time", TS), ("value", S))
SERVICE_CALL_LINES = _schema(("file_name", S), ("line_no", L), ("value", S))
SEARCH_REQUESTS = _schema(
    ("request_id", L), ("user_name", S), ("service_name", S), ("ip", S), ("result", S),
    ("start_day", S), ("end_day", S), ("max_rows", I),
)
STREAM_POSITIONS = _schema(
    ("consumer", S), ("topic", S), ("partition_num", I), ("offsets", L), ("updated_at", TS)
)
CACHE_KEY_LINES = _schema(("file_name", S), ("line_no", L), ("key_text", S))

INPUT_TABLES = {
    "audit_messages": AUDIT_MESSAGES,
    "page_event_messages": PAGE_EVENT_MESSAGES,
    "service_call_lines": SERVICE_CALL_LINES,
    "search_requests": SEARCH_REQUESTS,
    "stream_positions": STREAM_POSITIONS,
    "cache_key_lines": CACHE_KEY_LINES,
}

# ---- stored audit records ------------------------------------------------

MESSAGE_KEY = ["topic", "partition", "offset"]
_POSITION = [("topic", S), ("partition", I), ("offset", L), ("day", D)]

HDFS_RECORDS = _schema(
    *_POSITION, ("user_name", S), ("op_time", TS), ("allowed", B), ("cmd", S), ("ip", S),
    ("src", S), ("dst", S), ("perm", S), ("proto", S),
)
HIVE_RECORDS = _schema(
    *_POSITION, ("user_name", S), ("op_time", TS), ("log_level", S), ("ip", S), ("cmd", S),
    ("db", S), ("pattern", S), ("table_name", S),
)
YARN_RECORDS = _schema(
    *_POSITION, ("user_name", S), ("log_level", S), ("op_time", TS), ("operation", S), ("ip", S),
    ("target", S), ("result", S), ("description", S), ("permissions", S), ("app_id", S),
    ("container_id", S),
)
RECORD_SCHEMAS = {"hdfs": HDFS_RECORDS, "hive": HIVE_RECORDS, "yarn": YARN_RECORDS}

AUDIT_REJECTS = _schema(
    ("topic", S), ("partition", I), ("offset", L), ("kind", S), ("raw_line", S), ("reason", S), ("day", D)
)

SKIPPED_POSITIONS = _schema(("topic", S), ("partition", I), ("offset", L), ("day", D))

# Runs of consecutive offsets that a store has handled.
LEDGER_RUNS = _schema(("topic", S), ("partition", I), ("day", D), ("first_offset", L), ("last_offset", L))

# ---- reports -------------------------------------------------------------

HDFS_REPORT = _schema(
    ("user_name", S), ("report_day", D), ("cmd", S), ("ip", S), ("src", S), ("op_count", L)
)
HIVE_REPORT = _schema(
    ("user_name", S), ("report_day", D), ("log_level", S), ("ip", S), ("cmd", S), ("db", S),
    ("table_name", S), ("op_count", L),
)
YARN_REPORT = _schema(
    ("user_name", S), ("report_day", D), ("log_level", S), ("ip", S), ("operation", S),
    ("app_id", S), ("result", S), ("op_count", L),
)

# ---- service calls and page events --------------------------------------

SERVICE_CALLS = _schema(
    ("file_name", S), ("line_no", L), ("day", D), ("service_name", S), ("user_name", S),
    ("op_time", TS), ("elapsed", S), ("ip", S), ("result", S),
)
SERVICE_CALL_REJECTS = _schema(("file_name", S), ("line_no", L), ("raw_line", S), ("reason", S))
PAGE_EVENTS = _schema(
    ("partition", I), ("offset", L), ("page_id", S), ("clicks", DEC), ("dwell", DEC), ("vote", DEC)
)
POPULARITY = _schema(("page_id", S), ("score", DoubleType()))
