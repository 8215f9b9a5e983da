"""Batch jobs over service-call files, search requests and cache-key files."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditlake.operators import cache_keys, search, service_calls
from auditlake.session import cut_lineage, new_workspace
from auditlake.sources.tables import read_table
from auditlake.streaming.ingest import await_all
from auditlake.streaming.service_files import start_service_file_stream

DEFAULT_AS_OF = "2026-03-02 00:00:00"


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "service_call_lines")


def _calls(spark, tables_dir):
    return service_calls.load_service_calls(_lines(spark, tables_dir))


def service_call_bulk_load(spark, tables_dir):
    """Store the calls by day and the rejected lines beside them; returns the stored calls."""
    out = new_workspace(spark, "service-calls")
    service_calls.bulk_load(_lines(spark, tables_dir), out)
    return service_calls.read_loaded_calls(spark, out)


def land_files(lines, landing: str) -> None:
    """Write the lines as text files, each in a folder ``file_name=<name>`` and in the order of ``line_no``."""
    rows = lines.distinct().repartition("file_name").sortWithinPartitions("file_name", "line_no")
    rows.select("file_name", "value").write.partitionBy("file_name").option("lineSep", "\n").text(landing)


def service_call_file_stream(spark, tables_dir):
    """The bulk load as a stream over the files, each loaded once as it lands."""
    ws = new_workspace(spark, "service-files")
    land_files(_lines(spark, tables_dir), f"{ws}/landing")
    name = F.url_decode(F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/", 1))
    await_all([start_service_file_stream(spark, f"{ws}/landing", f"{ws}/out", f"{ws}/checkpoint", available_now=True, file_name=name)])
    return service_calls.read_loaded_calls(spark, f"{ws}/out")


def service_call_rejects(spark, tables_dir):
    return service_calls.service_call_rejects(_lines(spark, tables_dir))


def fill_missing_timestamps(spark, tables_dir):
    return service_calls.fill_missing_timestamps(_lines(spark, tables_dir))


def service_failure_rates(spark, tables_dir):
    return service_calls.failure_rates(_calls(spark, tables_dir))


def service_latency_quantiles(spark, tables_dir):
    return service_calls.latency_quantiles(_calls(spark, tables_dir))


def slowest_service_calls(spark, tables_dir):
    return service_calls.slowest_calls(_calls(spark, tables_dir))


def search_request_validation(spark, tables_dir):
    return search.validate_requests(read_table(spark, tables_dir, "search_requests"))


def derive_day_distance(spark, tables_dir):
    return search.day_distance(read_table(spark, tables_dir, "search_requests"))


def search_service_calls(spark, tables_dir):
    """Answer the search requests from the stored calls, reading only the days they ask for."""
    return search.search_requests(service_call_bulk_load(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def search_results_json(spark, tables_dir):
    """Write the answers as JSON lines to a folder; returns the documents with their request and rank."""
    results = cut_lineage(search_service_calls(spark, tables_dir))
    search.write_results_json(results, new_workspace(spark, "search-results"))
    return search.results_json(results)


def _expiry(spark, tables_dir):
    return cache_keys.expire_keys(read_table(spark, tables_dir, "cache_key_lines"), as_of=DEFAULT_AS_OF)


def expire_keys(spark, tables_dir):
    """Write the expiry table and the log of its files; returns the written table."""
    expiry, out = _expiry(spark, tables_dir), new_workspace(spark, "key-expiry")
    cache_keys.write_expiry(expiry, out)
    return spark.read.schema(expiry.schema).parquet(f"{out}/keys").select(*expiry.columns)


def expired_key_counts(spark, tables_dir):
    return cache_keys.expired_key_counts(_expiry(spark, tables_dir))


def keys_to_expire(spark, tables_dir):
    return cache_keys.keys_to_expire(_expiry(spark, tables_dir))


# ---- expected results as DuckDB SQL (input tables registered as views) ------------

_CALLS_CTE = r"""
WITH s AS (SELECT file_name, line_no, value, string_split(value, '|') AS f FROM service_call_lines),
p AS (SELECT *, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS t FROM s),
calls AS (
  SELECT file_name, line_no, CAST(t AS DATE) AS day, f[2] AS service_name, f[3] AS user_name,
         CAST(t AS TIMESTAMP) AS op_time, f[5] AS elapsed, f[6] AS ip, f[7] AS result
  FROM p WHERE len(f) >= 7 AND t IS NOT NULL AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
"""

SERVICE_CALL_BULK_LOAD_SQL = _CALLS_CTE + "SELECT * FROM calls"

SERVICE_CALL_REJECTS_SQL = (
    _CALLS_CTE
    + """SELECT file_name, line_no, value AS raw_line,
       CASE WHEN len(f) < 7 THEN 'missing_field' ELSE 'bad_time' END AS reason
FROM p WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM calls)"""
)

SERVICE_FAILURE_RATES_SQL = (
    _CALLS_CTE
    + """SELECT service_name, day, count(*) AS calls,
       count(*) FILTER (WHERE lower(trim(result)) = 'ok') AS ok_calls,
       (count(*) - count(*) FILTER (WHERE lower(trim(result)) = 'ok')) / count(*) AS failure_share
FROM calls GROUP BY 1, 2"""
)

FILL_MISSING_TIMESTAMPS_SQL = r"""
WITH s AS (SELECT file_name, line_no, string_split(value, '|') AS f FROM service_call_lines)
SELECT file_name, line_no, f[4] AS raw_time,
       CASE WHEN f[4] IS NULL OR f[4] = '' THEN TIMESTAMP '1999-09-09 09:09:09'
            WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS op_time,
       (f[4] IS NULL OR f[4] = '') AS filled
FROM s
"""

_DAYS = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"""

DERIVE_DAY_DISTANCE_SQL = (
    "SELECT request_id, CAST(" + _DAYS.format(c="end_day") + " - " + _DAYS.format(c="start_day")
    + " AS INTEGER) AS day_distance FROM search_requests"
)

SEARCH_REQUEST_VALIDATION_SQL = (
    "WITH r AS (SELECT *, " + _DAYS.format(c="start_day") + " AS start_date, " + _DAYS.format(c="end_day")
    + """ AS end_date FROM search_requests),
v AS (SELECT *, CAST(end_date - start_date AS INTEGER) AS day_span,
  CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_day'
       WHEN end_date - start_date < 0 THEN 'reversed'
       WHEN end_date - start_date > 6 THEN 'span_too_long'
       WHEN max_rows IS NULL OR max_rows < 1 OR max_rows > 10000 THEN 'bad_limit'
       WHEN coalesce(user_name, '') = '' OR coalesce(service_name, '') = '' OR coalesce(ip, '') = ''
            OR coalesce(result, '') = '' THEN 'missing_value' END AS reason FROM r)
SELECT request_id, start_date, end_date, day_span, reason IS NULL AS valid, reason FROM v"""
)

SEARCH_SERVICE_CALLS_SQL = (
    _CALLS_CTE
    + ", req AS (" + SEARCH_REQUEST_VALIDATION_SQL.replace("SELECT request_id, start_date, end_date, day_span, reason IS NULL AS valid, reason FROM v", "SELECT * FROM v WHERE reason IS NULL") + ")"
    + """, m AS (
  SELECT req.request_id, req.max_rows, c.*,
         row_number() OVER (PARTITION BY req.request_id ORDER BY c.op_time, c.file_name, c.line_no) AS rk
  FROM req JOIN calls c ON c.user_name = req.user_name AND c.service_name = req.service_name
   AND c.ip = req.ip AND c.result = req.result AND c.day BETWEEN req.start_date AND req.end_date)
SELECT request_id, CAST(rk AS INTEGER) AS rank, file_name, line_no, op_time, service_name, user_name, elapsed, ip, result
FROM m WHERE rk <= max_rows"""
)

EXPIRE_KEYS_SQL = """
SELECT file_name, line_no, key_text,
       CASE WHEN starts_with(key_text, 'order:') THEN TIMESTAMP '2026-03-07 00:00:00' END AS expires_at
FROM cache_key_lines
"""

EXPIRED_KEY_COUNTS_SQL = (
    "SELECT file_name, count(*) AS keys_read, count(expires_at) AS keys_expired FROM ("
    + EXPIRE_KEYS_SQL + ") GROUP BY file_name"
)

KEYS_TO_EXPIRE_SQL = (
    "SELECT key_text, count(*) AS listings, min(file_name) AS first_file, max(expires_at) AS expires_at FROM ("
    + EXPIRE_KEYS_SQL + ") WHERE expires_at IS NOT NULL GROUP BY key_text"
)

SLOWEST_SERVICE_CALLS_SQL = (
    _CALLS_CTE
    + """, e AS (SELECT *, CAST(elapsed AS BIGINT) AS elapsed_ms FROM calls WHERE regexp_full_match(elapsed, '[0-9]+')),
r AS (SELECT *, row_number() OVER (PARTITION BY service_name ORDER BY elapsed_ms DESC, op_time, file_name, line_no) AS rk FROM e)
SELECT service_name, CAST(rk AS INTEGER) AS rank, elapsed_ms, user_name, op_time, file_name, line_no FROM r WHERE rk <= 10"""
)
