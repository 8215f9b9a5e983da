"""Batch analytics over the audit topics.

Records are parsed straight from ``audit_messages`` with the ingest's own
expressions and collapsed to one per message, which gives exactly the rows
the ingest stores; no intermediate table is needed for a one-off report.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators import activity, clusters, graph, hdfs_reports, hive_reports, reports, topic_log, yarn_reports
from auditlake.operators.audit_parse import all_audit_records, audit_records
from auditlake.operators.service_calls import load_service_calls
from auditlake.plans import service_jobs
from auditlake.session import new_workspace
from auditlake.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audit_messages")


def _records(spark, tables_dir, kind, columns=None, extra=()):
    return audit_records(_messages(spark, tables_dir), kind, extra=extra, columns=columns)


def _all(spark, tables_dir, columns=("user_name", "op_time", "ip"), extra=()):
    return all_audit_records(_messages(spark, tables_dir), list(columns), extra=extra)


# ---- daily reports ----------------------------------------------------------

def _written(spark, report):
    """``report`` written by day, replacing the days it has, and read back."""
    out = new_workspace(spark, "report")
    reports.write_report(report, out)
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


def hdfs_daily_counts(spark, tables_dir):
    return _written(spark, reports.daily_counts(_records(spark, tables_dir, "hdfs", ["user_name", "day", *reports.REPORT_KEYS["hdfs"]]), "hdfs"))


def hive_backfill(spark, tables_dir):
    return _written(spark, reports.event_day_counts(_records(spark, tables_dir, "hive", ["user_name", "op_time", *reports.REPORT_KEYS["hive"]]), "hive"))


# ---- HDFS, Hive, YARN ---------------------------------------------------------

def hdfs_denied_access(spark, tables_dir):
    return hdfs_reports.denied_access(_records(spark, tables_dir, "hdfs", ["op_time", "user_name", "cmd", "src", "allowed"]))


def hdfs_hot_directories(spark, tables_dir):
    return hdfs_reports.hot_directories(_records(spark, tables_dir, "hdfs", ["src", "user_name", "allowed"]))


def hdfs_data_changes(spark, tables_dir):
    return hdfs_reports.data_changes(_records(spark, tables_dir, "hdfs", ["op_time", "user_name", "cmd", "src", "dst", "allowed"]))


def proxy_access_report(spark, tables_dir):
    return hdfs_reports.proxy_access(_records(spark, tables_dir, "hdfs", ["op_time", "user_name"], extra=("ugi",)))


def normalize_principals(spark, tables_dir):
    msgs = _messages(spark, tables_dir)
    ugis = [
        audit_records(msgs, kind, columns=[], extra=("ugi",))
        for kind in ("hdfs", "hive")
    ]
    return hdfs_reports.principal_directory(ugis[0].unionByName(ugis[1]))


def hive_table_access_ranking(spark, tables_dir):
    return hive_reports.table_access_ranking(_records(spark, tables_dir, "hive", ["db", "table_name", "user_name"]))


def hive_ddl_changes(spark, tables_dir):
    return hive_reports.ddl_changes(_records(spark, tables_dir, "hive", ["op_time", "db", "table_name", "cmd", "user_name"]))


def yarn_failed_operations(spark, tables_dir):
    return yarn_reports.failed_operations(
        _records(spark, tables_dir, "yarn", ["op_time", "user_name", "app_id", "operation", "result", "container_id"])
    )


def yarn_app_lifecycle(spark, tables_dir):
    return yarn_reports.app_lifecycle(_records(spark, tables_dir, "yarn", ["app_id", "op_time", "user_name", "operation"]))


def hdfs_command_mix(spark, tables_dir):
    return hdfs_reports.command_mix(_records(spark, tables_dir, "hdfs", ["op_time", "cmd", "user_name", "allowed"]))


def producer_host_volume(spark, tables_dir):
    return topic_log.producer_host_volume(_messages(spark, tables_dir))


# ---- users across the three logs -------------------------------------------------

def user_daily_activity(spark, tables_dir):
    calls = load_service_calls(read_table(spark, tables_dir, "service_call_lines"))
    return activity.user_daily_activity(_all(spark, tables_dir, ("user_name", "op_time")), calls)


def hourly_activity_counts(spark, tables_dir):
    return activity.hourly_activity(_all(spark, tables_dir, ("user_name", "op_time")))


def top_users_per_day(spark, tables_dir):
    return activity.top_users_per_day(_all(spark, tables_dir, ("user_name", "op_time")))


def user_first_seen(spark, tables_dir):
    return activity.user_first_seen(_all(spark, tables_dir, ("user_name", "op_time")))


def user_ip_fanout(spark, tables_dir):
    return activity.user_ip_fanout(_all(spark, tables_dir))


def user_sessions(spark, tables_dir):
    return activity.user_sessions(_all(spark, tables_dir, ("user_name", "op_time")))


def user_activity_sequence(spark, tables_dir):
    return activity.activity_sequence(_all(spark, tables_dir, ("user_name", "op_time")))


def distinct_users_per_day_approx(spark, tables_dir):
    from auditlake.operators.audit_parse import STORED, parse_any_kind
    parsed = parse_any_kind(_messages(spark, tables_dir), ["user_name", "op_time"], outcomes=(STORED,))
    return activity.distinct_users_per_day_approx(parsed)


def heavy_hitter_users_approx(spark, tables_dir):
    return activity.heavy_hitters(_all(spark, tables_dir, ("user_name",)), "user_name")


def access_anomaly_scores(spark, tables_dir):
    return activity.access_anomaly_scores(_all(spark, tables_dir))


def user_behavior_clusters(spark, tables_dir):
    from pyspark.sql import functions as F

    msgs = _messages(spark, tables_dir)
    parts = []
    for kind, action in (("hdfs", "cmd"), ("hive", "cmd"), ("yarn", "operation")):
        recs = audit_records(msgs, kind, columns=["user_name", "ip", "op_time", action])
        parts.append(recs.select("user_name", "ip", "op_time", F.lit(kind).alias("kind"), F.col(action).alias("action")))
    return clusters.behavior_clusters(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def shared_address_components(spark, tables_dir):
    return graph.shared_address_components(_all(spark, tables_dir, ("user_name", "ip")))


# ---- the topic log ---------------------------------------------------------------

def ingest_lag_stats(spark, tables_dir):
    return activity.ingest_lag_stats(_all(spark, tables_dir, ("op_time",), extra=("ingest_time",)))


def offset_gap_check(spark, tables_dir):
    return topic_log.offset_gap_check(_messages(spark, tables_dir))


def derive_day_keys(spark, tables_dir):
    return topic_log.day_keys(_messages(spark, tables_dir))


def source_text_logs(spark, tables_dir):
    return topic_log.text_lines(_messages(spark, tables_dir))


# ---- expected results as DuckDB SQL (input tables registered as views) ------------

OFFSET_GAP_CHECK_SQL = """
WITH o AS (SELECT topic, partition, "offset", count(*) AS n FROM audit_messages GROUP BY 1, 2, 3)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM o GROUP BY 1, 2
"""

INGEST_PROGRESS_SQL = """
SELECT 'audit-ingest' AS consumer, topic, partition, max("offset") + 1 AS next_offset
FROM audit_messages GROUP BY 2, 3
"""

INGEST_RESUME_FROM_POSITIONS_SQL = """
WITH s AS (SELECT topic, partition_num, max(offsets) AS start FROM stream_positions
           WHERE consumer = 'audit-ingest' GROUP BY 1, 2)
SELECT DISTINCT m.topic, m.partition, m."offset", m.ingest_time
FROM audit_messages m JOIN s ON m.topic = s.topic AND m.partition = s.partition_num AND m."offset" >= s.start
"""

RESTART_WITH_NEW_PARTITIONS_SQL = """
WITH s AS (SELECT topic, partition_num AS partition, max(offsets) AS stored FROM stream_positions WHERE consumer = 'audit-ingest' GROUP BY 1, 2),
p AS (SELECT topic, partition, max("offset") + 1 AS newest FROM audit_messages GROUP BY 1, 2),
b AS (SELECT topic, partition, stored IS NULL AS is_new,
             coalesce(stored, CASE WHEN topic IN (SELECT topic FROM s) THEN 0 ELSE newest END) AS start_offset
      FROM p FULL JOIN s USING (topic, partition))
SELECT b.topic, b.partition, is_new, start_offset, count(DISTINCT m."offset") AS messages, coalesce(max(m."offset") + 1, start_offset) AS next_offset
FROM b LEFT JOIN audit_messages m ON m.topic = b.topic AND m.partition = b.partition AND m."offset" >= start_offset
GROUP BY 1, 2, 3, 4
"""

STORED_OFFSET_LEDGER_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, CAST(ingest_time AS DATE) AS day, "offset" AS o FROM audit_messages),
r AS (SELECT *, o - row_number() OVER (PARTITION BY topic, partition, day ORDER BY o) AS run FROM o)
SELECT topic, partition, day, min(o) AS first_offset, max(o) AS last_offset FROM r GROUP BY topic, partition, day, run
"""

DERIVE_DAY_KEYS_SQL = """
SELECT DISTINCT CAST(ingest_time AS DATE) AS day, strftime(CAST(ingest_time AS DATE), '%Y%m%d') AS day_key,
       strftime(CAST(ingest_time AS DATE) + 1, '%Y%m%d') AS next_day_key,
       strftime(CAST(ingest_time AS DATE) - 1, '%Y%m%d') AS prev_day_key
FROM audit_messages
"""

SOURCE_TEXT_LOGS_SQL = """
SELECT DISTINCT topic, partition, "offset", replace(topic, 'audit.', '') AS kind, coalesce(value, '') AS line
FROM audit_messages WHERE topic IN ('audit.hdfs', 'audit.hive', 'audit.yarn')
"""

# HDFS records restated from the line layout: key=value pieces split on tabs, the
# first piece reduced to the text after its last space.
_HDFS_CTE = r"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", ingest_time, value FROM audit_messages WHERE topic = 'audit.hdfs'),
l AS (SELECT *, regexp_replace(value, '\s+$', '') AS line FROM m WHERE value IS NOT NULL),
b AS (SELECT *, regexp_replace(line, '^[^\t]* ', '') AS body,
             CASE WHEN regexp_full_match(substr(line, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') END AS op_time FROM l),
k AS (SELECT *, regexp_extract(body, '(^|\t)ugi=([^\t]*)', 2) AS ugi, regexp_extract(body, '(^|\t)cmd=([^\t]*)', 2) AS cmd,
             regexp_extract(body, '(^|\t)allowed=([^\t]*)', 2) AS allowed_text FROM b),
hdfs AS (
  SELECT topic, partition, "offset", CAST(ingest_time AS DATE) AS day,
         CASE WHEN contains(split_part(ugi, ' ', 1), '@') THEN
              CASE WHEN contains(split_part(ugi, ' ', 1), '/') THEN split_part(split_part(ugi, ' ', 1), '/', 1)
                   ELSE split_part(split_part(ugi, ' ', 1), '@', 1) END
              ELSE split_part(ugi, ' ', 1) END AS user_name,
         CAST(op_time AS TIMESTAMP) AS op_time,
         CASE allowed_text WHEN 'true' THEN true WHEN 'false' THEN false END AS allowed, cmd,
         regexp_replace(regexp_extract(body, '(^|\t)ip=([^\t]*)', 2), '^/', '') AS ip,
         regexp_extract(body, '(^|\t)src=([^\t]*)', 2) AS src,
         regexp_extract(body, '(^|\t)dst=([^\t]*)', 2) AS dst,
         regexp_extract(body, '(^|\t)perm=([^\t]*)', 2) AS perm,
         regexp_extract(body, '(^|\t)proto=([^\t]*)', 2) AS proto, ugi, ingest_time
  FROM k WHERE op_time IS NOT NULL AND ugi <> '' AND cmd <> ''
)
"""

HDFS_DAILY_COUNTS_SQL = _HDFS_CTE + """
SELECT user_name, day AS report_day, cmd, ip, src, count(*) AS op_count FROM hdfs GROUP BY ALL
"""

HDFS_DENIED_ACCESS_SQL = _HDFS_CTE + """
SELECT CAST(op_time AS DATE) AS day, user_name, cmd, src, count(*) AS attempts, min(op_time) AS first_time,
       max(op_time) AS last_time
FROM hdfs WHERE allowed = false GROUP BY 1, 2, 3, 4
"""

HDFS_HOT_DIRECTORIES_SQL = _HDFS_CTE + """
, d AS (SELECT *, CASE WHEN length(src) - length(replace(src, '/', '')) >= 4
                       THEN array_to_string(string_split(src, '/')[1:4], '/') ELSE src END AS directory
        FROM hdfs WHERE starts_with(src, '/'))
SELECT directory, count(*) AS records, count(DISTINCT user_name) AS users,
       count(*) FILTER (WHERE allowed = false) AS denied
FROM d GROUP BY directory
"""

HDFS_DATA_CHANGES_SQL = _HDFS_CTE + """
SELECT topic, partition, "offset", op_time, user_name, cmd, src, dst, allowed FROM hdfs WHERE cmd IN ('delete', 'rename')
"""

HDFS_COMMAND_MIX_SQL = _HDFS_CTE + """
SELECT CAST(op_time AS DATE) AS day, cmd, count(*) AS records, count(DISTINCT user_name) AS users,
       count(*) FILTER (WHERE allowed = false) AS denied,
       count(*) FILTER (WHERE allowed = false) / count(*) AS denied_share
FROM hdfs GROUP BY 1, 2
"""

PRODUCER_HOST_VOLUME_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", CAST(ingest_time AS DATE) AS day, coalesce(msg_key, '') AS host
           FROM audit_messages)
SELECT topic, day, host, count(*) AS messages FROM m GROUP BY 1, 2, 3
"""

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

# Hive records restated from the line layout: ugi/ip/cmd pieces, db and table
# from db=/tbl= or the object attributes dbName:/tableName:.
_HIVE_CTE = r"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", ingest_time, value FROM audit_messages WHERE topic = 'audit.hive'),
l AS (SELECT *, rtrim(value, """ + _WS + r""") AS line FROM m WHERE value IS NOT NULL),
k AS (
  SELECT *, split_part(split_part(line, 'ugi=', 2), chr(9), 1) AS ugi,
         split_part(split_part(regexp_extract(chr(9) || line, '\tcmd=([^\t]*)', 1), ' db=', 1), ' Table(', 1) AS cmd,
         CASE WHEN regexp_full_match(substr(line, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') END AS op_time
  FROM l
),
hive AS (
  SELECT topic, partition, "offset", CAST(ingest_time AS DATE) AS day,
         CASE WHEN contains(split_part(ugi, ' ', 1), '@') THEN
              CASE WHEN contains(split_part(ugi, ' ', 1), '/') THEN split_part(split_part(ugi, ' ', 1), '/', 1)
                   ELSE split_part(split_part(ugi, ' ', 1), '@', 1) END
              ELSE split_part(ugi, ' ', 1) END AS user_name,
         CAST(op_time AS TIMESTAMP) AS op_time, split_part(line, ' ', 3) AS log_level,
         regexp_replace(regexp_extract(chr(9) || line, '\tip=([^\t]*)', 1), '^/', '') AS ip, cmd,
         CASE WHEN contains(line, 'db=') THEN regexp_extract(line, 'db=([^ \t]*)', 1)
              ELSE regexp_extract(line, 'dbName:([^,)]*)', 1) END AS db,
         CASE WHEN contains(line, 'tbl=') THEN regexp_extract(line, 'tbl=([^ \t]*)', 1)
              ELSE regexp_extract(line, 'tableName:([^,)]*)', 1) END AS table_name, ugi, ingest_time,
         regexp_extract(line, 'pat=([^ \t]*)', 1) AS pattern
  FROM k WHERE op_time IS NOT NULL AND ugi <> '' AND cmd <> ''
)
"""

HIVE_DAILY_COUNTS_SQL = _HIVE_CTE + """
SELECT user_name, day AS report_day, log_level, ip, cmd, db, table_name, count(*) AS op_count FROM hive GROUP BY ALL
"""

HIVE_BACKFILL_SQL = _HIVE_CTE + """
SELECT user_name, CAST(op_time AS DATE) AS report_day, log_level, ip, cmd, db, table_name, count(*) AS op_count
FROM hive GROUP BY ALL
"""

HIVE_DDL_CHANGES_SQL = _HIVE_CTE + """
, v AS (SELECT *, CASE WHEN starts_with(cmd, 'create_table') THEN 'create_table'
                       WHEN starts_with(cmd, 'drop_table') THEN 'drop_table'
                       WHEN starts_with(cmd, 'alter_table') THEN 'alter_table' END AS verb FROM hive)
SELECT CAST(op_time AS DATE) AS day, db, table_name, verb, count(*) AS changes, count(DISTINCT user_name) AS users
FROM v WHERE verb IS NOT NULL GROUP BY 1, 2, 3, 4
"""

HIVE_TABLE_ACCESS_RANKING_SQL = _HIVE_CTE + """
, c AS (SELECT db, table_name, count(*) AS accesses, count(DISTINCT user_name) AS users
        FROM hive WHERE db <> '' AND table_name <> '' GROUP BY 1, 2)
SELECT db, table_name, accesses, users,
       CAST(row_number() OVER (ORDER BY accesses DESC, db, table_name) AS INTEGER) AS rank FROM c
"""

# YARN records restated from the line layout: the body after the third '|~|',
# value boundaries (spaces before RESULT=, CONTAINERID=) turned into tabs.
_YARN_CTE = r"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", ingest_time, value FROM audit_messages WHERE topic = 'audit.yarn'),
l AS (SELECT *, rtrim(value, """ + _WS + r""") AS line, rtrim(value, chr(9)) AS untabbed FROM m WHERE value IS NOT NULL),
b AS (
  SELECT *,
         chr(9) || replace(regexp_replace(array_to_string(string_split(line, '|~|')[4:], '|~|'), ' +RESULT=', chr(9) || 'RESULT=', 'g'),
                           'CONTAINERID=', chr(9) || 'CONTAINERID=') AS body,
         CASE WHEN regexp_full_match(split_part(line, '|~|', 1), '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime('20' || split_part(line, '|~|', 1), '%Y/%m/%d %H:%M:%S') END AS op_time,
         length(untabbed) - length(replace(untabbed, chr(9), '')) + 1 AS fields
  FROM l
),
k AS (
  SELECT *,
    CASE WHEN contains(body, chr(9) || 'USER=') THEN regexp_extract(body, '\tUSER=([^\t]*)', 1) ELSE regexp_extract(body, ' +USER=([^\t]*)', 1) END AS user_name,
    CASE WHEN contains(body, chr(9) || 'OPERATION=') THEN regexp_extract(body, '\tOPERATION=([^\t]*)', 1) ELSE regexp_extract(body, ' +OPERATION=([^\t]*)', 1) END AS operation,
    CASE WHEN contains(body, chr(9) || 'IP=') THEN regexp_extract(body, '\tIP=([^\t]*)', 1) ELSE regexp_extract(body, ' +IP=([^\t]*)', 1) END AS ip,
    CASE WHEN contains(body, chr(9) || 'RESULT=') THEN regexp_extract(body, '\tRESULT=([^\t]*)', 1) ELSE regexp_extract(body, ' +RESULT=([^\t]*)', 1) END AS result,
    CASE WHEN contains(body, chr(9) || 'APPID=') THEN regexp_extract(body, '\tAPPID=([^\t]*)', 1) ELSE regexp_extract(body, ' +APPID=([^\t]*)', 1) END AS app_id,
    regexp_extract(body, '\tCONTAINERID=([^\t]*)', 1) AS container_id,
    CASE WHEN contains(body, chr(9) || 'TARGET=') THEN regexp_extract(body, '\tTARGET=([^\t]*)', 1) ELSE regexp_extract(body, ' +TARGET=([^\t]*)', 1) END AS target,
    CASE WHEN contains(body, chr(9) || 'DESCRIPTION=') THEN regexp_extract(body, '\tDESCRIPTION=([^\t]*)', 1) ELSE regexp_extract(body, ' +DESCRIPTION=([^\t]*)', 1) END AS description,
    CASE WHEN contains(body, chr(9) || 'PERMISSIONS=') THEN regexp_extract(body, '\tPERMISSIONS=([^\t]*)', 1) ELSE regexp_extract(body, ' +PERMISSIONS=([^\t]*)', 1) END AS permissions
  FROM b
),
yarn AS (
  SELECT topic, partition, "offset", CAST(ingest_time AS DATE) AS day, user_name, split_part(line, '|~|', 2) AS log_level,
         CAST(op_time AS TIMESTAMP) AS op_time, operation, ip, result, app_id, container_id, ingest_time,
         target, description, permissions
  FROM k WHERE fields NOT IN (6, 7) AND op_time IS NOT NULL AND user_name <> '' AND operation <> ''
)
"""

YARN_DAILY_COUNTS_SQL = _YARN_CTE + """
SELECT user_name, day AS report_day, log_level, ip, operation, app_id, result, count(*) AS op_count FROM yarn GROUP BY ALL
"""

YARN_FAILED_OPERATIONS_SQL = _YARN_CTE + """
SELECT CAST(op_time AS DATE) AS day, user_name, app_id, operation, count(*) AS failures,
       count(DISTINCT CASE WHEN container_id <> '' THEN container_id END) AS containers
FROM yarn WHERE result = 'FAILURE' GROUP BY 1, 2, 3, 4
"""


def _scoped(cte: str, prefix: str, names=("m", "l", "b", "k", "s", "p")) -> str:
    """A ``WITH`` list's body with its helper names prefixed, so several can share one statement."""
    body = cte.strip()[len("WITH "):]
    for n in names:
        body = re.sub(rf"(^|\n){n} AS \(", rf"\1{prefix}_{n} AS (", body)
        body = re.sub(rf"FROM {n}\b", f"FROM {prefix}_{n}", body)
    return body


# Records of all three kinds in one relation, each restated independently above.
_ALL_CTE = (
    "WITH "
    + ",\n".join(_scoped(c, p) for c, p in ((_HDFS_CTE, "h"), (_HIVE_CTE, "v"), (_YARN_CTE, "y")))
    + """,
recs AS (
  SELECT 'hdfs' AS kind, topic, partition, "offset", day, user_name, op_time, ip, ingest_time FROM hdfs
  UNION ALL SELECT 'hive', topic, partition, "offset", day, user_name, op_time, ip, ingest_time FROM hive
  UNION ALL SELECT 'yarn', topic, partition, "offset", day, user_name, op_time, ip, ingest_time FROM yarn
)
"""
)

HOURLY_ACTIVITY_COUNTS_SQL = _ALL_CTE + """
SELECT kind, date_trunc('hour', op_time) AS hour, count(*) AS records, count(DISTINCT user_name) AS users FROM recs GROUP BY 1, 2
"""

USER_DAILY_ACTIVITY_SQL = (
    _ALL_CTE.rstrip()
    + ",\n"
    + _scoped(service_jobs._CALLS_CTE, "c")
    + """
, u AS (SELECT user_name, CAST(op_time AS DATE) AS day, kind FROM recs
        UNION ALL SELECT user_name, day, 'service' FROM calls)
SELECT user_name, day, count(*) FILTER (WHERE kind = 'hdfs') AS hdfs_records,
       count(*) FILTER (WHERE kind = 'hive') AS hive_records, count(*) FILTER (WHERE kind = 'yarn') AS yarn_records,
       count(*) FILTER (WHERE kind = 'service') AS service_calls
FROM u GROUP BY 1, 2
"""
)

TOP_USERS_PER_DAY_SQL = _ALL_CTE + """
, c AS (SELECT CAST(op_time AS DATE) AS day, user_name, count(*) AS records FROM recs GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY records DESC, user_name) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, user_name, records FROM r WHERE rk <= 10
"""

USER_FIRST_SEEN_SQL = _ALL_CTE + """
SELECT user_name, min(op_time) AS first_time, arg_min(kind, (op_time, kind)) AS first_kind,
       count(DISTINCT kind) AS kinds, count(*) AS records
FROM recs GROUP BY user_name
"""

USER_IP_FANOUT_SQL = _ALL_CTE + """
, c AS (SELECT user_name, ip, count(*) AS n FROM recs WHERE ip <> '' GROUP BY 1, 2)
SELECT user_name, count(*) AS addresses, CAST(sum(n) AS BIGINT) AS records, arg_min(ip, (-n, ip)) AS top_address
FROM c GROUP BY user_name
"""

HEAVY_HITTER_USERS_APPROX_SQL = _ALL_CTE + """
, c AS (SELECT user_name, count(*) AS records FROM recs GROUP BY user_name)
SELECT user_name, records FROM c WHERE records >= 0.01 * (SELECT count(*) FROM recs)
"""

STREAM_LATE_RECORDS_SQL = _ALL_CTE + """
SELECT topic, CAST(op_time AS DATE) AS event_day, day AS ingest_day, count(*) AS records
FROM recs WHERE CAST(op_time AS DATE) < day GROUP BY 1, 2, 3
"""

USER_SESSIONS_SQL = _ALL_CTE + """
, o AS (SELECT *, CASE WHEN lag(op_time) OVER w IS NULL OR op_time - lag(op_time) OVER w > INTERVAL 30 MINUTE
                       THEN 1 ELSE 0 END AS new_session
        FROM recs WINDOW w AS (PARTITION BY user_name ORDER BY op_time)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY op_time ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_name, min(op_time) AS session_start, max(op_time) AS session_end, count(*) AS records,
       count(DISTINCT kind) AS kinds
FROM s GROUP BY user_name, sid
"""

USER_ACTIVITY_SEQUENCE_SQL = _ALL_CTE + """
SELECT topic, partition, "offset", user_name, op_time,
       row_number() OVER w AS seq,
       epoch_us(op_time) / 1e6 - epoch_us(lag(op_time) OVER w) / 1e6 AS gap_seconds
FROM recs WINDOW w AS (PARTITION BY user_name ORDER BY op_time, topic, partition, "offset")
"""

_USER_OF = """CASE WHEN contains({p}, '@') THEN CASE WHEN contains({p}, '/') THEN split_part({p}, '/', 1)
                   ELSE split_part({p}, '@', 1) END ELSE {p} END"""

NORMALIZE_PRINCIPALS_SQL = _ALL_CTE + """
, p AS (SELECT split_part(ugi, ' ', 1) AS principal FROM hdfs UNION ALL SELECT split_part(ugi, ' ', 1) FROM hive)
SELECT principal, """ + _USER_OF.format(p="principal") + """ AS user_name, count(*) AS records FROM p GROUP BY principal
"""

PROXY_ACCESS_REPORT_SQL = _HDFS_CTE + """
, x AS (SELECT *, split_part(split_part(ugi, ' via ', 2), ' ', 1) AS proxy FROM hdfs WHERE contains(ugi, ' via '))
SELECT CAST(op_time AS DATE) AS day, user_name, """ + _USER_OF.format(p="proxy") + """ AS proxy_user, count(*) AS records
FROM x GROUP BY 1, 2, 3
"""

INGEST_LAG_STATS_SQL = _ALL_CTE + """
, g AS (SELECT *, (epoch_us(ingest_time) - epoch_us(op_time)) / 1e6 AS lag FROM recs)
SELECT topic, CAST(ingest_time AS DATE) AS day, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_records,
       max(lag) AS max_lag_seconds
FROM g GROUP BY 1, 2
"""

YARN_APP_LIFECYCLE_SQL = _YARN_CTE + """
SELECT app_id, arg_min(user_name, (op_time, user_name)) AS user_name, min(op_time) AS first_time,
       max(op_time) AS last_time, count(*) AS records,
       arg_max(substr(operation, 24), (op_time, substr(operation, 24)))
         FILTER (WHERE starts_with(operation, 'Application Finished - ')) AS finish_status
FROM yarn WHERE app_id <> '' GROUP BY app_id
"""

_REJECTS_CTE = _ALL_CTE + """
, rj AS (
  SELECT topic, partition, "offset", 'hdfs' AS kind, value AS raw_line,
         CASE WHEN op_time IS NULL THEN 'bad_time' ELSE 'missing_field' END AS reason, CAST(ingest_time AS DATE) AS day
  FROM h_k WHERE op_time IS NULL OR ugi = '' OR cmd = ''
  UNION ALL
  SELECT topic, partition, "offset", 'hive', value, CASE WHEN op_time IS NULL THEN 'bad_time' ELSE 'missing_field' END,
         CAST(ingest_time AS DATE)
  FROM v_k WHERE op_time IS NULL OR ugi = '' OR cmd = ''
  UNION ALL
  SELECT topic, partition, "offset", 'yarn', value, CASE WHEN op_time IS NULL THEN 'bad_time' ELSE 'missing_field' END,
         CAST(ingest_time AS DATE)
  FROM y_k WHERE fields NOT IN (6, 7) AND (op_time IS NULL OR user_name = '' OR operation = '')
  UNION ALL
  SELECT topic, partition, "offset", replace(topic, 'audit.', ''), '', 'bad_time', CAST(ingest_time AS DATE)
  FROM (SELECT * FROM h_m UNION ALL SELECT * FROM v_m UNION ALL SELECT * FROM y_m) WHERE value IS NULL
)
"""

INGEST_REJECTS_SQL = _REJECTS_CTE + """
SELECT topic, partition, "offset", kind, raw_line, reason FROM rj
"""

AUDIT_STREAM_INGEST_SQL = _REJECTS_CTE + """
, o AS (
  SELECT topic, day, 'stored' AS outcome FROM recs
  UNION ALL SELECT topic, day, 'rejected' FROM rj
  UNION ALL SELECT topic, CAST(ingest_time AS DATE), 'skipped' FROM y_k WHERE fields IN (6, 7)
)
SELECT topic, day, outcome, count(*) AS messages FROM o GROUP BY 1, 2, 3
"""

# Stored records of each kind, as the ingest writes them.
INGEST_HDFS_AUDIT_SQL = _HDFS_CTE + """
SELECT topic, partition, "offset", day, user_name, op_time, allowed, cmd, ip, src, dst, perm, proto FROM hdfs
"""

INGEST_HIVE_AUDIT_SQL = _HIVE_CTE + """
SELECT topic, partition, "offset", day, user_name, op_time, log_level, ip, cmd, db, pattern, table_name FROM hive
"""

INGEST_YARN_AUDIT_SQL = _YARN_CTE + """
SELECT topic, partition, "offset", day, user_name, log_level, op_time, operation, ip, target, result, description,
       permissions, app_id, container_id FROM yarn
"""

SCAN_DAY_SQL = _HDFS_CTE + """
SELECT topic, partition, "offset", day, user_name, op_time, allowed, cmd, ip, src, dst, perm, proto
FROM hdfs WHERE day = DATE '2026-02-16'
"""

YARN_EVENT_DAY_MERGE_SQL = _YARN_CTE + """
SELECT user_name, CAST(op_time AS DATE) AS report_day, log_level, ip, operation, app_id, result, count(*) AS op_count
FROM yarn GROUP BY ALL
"""

STREAM_USER_DAILY_UPSERT_SQL = _ALL_CTE + """
SELECT user_name, CAST(op_time AS DATE) AS day, count(*) FILTER (WHERE kind = 'hdfs') AS hdfs_records,
       count(*) FILTER (WHERE kind = 'hive') AS hive_records, count(*) FILTER (WHERE kind = 'yarn') AS yarn_records
FROM recs GROUP BY 1, 2
"""

ALIAS_UNION_SQL = _ALL_CTE + """
SELECT 'hdfs' AS kind, topic, partition, "offset", day, user_name, op_time, ip, NULL::VARCHAR AS log_level, allowed, cmd,
       src, dst, perm, proto, NULL::VARCHAR AS db, NULL::VARCHAR AS pattern, NULL::VARCHAR AS table_name,
       NULL::VARCHAR AS operation, NULL::VARCHAR AS target, NULL::VARCHAR AS result, NULL::VARCHAR AS description,
       NULL::VARCHAR AS permissions, NULL::VARCHAR AS app_id, NULL::VARCHAR AS container_id FROM hdfs
UNION ALL
SELECT 'hive', topic, partition, "offset", day, user_name, op_time, ip, log_level, NULL, cmd, NULL, NULL, NULL, NULL,
       db, pattern, table_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM hive
UNION ALL
SELECT 'yarn', topic, partition, "offset", day, user_name, op_time, ip, log_level, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, operation, target, result, description, permissions, app_id, container_id FROM yarn
"""

# Stored records of one day per topic (compaction and re-ingest leave them unchanged).
_DAY_RECORDS = _ALL_CTE + """
, d AS (SELECT topic, count(*) AS n FROM recs WHERE day = DATE '2026-02-16' GROUP BY topic)
"""

COMPACT_CLOSED_DAY_SQL = _DAY_RECORDS + """
SELECT topic, DATE '2026-02-16' AS day, n AS records_before, n AS records_after FROM d
"""

REINGEST_DAY_SQL = _DAY_RECORDS + """
SELECT topic, DATE '2026-02-16' AS day, n AS records FROM d
"""

DAILY_REPORT_RUN_SQL = _ALL_CTE + """
, hr AS (SELECT count(*) AS n FROM hive WHERE day = DATE '2026-02-16' GROUP BY user_name, log_level, ip, cmd, db, table_name),
yr AS (SELECT count(*) AS n FROM yarn WHERE day = DATE '2026-02-16' GROUP BY user_name, log_level, ip, operation, app_id, result)
SELECT 'hive' AS report, DATE '2026-02-16' AS report_day, count(*) AS groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS records FROM hr
UNION ALL
SELECT 'yarn', DATE '2026-02-16', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM yr
"""
