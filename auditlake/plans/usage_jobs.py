"""Jobs on how the cluster is used: who used which tables and files and how, when services failed, and what one user did."""

from __future__ import annotations

import secrets

from auditlake.operators import bulk_reads, live_files, outages, pseudonyms, timeline, warehouse
from auditlake.operators.audit_parse import audit_records
from auditlake.operators.service_calls import load_service_calls
from auditlake.plans import audit_jobs, service_jobs, store_jobs
from auditlake.session import new_workspace
from auditlake.sources.tables import read_table

DEFAULT_USER, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY = "etl_batch", "2026-02-16", "2026-02-22"


def _records(spark, tables_dir, kind, columns=None):
    return audit_records(read_table(spark, tables_dir, "audit_messages"), kind, columns=columns)


def _both_sides(spark, tables_dir):
    hdfs = _records(spark, tables_dir, "hdfs", ["user_name", "op_time", "allowed", "cmd", "src"])
    return hdfs, _records(spark, tables_dir, "hive", ["user_name", "op_time", "cmd", "db", "table_name"])


def warehouse_direct_reads(spark, tables_dir):
    """Reads of Hive tables' files that the metastore's log does not show, per day, user and table."""
    return warehouse.direct_reads(*_both_sides(spark, tables_dir))


def idle_hive_tables(spark, tables_dir):
    """When each Hive table was last used, through the metastore or its files."""
    return warehouse.idle_tables(*_both_sides(spark, tables_dir))


def service_outages(spark, tables_dir):
    """Stretches of at least three failed calls in a row, per service."""
    return outages.service_outages(load_service_calls(read_table(spark, tables_dir, "service_call_lines")))


def user_investigation_timeline(spark, tables_dir, user_name: str = DEFAULT_USER, first_day: str = DEFAULT_FIRST_DAY, last_day: str = DEFAULT_LAST_DAY):
    """One user's records and calls of up to seven days in the order they happened."""
    records = [_records(spark, tables_dir, kind) for kind in ("hdfs", "hive", "yarn")]
    calls = load_service_calls(read_table(spark, tables_dir, "service_call_lines"))
    return timeline.user_timeline(*records, calls, user_name, first_day, last_day)


def table_rights_in_use(spark, tables_dir):
    """Whether and when each user read, wrote or managed each Hive table."""
    hdfs = _records(spark, tables_dir, "hdfs", ["user_name", "op_time", "allowed", "cmd", "src", "dst"])
    return warehouse.rights_in_use(hdfs, _records(spark, tables_dir, "hive", ["user_name", "op_time", "cmd", "db", "table_name"]))


def hive_table_lineage(spark, tables_dir):
    """Which tables seem to be built from which others."""
    return warehouse.table_lineage(_records(spark, tables_dir, "hdfs", ["user_name", "op_time", "allowed", "cmd", "src", "dst"]))


def user_bulk_read_peaks(spark, tables_dir):
    """The most different files that each user read within an hour, per day."""
    return bulk_reads.read_peaks(_records(spark, tables_dir, "hdfs", ["user_name", "op_time", "allowed", "cmd", "src"]))


def hdfs_live_files(spark, tables_dir):
    """The files that exist after all logged creations, renames and deletions."""
    return live_files.live_files(_records(spark, tables_dir, "hdfs", ["user_name", "op_time", "allowed", "cmd", "src", "dst"]))


def shareable_audit_copy(spark, tables_dir, secret: str | None = None):
    """Write a copy of all stored records without users and addresses; returns the copy.

    Keep one ``secret`` to give later copies the same pseudonyms. Without one, a new one is drawn and forgotten.
    """
    out = new_workspace(spark, "shareable-copy")
    by = ["kind", "day"]
    copy = pseudonyms.pseudonymised(store_jobs.alias_union(spark, tables_dir), secret or secrets.token_hex(32), written_by=by)
    copy.write.partitionBy(*by).parquet(out)
    return spark.read.schema(copy.schema).parquet(out).select(*copy.columns)


# ---- expected results as DuckDB SQL (input tables registered as views) ------------

_FILES_CTE = audit_jobs._ALL_CTE.rstrip() + r""",
files AS (SELECT *, regexp_extract(src, '^/warehouse/managed/([^/]+)\.db/([^/]+)(/|$)', 1) AS file_db,
                 regexp_extract(src, '^/warehouse/managed/([^/]+)\.db/([^/]+)(/|$)', 2) AS file_table FROM hdfs WHERE allowed)
"""

WAREHOUSE_DIRECT_READS_SQL = _FILES_CTE + """
SELECT CAST(op_time AS DATE) AS day, user_name, file_db AS db, file_table AS table_name, count(*) AS reads, count(DISTINCT src) AS files, min(op_time) AS first_time
FROM files f
WHERE cmd = 'open' AND file_table <> '' AND NOT EXISTS (
  SELECT 1 FROM hive h WHERE h.user_name = f.user_name AND h.db = f.file_db AND h.table_name = f.file_table AND h.op_time <= f.op_time)
GROUP BY 1, 2, 3, 4
"""

IDLE_HIVE_TABLES_SQL = _FILES_CTE + """,
a AS (SELECT db, table_name, max(op_time) AS t,
             max(op_time) FILTER (WHERE starts_with(cmd, 'create_table')) AS made, max(op_time) FILTER (WHERE starts_with(cmd, 'drop_table')) AS gone
      FROM hive WHERE db <> '' AND table_name <> '' GROUP BY 1, 2),
b AS (SELECT file_db AS db, file_table AS table_name, max(op_time) AS t FROM files WHERE file_table <> '' GROUP BY 1, 2),
n AS (SELECT max(op_time) AS newest FROM (SELECT op_time FROM hdfs UNION ALL SELECT op_time FROM hive))
SELECT db, table_name, a.t AS last_metastore_time, b.t AS last_file_time,
       CAST(CAST(newest AS DATE) - CAST(greatest(a.t, b.t) AS DATE) AS INTEGER) AS idle_days,
       gone IS NOT NULL AND (made IS NULL OR gone >= made) AS dropped
FROM a FULL JOIN b USING (db, table_name), n
"""

SERVICE_OUTAGES_SQL = service_jobs._CALLS_CTE.rstrip() + """,
judged AS (SELECT *, lower(trim(result)) = 'ok' AS ok FROM calls),
counted AS (SELECT *, coalesce(sum(ok::INT) OVER (PARTITION BY service_name ORDER BY op_time, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g FROM judged),
stretches AS (SELECT service_name, g, min(op_time) FILTER (WHERE NOT ok) AS first_failure, max(op_time) FILTER (WHERE NOT ok) AS last_failure,
             min(op_time) FILTER (WHERE ok) AS recovered_at, count(*) FILTER (WHERE NOT ok) AS failed_calls, count(DISTINCT user_name) FILTER (WHERE NOT ok) AS users
      FROM counted GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT ok) >= 3)
SELECT service_name, row_number() OVER (PARTITION BY service_name ORDER BY g) AS outage_no, first_failure, last_failure, recovered_at, failed_calls, users FROM stretches
"""

USER_INVESTIGATION_TIMELINE_SQL = audit_jobs._ALL_CTE.rstrip() + ",\n" + audit_jobs._scoped(service_jobs._CALLS_CTE, "c") + """,
t AS (
  SELECT user_name, op_time, topic AS log_name, partition, "offset" AS position, ip, cmd AS action, src AS object,
         CASE WHEN allowed THEN 'allowed' WHEN NOT allowed THEN 'denied' ELSE '' END AS outcome FROM hdfs
  UNION ALL SELECT user_name, op_time, topic, partition, "offset", ip, cmd, concat_ws('.', nullif(db, ''), nullif(table_name, '')), '' FROM hive
  UNION ALL SELECT user_name, op_time, topic, partition, "offset", ip, operation, app_id, result FROM yarn
  UNION ALL SELECT user_name, op_time, file_name, NULL, line_no, ip, service_name, '', result FROM calls)
SELECT row_number() OVER (ORDER BY op_time, log_name, partition, position) AS seq, op_time, log_name, partition, position, ip, action, object, outcome
FROM t WHERE user_name = 'etl_batch' AND CAST(op_time AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-02-22'
"""

REFILE_LATE_RECORDS_SQL = audit_jobs._ALL_CTE.rstrip() + """,
x AS (SELECT topic, day, CAST(op_time AS DATE) AS event_day FROM hdfs UNION ALL SELECT topic, day, CAST(op_time AS DATE) FROM hive
      UNION ALL SELECT topic, day, CAST(op_time AS DATE) FROM yarn),
b AS (SELECT topic, day, count(*) AS n, count(*) FILTER (WHERE event_day <> day) AS gone FROM x GROUP BY 1, 2),
a AS (SELECT topic, event_day AS day, count(*) AS n, count(*) FILTER (WHERE event_day <> x.day) AS came FROM x GROUP BY 1, 2)
SELECT topic, day, coalesce(b.n, 0) AS records_before, coalesce(came, 0) AS moved_in, coalesce(gone, 0) AS moved_out, coalesce(a.n, 0) AS records_after
FROM b FULL JOIN a USING (topic, day)
"""

TABLE_RIGHTS_IN_USE_SQL = audit_jobs._ALL_CTE.rstrip() + r""",
f AS (SELECT *, regexp_extract(src, '^/warehouse/managed/([^/]+)\.db/([^/]+)(/|$)', ['db', 'table_name', 'rest']) AS s,
             regexp_extract(dst, '^/warehouse/managed/([^/]+)\.db/([^/]+)(/|$)', ['db', 'table_name', 'rest']) AS d FROM hdfs WHERE allowed),
u AS (SELECT user_name, s.db AS db, s.table_name AS table_name, CASE WHEN cmd = 'open' THEN 'read' ELSE 'write' END AS access_right, op_time
      FROM f WHERE cmd IN ('open', 'create', 'append', 'delete', 'rename') AND s.table_name <> ''
      UNION ALL SELECT user_name, d.db, d.table_name, 'write', op_time FROM f
      WHERE cmd = 'rename' AND d.table_name <> '' AND (d.db, d.table_name) <> (s.db, s.table_name)
      UNION ALL SELECT user_name, db, table_name, 'manage', op_time FROM hive
      WHERE db <> '' AND table_name <> '' AND regexp_matches(cmd, '^(create|drop|alter)_table'))
SELECT user_name, db, table_name, access_right, count(*) AS uses, max(op_time) AS last_time FROM u GROUP BY 1, 2, 3, 4
"""

HIVE_TABLE_LINEAGE_SQL = audit_jobs._ALL_CTE.rstrip() + r""",
f AS (SELECT *, regexp_extract(CASE WHEN cmd = 'rename' THEN dst ELSE src END, '^/warehouse/managed/([^/]+)\.db/([^/]+)(/|$)', ['db', 'table_name', 'rest']) AS t
      FROM hdfs WHERE allowed),
p AS (SELECT DISTINCT r.t.db AS source_db, r.t.table_name AS source_table, w.t.db AS target_db, w.t.table_name AS target_table,
             w.topic, w.partition, w."offset", w.user_name, w.op_time
      FROM f w JOIN f r ON r.user_name = w.user_name AND r.op_time BETWEEN w.op_time - INTERVAL 30 MINUTE AND w.op_time
      WHERE w.cmd IN ('create', 'append', 'rename') AND r.cmd = 'open' AND w.t.table_name <> '' AND r.t.table_name <> ''
        AND (r.t.db, r.t.table_name) <> (w.t.db, w.t.table_name))
SELECT source_db, source_table, target_db, target_table, count(*) AS writes, count(DISTINCT user_name) AS users, min(op_time) AS first_time, max(op_time) AS last_time
FROM p GROUP BY 1, 2, 3, 4
"""

USER_BULK_READ_PEAKS_SQL = audit_jobs._ALL_CTE.rstrip() + """,
o AS (SELECT user_name, op_time, src FROM hdfs WHERE allowed AND cmd = 'open'),
w AS (SELECT s.user_name, s.op_time AS window_start, count(DISTINCT src) AS files, count(*) AS reads
      FROM (SELECT DISTINCT user_name, op_time FROM o) s JOIN o ON o.user_name = s.user_name AND o.op_time >= s.op_time AND o.op_time < s.op_time + INTERVAL 60 MINUTE
      GROUP BY 1, 2)
SELECT user_name, CAST(window_start AS DATE) AS day, window_start, files, reads FROM w
QUALIFY row_number() OVER (PARTITION BY user_name, CAST(window_start AS DATE) ORDER BY files DESC, window_start) = 1
"""
