"""auditlake: cluster audit-log and activity-stream analytics on Spark.

Raw HDFS, Hive-metastore and YARN audit lines become typed, day-partitioned
tables (batch or Structured Streaming); daily activity reports, backfills and
user analytics are built from them; service-call records can be searched by
exact field values over a range of days; and page-popularity totals are kept
up to date from a page-event stream.

Every job is a DataFrame -> DataFrame function built from Spark's built-in
column expressions, so Catalyst can prune columns, push filters into the
Parquet scans and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
