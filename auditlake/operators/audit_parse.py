"""Raw audit lines -> typed HDFS, Hive and YARN records, plus a reject table.

One function per log kind turns a DataFrame of messages (``topic, partition,
offset, ingest_time, value``) into the kind's record columns together with an
``outcome`` ('stored', 'rejected' or 'skipped') and a reject ``reason``. The
same expressions serve batch jobs and streaming micro-batches. Values are
extracted by key, never by token position, so header width, extra spaces and
unusual commands do not shift fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.columns import cut_at, kv_value, normalize_principal, parse_ntz, rtrim_ws, value_after
from auditlake.schemas import MESSAGE_KEY, RECORD_SCHEMAS

# Topic of each audit log kind.
KIND_TOPICS = {"hdfs": "audit.hdfs", "hive": "audit.hive", "yarn": "audit.yarn"}
TOPIC_KINDS = {topic: kind for kind, topic in KIND_TOPICS.items()}

STORED, REJECTED, SKIPPED = "stored", "rejected", "skipped"
BAD_TIME, MISSING_FIELD = "bad_time", "missing_field"

# YARN lines with exactly this many tab-separated fields are skipped by default.
DEFAULT_YARN_SKIP_FIELD_COUNTS = (6, 7)


def kind_of_topic(topic: Column) -> Column:
    expr = F.lit(None).cast("string")
    for t, kind in TOPIC_KINDS.items():
        expr = F.when(topic == t, F.lit(kind)).otherwise(expr)
    return expr


def _outcome(op_time: Column, missing: Column, skipped: Column | None = None) -> tuple[Column, Column]:
    reason = F.when(op_time.isNull(), F.lit(BAD_TIME)).when(missing, F.lit(MISSING_FIELD))
    outcome = F.when(reason.isNull(), F.lit(STORED)).otherwise(F.lit(REJECTED))
    if skipped is not None:
        outcome = F.when(skipped, F.lit(SKIPPED)).otherwise(outcome)
        reason = F.when(skipped, F.lit(None).cast("string")).otherwise(reason)
    return outcome, reason


def _first_word(col: Column) -> Column:
    return F.substring_index(col, " ", 1)


# Parsing runs in three projections. Stage 1 computes the trimmed line and a
# key-value body once per row as real columns; stage 2 extracts raw fields
# from those columns; stage 3 derives user names and outcomes. Spark keeps a
# non-trivial column that is used more than once as its own projection rather
# than copying its expression into every consumer, so no text work is repeated.

def _line() -> Column:
    return F.col("_line")


def _body() -> Column:
    return F.col("_body")


def _tabbed_pairs(line: Column) -> Column:
    """The line with the first tab piece reduced to the text after its last space, a tab before every piece."""
    first = F.substring_index(line, "\t", 1)
    rest = F.substr(line, F.length(first) + 1)
    return F.concat(F.lit("\t"), F.substring_index(first, " ", -1), rest)


def _yarn_body(line: Column) -> Column:
    """The key-value body after the third ``|~|``, with a tab before every value boundary.

    Values end at a tab, at ``CONTAINERID=`` or at spaces followed by
    ``RESULT=``; those boundaries become tabs, so each value is then read by a
    literal search up to the next tab.
    """
    body = F.coalesce(F.regexp_extract(line, r"(?s)^(?>.*?\|~\|){3}(.*+)", 1), F.lit(""))
    # Few lines have spaces before this key; the others are not searched with a pattern.
    body = F.when(body.contains(" RESULT="), F.regexp_replace(body, " +RESULT=", "\tRESULT=")).otherwise(body)
    body = F.replace(body, F.lit("CONTAINERID="), F.lit("\tCONTAINERID="))
    return F.concat(F.lit("\t"), body)


def stage1(kind: str, value: Column) -> dict[str, Column]:
    """Trimmed line and key-value body of one kind's line."""
    line = rtrim_ws(value)
    if kind == "hdfs":
        body = _tabbed_pairs(line)
    elif kind == "hive":
        body = F.concat(F.lit("\t"), line)
    elif kind == "yarn":
        body = _yarn_body(line)
    else:
        raise ValueError(f"unknown audit kind {kind!r}")
    return {"_line": line, "_body": body}


def _hive_key_or_attr(key: str, attr: str) -> Column:
    return F.when(_line().contains(f"{key}="), value_after(_line(), f"{key}=", " \t")).otherwise(
        value_after(_line(), f"{attr}:", ",)")
    )


YARN_KEYS = ["USER", "IP", "OPERATION", "TARGET", "RESULT", "DESCRIPTION", "PERMISSIONS", "APPID", "CONTAINERID"]
YARN_FIELD_OF_KEY = {
    "USER": "user_name", "IP": "ip", "OPERATION": "operation", "TARGET": "target", "RESULT": "result",
    "DESCRIPTION": "description", "PERMISSIONS": "permissions", "APPID": "app_id", "CONTAINERID": "container_id",
}


def _yarn_value(key: str) -> Column:
    # A key normally starts a tab piece; one that follows spaces is rare and found by regex.
    return (
        F.when(_body().contains(f"\t{key}="), kv_value(_body(), key))
        .when(_body().contains(f"{key}="), F.regexp_extract(_body(), f" +{key}=([^\t]*)", 1))
        .otherwise(F.lit(""))
    )


def stage2(kind: str, value: Column, yarn_skip_field_counts=DEFAULT_YARN_SKIP_FIELD_COUNTS) -> dict[str, Column]:
    """Raw fields of one kind from the stage-1 columns ``_line`` and ``_body``.

    HDFS: each ``k=v`` tab piece gives key ``k`` the value ``v`` (everything
    after the first '=', so ``src=/t/dt=1/f`` keeps its whole path); in the
    first piece the pair is the text after its last space.

    Hive: ``cmd`` runs from ``cmd=`` to a tab, `` db=`` or `` Table(``;
    ``db``/``table_name`` come from ``db=``/``tbl=`` or, for object commands,
    ``dbName:``/``tableName:``; ``pattern`` from ``pat=``.

    YARN: header pieces are separated by ``|~|``; each ``KEY=`` value runs to the
    next tab, ``CONTAINERID=``, spaces followed by ``RESULT=`` or the end, inner
    spaces kept. Lines with exactly ``yarn_skip_field_counts`` tab fields (after
    trailing tabs are removed) are skipped; pass ``()`` to keep every line.
    """
    if kind == "hdfs":
        allowed = kv_value(_body(), "allowed")
        return {
            "ugi": kv_value(_body(), "ugi"),
            "op_time": parse_ntz(F.substring(_line(), 1, 19), "yyyy-MM-dd HH:mm:ss"),
            "allowed": F.when(allowed == "true", F.lit(True)).when(allowed == "false", F.lit(False)),
            "cmd": kv_value(_body(), "cmd"),
            "ip": F.regexp_replace(kv_value(_body(), "ip"), "^/", ""),
            "src": kv_value(_body(), "src"),
            "dst": kv_value(_body(), "dst"),
            "perm": kv_value(_body(), "perm"),
            "proto": kv_value(_body(), "proto"),
            "_skipped": F.lit(False),
        }
    if kind == "hive":
        return {
            "ugi": value_after(_line(), "ugi=", "\t"),
            "op_time": parse_ntz(F.substring(_line(), 1, 19), "yyyy-MM-dd HH:mm:ss"),
            "log_level": F.split_part(_line(), F.lit(" "), F.lit(3)),
            "ip": F.regexp_replace(kv_value(_body(), "ip"), "^/", ""),
            "cmd": cut_at(kv_value(_body(), "cmd"), " db=", " Table("),
            "db": _hive_key_or_attr("db", "dbName"),
            "pattern": value_after(_line(), "pat=", " \t"),
            "table_name": _hive_key_or_attr("tbl", "tableName"),
            "_skipped": F.lit(False),
        }
    no_trailing_tabs = F.rtrim(value, F.lit("\t"))
    fields = F.length(no_trailing_tabs) - F.length(F.replace(no_trailing_tabs, F.lit("\t"), F.lit(""))) + 1
    skipped = fields.isin(*yarn_skip_field_counts) if yarn_skip_field_counts else F.lit(False)
    out = {YARN_FIELD_OF_KEY[k]: _yarn_value(k) for k in YARN_KEYS}
    out["op_time"] = parse_ntz(F.substring_index(_line(), "|~|", 1), "yy/MM/dd HH:mm:ss")
    out["log_level"] = F.split_part(_line(), F.lit("|~|"), F.lit(2))
    out["_skipped"] = F.coalesce(skipped, F.lit(False))
    return out


def stage3(kind: str) -> dict[str, Column]:
    """User name and outcome from the stage-2 columns."""
    if kind == "yarn":
        user = F.col("user_name")
        missing = (user == "") | (F.col("operation") == "")
    else:
        user = normalize_principal(_first_word(F.col("ugi")))
        missing = (F.col("ugi") == "") | (F.col("cmd") == "")
    outcome, reason = _outcome(F.col("op_time"), missing, F.col("_skipped"))
    null_value = F.col("value").isNull()
    return {
        "user_name": user,
        "outcome": F.when(null_value, F.lit(REJECTED)).otherwise(outcome),
        "reason": F.when(null_value, F.lit(BAD_TIME)).otherwise(reason),
    }


def kind_columns(kind: str) -> list[str]:
    """Parsed columns of a kind, in stored order, plus ``ugi`` for HDFS and Hive."""
    cols = [c for c in record_columns(kind) if c not in MESSAGE_KEY and c != "day"]
    return cols + (["ugi"] if kind in ("hdfs", "hive") else [])


def keep_outcomes(parsed: DataFrame, outcomes) -> DataFrame:
    """Rows of a parsed frame with one of ``outcomes``, filtered after the parse.

    Catalyst would otherwise push the outcome filter below the parsing
    projections, copying the whole parse expression into the filter and
    evaluating it twice per row. A partition-id column (non-deterministic, so
    filters are not pushed through the projection that makes it) keeps the
    filter above the parse; it measured 2.5-3x faster.
    """
    if outcomes is None:
        return parsed
    return (
        parsed.withColumn("_pid", F.spark_partition_id())
        .where(F.col("outcome").isin(*outcomes) & (F.col("_pid") >= 0))
        .drop("_pid")
    )


def parse_audit(
    messages: DataFrame, kind: str, yarn_skip_field_counts=DEFAULT_YARN_SKIP_FIELD_COUNTS, outcomes=None
) -> DataFrame:
    """Parse the messages of one kind's topic.

    Returns the message position, ``ingest_time``, ``day`` (date of arrival),
    the kind's record fields, ``ugi`` (HDFS and Hive), ``raw_line`` and
    ``outcome``/``reason``; with ``outcomes``, only rows with those outcomes.
    A ``day`` that the messages have already is kept.
    Only this kind's topic is read; the topic filter reaches the Parquet scan.
    """
    msgs = messages.where(F.col("topic") == KIND_TOPICS[kind])
    if "day" not in msgs.columns:
        msgs = msgs.withColumn("day", F.to_date("ingest_time"))
    keep = [*MESSAGE_KEY, "ingest_time", "day", "value"]
    s1 = msgs.select(*keep, *[c.alias(n) for n, c in stage1(kind, F.col("value")).items()])
    s2 = s1.select(*keep, *[c.alias(n) for n, c in stage2(kind, F.col("value"), yarn_skip_field_counts).items()])
    s3 = s2.withColumns(stage3(kind))
    parsed = s3.select(
        *MESSAGE_KEY,
        "ingest_time",
        "day",
        *kind_columns(kind),
        "outcome",
        "reason",
        F.coalesce(F.col("value"), F.lit("")).alias("raw_line"),
    )
    return keep_outcomes(parsed, outcomes)


def record_columns(kind: str) -> list[str]:
    return [f.name for f in RECORD_SCHEMAS[kind].fields]


def audit_records(
    messages: DataFrame,
    kind: str,
    extra: tuple[str, ...] = (),
    distinct: bool = True,
    yarn_skip_field_counts=DEFAULT_YARN_SKIP_FIELD_COUNTS,
    columns=None,
) -> DataFrame:
    """Stored records of one kind: parsed lines, one per distinct message.

    ``columns`` limits the record fields to those a job reads (the message
    position is always kept); ``extra`` may add ``ugi``, ``ingest_time`` or
    ``raw_line``. Copies of one message are identical rows, so ``distinct``
    over columns that include the message position keeps exactly one: a hash
    aggregate with a map-side combine, cheaper than ``dropDuplicates``'s
    sort-based ``first()``. Lines are parsed where they are read; only the
    selected fields are parsed and cross the shuffle.
    """
    parsed = parse_audit(messages, kind, yarn_skip_field_counts, outcomes=(STORED,))
    wanted = record_columns(kind) if columns is None else [*MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY]]
    out = parsed.select(*wanted, *extra)
    return out.distinct() if distinct else out


def audit_rejects(messages: DataFrame, kinds=("hdfs", "hive", "yarn"), distinct: bool = True) -> DataFrame:
    """Quarantine rows ``topic, partition, offset, kind, raw_line, reason, day`` of the given kinds."""
    parts = [
        parse_audit(messages, kind, outcomes=(REJECTED,))
        .select(*MESSAGE_KEY, F.lit(kind).alias("kind"), "raw_line", "reason", "day")
        for kind in kinds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if distinct else out


COMMON_COLUMNS = ["user_name", "op_time", "ip"]


def parse_any_kind(
    messages: DataFrame, columns=COMMON_COLUMNS, yarn_skip_field_counts=DEFAULT_YARN_SKIP_FIELD_COUNTS, outcomes=None
) -> DataFrame:
    """Parse all three audit topics in one pass over the messages.

    Each stage's columns are a ``CASE`` over the message's kind, so a row runs
    only its own kind's expressions and the table is scanned once, not once
    per kind. A column a kind lacks (``log_level`` for HDFS, say) is null.
    """
    kind = kind_of_topic(F.col("topic"))
    value = F.col("value")
    kinds = list(KIND_TOPICS)

    def by_kind(per_kind: dict[str, dict[str, Column]], names) -> list[Column]:
        cols = []
        for name in names:
            expr = None
            for k in kinds:
                branch = per_kind[k].get(name, F.lit(None))
                expr = F.when(F.col("kind") == k, branch) if expr is None else expr.when(F.col("kind") == k, branch)
            cols.append(expr.alias(name))
        return cols

    keep = [*MESSAGE_KEY, "ingest_time", "value", "kind"]
    base = messages.where(F.col("topic").isin(*TOPIC_KINDS)).withColumn("kind", kind)
    s1 = base.select(*keep, *by_kind({k: stage1(k, value) for k in kinds}, ["_line", "_body"]))
    # Raw fields: yarn's user_name is its USER value; HDFS and Hive derive it from ugi below.
    raw = list(dict.fromkeys(["ugi", "cmd", "operation", "user_name", "_skipped", "op_time", *columns]))
    s2 = s1.select(*keep, *by_kind({k: stage2(k, value, yarn_skip_field_counts) for k in kinds}, raw))
    is_yarn = F.col("kind") == "yarn"
    user = F.when(is_yarn, F.col("user_name")).otherwise(normalize_principal(_first_word(F.col("ugi"))))
    missing = F.when(is_yarn, (F.col("user_name") == "") | (F.col("operation") == "")).otherwise(
        (F.col("ugi") == "") | (F.col("cmd") == "")
    )
    outcome, reason = _outcome(F.col("op_time"), missing, F.col("_skipped"))
    null_value = value.isNull()
    s3 = s2.withColumns(
        {
            "outcome": F.when(null_value, F.lit(REJECTED)).otherwise(outcome),
            "reason": F.when(null_value, F.lit(BAD_TIME)).otherwise(reason),
        }
    ).withColumn("user_name", user)
    parsed = s3.select(
        *MESSAGE_KEY,
        "ingest_time",
        "kind",
        F.to_date("ingest_time").alias("day"),
        *columns,
        "outcome",
        "reason",
        F.coalesce(value, F.lit("")).alias("raw_line"),
    )
    return keep_outcomes(parsed, outcomes)


def all_audit_records(messages: DataFrame, columns=COMMON_COLUMNS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records of all three kinds in one frame: position, ``kind``, ``day`` and ``columns``.

    One scan parses every kind; copies of a message collapse to one row.
    ``extra`` may add ``ingest_time`` or ``raw_line``.
    """
    parsed = parse_any_kind(messages, columns, outcomes=(STORED,))
    return parsed.select(*MESSAGE_KEY, "kind", "day", *columns, *extra).distinct()
