"""Column-level building blocks shared by the jobs (all built-in Spark expressions)."""

from auditlake.functions.columns import (
    day_key,
    hour_of,
    kv_value,
    normalize_principal,
    parse_ntz,
    parse_yyyymmdd,
    rtrim_ws,
    seconds_between,
)

__all__ = ["day_key", "hour_of", "kv_value", "normalize_principal", "parse_ntz", "parse_yyyymmdd", "rtrim_ws", "seconds_between"]
