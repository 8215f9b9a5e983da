"""Column expressions used across the parsers and reports.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors; nothing is a Python
UDF. ANSI mode is assumed to be on, so every parse uses a ``try_`` form or a
guard and never raises on bad input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITESPACE = " \t\n\r\x0b\x0c"


def rtrim_ws(col: Column) -> Column:
    """Drop trailing white space (spaces, tabs, CR, LF, VT, FF); plain ``rtrim`` keeps tabs."""
    return F.rtrim(col, F.lit(WHITESPACE))


def value_after(col: Column, marker: str, stops: str) -> Column:
    """What follows the first ``marker`` up to any character of ``stops``; '' when the marker is absent.

    One search finds both ends. The pattern begins with the marker's literal text and cannot backtrack.
    """
    return F.coalesce(F.regexp_extract(col, f"{re.escape(marker)}([^{re.escape(stops)}]*+)", 1), F.lit(""))


def cut_at(col: Column, *stops: str) -> Column:
    """``col`` up to the first occurrence of any of ``stops`` (literal strings)."""
    for stop in stops:
        col = F.substring_index(col, stop, 1)
    return col


def parse_ntz(col: Column, fmt: str) -> Column:
    """Parse text with a datetime pattern into ``timestamp_ntz``; null if it does not read.

    ``try_to_timestamp`` validates the text (impossible dates such as Feb 30 give
    null); the wall-clock value is then read with ``to_timestamp_ntz`` so that no
    session time zone or daylight-saving gap can shift it.
    """
    return F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(col, F.lit(fmt)))


def parse_yyyymmdd(col: Column) -> Column:
    """A ``yyyyMMdd`` day key as a date; null unless it is exactly eight digits of a real date."""
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def day_key(col: Column) -> Column:
    """A date as its ``yyyyMMdd`` bucket key."""
    return F.date_format(col, "yyyyMMdd")


def normalize_principal(principal: Column) -> Column:
    """Reduce a Kerberos-style principal to a user name.

    With '@': the text before the first '/' if there is one, else before the '@'
    (``hive/node1@REALM`` -> ``hive``, ``alice@REALM`` -> ``alice``). Without '@'
    the principal is returned unchanged (``hive/node1`` stays as it is).
    """
    return (
        F.when(
            principal.contains("@"),
            F.when(principal.contains("/"), F.substring_index(principal, "/", 1)).otherwise(
                F.substring_index(principal, "@", 1)
            ),
        ).otherwise(principal)
    )


def kv_value(tabbed: Column, key: str) -> Column:
    """The value of a ``<TAB>key=`` piece up to the next tab, '' when the key is absent.

    ``tabbed`` must have a tab before every piece (the first one included).
    """
    return value_after(tabbed, f"\t{key}=", "\t")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def hour_of(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, staying ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp; building the hour from the
    wall-clock fields keeps the type and involves no time zone.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
