"""A copy of the audit records that names no user and no address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.schemas import MESSAGE_KEY

TEXTS = ["src", "dst", "perm", "description", "permissions"]
# Between the pieces of a text, keeping the separators as pieces of their own.
_BORDER = "(?<=[/: ])|(?=[/: ])"


def pseudonym(value: Column, secret: str, kind: str) -> Column:
    """``<kind>-`` and the HMAC-SHA256 of the kind and the value under ``secret``, in hexadecimal digits."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have at most 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}-"), value).cast("binary")
    return F.concat(F.lit(f"{kind}-"), F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256))


def pseudonymised(records: DataFrame, secret: str, written_by=()) -> DataFrame:
    """``records`` (the union of the audit tables) with pseudonyms for users and addresses.

    User names are also replaced in paths, permissions and descriptions, wherever a whole piece between ``/``, ``:`` and spaces
    is the name of any user of ``records``. One secret gives the same pseudonyms in every run; without it they cannot be computed from names.
    For a copy written by partition, ``written_by`` names the partition columns; few files then hold each partition.
    The secret is part of the query plan, so keep the plans and event logs of this job inside the security team.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    names = records.where("user_name != ''").select(F.col("user_name").alias("piece")).distinct()
    pieces = F.array_distinct(F.flatten(F.array(*(F.split(F.coalesce(c, F.lit("")), "[/: ]") for c in TEXTS))))
    # Few pieces are names, so little is left to gather per record.
    found = records.select(*MESSAGE_KEY, F.explode(pieces).alias("piece")).where("piece != ''").join(names, "piece", "left_semi")
    found = found.groupBy(*MESSAGE_KEY).agg(F.collect_set("piece").alias("_names"))
    user = lambda v: pseudonym(v, secret, "user")
    replaced = lambda c: F.when(F.col("_names").isNull(), F.col(c)).otherwise(
        F.array_join(F.transform(F.split(c, _BORDER), lambda p: F.when(F.array_contains("_names", p), user(p)).otherwise(p)), ""))
    hidden = {c: replaced(c) for c in TEXTS} | {
        "user_name": F.when(F.col("user_name") != "", user(F.col("user_name"))).otherwise(F.col("user_name")),
        "ip": F.when(F.col("ip") != "", pseudonym(F.col("ip"), secret, "address")).otherwise(F.col("ip")),
    }
    marked = records.join(found, MESSAGE_KEY, "left")
    if written_by:
        # Records move to where they are written before they get their pseudonyms, which are much longer than names.
        marked = marked.hint("rebalance", *written_by)
    return marked.withColumns(hidden).select(*records.columns)
