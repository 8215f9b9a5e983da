"""File use on small random logs, against plain loops. All records, users and names are made up for these tests."""

import datetime as dt
import hashlib
import hmac
import random
import re

import pytest

from auditlake.operators.bulk_reads import read_peaks
from auditlake.operators.live_files import live_files
from auditlake.operators.pseudonyms import TEXTS, pseudonymised
from auditlake.operators.warehouse import table_lineage

START = dt.datetime(2026, 2, 3, 22)
HDFS = "op_time timestamp_ntz, partition int, offset long, user_name string, allowed boolean, cmd string, src string, dst string"


def replay(records):
    files = {}
    for at, _, _, user, allowed, cmd, src, dst in sorted(records, key=lambda r: r[:3]):
        if not allowed or not src.startswith("/") or cmd == "rename" and not dst.startswith("/"):
            continue
        here = [p for p in files if p == src or p.startswith(src + "/")]
        if cmd == "create":
            files[src] = (src, user, at, 0)
        elif cmd == "delete":
            for p in here:
                del files[p]
        elif cmd == "rename":
            moved = {dst + p[len(src):]: files.pop(p) for p in here}
            files |= {p: (*f[:3], f[3] + 1) for p, f in moved.items()}
    return sorted((p, *f) for p, f in files.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_live_files_equal_a_replay(spark, seed):
    rng = random.Random(seed)
    path = lambda: rng.choice(["", "/", "/a/", "/a//b"] + ["/" + "/".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(20)])
    records = [
        (START + dt.timedelta(seconds=rng.randrange(200)), rng.randrange(2), i, f"u{i % 5}", rng.random() < 0.95,
         rng.choice(["create"] * 6 + ["rename"] * 3 + ["delete", "open"]), path(), path())
        for i in range(400)
    ]
    want = replay(records)
    assert any(f[4] > 1 for f in want)
    assert sorted(tuple(r) for r in live_files(spark.createDataFrame(records, HDFS)).collect()) == want


def test_no_files_without_records(spark):
    assert live_files(spark.createDataFrame([], HDFS)).collect() == []


def test_read_peaks_equal_a_plain_loop(spark):
    rng = random.Random(5)
    hour = dt.timedelta(hours=1)
    times = [START + dt.timedelta(minutes=rng.choice([rng.randrange(400), 60 * rng.randrange(6)])) for _ in range(500)]
    records = [(t, 0, i, rng.choice("xxxy"), True, "open", f"/f{rng.randrange(30)}", "") for i, t in enumerate(times)]
    best = {}
    for at, *_, user, _, _, _, _ in sorted(records):
        inside = [r[6] for r in records if r[3] == user and at <= r[0] < at + hour]
        key, found = (user, at.date()), (at, len(set(inside)), len(inside))
        if key not in best or found[1] > best[key][1]:
            best[key] = found
    got = {(r.user_name, r.day): (r.window_start, r.files, r.reads) for r in read_peaks(spark.createDataFrame(records, HDFS)).collect()}
    assert got == best


def test_a_source_must_be_read_at_most_half_an_hour_before(spark):
    table = lambda t: f"/warehouse/managed/d.db/{t}/part"
    do = lambda i, minute, user, cmd, src, dst="": (START + dt.timedelta(minutes=minute), 0, i, user, True, cmd, src, dst)
    records = [
        do(1, 0, "ana", "open", table("raw")), do(2, 0, "ana", "open", table("raw")), do(3, 30, "ana", "create", table("sum")),
        do(4, 31, "ana", "create", table("sum")), do(5, 45, "bo", "open", table("raw")), do(6, 45, "bo", "rename", "/tmp/x", table("sum")),
        do(7, 44, "bo", "append", table("sum")), do(8, 46, "bo", "append", table("raw")),
    ]
    got = [tuple(r) for r in table_lineage(spark.createDataFrame(records, HDFS)).collect()]
    assert got == [("d", "raw", "d", "sum", 2, 2, START + dt.timedelta(minutes=30), START + dt.timedelta(minutes=45))]


def test_pseudonyms_replace_users_and_addresses_everywhere(spark):
    secret = "made up for this test"
    name = lambda v, kind="user": f"{kind}-" + hmac.new(secret.encode(), f"{kind}-{v}".encode(), hashlib.sha256).hexdigest()
    rows = [
        ("t", 0, 1, "ana", "10.0.0.1", "/user/ana/x ana:staff", "/home/anab//ana", "ana:bo:rw-", None, ""),
        ("t", 0, 2, "bo", "", "", None, "cy", "by ana", "bo"),
        ("u", 0, 1, "", None, "/user/Ana", "/", " ", "bo ", "10.0.0.1"),
    ]
    columns = ["topic", "partition", "offset", "user_name", "ip", *TEXTS]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'partition' else 'long' if c == 'offset' else 'string'}" for c in columns))
    hide = lambda text: text and "".join(name(p) if p in ("ana", "bo") else p for p in re.split("([/: ])", text))
    want = [(*r[:3], r[3] and name(r[3]), r[4] and name(r[4], "address"), *(hide(t) for t in r[5:])) for r in rows]
    assert sorted(map(tuple, pseudonymised(df, secret).collect()), key=str) == sorted(want, key=str)
    with pytest.raises(ValueError):
        pseudonymised(df, "")
