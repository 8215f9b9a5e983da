"""Web archives (WARC 1.1): writing pages as records and reading archives back.

Writing: of pages with equal payloads one record holds the payload, the
others are revisit records that name it. Payloads travel in chunked transfer
framing, and a block longer than a segment is written as a first record and
continuation records. Files come from Spark's text writer, with the end of a record as line
separator, so they go wherever Spark can write.

Reading: Spark's text reader cuts the files at the start of the next record, so one large
file is read by many tasks. Text like a record's start inside a block is joined to it again. Continuation records are grouped by the record they
continue, put in order of their segment numbers and checked against the stated total
length; then the chunks are joined. A record that is damaged or incomplete raises an error.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
END = "\r\n\r\n"
# Only one line break before the version: blocks often end with blank lines too, and the text reader can miss
# a separator that starts inside such a run of line breaks where its buffer ends.
SEPARATOR = b"\r\n" + VERSION
REVISIT_BYTES = 1000
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked framing. A chunk ends inside any text that looks like a record's start, so readers can cut there."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), *(m.start() + 4 for m in re.finditer(re.escape(VERSION.strip()), payload)), len(payload)}
    cuts = sorted(cuts)
    chunks = (payload[a:b] for a, b in zip(cuts, cuts[1:]))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is cut short")
        at = end + 4 + size


def _record(kind: str, record_id: str, block: bytes, **fields) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}}
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}\r\n" for k, v in lines.items())
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page_id, url, payload: bytes, digest: str, response_id, date: str, place: str = "") -> list[bytes]:
    """The records of one page: a revisit of ``response_id``, or a response in as many segments as it needs.

    ``place`` tells the records of equal rows apart.
    """
    page = "" if page_id is None else page_id
    record_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{page}/{digest}/{url}/{place}"))
    common = {"WARC_Date": date, "WARC_Target_URI": url, "Page_ID": page, "WARC_Payload_Digest": f"sha1:{digest}"}
    if response_id is not None:
        block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
        return [_record("revisit", record_id, block, **common, WARC_Profile=REVISIT_PROFILE, Refers_To_Page_ID=response_id)]
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record("response", record_id, block, **common)]
    segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    records = [_record("response", record_id, segments[0], **common, WARC_Segment_Number=1)]
    for number, segment in enumerate(segments[1:], 2):
        total = len(block) if number == len(segments) else None
        own = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id}/{number}"))
        records.append(_record("continuation", own, segment, WARC_Date=date, WARC_Segment_Origin_ID=f"<urn:uuid:{record_id}>",
                               WARC_Segment_Number=number, WARC_Segment_Total_Length=total))
    return records


def write_archives(pages: DataFrame, path: str, date: str, html: str = "html", url: str = "url", page_id: str = "page_id") -> None:
    """Write ``pages`` (null page: empty payload) as WARC files below ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest
    ``page_id`` is the response. Rows that repeat in id and payload are each written as a response.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
    repeated = large.agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def run(batches):
        task, number = TaskContext.get().partitionId(), count()  # a row's place in the output, which is written whole or not at all
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "response_id")]
            out = [r for row in zip(*columns) for r in page_records(*(v.as_py() for v in row), date, f"{task}/{next(number)}")]
            yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})

    response = F.when(F.col("page_id").eqNullSafe(F.col("response_id")), None).otherwise(F.col("response_id"))
    records = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", response.alias("response_id")).mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _parsed(batches):
    parts, missing = [], 0  # the block of the record at hand, and how many bytes it still lacks
    for batch in batches:
        rows = {k: [] for k in ("kind", "record_id", "origin", "segment", "total", "fields", "block")}
        for value in batch.column("value"):
            piece = value.as_py()
            if missing > 0:  # the block itself holds a separator
                if piece.startswith(VERSION):  # the next file
                    raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
                parts += [SEPARATOR, piece]
                missing -= len(SEPARATOR) + len(piece)
            else:
                head, _, block = piece.removeprefix(VERSION).partition(b"\r\n\r\n")  # the first record of a file keeps its version line
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
                length = int(fields["Content-Length"])
                parts, missing = [block], length - len(block)
            if missing > 0:
                continue
            segment = fields.get("WARC-Segment-Number")
            rows["kind"].append(fields["WARC-Type"])
            rows["record_id"].append(fields["WARC-Record-ID"])
            rows["origin"].append(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]))
            rows["segment"].append(int(segment) if segment else None)
            rows["total"].append(int(fields["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in fields else None)
            rows["fields"].append(list(fields.items()))
            rows["block"].append(b"".join(parts)[:length])
        yield pa.RecordBatch.from_pydict(rows, schema=_PARSED)
    if missing > 0:
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")


_PARSED = pa.schema([("kind", pa.string()), ("record_id", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                     ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def _decoded(batches):
    for batch in batches:
        payloads = []
        for kind, block in zip(batch.column("kind").to_pylist(), batch.column("block")):
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            chunks = re.search(rb"\r\nTransfer-Encoding:\s*chunked", head, re.I)
            payloads.append(None if kind == "revisit" else dechunked(body) if chunks else body)
        heads = [b.as_py().partition(b"\r\n\r\n")[0].decode("latin-1") for b in batch.column("block")]
        kept = [batch.column(c) for c in ("kind", "record_id", "fields")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(heads), pa.array(payloads, pa.binary())], names=["kind", "record_id", "fields", "http_head", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records below ``path``: ``kind, record_id, fields`` (WARC header), ``http_head`` and ``payload`` (null for a revisit)."""
    lines = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    parsed = "kind string, record_id string, origin string, segment int, total long, fields map<string, string>, block binary"
    records = lines.mapInArrow(_parsed, parsed)
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = F.col("segment") == 1
    grouped = records.where("segment is not null").groupBy("origin").agg(
        F.max(F.when(first, F.col("kind"))).alias("kind"), F.first(F.when(first, F.col("fields")), True).alias("fields"), F.max("total").alias("total"), parts.alias("parts")
    )
    block = F.aggregate(F.transform("parts", lambda p: p.block), F.lit(b""), lambda a, b: F.concat(a, b))
    whole = grouped.select("kind", F.col("origin").alias("record_id"), "fields", "total", F.size("parts").alias("n"), F.array_max("parts.segment").alias("last"), block.alias("block"))
    broken = (F.col("kind").isNull()) | F.col("total").isNull() | (F.col("n") != F.col("last")) | (F.length("block") != F.col("total"))
    checked = whole.withColumn("block", F.when(broken, F.raise_error(F.concat(F.lit("segments are missing of "), "record_id")).cast("binary")).otherwise(F.col("block")))
    single = records.where("segment is null").select("kind", "record_id", "fields", "block")
    return single.union(checked.select("kind", "record_id", "fields", "block")).mapInArrow(
        _decoded, "kind string, record_id string, fields map<string, string>, http_head string, payload binary"
    )
