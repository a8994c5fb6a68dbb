"""Web archives: writing pages as WARC records and reading archives back.

Archives are written and read through Spark's text source, so any store that
Spark reaches will do. A large record is split into segments: the first keeps
the record's type, and continuation records carry on. Reading puts segments
together by the identifier of their origin, in order of their numbers, checks
the stated total length and removes the chunked transfer framing.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000
#: A record's block is split into segments of at most this many bytes.
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 8192
NEWLINE = b"\r\n"
DATE = "1970-01-01T00:00:00Z"


def record(fields: dict[str, object], block: bytes = b"") -> bytes:
    """One record without its closing empty lines; fields that are None are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(NEWLINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The body of a stored HTTP response, without transfer framing."""
    head, found, body = block.partition(NEWLINE * 2)
    if not found:
        return b""
    framed = any(
        line.lower().startswith(b"transfer-encoding:") and b"chunked" in line.lower() for line in head.split(NEWLINE)
    )
    return unchunked(body) if framed else body


def response_records(name: str, uri: str | None, digest: str, payload: bytes, segment_bytes: int) -> Iterator[bytes]:
    """A page's response record and, for a large page, its continuations."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + chunked(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE, "WARC-Target-URI": uri}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{name}:{number}>",
                "WARC-Date": DATE,
                "WARC-Segment-Origin-ID": f"<{name}>",
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if last else None,
            },
            block[at : at + segment_bytes],
        )


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (page_id, url, html) as gzipped archives into a new folder.

    Of pages with equal payloads of at least 1000 bytes the one with the
    largest id is stored in full; the others become revisit records that
    name it. A null html counts as empty. A page without an id is always
    stored in full unless another holds its payload. Repeated rows get
    records of their own. An empty table gives an archive without records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "holder")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for page_id, url, payload, digest, holder in zip(*(c.to_pylist() for c in batch.columns)):
                n += 1
                name = f"urn:page:{'' if page_id is None else page_id}:{task}-{n}"
                uri = None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")
                if holder is None or holder == page_id:
                    found = list(response_records(name, uri, digest, payload, segment_bytes))
                else:
                    fields = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE}
                    fields |= {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
                    found = [record(fields | {"WARC-Refers-To": f"<urn:page:{holder}>"})]
                yield pa.record_batch([pa.array(found, pa.binary())], names=["record"])

    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "holder")
    (
        records.mapInArrow(run, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .text(folder)
    )


def parsed(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record, from (archive, line) pairs in order; lines lack their line feed.

    Blocks are measured by their stated length, so they may contain anything.
    A record that its archive cuts short is left out.
    """
    archive, fields, head, block, missing = None, {}, False, [], 0
    for source, line in lines:
        if source != archive:
            archive, head, missing = source, False, 0
        if missing:
            block.append(line + b"\n")
            missing -= len(line) + 1
            if missing <= 0:
                data = b"".join(block)
                yield fields, data[: len(data) + missing]
                missing = 0
        elif head and line in (b"\r", b""):
            head, block, missing = False, [], int(fields.get("content-length", 0))
            if not missing:
                yield fields, b""
        elif head:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        elif line.startswith(b"WARC/"):
            head, fields = True, {}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All responses and revisits of the archives in a folder, segments put together.

    (record_id, record_type, refers_to, digest, payload, complete): ``payload``
    is null for a revisit and for a record whose segments do not add up to
    their total length, which ``complete`` tells apart.
    """
    raw_schema = (
        "record_id string, record_type string, refers_to string, digest string, "
        "number int, total long, block binary"
    )
    names = [c.split()[0] for c in raw_schema.split(", ")]
    kinds = [*[pa.string()] * 4, pa.int32(), pa.int64(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)

        for fields, block in parsed(lines):
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            held.append(
                (
                    fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
                    fields.get("warc-type"),
                    fields.get("warc-refers-to"),
                    fields.get("warc-payload-digest"),
                    number and int(number),
                    total and int(total),
                    block,
                )
            )
            size += len(block)
            if size > 1 << 23 or len(held) >= 5000:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            blocks = [None if x is None else payload_of(x) for x in b.column("block").to_pylist()]
            yield b.set_column(b.schema.get_field_index("block"), "block", pa.array(blocks, pa.binary()))

    def lines(names: str) -> DataFrame:
        found = spark.read.option("lineSep", "\n").option("pathGlobFilter", names).text(folder)
        start, n = F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n")
        return found.select(F.col("_metadata.file_path").alias("file"), start, n, F.col("value").cast("binary"))

    # A gzipped archive is read from its start by one task, line by line. Spark cuts others into
    # splits, and records across a cut need their lines in order again.
    plain = lines("*[!z]").repartition("file").sortWithinPartitions("file", "start", "n")
    both = lines("*.gz").unionAll(plain).select("file", "value")
    found = both.mapInArrow(records, raw_schema)
    whole = found.where("number is null and record_type in ('response', 'revisit')")
    segment = F.struct("number", "record_type", "digest", "total", "block")
    joined = (
        found.where("number is not null")
        .groupBy("record_id")
        .agg(F.array_sort(F.collect_list(segment)).alias("s"))
        .select(
            "record_id",
            F.col("s")[0]["record_type"].alias("record_type"),
            F.lit(None).cast("string").alias("refers_to"),
            F.col("s")[0]["digest"].alias("digest"),
            F.array_max("s.total").alias("total"),
            F.expr("aggregate(s.block, cast('' as binary), (a, b) -> concat(a, b))").alias("block"),
        )
        .withColumn("block", F.when(F.length("block") == F.col("total"), F.col("block")))
    )
    kept = ["record_id", "record_type", "refers_to", "digest", "block"]
    read = whole.withColumn("block", F.when(F.col("record_type") == "response", F.col("block"))).select(kept)
    return (
        read.unionByName(joined.select(kept))
        .mapInArrow(payloads, "record_id string, record_type string, refers_to string, digest string, block binary")
        .withColumnRenamed("block", "payload")
        .withColumn("complete", (F.col("record_type") == "revisit") | F.col("payload").isNotNull())
    )
