"""Write web pages as WARC archives and read archives back, segmented records included.

A page becomes a response record that holds the HTTP message with its body in chunked
transfer framing. Messages over ``SEGMENT`` bytes are cut into a first record and
continuation records. Pages whose payload is already in the archive become revisit
records that refer to it. The reader splits archives between records, checks each
record's length, groups the segments by the identifier of the record that they continue, orders and joins them,
verifies the total length and then decodes the framing.
"""

from __future__ import annotations

import base64
import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import join_hot, saved
from treelift.session import ship_package, work_folder
from treelift.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
# What stands between two records, whatever minor version they have. The reader splits here.
BOUNDARY = "\r\n\r\nWARC/1."
# Longest block of one record and longest piece of a chunked body, in bytes.
SEGMENT = 1 << 15
CHUNK = 1 << 13
# Payloads below this size are always stored, as a reference saves nothing.
REVISIT_FROM = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def pieces(data: bytes, size: int, keep_apart: bytes = b"") -> list[bytes]:
    """Cut UTF-8 ``data`` into pieces of at most ``size`` bytes, never within a character.

    No piece contains ``keep_apart``.
    """
    cuts, at = set(), data.find(keep_apart) if keep_apart else -1
    while at >= 0:
        cuts.add(at + 1)
        at = data.find(keep_apart, at + 1)
    found, low = [], 0
    for limit in [*sorted(cuts), len(data)]:
        while low < limit:
            high = min(limit, low + size)
            while high < limit and data[high] & 0xC0 == 0x80:
                high -= 1
            found.append(data[low:high])
            low = high
    return found


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, in which the boundary of records never appears."""
    framed = [b"%x\r\n%s\r\n" % (len(part), part) for part in pieces(payload, CHUNK, BOUNDARY.encode())]
    return b"".join(framed) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """Decode chunked transfer framing; None if the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def _record(fields: dict[str, object], block: bytes) -> str:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{VERSION}{lines}Content-Length: {len(block)}\r\n\r\n{block.decode('utf-8')}"


def _records(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 100):
            found = []
            for row in batch.slice(low, 100).to_pylist():
                payload = (row["html"] or "").encode("utf-8")
                url = row["url"] and "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in row["url"])
                shared = {"WARC-Record-ID": row["record_id"], "WARC-Date": date, "WARC-Target-URI": url, "Page-ID": row["page_id"],
                          "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          "Content-Type": "application/http; msgtype=response"}
                if row["refers_to"]:
                    found.append(_record({"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": row["refers_to"]} | shared, HTTP_HEAD))
                    continue
                message = HTTP_HEAD + chunked(payload)
                segments = pieces(message, SEGMENT)
                many = len(segments) > 1
                found.append(_record({"WARC-Type": "response", "WARC-Segment-Number": 1 if many else None} | shared, segments[0]))
                for number, block in enumerate(segments[1:], 2):
                    total = len(message) if number == len(segments) else None
                    found.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"{row['record_id'][:-1]}:{number}>", "WARC-Date": date,
                                          "WARC-Segment-Origin-ID": row["record_id"], "WARC-Segment-Number": number,
                                          "WARC-Segment-Total-Length": total}, block))
            yield pa.record_batch([pa.array(found, pa.string())], ["value"])


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files in the folder ``path``.

    Of pages with equal payloads of at least ``REVISIT_FROM`` bytes, the one with the
    largest page_id (then url; null is smallest) is stored and the others refer to it.
    A null html is an empty payload. Repeated rows give repeated records. ``date`` is
    the records' capture time; other columns play no part.
    """
    ship_package(pages.sparkSession)
    name = F.sha2(F.concat_ws("\x01", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.coalesce("url", F.lit("\x02")), "digest"), 256)
    named = (pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
             .withColumn("record_id", F.concat(F.lit("<urn:sha256:"), name, F.lit(">"))))
    stored = (named.where(F.octet_length("html") >= REVISIT_FROM).groupBy("digest")
              .agg(F.max(F.struct("page_id", "url", "record_id")).alias("stored"), F.count("*").alias("pages")).where("pages > 1")
              .select("digest", F.col("stored.record_id").alias("stored_id")))
    linked = join_hot(named, stored, ["digest"], F.col("record_id"), "left")
    rows = linked.select("page_id", "url", "html", "record_id", F.when(F.col("stored_id") != F.col("record_id"), F.col("stored_id")).alias("refers_to"))
    rows.mapInArrow(lambda batches: _records(date, batches), "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


_PARSED = ("origin string, number int, total long, record_type string, page_id long, url string, refers_to string, digest string, block binary")


def whole_records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Header fields and block of each record, from the parts between boundaries.

    A block may itself hold a boundary: if a part is shorter than its Content-Length
    says, the parts behind it are added as long as they fit. If they don't add up to that
    length, the record is broken, its block is None, and they are records of their own.
    """
    waiting: deque[bytes] = deque()
    while True:
        part = waiting.popleft() if waiting else next(parts, None)
        if part is None:
            return
        head, _, block = part.partition(b"\r\n\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
        if not fields.get("warc-record-id"):
            continue
        length = int(fields["content-length"]) if fields.get("content-length", "").isdecimal() else 0
        added, size = 0, len(block)
        while size < length:
            if added == len(waiting):
                following = next(parts, None)
                if following is None:
                    break
                waiting.append(following)
            size += len(BOUNDARY) + len(waiting[added])
            added += 1
        # Behind the last record of a file stand its closing line ends.
        if added and length <= size <= length + 4:
            block = BOUNDARY.encode().join([block, *(waiting.popleft() for _ in range(added))])
        # A boundary behind other line ends can escape Spark's reader where its buffer ends.
        if block.startswith(BOUNDARY.encode(), length):
            waiting.appendleft(block[length + len(BOUNDARY):])
        yield fields, block[:length] if len(block) >= length else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _PARSED.split(", ")]
    types = {"number": pa.int32(), "total": pa.int64(), "page_id": pa.int64(), "block": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])
    parts = (part for batch in batches for part in batch.column("value").cast(pa.binary()).to_pylist())
    records = whole_records(parts)
    while found := list(islice(records, 1000)):
        rows = [(fields.get("warc-segment-origin-id") or fields["warc-record-id"], int(fields["warc-segment-number"]) if "warc-segment-number" in fields else None,
                 int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                 fields.get("warc-type"), int(fields["page-id"]) if "page-id" in fields else None, fields.get("warc-target-uri"),
                 fields.get("warc-refers-to"), fields.get("warc-payload-digest"), block) for fields, block in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, digests = [], []
        for message, kind in zip(batch.column("message").to_pylist(), batch.column("record_type").to_pylist()):
            head, _, body = (message or b"").partition(b"\r\n\r\n")
            framed = b"transfer-encoding: chunked" in head.lower()
            payload = None if message is None or kind == "revisit" else unchunked(body) if framed else body
            payloads.append(payload)
            digests.append(payload is not None and hashlib.sha1(payload).hexdigest() or None)
        yield pa.record_batch([*batch.drop_columns(["message"]).columns, pa.array(payloads, pa.binary()), pa.array(digests, pa.string())],
                              [*[n for n in batch.schema.names if n != "message"], "payload", "payload_sha1"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``, each joined from all of its segments.

    Columns: record_id, record_type, page_id, url, refers_to (record), digest (as
    stated), payload and payload_sha1. The payload is null for revisits, and for
    records with a missing segment, a wrong length or broken framing. Repeated records are
    returned as often as they occur. Versions 1.0 and 1.1 are read, compressed or not. In
    uncompressed files, a payload that holds another archive's records may be cut where
    Spark divides the file.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", BOUNDARY).text(path)
    parsed = lines.mapInArrow(_parse, _PARSED)
    head = ["record_type", "page_id", "url", "refers_to", "digest"]
    # Only segmented records are moved to be joined; the others are whole as they are.
    alone = parsed.where("number is null").select(F.col("origin").alias("record_id"), *head, F.col("block").alias("message"))
    first = F.col("number") == 1
    joined = (parsed.where("number is not null").groupBy("origin").agg(
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("segments"), F.max("total").alias("total"),
        F.max(F.when(first, F.struct(*head))).alias("head"), F.count_if(first).alias("copies"))
        .withColumn("bytes", F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["block"]))))
    whole = (F.col("segments")[F.size("segments") - 1]["number"] == F.size("segments")) & (F.col("total") == F.col("bytes"))
    message = F.when(whole, F.array_join(F.transform("segments", lambda s: F.hex(s["block"])), ""))
    rows = alone.union(joined.where("copies > 0").select(
        F.col("origin").alias("record_id"), "head.*", F.unhex(message).alias("message"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy"))
    return rows.mapInArrow(_payloads, "record_id string, record_type string, page_id long, url string, refers_to string, "
                                        "digest string, payload binary, payload_sha1 string")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as archives and describe each page as read back from them."""
    path = work_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return archived_payloads(read_archives(spark, path))


def archived_payloads(records: DataFrame) -> DataFrame:
    """One row per page record: the payload's size and SHA-1, for revisits those of the record that they refer to."""
    thin = records.select("record_id", "record_type", "page_id", "url", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          F.col("payload_sha1").alias("payload_digest"))
    thin = saved(thin, "payloads")
    stored = thin.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("stored_page"),
                                                          F.col("payload_bytes").alias("stored_bytes"), F.col("payload_digest").alias("stored_digest"))
    used = thin.where("record_type = 'revisit'").select("refers_to").distinct()
    joined = join_hot(thin, stored.join(used, "refers_to", "left_semi").dropDuplicates(["refers_to"]), ["refers_to"], F.col("record_id"), "left")
    return joined.select("page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
                         F.coalesce("payload_digest", "stored_digest").alias("payload_digest"), "record_type", F.col("stored_page").alias("refers_to"), "url")
