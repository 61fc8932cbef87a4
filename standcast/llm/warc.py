"""Web pages in WARC files: written with revisits and segments, and read back whole.

A page whose payload equals that of an earlier page is stored as a revisit.  A
long record is split into segments that may lie in different files.  Reading
groups the segments by the id of the record they began in, orders them by
number, checks the total length and undoes the chunked transfer encoding.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialise, scratch_path
from .frames import read_table, small_batches

#: Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Records with longer blocks are split into segments of this size.
SEGMENT_BYTES = 32 * 1024
#: Size of the chunks in which a server sent a payload.
CHUNK_BYTES = 16 * 1024
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REPLY = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
         b"Transfer-Encoding: chunked\r\n\r\n")

RECORDS = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                     ("kind", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                     ("block", pa.binary())])


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer encoding."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer encoding; damaged framing is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        at = end + 2 + size + 2
        if len(part) != size or body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk has another length than it says")
        parts.append(part)


def record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    """One gzipped WARC record; underscores in field names stand for hyphens."""
    head = [b"WARC/1.1", f"WARC-Type: {kind}".encode(), f"WARC-Record-ID: <{record_id}>".encode()]
    head += [f"{name.replace('_', '-')}: {value}".encode() for name, value in fields.items()
             if value is not None]
    head += [b"Content-Length: %d" % len(block), b"", b""]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(b"\r\n".join(head) + block + b"\r\n\r\n") + pack.flush()


def segments(record_id: str, block: bytes, size: int = SEGMENT_BYTES, **fields: object) -> Iterator[bytes]:
    """A response as one record or, if its block is longer than ``size``, as several."""
    if len(block) <= size:
        yield record("response", record_id, block, **fields)
        return
    yield record("response", record_id, block[:size], WARC_Segment_Number=1, **fields)
    for number, at in enumerate(range(size, len(block), size), 2):
        last = at + size >= len(block)
        yield record("continuation", f"urn:uuid:{uuid.uuid4()}", block[at:at + size],
                     WARC_Date=fields.get("WARC_Date"), WARC_Segment_Origin_ID=f"<{record_id}>",
                     WARC_Segment_Number=number,
                     WARC_Segment_Total_Length=len(block) if last else None)


def archived_pages(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(record_id, refers_to, url, digest, html): what to write for every page.

    Of equal payloads of at least ``min_revisit_bytes``, that of the smallest
    page_id is the response that the others refer to.  Repeated rows of one
    page_id and payload are each kept.  Pages without a page_id refer to
    others but are referred to only if no equal page has one.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"),
                        F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    # A key that is never null lets the join and the numbering of copies share one shuffle.
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn(
        "page", F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    equal = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1"))
    later = (rows.select("page_id", "page", "digest").distinct()
             .join(equal.select("digest", "first"), "digest")
             .where("not (page_id <=> first)")
             .select("page", "digest", "first", F.lit(True).alias("later")))
    joined = rows.join(later, ["page", "digest"], "left")
    copy = F.row_number().over(Window.partitionBy("page", "digest").orderBy("url"))
    name = "concat_ws(':', 'urn:page', coalesce(string({0}), ''), digest, {1})"
    return joined.withColumn("copy", copy).select(
        F.expr(name.format("page_id", "copy")).alias("record_id"),
        F.expr(f"if(later is null, null, {name.format('first', '1')})").alias("refers_to"),
        "url", "digest", "html")


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files and return their list (file).

    A repeated task writes a new file, and only the files in the list count.
    ``folder`` must be reachable from every executor through pyarrow.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{root}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(name, compression=None) as sink:
            for batch in small_batches(batches):
                for record_id, refers_to, url, digest, html in zip(
                        *(column.to_pylist() for column in batch.columns)):
                    about = {"WARC_Date": now, "WARC_Payload_Digest": f"sha256:{digest}",
                             "WARC_Target_URI": re.sub(r"\s", "%20", url) if url else None}
                    if refers_to:
                        sink.write(record("revisit", record_id, b"", WARC_Profile=SAME_PAYLOAD,
                                          WARC_Refers_To=f"<{refers_to}>", **about))
                    else:
                        block = REPLY + chunked(html.encode("utf-8", "replace"))
                        for part in segments(record_id, block, segment_bytes, **about):
                            sink.write(part)
        yield pa.RecordBatch.from_pydict({"file": [name]})

    return materialise(archived_pages(pages).mapInArrow(write, "file string"), "warc-file-list")


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record of an open gzipped WARC file, read piece by piece."""
    unpack, data, plain = zlib.decompressobj(31), b"", []
    while data or (data := source.read(READ_BYTES)):
        plain.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            head, _, rest = b"".join(plain).partition(b"\r\n\r\n")
            lines = head.decode("utf-8", "replace").split("\r\n")[1:]
            fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            yield fields, rest[:int(fields["content-length"])]
            unpack, plain = zlib.decompressobj(31), []


def read_archives(files: DataFrame, folder: str, segmented: bool) -> DataFrame:
    """The segments, or else the whole records, of the listed files in the columns of RECORDS."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(name, compression=None) as source:
                for fields, block in read_records(source):
                    if segmented != ("warc-segment-number" in fields):
                        continue
                    total = fields.get("warc-segment-total-length")
                    rows.append((
                        fields.get("warc-segment-origin-id", fields["warc-record-id"])[1:-1],
                        int(fields.get("warc-segment-number", 0)), total and int(total),
                        fields["warc-type"], fields.get("warc-refers-to", "")[1:-1] or None,
                        fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, block))
                    if len(rows) == 256:
                        yield _record_batch(rows)
                        rows = []
            yield _record_batch(rows)

    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(
        read, "origin string, segment int, total long, kind string, refers_to string, "
              "digest string, block binary")


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(RECORDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORDS)],
                                      schema=RECORDS)


def reassemble(files: DataFrame, folder: str) -> DataFrame:
    """(origin, kind, refers_to, digest, payload): every record of the listed files, whole.

    Only segments are gathered by their origin; other records stay where they
    were read.  A missing segment, a wrong total length, damaged chunks or a
    payload that doesn't match its digest is an error.
    """
    single = read_archives(files, folder, segmented=False).select(
        "origin", "kind", "refers_to", "digest", "total", F.array("segment").alias("segments"),
        F.array("block").alias("blocks"))
    joined = read_archives(files, folder, segmented=True).groupBy("origin").agg(
        F.max(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind"),
        F.max("refers_to").alias("refers_to"), F.max("digest").alias("digest"),
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    parts = single.unionByName(joined.select(
        "origin", "kind", "refers_to", "digest", "total", F.col("parts.segment").alias("segments"),
        F.col("parts.block").alias("blocks")))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            payloads = [_payload(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(payloads, pa.binary())],
                names=["origin", "kind", "refers_to", "digest", "payload"])

    return parts.mapInArrow(decode, "origin string, kind string, refers_to string, digest string, "
                                    "payload binary")


def _payload(origin: str, kind: str | None, _: str | None, digest: str | None, total: int | None,
             numbers: list[int], blocks: list[bytes]) -> bytes | None:
    if kind == "revisit":
        return None
    block = b"".join(blocks)
    if numbers != [0] and (numbers != list(range(1, len(numbers) + 1)) or len(block) != total):
        raise ValueError(f"segments of {origin} are missing")
    head, _, body = block.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    if digest and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {origin} doesn't match its digest")
    return payload


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to WARC files and return what reading them back finds.

    A revisit has the length of the payload it refers to.
    """
    folder = scratch_path(spark, "archives")
    files = write_archives(read_table(spark, tables, "pages"), folder)
    found = reassemble(files, folder).select(
        "origin", "kind", "refers_to", F.octet_length("payload").cast("long").alias("size"), "digest")
    found = materialise(found, "archived-pages")
    sizes = (found.where("kind = 'response'")
             .select(F.col("origin").alias("first"), F.col("size").alias("first_size"))
             .join(found.select(F.col("refers_to").alias("first")).distinct(), "first", "left_semi"))
    page = "bigint(nullif(split_part({}, ':', 3), ''))"
    return found.join(sizes, F.expr("refers_to = first"), "left").select(
        F.expr(page.format("origin")).alias("page_id"),
        F.coalesce("size", "first_size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), F.expr(page.format("refers_to")).alias("refers_to"))
