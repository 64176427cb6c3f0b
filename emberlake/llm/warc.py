"""Web pages as WARC archives, written and read one record at a time.

Every record is a gzip member of its own, so a reader can start at any record. The
reader inflates piece by piece, takes each record's length from its headers, and checks
the digest of what it read, so memory holds one record, not an archive. Of pages with
equal payloads, one is stored in full and the others refer to it.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import common
from emberlake.session import scratch_path

# Payloads shorter than this are stored in full each time.
MIN_REVISIT_BYTES = 100

# Pages carry no capture time; archives need one.
CAPTURED_AT = "2000-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 18
_END = b"\r\n\r\n"


def record_id(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_id_of(identifier: str) -> int | None:
    text = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def build_record(page_id, url: str | None, payload: bytes, refers_to=None, is_revisit: bool = False,
                 captured_at: str = CAPTURED_AT) -> bytes:
    """One gzip member: a ``response`` with its payload, or a ``revisit`` without."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}").encode() + _END
    block = http if is_revisit else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {captured_at}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=string.punctuation)}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response"]
    if is_revisit:
        headers += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    headers.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + _END + block + _END) + pack.flush()


def _members(source) -> Iterator[bytes]:
    """The inflated gzip members of an open archive, one after the other."""
    data = source.read(_READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise ValueError("archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else source.read(_READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(_READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def read_records(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``(record headers, HTTP headers, payload)`` of each record, lengths and digests
    checked. A revisit has an empty payload; its HTTP headers still state the length."""
    for member in _members(source):
        head, _, rest = member.partition(_END)
        if not re.match(rb"WARC/1\.\d\r\n", head):
            raise ValueError("not a WARC record")
        headers = _fields(head)
        length = int(headers["content-length"])
        if len(rest) != length + len(_END) or not rest.endswith(_END):
            raise ValueError(f"{headers['warc-record-id']}: wrong length")
        http, _, payload = rest[:length].partition(_END)
        if (headers["warc-type"] == "response"
                and f"sha256:{hashlib.sha256(payload).hexdigest()}" != headers["warc-payload-digest"]):
            raise ValueError(f"{headers['warc-record-id']}: wrong digest")
        yield headers, _fields(http), payload


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}.warc.gz"
        records = (build_record(r["page_id"], r["url"], r["html"].encode("utf-8", "replace"), r["first_id"], r["revisits"])
                   for batch in batches for r in batch.to_pylist())
        size = common.write_once(folder, name, context.taskAttemptId(), records)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size], pa.int64())], names=["file", "bytes"])
    return run


def write_archives(pages: DataFrame, folder: str) -> list:
    """Archive every row of ``pages`` (``page_id, url, html``); returns ``file, bytes`` rows.

    Of pages whose payloads are equal and at least ``MIN_REVISIT_BYTES`` long, the one
    with the smallest id is a response and the others revisit it; rows that repeat that
    id are responses too. Null pages are empty payloads. Missing ids come last and stay
    missing. An empty table gives empty archives, or none.
    """
    common.text_batches(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = (rows.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .filter((F.col("copies") > 1) & F.col("first_id").isNotNull()).select("digest", "first_id"))
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return sorted(rows.join(repeated, "digest", "left")
                  .select("page_id", "url", "html", "first_id", revisits.alias("revisits"))
                  .mapInArrow(_writer(folder), "file string, bytes long").collect())


def read_archives(spark: SparkSession, folder: str, files: list) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if not files:
        return spark.createDataFrame([], schema)
    arrow = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = common.open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with fs.open_input_file(f"{path}/{name}") as source:
                    rows = [{
                        "page_id": page_id_of(h["warc-record-id"]), "payload_bytes": int(http["content-length"]),
                        "payload_digest": h["warc-payload-digest"].removeprefix("sha256:"), "record_type": h["warc-type"],
                        "refers_to": page_id_of(h["warc-refers-to"]) if "warc-refers-to" in h else None,
                    } for h, http, _ in read_records(source)]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return spark.createDataFrame([(f.file,) for f in files], "file string").repartition(len(files), "file").mapInArrow(run, schema)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page and read the archives back."""
    folder = scratch_path(spark, "archives")
    return read_archives(spark, folder, write_archives(common.read_table(spark, tables_dir, "pages"), folder))
