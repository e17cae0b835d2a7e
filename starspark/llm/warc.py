"""Web archives (WARC 1.1): one gzip member per record, written and read by tasks in the shared folder.

Pages with equal payloads are stored once; later ones are ``revisit`` records that name the first. The reader goes
through a file from start to end: it inflates member after member, frames each record by its Content-Length and
compares the digests.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.llm.storage import file_system, new_folder, stored
from starspark.session import table

#: Payloads below this many bytes are always stored, since a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for gzip members
ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, "
          "payload binary, intact boolean")


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest`` with ``refers_to``: the smallest page id of an equal payload, unless the page's
    own. The digests are counted apart from the pages, so that a payload with many copies gathers nowhere."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha2("html", 256).alias("digest")
    first = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy(digest)
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (pages.select("*", digest).join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
            .select("page_id", "url", "html", "digest", "refers_to"))


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not yet compressed. Its block is an HTTP response, without the body in a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": ID.format(page_id),
              "WARC-Date": date, "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
              "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
              "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Refers-To": None if refers_to is None else ID.format(refers_to),
              "WARC-Profile": None if refers_to is None else PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) into archives below ``folder``; returns ``path, records`` per file.

    A NULL html is an empty payload, a NULL url leaves its field out. Each attempt of a task writes files of its own
    names, and only those of the attempt that succeeded are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        written, out = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    written.append([f"{folder}/{name}", 0])
                gzip = zlib.compressobj(wbits=GZIP)
                out.write(gzip.compress(record_bytes(row["page_id"], row["url"], row["html"].encode(), row["digest"],
                                                     row["refers_to"], date)) + gzip.flush())
                written[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*written)], ["path", "records"])

    return stored(with_revisits(pages).mapInArrow(write, "path string, records long"), "warc-files")


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    rest = stream.read(READ_BYTES)
    while rest:
        inflate, parts = zlib.decompressobj(wbits=GZIP), []
        while not inflate.eof:
            rest = rest or stream.read(READ_BYTES)
            if not rest:
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data
        yield b"".join(parts)
        rest = rest or stream.read(READ_BYTES)


def fields_of(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.decode().strip().lower(): v.decode().strip() for k, _, v in pairs if k}


def parse_record(member: bytes) -> dict:
    """A record's columns. ``intact`` tells whether its framing and digests are right; a revisit has no payload."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = fields_of(head)
    length = int(fields["content-length"])
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    matches = lambda name, data: fields[name].removeprefix("sha256:") == hashlib.sha256(data).hexdigest()
    size = int(fields_of(http)["content-length"])
    return {"page_id": page("warc-record-id"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
            "payload": None if revisit else payload,
            "intact": rest[length:] == b"\r\n\r\n" and matches("warc-block-digest", block)
            and (revisit or len(payload) == size and matches("warc-payload-digest", payload))}


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives that ``files`` lists in ``path``, one row each; files are read side by side."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary()), ("intact", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = file_system(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for member in members(stream):
                        rows.append(parse_record(member))
                        size += len(member)
                        if size >= 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read those back, and list what each record holds."""
    files = write_archives(table(spark, root, "pages"), new_folder(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                       "intact")
