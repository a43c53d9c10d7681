"""Web archives: writing pages as WARC, and making whole-file gzip archives seekable.

Many crawlers compress an archive as one gzip stream, so reading any record means
inflating all before it.  The normaliser inflates such a file once, rewrites every record as
its own gzip member, and writes a sidecar index of offsets beside it, after which a
record is one short read.  On the way, payloads stored before are replaced by
revisit records that refer to the first copy.

Tasks stream files through Arrow's file systems, one record in memory at a time.  Every attempt
of a task writes files under names of its own, and only the files of the attempt
whose rows Spark keeps are ever looked up, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F

from propensity.sources.tables import materialize

#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: int, url: str | None, date: str, payload: bytes) -> bytes:
    """A response record with the whole payload; characters that a header cannot hold are percent-encoded."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    target = quote(url or f"{_RECORD}{page}", safe="!#$%&'()*+,/:;=?@[]~")
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<{_RECORD}{page}>", "WARC-Date": date,
            "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http;msgtype=response"}
    return join_record(head, http.encode() + payload)


def join_record(head: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        yield head, stream.read(int(head["Content-Length"]))


def as_revisit(head: dict[str, str], block: bytes, first: int) -> tuple[dict[str, str], bytes]:
    """The record without its payload, referring to the page that holds the same one."""
    http = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
    return head | {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_RECORD}{first}>"}, http


def _file(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "2000-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Write every page as a response record into archives of one gzip stream each.

    Returns ``(id, archive, position, payload_bytes, payload_digest)`` of every record.  A null payload is an empty
    one.  Pages without an id cannot be referred to and are left out.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, packer, path, position = None, None, "", 0
        system, root = _file(folder)
        system.create_dir(root)
        for batch in batches:
            rows = []
            for page, url, payload in batch.itertuples(index=False):
                if out is None:
                    path, position = f"whole-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                    packer = zlib.compressobj(level, wbits=31)
                out.write(packer.compress(make_record(page, url, date, payload)))
                rows.append((page, f"{folder}/{path}", position, len(payload), payload_digest(payload)))
                position += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
            yield pd.DataFrame(rows, columns=["id", "archive", "position", "payload_bytes", "payload_digest"])
        if out is not None:
            out.write(packer.flush())
            out.close()

    chosen = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    return materialize(chosen.where("id is not null").mapInPandas(
        write, "id long, archive string, position long, payload_bytes long, payload_digest string"), "archive-records")


def first_copies(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``records`` with ``refers_to``: the smallest id with an equal payload, or null for that page itself.

    Payloads of fewer than ``min_bytes`` bytes are never referred.
    """
    first = (records.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest", "payload_bytes")
             .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return (records.join(first, ["payload_digest", "payload_bytes"], "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("id"), F.col("first"))).drop("first"))


def by_archive(rows: DataFrame) -> DataFrame:
    """Rows of an archive together, in as many partitions as there are archives.

    The rows are few and small but each stands for much work, so they must not be merged into fewer tasks by size.
    """
    archives = rows.select("archive").distinct().count()
    return rows.repartition(max(1, archives), "archive")


def normalise_archives(records: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite whole-file archives with one gzip member per record, and an index beside each.

    ``records`` holds ``archive, position, refers_to`` of all records of the archives.  Returns ``(archive, offset,
    length)`` of every member; the sidecar file ``<archive>.index`` has the same as lines of offset, length and record id.
    """

    def rewrite(own: pd.DataFrame) -> pd.DataFrame:
        refers = dict(zip(own["position"], own["refers_to"]))
        source, old = _file(own["archive"].iloc[0])
        system, root = _file(folder)
        system.create_dir(root)
        name, offset, rows, ids = f"members-{uuid.uuid4().hex}.warc.gz", 0, [], []
        with (source.open_input_stream(old, compression=None) as packed, gzip.GzipFile(fileobj=packed) as whole,
              system.open_output_stream(f"{root}/{name}", compression=None) as out):
            for position, (head, block) in enumerate(read_records(whole)):
                if (first := refers.get(position)) is not None:
                    head, block = as_revisit(head, block, int(first))
                member = gzip.compress(join_record(head, block), level, mtime=0)
                out.write(member)
                rows.append((f"{folder}/{name}", offset, len(member)))
                ids.append(head["WARC-Record-ID"])
                offset += len(member)
        with system.open_output_stream(f"{root}/{name}.index", compression=None) as index:
            index.write("".join(f"{at} {size} {record}\n" for (_, at, size), record in zip(rows, ids)).encode())
        return pd.DataFrame(rows, columns=["archive", "offset", "length"])

    columns = by_archive(records.select("archive", "position", F.col("refers_to").cast("string")))
    return materialize(columns.groupBy("archive").applyInPandas(rewrite, "archive string, offset long, length long"),
                       "archive-index")


def read_members(index: DataFrame) -> DataFrame:
    """Read records by their offsets.

    Returns ``(id, url, record_type, payload_bytes, payload_digest, refers_to, archive, offset, payload)`` of each row of ``index``;
    the length and digest are the full payload's, also for revisits, whose own payload is null.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive, own in batch.groupby("archive", sort=False):
                system, path = _file(archive)
                with system.open_input_file(path) as file:
                    for offset, length in zip(own["offset"], own["length"]):
                        file.seek(offset)
                        with gzip.GzipFile(fileobj=pyarrow.BufferReader(file.read(length))) as member:
                            head, block = next(read_records(member))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = head["WARC-Type"] == "revisit"
                        size = next(int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n"))
                                    if k.lower() == b"content-length")
                        digest = head["WARC-Payload-Digest"].partition(":")[2]
                        if not revisit and (size, digest) != (len(payload), payload_digest(payload)):
                            raise ValueError(f"damaged record at {offset} of {archive}")
                        number = lambda record: int(record.strip("<>").removeprefix(_RECORD))
                        rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], size,
                                     digest, number(head["WARC-Refers-To"]) if revisit else None, archive, offset,
                                     None if revisit else payload))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
            yield out.astype({"refers_to": "Int64"})

    columns = ("id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
               "archive string, offset long, payload binary")
    ordered = by_archive(index).sortWithinPartitions("archive", "offset")
    return ordered.select("archive", "offset", "length").mapInPandas(read, columns)
