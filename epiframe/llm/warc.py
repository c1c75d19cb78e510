"""Write and read WARC archives, one gzip member per record.

Every task writes archives of its own under a fresh name in a shared folder and
returns their paths; only the archives of finished tasks enter the list that
readers follow, so a repeated task leaves no double records.  The reader takes
an archive from front to back: it inflates member after member in pieces, frames
the block by Content-Length and verifies both digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import attach, stored
from epiframe.session import run_folder

PIECE = 1 << 20
#: Uncompressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = headers | {"WARC-Block-Digest": f"sha1:{digest_of(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + deflate.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """Inflate a file member by member; a cut or damaged member raises an error."""
    data = stream.read(PIECE)
    while data:
        inflate, out = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if not data and not (data := stream.read(PIECE)):
                raise ValueError("the archive ends inside a record")
            out += inflate.decompress(data)
            data = inflate.unused_data
        yield bytes(out)
        data = data or stream.read(PIECE)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record, its framing and block digest verified."""
    for member in _members(stream):
        head, found, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not found or not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError("Content-Length does not frame the record")
        if headers.get("warc-block-digest", (want := f"sha1:{digest_of(block)}")) != want:
            raise ValueError("the block does not match its digest")
        yield headers, block


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``, the page whose equal payload a page revisits.

    Of equal payloads of at least ``min_bytes``, the one with the largest id is
    stored; null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.withColumn("_sha1", F.sha1(payload))
    large = pages.select("page_id", F.sha1(payload).alias("_sha1"), F.length(payload).alias("n")).where(
        F.col("n") >= min_bytes
    )
    repeated = large.groupBy("_sha1").agg(F.max("page_id").alias("_first"), F.count("*").alias("n_rows"))
    repeated = stored(repeated.where("n_rows > 1"), "repeated-payloads")
    out = attach(keyed, repeated, "_sha1", "page_id")
    return out.withColumn("refers_to", F.when(F.col("_first") != F.col("page_id"), F.col("_first"))).drop("_sha1", "_first")


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``, ``refers_to``) and return the ``path`` of each archive.

    ``folder`` is reached by every executor.  The result is stored before it is
    returned, which writes the archives.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        out, size, paths = None, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{root}/{paths[-1]}", compression=None), 0
                payload = (html or "").encode("utf-8", "surrogatepass")
                revisit = refers_to is not None and refers_to == refers_to
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{page_id}>",
                    "WARC-Target-URI": " ".join((url or "").split()),
                    "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
                    "X-Payload-Length": str(len(payload)),
                }
                if revisit:
                    headers |= {"WARC-Refers-To": f"<urn:page:{int(refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
                out.write(record_bytes(headers, b"" if revisit else payload))
                size += 0 if revisit else len(payload)
        if out:
            out.close()
        yield pd.DataFrame({"path": paths}, dtype="object")

    rows = pages.select("page_id", "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
    return stored(rows.mapInPandas(write, "path string"), "warc-archives")


def _page_of(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def _rows(records: Iterable[tuple[dict[str, str], bytes]]) -> Iterator[tuple]:
    for headers, block in records:
        kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and digest != digest_of(block):
            raise ValueError("the payload does not match its digest")
        yield (
            _page_of(headers["warc-record-id"]), headers["warc-target-uri"], kind, int(headers["x-payload-length"]),
            digest, _page_of(headers.get("warc-refers-to")), block,
        )


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, with its payload (empty for revisits)."""
    columns = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(folder)
        names = [c.split()[0] for c in columns.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            return out.astype({"refers_to": "Int64"})

        for batch in batches:
            for path in batch["path"]:
                with system.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    rows, size = [], 0
                    for row in _rows(read_records(stream)):
                        rows.append(row)
                        size += len(row[-1])
                        if size > 16 * PIECE or len(rows) >= 10_000:
                            yield frame(rows)
                            rows, size = [], 0
                    if rows:
                        yield frame(rows)

    n = max(1, archives.count())
    return archives.repartition(n, "path").mapInPandas(read, columns)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in the shared work folder and read the archives back.

    Null urls and html count as empty; repeated rows of one id give a record
    each; no pages give no records.
    """
    folder = run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(mark_revisits(pages, min_bytes), folder), folder)
