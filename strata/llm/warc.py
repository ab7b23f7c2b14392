"""Web archives: writing pages as WARC records and reading them back in sequence.

Each record is a gzip member of its own, so an archive can be read from any
record on and a damaged one costs only itself.  Pages with equal payloads are
stored once: the one with the largest id is the response, the others are
revisits that refer to it and carry headers only.

The reader decompresses piece by piece, takes record ends from the declared
content length and checks the payload digest.  A NULL page is an empty payload;
an empty table gives no archive and no record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.session import scratch_location

GZIP = 31
READ_BYTES = 1 << 20
ID_PREFIX = "<urn:page:"


class DamagedArchive(ValueError):
    """A record that does not match its declared framing or digest."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One page as a gzip member: a response, or a revisit of page ``refers_to`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"{ID_PREFIX}{page_id}>",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"{ID_PREFIX}{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(archive: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The archive's gzip members, each as an iterator of decompressed pieces."""
    waiting = archive.read(READ_BYTES)
    while waiting:
        unpacker = zlib.decompressobj(GZIP)

        def pieces() -> Iterator[bytes]:
            nonlocal waiting
            while not unpacker.eof:
                if not waiting and not (waiting := archive.read(READ_BYTES)):
                    raise DamagedArchive("the archive ends inside a record")
                piece = unpacker.decompress(waiting, READ_BYTES)
                waiting = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
                yield piece

        yield pieces()
        waiting = waiting or archive.read(READ_BYTES)


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every record, in order, each checked on the way."""
    for pieces in _members(archive):
        record = bytearray()
        while (split := record.find(b"\r\n\r\n")) < 0:
            if (piece := next(pieces, None)) is None:
                raise DamagedArchive("a record without headers")
            record += piece
        headers = _fields(bytes(record[:split]))
        for piece in pieces:
            record += piece
        begin, length = split + 4, int(headers["Content-Length"])
        if record[begin + length :] != b"\r\n\r\n":
            raise DamagedArchive(f"{headers['WARC-Record-ID']}: the content length does not match")
        http, _, payload = bytes(record[begin : begin + length]).partition(b"\r\n\r\n")
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
            raise DamagedArchive(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
        yield headers, _fields(http), payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) as archives under ``folder``; returns their paths and record counts.

    Payloads below ``least_bytes`` are never revisits.  Only archives that are
    listed belong to the run: a task that was repeated leaves its first
    attempt's file unlisted.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
    copies = stage(
        shared.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "copies"
    )
    revisit = (F.octet_length("payload") >= least_bytes) & (F.col("page_id") != F.col("original"))
    linked = rows.join(copies, "digest", "left").select("page_id", "url", "payload", F.when(revisit, F.col("original")).alias("refers_to"))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        path, n = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                    out.write(encode_record(row.page_id, row.url, row.payload, refers_to))
                    n += 1
        yield pd.DataFrame({"path": [path], "records": [n]})

    return stage(linked.mapInPandas(write, "path string, records long"), "archives")


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives; an archive is read by one task, record by record."""

    def page(urn: str) -> int:
        return int(urn[len(ID_PREFIX) : -1])

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for path in (p for batch in batches for p in batch.path):
            rows = []
            with store.open_input_stream(path, compression=None) as archive:
                for headers, http, _ in read_records(archive):
                    refers_to = headers.get("WARC-Refers-To")
                    rows.append(
                        (
                            page(headers["WARC-Record-ID"]),
                            int(http["Content-Length"]),
                            headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                            headers["WARC-Type"],
                            refers_to and page(refers_to),
                            headers["WARC-Target-URI"],
                        )
                    )
            columns = [field.split()[0] for field in RECORD.split(", ")]
            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    spread = archives.filter("records > 0").select("path").repartition(max(1, archives.count()))
    return spread.mapInPandas(read, RECORD)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and list the records read back from them.

    Pages without a page_id are left out: a record is named by it, and revisits refer to that name.
    """
    folder = f"{scratch_location(pages.sparkSession, 'warc')}"
    return read_archives(write_archives(pages.filter("page_id IS NOT NULL"), folder, least_bytes), folder)
