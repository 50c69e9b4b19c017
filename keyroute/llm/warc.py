"""Web archives (WARC 1.1) compressed with Zstandard, one frame per record.

A file starts with a skippable frame that holds the dictionary of all its other
frames, each of which is one record.  The reader loads the dictionary, decodes
frame by frame in bounded memory, and checks every record's headers and lengths.

Pages whose payload is the same are stored once: the one with the smallest id as
a ``response``, the others as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.llm import dictionaries
from keyroute.llm.shared_files import new_file, open_file
from keyroute.llm.storage import new_folder, sample_by_hash, stored
from keyroute.llm.text import whole
from keyroute.session import reach_workers

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
READ_BYTES = 1 << 17
ARCHIVE_BYTES = 1 << 27
SAMPLE_PAGES = 500
PAGE_ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, first_id: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit of page ``first_id`` with HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first_id is None else http
    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first_id is not None:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{PAGE_ID}{first_id}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_dictionary(file: BinaryIO) -> bytes:
    """The dictionary in the leading skippable frame, empty without one; leaves ``file`` at the first record."""
    head = file.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        file.seek(0)
        return b""
    length = struct.unpack("<I", head[4:])[0]
    found = file.read(length)
    if len(found) < length:
        raise ValueError("the archive ends within its dictionary")
    packed = found[:4] == struct.pack("<I", ZSTD_FRAME)
    return zstandard.ZstdDecompressor().decompress(found) if packed else found


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The content of each frame after the dictionary."""
    decoder = dictionaries.decompressor(read_dictionary(file))
    frame, parts = decoder.decompressobj(), []
    data = file.read(READ_BYTES)
    while data:
        parts.append(frame.decompress(data))  # nothing yet while a block is incomplete
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, decoder.decompressobj(), []
        else:
            data = b""
        data = data or file.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def headers_of(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if line)
    return {name.decode().strip().lower(): value.decode().strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """Type, ids, length and digest of one record; ``problem`` says what is wrong with it, if anything."""
    head, _, body = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    warc = headers_of(lines)
    length = int(n) if (n := warc.get("content-length", "")).isdecimal() else -1
    block, end = body[:max(length, 0)], body[max(length, 0):]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = headers_of(http.partition(b"\r\n")[2]).get("content-length", "")
    digest = warc.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = warc.get("warc-type")
    problem = None
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        problem = "version"
    elif missing := [name for name in REQUIRED if name.lower() not in warc]:
        problem = f"no {missing[0]}"
    elif length != len(block) or end != b"\r\n\r\n":
        problem = "record length"
    elif not stated.isdecimal() or kind == "response" and int(stated) != len(payload):
        problem = "payload length"
    elif kind == "response" and digest != payload_digest(payload):
        problem = "payload digest"

    def page(name: str) -> int | None:
        value = warc.get(name, "").strip("<>").removeprefix(PAGE_ID)
        return int(value) if value.lstrip("-").isdecimal() else None

    return {"page_id": page("warc-record-id"), "payload_bytes": int(stated) if stated.isdecimal() else None,
            "payload_digest": digest, "record_type": kind, "refers_to": page("warc-refers-to"), "problem": problem}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write all pages to archives in ``folder``; returns the stored list of files.

    A null page is an empty one.  Where several rows share both payload and the
    smallest id, each is a response.  Ids must be whole numbers or null.
    """
    reach_workers(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), whole(F.col(url_col)).alias("url"),
                        whole(F.col(html_col)).alias("html"))
    sample = sample_by_hash(rows, "page_id", SAMPLE_PAGES).select(
        F.substring("html", 1, dictionaries.SAMPLE_BYTES).alias("html"))
    dictionary = dictionaries.train([r["html"].encode() for r in sample.collect()])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    digest = F.sha1("html")
    firsts = stored(rows.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "repeated-pages")
    marked = rows.join(firsts, digest == firsts["digest"], "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
        .alias("first_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = dictionaries.compressor(dictionary)
        records = (r for batch in batches for r in batch.astype(object).where(batch.notna(), None).itertuples(index=False))
        page = next(records, None)
        while page is not None:
            with new_file(folder, ".warc.zst") as (path, file):
                if dictionary:
                    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                n = 0
                while page is not None and file.tell() < ARCHIVE_BYTES:
                    first = None if page.first_id is None else int(page.first_id)
                    own = None if page.page_id is None else int(page.page_id)
                    file.write(encoder.compress(record(own, page.url, page.html.encode(), first, date)))
                    n, page = n + 1, next(records, None)
            yield pd.DataFrame({"path": [path], "records": [n]})

    return stored(marked.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the files in column ``path``, each of which must hold as many as ``records`` says."""
    reach_workers(archives.sparkSession)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, records in (p for batch in batches for p in zip(batch["path"], batch["records"], strict=True)):
            with open_file(path) as file:
                rows, n = [], 0
                for data in frames(file):
                    rows.append(parse_record(data))
                    n += 1
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype(object)
                        rows = []
                if n != records:
                    raise ValueError(f"{path} holds {n} records, not {records}")
                yield pd.DataFrame(rows, columns=columns).astype(object)

    spread = archives.select("path", "records").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long, problem string")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared folder and read every record back."""
    spark: SparkSession = pages.sparkSession
    return read_archives(write_archives(pages, new_folder(spark, "warc")))
