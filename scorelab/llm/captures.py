"""Web archives (WARC) with a two-level index of their captures.

Pages are sorted by their URL with the host reversed, so that captures of one site lie
together, and each task writes one stretch of that order:

- an archive of records, each compressed on its own so that it can be read alone;
- an index whose sorted lines (key, page, place of the record) are compressed in blocks;
- a sparse directory with the first key and the place of every block.

A look-up searches the archives' first keys, then one directory, then one block by
bisection, and reads only that block and the records it asks for.

Payloads of at least 100 bytes that several pages share are stored once, with the smallest
page id; the other pages get revisit records that refer to it.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import staged
from scorelab.session import fresh_uri

BLOCK_LINES = 1000
LEAST_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVES = "first_key string, archive string, index string, directory string, captures long"
_CAPTURE = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long"
)


def url_key(url: Column) -> Column:
    """The URL as a sort key: host labels from the top level down, then the path and query.
    Scheme, login, port and fragment are left out. A text that is no URL is its own key, null
    the empty one."""
    form = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, form, 1)), r"\.")), ",")
    key = F.when(url.rlike(form), F.concat(host, F.lit(")"), F.regexp_extract(url, form, 2)))
    return F.coalesce(key, url, F.lit(""))


def _record(kind: str, row: dict, when: str) -> bytes:
    """One WARC record, compressed."""
    payload = row["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if kind == "revisit" else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        f"WARC-Date: {when}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
    ]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe='%/:?#[]@!$&()*+,;=~-._')}")
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    whole = "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    return zlib.compress(whole, 6, 31)


def parse_record(member: bytes) -> dict:
    """Headers (names in lower case), HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    named = lambda lines: {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
    headers = named(head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return {"headers": headers, "http": named(http.decode().split("\r\n")[1:]), "payload": payload}


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _writer(folder: str, when: str):
    """Writes a task's sorted pages; file names are new for every attempt, and only those
    of the attempt that succeeds are ever listed."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, lines, directory, count = None, [], [], 0
        store, root = _open(folder)
        name = uuid.uuid4().hex
        paths = [f"{name}.warc.gz", f"{name}.index.gz", f"{name}.directory"]
        archive = index = None
        at = [0, 0]

        def end_block() -> None:
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode(), 6, 31)
            directory.append([lines[0][0], at[1], len(block)])
            index.write(block)
            at[1] += len(block)
            lines.clear()

        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(i)[k].as_py() for i, n in enumerate(batch.schema.names)}
                if archive is None:
                    store.create_dir(root, recursive=True)
                    archive, index = (store.open_output_stream(f"{root}/{p}", compression=None) for p in paths[:2])
                    first = row["key"]
                kind = "response" if row["refers_to"] is None else "revisit"
                record = _record(kind, row, when)
                archive.write(record)
                lines.append([row["key"], row["url"], at[0], len(record)])
                at[0] += len(record)
                count += 1
                if len(lines) == BLOCK_LINES:
                    end_block()
        if archive is None:
            return
        if lines:
            end_block()
        archive.close()
        index.close()
        with store.open_output_stream(f"{root}/{paths[2]}") as out:
            out.write(json.dumps(directory).encode())
        row = [first, *paths, count]
        yield pa.record_batch([pa.array([x]) for x in row], ["first_key", "archive", "index", "directory", "captures"])

    return write


@dataclass
class CaptureStore:
    """Archives under ``folder``; ``archives`` lists them with their first keys."""

    folder: str
    archives: DataFrame

    def read_all(self) -> DataFrame:
        """Every capture, read through the index: its page, the size and SHA-256 of its whole
        payload, the record's type and, for revisits, the page it refers to."""
        folder = self.folder

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = _open(folder)
            for batch in batches:
                for row in batch.to_pylist():
                    for _, at, size in _directory(store, root, row):
                        yield _captures(store, root, row, _block(store, root, row, at, size))

        # One archive is one task's work, however small its row in the list is.
        spread = self.archives.repartition(max(1, self.archives.count()), "archive")
        return spread.mapInArrow(read, _CAPTURE)

    def find(self, urls: Sequence[str]) -> DataFrame:
        """The captures of a few given URLs (a scheme, port or fragment makes no difference),
        without reading any other record."""
        spark, folder = self.archives.sparkSession, self.folder
        asked = spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url")))
        keys = sorted({r[0] for r in asked.collect()})
        order = self.archives.orderBy("first_key").select("first_key").toLocalIterator()
        firsts = [r[0] for r in order]
        near = {firsts[k] for key in keys for k in _spans(firsts, key)}

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = _open(folder)
            for batch in batches:
                for row in batch.to_pylist():
                    directory = _directory(store, root, row)
                    starts = [d[0] for d in directory]
                    for k in sorted({k for key in keys for k in _spans(starts, key)}):
                        lines = _block(store, root, row, *directory[k][1:])
                        held = [x[0] for x in lines]
                        hits = []
                        for key in keys:
                            i = bisect_left(held, key)
                            while i < len(held) and held[i] == key:
                                hits.append(lines[i])
                                i += 1
                        yield _captures(store, root, row, hits)

        return self.archives.where(F.col("first_key").isin(sorted(near))).mapInArrow(read, _CAPTURE)


def _spans(firsts: Sequence[str], key: str) -> Iterator[int]:
    """Which of the sorted stretches, given their first keys, may hold ``key``."""
    k = max(bisect_left(firsts, key) - 1, 0)
    while k < len(firsts) and firsts[k] <= key:
        yield k
        k += 1


def _directory(store: fs.FileSystem, root: str, row: dict) -> list[list]:
    with store.open_input_stream(f"{root}/{row['directory']}") as f:
        return json.loads(f.read())


def _block(store: fs.FileSystem, root: str, row: dict, at: int, size: int) -> list[list]:
    with store.open_input_file(f"{root}/{row['index']}") as f:
        lines = zlib.decompress(f.read_at(size, at), 31)
    return [json.loads(x) for x in lines.decode().split("\n")]


def _captures(store: fs.FileSystem, root: str, row: dict, lines: list[list]) -> pa.RecordBatch:
    """Read the records of index lines, each by its range."""
    from hashlib import sha256

    number = lambda value: int(value[len("<urn:page:") : -1]) if value and value != "<urn:page:>" else None
    found = []
    with store.open_input_file(f"{root}/{row['archive']}") as f:
        for _, url, at, size in lines:
            record = parse_record(f.read_at(size, at))
            headers, kind = record["headers"], record["headers"]["warc-type"]
            if kind == "revisit":
                length = int(record["http"]["content-length"])
                digest = headers["warc-payload-digest"].partition(":")[2]
            else:
                length, digest = len(record["payload"]), sha256(record["payload"]).hexdigest()
            page, first = (number(headers.get(name)) for name in ("warc-record-id", "warc-refers-to"))
            found.append((page, url, length, digest, kind, first))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = list(zip(*found)) or [()] * 6
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def archive_pages(pages: DataFrame, when: str = "1970-01-01T00:00:00Z") -> CaptureStore:
    """Write a record for every row of ``pages`` (page_id, url, html).

    A null html is an empty payload. Rows without a page id are responses and are never
    referred to. Repeated rows are separate captures. Files go to a new folder under the
    shared work root, which must be on storage that pyarrow can write to.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    large = F.octet_length("payload") >= LEAST_SHARED_BYTES
    firsts = (
        rows.where(large & F.col("page_id").isNotNull())
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("_digest", "first")
    )
    joined = rows.join(staged(firsts, "shared_payloads"), F.col("digest") == F.col("_digest"), "left")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    ready = joined.select("page_id", "url", "payload", "digest", refers.alias("refers_to"), url_key(F.col("url")).alias("key"))
    order = ["key", "page_id"]
    ready = ready.repartitionByRange(*order).sortWithinPartitions(*order)
    folder = fresh_uri(spark, "archives")
    return CaptureStore(folder, staged(ready.mapInArrow(_writer(folder, when), _ARCHIVES), "archive_list"))
