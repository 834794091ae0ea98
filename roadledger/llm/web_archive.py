"""Web pages in WARC archives with a two-level index of their captures.

Tasks write one gzip member per record, so that any record can be read alone. A
page whose content another one already has becomes a ``revisit`` that refers to
the first. The index sorts all captures by their address, host name first and
reversed (``org,example)/path``), and packs them into compressed blocks; the
sparse directory at the end of each index file holds the first capture of every
block. A look-up searches the directory, then one block, and reads just the
byte ranges it needs.

Files are named at random and count only if the task that wrote them succeeded,
so repeated and lost tasks do no harm: no table refers to what they left.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import LAST, corpus_table, written
from roadledger.llm.words import slices
from roadledger.session import scratch_path

#: Shorter contents are always stored, never referred to.
SHORTEST = 100
#: An archive that has reached this size (bytes) is closed and another one begun.
ARCHIVE = 1 << 30
#: Bytes of an archive that one task reads back.
STRETCH = 64 << 20
#: Captures in a block of the index.
LINES = 3000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:x-page:"
CAPTURE = "url_key string, page_id long, archive string, offset long, length long"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder if re.match(r"\w+:/", folder) else f"file://{folder}"))


def url_key(url: str | None) -> str:
    """The address with its host's labels reversed, so that a site's pages sort together: ``org,example,www)/a?b``.

    Scheme and fragment do not count. What is no address keeps its text.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return quote(url, safe="/?&=%+,;:@!*'()~", errors="replace")
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" if host else ""
    return quote(key + (parts.path or "/" if host else parts.path) + (f"?{parts.query}" if parts.query else ""), safe="/?&=%+,;:@!*'()~", errors="replace")


def _record(page_id: int | None, url: str | None, body: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the headers of its page and no content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http + (body if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="/?#[]@!$&'()*+,;=:%~", errors="replace"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD}{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's WARC fields, the length its page has, and the content it holds."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, body = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), body


def _with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, its ``digest``, and in ``refers_to`` the smallest id with the same content."""
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"), F.sha2(body, 256).alias("digest"))
    long = rows.where(F.octet_length("html") >= SHORTEST)
    shared = long.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Stored first: Spark then broadcasts it if it is small, or splits the pages of a frequent content.
    shared = written(shared.select("digest", "original"), "shared-contents")
    refers_to = F.when(F.coalesce(F.col("page_id"), F.lit(LAST)) != F.col("original"), F.col("original"))
    return rows.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("original")


def write_archives(pages: DataFrame, folder: str, archive: int = ARCHIVE) -> DataFrame:
    """Writes every page into archives under ``folder`` and returns where each capture lies.

    Of pages with equal contents of at least 100 bytes the one with the smallest
    ``page_id`` is stored; the others refer to it. A missing ``html`` is an empty
    page, a missing id comes last, and rows that repeat an id are captures of
    their own. Other columns are not archived.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = file_system(folder)
        target.create_dir(root, recursive=True)
        out = name = None
        try:
            for batch in (part for whole in batches for part in slices(whole, "html")):
                rows = []
                for page_id, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                    if out is None or out.tell() >= archive:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = target.open_output_stream(f"{root}/{name}", compression=None)
                    page, address = page_id.as_py(), url.as_py()
                    record = gzip.compress(_record(page, address, bytes(html.as_buffer()), digest.as_py(), refers_to.as_py(), date), 4, mtime=0)
                    rows.append((url_key(address), page, name, out.tell(), len(record)))
                    out.write(record)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["url_key", "page_id", "archive", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    rows = _with_originals(pages).select("page_id", "url", "html", "digest", "refers_to")
    return written(rows.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str, lines: int = LINES) -> DataFrame:
    """Writes the index of ``captures`` under ``folder``; returns one row per index file with its first capture.

    Captures without an id come last within their address.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = file_system(folder)
        target.create_dir(root, recursive=True)
        name, directory, held = f"{uuid.uuid4().hex}.idx", [], []
        with target.open_output_stream(f"{root}/{name}", compression=None) as out:

            def store(rows: list) -> None:
                block = gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6, mtime=0)
                directory.append((rows[0][0], rows[0][1], out.tell(), len(block)))
                out.write(block)

            for batch in batches:
                held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
                while len(held) >= lines:
                    store(held[:lines])
                    held = held[lines:]
            if held:
                store(held)
            last = gzip.compress("\n".join(map(json.dumps, directory)).encode(), 6, mtime=0)
            out.write(last + struct.pack(">q", len(last)))
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*directory[0][:2], name)], names=["url_key", "page_id", "index_file"])

    rows = captures.withColumn("page_id", F.coalesce("page_id", F.lit(LAST)))
    order = ["url_key", "page_id", "archive", "offset"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(write, "url_key string, page_id long, index_file string"), "index-files")


class _IndexFile:
    """Reads one index file: its directory at once, its blocks when they are needed."""

    def __init__(self, target: fs.FileSystem, path: str):
        self.file = target.open_input_file(path)
        end = self.file.size() - 8
        length = struct.unpack(">q", self.file.read_at(8, end))[0]
        self.directory = self._rows(end - length, length)
        self.firsts = [tuple(d[:2]) for d in self.directory]
        self.number, self.block = None, []

    def _rows(self, offset: int, length: int) -> list[list]:
        return [json.loads(line) for line in gzip.decompress(self.file.read_at(length, offset)).split(b"\n")]

    def between(self, low: tuple[str, int], high: tuple[str, int]) -> Iterator[list]:
        """The captures from ``low`` to ``high``, both included."""
        first = max(bisect_left(self.firsts, low) - 1, 0)
        for number in range(first, bisect_right(self.firsts, high)):
            if number != self.number:
                self.number, self.block = number, self._rows(*self.directory[number][2:])
            start = bisect_left(self.block, low, key=lambda r: tuple(r[:2]))
            yield from self.block[start : bisect_right(self.block, high, key=lambda r: tuple(r[:2]))]


def look_up(wanted: DataFrame, index_files: DataFrame, folder: str) -> DataFrame:
    """The captures of ``wanted``: rows with a ``url`` and a ``page_id``, or without an id for all captures of the url.

    Rows that find nothing have no result; repeated rows repeat theirs.
    ``index_files`` is what :func:`write_index` returned for ``folder``.
    """
    # One row per index file, not per capture or block.
    files = index_files.orderBy("url_key", "page_id", "index_file").collect()
    firsts, names = [tuple(f[:2]) for f in files], [f.index_file for f in files]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each wanted row with the index files that can hold its captures."""
        for batch in batches:
            rows = []
            for url, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = url_key(url)
                low, high = (key, -(2**63) if page is None else page), (key, LAST if page is None else page)
                places = range(max(bisect_left(firsts, low) - 1, 0), bisect_right(firsts, high))
                rows += [(names[i], key, low[1], high[1]) for i in places]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["index_file", "url_key", "low", "high"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = file_system(folder)
        name = index = None
        for batch in batches:
            rows = []
            for file, key, low, high in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    name, index = file, _IndexFile(target, f"{root}/{file}")
                rows += index.between((key, low), (key, high))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["url_key", "page_id", "archive", "offset", "length"])

    places = wanted.select("url", F.col("page_id").cast("long")).mapInArrow(assign, "index_file string, url_key string, low long, high long")
    found = places.repartition("index_file").sortWithinPartitions("index_file", "url_key", "low").mapInArrow(search, CAPTURE)
    return found.withColumn("page_id", F.when(F.col("page_id") != LAST, F.col("page_id")))


def read_records(captures: DataFrame, folder: str, contents: bool = True) -> DataFrame:
    """The archived records of ``captures``, read by their byte ranges and checked against their digests.

    ``payload_bytes`` and ``payload_digest`` describe the page's whole content,
    also for a revisit; ``payload`` is the content stored in the record itself,
    null for revisits and without ``contents``. See :func:`with_contents`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = file_system(folder)
        name = file = None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != name:
                    name, file = archive, target.open_input_file(f"{root}/{archive}")
                fields, size, body = parsed(gzip.decompress(file.read_at(length, offset)))
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                if kind == "response" and (len(body), hashlib.sha256(body).hexdigest()) != (size, digest):
                    raise ValueError(f"damaged record in {archive} at {offset}")
                rows.append((_page(fields["WARC-Record-ID"]), size, digest, kind, _page(fields.get("WARC-Refers-To")), body if contents and kind == "response" else None))
                held += len(body) if contents else 0
                if held > 4_000_000:
                    yield _records(rows)
                    rows, held = [], 0
            yield _records(rows)

    # A fixed number of partitions: Spark would merge them for their few bytes, not knowing how much each row reads.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = captures.select("archive", "offset", "length").repartition(tasks, "archive", F.floor(F.col("offset") / STRETCH))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
    return near.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD)
    return int(number) if number else None


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def with_contents(records: DataFrame) -> DataFrame:
    """``records`` with the content of the page a revisit refers to as its own ``payload``."""
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload").alias("original"))
    revisits = records.where("record_type = 'revisit'").join(stored, "refers_to", "left")
    revisits = revisits.withColumn("payload", F.col("original")).select(*records.columns)
    return records.where("record_type = 'response'").unionByName(revisits)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, indexes the archives, and reads every page's record back through the index."""
    pages = corpus_table(spark, folder, "pages")
    archives, index = scratch_path(spark, "archives"), scratch_path(spark, "capture-index")
    index_files = write_index(write_archives(pages, archives), index)
    return read_records(look_up(pages, index_files, index), archives, contents=False).drop("payload")
