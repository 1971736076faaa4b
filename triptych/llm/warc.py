"""WARC archives of web pages with a two-level capture index.

Tasks write one archive each, a compressed member per record. The index lists all records by
reversed host and path, in compressed blocks; a sparse directory holds each block's first key
and place. A lookup searches the directory, reads one block, and then the record's range.
Only files that the stored directory and index name count, so a task can run twice.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.stored import stored
from triptych.sources.storage import fresh_path, read_table

#: Index lines in a block.
BLOCK_LINES = 3000
#: Bytes of archives that one task reads back, that are dealt together, and that are read at once; a longer record is read alone.
TASK_BYTES, DEALT_BYTES, READ_BYTES = 64 << 20, 4 << 20, 1 << 20
#: Bytes between two records that are read rather than skipped.
GAP_BYTES = 64 << 10

_LINE = "key string, page_id long, record_type string, file string, start long, size long"


def url_key(url: str | None) -> str:
    """The host's labels in reverse, a bracket, and the path with its query: ``org,example)/a?b``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").lower().removeprefix("www.")
    except ValueError:  # not a URL, such as an unclosed bracket
        return ")" + (url or "").lower()
    return ",".join(reversed(host.split("."))) + ")" + ((parts.path or "/") + (f"?{parts.query}" if parts.query else "")).lower()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location that Spark may write with one slash after ``file:``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!//)", "file:///", path if re.match(r"[a-z0-9]+:/", path) else f"file://{path}"))


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(member: bytes) -> dict:
    """Headers of a compressed record by name, and its ``payload`` (null for a revisit) and ``payload_bytes``."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    record: dict = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(record["Content-Length"])].partition(b"\r\n\r\n")
    record["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
    record["payload"] = payload if record["WARC-Type"] == "response" else None
    return record


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for page_id, url, page, response in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "response")), strict=True):
                refers_to = response if response != page_id else None
                press = zlib.compressobj(3, wbits=31)
                member = press.compress(_record(page_id, url, (page or "").encode(), refers_to)) + press.flush()
                out.write(member)
                rows.append((url_key(url), page_id, "response" if refers_to is None else "revisit", name, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "page_id", "record_type", "file", "start", "size"), row, strict=True)) for row in rows],
                                             pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))
        if out is not None:
            out.close()
    return run


def _index_writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, at, out, lines = f"{uuid.uuid4().hex}.index", 0, None, []

        def block() -> pa.RecordBatch:
            nonlocal at, out, lines
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(data)
            row = {"first_key": [lines[0][0]], "last_key": [lines[-1][0]], "file": [name], "start": [at], "size": [len(data)]}
            at, lines = at + len(data), []
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    yield block()
        if lines:
            yield block()
        if out is not None:
            out.close()
    return run


class Archive:
    """Archived pages: a folder of files, the directory of their index blocks, and the bytes of all records."""

    def __init__(self, folder: str, directory: DataFrame, size: int):
        self.folder, self.directory, self.size = folder, directory, size

    def records(self) -> DataFrame:
        """Read every record back, as the index lists them.

        The index lines are dealt by archive file and place, so neighbouring records are read together.
        Returns ``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``.
        """
        folder = self.folder

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = _open(folder)
            for batch in batches:
                for place in batch.to_pylist():
                    with store.open_input_file(f"{root}/{place['file']}") as file:
                        lines = _block_lines(file.read_at(place["size"], place["start"]))
                    _, page_id, _, name, start, size = zip(*lines, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(page_id, pa.int64()), pa.array(name, pa.string()), pa.array(start, pa.int64()), pa.array(size, pa.int64())],
                                                     names=["page_id", "file", "start", "size"])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = _open(folder)
            for batch in batches:
                for name, start, run in _neighbours(batch.to_pylist()):
                    with store.open_input_file(f"{root}/{name}") as file:
                        data = memoryview(file.read_at(run[-1]["start"] + run[-1]["size"] - start, start))
                    rows = []
                    for line in run:
                        record = parse_record(data[line["start"] - start:line["start"] - start + line["size"]])
                        refers = record.get("WARC-Refers-To")
                        rows.append((line["page_id"], record["WARC-Target-URI"], record["payload"], record["payload_bytes"], record["WARC-Payload-Digest"].removeprefix("sha1:"), record["WARC-Type"], int(refers[10:-1]) if refers else None))
                    yield _record_batch(rows)

        # index lines are far smaller than their records, so the number of tasks goes by the records
        tasks = max(self.directory.sparkSession.sparkContext.defaultParallelism, self.size // TASK_BYTES + 1)
        lines = self.directory.repartition(tasks, "file", "start").mapInArrow(listed, "page_id long, file string, start long, size long")
        dealt = lines.repartition(tasks, "file", F.floor(F.col("start") / DEALT_BYTES)).sortWithinPartitions("file", "start")
        return dealt.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")

    def find(self, url: str) -> list[dict]:
        """The captures of a URL, by binary search in the directory and in a block, and range reads."""
        key, found = url_key(url), []
        store, root = _open(self.folder)
        for place in self.directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("first_key").collect():
            with store.open_input_file(f"{root}/{place.file}") as file:
                lines = _block_lines(file.read_at(place.size, place.start))
            at = bisect.bisect_left(lines, key, key=lambda line: line[0])
            while at < len(lines) and lines[at][0] == key:
                with store.open_input_file(f"{root}/{lines[at][3]}") as file:
                    found.append(parse_record(file.read_at(lines[at][5], lines[at][4])))
                at += 1
        return found


def _neighbours(lines: list[dict]) -> Iterator[tuple[str, int, list[dict]]]:
    """Runs of index lines, in order of file and place, whose records are read at once: ``file, start, lines``."""
    run: list[dict] = []
    for line in lines:
        if run and (line["file"] != run[0]["file"] or line["start"] - run[-1]["start"] - run[-1]["size"] > GAP_BYTES
                    or line["start"] + line["size"] - run[0]["start"] > READ_BYTES):
            yield run[0]["file"], run[0]["start"], run
            run = []
        run.append(line)
    if run:
        yield run[0]["file"], run[0]["start"], run


def _block_lines(data: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def write_archive(pages: DataFrame, least_bytes: int = 0) -> Archive:
    """Archive ``pages(page_id, url, html)`` under the session's shared folder.

    Of pages with equal payloads of ``least_bytes`` or more, that with the largest page_id is
    stored and the others refer to it. Null pages are empty. Rows that repeat a page_id are
    records of their own. Pages need a page_id; other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload)
    same = pages.where(F.octet_length(payload) >= least_bytes).groupBy(digest.alias("digest")).agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = pages.select("page_id", "url", "html", digest.alias("digest")).join(same, "digest", "left")
    response = F.when(F.octet_length(payload) >= least_bytes, F.coalesce("response", "page_id")).otherwise(F.col("page_id"))
    folder = fresh_path(pages.sparkSession, "archive")
    lines = stored(marked.select("page_id", "url", "html", response.alias("response")).mapInArrow(_writer(f"{folder}/records"), _LINE), "captures")
    relative = lines.withColumn("file", F.concat(F.lit("records/"), "file"))
    ordered = relative.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    directory = stored(ordered.mapInArrow(_index_writer(f"{folder}/index"), "first_key string, last_key string, file string, start long, size long")
                       .withColumn("file", F.concat(F.lit("index/"), "file")), "directory")
    return Archive(folder, directory, lines.agg(F.sum("size")).first()[0] or 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read it back, and describe each record."""
    return write_archive(read_table(spark, tables_dir, "pages")).records().select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
