"""Web captures in WARC archives with a two-level index for random access.

Writing: every task appends its pages to archives of its own, one gzip member per record, so a record can
be read by its byte range. Among captures with equal payloads of at least MIN_SHARED_BYTES the one with the
smallest page id is stored as a response; the others become revisit records that refer to it.

Index: captures are sorted by their reversed-host key (``com,example)/path``) and packed into compressed
blocks; each index file has a sparse directory of its blocks, and a short list names the files by first key.

Reading: a wanted capture is found by binary search in the list, the directory and the block, and only its
byte range is read from the archive. A revisit returns the digest and size it was stored with, and the payload of
the response it refers to.

Archives and index are written with pyarrow's file systems, to any folder that all executors reach. Null
html is an empty payload, a null url has an empty key; repeated rows are captures of their own; an empty
table gives an empty archive.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.session import materialize

MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 512
# Payloads with copies, a digest and an url each, that are sent to every task at most; beyond it the join shuffles.
SHARED_MAX = 300_000

_CAPTURE = "key string, archive string, offset long, length long"
_READ = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def sort_key(url: str | None) -> str:
    """The url with its host reversed, without scheme and default port: ``com,example)/path?query``."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def capture_key(url: str | None, page_id: int | None) -> str:
    """Sort key of one capture: the url's key, then the page id."""
    clean = "".join(c if c > " " else f"%{ord(c):02X}" for c in sort_key(url))
    return f"{clean} {'' if page_id is None else page_id}"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, refers_to_url: str | None, revisit: bool) -> bytes:
    """One WARC 1.1 record; a revisit holds the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    plain = lambda address: None if address is None else address.replace("\r", "%0D").replace("\n", "%0A")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Target-URI": plain(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "WARC-Refers-To-Target-URI": plain(refers_to_url) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by ``record_bytes``; the digest is computed anew where a payload is there."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(found) if (found := fields.get(name, "").removeprefix("<urn:page:")[:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2])
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload_bytes": size if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _write_rows(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the pages to new archives; yields where each capture went."""
    store, root = fs.FileSystem.from_uri(folder)
    out = name = None
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            if out is None or out.tell() >= ARCHIVE_BYTES:
                if out:
                    out.close()
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            record = record_bytes(page["page_id"], page["url"], page["payload"], page["digest"], page["refers_to"], page["refers_to_url"], page["revisit"])
            at = out.tell()
            out.write(gzip.compress(record, 4, mtime=0))
            rows.append((capture_key(page["url"], page["page_id"]), name, at, out.tell() - at))
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "archive", "offset", "length"])
    if out:
        out.close()


def _index_rows(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted captures into one index file with its directory; yields its first key and name."""
    store, root = fs.FileSystem.from_uri(folder)
    name, directory, lines = uuid.uuid4().hex, [], []
    out = None

    def flush() -> None:
        at = out.tell()
        out.write(zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode()))
        directory.append((lines[0][0], at, out.tell() - at))
        lines.clear()

    for batch in batches:
        for line in zip(*(column.to_pylist() for column in batch.columns)):
            out = out or store.open_output_stream(f"{root}/{name}.blocks", compression=None)
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                flush()
    if lines:
        flush()
    if out:
        out.close()
        with store.open_output_stream(f"{root}/{name}.directory", compression=None) as listing:
            listing.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "name": [name]})


def write_captures(pages: DataFrame, folder: str) -> None:
    """Store the pages (page_id, url, html) in archives under the folder, and index them."""
    for part in ("archives", "index"):
        store, root = fs.FileSystem.from_uri(f"{folder}/{part}")
        store.create_dir(root)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (
        keyed.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.min_by("url", "page_id").alias("original_url"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1 and original is not null")
        .select(F.col("digest").alias("_digest"), "original", "original_url")
    )
    known = keyed.join(broadcast_if_bounded(shared, SHARED_MAX), F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    marked = known.select("page_id", "url", "payload", "digest", F.when(revisit, F.col("original")).alias("refers_to"), F.col("original_url").alias("refers_to_url"), revisit.alias("revisit"))
    written = materialize(marked.mapInArrow(partial(_write_rows, f"{folder}/archives"), _CAPTURE), "captures")
    ordered = written.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(partial(_index_rows, f"{folder}/index"), "first_key string, name string").write.parquet(f"{folder}/files")


class CaptureReader:
    """Looks captures up in the index and reads their byte ranges; the last block used stays open."""

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.files = files
        self.name: str | None = None
        self.block_at: int | None = None
        self.open: dict[str, pa.NativeFile] = {}

    def _range(self, path: str, at: int, size: int) -> bytes:
        if path not in self.open:
            if len(self.open) >= 64:
                self.open.pop(next(iter(self.open))).close()
            self.open[path] = self.store.open_input_file(f"{self.root}/{path}")
        self.open[path].seek(at)
        return self.open[path].read(size)

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Archive, offset and length of the captures under a key."""
        # Equal keys may start in the file or block before the one whose first key is equal.
        file = max(0, bisect.bisect_left(self.files, key, key=lambda f: f[0]) - 1)
        while file < len(self.files) and self.files[file][0] <= key:
            name = self.files[file][1]
            if name != self.name:
                with self.store.open_input_file(f"{self.root}/index/{name}.directory") as listing:
                    self.name, self.directory, self.block_at = name, json.loads(listing.read()), None
            block = max(0, bisect.bisect_left(self.directory, key, key=lambda b: b[0]) - 1)
            while block < len(self.directory) and self.directory[block][0] <= key:
                if block != self.block_at:
                    _, at, size = self.directory[block]
                    lines = zlib.decompress(self._range(f"index/{name}.blocks", at, size)).decode().split("\n")
                    self.block, self.block_at = [line.split("\t") for line in lines], block
                line = bisect.bisect_left(self.block, key, key=lambda x: x[0])
                while line < len(self.block) and self.block[line][0] == key:
                    yield self.block[line][1], int(self.block[line][2]), int(self.block[line][3])
                    line += 1
                block += 1
            file += 1

    def read(self, key: str) -> Iterator[dict]:
        for archive, at, size in self.find(key):
            yield parse_record(gzip.decompress(self._range(f"archives/{archive}", at, size)))

    def original(self, revisit: dict) -> dict:
        """The response that a revisit refers to."""
        url = revisit["refers_to_url"]
        # Line breaks stand escaped in the record, but not in the url that the index was made from.
        forms = dict.fromkeys((url, url and url.replace("%0D", "\r").replace("%0A", "\n")))
        return next(row for form in forms for row in self.read(capture_key(form, revisit["refers_to"])))


def _read_rows(folder: str, files: list[tuple[str, str]], payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = CaptureReader(folder, files)
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string())] + [("payload", pa.binary())] * payloads
    )
    for batch in batches:
        rows, held = [], 0
        for key in batch.column("key").to_pylist():
            for row in reader.read(key):
                if payloads and row["refers_to"] is not None:
                    row["payload"] = reader.original(row)["payload"]
                rows.append(row)
                held += len(row["payload"] or b"") * payloads
                if held > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [capture_key(*x) for x in zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist())]
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string())})


def read_captures(wanted: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The stored captures of the wanted (page_id, url); those not stored are left out."""
    spark: SparkSession = wanted.sparkSession
    # One row for each task that wrote the index.
    files = sorted((r["first_key"], r["name"]) for r in spark.read.parquet(f"{folder}/files").collect())
    keys = wanted.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(_key_rows, "key string").distinct()
    # A set number of parts, for Spark would merge such small keys into one task that reads every record.
    parts = max(len(files), spark.sparkContext.defaultParallelism)
    near = keys.repartitionByRange(parts, "key").sortWithinPartitions("key")
    schema = _READ if payloads else _READ.removesuffix(", payload binary")
    return near.mapInArrow(partial(_read_rows, folder, files, payloads), schema)
