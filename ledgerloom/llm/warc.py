"""Web archives (WARC 1.1): writing pages with revisits, and reading records back from their segments.

HTTP responses are stored with chunked transfer framing.  A record longer than ``segment_bytes`` is
cut into a first segment and continuation records.  Reading groups continuations by the id of the
record they continue, orders them by segment number, checks the total length and removes the
framing."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.llm.files import new_folder, one_task_each, open_file
from ledgerloom.llm.frames import kept, pieces

SEGMENT_BYTES = 64 << 10
FILE_BYTES = 1 << 30
CHUNK_BYTES = 16 << 10
_DATE = "2024-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if a chunk is cut off or its size is no number."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes | None:
    """The decoded payload of an HTTP response block; None if it is damaged."""
    head, blank, body = block.partition(b"\r\n\r\n")
    if not blank:
        return None
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    raw = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(raw) + pack.flush()


def _fields(record_id: str, page_id: object, url: str | None, payload_digest: str) -> dict[str, object]:
    url = None if url is None else "".join(c for c in url if c.isprintable() and c != " ")
    page = None if page_id is None else quote(str(page_id), safe="")
    return {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": _DATE, "WARC-Target-URI": url, "WARC-Payload-Digest": payload_digest, "Page-ID": page}


def _response(fields: dict[str, object], payload: bytes, segment_bytes: int) -> Iterator[bytes]:
    """The compressed records of a response, in one or more segments."""
    block = _HTTP + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    http = {"Content-Type": "application/http; msgtype=response"}
    yield _record({"WARC-Type": "response", **fields, **http, "WARC-Segment-Number": 1 if len(cuts) > 1 else None}, block[:segment_bytes])
    for number, at in enumerate(cuts[1:], 2):
        segment = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{_new_id()}>", "WARC-Date": _DATE, "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(cuts) else None,
        }
        yield _record(segment, block[at : at + segment_bytes])


def _revisit(fields: dict[str, object], first: str) -> bytes:
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record({"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To": f"<{first}>", **fields}, b"")


def _new_id() -> str:
    return f"urn:uuid:{uuid.uuid4()}"


class _Archives:
    """Writes records to archives in a folder, a new one after every FILE_BYTES; ``written`` has (path, records) of each."""

    def __init__(self, folder: str):
        self.folder, self.out, self.written = folder, None, []

    def add(self, records: Iterable[bytes]) -> None:
        if self.out is None:
            self.path, self.size, self.count = f"{self.folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
            self.out = open_file(self.path, "w")
        for record in records:
            self.out.write(record)
            self.size += len(record)
        self.count += 1
        if self.size >= FILE_BYTES:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None
            self.written.append((self.path, self.count))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write a record per row of ``pages`` to compressed archives in ``folder``; returns (path, records).

    Of rows with equal payloads of at least ``least_revisit`` bytes, the one with the smallest id is a
    response and the others revisit it.  A null page is an empty payload.  Every record has an id of its
    own and the page's id in the field ``Page-ID``; rows that repeat the smallest id and rows with a null
    id, which lack the field, are all responses."""
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("payload")
    ).withColumn("same", F.sha1("payload"))
    shared = rows.filter(F.octet_length("payload") >= least_revisit).groupBy("same").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    firsts = kept(shared.filter("n > 1").select("same", "first"))
    id_type, id_arrow = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)
    names = ["path", "records", "same", "record_id", "id", "url", "digest"]

    # Responses are written first; revisits wait until the record that they refer to has its id.
    def respond(batches):
        archives = _Archives(folder)
        for piece in pieces(batches, "payload"):
            ids, waits = [], []
            for key, url, payload, first in zip(*(piece[c].to_pylist() for c in ("id", "url", "payload", "first"))):
                name, sha1 = _new_id(), f"sha1:{digest(payload)}"
                wait = first is not None and key is not None and key != first
                if not wait:
                    archives.add(_response(_fields(name, key, url, sha1), payload, segment_bytes))
                ids.append(name if first is not None and key == first else None)
                waits.append(sha1 if wait else None)
            no_file = [pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.int64())]
            told = pa.RecordBatch.from_arrays([*no_file, piece["same"], pa.array(ids, pa.string()), piece["id"], piece["url"], pa.array(waits, pa.string())], names)
            yield told.filter(pc.or_(pc.is_valid(told["record_id"]), pc.is_valid(told["digest"])))
        archives.close()
        for path, count in archives.written:
            none = [pa.nulls(1, t) for t in (pa.string(), pa.string(), id_arrow, pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64()), *none], names)

    joined = rows.join(firsts, "same", "left").select("id", "url", "payload", "same", "first")
    done = kept(joined.mapInArrow(respond, f"path string, records long, same string, record_id string, id {id_type}, url string, digest string"))

    def revisit(batches):
        archives = _Archives(folder)
        for batch in batches:
            for key, url, sha1, first in zip(*(c.to_pylist() for c in batch.columns)):
                archives.add([_revisit(_fields(_new_id(), key, url, sha1), first)])
        archives.close()
        for path, count in archives.written:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    targets = done.filter("record_id IS NOT NULL").groupBy("same").agg(F.min("record_id").alias("target"))
    waiting = done.filter("digest IS NOT NULL").select("same", "id", "url", "digest").join(targets, "same")
    revisits = kept(waiting.select("id", "url", "digest", "target").mapInArrow(revisit, "path string, records long"))
    return done.filter("path IS NOT NULL").select("path", "records").union(revisits)


def _parsed(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields by lower-case name, block) of every record in an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


_SEGMENTS = "record_id string, page_id string, type string, url string, refers_to string, digest string, number int, total_length long, block binary"


def read_segments(files: DataFrame) -> DataFrame:
    """Every record of the archives in ``files`` (path), one row each, segments unjoined."""
    names = [f.split()[0] for f in _SEGMENTS.split(", ")]

    def read(batches):
        rows, size = [], 0

        def batch():
            types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for path in (p for b in batches for p in b["path"].to_pylist()):
            with open_file(path, "r") as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, block in _parsed(stream):
                    get = lambda name, to=str: to(fields[name].strip("<>")) if name in fields else None
                    rows.append((
                        get("warc-segment-origin-id") or get("warc-record-id"), get("page-id", unquote), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"),
                        get("warc-payload-digest"), get("warc-segment-number", int), get("warc-segment-total-length", int), block,
                    ))
                    size += len(block)
                    if size > 16 << 20:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    return one_task_each(files.select("path")).mapInArrow(read, _SEGMENTS)


def reassemble(segments: DataFrame) -> DataFrame:
    """(record_id, page_id, type, url, refers_to, digest, payload): whole records with decoded payloads.

    Segments of a record are joined in order of their numbers; a repeated segment counts once.  The
    payload is null if a segment is missing, the total length differs or the framing is damaged, and
    for revisits, which have none.  Continuations without a first segment give a record of null type."""
    whole = segments.filter("number IS NULL").drop("number", "total_length")
    parts = segments.filter("number IS NOT NULL").dropDuplicates(["record_id", "number"]).groupBy("record_id").agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("page_id", "type", "url", "refers_to", "digest")),
        F.max("total_length").alias("length"), F.max("number").alias("last"), F.count("*").alias("n"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["block"]))
    complete = (F.col("n") == F.col("last")) & (F.octet_length("block") == F.col("length"))
    joined = parts.withColumn("block", block).select("record_id", "page_id", "type", "url", "refers_to", "digest", F.when(complete, F.col("block")).alias("block"))

    def decode(batches):
        for piece in pieces(batches, "block"):
            types, stored = piece["type"].to_pylist(), piece["block"].to_pylist()
            payload = [payload_of(b) if t == "response" and b is not None else None for t, b in zip(types, stored)]
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(payload, pa.binary())], [*piece.schema.names[:-1], "payload"])

    schema = "record_id string, page_id string, type string, url string, refers_to string, digest string, payload binary"
    return whole.union(joined).mapInArrow(decode, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` written to archives and read back: size and digest of each payload, and which page it repeats."""
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "archives"))
    records = kept(
        reassemble(read_segments(files)).select(
            "record_id", F.col("page_id").try_cast("long").alias("page_id"), F.col("refers_to").alias("target"), F.col("type").alias("record_type"),
            F.octet_length("payload").cast("long").alias("size"), F.substring_index("digest", ":", -1).alias("payload_digest"),
        )
    )
    firsts = records.filter("record_type = 'response'").select(F.col("record_id").alias("target"), F.col("page_id").alias("refers_to"), F.col("size").alias("first_size"))
    return records.join(firsts, "target", "left").select(
        "page_id", F.coalesce("size", "first_size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
