"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; then each record is one frame.
The reader loads the dictionary from there, decodes frame by frame and checks headers, lengths and
digests, so its memory is bounded by the largest record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm.frames import table, written
from lodgeprep.sources.workspace import new_folder

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: A payload from so many bytes on is stored once; records with an equal one refer to it.
MIN_SHARED_BYTES = 1000
MAX_ARCHIVE_BYTES = 64 << 20
#: The dictionary is trained on the beginnings of at most so many payloads.
DICTIONARY_PAYLOADS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 64 << 10, 64 << 10
READ_BYTES = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD = ("record_id string, record_type string, url string, payload_bytes long, "
          "payload_digest string, refers_to string, payload binary, problem string")


def with_references(pages: DataFrame, key: str, payload: str,
                    min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Rows (key, url, payload, digest, refers_to): refers_to is the largest key with an equal
    payload, or NULL where that is the row's own or the payload is shorter than ``min_bytes``."""
    rows = pages.select(F.col(key).alias("key"), "url",
                        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1"))
    shared = written(shared.select("digest", "first"), "shared-payloads")
    return (rows.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("key"), F.col("first")))
            .select("key", "url", "payload", "digest", "refers_to"))


def dictionary_samples(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """The beginnings of some payloads, one for each chosen key.

    The keys are chosen first, so only the chosen payloads are sent anywhere.
    """
    rows = pages.select(F.col(key).alias("key"), F.encode(payload, "UTF-8").alias("payload"))
    chosen = rows.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(DICTIONARY_PAYLOADS)
    return (rows.join(F.broadcast(chosen), "key")
            .groupBy("key").agg(F.max(F.substring("payload", 1, SAMPLE_BYTES)).alias("payload"))
            .select("payload").where("payload IS NOT NULL"))


def train_dictionary(pages: DataFrame, key: str, payload: str) -> bytes:
    """A dictionary for the payloads, or none if there are too few to learn from."""
    samples = sorted(bytes(r[0]) for r in dictionary_samples(pages, key, payload).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(row: dict, date: str) -> bytes:
    """The bytes of one record: a response, or a revisit without payload if it refers to another."""
    payload = row["payload"]
    head = {"WARC-Type": "revisit" if row["refers_to"] is not None else "response",
            "WARC-Record-ID": f"<urn:page:{row['key']}>", "WARC-Date": date}
    if row["url"] is not None:
        head["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"])
    head["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
    head["WARC-Payload-Length"] = len(payload)
    block = HTTP % len(payload)
    if row["refers_to"] is None:
        block += payload
    else:
        head["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str, dictionary: bytes, date: str,
           max_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        out, name, size, n, done = None, "", 0, 0, []
        for batch in batches:
            for row in (r for part in range(0, len(batch), 100) for r in batch.slice(part, 100).to_pylist()):
                if out is None:
                    # A name of its own for each try of a task: only files in the result count.
                    name, size, n = f"{path}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(name)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = packer.compress(record(row, date))
                out.write(frame)
                size, n = size + len(frame), n + 1
                if size >= max_bytes:
                    out.close()
                    done.append((name, n))
                    out = None
        if out is not None:
            out.close()
            done.append((name, n))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())],
            ["path", "n_records"])
    return write


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", payload: str = "html",
                   date: str | None = None, min_shared_bytes: int = MIN_SHARED_BYTES,
                   max_archive_bytes: int = MAX_ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each row and returns the archives as rows (path, n_records).

    ``pages`` has a column url (NULL: the record names none). A NULL payload counts as empty. Rows with
    one key give a record each.
    ``folder`` is a URI that all executors can write to.
    """
    rows = with_references(pages, key, payload, min_shared_bytes)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    task = _write(folder, train_dictionary(pages, key, payload), date, max_archive_bytes)
    return written(rows.mapInArrow(task, "path string, n_records long"), "archives")


def frames(stream, chunk: int = READ_BYTES) -> Iterator[tuple[bytes, str | None]]:
    """The decoded frames of an archive; a damaged frame ends it with a problem."""
    rest, known = stream.read(chunk), None
    while rest:
        while len(rest) < 8 and (more := stream.read(chunk)):
            rest += more
        magic, size = struct.unpack("<II", rest[:8].ljust(8, b"\0"))
        if magic in SKIPPABLE_FRAMES:
            while len(rest) < 8 + size and (more := stream.read(chunk)):
                rest += more
            if magic == DICTIONARY_FRAME:
                data = rest[8: 8 + size]
                if data[:4] == struct.pack("<I", 0xFD2FB528):  # the dictionary may be compressed
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                known = zstandard.ZstdCompressionDict(data)
            rest = rest[8 + size:] or stream.read(chunk)
            continue
        unpacker = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
        parts = []
        try:
            while True:
                parts.append(unpacker.decompress(rest))
                if unpacker.eof:
                    break
                if not (rest := stream.read(chunk)):
                    yield b"", "the archive ends inside a frame"
                    return
        except zstandard.ZstdError as e:
            yield b"", f"damaged frame: {e}"
            return
        yield b"".join(parts), None
        rest = unpacker.unused_data or stream.read(chunk)


class Parsed(NamedTuple):
    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    refers_to: str | None = None
    payload: bytes | None = None
    problem: str | None = None


def parse(data: bytes) -> Parsed:
    """One record; ``problem`` says what is wrong with it, if anything."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    found = Parsed(fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                   refers_to=fields.get("warc-refers-to"))
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]
    if not gap or not version.startswith("WARC/1."):
        return found._replace(problem="no WARC header")
    if missing:
        return found._replace(problem="missing " + ", ".join(missing))
    size = fields["content-length"]
    if not size.isdecimal() or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        return found._replace(problem="the block's length isn't Content-Length")
    payload = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    label, _, digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        stated = base64.b32decode(digest).hex() if label == "sha1" else None
    except ValueError:
        return found._replace(problem="unreadable payload digest")
    if found.record_type == "revisit":
        length = fields.get("warc-payload-length", "")
        return found._replace(payload_bytes=int(length) if length.isdecimal() else None, payload_digest=stated)
    real = hashlib.sha1(payload).hexdigest()
    return found._replace(payload_bytes=len(payload), payload_digest=real, payload=payload,
                          problem="the payload's digest differs" if stated not in (None, real) else None)


def _read(folder: str, with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch_of(rows: list[Parsed]) -> pa.RecordBatch:
        kinds = [pa.string()] * 3 + [pa.int64()] + [pa.string()] * 2 + [pa.binary(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], list(Parsed._fields))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(path) as stream:
                for data, problem in frames(stream):
                    found = parse(data) if problem is None else Parsed(problem=problem)
                    rows.append(found if with_payload else found._replace(payload=None))
                    size += len(data) if with_payload else 200
                    if size >= READ_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)
    return read


def read_archives(files: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives in the column path of ``files``.

    ``folder`` is a URI of the store that holds them. A record or archive that breaks the format
    gives a row whose column problem says why; the records before it are still read.
    """
    n = max(1, files.count())
    return (files.select("path").repartition(min(n, 10_000), "path")
            .mapInArrow(_read(folder, with_payload), RECORD))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and returns what the archives say about each record."""
    to = new_folder(spark, "warc")
    to = to if "://" in to else f"file://{to.removeprefix('file:')}"
    files = write_archives(table(spark, folder, "pages").select("page_id", "url", "html"), to)
    number = r"^<urn:page:(-?\d+)>$"
    return read_archives(files, to, with_payload=False).select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", number, 1).cast("long").alias("refers_to"), "problem")
