"""Web archives of individually compressed records that share a dictionary.

Each archive (``.warc.zst``) starts with a skippable frame that holds a Zstandard
dictionary built from the archive's own records. Every record is then a frame of its own,
so a reader can start at any of them. Pages with equal payloads are archived once; the
others become revisit records that refer to the page with the smallest id.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import read_columns, slices
from headway.session import checkpoint_dir

# Payload bytes of an archive, about; records are held in memory until it is written.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 32 << 10
# Records from all over an archive, of this many bytes in all, from which its dictionary is built.
SAMPLE_BYTES = 2 << 20
LEVEL = 3
# Tasks that the pages of one payload are dealt to.
DIGEST_PARTS = 16
SKIPPABLE = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"


def digest_of(payload: bytes) -> str:
    """The payload's SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <{RECORD_ID}{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]):
    """A dictionary from records spread over the archive, or None if they hold too little."""
    import zstandard

    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = records[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=LEVEL)
    except zstandard.ZstdError:  # too few or too short records to train on: their text itself serves
        raw = b"".join(sample)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(raw) >= 8 else None


def compress(records: list[bytes]) -> bytes:
    """The archive's bytes: the dictionary's frame, then a frame for each record."""
    import zstandard

    dictionary = build_dictionary(records)
    data = dictionary.as_bytes() if dictionary else b""
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    return b"".join([struct.pack("<II", SKIPPABLE, len(data)), data, *map(packer.compress, records)])


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an open archive, one at a time."""
    import zstandard

    magic, size = struct.unpack("<II", file.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive doesn't start with its dictionary")
    data = file.read(size)
    trained = data[:4] == struct.pack("<I", 0xEC30A437)  # the magic number of trained dictionaries
    kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data, dict_type=kind) if data else None)
    stream = io.BufferedReader(unpacker.stream_reader(file, read_across_frames=True), 1 << 16)
    while stream.readline():  # the version
        head = {}
        while (line := stream.readline().strip()):
            name, value = line.decode().split(": ", 1)
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def with_original(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: null, or the smallest page_id of the same payload.

    Repeated rows of that smallest page are responses too. Pages without an id refer to
    one that has an id; where none has, all are responses. Only ids and digests are grouped
    and joined by payload, and those of a frequent payload are dealt to several tasks.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("_sha", F.sha1("html"))
    ids = keyed.select(F.col("page_id").alias("_id"), F.col("_sha").alias("_same")).distinct()
    first = ids.groupBy("_same").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    first = first.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(DIGEST_PARTS - 1))))
    part = F.pmod(F.xxhash64("_id"), F.lit(DIGEST_PARTS)).cast("int").alias("_part")
    later = ids.select("*", part).join(first, ["_same", "_part"]).where(~F.col("_first").eqNullSafe(F.col("_id")))
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_same"))
    return keyed.join(later, same, "left").select("page_id", "url", "html", F.col("_first").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Archive page_id, url and html (null: empty) in ``folder``; returns path and n_records.

    ``folder`` is a URI or path that all executors share. Every attempt of a task writes
    files of its own, and only those that the result lists count. No page, no archive.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            store.create_dir(root, recursive=True)
            with store.open_output_stream(path, compression=None) as out:
                out.write(compress(held))
            return pa.record_batch([[path], pa.array([len(held)], pa.int64())], ["path", "n_records"])

        for batch in batches:
            for part in slices(batch, "html"):
                for row in part.to_pylist():
                    held.append(record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], stamp))
                    size += len(held[-1])
                    if size >= ARCHIVE_BYTES:
                        yield close()
                        held, size = [], 0
        if held:
            yield close()

    return with_original(pages).mapInArrow(run, "path string, n_records long")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives whose ``path`` is listed.

    Returns page_id, url, payload_bytes and payload_digest (a revisit's are those of the
    page it refers to), record_type, refers_to and, if asked for, payload (null for
    revisits). A payload that doesn't match its digest is an error.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    kinds |= {"record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payloads else {})

    def number(uri: str | None) -> int | None:
        text = (uri or "").strip("<>").removeprefix(RECORD_ID)
        return int(text) if text else None

    def row(head: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        if kind == "response" and digest_of(payload) != digest:
            raise ValueError(f"{head['WARC-Record-ID']}: the payload doesn't match its digest")
        length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        found = {"page_id": number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "payload_bytes": length}
        found |= {"payload_digest": digest, "record_type": kind, "refers_to": number(head.get("WARC-Refers-To"))}
        return found | ({"payload": payload if kind == "response" else None} if payloads else {})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    rows, size = [], 0
                    for head, block in read_records(file):
                        rows.append(row(head, block))
                        size += len(block)
                        if size > ARCHIVE_BYTES // 4 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("path").mapInArrow(run, schema + (", payload binary" if payloads else ""))


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive every page, read the archives back, and describe each record.

    ``folder`` takes the archives; by default it is a new one below the checkpoint folder.
    """
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:/", "file:///", 1)
    written = write_archives(read_columns(spark, base, "pages", "page_id", "url", "html"), folder).checkpoint()
    return read_archives(written, folder, payloads=False).drop("url")
