"""WARC archives compressed with an embedded Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from the archive's own
records. Every record follows as a frame of its own, so it can be read alone given the dictionary.

Spark's text writer puts the frames on storage: it works on any file system, commits whole files
only, and repeats a lost task cleanly. It ends each row with a separator; an empty skippable
frame, which decompressors pass over, serves as one.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..session import run_dir, send_package

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that .warc.zst files keep their dictionary in
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20  # records of an archive that its dictionary is built from
ARCHIVE_BYTES = 32 << 20  # payload bytes per archive
LEAST_SHARED = 100  # equal payloads are stored once from this many bytes on
COPIES = 64  # parts that a group of equal payloads is dealt into
NO_KEY = "ffffffff"  # keys begin with four zeros
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(key: int | None) -> str:
    """A UUID (version 8) that carries a 64-bit key or none, so that records can name each other."""
    if key is None:
        return f"<urn:uuid:{NO_KEY}-0000-8000-8000-000000000000>"
    key %= 1 << 64
    return f"<urn:uuid:{key >> 48:08x}-0000-8000-8000-{key & (1 << 48) - 1:012x}>"


def record_key(uri: str) -> int | None:
    """The key in a `record_uri`."""
    if uri[10:18] == NO_KEY:
        return None
    high, low = uri[10:18], uri.rstrip(">")[-12:]
    key = int(high, 16) << 48 | int(low, 16)
    return key - (1 << 64) if key >> 63 else key


def encode_record(key: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response's record."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(key),
        "WARC-Date": date,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c < " " else c for c in url)
    if revisit:
        headers |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": PROFILE}
    headers["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(headers, payload size, payload) of every record of an archive; a revisit has no payload."""
    dictionary = None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + struct.unpack_from("<I", archive, 4)[0]])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    stream = io.BufferedReader(reader.stream_reader(io.BytesIO(archive), read_across_frames=True), 1 << 16)

    def headers(source: io.BufferedIOBase) -> dict[str, str]:
        return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(source.readline, b"\r\n"))

    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        record = headers(stream)
        block = io.BytesIO(stream.read(int(record["Content-Length"])))
        stream.read(4)
        block.readline()
        size = int(headers(block)["Content-Length"])
        yield record, size, block.read()


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame and one compressed frame per record.

    The first `SAMPLE_BYTES` of records build the dictionary; too few or too uniform records build
    none, and the archive then starts with its first record.
    """
    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, held // 8), first, k=256, d=8) if first else None
    except zstandard.ZstdError:
        dictionary = None
    if dictionary:
        data = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
        dictionary.precompute_compress(level=3)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for part in (first, records):
        for record in part:
            yield compressor.compress(record)


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Writes one record per page into archives below `path`, a new folder.

    Of pages whose payloads (UTF-8, null counts as empty) are equal and have at least
    `LEAST_SHARED` bytes, the one with the smallest id is stored as a response, and the others
    refer to it as revisits. Ids are integers. Of rows that repeat an id, each gets a record, and so does
    each row without one; it is a response if no page with an id has its payload. `date` is the time of capture, now by default. An empty table writes an empty folder.
    """
    send_package(pages.sparkSession)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    read = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    sized = materialize(read.select("id", "digest", F.octet_length("payload").cast("long").alias("size")))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Only payloads that occur more than once matter, and each is offered to COPIES parts of its group.
    shared = (
        sized.where(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("part"))
    )
    part = F.pmod(F.xxhash64("id"), F.lit(COPIES)).cast("int")
    records = (
        read.withColumn("part", part)
        .join(materialize(shared), ["digest", "part"], "left")
        .select(
            "id",
            "url",
            "digest",
            F.octet_length("payload").alias("size"),
            F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original")).alias("refers_to"),
            F.when(F.coalesce("original", "id").eqNullSafe(F.col("id")), F.col("payload")).alias("payload"),
        )
    )

    def compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def encoded() -> Iterator[bytes]:
            for batch in batches:
                for r in batch.itertuples(index=False):
                    own, other = (None if pd.isna(key) else int(key) for key in (r.id, r.refers_to))
                    yield encode_record(own, r.url, (r.payload or "").encode(), r.size, r.digest, other, stamp)

        held, size = [], 0
        for frame in archive_frames(encoded()):
            held.append(frame)
            size += len(frame)
            if size > 1 << 22:
                yield pd.DataFrame({"frame": held})
                held, size = [], 0
        yield pd.DataFrame({"frame": held})

    # Keys beyond 2**53 must stay exact beside missing ones, so they travel as text.
    records = records.withColumns({key: F.col(key).cast("string") for key in ("id", "refers_to")})
    archives = records.repartition(max(1, -(-total // archive_bytes)), "id", "url", "digest").mapInPandas(compressed, "frame binary")
    archives.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below `path`: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and payload (null for revisits)."""
    send_package(spark)
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for h, size, payload in decode_records(archive):
                    kind, other = h["WARC-Type"], h.get("WARC-Refers-To")
                    digest = h["WARC-Payload-Digest"].removeprefix("sha256:")
                    own, other = (None if key is None else str(key) for key in (record_key(h["WARC-Record-ID"]), record_key(other) if other else None))
                    text = payload.decode() if kind == "response" else None
                    rows.append((own, h.get("WARC-Target-URI"), size, digest, kind, other, text))
                    held += len(payload)
                    if held > 1 << 22:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload string"
    return files.mapInPandas(decoded, schema).withColumns({key: F.col(key).cast("long") for key in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Writes pages to new archives in the session's shared folder and returns what they hold."""
    path = run_dir(pages.sparkSession, "warc")
    write_archives(pages, path, **options)
    return read_archives(pages.sparkSession, path)
