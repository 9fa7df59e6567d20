"""Web pages as WARC archives: a deterministic sharded writer and its reader."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimloom.operators.sizing import broadcast_if_small
from dimloom.session import scratch_path, stored
from dimloom.sources.feeds import feed_path

FILE_BYTES = 32 << 20
RANGE_BYTES = 64 << 20
READ_BYTES = 8 << 20
RECORD_DATE = "2025-01-01T00:00:00Z"

MANIFEST = "name string, records long, compressed_bytes long, first_id long, last_id long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of a folder's URI and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def _named(fields: list[tuple[str, object]]) -> bytes:
    return b"".join(f"{name}: {value}\r\n".encode() for name, value in fields if value is not None)


def warc_record(page_id: int | None, url: str | None, payload: bytes,
                refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own, with fresh headers and digests.

    A revisit keeps the HTTP header, whose length is the full payload's, and
    leaves the payload to the record it refers to.
    """
    url = re.sub(r"[\r\n]+", " ", url or "")
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\n" + _named([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    digest = digest_of(payload)
    if not revisit:
        block += payload
    head = b"WARC/1.1\r\n" + _named([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id, url)),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
         if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{digest_of(block)}"),
        ("Page-Id", page_id),
        ("Refers-To-Page-Id", refers_to),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block))]) + b"\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


class ArchiveFiles:
    """Writes the archives of one task; a file appears under its name only when whole."""

    def __init__(self, folder: str, max_bytes: int):
        self.files, self.path = open_folder(folder)
        self.max_bytes, self.shard, self.out = max_bytes, None, None

    def add(self, shard: str, page_id: int | None, record: bytes) -> Iterator[tuple]:
        """Append a record; yields the manifest row of a file that this closes."""
        if self.out and (shard != self.shard or self.size >= self.max_bytes):
            yield self.close()
        if self.out is None:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.name = shard, f"{shard}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
            self.size, self.records, self.first = 0, 0, page_id
        self.out.write(record)
        self.size += len(record)
        self.records += 1
        self.last = page_id

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        self.files.move(self.temporary, f"{self.path}/{self.name}")
        return self.name, self.records, self.size, self.first, self.last


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", file_bytes: int = FILE_BYTES,
                   range_bytes: int = RANGE_BYTES, date: str = RECORD_DATE) -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the manifest.

    Records are sorted by id within shards that each hold a range of ids;
    the ranges follow from the id bounds and the total size alone, so the
    same pages always give the same files.  A range that holds far more than
    its share is dealt to several shards by a hash of the id.  Of pages with
    equal payloads the one with the largest id is a response and the others
    revisit it.

    Null payloads count as empty, null urls too; pages with a null id come
    first and are responses unless an equal payload has an id; rows that
    repeat an id and payload are written as often as they occur.  An empty
    table gives an empty manifest.  ``folder`` must be a new folder that
    every executor reaches through pyarrow's filesystems.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    slim = stored(rows.select("id", F.octet_length("payload").cast("long").alias("size"),
                              F.sha1("payload").alias("digest")), "page-digests")
    low, high, total = slim.agg(
        F.min("id"), F.max("id"), F.sum(F.col("size") + F.lit(512))).first()
    ranges = -(-(total or 0) // range_bytes) or 1
    width = ((high or 0) - (low or 0)) // ranges + 1
    band = F.coalesce(F.floor((F.col("id") - F.lit(low or 0)) / F.lit(width)), F.lit(0))
    heavy = slim.groupBy(band.alias("band")).agg(F.sum("size").alias("held")).filter(
        F.col("held") > F.lit(2 * range_bytes)).select(
        "band", F.ceil(F.col("held") / F.lit(range_bytes)).alias("parts"))

    kept = stored(slim.groupBy("digest").agg(
        F.max("id").alias("kept"), F.count(F.lit(1)).alias("copies")).filter(
        (F.col("copies") > F.lit(1)) & F.col("kept").isNotNull()), "page-responses")
    revisits = slim.join(kept, "digest").filter(~F.col("id").eqNullSafe(F.col("kept"))).select(
        "id", "digest", "kept").distinct()
    # A page meets the note on what it revisits in the sort, so payloads are shuffled once.
    notes = revisits.select("id", F.lit(None).cast("string").alias("url"),
                            F.lit(None).cast("binary").alias("payload"), "digest", "kept")
    whole = rows.select("*", F.sha1("payload").alias("digest"),
                        F.lit(None).cast("long").alias("kept"))
    shard = F.format_string(
        "pages-%08d-%05d", F.col("band"),
        F.pmod(F.xxhash64("id", "digest"), F.coalesce(F.col("parts"), F.lit(1))))
    dealt = notes.unionByName(whole).withColumn("band", band).join(
        broadcast_if_small(heavy), "band", "left").select(
        shard.alias("shard"), "id", "digest", "kept", "url", "payload")

    files, path = open_folder(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, note = ArchiveFiles(folder, file_bytes), (None, None, None)
        done: list[tuple] = []
        for batch in batches:
            for shard, page_id, digest, kept, url, payload in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if payload is None:
                    note = page_id, digest, kept
                    continue
                refers = note[2] if note[:2] == (page_id, digest) else None
                done += archives.add(shard, page_id,
                                     warc_record(page_id, url, payload, refers, date))
        if archives.out:
            done.append(archives.close())
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("name", "records", "compressed_bytes", "first_id", "last_id"), d))
             for d in done],
            pa.schema([("name", pa.string()), ("records", pa.int64()),
                       ("compressed_bytes", pa.int64()), ("first_id", pa.int64()),
                       ("last_id", pa.int64())]))

    tasks = max(ranges, spark.sparkContext.defaultParallelism)
    manifest = dealt.repartition(tasks, "shard").sortWithinPartitions(
        "shard", "id", "digest", F.col("payload").isNotNull(), "url").mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else stream.read(1 << 20)
            if not rest and not unpacker.eof:
                raise ValueError("an archive ends within a record")
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of one record; fails if the block does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{digest_of(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = {k: int(v) for k, v in fields.items() if k.endswith("Page-Id")}
    return {"page_id": number.get("Page-Id"), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": number.get("Refers-To-Page-Id"),
            "payload_bytes": length,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": None if fields["WARC-Type"] == "revisit" else payload}


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives that the manifest names.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    for revisits too, whose ``payload`` is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for record in members(stream):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return manifest.select("name").repartition(tasks, "name").mapInArrow(read, RECORDS)


def run_warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back, one row per record."""
    folder = scratch_path(spark, "warc")
    manifest = write_archives(spark.read.parquet(feed_path(source_dir, "pages")), folder)
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
