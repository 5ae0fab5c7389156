"""Web pages as WARC archives: deterministic shards, written once and read back.

Pages are sorted by page_id into shards of about equal size, whose bounds come from a
histogram of the ids. Every shard is written as a row of gzip files that end once they
reach a compressed size. Tasks write under temporary names; when all have succeeded,
the files named in the manifest get their final names, so a lost or repeated task
leaves no trace in the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelguard.llm.tables import read, small_side, written
from panelguard.session import scratch_dir

#: Bytes of pages in a shard, and compressed bytes after which a file ends.
SHARD_BYTES, FILE_BYTES = 64 << 20, 32 << 20
#: Equal ranges of page_id whose sizes are counted to find the shards' bounds.
HISTOGRAM_RANGES = 4096
WRITTEN_AT = "2026-01-01T00:00:00Z"

MANIFEST = "shard bigint, number int, temporary string, name string, records bigint, bytes bigint, sha256 string"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(fields: dict[str, str], size: int) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items()), f"Content-Length: {size}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; with ``refers_to`` it is a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": WRITTEN_AT,
        "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return _header(fields, len(block)) + block + b"\r\n\r\n"


class _File:
    """An archive file that is being written."""

    def __init__(self, folder: str, shard: int, number: int):
        from pyarrow.fs import FileSystem

        self.shard, self.number, self.records, self.bytes, self._sum = shard, number, 0, 0, hashlib.sha256()
        self.name = f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.temporary = f".{self.name}.{uuid.uuid4().hex}"
        files, path = FileSystem.from_uri(folder)
        self._stream = files.open_output_stream(f"{path}/{self.temporary}", compression=None)
        info = f"software: panelguard\r\nformat: WARC File Format 1.1\r\n".encode()
        self._put(_header({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": WRITTEN_AT, "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, len(info)) + info + b"\r\n\r\n")

    def _put(self, record: bytes) -> None:
        data = gzip.compress(record, 4, mtime=0)
        self._stream.write(data)
        self._sum.update(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._put(record)
        self.records += 1

    def close(self) -> dict:
        self._stream.close()
        return {"shard": self.shard, "number": self.number, "temporary": self.temporary, "name": self.name, "records": self.records, "bytes": self.bytes, "sha256": self._sum.hexdigest()}


def _write(folder: str, file_bytes: int):
    names = [part.split()[0] for part in MANIFEST.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for shard, page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if file and (file.shard != shard or file.bytes >= file_bytes):
                    done.append(file.close())
                    file = _File(folder, shard, file.number + 1 if file.shard == shard else 0)
                file = file or _File(folder, shard, 0)
                file.add(page_record(page_id, url, (html or "").encode("utf-8"), refers_to))
        if file:
            done.append(file.close())
            table = pa.Table.from_pylist(done)
            yield pa.RecordBatch.from_arrays(
                [table[n].combine_chunks().cast({"number": pa.int32()}.get(n, table[n].type)) for n in names], names=names)

    return write


def _sharded(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Number each page's shard: ranges of page_id that hold about ``shard_bytes`` each."""
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // HISTOGRAM_RANGES))
    pages = pages.withColumn("range", F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / width), F.lit(0)).cast("int"))
    sizes = pages.groupBy("range").agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("size"))
    # At most HISTOGRAM_RANGES + 1 rows: one window and a broadcast are safe.
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    return pages.join(F.broadcast(sizes.select("range", F.floor(before / shard_bytes).alias("shard"))), "range")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files into a new shared ``folder``; return its manifest.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id is stored and the others refer to it. Null html is an empty
    payload. Equal input gives equal files: order, bounds, dates and record names
    depend on the pages alone. Rows that repeat the stored page_id are stored
    again. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    root = hadoop(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(root)
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    copies = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    pages = pages.join(small_side(written(copies.where("n > 1").drop("n"), "copies")), "digest", "left")
    pages = _sharded(pages, shard_bytes).withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")))
    shards = (pages.agg(F.max("shard")).first()[0] or 0) + 1
    dealt = pages.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "url", "digest")
    manifest = written(dealt.select("shard", "page_id", "url", "html", "refers_to").mapInArrow(_write(folder, file_bytes), MANIFEST), "manifest")
    for row in manifest.select("temporary", "name").toLocalIterator():
        if not files.rename(hadoop(root, row.temporary), hadoop(root, row.name)):
            raise OSError(f"{row.name} could not be committed in {folder}")
    return manifest.drop("temporary")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if line.rstrip(b"\r\n") != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{fields.get('warc-record-id')} is cut short")
        yield fields, block


def _page_row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")).lstrip("-").isdigit() else None
    head, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}" or not revisit and digest != sha1_base32(payload):
        raise ValueError(f"{fields['warc-record-id']} does not match its digest")
    size = int(head.rpartition(b"Content-Length: ")[2])
    return number("warc-record-id"), fields["warc-target-uri"], size, digest, fields["warc-type"], number("warc-refers-to"), payload if with_payload and not revisit else None


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the pages of the archives that a manifest names, and check every digest.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload,
    also for revisits), record_type, refers_to, and payload, which is null for
    revisits and if not asked for.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(folder)
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                rows, size = [], 0
                for fields, block in parse_records(stream):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_page_row(fields, block, with_payload))
                        size += len(block) * with_payload + 200
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return manifest.select("name").repartition(max(1, manifest.count())).mapInArrow(load, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in shared storage and return what their records say."""
    archive = scratch_dir(spark, "archive")
    manifest = write_archives(read(spark, folder, "pages"), archive)
    return read_archives(manifest, archive, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
