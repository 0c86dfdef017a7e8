"""WARC archives of web pages with a two-level capture index.

Each task writes one archive of single compressed records. Pages with equal
content are stored once: the page with the largest id is the response, the
others are revisit records that refer to it.

The index lists the captures sorted by URL key (host reversed, then the path)
in compressed blocks; each index file ends with its own directory, the first
key of every block. A lookup searches the index files' first keys, then one
directory, then one block, and reads only the ranges it needs from the archives.

Archives and index are written through Arrow's file systems, which serve local
and shared folders, HDFS and object stores. Files get unique names, and only
those named in the returned tables count, so a task that runs again leaves no
wrong record.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import slices

# Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 0
BLOCK_ENTRIES = 2_000
CAPTURED_AT = "1970-01-01T00:00:00Z"
# Neighbouring records are read together up to this many bytes.
READ_BYTES = 4 << 20

CAPTURE = "key string, page_id long, url string, archive string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the last to the first, then the rest."""
    m = re.match(r"(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?(.*)", url or "", re.S)
    if not m:
        return url or ""
    return ",".join(reversed(m[1].lower().split("."))) + (m[2] or "") + ")" + (m[3] or "/")


def one_line(value: str) -> str:
    """Line breaks would end a header field, so they are written as in a URL."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(sha1).decode()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CAPTURED_AT}",
             f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {one_line(url)}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(raw) + packer.flush()


def parse_record(packed: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of one record."""
    raw = zlib.decompress(packed, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][10:-1]
    refers = fields.get("WARC-Refers-To")
    url = fields.get("WARC-Target-URI")
    url = url if url is None else url.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%")
    if refers:
        size, digest, payload = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"][5:], None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (None if page == "None" else int(page), url, fields["WARC-Type"],
            int(refers[10:-1]) if refers else None, size, digest, payload)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for each row (page_id, url, html) and return where each one lies.

    A null html is an empty payload, a null url has no target line. Of repeated
    page ids with equal payloads each row gets a record of the same kind.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    shared = (rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    dealt = rows.join(shared, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.expr("nullif(response, page_id)").alias("refers_to"))

    def write(batches):
        target, root = open_folder(folder)
        name, out, offset = "", None, 0
        try:
            for batch in slices(batches, "payload"):
                if out is None:
                    target.create_dir(root, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = target.open_output_stream(f"{root}/{name}", compression=None)
                keys, offsets, lengths = [], [], []
                for page, url, payload, sha1, refers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    packed = record_bytes(page, url, payload, bytes.fromhex(sha1), refers)
                    out.write(packed)
                    keys.append(url_key(url))
                    offsets.append(offset)
                    lengths.append(len(packed))
                    offset += len(packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column("page_id"), batch.column("url"),
                     pa.array([name] * len(keys)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["key", "page_id", "url", "archive", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    return dealt.mapInArrow(write, CAPTURE)


def write_index(captures: DataFrame, folder: str, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Sort captures by URL key into index files and return each file's first key and size.

    `captures` is read twice, so it must be stored. The result has a row per
    index file, as many as there are shuffle partitions.
    """
    files = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = captures.repartitionByRange(files, "key", "page_id").sortWithinPartitions("key", "page_id")

    def write(batches):
        target, root = open_folder(folder)
        held: list[tuple] = []
        directory, out, offset, name = [], None, 0, f"captures-{uuid.uuid4().hex}.idx"

        def store(entries):
            nonlocal offset
            packed = zlib.compress(json.dumps(entries, ensure_ascii=False).encode("utf-8", "surrogatepass"), 6)
            out.write(packed)
            directory.append((entries[0][0], offset, len(packed)))
            offset += len(packed)

        for batch in batches:
            if batch.num_rows and out is None:
                target.create_dir(root, recursive=True)
                out = target.open_output_stream(f"{root}/{name}", compression=None)
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(held) >= block_entries:
                store(held[:block_entries])
                held = held[block_entries:]
        if held:
            store(held)
        if out is not None:
            packed = zlib.compress(json.dumps(directory).encode(), 6)
            out.write(packed + struct.pack("<Q", len(packed)))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[0][0]]), pa.array([name]), pa.array([offset + len(packed) + 8])],
                names=["first_key", "index_file", "bytes"])

    return placed.mapInArrow(write, "first_key string, index_file string, bytes long")


def _read(source, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def _directory(source, size: int) -> list:
    length = struct.unpack("<Q", _read(source, size - 8, 8))[0]
    return json.loads(zlib.decompress(_read(source, size - 8 - length, length)))


def _capture_batch(entries: list) -> pa.RecordBatch:
    columns = list(zip(*entries, strict=True)) if entries else [()] * 6
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["key", "page_id", "url", "archive", "offset", "length"])


def all_captures(index: DataFrame, folder: str) -> DataFrame:
    """Every capture in the index, one index file per task."""
    def read(batches):
        source, root = open_folder(folder)
        for batch in batches:
            for name, size in zip(batch.column("index_file").to_pylist(), batch.column("bytes").to_pylist(), strict=True):
                with source.open_input_file(f"{root}/{name}") as f:
                    for _, offset, length in _directory(f, size):
                        yield _capture_batch(json.loads(zlib.decompress(_read(f, offset, length))))

    files = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("index_file", "bytes").repartition(files, "index_file").mapInArrow(read, CAPTURE)


def find_captures(urls: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Captures of the URLs in column `url`, by binary search; URLs without a capture give no row.

    Only the first key of each index file is sent to the tasks.
    """
    parts = sorted(index.select("first_key", "index_file", "bytes").collect())
    shared = urls.sparkSession.sparkContext.broadcast([tuple(p) for p in parts])

    def search(batches):
        source, root = open_folder(folder)
        firsts = [p[0] for p in shared.value]
        for batch in batches:
            found = []
            for key in sorted({url_key(u) for u in batch.column(0).to_pylist() if u is not None}):
                # Equal keys may start in the part or block before the one that begins with them.
                for _, name, size in shared.value[max(0, bisect.bisect_left(firsts, key) - 1): bisect.bisect_right(firsts, key)]:
                    with source.open_input_file(f"{root}/{name}") as f:
                        blocks = _directory(f, size)
                        begins = [b[0] for b in blocks]
                        for _, offset, length in blocks[max(0, bisect.bisect_left(begins, key) - 1): bisect.bisect_right(begins, key)]:
                            entries = json.loads(zlib.decompress(_read(f, offset, length)))
                            keys = [e[0] for e in entries]
                            found += entries[bisect.bisect_left(keys, key): bisect.bisect_right(keys, key)]
            yield _capture_batch(found)

    return urls.select("url").filter("url is not null").distinct().mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of captures from the archives, neighbouring ranges together."""
    def read(batches):
        source, root = open_folder(folder)
        name, f = None, None
        for batch in batches:
            archives = batch.column("archive").to_pylist()
            offsets, lengths = np.asarray(batch.column("offset")), np.asarray(batch.column("length"))
            i = 0
            while i < len(archives):
                j = i + 1
                while (j < len(archives) and archives[j] == archives[i] and offsets[j] == offsets[j - 1] + lengths[j - 1]
                       and offsets[j] + lengths[j] - offsets[i] <= READ_BYTES):
                    j += 1
                if archives[i] != name:
                    if f is not None:
                        f.close()
                    name, f = archives[i], source.open_input_file(f"{root}/{archives[i]}")
                data = _read(f, int(offsets[i]), int(offsets[j - 1] + lengths[j - 1] - offsets[i]))
                rows = [parse_record(data[o: o + n]) for o, n in
                        zip((offsets[i:j] - offsets[i]).tolist(), lengths[i:j].tolist(), strict=True)]
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
                i = j
        if f is not None:
            f.close()

    files = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (captures.select("archive", "offset", "length").repartition(files, "archive")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD))


def archive(spark: SparkSession, pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write archives, captures and index of pages to a new folder; returns the stored index table."""
    write_archives(pages, f"{folder}/archives", min_revisit_bytes).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    write_index(captures, f"{folder}/index").write.parquet(f"{folder}/index-files")
    return spark.read.parquet(f"{folder}/index-files")
