"""WARC archives packaged as ZIP files, written and range-read without extracting them.

A package stores, uncompressed, ``archive/data.warc.gz`` (each record is its own gzip member) and
``indexes/index.jsonl`` with each record's offset and length.  The reader finds both through the ZIP
central directory, ZIP64 included, and then reads only the byte ranges that it needs.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatcast.llm.shared import stored
from threatcast.session import fresh_dir

PACKAGE_BYTES = 256 << 20  # a task begins another package beyond this size
RUN_BYTES = 4 << 20  # archive bytes that one read covers
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, "
           "payload_bytes bigint, refers_to string, payload binary")


# ---------------------------------------------------------------- writing

def with_revisits(pages: DataFrame, key: str, url: str, body: str) -> DataFrame:
    """Records to write: of equal payloads, that with the largest key is kept and the others refer to it.

    A null body is an empty payload.  Rows that repeat the largest key are all kept, and so are rows with
    equal payloads of which none has a key.
    """
    records = pages.select(
        F.col(key).cast("string").alias("record_id"), F.col(key).alias("order"), F.col(url).alias("target_uri"),
        F.coalesce(F.col(body), F.lit("")).cast("binary").alias("payload"))
    records = records.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (records.groupBy("digest").agg(F.max("order").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "first"))
    refers = F.when(F.col("order").eqNullSafe(F.col("first")), None).otherwise(F.col("first").cast("string"))
    return (records.join(repeated, "digest", "left")
            .select("record_id", "target_uri", "digest", refers.alias("refers_to"), "payload"))


def _record(record_id, uri, digest, refers_to, payload) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, and so the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda i: "<urn:record:" + ("" if i is None else quote(i, safe="")) + ">"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(record_id),
        "WARC-Target-URI": None if uri is None else quote(uri, safe="/:?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def write_packages(records: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write the records of :func:`with_revisits` below ``folder``; returns the packages' ``path`` and ``records``.

    Every task attempt writes files of its own, and only those of finished tasks are listed.
    """
    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        task = TaskContext.get()
        rows = (row for batch in batches for row in zip(*(c for c in batch.columns)))
        row, number = next(rows, None), 0
        while row is not None:
            name = f"package-{task.partitionId():05d}-{task.taskAttemptId()}-{number}.wacz"
            index, at = [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and (at < package_bytes or not index):
                        values = [v.as_py() for v in row]
                        data = _gzip(_record(*values))
                        archive.write(data)
                        index.append(json.dumps({"id": values[0], "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(records.mapInArrow(write, "path string, records bigint"), "warc-packages")


# ---------------------------------------------------------------- reading

def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """Replace the sizes and the offset that did not fit 32 bits by those of the ZIP64 field."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        extra = extra[4 + size:]
    return values


def zip_members(file) -> dict[str, tuple[int, int]]:
    """First byte and length of every member that is stored uncompressed, from the central directory."""
    file.seek(0, 2)
    end = file.tell()
    tail_at = max(0, end - 65557 - 20)
    file.seek(tail_at)
    tail = file.read(end - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end-of-central-directory record")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if tail[max(0, at - 20):at][:4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        count, size, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, members = file.read(size), {}
    at = 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        plain, packed, header = _zip64(extra, [plain, packed, header])
        if method == 0:
            file.seek(header + 26)
            members[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def record_runs(file) -> Iterator[tuple[int, int]]:
    """Byte ranges of whole records, each about ``RUN_BYTES`` long; a package without an index is one range."""
    members = zip_members(file)
    for name, (start, size) in members.items():
        if not name.startswith("archive/"):
            continue
        if INDEX not in members or name != ARCHIVE:
            yield start, size
            continue
        file.seek(members[INDEX][0])
        first = length = 0
        for line in file.read(members[INDEX][1]).splitlines():
            entry = json.loads(line)
            if length and length + entry["length"] > RUN_BYTES:
                yield start + first, length
                first, length = entry["offset"], 0
            length += entry["length"]
        if length:
            yield start + first, length


def records_in(file, start: int, length: int) -> Iterator[bytes]:
    """The unpacked records of a byte range."""
    file.seek(start)
    waiting, packer, parts = b"", zlib.decompressobj(wbits=31), []
    while length or waiting:
        if not waiting:
            waiting = file.read(min(length, 1 << 20))
            if not waiting:
                raise ValueError("the archive ends inside a record")
            length -= len(waiting)
        parts.append(packer.decompress(waiting))
        waiting = packer.unused_data
        if packer.eof:
            yield b"".join(parts)
            packer, parts = zlib.decompressobj(wbits=31), []


def parse_record(data: bytes) -> dict:
    """Fields of one record; raises ``ValueError`` if a payload does not have the digest that its header states."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kept = fields["WARC-Type"] == "response"
    if kept and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    name = lambda field: unquote(fields[field][len("<urn:record:"):-1]) or None if field in fields else None
    return {
        "record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"), "payload_digest": digest, "payload_bytes": size,
        "refers_to": name("WARC-Refers-To"), "payload": payload if kept else None,
    }


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages in column ``path``; without ``payloads`` that column is null."""
    spark = packages.sparkSession

    def locate(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    runs = [*record_runs(file)]
                yield pa.RecordBatch.from_pydict({"path": [path] * len(runs), "start": [r[0] for r in runs], "length": [r[1] for r in runs]},
                                                 schema=pa.schema([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))

    def read(batches):
        schema = pa.schema([(n, t) for n, t in (
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary()))])
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(name) as file:
                    found = [parse_record(data) for data in records_in(file, row["start"], row["length"])]
                if not payloads:
                    found = [record | {"payload": None} for record in found]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    runs = packages.select("path").mapInArrow(locate, "path string, start bigint, length bigint")
    return runs.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive the pages' HTML and list the records read back, one per page."""
    folder = fresh_dir(pages.sparkSession, "warc")
    packages = write_packages(with_revisits(pages, "page_id", "url", "html"), folder if "://" in folder else f"file://{folder}")
    id_type = dict(pages.dtypes)["page_id"]
    return read_packages(packages, payloads=False).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "target_uri")
