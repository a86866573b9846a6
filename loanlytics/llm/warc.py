"""Write and read web archives whose records share a Zstandard dictionary.

Each archive is a .warc.zst file: a skippable frame holding a dictionary built from the archive's
own records, then one compressed frame per record. Repeated pages are stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read, written
from loanlytics.llm.texts import slices
from loanlytics.session import run_folder

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 112_640
#: Bytes of records a dictionary is built from, taken evenly over the archive.
SAMPLED_BYTES = 4 << 20
MIN_REVISIT_BYTES = 1000
DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

_FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_FOUND_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64())])


def store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match(r"file:/(?!/)", path):
        path = path.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(path)


def _record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, html: str | None, digest: str, size: int,
                refers_to: int | None, date: str) -> bytes:
    """A response with the page, or a revisit that names the page holding the same payload."""
    target = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    fields = {"WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is None:
        return _record("response", fields, HTTP_HEAD + (html or "").encode())
    fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>", "Payload-Length": str(size)}
    return _record("revisit", fields, HTTP_HEAD)


def archive(records: list[bytes]) -> bytes:
    """The bytes of an archive: the dictionary's frame if one could be built, then a frame per record."""
    import zstandard

    step = max(1, -(-sum(map(len, records)) // SAMPLED_BYTES))
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, [r for r in records[::step] if len(r) >= 8], k=200, d=8)
    except zstandard.ZstdError:  # too few or too similar records to learn from
        words = None
    out = io.BytesIO()
    if words is not None:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
        words.precompute_compress(level=3)
    packer = zstandard.ZstdCompressor(level=3, dict_data=words) if words else zstandard.ZstdCompressor(level=3)
    for record in records:
        out.write(packer.compress(record))
    return out.getvalue()


def records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, which is held in memory."""
    import zstandard

    head = source.read(8)
    words, rest = None, head
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        words, rest = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", head[4:])[0])), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=words) if words else zstandard.ZstdDecompressor()
    if rest:
        source.seek(0)
    lines = io.BytesIO(unpacker.stream_reader(source, read_across_frames=True).readall())
    while lines.readline():
        fields: dict[str, str] = {}
        while line := lines.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, block


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archive page_id, url and html under ``folder``; returns a row per archive: path, records, bytes.

    Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` are stored once, under the largest
    page_id; the others become revisits. A null html is empty, a null url about:blank; a null
    page_id is kept and never referred to. Repeated rows give a record each. An empty table gives none.
    Files of tasks that failed may stay in the folder; the returned rows name the complete archives.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.octet_length(html).cast("long").alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    large = F.col("size") >= MIN_REVISIT_BYTES
    kept = (rows.where(large).groupBy(F.col("digest").alias("key")).agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    # small pages get keys of their own, so that they don't meet in one task
    key = F.when(large, F.col("digest")).otherwise(F.concat_ws(":", F.lit("page"), "page_id"))
    rows = rows.withColumn("key", key).join(kept, "key", "left")
    refers_to = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    rows = rows.withColumn("refers_to", refers_to).withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}"
        files, root = store(folder)
        files.create_dir(root, recursive=True)
        held: list[bytes] = []
        size = done = 0

        def flush() -> pa.RecordBatch:
            data = archive(held)
            file = f"{name}-{done:04d}.warc.zst"
            with files.open_output_stream(posixpath.join(root, file), compression=None) as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, file)], "records": [len(held)], "bytes": [len(data)]})

        for part in slices(batches, "html"):
            for row in part.to_pylist():
                held.append(page_record(**row, date=date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    held, size, done = [], 0, done + 1
        if held:
            yield flush()

    return rows.select("page_id", "url", "html", "digest", "size", "refers_to").mapInArrow(run, "path string, records long, bytes long")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the archives named in ``path`` hold: a row per page, payload size and digest from the payload.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type and refers_to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = store(path)
                rows: list[tuple] = []
                with files.open_input_file(name) as source:
                    for fields, block in records(source):
                        if fields["WARC-Type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        else:
                            size = int(fields["Payload-Length"])
                            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((_number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                     _number(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _FOUND_ARROW.types)], schema=_FOUND_ARROW)

    return archives.select("path").mapInArrow(run, _FOUND)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages in the shared folder, then list every record read back from there."""
    folder = posixpath.join(run_folder(spark, "llm"), f"archives-{uuid.uuid4().hex[:8]}")
    archives = written(write_archives(read(spark, data_dir, "pages"), folder), "archives")
    return read_archives(archives.repartition(max(1, archives.count())))
