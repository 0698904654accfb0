"""Write pages as WARC archives and read archives by byte ranges."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import filesystem, stored

MAGIC = b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = 1 << 20


def _member(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _record_id(page: int | None) -> str:
    """An id that tells the page, or a random one for a page without an id."""
    return f"<urn:uuid:{uuid.uuid4() if page is None else uuid.UUID(int=(1 << 127) | (page & ((1 << 64) - 1)))}>"


def page_of(record_id: str) -> Column:
    """The page id in a column of record ids of this module's writer; null for a page without one, and null stays null."""
    digits = F.regexp_replace(F.regexp_extract(record_id, r":80000000-0000-0000-([0-9a-f]{4}-[0-9a-f]{12})>$", 1), "-", "")
    return F.when(digits != "", F.conv(digits, 16, -10).cast("long"))


def write_archives(pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files; returns ``(path, bytes)``.

    Payloads are the pages' UTF-8; a null page is empty and a null url left
    out.  Of pages with equal payloads of ``least`` bytes or more the one with
    the largest ``page_id`` is stored as a response, the others as revisits of
    it without the payload.  Rows that repeat that largest id are all
    responses, and so are rows without an id.

    Only payload digests are grouped, and only digests that repeat are joined
    back.  Files get fresh names and count only once the returned table holds
    them, so a task may be run again.
    """
    keyed = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    long_ = keyed.where(F.length("payload") >= least)
    first = stored(long_.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    placed = keyed.join(first, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            for page, url, payload, sha1, refers in zip(*(batch.column(i).to_pylist() for i in range(5))):
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                out.write(_member({
                    "WARC-Type": "response" if refers is None else "revisit",
                    "WARC-Record-ID": _record_id(page),
                    "WARC-Date": "2024-01-01T00:00:00Z",
                    "WARC-Target-URI": None if url is None else " ".join(url.split()),
                    "WARC-Payload-Digest": f"sha1:{sha1}",
                    "WARC-Refers-To": None if refers is None else _record_id(refers),
                    "WARC-Profile": None if refers is None else REVISIT,
                    "Content-Type": "application/http; msgtype=response",
                }, block + (payload if refers is None else b"")))
        if out is not None:
            out.close()
            size = store.get_file_info(f"{root}/{name}").size
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], names=["path", "bytes"])

    return stored(placed.mapInArrow(run, "path string, bytes long"), "archives")


def _inflate(source, at: int, most: int | None = None) -> tuple[bytes, int] | None:
    """The gzip member at ``at`` and where it ends; None if none starts there.  ``most``: only so many bytes of it."""
    unpacker, parts, size = zlib.decompressobj(31), [], 0
    source.seek(at)
    read = 0
    while not unpacker.eof:
        chunk = source.read(READ if most is None else 4096)
        if not chunk:
            return None
        read += len(chunk)
        try:
            parts.append(unpacker.decompress(chunk, most or 0))
        except zlib.error:
            return None
        size += len(parts[-1])
        if most is not None and size >= most:
            break
    return b"".join(parts), at + read - len(unpacker.unused_data)


def members(source, start: int, end: int) -> Iterator[bytes]:
    """All WARC records whose gzip member starts in ``[start, end)``, one after the other.

    The range may begin inside a record: gzip's magic bytes are searched, and a
    candidate counts only if it unpacks to a WARC header.  From the first record
    on each one begins where the last has ended.
    """
    at = start
    while at < end:
        source.seek(at)
        found = source.read(min(READ, end - at) + len(MAGIC) - 1)
        place = found.find(MAGIC)
        if place < 0:
            at += max(1, len(found) - len(MAGIC) + 1)
            continue
        at += place
        if at >= end:
            return
        head = _inflate(source, at, 8)
        whole = _inflate(source, at) if head and head[0].startswith(b"WARC/") else None
        if whole is None:
            at += 1
            continue
        yield whole[0]
        at = whole[1]


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, names in lower case, and the block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    return fields, rest[:int(fields.get("content-length", len(rest)))]


RECORDS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def read_archives(spark: SparkSession, files: DataFrame, split: int = 32 << 20) -> DataFrame:
    """The HTTP records of gzipped WARC files ``(path, bytes)``, read in ranges of ``split`` bytes.

    A task owns the records that start in its range, so large files are shared
    among tasks and no record is read twice or missed.  ``payload_bytes`` and
    ``payload_digest`` (lower-case hex SHA-1) describe the full payload, of
    revisits too, whose own ``payload`` is null.  A response whose payload
    doesn't match its digest stops the job.  Text that merely looks like a
    record inside a stored payload could only mislead a range that begins
    within that payload, and only if it was packed twice.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split)))
    ranges = files.select("path", "bytes", starts.alias("start")).select("path", "start", F.least("bytes", F.col("start") + split).alias("end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path, start, end in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, inner = filesystem(path)
                rows, size = [], 0
                with store.open_input_file(inner) as source:
                    for record in members(source, start, end):
                        fields, block = parse_record(record)
                        if "http" not in fields.get("content-type", ""):
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        http = dict((k.strip().lower(), v.strip()) for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:]))
                        digest, own = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields["warc-type"] != "revisit"
                        if own and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: the payload of {fields['warc-record-id']} doesn't match its digest")
                        rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest,
                                     len(payload) if own else int(http.get(b"content-length", 0)), payload if own else None))
                        size += len(payload)
                        if size > 8 * READ:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(run, RECORDS)
