"""Web archives in ZIP packages: written by tasks, read back by byte ranges.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
one gzip member per WARC record, and ``indexes/index.cdxj``, one line per
record with its place in the archive. Reading takes three small ranges (the
end of the file, the central directory and the index), and then only the bytes
of the records themselves. Nothing is extracted, and one package can be read
by many tasks. Sizes and places beyond 4 GB come from the ZIP64 fields.

Files are reached through Arrow's file systems, so packages can lie wherever
the cluster keeps its shared data.

Defined cases: a null payload is an empty one; a null url has no header and
comes back null, a line break in one escaped; a record without an id can't be referred to; an empty table
gives no package.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.tables import stored
from harvest_panel.session import run_folder

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
MIN_REVISIT_BYTES = 100
RANGE_BYTES = 8 << 20
TAIL_BYTES = 1 << 16
RANGES_PER_TASK, PACKAGES_PER_TASK = 16, 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DATE = "1970-01-01T00:00:00Z"

END, END64, END64_AT, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A stored member of a package: where its bytes begin, and how many there are."""

    start: int
    size: int


def _at(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _wide_fields(extra: bytes, fields: list[int]) -> list[int]:
    """The values of ``fields``, with those that are full replaced from the ZIP64 extra field, in their order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == FULL32 else value for value in fields]
        at += 4 + size
    return fields


def package_members(file: pa.NativeFile) -> dict[str, Member]:
    """The stored members of a ZIP package by name, from its central directory."""
    length = file.size()
    tail_at = max(0, length - TAIL_BYTES - 22)
    tail = _at(file, tail_at, length - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if FULL16 == count or FULL32 in (size, start):
        if tail[end - 20 : end - 16] != END64_AT:
            raise ValueError("the package needs a ZIP64 directory and has none")
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        wide = _at(file, at, 56)
        if wide[:4] != END64:
            raise ValueError("the package's ZIP64 directory isn't where it should be")
        count, size, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, members = _at(file, start, size), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("the package's central directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        full, packed, header = _wide_fields(directory[at + 46 + name : at + 46 + name + extra], [full, packed, header])
        if method == 0:
            local = _at(file, header, 30)
            if local[:4] != LOCAL:
                raise ValueError(f"{title}: no member begins where the directory says")
            members[title] = Member(header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name + extra + comment
    return members


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "")[len("<urn:page:") : -1]
    return int(digits) if digits else None


def _record(page: dict) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves out the payload."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page['page_id'])}", f"WARC-Date: {RECORD_DATE}"]
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {page['url'].replace(chr(13), '%0D').replace(chr(10), '%0A')}")
    if revisit:
        lines += [f"WARC-Refers-To: {_urn(page['refers_to'])}", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http if revisit else http + payload
    lines += [f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        # Every attempt of a task writes a file of its own; the list of files names those that count.
        path = f"{root}/{uuid.uuid4().hex}.wacz"
        store.create_dir(root)
        index, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                batch = first
                while batch is not None:
                    for page in batch.to_pylist():
                        pack = zlib.compressobj(1, wbits=31)
                        record = pack.compress(_record(page)) + pack.flush()
                        archive.write(record)
                        place = {"url": page["url"], "digest": f"sha256:{page['digest']}", "offset": at, "length": len(record)}
                        index.append(f"- {RECORD_DATE} {json.dumps(place)}\n")
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path.removeprefix(root + "/")]), pa.array([len(index)], pa.int64())], ["file", "records"])

    return write


def write_archives(pages: DataFrame, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write ``pages`` (page_id, url, html) as packages; returns the folder and the table of its files.

    Of pages with equal payloads of at least 100 bytes the one with the
    smallest id is written in full; the others are revisits that refer to it.
    """
    folder = folder or run_folder(pages.sparkSession, "web_archives")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digested = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
    repeated = digested.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(repeated.where("n > 1").select("digest", "first"), "repeated_payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = digested.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return folder, stored(records.mapInArrow(_write(folder), "file string, records long"), "archive_files")


def _locate(folder: str):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of whole records, of about ``RANGE_BYTES``, from each package's index."""
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    members = package_members(file)
                    lines = _at(file, members[INDEX].start, members[INDEX].size).decode().splitlines()
                places = [json.loads(line.split(" ", 2)[2]) for line in lines]
                start, groups = members[ARCHIVE].start, []
                for place in places:
                    if not groups or sum(groups[-1][1]) >= RANGE_BYTES:
                        groups.append((start + place["offset"], []))
                    groups[-1][1].append(place["length"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(groups), pa.string()), pa.array([g[0] for g in groups], pa.int64()), pa.array([g[1] for g in groups], pa.list_(pa.int64()))],
                    ["file", "start", "lengths"],
                )

    return locate


RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record; a payload that doesn't match its digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if kind == "response" else None,
    }


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{root}/{part['file']}") as file:
                    data = _at(file, part["start"], sum(part["lengths"]))
                at, found = 0, []
                for length in part["lengths"]:
                    found.append(parse_record(zlib.decompress(data[at : at + length], wbits=31)))
                    at += length
                yield pa.RecordBatch.from_pylist(found, schema=RECORDS)

    return read


def _spread(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """The rows of a stored table over all cores, or over more tasks if there are many.

    A row stands for megabytes to read. Spark knows only its own few bytes and would put them all in one task.
    """
    n = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(1, min(n, cores), n // rows_per_task))


def read_archives(folder: str, files: DataFrame) -> DataFrame:
    """Every record of the packages in ``folder`` that ``files`` names (column file).

    Returns page_id, url, record_type, refers_to, payload_digest,
    payload_bytes and payload, which is null for a revisit.
    """
    places = _spread(files.select("file"), PACKAGES_PER_TASK).mapInArrow(_locate(folder), "file string, start long, lengths array<long>")
    kinds = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return _spread(stored(places, "record_ranges"), RANGES_PER_TASK).mapInArrow(_read(folder), kinds)
