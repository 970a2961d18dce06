"""Web archives packaged as ZIP files (WACZ), read record by record without unpacking them.

Such a package stores its WARC files uncompressed as far as ZIP is concerned, so each record has a fixed place in the
package.  A package is read in three steps, each of them spread over the cluster:

1. The directory at the end of the package, ZIP64 or not, names its members and where they begin.
2. The CDXJ indexes among them say where each record lies in its WARC file.  A WARC file that no index mentions is scanned for
   the places of its records.
3. Places are dealt out in ranges of a few megabytes.  A task reads the bytes of its ranges, and only these, and takes the records apart.

So one large package keeps many tasks busy, and a lost one costs the ranges that it was reading.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.tables import BATCH_BYTES
from kindred.operators.skew import salted_join

# Bytes that are read at a time, that make a range, and that a task reads in all.
CHUNK, RANGE, TASK_BYTES = 1 << 20, 8 << 20, 64 << 20
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
RECORD = ("archive string, member string, offset long, record_type string, record_id string, target_uri string, date string, refers_to string, "
          "headers map<string,string>, payload binary, error string")


class Damaged(ValueError):
    """The bytes are not what the format asks for."""


class Member(NamedTuple):
    """A member of a package.  ``header`` is where its local header lies; its bytes follow that."""

    name: str
    stored: bool
    size: int
    header: int


def open_file(path: str) -> BinaryIO:
    """A file in any store that Arrow knows, for reading at any place."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    data = file.read(size)
    if len(data) != size:
        raise Damaged("the file ends too early")
    return data


def members(file: BinaryIO, length: int) -> Iterator[Member]:
    """The members that the directory of a ZIP file lists.  ``length`` is that of the file."""
    # The end record is followed by a comment of at most 65,535 bytes.
    first = max(0, length - 22 - 65535)
    tail = _read(file, first, length - first)
    at = tail.rfind(END)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise Damaged("no directory of a ZIP file")
    size, start = struct.unpack("<II", tail[at + 12:at + 20])
    if first + at >= 20 and (locator := _read(file, first + at - 20, 20))[:4] == LOCATOR64:
        record = _read(file, struct.unpack("<Q", locator[8:16])[0], 56)
        if record[:4] != END64:
            raise Damaged("no ZIP64 directory where one should be")
        size, start = struct.unpack("<QQ", record[40:56])
    held, end = b"", start + size
    while start < end or held:
        if start < end:
            piece = _read(file, start, min(CHUNK, end - start))
            held, start = held + piece, start + len(piece)
        at = 0
        while len(held) - at >= 46:
            method, = struct.unpack("<H", held[at + 10:at + 12])
            packed, full, name, extra, comment = struct.unpack("<IIHHH", held[at + 20:at + 34])
            if held[at:at + 4] != ENTRY:
                raise Damaged("a broken entry in the directory")
            if len(held) - at < 46 + name + extra + comment:
                break
            header, = struct.unpack("<I", held[at + 42:at + 46])
            fields = held[at + 46 + name:at + 46 + name + extra]
            while len(fields) >= 4:
                kind, n = struct.unpack("<HH", fields[:4])
                if kind == 1:  # the numbers that are too large for their usual place, in this order
                    wide = iter(struct.unpack(f"<{n // 8}Q", fields[4:4 + n // 8 * 8]))
                    full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
                fields = fields[4 + n:]
            yield Member(held[at + 46:at + 46 + name].decode("utf-8", "replace"), method == 0, packed, header)
            at += 46 + name + extra + comment
        held = held[at:]
        if held and start >= end:
            raise Damaged("the directory ends within an entry")


def member_start(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a member begin."""
    local = _read(file, member.header, 30)
    if local[:4] != LOCAL:
        raise Damaged("no member where the directory says")
    return member.header + 30 + sum(struct.unpack("<HH", local[26:30]))


def _chunks(file: BinaryIO, at: int, size: int) -> Iterator[bytes]:
    for start in range(at, at + size, CHUNK):
        yield _read(file, start, min(CHUNK, at + size - start))


def _unzipped(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of a gzip file with any number of parts."""
    unzip = zlib.decompressobj(31)
    for data in chunks:
        while data:
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)


def _lines(pieces: Iterable[bytes]) -> Iterator[bytes]:
    held = b""
    for piece in pieces:
        *whole, held = (held + piece).split(b"\n")
        yield from whole
    yield held


def _indexed(lines: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    """File name, place and length of each record that the lines of a CDXJ index list."""
    for line in lines:
        at = line.find(b"{")
        if at >= 0 and not line.startswith(b"!"):
            entry = json.loads(line[at:])
            yield str(entry["filename"]).rpartition("/")[2], int(entry["offset"]), int(entry["length"])


def _scanned(file: BinaryIO, start: int, size: int) -> Iterator[tuple[int, int]]:
    """Place and length of each record of a WARC file that has no index."""
    at = 0
    while at < size:
        head = _read(file, start + at, min(size - at, CHUNK))
        if head[:2] == b"\x1f\x8b":  # a part for each record
            unzip, length = zlib.decompressobj(31), 0
            for data in _chunks(file, start + at, size - at):
                while data and not unzip.eof:
                    unzip.decompress(data, CHUNK)
                    length, data = length + len(data) - len(unzip.unconsumed_tail) - len(unzip.unused_data), unzip.unconsumed_tail
                if unzip.eof:
                    break
            else:
                raise Damaged("the last record is cut off")
        else:
            headers, body = _headers(head)
            length = body + int(headers.get("content-length", 0)) + 4
        yield at, length
        at += length


def _headers(block: bytes) -> tuple[dict[str, str], int]:
    """The headers at the beginning of a record, by names in small letters, and where the content begins."""
    end = block.find(b"\r\n\r\n")
    if not block.startswith(b"WARC/") or end < 0:
        raise Damaged("no WARC record where one should be")
    lines = block[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}, end + 4


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, gzipped or not.

    The payload of an HTTP message is what follows its headers, in the encoding in which it was sent."""
    if data[:2] == b"\x1f\x8b":
        data = b"".join(_unzipped([data]))
    headers, start = _headers(data)
    size = int(headers.get("content-length", 0))
    if len(data) < start + size:
        raise Damaged("the record is cut off")
    if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
        body = data.find(b"\r\n\r\n", start, start + size)
        return headers, data[body + 4:start + size] if body >= 0 else b""
    return headers, data[start:start + size]


def record_places(archives: DataFrame, opener: Callable[[str], BinaryIO] = open_file) -> DataFrame:
    """``archive, member, start, offset, size`` for each record of the packages in ``archives`` (``path``, ``length``).

    ``start`` is where its WARC file begins in the package.  A package or member that can't be read has one row, which says why in
    ``error``."""

    def located(path: str, length: int) -> Iterator[tuple]:
        with opener(path) as file:
            warcs, indexes = {}, []
            for member in members(file, length):
                folder, _, name = member.name.rpartition("/")
                if name.endswith((".warc", ".warc.gz")):
                    if member.stored:
                        warcs[name] = member
                    else:
                        yield path, member.name, None, None, None, "the member is compressed, so its records have no fixed place"
                elif name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")) and member.stored:
                    indexes.append(member)
            starts, seen = {name: member_start(file, m) for name, m in warcs.items()}, set()
            for index in indexes:
                pieces = _chunks(file, member_start(file, index), index.size)
                for name, offset, size in _indexed(_lines(_unzipped(pieces) if index.name.endswith(".gz") else pieces)):
                    if name in warcs:
                        seen.add(name)
                        yield path, warcs[name].name, starts[name], offset, size, None
            for name in warcs.keys() - seen:
                for offset, size in _scanned(file, starts[name], warcs[name].size):
                    yield path, warcs[name].name, starts[name], offset, size, None

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("start", pa.int64()), ("offset", pa.int64()),
                            ("size", pa.int64()), ("error", pa.string())])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        rows = []
        for batch in batches:
            for path, length in zip(*(batch.column(c).to_pylist() for c in ("path", "length")), strict=True):
                try:
                    for row in located(path, length):
                        rows.append(row)
                        if len(rows) == 1 << 14:
                            yield batch_of(rows)
                            rows = []
                except (Damaged, zlib.error, KeyError, ValueError) as error:
                    rows.append((path, None, None, None, None, f"{type(error).__name__}: {error}"))
        if rows:
            yield batch_of(rows)

    return archives.select("path", "length").mapInArrow(locate, "archive string, member string, start long, offset long, size long, error string")


def read_records(spark: SparkSession, folder: str, opener: Callable[[str], BinaryIO] = open_file) -> DataFrame:
    """Every record of the packages (``*.wacz``) in a folder, with its headers and payload.

    ``opener`` opens a path for reading at any place; give another one for stores that Arrow doesn't know.  What can't be read
    has a row that says why in ``error``, and null elsewhere.  Empty files, and a folder without packages, give no rows."""
    # The listing alone is read here, not the files.
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").option("recursiveFileLookup", "true")
    archives = listing.load(folder).select("path", "length")
    total = archives.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    near = F.floor((F.col("start") + F.col("offset")) / RANGE)
    places = record_places(archives, opener).repartition(tasks, "archive", near).sortWithinPartitions("archive", "start", "offset")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, file, now, window, at = [], 0, None, None, b"", 0
        names = [f.name for f in schema]

        def handed_over() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema)

        try:
            for batch in batches:
                for place in batch.to_pylist():
                    row = dict.fromkeys(names) | {k: place[k] for k in ("archive", "member", "offset", "error")}
                    if place["error"] is None:
                        try:
                            if place["archive"] != now:
                                if file:
                                    file.close()
                                file, now, window, at = opener(place["archive"]), place["archive"], b"", 0
                            first = place["start"] + place["offset"]
                            if not at <= first <= first + place["size"] <= at + len(window):
                                file.seek(first)
                                window, at = file.read(max(place["size"], CHUNK)), first
                            headers, payload = parse_record(window[first - at:first - at + place["size"]])
                            row |= {"record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
                                    "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
                                    "refers_to": headers.get("warc-refers-to"), "headers": list(headers.items()), "payload": payload}
                            held += len(payload)
                        except (Damaged, zlib.error, ValueError) as error:
                            row["error"] = f"{type(error).__name__}: {error}"
                    rows.append(row)
                    if held >= BATCH_BYTES or len(rows) >= 1 << 12:
                        yield handed_over()
                        rows, held = [], 0
            if rows:
                yield handed_over()
        finally:
            if file:
                file.close()

    text = pa.string()
    schema = pa.schema([("archive", text), ("member", text), ("offset", pa.int64()), ("record_type", text), ("record_id", text), ("target_uri", text),
                        ("date", text), ("refers_to", text), ("headers", pa.map_(text, text)), ("payload", pa.binary()), ("error", text)])
    return places.mapInArrow(read, RECORD)


def payload_facts(records: DataFrame) -> DataFrame:
    """``record_id, record_type, refers_to, payload_bytes, payload_digest`` for each record that holds or revisits a payload.

    A revisit stands for the payload of the record that it refers to, and takes size and SHA-1 (lower-case hex) from there; both are null if
    that record is missing.  ``records`` is read twice: store it, without its payloads, if that is costly."""
    held = records.where("record_type in ('response', 'resource')").select("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to")
    wanted = revisits.select("refers_to").distinct()
    known = held.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    # One page may be revisited by a third of all records.
    return held.unionByName(salted_join(revisits, known.join(wanted, "refers_to"), ["refers_to"], "left", spread_by=["record_id"]))


def measured(records: DataFrame) -> DataFrame:
    """``records`` with ``payload_bytes`` and ``payload_digest`` in place of the payload."""
    return records.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": F.sha1("payload")}).drop("payload")
