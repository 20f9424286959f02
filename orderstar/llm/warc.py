"""WARC archives: a writer that refers repeated payloads to one record, and a sequential reader.

Every record is a gzip member of its own.  The reader decompresses a member piece by piece,
takes the header up to the empty line, then exactly the announced number of bytes, and checks
the digests on the way, so that it holds one record at a time however long the archive is.
Archives are opened by pyarrow's file systems (local paths, HDFS, S3 and others).
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import stored

CHUNK = 1 << 16
ROWS_AT_ONCE = 500
BYTES_AT_ONCE = 16 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())]
)


class ArchiveError(ValueError):
    """An archive that ends early or breaks the format; the message names the byte."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or, given ``refers_to``, a
    revisit that only has the payload's digest and length."""
    block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload) + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and IDENTICAL,
        "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
        "WARC-Block-Digest": "sha1:" + sha1_base32(block),
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """A record as read: its header fields (names in lower case), block and place."""

    fields: dict[str, str]
    block: bytes
    offset: int

    @property
    def payload(self) -> bytes:
        """The block without the HTTP header, where it has one."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block

    def row(self, keep_payload: bool) -> dict:
        """Digest and length of the full payload; for a revisit they are the announced ones."""
        f, payload = self.fields, self.payload
        revisit = f.get("warc-type") == "revisit"
        announced = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
        digest = announced if revisit else sha1_base32(payload)
        block_digest = f.get("warc-block-digest", "")
        intact = announced in (None, digest) and (not block_digest.startswith("sha1:") or block_digest[5:] == sha1_base32(self.block))
        length = f.get("x-payload-length") if revisit else len(payload)
        bare = lambda name: f[name].strip("<>") if name in f else None
        return {
            "record_id": bare("warc-record-id"), "record_type": f.get("warc-type"), "target_uri": f.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": digest, "payload_bytes": None if length is None else int(length),
            "intact": intact, "payload": payload if keep_payload else None,
        }


class _Members:
    """The decompressed bytes of a file of gzip members, read on demand."""

    def __init__(self, stream):
        self.stream, self.offset = stream, 0
        self.packed, self.plain, self.inflater = b"", bytearray(), None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.packed = self.packed or self.stream.read(CHUNK)
        self.inflater, self.plain = zlib.decompressobj(wbits=31), bytearray()
        return bool(self.packed)

    def more(self) -> bool:
        """Decompress one more chunk; False at the end of the member."""
        if self.inflater.eof:
            return False
        self.packed = self.packed or self.stream.read(CHUNK)
        if not self.packed:
            raise ArchiveError(f"the archive ends inside a record, at byte {self.offset}")
        try:
            self.plain += self.inflater.decompress(self.packed, CHUNK)
        except zlib.error as error:
            raise ArchiveError(f"damaged gzip data after byte {self.offset}: {error}") from error
        rest = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        self.offset += len(self.packed) - len(rest)
        self.packed = rest
        return True


def read_records(stream) -> Iterator[Record]:
    """The records of an open archive, in order."""
    members = _Members(stream)
    while True:
        begin = members.offset
        if not members.next_member():
            return
        searched = 0
        while (end := members.plain.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(members.plain)
            if not members.more():
                raise ArchiveError(f"no record header at byte {begin}")
        version, *lines = bytes(members.plain[:end]).decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        if not version.startswith("WARC/") or not fields.get("content-length", "").isdigit():
            raise ArchiveError(f"no record header at byte {begin}")
        del members.plain[: end + 4]
        length = int(fields["content-length"])
        while len(members.plain) < length + 4 and members.more():
            pass
        whole = members.plain[length:] == b"\r\n\r\n"
        while whole and members.more():  # up to the checksum that ends the member
            whole = len(members.plain) == length + 4
        if not whole:
            raise ArchiveError(f"the record at byte {begin} does not have the announced length")
        yield Record(fields, bytes(memoryview(members.plain)[:length]), begin)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write record_id, uri, payload (binary) and refers_to as archives below ``folder``.

    Returns the stored list of archives (path, records).  Each attempt of a task writes a file
    of its own and only finished attempts are listed, so a lost executor leaves no half file
    in the list."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for r in batch.to_pylist():
                    out.write(format_record(r["record_id"], r["uri"], r["payload"] or b"", r["refers_to"], date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    chosen = records.select("record_id", "uri", "payload", "refers_to")
    return stored(chosen.mapInArrow(write, "path string, records bigint"), "archive-list")


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """One row per record of the archives in column ``path``, one task or more per archive.

    ``intact`` is false where a digest does not match; a damaged file fails the read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = arrow_fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record.row(keep_payload))
                        held += len(record.block) if keep_payload else 0
                        if len(rows) >= ROWS_AT_ONCE or held >= BYTES_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    columns = ("record_id string, record_type string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes bigint, intact boolean, payload binary")
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, columns)


def refer_repeats(pages: DataFrame, page_id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``response_id``: of equal payloads of at least ``least_bytes`` the one
    with the largest id is stored and the others refer to it; null where a page is stored.

    Rows that repeat the largest id are all stored.  A null id counts as the smallest."""
    digest = F.sha1(F.coalesce(F.col(payload), F.lit(b"")))
    marked = pages.withColumn("payload_key", digest)
    long_enough = F.coalesce(F.octet_length(payload), F.lit(0)) >= least_bytes
    stored_ids = marked.where(long_enough).groupBy("payload_key").agg(F.max(page_id).alias("largest_id"), F.count(F.lit(1)).alias("copies"))
    repeated = stored(stored_ids.where("copies > 1").drop("copies"), "repeated-payloads")
    refers = F.when(~F.col(page_id).eqNullSafe(F.col("largest_id")), F.col("largest_id"))
    # The list of repeated payloads grows with the pages, so it is never broadcast.
    return marked.join(repeated.hint("merge"), "payload_key", "left").withColumn("response_id", refers).drop("payload_key", "largest_id")
