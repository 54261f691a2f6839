"""Web archives: writing pages as WARC records and reading them back one by one.

Each record is a gzip member of its own. Pages whose payload an earlier page has already are stored
as revisits, which name that page and keep the payload's length and digest only. Archives lie in a
folder that all executors reach; files are opened through Arrow's file systems.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.storage import join_per_key, new_folder, written
from plumetrace.session import read_table

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Record:
    """One archived page. ``payload`` is None for revisits; length and digest are the full payload's."""

    record_id: str
    record_type: str
    target_uri: str
    payload_bytes: int
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def record_bytes(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """A record as a gzip member; a revisit when ``refers_to`` is given."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    headers = [
        ("WARC-Type", RESPONSE if refers_to is None else REVISIT),
        ("WARC-Record-ID", f"<urn:page:{record_id}>"),
        ("WARC-Date", ARCHIVE_DATE),
        ("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
        *([] if refers_to is None else [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", IDENTICAL)]),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _Members:
    """The unpacked bytes of a sequence of gzip members, read as they are needed."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.ready = stream, b"", bytearray()
        self.unpack = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.unpack.eof:
            self.packed, self.unpack = self.unpack.unused_data, zlib.decompressobj(wbits=31)
        self.packed = self.packed or self.stream.read(READ_BYTES)
        if not self.packed:
            return False
        self.ready += self.unpack.decompress(self.packed, READ_BYTES)
        self.packed = self.unpack.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and without ``mark``; nothing at the end of the archive."""
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends within a record's header")
                return b""
        return self.exactly(at + len(mark))[:at]

    def exactly(self, count: int) -> bytes:
        while len(self.ready) < count:
            if not self._more():
                raise ValueError("the archive ends within a record")
        taken = bytes(self.ready[:count])
        del self.ready[:count]
        return taken


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, one in memory at a time; a wrong length or digest raises ValueError."""
    members = _Members(stream)
    while head := members.until(b"\r\n\r\n"):
        fields = _fields(head)
        block = members.exactly(int(fields["content-length"]))
        if members.exactly(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is longer than it says")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == REVISIT
        if fields["warc-block-digest"] != f"sha1:{payload_digest(block)}" or not revisit and digest != payload_digest(payload):
            raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
        page = [fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("warc-record-id", "warc-refers-to")]
        yield Record(page[0], fields["warc-type"], fields["warc-target-uri"], int(_fields(http)["content-length"]),
                     digest, page[1] or None, None if revisit else payload)


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Pages with ``refers_to``: the smallest page_id with the same payload, null for that page itself."""
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copied = join_per_key(keyed, first, "digest", "left")
    return copied.select("page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row (page_id, url, html, refers_to); one archive for each task.

    Returns the written archives (path, records). A task that runs again writes another file, and
    the result names those of the tasks that counted.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        files, name = FileSystem.from_uri(path)
        files.create_dir(name.rpartition("/")[0], recursive=True)
        with files.open_output_stream(name, compression=None) as archive:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    archive.write(record_bytes(page_id, url or "", (html or "").encode(), refers_to))
                    count += 1
        yield pd.DataFrame({"path": [path], "records": [count]})

    text = [F.col(c).cast("string").alias(c) for c in ("page_id", "url", "html", "refers_to")]
    return written(pages.select(text).mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives (path), a task for each archive; without payloads if they aren't needed."""
    columns = ["record_id", "record_type", "target_uri", "payload_bytes", "payload_digest", "refers_to"]
    columns += ["payload"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as archive:
                    held, size = [], 0
                    for record in read_records(archive):
                        held.append([getattr(record, c) for c in columns])
                        size += record.payload_bytes if payloads else 100
                        if size > 1 << 22:
                            yield pd.DataFrame(held, columns=columns, dtype=object)
                            held, size = [], 0
                    yield pd.DataFrame(held, columns=columns, dtype=object)

    schema = ("record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
              "refers_to string" + ", payload binary" * payloads)
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold, one row for each row of ``pages``.

    Null html counts as an empty payload; rows with a null page_id are stored as responses.
    """
    pages = with_first_copy(read_table(spark, data_dir, "pages"))
    records = read_archives(write_archives(pages, new_folder(spark, "warc")), payloads=False)
    return records.select(F.expr("try_cast(record_id AS long)").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long"), "target_uri")
