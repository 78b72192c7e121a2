"""WARC archives as a Spark data source.

``register(spark)`` makes ``warc`` a format for reading and writing.  Reading
plans one partition for each archive.  A record's headers are parsed first,
and filters on them are applied there, so the content of other records is
skipped unread.  With the option ``payload`` set to ``false`` no content is
decoded at all.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)

from ..operators.joins import lookup_join
from ..session import materialize
from .common import join_ids

# Columns that come from the headers alone, with the header's name.
HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", payload_length long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Smallest payload that is stored once only.
MIN_REVISIT_BYTES = 1000


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcArchive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.with_payload = options["path"], options.get("payload", "true").lower() != "false"
        self.filters: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep equality, membership and prefix tests of header columns; Spark applies the rest."""
        for test in filters:
            column = test.attribute[0] if isinstance(test, (EqualTo, In, StringStartsWith)) else None
            if column in HEADER_COLUMNS:
                self.filters.append((HEADER_COLUMNS[column].lower(), type(test), test.value))
            else:
                yield test

    def partitions(self) -> list[WarcArchive]:
        store, path = _open_folder(self.folder)
        files = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [WarcArchive(f.path) for f in files if f.path.endswith((".warc", ".warc.gz"))]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.filters:
            own = headers.get(name)
            if own is None or not (own == value if kind is EqualTo else own in value if kind is In
                                   else own.startswith(value)):
                return False
        return True

    def read(self, partition: WarcArchive) -> Iterator[tuple]:
        store, _ = _open_folder(self.folder)
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue  # the empty lines after a record
                headers = _headers(stream)
                end = stream.tell() + int(headers["content-length"])
                if self._wanted(headers):
                    is_http = headers.get("content-type", "").startswith("application/http")
                    if is_http:
                        stream.readline()
                        length = int(_headers(stream).get("content-length", end - stream.tell()))
                    else:
                        length = end - stream.tell()
                    payload = stream.read(end - stream.tell()) if self.with_payload else None
                    yield (*[headers.get(h.lower()) for h in HEADER_COLUMNS.values()], length, payload)
                stream.seek(end)


UNFINISHED = ".unfinished"


class WrittenArchive(WriterCommitMessage):
    def __init__(self, path: str):
        self.path = path


class WarcWriter(DataSourceWriter):
    """Adds one compressed archive for each task to a folder.

    Archives get their names when all tasks are done, so readers never see
    those of a write that is running or has failed."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.run = options["path"], uuid.uuid4().hex[:12]

    def write(self, rows: Iterator) -> WrittenArchive:
        store, path = _open_folder(self.folder)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        part = f"{path}/part-{self.run}-{task.partitionId():05d}.{task.taskAttemptId()}{UNFINISHED}"
        with store.open_output_stream(part, compression=None) as file:
            for row in rows:
                file.write(gzip.compress(_record(row), 6))
        return WrittenArchive(part)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        store, _ = _open_folder(self.folder)
        for part in filter(None, messages):
            store.move(part.path, part.path.rsplit(".", 2)[0] + ".warc.gz")

    def abort(self, messages: list[WrittenArchive | None]) -> None:
        store, _ = _open_folder(self.folder)
        for part in filter(None, messages):
            store.delete_file(part.path)


def _record(row) -> bytes:
    """A WARC record; a revisit keeps the HTTP headers, and with them the payload's length, but no payload."""
    payload = bytes(row["payload"] or b"")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n")
    revisit = row["record_type"] == "revisit"
    block = http.encode() + (b"" if revisit else payload)
    uri = None if row["target_uri"] is None else quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~")
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
        "WARC-Target-URI": uri, "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one instead")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let Spark hand it filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, date: str, page_id: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """Records for the ``warc`` format, one per page; a null html is an empty payload.

    Of the pages with one payload of at least ``MIN_REVISIT_BYTES``, that with
    the largest id is the response and the others revisit it; repeated rows of
    that page are responses too.  Only digests and ids are compared; the
    payloads are not shuffled unless there are very many copies."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")))
    digests = materialize(rows.where("digest is not null").select("page_id", "digest"), "digests")
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(latest, "digest").where("page_id != latest").select("page_id", "digest", "latest").distinct()
    copies = materialize(copies, "copies")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return join_ids(rows, copies, ["page_id", "digest"], "left").select(
        name("page_id").alias("record_id"),
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.lit(date).alias("date"), name("latest").alias("refers_to"), F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_length"), "payload")


def payload_index(records: DataFrame) -> DataFrame:
    """``page_id``, ``record_type``, ``refers_to`` and the length and SHA-1 of the payload, for archives of pages.

    Both are taken from the stored payloads, not from the headers; a revisit
    has those of the response that it refers to.  ``damaged`` tells where the
    digest differs from the one in the record's header."""
    number = lambda c: F.nullif(F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")
    rows = materialize(records.where(F.col("record_type").isin("response", "revisit")).select(
        number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("stated")), "archived")
    responses, revisits = rows.where("record_type = 'response'"), rows.where("record_type = 'revisit'")
    wanted = revisits.select(F.col("refers_to").alias("page_id"), "stated").distinct()
    # A page that was archived several times may have other payloads; the digest tells them apart.
    originals = materialize(responses.join(wanted, ["page_id", "stated"]).groupBy(F.struct("page_id", "stated").alias("original")).agg(
        F.max(F.struct(F.col("payload_digest") == F.col("stated"), "payload_bytes", "payload_digest")).alias("own")), "originals")
    keyed = revisits.select("page_id", "record_type", "refers_to", F.struct(F.col("refers_to").alias("page_id"), "stated").alias("original"), "stated")
    found = lookup_join(keyed, originals, "original", "left", hot_from=keyed.select("original")).select(
        "page_id", "record_type", "refers_to", "own.payload_bytes", "own.payload_digest", "stated")
    return responses.select(found.columns).union(found).withColumn(
        "damaged", ~F.col("payload_digest").eqNullSafe(F.col("stated"))).drop("stated")
