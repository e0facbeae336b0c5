"""WARC archives of web pages: written, normalised to a member per record, and read by offset.

Spark's text writer produces each archive as one gzip stream over the whole file, in which no
record can be reached without inflating all before it. The normaliser inflates such a stream
once, in small steps, writes every record again as a gzip member of its own and leaves an index
of their offsets beside the archive. Readers then seek to the records they want.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, run_dir, table_path
from ..sources.storage import written

#: Payloads from this size on are stored once; later copies refer to the first record kept.
REVISIT_BYTES = 1000
#: Records in a file at most.
FILE_RECORDS = 50_000
_STEP = 1 << 20
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "archive string, offset long, length long, record_id string, type string, uri string"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark names it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri)


def _header(name: str, value: Column) -> Column:
    """A header line; line breaks in the value would end it, so they become spaces. No line for null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One column, ``value``: the WARC record of each page (page_id, url, html) without its end mark.

    Among equal payloads of REVISIT_BYTES or more, the largest page_id is stored as a response and
    the others as revisits that refer to it. A null html has an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    copies = pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    pages = pages.join(written(copies.where("n > 1 and kept is not null").drop("n"), "warc"), "digest", "left")
    stored = F.col("kept").isNull() | F.col("page_id").eqNullSafe(F.col("kept"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END))
    block = F.concat(http, F.when(stored, F.col("html")).otherwise(""))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    head = [
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(stored, "response").otherwise("revisit")),
        _header("WARC-Record-ID", record_id("page_id")),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Profile", F.when(~stored, _PROFILE)),
        _header("WARC-Refers-To", F.when(~stored, record_id("kept"))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit(_END)),
    ]
    return pages.select(F.concat(*head, block).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` as WARC files under ``folder``, each one gzip stream."""
    writer = records(pages).write.option("compression", "gzip").option("lineSep", _END)
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Header lines of the record that begins here: as they stand, and by lower-case name. None at the end.

    A name that comes several times has its last value in the second form.
    """
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    raw, found = [line], {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return b"".join(raw), found


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    """Copy the records of a gzipped WARC stream, however it is cut into members, to a member each.

    Yields offset, length, record_id, type and uri of each. Memory doesn't grow with records or files.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while record := _headers(stream):
            lines, headers = record
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            length = target.write(member.compress(lines + b"\r\n"))
            left = int(headers["content-length"])
            while left:
                step = stream.read(min(left, _STEP))
                if not step:
                    raise EOFError("a record ends early")
                length += target.write(member.compress(step))
                left -= len(step)
            length += target.write(member.compress(_END.encode()) + member.flush())
            yield {"offset": offset, "length": length, "record_id": headers["warc-record-id"], "type": headers["warc-type"], "uri": headers.get("warc-target-uri")}
            offset += length


def _put(files: fs.FileSystem, made: str, final: str) -> None:
    """Give a finished file its name. If another attempt of the task was first, its equal file stays."""
    if files.get_file_info(final).type == fs.FileType.NotFound:
        files.move(made, final)
    else:
        files.delete_file(made)


def normalise_archives(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Normalise every WARC file under ``folder`` into ``target``; returns (archive, records).

    Each archive gets a sidecar index, <archive>.index.json, with a line for each record.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source_files, source = _located(path)
                files, place = _located(target)
                files.create_dir(place)
                name = os.path.join(place, f"{os.path.basename(source).split('.')[0]}.warc.gz")
                made = f"{name}.{uuid.uuid4().hex}"
                count = 0
                with source_files.open_input_stream(source, compression=None) as read, files.open_output_stream(made, compression=None) as write, files.open_output_stream(f"{made}.index") as index:
                    for entry in normalise(read, write):
                        index.write(json.dumps({"archive": os.path.join(target, os.path.basename(name)), **entry}).encode() + b"\n")
                        count += 1
                _put(files, made, name)
                _put(files, f"{made}.index", f"{name}.index.json")
                yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return written(archives.mapInArrow(work, "archive string, records long"), "warc")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (archive, offset, length) names, each read at its offset.

    Returns record_id, type, refers_to, payload_bytes and payload_digest. A response's payload is
    measured and hashed as read; a revisit's headers say what the payload referred to is like.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, stream = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["archive"] != archive:
                    archive = row["archive"]
                    files, path = _located(archive)
                    stream = files.open_input_file(path)
                stream.seek(row["offset"])
                with gzip.GzipFile(fileobj=pa.BufferReader(stream.read(row["length"]))) as member:
                    _, headers = _headers(member)
                    http, _, payload = member.read(int(headers["content-length"])).partition(_END.encode())
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if headers["warc-type"] == "revisit":
                    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), size, digest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (pa.string(),) * 3 + (pa.int64(), pa.string()))], ["record_id", "type", "refers_to", "payload_bytes", "payload_digest"])

    return index.select("archive", "offset", "length").mapInArrow(read, "record_id string, type string, refers_to string, payload_bytes long, payload_digest string")


def archived(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` under ``folder``, normalise the archives, and read every record back.

    An empty table gives an empty result. Rows may repeat; each has its record.
    """
    spark = pages.sparkSession
    write_archives(pages, os.path.join(folder, "streams"))
    normalise_archives(spark, os.path.join(folder, "streams"), os.path.join(folder, "archives"))
    index = spark.read.schema(INDEX).option("pathGlobFilter", "*.index.json").json(os.path.join(folder, "archives"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_records(index).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive records of all pages."""
    configure(spark)
    return archived(spark.read.parquet(table_path(base_dir, "pages")), run_dir(spark, "warc-archives"))
