"""Web archives (WARC) as a Spark data source: ``format("warc")`` reads and writes.

Reading plans partitions from file sizes and takes conditions on record headers
to the files: a record's headers are parsed first, and the payload of a record
that no condition lets through is passed over without being decoded. Writing
puts a gzip member per record into one file per task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from phasekit.llm.common import cut

#: Columns of a record and the headers that hold them.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
ARROW = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES, BATCH_BYTES = 128 << 20, 8 << 20


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_block(lines: Iterable[tuple[str, str | None]]) -> str:
    """Header lines; values keep no control characters or spaces that could end a line."""
    safe = ((k, re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", v)) for k, v in lines if v is not None)
    return "".join(f"{k}: {v}\r\n" for k, v in safe)


def record(row: dict) -> bytes:
    """One record. A revisit has the response's HTTP headers, with the payload's
    length, and no payload."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = "HTTP/1.1 200 OK\r\n" + header_block([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]) + "\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = header_block([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", row["date"]),
        ("WARC-Target-URI", row["url"]),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Profile", IDENTICAL if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ])
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found: dict[str, str] = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class Files(InputPartition):
    paths: list[str]


class Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        #: Header columns with the values they may have; None for any but null.
        self.wanted: list[tuple[str, frozenset | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality, membership and presence of header columns; returns the rest to Spark."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In | IsNotNull) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.wanted.append((name, None))
            else:  # a missing header equals nothing, also not a null in the list
                self.wanted.append((name, frozenset(f.value if isinstance(f, In) else [f.value]) - {None}))

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(path)
        found = store.get_file_info(fs.FileSelector(path)) if info.type == fs.FileType.Directory else [info]
        groups: list[Files] = []
        room = 0
        for file in sorted((x for x in found if x.is_file and x.base_name[0] not in "._"), key=lambda x: x.path):
            if file.size > room or not groups:
                groups.append(Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(file.path)
            room -= file.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[dict] = []
        held = 0
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as raw:
                for row in self.records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    def records(self, stream) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the empty lines between records
            head = headers(stream)
            length = int(head.get("content-length", 0))
            row = {name: head.get(header.lower()) for name, header in HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2].upper() or None
            if not all(row[name] is not None if values is None else row[name] in values for name, values in self.wanted):
                self.skip(stream, length)
                continue
            before = stream.tell()
            http = {}
            if "application/http" in head.get("content-type", ""):
                stream.readline()
                http = headers(stream)
            left = length - (stream.tell() - before)
            row |= {"payload_bytes": int(http.get("content-length", left)), "payload": None}
            if self.payload and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
                if row["payload_digest"] and len(row["payload_digest"]) == 32 and digest(row["payload"]) != row["payload_digest"]:
                    raise ValueError(f"the payload of {row['record_id']} does not match its digest")
            else:
                self.skip(stream, left)
            yield row

    @staticmethod
    def skip(stream, length: int) -> None:
        while length > 0 and (part := stream.read(min(length, 1 << 20))):
            length -= len(part)


class Writer(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        #: One name for all tasks of a write, made before they start, so that later
        #: writes add files and a repeated task replaces its own.
        self.write_id = uuid.uuid4().hex

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Writes under a name of its own and then renames, so that a task that is
        lost or runs twice leaves one complete file."""
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        name = f"part-{TaskContext.get().partitionId():06d}-{self.write_id}.warc.gz"
        draft = f"{path}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 100):
                    for row in batch.slice(start, 100).to_pylist():
                        out.write(gzip.compress(record(row), 6, mtime=0))
        store.move(draft, f"{path}/{name}")
        return WriterCommitMessage()


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options)

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options)


def uri(path: str) -> str:
    return path if re.match(r"\w+:/", path) else f"file://{path}"


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive file, or of all in a folder: the columns of ``HEADERS``,
    ``payload_bytes`` (of the full payload, also for revisits) and ``payload``
    (null for revisits, or if not asked for). An empty folder gives no rows; a
    payload that does not match its digest fails the job."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(uri(path))


def mark_revisits(records: DataFrame, order_col: str, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the ``record_id`` of the record with the same payload and
    the smallest ``order_col``, null for that record itself, for rows that repeat
    its order, and for payloads under ``least_bytes``. Null payloads count as empty.
    """
    rows = records.withColumn("_digest", F.sha1(F.coalesce("payload", F.lit(b""))))
    first = F.min(F.struct(F.col(order_col).alias("order"), F.col("record_id").alias("id")))
    # Written first, so that the join can split the rows of a frequent payload.
    repeated = cut(rows.groupBy("_digest").agg(first.alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    later = (F.col(order_col) > F.col("_first.order")) & (F.length(F.coalesce("payload", F.lit(b""))) >= least_bytes)
    return rows.join(repeated, "_digest", "left").withColumn("refers_to", F.when(later, F.col("_first.id"))).drop("_digest", "_first")


def write_archives(records: DataFrame, path: str) -> None:
    """Writes ``record_id``, ``url``, ``date``, ``refers_to`` and ``payload`` (binary,
    null meaning empty) as one archive file per partition; rows with ``refers_to``
    become revisit records. Null headers are left out; control characters in
    headers are percent-encoded; other columns are ignored. Archives that the folder
    holds already stay."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select("record_id", "url", "date", "refers_to", "payload").write.format("warc").mode("append").save(uri(path))
