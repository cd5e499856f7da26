"""Write pages to ``.warc.gz`` web archives and read such archives record by record.

Each task streams its own files, using any filesystem that PyArrow supports.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stewardry import storage
from stewardry.frames.keyed import lookup, alias_columns
from stewardry.frames.skew import get_shuffle_partitions
from stewardry.functions.dates import as_utc
from stewardry.llm.warc_records import (
    CorruptRecordError,
    Record,
    encode_record,
    format_digest,
    parse_digest,
    read_records,
)

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fields": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
    }
)
# Standard WARC profile URI for a revisit record whose payload is stored in another record.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 2_000


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row to a new directory, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response record and the others as revisit records that refer to it.
    ``captured_at`` is in UTC. Returns each file's ``path`` and number of ``records``. Files are
    written atomically, and a retried task overwrites its own file.

    A null html becomes an empty payload and a null url becomes ``about:blank``. Spaces, control and
    non-ASCII characters in a url are percent-encoded. Null ids sort lowest. Duplicate rows produce
    duplicate records, other columns are ignored, and empty input produces no archives.
    """
    spark = pages_df.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(
        "page_id", F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url")
    )
    payloads_df = pages_df.select(
        *alias_columns(page=page, digest=F.unhex(F.sha1(payload)), payload=payload)
    )
    originals_df = storage.materialize(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .select("digest", "page")
        .groupBy("digest")
        .agg(*alias_columns(original=F.max("page"), copies=F.count("*")))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    is_original = F.col("original.page_id").eqNullSafe(F.col("page.page_id"))
    records_df = lookup(payloads_df, originals_df, "digest").withColumn(
        "original", F.when(~is_original, F.col("original"))
    )
    write_partition = partial(
        _write_file,
        storage.qualify_path(spark, folder),
        f"{as_utc(captured_at):%FT%TZ}",
    )
    files_df = storage.materialize(
        records_df.mapInArrow(write_partition, "path string, records long")
    )
    storage.create_text_atomically(spark, f"{folder}/_SUCCESS", "")
    return files_df


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc.gz`` file under ``folder``."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.load(folder, format="binaryFile").select("path")


def read_archives(files_df: DataFrame, *, strict: bool = True) -> DataFrame:
    """Read the archive at each ``path``, validating every record's framing and digests.

    Returns one row per record: ``path``, ``offset``, ``record_type``, ``url``, ``payload``, all WARC
    ``fields``, and the ``page_id`` and ``refers_to`` that :func:`write_archives` stores. For a
    revisit record, ``payload`` is empty, while ``payload_bytes`` and the hexadecimal
    ``payload_digest`` describe the referenced payload.

    A corrupt record fails the job if ``strict``, and otherwise yields a row with ``problem`` set.
    """
    paths_df = files_df.select("path").repartition(get_shuffle_partitions(files_df))
    return paths_df.mapInArrow(
        partial(_read_files, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page(date, **row.as_py())
        for b in batches
        for row in b.to_struct_array()
    )
    if (first := next(members, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    staging_path = f"{root}/.{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in chain([first], members):
            file.write(member)
            record_count += 1
    fs.move(staging_path, f"{root}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [record_count]})


def _encode_page(
    date: str, page: dict, digest: bytes, payload: bytes, original: dict | None
) -> bytes:
    def encode_uri(target_page: dict) -> str:
        return quote(target_page["url"], safe=punctuation)

    def build_record_id(target_page: dict) -> str:
        name = (
            f"{encode_uri(target_page)} {target_page['page_id']} {date} {digest.hex()}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": encode_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(fields | revisit_fields, http_header)


def _read_files(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for record in read_records(file):
                if strict and record.problem:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    def parse_int64(text: str | None) -> int | None:
        is_integer = text and re.fullmatch(r"-?[0-9]{1,19}", text)
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None

    location = {"path": path, "offset": record.offset}
    fields = record.fields
    if record.problem:
        return location | {"problem": record.problem}
    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest")
    content_length = parse_int64(record.http_fields.get("content-length"))
    return location | {
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "payload_bytes": (
            content_length if record_type == "revisit" else len(record.payload)
        ),
        "payload_digest": digest and parse_digest(digest)[1].hex(),
        "payload": record.payload,
        "fields": fields,
    }
