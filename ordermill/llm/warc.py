"""Write pages to WARC archives and read archives of any size in parallel.

Each record is a separate gzip member. A read task scans its byte range for the gzip magic bytes,
accepts a candidate offset only if it decodes to valid records, and reads the records that start in
its range. Tasks open files through PyArrow, which supports shared mounts, HDFS and object stores.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.expressions import null_to_empty
from ordermill.llm.rows import id_sort_key, repeat_rows
from ordermill.llm.storage import new_folder, store, store_briefly
from ordermill.llm.warc_records import Archive, Record, encode_record
from ordermill.operators.skew import salted_join
from ordermill.session import get_shuffle_partitions

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# The standard WARC profile for revisits whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20
_ROW_BYTES = 2 << 10


def write_archives(
    pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0, level: int = 3
) -> None:
    """Atomically write one WARC record per (`page_id`, `url`, `html`) row to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest `page_id` becomes the response and
    the rest become revisits. Null ids sort last, ties are broken by URL, and only one of any fully
    identical rows becomes the response.
    A null id or URL is omitted from the header, and whitespace in URLs is percent-encoded.
    `date` is the capture time, such as `2024-05-01T00:00:00Z`, and `level` is the gzip compression level.
    """
    captures = pages.select(
        id_sort_key("page_id", "url").alias("page"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    payload_size = F.length("payload")
    # The header uses SHA-1 by convention, but SHA-1 has known collisions, so deduplicate on SHA-256.
    dedup_candidates = captures.where(payload_size >= min_revisit_bytes).withColumn(
        "content", F.sha2("payload", 256)
    )
    responses = dedup_candidates.groupBy("content").agg(
        F.min("page").alias("page"), F.first("payload").alias("payload")
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(
            captures.where(payload_size < min_revisit_bytes), allowMissingColumns=True
        )
    metadata_columns = {"size": payload_size, "sha1": F.sha1("payload")}
    capture_counts = (
        dedup_candidates.withColumns(metadata_columns)
        .groupBy("content", *metadata_columns, "page")
        .count()
    )

    with new_folder(pages.sparkSession, folder) as staging_dir, store_briefly(
        capture_counts
    ) as capture_counts:
        records = responses.withColumns(metadata_columns).unionByName(
            _find_revisits(capture_counts), allowMissingColumns=True
        )
        write_partition = partial(
            _write_archive, folder=staging_dir.uri(), date=date, level=level
        )
        records = records.select(
            "page.page_id", "page.url", "content", *metadata_columns, "payload"
        )
        records.mapInArrow(write_partition, "n long").write.format("noop").mode(
            "append"
        ).save()


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Recursively read all `.warc.gz` files under `folder` into a DataFrame with `RECORDS_SCHEMA`.

    Files are read in splits of `split_bytes`, which defaults to `spark.sql.files.maxPartitionBytes`.
    `payload` is null if `payloads` is false. `payload_bytes` and `payload_digest` (base32 SHA-1) are
    computed from the stored payload, which is empty for a revisit. Each corrupt byte range yields one
    row of type `damaged` with its file and offset, and reading resumes after it.
    """
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.where("length > 0").select(
        "path", "length", start_offsets.alias("start")
    )
    read_partition = partial(_read_ranges, split_bytes=split_bytes, payloads=payloads)
    return splits.repartition(
        get_shuffle_partitions(spark), "path", "start"
    ).mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit with its response's size, digest and page id (`refers_to`).

    All three are null if the response is missing from `records`.
    """
    records = store(records.drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    originals = records.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = originals.agg(
        F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("original")
    )
    revisits = salted_join(
        records.where(is_revisit),
        originals,
        ["refers_to_record"],
        ["file", "offset"],
        "left",
    )
    column_mapping = {
        "payload_bytes": "payload_bytes",
        "payload_digest": "payload_digest",
        "refers_to": "page_id",
    }
    revisits = revisits.withColumns(
        {name: F.col("original")[field] for name, field in column_mapping.items()}
    )
    return records.where(~is_revisit).unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def _find_revisits(capture_counts: DataFrame) -> DataFrame:
    """Return one row per duplicate capture, excluding the first capture of each content hash."""
    content_stats = capture_counts.groupBy("content").agg(
        F.min("page").alias("first"), F.sum("count").alias("captures")
    )
    duplicates = salted_join(
        capture_counts,
        store(content_stats.where("captures > 1")),
        ["content"],
        salt=["page"],
    )
    revisit_count = F.col("count") - (F.col("page") == F.col("first")).cast("long")
    return repeat_rows(
        duplicates.withColumn("times", revisit_count).where("times > 0"), "times"
    ).select(*capture_counts.drop("count").columns)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and then rename it, so task retries are idempotent."""
    captures = chain.from_iterable(batch.to_pylist() for batch in batches)
    first_capture = next(captures, None)
    if first_capture is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    filesystem, root = _resolve_uri(folder)
    temp_path = f"{root}/.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for count, capture in enumerate(chain([first_capture], captures), 1):
            archive.write(
                _encode_capture(capture, folder, f"{file_name}/{count}", date, level)
            )
    filesystem.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"n": [count]})


def _encode_capture(
    capture: dict, folder: str, record_location: str, date: str, level: int
) -> bytes:
    """Encode a capture as a WARC response or revisit record.

    A deduplicated response's id is derived from its content hash, so revisits can refer to it without a lookup.
    """

    def build_record_id(name: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{folder}/{name}').urn}>"

    is_revisit = capture["payload"] is None
    url = capture["url"]
    warc_headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": build_record_id(
            record_location if is_revisit else capture["content"] or record_location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(capture['sha1']))}",
        "WARC-Refers-To": build_record_id(capture["content"]) if is_revisit else None,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}\r\n\r\n"
    return encode_record(
        warc_headers, http_headers.encode() + (capture["payload"] or b""), level
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int, payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _resolve_uri(split["path"])
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            end_offset = min(split["start"] + split_bytes, split["length"])
            for record in Archive(file, split["length"]).records(
                split["start"], end_offset
            ):
                rows.append(
                    {
                        "file": split["path"],
                        "offset": record.offset,
                        **_record_to_row(record, payloads),
                    }
                )
                buffered_bytes += _ROW_BYTES + len(record.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _record_to_row(record: Record, include_payload: bool) -> dict:
    if not record.fields:
        return {"record_type": DAMAGED}
    payload = record.payload()
    get_header = record.fields.get
    page_id = (
        int(get_header("page-id"))
        if re.fullmatch(r"-?[0-9]{1,19}", get_header("page-id", ""))
        else None
    )
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "page_id": (
            page_id if page_id is not None and -(1 << 63) <= page_id < 1 << 63 else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_bytes": len(payload),
        "payload_digest": _base32(hashlib.sha1(payload).digest()),
        "payload": payload if include_payload else None,
    }


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
