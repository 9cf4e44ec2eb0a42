"""Writing pages to WARC archives, and reading archives back with segmented records reassembled.

A record's segments may be spread across files in any order. Each file is streamed by one task. Segments are grouped
by origin id, sorted by segment number and validated against the declared total length, and the chunked transfer
encoding of the reassembled HTTP response is then decoded. Unsegmented records are never shuffled.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    max_by,
    md5,
    min_by,
    replace,
    sequence,
    sha1,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope.llm import warc_format
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.llm.task_files import (
    require_empty_folder,
    new_file,
    open_file,
    part_file_name,
)
from tillscope.llm.tasks import SLICE_SIZE, apply_arrow_udf, slice_batches
from tillscope.scaling.joins import lookup_table, get_shuffle_partitions, skew_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
PLACEHOLDER_URL = "about:blank"
CORRUPTION_ERRORS = (warc_format.FramingError, EOFError, gzip.BadGzipFile, zlib.error)

TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
}
NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
RAW_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*TEXT_FIELDS, "stated_digest", "file", "defect"], pa.string())
    | dict.fromkeys(NUMBER_FIELDS, pa.int64())
    | {"block": pa.binary()}
)
# The fields that a reassembled record inherits from its first segment.
RECORD_FIELDS = [
    "record_id",
    "record_type",
    "page_id",
    "url",
    "refers_to_id",
    "content_type",
    "stated_digest",
    "file",
]


def _with_deduplication_keys(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add `digest`, `record_key` and, for duplicate payloads, the `original_key` of the record storing the payload."""
    rows = pages.select(
        integer_id("page_id"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", sha1("payload"))
    rows = rows.withColumn(
        "record_key",
        md5(concat_ws(" ", col("page_id").cast("string"), "digest", "url")),
    )
    originals = (
        rows.where(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_key"))["record_key"].alias("original_key"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return skew_join(rows, lookup_table(originals.drop("copies")), "digest", "left")


def _build_record(
    page: dict, date: str, chunk_bytes: int
) -> tuple[warc_format.Headers, bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['record_key'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page["url"] or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": warc_format.format_digest_header(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    if page["original_key"] in (None, page["record_key"]):
        return headers, warc_format.build_chunked_response(page["payload"], chunk_bytes)
    original_id = f"<{uuid.UUID(page['original_key'], version=3).urn}>"
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
    }
    return headers | revisit_headers, warc_format.HTTP_HEAD


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4096,
    file_bytes: int = 2**30,
) -> None:
    """Write each page (`page_id`, `url`, `html`) as a record in `part-*.warc.gz` files, listed in `manifest`.

    The payload is the UTF-8 encoded html, or empty if it is null. A null or empty url is written as `about:blank`,
    spaces and control characters in a url are percent-encoded, and a null page id is omitted. Rows that match on all
    three columns produce identical records; other columns are ignored. Raises an error if the folder is not empty.

    Args:
        revisit_bytes: The minimum payload size to deduplicate. Among pages with identical payloads, the one with the
            largest id is stored as a response, and the others become revisit records that refer to it.
        segment_bytes: The maximum block size. Longer blocks are split using continuation records.
        chunk_bytes: The size of the HTTP chunks.
        file_bytes: The size at which a task rolls over to a new file, even between two segments of a record.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            warc_format.compress_record(*segment)
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
            for segment in warc_format.segment_record(
                *_build_record(page, date, chunk_bytes), segment_bytes
            )
        )
        for file_index, first_member in enumerate(gzip_members):
            entry = {
                "file": part_file_name(file_index, ".warc.gz"),
                "n_records": 0,
                "n_bytes": 0,
            }
            with new_file(f"{folder}/{entry['file']}") as sink:
                for member in chain([first_member], gzip_members):
                    entry["n_records"] += 1
                    entry["n_bytes"] += sink.write(member)
                    if entry["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    manifest = _with_deduplication_keys(pages, revisit_bytes).mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    )
    manifest.write.parquet(f"{folder}/manifest")


def _read_archive_rows(path: str) -> Iterator[dict]:
    with open_file(path) as source:
        buffered = io.BufferedReader(source, SLICE_SIZE)
        try:
            for headers, block in warc_format.read_records(
                gzip.open(buffered) if path.endswith(".gz") else buffered
            ):
                row = {
                    column: headers.get(name) for column, name in TEXT_FIELDS.items()
                }
                for column, name in NUMBER_FIELDS.items():
                    if (
                        re.fullmatch("-?[0-9]{1,19}", headers.get(name, ""))
                        and -(2**63) <= int(headers[name]) < 2**63
                    ):
                        row[column] = int(headers[name])
                digest = warc_format.parse_digest_header(
                    headers.get("warc-payload-digest", "")
                )
                yield row | {"stated_digest": digest, "file": path, "block": block}
        except CORRUPTION_ERRORS:
            yield {"file": path, "defect": "damaged_file"}


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("block", b"")) + 1024
        if batch_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(batch, RAW_RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RAW_RECORD_SCHEMA)


def _scan(files: DataFrame, segmented: bool) -> DataFrame:
    """Read raw records from the files: only segments if `segmented` is true, otherwise all other records."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _read_archive_rows(path)
        )
        return _batch_rows(row for row in rows if ("segment" in row) == segmented)

    return files.mapInArrow(read_partition, from_arrow_schema(RAW_RECORD_SCHEMA))


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments into one `block`, or set `defect` if they fail validation.

    Segments are deduplicated first. As with unsegmented records, the result has one row per stored copy of a record,
    based on the number of copies of its first segment.
    """
    segment_struct = struct(
        "segment", "total_length", "block", struct(*RECORD_FIELDS).alias("fields")
    )
    deduped = segments.groupBy(
        coalesce("origin_id", "record_id").alias("origin"), "segment"
    ).agg(F.max(segment_struct).alias("part"), count("*").alias("copies"))
    records = deduped.groupBy("origin").agg(
        sort_array(collect_list("part")).alias("parts"),
        ((F.min("segment") == 1) & (F.max("segment") == count("*"))).alias(
            "has_no_gap"
        ),
        max_by("part.total_length", "segment").alias("total_length"),
        F.sum(length("part.block")).alias("length"),
        min_by("copies", "segment").alias("copies"),
    )
    is_complete = col("has_no_gap") & col("total_length").isNotNull()
    defect = when(~is_complete, "missing_segment").when(
        col("length") != col("total_length"), "wrong_length"
    )
    # `array_join` only accepts strings, and casting between binary and string preserves the bytes.
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    fields = col("parts")[0]["fields"].withField("record_id", col("origin"))
    reassembled = records.select(
        fields.alias("fields"),
        when(defect.isNull(), block).alias("block"),
        defect.alias("defect"),
        explode(sequence(lit(1), "copies")),
    )
    return reassembled.select("fields.*", "block", "defect")


def _extract_payloads(responses: pa.Array) -> pa.Array:
    def try_extract_payload(response: bytes | None) -> bytes | None:
        try:
            return (
                None
                if response is None
                else warc_format.extract_response_payload(response)
            )
        except warc_format.FramingError:
            return None

    return pa.array(map(try_extract_payload, responses.to_pylist()), pa.binary())


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `.warc` and `.warc.gz` files, from any WARC writer, into one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_id`, `file`, `payload`, its SHA-1 as
    `payload_digest`, and `defect`. The payload is the HTTP body, the raw block if not HTTP, or null for a revisit.

    Corrupt data is flagged instead of failing the job. `defect` is null for a valid record. Otherwise it is
    `missing_segment`, `wrong_length` or `bad_framing`, all with a null payload, or `wrong_digest`. A truncated or
    corrupt file yields the records before the error, plus one row with `damaged_file`.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    files = listing.select(path.alias("path")).repartition(
        get_shuffle_partitions(listing)
    )
    unsegmented = _scan(files, segmented=False).select(
        *RECORD_FIELDS, "block", "defect"
    )
    records = unsegmented.unionByName(reassemble_segments(_scan(files, segmented=True)))

    has_payload = col("block").isNotNull() & ~col("record_type").eqNullSafe("revisit")
    is_http = has_payload & col("content_type").startswith("application/http")
    with_body = records.withColumn(
        "body",
        apply_arrow_udf(when(is_http, col("block")), _extract_payloads, "binary"),
    )
    with_payload = with_body.withColumn(
        "payload", when(is_http, col("body")).when(has_payload, col("block"))
    )
    with_digest = with_payload.withColumn("payload_digest", sha1("payload"))
    defect = coalesce(
        "defect",
        when(is_http & col("payload").isNull(), "bad_framing"),
        when(col("payload_digest") != col("stated_digest"), "wrong_digest"),
    )
    metadata_columns = [
        name for name in RECORD_FIELDS if name not in ("content_type", "stated_digest")
    ]
    return with_digest.select(
        *metadata_columns, "payload", "payload_digest", defect.alias("defect")
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, and add that response's page id as `refers_to`.

    A revisit with no matching response in `records` gets the defect `missing_original`. `records` is read twice.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit & col("defect").isNull())
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(F.max(struct("page_id", *columns)).alias("original"))
    )
    resolved_columns = {name: col("original")[name] for name in columns} | {
        "refers_to": col("original.page_id"),
        "defect": coalesce(
            "defect", when(col("original").isNull(), "missing_original")
        ),
    }
    revisits = skew_join(
        records.where(is_revisit), originals, "refers_to_id", "left"
    ).withColumns(resolved_columns)
    return records.where(~is_revisit).unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )
