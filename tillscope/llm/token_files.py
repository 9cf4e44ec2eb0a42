"""Store a corpus as a single stream of token ids in compressed, random-access files.

A directory holds `part-*.pfor` files, whose names sort in stream order, and a Parquet table `manifest` that lists them.
Spark commits the manifest last, so a directory without one is incomplete. File layout (all little-endian):

    token id blocks (see `pfor`)
    int64 per block, plus one        block start offset, in 32-bit words
    17 bytes per document            doc_id (int64), null flag (1 byte), token count (int64)
    24 bytes                         block count (int64), document count (int64), "PFORIDS1"
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring

from tillscope.llm import pfor
from tillscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
)
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.llm.task_files import (
    require_empty_folder,
    new_file,
    open_file,
    part_file_name,
)
from tillscope.llm.tasks import slice_batches
from tillscope.llm.token_ids import TextEncoder
from tillscope.scaling.joins import get_shuffle_partitions
from tillscope.sources.files import qualify_path

MAGIC = b"PFORIDS1"
FOOTER_FORMAT = "<qq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
BLOCK_START_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
READ_BATCH_TOKENS = 1024 * 1024


class TokenFile:
    """A reader for one token file. Only the block and document indexes are held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - FOOTER_BYTES
        if (
            footer_offset < 0
            or source.read_at(len(MAGIC), source.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("Not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(
            FOOTER_FORMAT, source.read_at(FOOTER_BYTES, footer_offset)
        )
        docs_offset = footer_offset - n_documents * DOCUMENT_DTYPE.itemsize
        index_offset = docs_offset - (n_blocks + 1) * BLOCK_START_DTYPE.itemsize
        self._source = source
        self._block_starts = np.frombuffer(
            source.read_at(docs_offset - index_offset, index_offset), BLOCK_START_DTYPE
        )
        self.documents = np.frombuffer(
            source.read_at(footer_offset - docs_offset, docs_offset), DOCUMENT_DTYPE
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"Ids {start} to {stop} are not among the file's {self.offsets[-1]}"
            )
        first_block, offset_in_block = divmod(start, pfor.BLOCK)
        bounds = self._block_starts[first_block : -(-stop // pfor.BLOCK) + 1]
        start_byte, end_byte = (
            int(bound) * pfor.WORD_DTYPE.itemsize for bound in bounds[[0, -1]]
        )
        words = np.frombuffer(
            self._source.read_at(end_byte - start_byte, start_byte), pfor.WORD_DTYPE
        )
        return pfor.decode_blocks(words, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + stop - start
        ]


def _write_file(
    sink: pa.NativeFile, chunks: Iterable[tuple], percentile: float, max_tokens: int
) -> dict[str, int]:
    """Write (doc_ids, token id lists) chunks until exhausted or `max_tokens` is reached, and return file statistics."""
    block_starts, documents, n_tokens = [], [], 0
    pending_ids = np.empty(0, np.int32)

    def write_blocks(values: np.ndarray) -> None:
        words, starts = pfor.encode_blocks(values, percentile)
        block_starts.append(starts + sink.tell() // pfor.WORD_DTYPE.itemsize)
        sink.write(words)

    for doc_ids, token_ids in chunks:
        columns = doc_ids.fill_null(0), doc_ids.is_null(), token_ids.value_lengths()
        documents.append(
            np.rec.fromarrays(
                [column.to_numpy(zero_copy_only=False) for column in columns],
                DOCUMENT_DTYPE,
            )
        )
        n_tokens += len(token_ids.values)
        pending_ids = np.append(pending_ids, token_ids.values)
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % pfor.BLOCK]
        )
        write_blocks(full_blocks)
        if n_tokens >= max_tokens:
            break
    write_blocks(pending_ids)
    block_index = np.concatenate(
        [*block_starts, [sink.tell() // pfor.WORD_DTYPE.itemsize]]
    ).astype(BLOCK_START_DTYPE)
    n_documents = sum(map(len, documents))
    for section in (block_index, *documents):
        sink.write(section.tobytes())
    sink.write(struct.pack(FOOTER_FORMAT, len(block_index) - 1, n_documents, MAGIC))
    return {"n_documents": n_documents, "n_tokens": n_tokens, "n_bytes": sink.tell()}


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    percentile: float = 90,
    file_tokens: int = 2**28,
) -> None:
    """Tokenise each `text` in full, append `eos_id`, and write all token ids in ascending `doc_id` order.

    A null or empty text is stored as just the EOS token. Rows are not deduplicated: null ids sort first, and rows with
    the same id are ordered by text. Other columns are ignored. Empty input produces an empty manifest, and a non-empty
    output directory raises `FileExistsError`.

    Args:
        tokenizer_path: Path to a `tokenizers` library JSON file.
        percentile: The percentage of each block's values that are bit-packed rather than stored as PFOR exceptions.
        file_tokens: A task rolls over to a new file once the current one holds this many tokens.
    """
    encode = TextEncoder(docs_df.sparkSession, tokenizer_path, eos_id)
    output_dir = require_empty_folder(docs_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["doc_id"], encode(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        for file_index, first_chunk in enumerate(chunks):
            name = part_file_name(file_index, ".pfor")
            with new_file(f"{output_dir}/{name}") as sink:
                stats = _write_file(
                    sink, chain([first_chunk], chunks), percentile, file_tokens
                )
            yield pa.RecordBatch.from_pylist([{"file": name, **stats}])

    texts_df = docs_df.select(integer_id(), text_or_empty().alias("text"))
    # Including a text prefix lets rows that share an id, such as null, be split across partitions.
    sorted_df = texts_df.repartitionByRange(
        "doc_id", substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per file with its statistics and its `start` offset in the global token stream."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    return manifest_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, its `start` offset in the global token stream, `n_tokens` and `ids`.

    With `as_bytes`, `ids` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    input_dir = qualify_path(spark, input_dir)

    def iter_document_batches(
        file: TokenFile, stream_offset: int
    ) -> Iterator[pa.RecordBatch]:
        batch_starts = np.flatnonzero(
            mark_run_starts(file.offsets[1:] // READ_BATCH_TOKENS)
        )
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(file.documents)]):
            documents = file.documents[start:stop]
            offsets = file.offsets[start : stop + 1]
            ids = file.ids(offsets[0], offsets[-1])
            bounds = offsets - offsets[0]
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                ),
                "start": stream_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary_array(ids, bounds * ids.itemsize)
                    if as_bytes
                    else to_list_array(ids.view(np.int32), bounds)
                ),
            }
            yield pa.record_batch(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as source:
                yield from iter_document_batches(TokenFile(source), entry["start"])

    files_df = read_manifest(spark, input_dir).select("file", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return files_df.repartition(get_shuffle_partitions(files_df)).mapInArrow(
        read_partition, schema
    )
