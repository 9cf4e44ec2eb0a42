import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir
from tillscope.llm import pfor, queries
from tillscope.llm.task_files import new_file, open_file
from tillscope.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tillscope.llm.token_ids import TextEncoder

WORD_TOKENIZER = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *"aAJsté'.,;!=7 \t\n \u0338\u030cΣİΩ日<|>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]


def reference_token_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, WORD_TOKENIZER, end_id=1)


@pytest.mark.parametrize("width", range(33))
@pytest.mark.parametrize("percentile", [0, 90, 100])
def test_blocks_round_trip_at_every_bit_width(width, percentile):
    rng = np.random.default_rng(width)
    values = rng.integers(0, 2**width, 700, dtype=np.uint32)
    values[rng.integers(256, 700, 9)] = 2**32 - 1
    assert (
        pfor.decode_blocks(*pfor.encode_blocks(values, percentile))[:700] == values
    ).all()


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    values = 1000 + np.arange(256, dtype=np.uint32) % 8
    values[5] = 1000 + 8 * 77 + 3
    words, block_offsets = pfor.encode_blocks(values)
    assert block_offsets.tolist() == [0]
    assert (words[0], words[1], words[-1]) == (1000, 3 + 256 * 1, 5 + 256 * 77)
    assert len(words) == 2 + 8 * 3 + 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand a Capital."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(spark, path, end_id=7)(pa.array([text])).to_pylist() == [
        [*expected, 7]
    ]


def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "y" * 5000,
        "b",
        "a",
        "a",
        "no id",
    ]
    ids = [*range(20, 10, -1), 3, 3, 3, None]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        with_extra_columns(documents(spark, texts, ids), "ids", "start", "file"),
        output_dir,
        WORD_TOKENIZER,
        1,
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = sorted(
        zip(ids, texts), key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, reference_token_ids(text)) for doc_id, text in expected
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_full_files_roll_over_and_support_range_reads(spark, tmp_path):
    texts = [generate_text(0, 9000)] * 100
    write_token_files(
        documents(spark, texts), str(tmp_path), WORD_TOKENIZER, 1, file_tokens=1000
    )
    token_stream = reference_token_ids(texts[0]) * 100
    manifest = read_manifest(spark, str(tmp_path)).collect()
    assert len(manifest) > 1 and sum(entry.n_tokens for entry in manifest) == len(
        token_stream
    )
    for entry in manifest:
        with open_file(f"{tmp_path}/{entry.file}") as source:
            token_file = TokenFile(source)
            for start, stop in [
                (0, 0),
                (0, 256),
                (255, 257),
                (700, 3000),
                (entry.n_tokens - 1, entry.n_tokens),
            ]:
                assert (
                    token_file.ids(start, stop).tolist()
                    == token_stream[entry.start + start : entry.start + stop]
                )
            with pytest.raises(IndexError):
                token_file.ids(0, entry.n_tokens + 1)


def test_writes_empty_input_and_does_not_overwrite_completed_output(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER, 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path), WORD_TOKENIZER, 1)


def test_failed_write_does_not_commit_partial_file(tmp_path):
    with pytest.raises(ConnectionError), new_file(f"{tmp_path}/part") as sink:
        sink.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "part").exists()
    with new_file(f"{tmp_path}/part") as sink:
        sink.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"
    with pytest.raises(ValueError), open_file(f"{tmp_path}/part") as source:
        TokenFile(source)


def test_sample_documents_match_reference_tokenizer(spark):
    expected, offset = [], 0
    for row in sorted(load_sample_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array(reference_token_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(queries.packed_tokens(spark, data_dir("sf0.001")), expected)
