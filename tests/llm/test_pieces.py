import random
from hashlib import sha256
from string import ascii_letters
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    make_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir
from tillscope.llm import pieces, queries
from tillscope.llm.piece_model import PieceModel

MODEL_PATH = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
MODEL = PieceModel(MODEL_PATH)
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)
EDGE_CASE_FRAGMENTS = [
    *"athe ▁\n\té=-.0日😀\U000e0001\ufffd",
    "    ",
    " " * 13,
    "<s>",
    "<unk>",
    "<0x41>",
    "ing",
    "====",
]
RUN_FRAGMENTS = [*"-=*._ aet", "ha", "the", "ing", "tion", "AC", "-=", "inter"]
ID_LIST_TYPE = pa.list_(pa.int32())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_encoding_equals_the_library(texts):
    assert pieces.encode_texts(
        MODEL, pa.array(texts, pa.string()), add_end=False
    ).to_pylist() == [LIBRARY.encode(text) for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 172, 198, 259, 264, 28705]) | st.integers(0, 400),
        max_size=8,
    )
)
def test_decoding_any_ids_equals_the_library(ids):
    assert (
        pieces.decode_lists(MODEL, pa.array([ids, ids], ID_LIST_TYPE)).to_pylist()
        == [LIBRARY.decode(ids)] * 2
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(RUN_FRAGMENTS), st.integers(1, 40)), max_size=5),
    st.integers(1, 20),
)
def test_seams_anywhere_leave_the_encoding_as_it_is(runs, part_length):
    text = "".join(part * repeats for part, repeats in runs)
    with mock.patch.multiple(pieces, LONG_WORD=part_length, SEAM_REACH=1):
        assert pieces.encode_texts(
            MODEL, pa.array([text]), add_end=False
        ).to_pylist() == [LIBRARY.encode(text)]


@pytest.mark.parametrize("alphabet", ["-", " ", ["ha"], ["the"], "ACGT", "aeinrst"])
def test_the_work_on_a_word_without_a_cut_is_in_proportion_to_its_length(alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=100_001))
    with mock.patch.object(
        pieces, "_merge_together", wraps=pieces._merge_together
    ) as merge:
        assert pieces.encode_texts(
            MODEL, pa.array([text]), add_end=False
        ).to_pylist() == [LIBRARY.encode(text)]
    lengths = [length for call in merge.call_args_list for length in call.args[-1]]
    assert max(lengths) < 2 * pieces.LONG_WORD and len(text) <= sum(lengths) < 2 * len(
        text
    )


def test_words_on_both_sides_of_the_length_of_a_part():
    letters = generate_text(3, 30_000).replace(" ", "")
    sizes = (pieces.LONG_WORD - 2, pieces.LONG_WORD - 1, pieces.LONG_WORD, 60_001)
    texts = [
        text
        for size in sizes
        for text in (letters[:size], "a" * size, " " * size, "😀語" * (size // 2))
    ]
    assert pieces.encode_texts(MODEL, pa.array(texts)).to_pylist() == LIBRARY.encode(
        texts, add_eos=True
    )


def test_long_texts_without_spaces_are_merged_together(monkeypatch):
    monkeypatch.delattr(pieces, "_mend_seam")
    chance = random.Random(0)
    alphabets = [
        "的一是不了人我在有他这中大来上国个到说们为。",
        "これはですのにをカタナ日本語、",
        "กขคงจนมยรลวอาเ",
        ascii_letters,
    ]
    texts = ["".join(chance.choices(alphabet, k=100_000)) for alphabet in alphabets]
    assert pieces.encode_texts(MODEL, pa.array(texts)).to_pylist() == LIBRARY.encode(
        texts, add_eos=True
    )


def test_odd_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", generate_text(1, 100_000)]
    docs = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded", "note"
    )
    wanted = [
        (text, LIBRARY.encode(text or "", add_eos=True), text or "", "extra")
        for text in texts
    ]
    for coded in (
        pieces.decode(pieces.encode(docs, MODEL), MODEL),
        pieces.encode_and_decode(docs, MODEL),
    ):
        assert_same_rows(coded.select("text", "ids", "decoded", "note"), wanted)


def test_null_and_foreign_ids_decode_as_unknown(spark):
    rows = make_table(
        spark, ids=pa.array([None, [], [None], [-1], [32_000]], ID_LIST_TYPE)
    )
    assert [row.decoded for row in pieces.decode(rows, MODEL).collect()] == [
        "",
        "",
        *[LIBRARY.decode([0])] * 3,
    ]


def test_an_empty_table_stays_empty(spark):
    assert pieces.encode_and_decode(documents(spark, []), MODEL).collect() == []


def test_sample_documents_match_the_library(spark):
    wanted = []
    for row in load_sample_rows("documents"):
        ids = LIBRARY.encode(row["text"], add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), LIBRARY.decode(ids))
        )
        wanted.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.sentence_pieces(spark, data_dir("sf0.001")), wanted)
