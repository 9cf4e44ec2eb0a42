import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    make_table,
    with_extra_columns,
)
from tests.support import data_dir
from tillscope.llm import queries, subwords
from tillscope.llm.arrays import splitmix64
from tillscope.llm.toxicity import (
    near_duplicate_weights,
    drop_toxic,
    fit_toxicity,
    collect_training_sample,
    score_toxicity,
)
from tillscope.llm.words import extract_normalised_words

# Synthetic insults, each mapped to a misspelling that does not appear in the training data.
INSULTS = {
    "grumbleworth": "grumblew0rth",
    "snitterjack": "snitterjak",
    "blatherquox": "blaatherquox",
}


def make_toxic_text(seed, insults):
    words = generate_text(seed, 120).split()
    rng = random.Random(seed)
    for index in rng.sample(range(120), 3):
        words[index] = rng.choice(list(insults))
    return " ".join(words)


def make_labels(spark, ids, values):
    return make_table(
        spark, doc_id=pa.array(ids, pa.int64()), toxic=pa.array(values, pa.int32())
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed, INSULTS) if seed % 8 == 0 else generate_text(seed, 120)
        for seed in range(400)
    ] + EDGE_CASE_TEXTS
    values = [int(seed % 8 == 0) for seed in range(400)] + [0] * len(EDGE_CASE_TEXTS)
    labels = make_labels(
        spark, [*range(len(texts)), None, 1, 0, 9999], [*values, 1, None, 1, 1]
    )
    return fit_toxicity(
        with_extra_columns(documents(spark, texts), "toxic", "bytes"),
        with_extra_columns(labels, "text"),
    )


def test_model_generalises_to_unseen_texts_and_misspellings(model):
    def count_flagged(texts):
        return sum(score >= 0.7 for score in model.scores(pa.array(texts)).to_pylist())

    assert count_flagged([generate_text(seed, 120) for seed in range(1000, 1200)]) == 0
    assert (
        count_flagged(
            [make_toxic_text(seed, INSULTS).upper() for seed in range(1000, 1100)]
        )
        == 100
    )
    assert (
        count_flagged(
            [make_toxic_text(seed, INSULTS.values()) for seed in range(1000, 1100)]
        )
        >= 95
    )


def reference_probability(model, words, scale=1):
    """Compute the toxicity probability for one bag of words, running the forward pass one n-gram at a time."""
    vectors = dict(zip(model.buckets.tolist(), model.vectors))
    total = np.zeros(len(model.weights))
    n_grams = 0
    for token in (f"<{word}>" for word in words):
        for gram in (
            token[start : start + size]
            for size in subwords.NGRAM_SIZES
            for start in range(len(token) - size + 1)
        ):
            gram_hash = sum(
                ord(char) * int(subwords.NGRAM_HASH_BASE) ** power
                for power, char in enumerate(gram[::-1])
            )
            bucket = (
                splitmix64(np.array([gram_hash % 2**64], np.uint64)).item()
                >> 64 - subwords.BUCKET_BITS
            )
            total = total + vectors.get(bucket, 0)
            n_grams = n_grams + 1
    exp_logits = np.exp(
        scale * total / (n_grams + subwords.PADDING_NGRAMS) @ model.weights
        + model.biases
    )
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_reference_forward_pass_over_text_and_windows(model):
    texts = [
        [],
        ["ka"],
        make_toxic_text(1, INSULTS).split()[:50],
        f"{generate_text(2, 30)} snitterjak".split(),
    ]
    windows = [(20, 1), (5, 0.9)]

    def iter_bags(words):
        yield words, 1
        yield from (
            (words[start : start + width], scale)
            for width, scale in windows
            for start in range(len(words) - width + 1)
        )

    expected = [
        max(reference_probability(model, *bag) for bag in iter_bags(words))
        for words in texts
    ]
    assert model.scores(
        pa.array(map(" ".join, texts)), windows
    ).to_pylist() == pytest.approx(expected, rel=1e-5)


def test_gradients_match_finite_differences():
    texts = ["ab abc", "abc abc d", ""]
    labels = np.array([1, 0, 1])
    weights = np.array([1, 0.5, 2])
    bags = subwords.Bags.of(extract_normalised_words(pa.array(texts)))
    rng = np.random.default_rng(0)
    buckets = np.unique(bags.grams)[1:]
    params = [
        rng.normal(size=shape) * scale
        for shape, scale in [((len(buckets), 3), 30), ((3, 2), 1), (2, 1)]
    ]
    classifier = subwords.SubwordClassifier(buckets, *params)
    bags = bags.restricted_to(buckets)

    def perturb_and_compute_loss(param, index, step):
        param[index] += step
        return -weights @ np.log(
            abs(
                1
                - labels
                - [reference_probability(classifier, text.split()) for text in texts]
            )
        )

    for param, gradient in zip(
        params, classifier.gradients(bags, bags.shares, labels, weights)
    ):
        for index in np.ndindex(param.shape):
            loss_plus, loss_minus, _ = (
                perturb_and_compute_loss(param, index, step)
                for step in (1e-5, -2e-5, 1e-5)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-5, abs=1e-7
            )


def test_downweights_near_duplicates_but_not_texts_sharing_boilerplate():
    boilerplate_texts = [
        f"{generate_text(0, 60)} {generate_text(seed, 60)}" for seed in range(1, 501)
    ]
    near_duplicates = [f"{generate_text(600, 200)} ending{i}" for i in range(5)]
    weights = near_duplicate_weights(
        pa.array(boilerplate_texts + near_duplicates), np.array([0] * 504 + [1]), 0.8
    )
    assert weights.tolist() == [1] * 500 + [0.25] * 4 + [1]


def test_detects_toxic_sample_texts_padded_with_9x_clean_text(spark):
    texts = {
        row["doc_id"]: row["text"] for row in load_sample_rows("documents", "sf0.1")
    }
    held_out = [
        row
        for row in load_sample_rows("labels", "sf0.1")
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    ]
    toxic, clean = (
        [texts[row["doc_id"]] for row in held_out if row["toxic"] == label]
        for label in (1, 0)
    )
    filler = " ".join(clean)
    padded = [
        f"{text} {filler[5000 * i :][: 9 * len(text)]}" for i, text in enumerate(toxic)
    ]
    scores = (
        queries.toxicity_model(spark, data_dir("sf0.1"))
        .scores(pa.array(padded))
        .to_numpy()
    )
    assert (scores >= 0.7).mean() >= 0.9


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    text_with_toxic_suffix = generate_text(1, 50_000) + " snitterjack" * 1500
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        generate_text(1, 50_000),
        text_with_toxic_suffix,
    ]
    docs = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "score", "predicted"
    )
    scored = score_toxicity(docs, model).collect()
    assert [row.predicted for row in scored] == [0] * (len(texts) - 1) + [1]
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    assert drop_toxic(docs, model).collect() == docs.collect()[:-1]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "values, low, high", [([], 0.5, 0.5), ([0, 0], 0, 0.3), ([1, 1], 0.7, 1)]
)
def test_fits_with_empty_or_single_class_labels(spark, values, low, high):
    classifier = fit_toxicity(
        documents(spark, ["some words", None]),
        make_labels(spark, range(len(values)), values),
    )
    assert all(
        low <= score <= high
        for score in classifier.scores(pa.array(["some words", ""])).to_pylist()
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, ["x" * 92] * 500)
    labels = make_labels(spark, range(500), [0] * 500)
    assert (
        len(collect_training_sample(docs, labels, max_rows=30, max_bytes=10**6)) == 30
    )
    assert (
        len(collect_training_sample(docs, labels, max_rows=300, max_bytes=2000)) == 20
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    sample_dir = data_dir("sf0.001")
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out = [
        row["doc_id"]
        for row in load_sample_rows("labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    flipped = when(col("doc_id").isin(held_out), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_dir, "documents").repartition(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        sorted(queries.toxicity_scores(spark, input_dir).collect())
        for input_dir in (sample_dir, tmp_path)
    )
    assert [row.score for row in before] == pytest.approx([row.score for row in after])
    assert set(held_out) <= {row.doc_id for row in before if row.held_out}


def test_held_out_recall_and_precision_on_sample_data(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    scored = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    )
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    false_negatives = pairs.count((1, 0))
    false_positives = pairs.count((0, 1))
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.93
    )
