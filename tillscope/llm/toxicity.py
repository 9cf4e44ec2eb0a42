"""Document toxicity scoring with a subword classifier trained on a size-limited sample of labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tillscope.llm import subwords
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.llm.minhash import MinHash
from tillscope.llm.subwords import SubwordClassifier
from tillscope.llm.tasks import apply_arrow_udf, release_memory, iter_slices

TOXICITY_THRESHOLD = 0.7
SCORE_BATCH_BYTES = 1024 * 1024


def is_held_out() -> Column:
    """Return whether `doc_id` is in the test split, a deterministic third of all ids. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect a training sample (`doc_id`, `text`, `toxic`) within the limits described in `fit_toxicity`."""
    sample_order = [xxhash64("doc_id"), "doc_id"]
    valid_labels = labels.select(integer_id(), col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    texts = docs.select(integer_id(), text_or_empty().alias("text"))
    # Both broadcasts and the unpartitioned window hold at most `max_rows` ids.
    within_budget = (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.sum(octet_length("text") + 8).alias("bytes"))
        .filter(col("bytes") <= max_bytes // 16)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy(*sample_order)))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(within_budget), "doc_id")
        .select("doc_id", "text", "toxic")
        .toArrow()
    )
    sample = pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.column_names
    )
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def near_duplicate_weights(
    texts: pa.Array, labels: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return sample weights that sum to 1 per group of near-duplicates, to avoid overfitting to their rare words.

    Each text is compared with the first text that has the same label and minimum shingle. It is a near-duplicate if
    the Jaccard similarity of their full shingle sets is at least `min_similarity`.
    """
    sets = (
        shingles
        for rows in iter_slices(texts, SCORE_BATCH_BYTES)
        for shingles in MinHash().shingle_sets(texts[rows])
    )
    first_seen, group_ids = {}, np.arange(len(texts))
    for row, shingles in enumerate(sets):
        first_row, first_shingles = first_seen.setdefault(
            (labels[row], shingles[:1].sum()), (row, shingles)
        )
        if first_row != row:
            intersection_size = len(
                np.intersect1d(shingles, first_shingles, assume_unique=True)
            )
            if intersection_size >= min_similarity * (
                len(shingles) + len(first_shingles) - intersection_size
            ):
                group_ids[row] = first_row
    return 1 / np.bincount(group_ids)[group_ids]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 20 * 1024 * 1024,
    near_duplicate_threshold: float = 0.8,
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (doc_id, toxic), using only text features.

    Null labels, null ids and labels with no matching document are ignored. An id with conflicting labels is treated
    as toxic. If there are no valid labels, every score is 0.5.

    Args:
        max_rows: The maximum number of labels to sample, ordered by a hash of their id.
        max_bytes: The size budget, filled with whole texts in that order. Texts over a sixteenth of it are skipped.
        near_duplicate_threshold: Texts with at least this Jaccard similarity are all kept, but share one text's weight.
    """
    sample = collect_training_sample(docs, labels, max_rows, max_bytes)
    texts = sample["text"]
    is_toxic = sample["toxic"].to_numpy()
    weights = near_duplicate_weights(texts, is_toxic, near_duplicate_threshold)
    release_memory()
    return subwords.train(texts, is_toxic, weights)


def toxicity_score(model: SubwordClassifier) -> Column:
    """Return the probability that the full `text` is toxic. Null or empty text scores like text with no toxic words.

    A long text scores at least as high as its most toxic window, so clean text does not dilute a toxic passage.
    """
    return apply_arrow_udf(text_or_empty(), model.scores, "double", SCORE_BATCH_BYTES)


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Rows are scored independently, so duplicates are preserved and an empty input gives an empty result.
    """
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.filter(toxicity_score(model) < threshold)
