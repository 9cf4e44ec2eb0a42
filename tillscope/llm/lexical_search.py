"""Batch BM25 search that scans the documents instead of building an inverted index.

Query terms are compiled into one automaton and broadcast. The first corpus scan computes document frequencies. The
second scores each document against the queries it matches, and each task keeps only its top k per query. Neither
document text nor postings are shuffled, so even the most frequent term cannot become a hot key.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    floor,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillscope.llm.arrays import positions_in_runs, mark_run_starts
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.llm.tasks import slice_batches, iter_slices, sum_batches
from tillscope.llm.term_automaton import GuardedTexts, TermAutomaton
from tillscope.scaling.joins import get_shuffle_partitions, skew_join
from tillscope.scaling.ordering import Running, SlicedWindow
from tillscope.scaling.scratch import materialize_as_table, materialize_with_metrics

AUTOMATON_BYTES = 16 * 1024 * 1024
SCAN_BYTES = 512 * 1024
# Approximate per-batch limit on both the term scores a task aggregates and the sums it produces.
SCORES_AT_ONCE = 512 * 1024


class CorpusStatistics(NamedTuple):
    """The number of documents with at least one term, total term count, and each query term's document frequency."""

    n_documents: int
    n_terms: int
    frequencies: np.ndarray


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties are reproducible across machines. The scale is 10**9 / (k1 + 1).

    Attributes:
        saturation_tenths: The term frequency saturation parameter k1, multiplied by 10.
        length_percent: The document length normalisation parameter b, multiplied by 100.
    """

    saturation_tenths: int = 20
    length_percent: int = 50

    def weights(self, stats: CorpusStatistics) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1000 and rounded down."""
        ratios = (
            (2 * stats.n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in stats.frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampings(self, doc_lengths: np.ndarray, stats: CorpusStatistics) -> np.ndarray:
        """Return each document's length norm: 1000 times the frequency at which a term scores half its weight."""
        # Use Python integers because document length times corpus size can overflow 64 bits.
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.length_percent * stats.n_documents)
            // max(stats.n_terms, 1)
        )
        return self.saturation_tenths * (
            100 - self.length_percent + relative_lengths.astype(np.int64)
        )


class TopKAccumulator:
    """Tracks the top `k` documents per query in a three-row array: query indices, document ids and scores."""

    def __init__(self, n_queries: int, k: int) -> None:
        self._k = k
        self._to_reach = np.ones(n_queries, np.int64)
        self._entries = [np.empty((3, 0), np.int64)]
        self._n_unsorted = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates from a document-by-query score matrix, ignoring zero scores."""
        rows, query_indices = np.nonzero(scores >= self._to_reach)
        self._entries.append(
            np.stack([query_indices, doc_ids[rows], scores[rows, query_indices]])
        )
        self._n_unsorted += len(rows)
        if self._n_unsorted > self._k * len(self._to_reach):
            self.best()

    def best(self) -> np.ndarray:
        """Prune to the top `k` entries per query and return them, breaking ties by ascending document id."""
        entries = np.concatenate(self._entries, axis=1)
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = positions_in_runs(mark_run_starts(entries[0])) + 1
        self._to_reach[entries[0, ranks == self._k]] = entries[2, ranks == self._k]
        self._entries, self._n_unsorted = [entries[:, ranks <= self._k]], 0
        return self._entries[0]


def _compute_corpus_statistics(
    docs_df: DataFrame, broadcast_automaton: Broadcast, n_query_terms: int
) -> CorpusStatistics:
    def accumulate_statistics(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        automaton = TermAutomaton(*broadcast_automaton.value)
        for rows in iter_slices(batch["text"], SCAN_BYTES):
            texts = GuardedTexts.of(batch["text"][rows])
            totals[:2] += np.count_nonzero(texts.n_terms), texts.n_terms.sum()
            np.add.at(totals[2:], automaton.count(texts).terms, 1.0)

    totals = sum_batches(
        docs_df.select("text"), accumulate_statistics, (2 + n_query_terms,)
    ).astype(np.int64)
    return CorpusStatistics(int(totals[0]), int(totals[1]), totals[2:])


def _score_batches(
    texts: GuardedTexts,
    automaton: TermAutomaton,
    weights: np.ndarray,
    length_norms: np.ndarray,
    n_queries: int,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Score the texts in batches, yielding each batch's row slice and document-by-query score matrix."""
    matches = automaton.count(texts)
    term_scores = weights[matches.terms] * (
        10**9 * matches.counts // (1000 * matches.counts + length_norms[matches.texts])
    )
    query_counts = automaton.n_askers(matches.terms)
    cumulative_cost = np.cumsum(
        np.bincount(matches.texts, query_counts, len(length_norms)) + n_queries
    )
    for start, stop in pairwise(
        [
            *np.flatnonzero(mark_run_starts(cumulative_cost // SCORES_AT_ONCE)),
            len(length_norms),
        ]
    ):
        match_slice = slice(*np.searchsorted(matches.texts, [start, stop]))
        flat_indices = np.repeat(
            (matches.texts[match_slice] - start) * n_queries, query_counts[match_slice]
        ) + automaton.askers_of(matches.terms[match_slice])
        scores = np.zeros((stop - start) * n_queries, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores[match_slice], query_counts[match_slice]),
        )
        yield slice(start, stop), scores.reshape(-1, n_queries)


def _top_k_per_partition(
    docs_df: DataFrame, items: pa.Table, k: int, scorer: Bm25
) -> DataFrame:
    """Return each partition's top `k` documents per item. The items must fit in one automaton."""
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    item_ids = encoded_ids.dictionary
    driver_automaton = TermAutomaton.of(
        items["text"].combine_chunks(), encoded_ids.indices.to_numpy()
    )
    broadcast_automaton = docs_df.sparkSession.sparkContext.broadcast(
        tuple(driver_automaton)
    )
    stats = _compute_corpus_statistics(
        docs_df, broadcast_automaton, len(driver_automaton.automaton)
    )
    weights = scorer.weights(stats)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(*broadcast_automaton.value)
        top_k = TopKAccumulator(len(item_ids), k)
        for batch in slice_batches(batches, "text", SCAN_BYTES):
            texts = GuardedTexts.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            length_norms = scorer.dampings(texts.n_terms, stats)
            for rows, scores in _score_batches(
                texts, automaton, weights, length_norms, len(item_ids)
            ):
                top_k.offer(doc_ids[rows], scores)
        query_indices, doc_ids, scores = top_k.best()
        yield pa.record_batch(
            [pc.take(item_ids, query_indices), doc_ids, scores],
            ["item_id", "doc_id", "score"],
        )

    return docs_df.filter(col("doc_id").isNotNull()).mapInArrow(
        search_partition, "item_id long, doc_id long, score long"
    )


def _split_items_by_size(
    items_df: DataFrame, automaton_bytes: int
) -> Iterator[pa.Table]:
    """Split the items into chunks that exceed `automaton_bytes` by at most one item."""
    distinct_df = items_df.select(
        integer_id("item_id"), text_or_empty().alias("text")
    ).distinct()
    distinct_df = distinct_df.withColumn("item", struct("item_id"))
    sizes_df = distinct_df.groupBy("item").agg(
        F.sum(octet_length("text") + 16).alias("bytes")
    )
    window = SlicedWindow([], ["item"])
    offsets_df = window.running(
        window.cut(sizes_df), before=Running.total(col("bytes"), inclusive=False)
    )
    chunk_ids_df = offsets_df.select(
        "item", floor(col("before") / automaton_bytes).alias("part")
    )
    chunked_df = skew_join(distinct_df, chunk_ids_df, "item").drop("item")
    materialized_df, metrics = materialize_with_metrics(
        chunked_df, materialize_as_table, parts=collect_set("part")
    )
    return (
        materialized_df.filter(col("part") == chunk_id).toArrow()
        for chunk_id in sorted(metrics["parts"])
    )


def _keep_top_k(candidates_df: DataFrame, k: int, *keys: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("score"), "doc_id"))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


def rank_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    k: int,
    scorer: Bm25 = Bm25(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return up to `k` top documents with a positive score per item, as `item_id`, `rank`, `doc_id` and `score`.

    Texts are never truncated. Query terms are deduplicated per item, and ties are broken by ascending `doc_id`. Null
    text is treated as empty. Duplicate documents are counted and ranked separately; documents with a null id contribute
    to the statistics but are never returned. Rows of `items_df` with the same id, including null, form one item. Other
    columns are ignored. The result is empty if either input is empty.

    Args:
        docs_df: The documents, as `doc_id` and `text`. They are scanned twice, so pass a materialised table.
        items_df: The queries, as `item_id` and `text`.
        automaton_bytes: The size limit on item text per broadcast. Each additional chunk of items needs its own
            automaton and two more scans; the result is unaffected.
    """
    docs_df = docs_df.select(integer_id(), text_or_empty().alias("text"))
    candidate_dfs = [
        _top_k_per_partition(docs_df, chunk, k, scorer)
        for chunk in _split_items_by_size(items_df, automaton_bytes)
        if k > 0
    ]
    if not candidate_dfs:
        return docs_df.sparkSession.createDataFrame(
            [], "item_id long, rank int, doc_id long, score long"
        )
    # Every task emits candidates for every item, so take a salted top k before ranking each item in a single task.
    salt = pmod(xxhash64("doc_id"), math.isqrt(get_shuffle_partitions(docs_df)))
    partial_top_k_df = _keep_top_k(
        functools.reduce(DataFrame.union, candidate_dfs).withColumn("pool", salt),
        k,
        "item_id",
        "pool",
    )
    return _keep_top_k(partial_top_k_df, k, "item_id").select(
        "item_id", "rank", "doc_id", "score"
    )
