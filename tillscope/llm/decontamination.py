"""Detect documents that contain verbatim or paraphrased benchmark items.

Term weights are computed over the whole corpus, and one latent space is fitted to all benchmark and corpus passages.
Every document passage is then queried in that space through a cosine cell index. Passages close to a benchmark passage
become candidates, and exact cosine similarity filters out false positives. Short quotes and items carry too little
weight in a passage to be detected this way, so they are also looked up by exact match.

The context around each candidate is then aligned with the full item by weighted longest common subsequence (LCS).
Weighting the words limits the effect of coincidental matches on common words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillscope.llm.documents import text_key, make_temp_column_name, join_findings
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentIndex,
    Passages,
    idf_from_counts,
    compute_passage_frequencies,
    randomised_svd,
    hashes_to_terms,
)
from tillscope.llm.quotes import QuoteIndex
from tillscope.llm.tasks import slice_batches
from tillscope.llm.words import extract_normalised_words
from tillscope.scaling.scratch import materialize_as_table, materialize_with_metrics

LEAK_SCHEMA = pa.schema(
    {
        "text_key": pa.string(),
        "lcs_share": pa.float64(),
        "answer_share": pa.float64(),
        "longest_run": pa.int64(),
        "item_id": pa.int64(),
    }
)
SEARCH_BYTES = 1024 * 1024
# Weight of the corpus relative to the benchmark when fitting the latent space.
CORPUS_WEIGHT = 0.25


@dataclass(frozen=True)
class LeakRules:
    """Search settings and thresholds for leak detection. A share is the fraction of word weight matched in order.

    Attributes:
        copy_share: Minimum share of an item for a match to count as a copy.
        paraphrase_share: Minimum share of both the question and the answer for a match to count as a paraphrase.
            Without an `answer` column, the last quarter of an item's words is treated as its answer.
        quote_words: Minimum number of consecutive matching words for a match to count as a quote.
        min_item_words: Items shorter than this require a full exact match and must pass the `max_accidents` check.
        min_cosine: Minimum latent cosine similarity for a candidate passage. Does not affect quotes or exact copies.
        min_exact_cosine: Minimum cosine similarity in the original term space for a candidate to be aligned.
        rank: Number of dimensions in the latent space.
        part_bytes: Approximate limit on the benchmark text sent to tasks at once. Larger benchmarks are split into
            parts of about this size, with one scan each. All parts share a latent space, so results are unchanged.
        max_accidents: Maximum expected number of chance matches for a short item if the corpus words were shuffled.
            Single-word items always fail this check.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.45
    quote_words: int = 13
    min_item_words: int = 5
    min_cosine: float = 0.3
    min_exact_cosine: float = 0.15
    rank: int = 256
    part_bytes: int = 6 * 1024 * 1024
    max_accidents: float = 0.05


def weighted_lcs(
    words: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> tuple[float, int]:
    """Return the weighted LCS of `words` and `region` as a share of total weight, and the longest common run length."""
    lcs_weights = np.zeros(len(region) + 1)
    runs = np.zeros(len(region) + 1, np.int64)
    longest_run = 0
    for word, weight in zip(words, weights):
        is_match = region == word
        lcs_weights[1:] = np.maximum.accumulate(
            np.maximum(lcs_weights[1:], (lcs_weights[:-1] + weight) * is_match)
        )
        runs[1:] = (runs[:-1] + 1) * is_match
        longest_run = max(longest_run, runs.max())
    return (
        round(lcs_weights[-1] / weights.sum(dtype=float), 9) if len(words) else 1.0
    ), int(longest_run)


def _expected_chance_matches(weights: np.ndarray, n_passages: float) -> float:
    """Estimate how often words with these IDF weights would appear consecutively if the corpus words were shuffled."""
    rates = -np.log1p(-np.exp(-weights.astype(float))) / PASSAGE_WORDS
    return (n_passages + 2) * STRIDE * rates.prod()


class _LeakSearcher:
    """The indexes and rules a task needs to search documents for one part of the benchmark."""

    def __init__(
        self,
        items: pa.Table,
        space: tuple[np.ndarray, np.ndarray],
        counts: np.ndarray,
        rules: LeakRules,
    ):
        idf = idf_from_counts(counts)
        self._n_passages = counts[0]
        self._idf = idf
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._answer_words = extract_normalised_words(
            items["answer"].combine_chunks()
        ).lengths
        self._probes = Passages.of(items["text"].combine_chunks())
        self._index = LatentIndex(self._probes, idf, *space)
        self._quotes = QuoteIndex(self._probes, rules.quote_words)

    def _judge(self, item: int, text: np.ndarray, start: int) -> dict | None:
        """Return match metrics if `text` contains the item near word offset `start`, otherwise None."""
        words = self._probes.words_of(item)
        rules = self._rules
        weights = self._idf[hashes_to_terms(words)]
        is_short = len(words) < rules.min_item_words
        if (
            is_short
            and _expected_chance_matches(weights, self._n_passages)
            > rules.max_accidents
        ):
            return None
        margin = PASSAGE_WORDS + len(words) // 2
        region = text[max(start - margin, 0) : start + len(words) + margin]
        is_present = np.isin(words, region)
        min_share = min(rules.paraphrase_share, rules.copy_share)
        if (
            weights[is_present].sum() < min_share * weights.sum()
            and is_present.sum() < rules.quote_words
        ):
            return None
        share, run = weighted_lcs(words, weights, region)
        if is_short and run < len(words):
            return None
        answer_start = len(words) - (
            self._answer_words[item] or math.ceil(len(words) / 4)
        )
        answer_share = weighted_lcs(
            words[answer_start:], weights[answer_start:], region
        )[0]
        if share < rules.copy_share and run < rules.quote_words:
            if (
                min(
                    answer_share,
                    weighted_lcs(words[:answer_start], weights[:answer_start], region)[
                        0
                    ],
                )
                < rules.paraphrase_share
            ):
                return None
        return {
            "lcs_share": share,
            "answer_share": answer_share,
            "longest_run": run,
            "item_id": self._item_ids[item],
        }

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the highest-scoring match for each text and each benchmark item it contains."""
        for batch in slice_batches(batches, "text", SEARCH_BYTES):
            passages = Passages.of(batch["text"])
            best_matches = {}
            hits = self._index.search(
                passages, self._rules.min_cosine, self._rules.min_exact_cosine
            )
            rows = passages.owners[hits.passages]
            items = self._probes.owners[hits.probes]
            starts = passages.starts[hits.passages] - self._probes.starts[hits.probes]
            candidates = zip(rows.tolist(), items.tolist(), starts.tolist())
            for row, item, start in sorted(
                {*candidates, *self._quotes.search(passages)}
            ):
                best_share = best_matches.get((row, item), {}).get("lcs_share", 0)
                leak = best_share < 1 and self._judge(
                    item, passages.words_of(row), start
                )
                if leak and leak["lcs_share"] > best_share:
                    best_matches[row, item] = leak | {
                        "text_key": batch["text_key"][row].as_py()
                    }
            yield pa.RecordBatch.from_pylist(list(best_matches.values()), LEAK_SCHEMA)


def _materialize_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    stored, metrics = materialize_with_metrics(
        texts.distinct(), materialize_as_table, bytes=F.sum(octet_length("text"))
    )
    return stored, metrics["bytes"] or 0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per distinct text and matching benchmark item.

    The output columns are `text_key`, `lcs_share`, `answer_share`, `longest_run` and `item_id`. `benchmark` has
    `item_id`, `text` and an optional `answer` column. Matching ignores case and punctuation. Null and empty texts on
    either side never match, and items are deduplicated. The result is empty if either input is empty.
    """
    texts = docs.select(text_or_empty().alias("text"))
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    full_text = concat_ws(" ", text_or_empty(), answer).alias("text")
    items, item_bytes = _materialize_texts(
        benchmark.select(integer_id("item_id"), full_text, answer.alias("answer"))
    )
    counts = compute_passage_frequencies(texts)
    item_counts = compute_passage_frequencies(items)
    text_weight = min(
        math.sqrt(CORPUS_WEIGHT * item_counts[0] / max(counts[0], 1)), 1.0
    )
    training_texts = items.select("text", lit(1.0).alias("weight")).union(
        texts.select("text", lit(text_weight))
    )
    vocabulary = np.union1d([0], np.flatnonzero(item_counts))
    space = vocabulary, randomised_svd(
        training_texts, idf_from_counts(counts), vocabulary, rules.rank
    )

    leaks = [docs.sparkSession.createDataFrame(LEAK_SCHEMA.empty_table())]
    n_parts = math.ceil(item_bytes / rules.part_bytes)
    for part_index in range(n_parts):
        part = items.filter(pmod(xxhash64("item_id", "text"), n_parts) == part_index)
        searcher = _LeakSearcher(part.toArrow(), space, counts, rules)
        leaks.append(
            materialize_as_table(
                texts.select(text_key(), "text").mapInArrow(
                    searcher.leaks, leaks[0].schema
                )
            )
        )
    return reduce(DataFrame.union, leaks).distinct()


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "leaks",
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Add an array column `name` with each row's leaks (see `find_leaks`), sorted by descending `lcs_share`.

    Uncontaminated rows get an empty array. Only the text is read, so null IDs and duplicate rows are allowed. Other
    columns are preserved.
    """
    leak = struct(*LEAK_SCHEMA.names[1:])
    findings = (
        find_leaks(docs, benchmark, rules)
        .groupBy("text_key")
        .agg(collect_list(leak).alias("finding"))
    )
    return join_findings(docs, findings, name).withColumn(
        name, sort_array(coalesce(name, array()), asc=False)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    leaks_column = make_temp_column_name()
    return (
        with_leaks(docs, benchmark, leaks_column, rules)
        .filter(size(leaks_column) == 0)
        .drop(leaks_column)
    )
