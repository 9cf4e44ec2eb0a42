"""Extract a page's main text using maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, and a single linear scan finds the contiguous span with the
highest sum. Scores are learned from labelled pages. If a token belongs to the main text with probability p, given its
features, a word scores -log(1 - p) and a tag log(p). Tags inside an article therefore carry almost no penalty, so a
trailing one-word paragraph is kept, while the tags surrounding the article are heavily penalised.

A contiguous span cannot exclude an advert or comment section in the middle of an article. The labelled pages are
therefore also used to train a boilerplate classifier, and each boilerplate element is masked as a single tag.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    length,
    lit,
    pmod,
    regexp_count,
    regexp_instr,
    xxhash64,
)

from tillscope.llm.expressions import text_or_empty
from tillscope.llm.html_features import (
    BOILERPLATE_PLACEHOLDER,
    FeatureTuple,
    extract_token_features,
    find_boilerplate_candidates,
    mask_boilerplate,
)
from tillscope.llm.html_tokens import BLOCK_TAGS, Element, tokenise
from tillscope.llm.subwords import Adam
from tillscope.llm.tasks import apply_arrow_udf, slice_batches

LABELLED_PAGE_SCHEMA = (
    "html string, content_start int, content_end int, skipped array<int>"
)
BLOCK_BOUNDARY_TAGS = frozenset(
    prefix + name
    for name in BLOCK_TAGS | {BOILERPLATE_PLACEHOLDER}
    for prefix in ("", "/")
)
# Below this score, it is more likely than not that none of a span's words is main text.
MIN_SCORE = math.log(2)
EPOCHS, LEARNING_RATE, SHRINKAGE = 150, 0.05, 0.05
MAX_LOG_ODDS = 15


class LogOddsModel:
    """L2-regularised logistic regression over categorical features and their pairwise interactions.

    Args:
        counts: Number of pages on which each (feature tuple, label) pair occurs.
    """

    def __init__(self, counts: Mapping[tuple[FeatureTuple, bool], int]) -> None:
        feature_index, examples = {}, sorted(counts)
        rows = [
            [
                feature_index.setdefault(pair, len(feature_index))
                for pair in self._pairs(description)
            ]
            for description, _ in examples
        ]
        self._places = feature_index
        self._known = {}
        features = np.array(rows)
        labels = np.array([label for _, label in examples])
        sample_weights = np.array([counts[example] for example in examples])
        self._weights = np.zeros(len(self._places))
        optimiser = Adam([self._weights], [LEARNING_RATE])
        for _ in range(EPOCHS if examples else 0):
            errors = sample_weights * (
                self._squash(self._weights[features].sum(axis=1)) - labels
            )
            optimiser.step(
                np.bincount(features.ravel(), errors.repeat(features.shape[1]))
                + SHRINKAGE * self._weights
            )

    def chance(self, description: FeatureTuple) -> float:
        """Return the positive-class probability for a feature tuple, caching the result."""
        if description not in self._known:
            indices = [
                self._places[pair]
                for pair in self._pairs(description)
                if pair in self._places
            ]
            self._known[description] = float(self._squash(self._weights[indices].sum()))
        return self._known[description]

    @staticmethod
    def _pairs(description: FeatureTuple) -> Iterator[tuple]:
        return combinations_with_replacement(enumerate(description), 2)

    @staticmethod
    def _squash(log_odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


class Weights(NamedTuple):
    """Classifiers for boilerplate elements (`furniture`) and main-text tokens (`content`)."""

    furniture: LogOddsModel
    content: LogOddsModel

    @classmethod
    def of(cls, counts: Mapping[tuple[str, FeatureTuple, bool], int]) -> "Weights":
        """Fit both models from counts of the examples returned by `extract_training_examples`."""
        return cls(
            *(
                LogOddsModel(
                    {
                        example[1:]: n
                        for example, n in counts.items()
                        if example[0] == model
                    }
                )
                for model in cls._fields
            )
        )


def best_subsequence(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the highest sum, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, stop)
            best_sum = running_sum
    return best_span


def label_by_markup(pages_df: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Sample about `sample_size` pages and label those with exactly one `article` element using its offsets."""
    html = text_or_empty("html")
    open_tag_pattern = lit(r"(?i)<article[\s>]")
    start = regexp_instr(html, open_tag_pattern)
    end = regexp_instr(html, lit(r"(?i)</article\s*>")) - 1
    sample_df = (
        pages_df.filter(
            pmod(xxhash64(html), max(pages_df.count() // sample_size, 1)) == 0
        )
        .select("html")
        .distinct()
    )
    label_cols = (
        start.alias("content_start"),
        end.alias("content_end"),
        lit(None).cast("array<int>").alias("skipped"),
    )
    return sample_df.filter(
        (regexp_count(html, open_tag_pattern) == 1) & (start < end)
    ).select("html", *label_cols)


def extract_training_examples(
    html: str, start: int, end: int, skipped_offsets: list[int] | None
) -> set[tuple[str, FeatureTuple, bool]]:
    """Return one labelled page's distinct (model name, features, label) examples for both models in `Weights`."""
    page, examples = tokenise(html), set()
    candidate_features = find_boilerplate_candidates(page)
    content_tokens = [
        token for token in page.tokens if token.words and start <= token.position < end
    ]

    def label_boilerplate(element: Element) -> bool:
        in_content_span = start <= element.position < end
        if element not in candidate_features or (
            in_content_span and skipped_offsets is None
        ):
            return False
        is_content = (
            element.position not in skipped_offsets
            if in_content_span
            else content_tokens and element.holds(content_tokens[0].element)
        )
        examples.add(("furniture", candidate_features[element], not is_content))
        return not is_content

    tokens = mask_boilerplate(page, label_boilerplate)
    first_offset, last_offset = (
        (content_tokens[0].position, content_tokens[-1].position)
        if content_tokens
        else (0, -1)
    )
    labels = (first_offset <= token.position <= last_offset for token in tokens)
    return examples | {
        ("content", *example) for example in zip(extract_token_features(tokens), labels)
    }


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit both models on pages with `html` and the main text's `content_start` and `content_end` offsets.

    `skipped` lists the start offsets of elements that interrupt the main text, or is null if unknown. Rows with a null
    in any of the other three columns are dropped. With no training rows, both models always predict 0.5. Only
    aggregated example counts are collected to the driver.
    """

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in slice_batches(batches, "html")
            for page in zip(*batch.to_pydict().values())
        )
        if counts := Counter(
            example for page in pages for example in extract_training_examples(*page)
        ):
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())],
                ["model", "description", "label", "pages"],
            )

    training_df = labelled_df.select("html", "content_start", "content_end", "skipped")
    schema = "model string, description array<string>, label boolean, pages long"
    counts_df = training_df.dropna(subset=training_df.columns[:3]).mapInArrow(
        count_examples, schema
    )
    totals = counts_df.groupBy("model", "description", "label").sum("pages").collect()
    return Weights.of(
        {
            (model, tuple(description), label): page_count
            for model, description, label, page_count in totals
        }
    )


def select_main_text(html: str, weights: Weights) -> str:
    """Return the text of the page's highest-scoring span, with single spaces between words and between blocks."""
    page = tokenise(html)
    boilerplate = {
        element
        for element, features in find_boilerplate_candidates(page).items()
        if weights.furniture.chance(features) > 0.5
    }
    tokens = mask_boilerplate(page, boilerplate.__contains__)
    probabilities = map(weights.content.chance, extract_token_features(tokens))
    scores = [
        math.log(p) if token.tag else -token.words * math.log1p(-p)
        for token, p in zip(tokens, probabilities)
    ]
    best_span = best_subsequence(scores)
    content_tokens = tokens[best_span] if sum(scores[best_span]) >= MIN_SCORE else []
    return " ".join(
        "".join(
            " " if token.tag in BLOCK_BOUNDARY_TAGS else token.text
            for token in content_tokens
        ).split()
    )


def extract_main_text(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Add the main `text` of each full `html` page, with character references decoded, and its length as `n_chars`.

    Boilerplate such as menus, adverts and reader comments is removed even where it interrupts the article. Null, empty
    and boilerplate-only pages produce an empty string. Rows are processed independently, so duplicates are preserved
    and an empty DataFrame stays empty. Existing `text` and `n_chars` columns are overwritten; all others are kept.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [select_main_text(html, weights) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extracted_df = pages_df.withColumn(
        "text", apply_arrow_udf(text_or_empty("html"), extract_batch, "string")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
