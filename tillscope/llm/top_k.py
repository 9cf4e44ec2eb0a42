"""Exact maximum inner product search, by norm order and SVD-rotated partial sums (Li et al., "FEXIPRO", 2017).

Queries and candidates are hash-partitioned into blocks, and each task searches one candidate block for one query block.
It scans the candidates by descending norm and applies two pruning rules, both based on the Cauchy-Schwarz inequality:

- A query terminates early once its norm times the next candidate's norm is below its current k-th best score.
- Vectors are rotated onto the candidates' singular vectors, which concentrates each inner product in the leading
  coordinates. The partial sum over those, plus the product of the two residual norms, is an upper bound on the score.

Full inner products are computed only for the remaining pairs, in integers, so rounding never changes a result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillscope.llm.arrays import positions_in_runs, mark_run_starts, splitmix64
from tillscope.llm.expressions import integer_id
from tillscope.llm.tasks import sum_batches
from tillscope.scaling.joins import get_shuffle_partitions
from tillscope.scaling.scratch import materialize_as_table, materialize_with_metrics

BLOCK_VALUES = 2 * 1024 * 1024
QUERY_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 2048
PRODUCT_VALUES = 1024 * 1024
# Upper bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
FLOAT_TOLERANCE = 1e-9
# Scores of this magnitude or more are clipped to this value, keeping their sign, to signal overflow.
OVERFLOW_SENTINEL = 2**63 - 1
RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to the integer `vector` floor(scale * x).

    Embeddings that are null, or contain a null or non-finite component, are dropped. A finite component that
    overflows 64 bits after scaling raises an error.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow = raise_error(
            f"An embedding's component times {scale} does not fit 64 bits: use a smaller scale"
        )
        return when(
            (F.abs(scaled) >= 2.0**63) & (F.abs(x) < math.inf), overflow
        ).otherwise(floor(scaled))

    finite = embeddings.filter(forall("embedding", lambda x: F.abs(x) < math.inf))
    return finite.select(
        integer_id("vec_id"), transform("embedding", quantise_component).alias("vector")
    )


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _singular_vectors(
    candidates: DataFrame, dimensions: int, energy: float
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors by descending singular value, and how many capture the `energy` fraction."""

    def add_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = _as_matrix(batch["vector"], dimensions).astype(float)
        gram += matrix.T @ matrix

    rotation, eigvals, _ = np.linalg.svd(
        sum_batches(candidates.select("vector"), add_gram, (dimensions, dimensions))
    )
    return (
        rotation,
        int(np.searchsorted(np.cumsum(eigvals), energy * eigvals.sum())) + 1,
    )


class CandidateBlock:
    """A block of candidate vectors, sorted by descending norm for top-`k` search."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        head: int,
        k: int,
    ):
        self._rotation = rotation
        self._head = head
        self._k = k
        norms = np.linalg.norm(vectors, axis=1)
        hashes = vectors.view(np.uint64) @ splitmix64(
            np.arange(1, vectors.shape[1] + 1, dtype=np.uint64)
        )
        order = np.lexsort((ids, hashes, -norms))
        # Duplicate vectors tie and the lowest ids rank first, so keep k of them, plus one in case the query is skipped.
        order = order[
            positions_in_runs(mark_run_starts(vectors[order].T).any(axis=0)) <= k
        ]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        self._bounding = self._bounding_form(self._vectors)
        self.full_products = 0

    def _bounding_form(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates and residual norm, whose inner products upper-bound the exact ones."""
        rotated = vectors @ self._rotation
        return np.column_stack(
            [rotated[:, : self._head], np.linalg.norm(rotated[:, self._head :], axis=1)]
        )

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, cols: np.ndarray
    ) -> np.ndarray:
        self.full_products += len(rows)
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * queries.shape[1] // PRODUCT_VALUES + 1
        )
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", queries[rows[idx]], self._vectors[cols[idx]])
                for idx in chunks
            ]
        )
        # Recompute products that may have overflowed int64 with Python's arbitrary-precision integers.
        unsafe = np.flatnonzero(
            np.linalg.norm(queries, axis=1)[rows] * self._lengths[cols]
            > OVERFLOW_SENTINEL / 2
        )
        exact = (
            queries[rows[unsafe]].astype(object)
            * self._vectors[cols[unsafe]].astype(object)
        ).sum(axis=1)
        scores[unsafe] = exact.clip(-OVERFLOW_SENTINEL, OVERFLOW_SENTINEL)
        return scores

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, skip_own_id: bool
    ) -> np.ndarray:
        """Return each query's top-k matches as an array with three rows: query ids, candidate ids and scores."""
        norms = np.linalg.norm(queries, axis=1)
        reduced = self._bounding_form(queries)
        kth_scores = np.full(len(queries), -np.inf)
        top_k = np.empty((3, 0), np.int64)
        start, step = 0, 2 * self._k
        while start < len(self._ids):
            upper_bounds = norms * self._lengths[start]
            cutoffs = kth_scores - FLOAT_TOLERANCE * upper_bounds
            active = np.flatnonzero(upper_bounds >= cutoffs)
            if not len(active):
                break
            rows, cols = np.nonzero(
                reduced[active] @ self._bounding[start : start + step].T
                >= cutoffs[active, None]
            )
            rows, cols = active[rows], start + cols
            matches = np.stack(
                [rows, self._ids[cols], self._products(queries, rows, cols)]
            )
            is_eligible = (matches[2] >= kth_scores[rows]) & ~(
                skip_own_id & (matches[1] == query_ids[rows])
            )
            top_k = np.concatenate([top_k, matches[:, is_eligible]], axis=1)
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = positions_in_runs(mark_run_starts(top_k[0])) + 1
            kth_scores[top_k[0, ranks == self._k]] = top_k[2, ranks == self._k]
            top_k = top_k[:, ranks <= self._k]
            start = start + step
            step = min(2 * step, CANDIDATE_BATCH_SIZE)
        return np.stack([query_ids[top_k[0]], top_k[1], top_k[2]])


def _stored(vectors: DataFrame) -> tuple[DataFrame, dict]:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    valid_vectors = vectors.filter(is_valid).select(
        integer_id("vec_id"), col("vector").cast("array<long>")
    )
    deduped = valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize_with_metrics(
        deduped, materialize_as_table, rows=count("*"), width=F.max(size("vector"))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    energy: float = 0.8,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` of the highest inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the smaller id,
    and shorter vectors are zero-padded. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the greatest vector. If either input is empty, the result is empty. Vectors may be of any
    magnitude, but a returned score that overflows 64 bits raises an error.

    Args:
        skip_own_id: Exclude the candidate with the same id as the query.
        energy: The fraction of the candidates' total squared norm covered by the partial sums. Affects only speed.
        block_values: The approximate number of vector components a task holds from each input.
    """
    (queries, query_stats), (candidates, candidate_stats) = _stored(queries), _stored(
        candidates
    )
    if not (query_stats["rows"] and candidate_stats["rows"] and k > 0):
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    dimensions = max(query_stats["width"], candidate_stats["width"], 1)
    rotation, head = _singular_vectors(candidates, dimensions, energy)

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["vec_id"].to_numpy(), _as_matrix(
            table["vector"].combine_chunks(), dimensions
        )

    def search_block(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        block = CandidateBlock(*unpack(candidate_rows), rotation, head, k)
        starts = range(0, len(query_rows) + 1, QUERY_BATCH_SIZE)
        results = [
            block.search(
                *unpack(query_rows.slice(start, QUERY_BATCH_SIZE)), skip_own_id
            )
            for start in starts
        ]
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    candidate_blocks = math.ceil(candidate_stats["rows"] * dimensions / block_values)
    min_parallelism = min(
        get_shuffle_partitions(queries) / candidate_blocks,
        query_stats["rows"] / QUERY_BATCH_SIZE,
    )
    query_blocks = math.ceil(
        max(query_stats["rows"] * dimensions / block_values, min_parallelism)
    )

    def group_cells(
        vectors: DataFrame,
        blocks: int,
        stride: int,
        other_blocks: int,
        other_stride: int,
    ) -> GroupedData:
        """Hash each vector to a block, replicate it for every block of the other input, and group by block pair."""
        replicas = vectors.withColumn(
            "other", explode(sequence(lit(0), lit(other_blocks - 1).cast("long")))
        )
        cell = pmod(xxhash64("vec_id"), blocks) * stride + col("other") * other_stride
        cells = replicas.select(cell.alias("cell"), "vec_id", "vector")
        return cells.repartition(get_shuffle_partitions(cells), "cell").groupBy("cell")

    query_cells = group_cells(
        queries, query_blocks, candidate_blocks, candidate_blocks, 1
    )
    candidate_cells = group_cells(
        candidates, candidate_blocks, 1, query_blocks, candidate_blocks
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    matches = query_cells.cogroup(candidate_cells).applyInArrow(
        search_block, RESULT_SCHEMA
    )
    top_k = matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
    overflow = raise_error(
        format_string(
            "The score of %d and %d does not fit 64 bits", "query_id", "vec_id"
        )
    )
    return top_k.withColumn(
        "score",
        when(F.abs("score") == OVERFLOW_SENTINEL, overflow).otherwise(col("score")),
    )
