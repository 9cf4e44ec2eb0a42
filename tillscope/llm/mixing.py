"""Resample whole documents so that the sources of a corpus match target weights.

If a source's target is 1.4 times its size, each document is included once, plus a second time with probability 0.4.
The extra copies are sampled with the cube method, balanced on both word count and document count. Each source is
hash-partitioned into blocks of bounded size, where the flight phase decides most documents. Undecided documents are
merged into fewer blocks each round, and the final block runs the landing phase. Sampling shuffles only ids and sizes,
never the text.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tillscope.functions.measures import total
from tillscope.llm import cube_method
from tillscope.llm.documents import make_temp_column_name
from tillscope.llm.expressions import integer_id, text_or_empty
from tillscope.scaling.joins import lookup_table, get_shuffle_partitions, skew_join
from tillscope.scaling.ordering import SlicedWindow
from tillscope.scaling.scratch import materialize_as_table, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 2048
# Each block leaves one in this many rows undecided, so that later rounds can still balance long documents.
BLOCKS_PER_POOL = 16
MIN_UNDECIDED_UNITS = 4


def _source_key() -> Column:
    """Return a non-null `source_key` that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-")).alias(
        "source_key"
    )


def _row_key() -> Column:
    return xxhash64(integer_id(), _source_key(), text_or_empty())


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point, nulls last."""
    sources = docs.select("source").distinct().select("source", _source_key())
    ranked = SlicedWindow([], ["source_key"]).numbered(sources, "place")
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("place") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def allocate_targets(sources: DataFrame, budget: float, max_copies: float) -> DataFrame:
    """Allocate `budget` words across materialized rows of `source_size` and `weight`, adding a `target` column.

    Each target is capped at `max_copies` times the source size. The excess is redistributed by weight among the other
    sources until none exceeds its cap. If every weighted source is capped, the remaining budget is left unused.
    """
    cap = col("source_size") * float(max_copies)
    allocation = lit(0.0)
    prev_n_capped = None
    while True:
        is_capped = allocation > cap
        aggregates = (
            count_if(is_capped),
            total(cap, where=is_capped),
            total("weight", where=~is_capped),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = greatest(
            allocation, col("weight") * (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _run_flight_phase(units: DataFrame, max_undecided: int, seed: int) -> DataFrame:
    """Run the flight phase per block. Single-block sources also run the landing phase, so every `chance` is 0 or 1."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("row_key", "ascending"), ("repeat", "ascending")])
        probabilities = block["chance"].to_numpy().copy()
        sizes = block["size"].to_numpy().astype(float)
        n_blocks = block["blocks"][0].as_py()
        rng = np.random.default_rng(
            [value % 2**64 for value in (seed, n_blocks, block["row_key"][0].as_py())]
        )
        cube_method.run_flight_in_triples(
            probabilities, sizes, rng, until=max_undecided
        )
        if n_blocks == 1:
            cube_method.run_flight_largest_first(probabilities, sizes, rng)
            cube_method.run_landing_phase(probabilities, sizes)
        return block.drop_columns(["block", "chance"]).append_column(
            "chance", pa.array(probabilities)
        )

    bucketed = units.withColumn(
        "block", pmod(xxhash64("row_key", "repeat", "blocks"), col("blocks"))
    )
    blocks = bucketed.repartition(
        get_shuffle_partitions(bucketed), "source_key", "block"
    ).groupBy("source_key", "block")
    return blocks.applyInArrow(sample_block, ", ".join(map(" ".join, units.dtypes)))


def _draw_balanced_sample(units: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Resolve each unit's inclusion probability (`chance`) to 0 or 1."""
    max_undecided = max(block_rows // BLOCKS_PER_POOL, MIN_UNDECIDED_UNITS)
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided = [units.filter(~is_undecided)]
    while True:
        updated = _run_flight_phase(units.filter(is_undecided), max_undecided, seed)
        units, metrics = materialize_with_metrics(
            updated, materialize_as_table, open=count_if(is_undecided)
        )
        decided.append(units.filter(~is_undecided))
        if not metrics["open"]:
            return functools.reduce(DataFrame.unionByName, decided)
        units = units.withColumn(
            "blocks", ceil(col("blocks") * max_undecided / block_rows)
        )


def _number_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Add a zero-based `repeat` index to duplicate rows, used as a salt to spread large groups across blocks."""
    duplicate_keys = lookup_table(
        doc_sizes.groupBy("row_key").count().filter(col("count") > 1).select("row_key")
    )
    unique_rows = skew_join(
        doc_sizes, duplicate_keys, "row_key", "left_anti"
    ).withColumn("repeat", lit(0).cast("long"))
    duplicates = skew_join(doc_sizes, duplicate_keys, "row_key", "left_semi")
    return unique_rows.unionByName(
        SlicedWindow(["row_key"], ["doc_id", "row"]).numbered(duplicates, "repeat")
    ).drop("row")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    Returns one row per row of `docs` (doc_id, source, text), with its `size` in words, its source's `source_size` and
    `target`, the words `taken`, and a `row_key` for `apply_mix`. A source's word count differs from its target by at
    most half a document, and its document count differs from the expected count by less than two. The result is
    deterministic for the same rows and arguments, regardless of row order or partitioning.

    Null text counts as zero words, a null source is treated as its own source, and rows with null ids and duplicate
    rows are sampled individually. Other columns are ignored, and an empty input produces an empty plan.

    Args:
        weights: The `weight` of each `source`. If a source has several, the maximum is used. Sources without a
            positive weight get no copies.
        budget_share: Size of the mix as a fraction of the total word count.
        max_copies: Maximum number of copies of a document.
        block_rows: Approximate number of rows (ids and sizes) that a task holds in memory at a time.
    """
    if block_rows < 2 * MIN_UNDECIDED_UNITS or budget_share < 0 or max_copies < 0:
        raise ValueError(
            f"block_rows must be at least {2 * MIN_UNDECIDED_UNITS}, and the budget and copies not negative"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    id_cols = _row_key().alias("row_key"), monotonically_increasing_id().alias("row")
    doc_sizes = docs.select(
        integer_id(), col("source").cast("string"), _source_key(), word_count, *id_cols
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, materialize_as_table, words=total("size")
    )

    source_weights = weights.groupBy(_source_key()).agg(
        F.max(nanvl("weight", lit(0.0))).alias("weight")
    )
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_docs")
    )
    sources = sources.join(source_weights, "source_key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = allocate_targets(
        materialize_as_table(sources), budget_share * metrics["words"], max_copies
    )

    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_copies))
    )
    sampling_cols = (rate - floor(rate)).alias("chance"), ceil(
        col("source_docs") / block_rows
    ).alias("blocks")
    sources = lookup_table(
        sources.select("source_key", "source_size", "target", *sampling_cols)
    )
    sampled = _draw_balanced_sample(
        skew_join(_number_duplicates(doc_sizes), sources, "source_key"),
        block_rows,
        seed,
    )
    copies = floor(rate) + col("chance").cast("long")
    result_cols = (copies * col("size")).alias("taken"), copies.alias("copies")
    return sampled.select(
        "doc_id", "size", "source_size", "target", *result_cols, "source", "row_key"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, as many times as the plan from `plan_mix` specifies.

    Rows with the same id, source and text are deduplicated, and one of them supplies all of their copies.
    """
    join_key = make_temp_column_name()
    copies_col = make_temp_column_name()
    index_col = make_temp_column_name()
    copy_counts = plan.groupBy(struct("doc_id", "row_key").alias(join_key)).agg(
        F.sum("copies").alias(copies_col)
    )
    deduplicated = docs.withColumn(
        join_key, struct(integer_id(), _row_key().alias("row_key"))
    ).dropDuplicates([join_key])
    selected = deduplicated.join(copy_counts.filter(col(copies_col) > 0), join_key)
    batches = selected.withColumn(
        index_col, explode(sequence(lit(0), col(copies_col) - 1, lit(BLOCK_ROWS)))
    )
    copy_indices = sequence(
        col(index_col), least(col(index_col) + BLOCK_ROWS, col(copies_col)) - 1
    )
    return batches.withColumn(index_col, explode(copy_indices)).drop(
        join_key, copies_col, index_col
    )
