"""Edit-distance similarity join using a partition filter (based on Li et al., "Pass-Join", 2011).

The shorter of two strings is split into segments. Each edit affects at most one segment, so the others also appear in
the longer string, shifted only by earlier insertions and deletions. Each string is therefore indexed under one
signature per combination of edited segments, and probes for shorter strings with every possible shift of the intact
segments. The resulting equi-join has no false negatives, and the number of signatures does not grow with string length.
"""

from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillscope.functions.text import named
from tillscope.scaling.joins import (
    lookup_table,
    get_shuffle_partitions,
    skew_join,
    spread,
)
from tillscope.scaling.scratch import materialize

INTACT_SEGMENTS = 4
# Strings that share a hot signature are hashed into tiles of about this size to distribute them across tasks.
TEXTS_PER_TILE = 500


def _enumerate_alignments(
    max_distance: int, num_segments: int
) -> list[tuple[int, ...]]:
    """Return all alignments as flat tuples: the length difference, then each intact run's start, end and shift."""
    alignments = set()
    delta_range = range(-max_distance, max_distance + 1)
    for edited_segments, deltas in product(
        combinations(range(num_segments), max_distance),
        product(delta_range, repeat=max_distance),
    ):
        if sum(map(abs, deltas)) <= max_distance and sum(deltas) >= 0:
            runs = zip(
                [0, *(segment + 1 for segment in edited_segments)],
                [*edited_segments, num_segments],
                accumulate(deltas, initial=0),
            )
            flattened_runs = (
                value
                for start, end, shift in runs
                for value in (start, end, shift if start < end else 0)
            )
            alignments.add((sum(deltas), *flattened_runs))
    return sorted(alignments)


def _with_signatures(
    texts_df: DataFrame, alignments: list[tuple[int, ...]], num_segments: int
) -> DataFrame:
    """Return each `text` with one `signature` per alignment, treating it as the longer string of the pair."""
    alignment = col("alignment")
    shorter_length = col("length") - alignment[0]

    def extract_intact_run(offset: int) -> Column:
        start, end = (
            floor(shorter_length * alignment[index] / num_segments).cast("int")
            for index in (offset, offset + 1)
        )
        return struct(
            alignment[offset],
            substring("text", start + alignment[offset + 2] + 1, end - start),
        )

    alignment_array = expr(
        f"array({', '.join(f'array{values}' for values in alignments)})"
    )
    aligned_df = texts_df.select(
        "text",
        length("text").cast("long").alias("length"),
        explode(alignment_array).alias("alignment"),
    )
    signature = xxhash64(
        shorter_length, *map(extract_intact_run, range(1, len(alignments[0]), 3))
    )
    return aligned_df.filter(shorter_length >= 0).select(
        "text", signature.alias("signature")
    )


def generate_candidate_pairs(
    df: DataFrame,
    column: str,
    max_distance: int,
    intact_segments: int = INTACT_SEGMENTS,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return pairs of distinct strings (`text`, `other`) that pass the partition filter, once per shared signature."""
    texts_df = materialize(
        spread(df.select(named(column).alias("text")).dropna().distinct(), "text")
    )
    num_segments = max_distance + intact_segments
    alignments = _enumerate_alignments(max_distance, num_segments)
    index_df = _with_signatures(
        texts_df,
        [alignment for alignment in alignments if not any(alignment[::3])],
        num_segments,
    )
    tile_counts_df = index_df.groupBy("signature").agg(
        ceil(count("*") / texts_per_tile).alias("tiles")
    )
    hot_signatures_df = lookup_table(tile_counts_df.filter(col("tiles") > 1))
    num_tiles = coalesce("tiles", lit(1))

    def repartition_by_tile(
        signatures_df: DataFrame, output_column: str, tile: Column
    ) -> DataFrame:
        tiled_df = skew_join(
            signatures_df, hot_signatures_df, "signature", "left"
        ).select("signature", tile.alias("tile"), "text")
        return tiled_df.withColumnRenamed("text", output_column).repartition(
            get_shuffle_partitions(tiled_df), "signature", "tile"
        )

    shorter_df = repartition_by_tile(
        index_df, "other", pmod(xxhash64("text"), num_tiles)
    )
    longer_df = repartition_by_tile(
        _with_signatures(texts_df, alignments, num_segments),
        "text",
        explode(sequence(lit(0), num_tiles - 1)),
    )
    is_after = (length("text") > length("other")) | (col("text") > col("other"))
    return (
        longer_df.join(shorter_df.hint("merge"), ["signature", "tile"])
        .filter(is_after)
        .select("text", "other")
    )


def find_similar_pairs(
    df: DataFrame,
    column: str,
    max_distance: int,
    intact_segments: int = INTACT_SEGMENTS,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return each pair of similar, distinct strings in `column` once, as `text`, `other` and Levenshtein `distance`.

    Distances are measured in code points. Nulls are ignored.

    Args:
        max_distance: Maximum edit distance, inclusive.
        intact_segments: Number of segments two strings must share to be compared. Higher values mean fewer
            comparisons but more signatures. Like `texts_per_tile`, this never changes the result.
    """
    candidates_df = generate_candidate_pairs(
        df, column, max_distance, intact_segments, texts_per_tile
    )
    distances_df = candidates_df.withColumn(
        "distance", levenshtein("text", "other", max_distance)
    )
    return distances_df.filter(col("distance") > 0).distinct()
