"""Find customers with similar purchases, without an all-pairs comparison.

A match with similarity 0.8 or more is within 20% of the optimum, so a cheap approximate pass finds those first: permute
the catalog, order each SKU set by that permutation, sort the sets lexicographically, and compare neighbours (Bawa
et al., "LSH Forest", 2005). The more customers there are, the more of them this pass matches.

The remaining customers get an exact search. With SKUs ordered by ascending frequency, two sets can meet the threshold
only if their sizes are close and their prefixes share a SKU (Xiao et al., "PPJoin", 2008). The catalog does not grow
with the customer base, so the number of sets per SKU keeps rising. Oversized buckets are split on further shared SKUs.
Each set is shuffled once per prefix SKU. The far more numerous sub-buckets and candidate pairs are generated in batches
inside the tasks, and each task returns only the best match for each set.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillscope.models.set_search import SearchConfig, Tile
from tillscope.scaling.joins import (
    lookup_table,
    get_shuffle_partitions,
    skew_join,
    spread,
)
from tillscope.scaling.ordering import assign_range_slices, repartition_by_slice
from tillscope.scaling.scratch import materialize, materialize_as_table

EARLY_STOP_SIMILARITY = 0.8
NUM_PERMUTATIONS = 4
CROWD = 32
# Sets that share a SKU are hashed into blocks of about this size, and a task holds two blocks at a time.
BLOCK_SETS = 100_000


def jaccard(left: str, right: str) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size over union size."""
    overlap = F.size(array_intersect(left, right))
    return overlap / (F.size(left) + F.size(right) - overlap)


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    """Select the `partner` with the highest `similarity` for each set, keyed by `first_email`."""
    best_match = F.max(struct("similarity", "partner")).alias("best")
    return (
        scored_pairs.groupBy("first_email")
        .agg(best_match)
        .select("first_email", "best.*")
    )


def _filter_similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each pair's `similarity` and keep those that meet `min_similarity`, excluding self-pairs."""
    scored_pairs = pairs.select(
        "first_email", "partner", jaccard("owned", "partner_owned").alias("similarity")
    )
    return scored_pairs.filter(
        (col("partner") != col("first_email")) & (col("similarity") >= min_similarity)
    )


def _sorted_neighbour_pairs(sku_sets: DataFrame) -> DataFrame:
    """Pair each set with the previous and next sets in lexicographic order under each permutation."""
    window = Window.partitionBy("slice").orderBy("shuffle", "word")
    candidate = struct(
        col("first_email").alias("partner"), col("owned").alias("partner_owned")
    )
    replicated_sets = sku_sets.withColumn(
        "shuffle", explode(sequence(lit(1), lit(NUM_PERMUTATIONS)))
    )
    hashed_sets = replicated_sets.withColumn(
        "word", sort_array(transform("owned", lambda sku: F.hash(sku, "shuffle")))
    )
    return (
        repartition_by_slice(assign_range_slices(hashed_sets, "shuffle", "word"))
        .withColumn(
            "neighbours",
            array(lag(candidate).over(window), lead(candidate).over(window)),
        )
        .select("first_email", "owned", inline(array_compact("neighbours")))
    )


def _encode_skus_by_frequency(sku_sets: DataFrame) -> DataFrame:
    """Encode each set's SKUs as integer IDs, ordered by ascending frequency."""
    exploded = sku_sets.select("first_email", "is_open", explode("owned").alias("sku"))
    sku_counts = exploded.groupBy("sku").agg(count("*").alias("holders"))
    sku_counts = lookup_table(
        sku_counts.withColumn("number", monotonically_increasing_id())
    )
    sorted_ids = sort_array(collect_list(struct("holders", "number")))["number"]
    return (
        skew_join(exploded, sku_counts, "sku")
        .groupBy("first_email", "is_open")
        .agg(sorted_ids.alias("owned"))
    )


def _build_tiles(sku_sets: DataFrame, min_similarity: float) -> GroupedData:
    """Group sets into bounded-size tiles by prefix SKU: each SKU that could be the rarest one shared with a match."""
    size, num_blocks, block, other_block = map(
        col, ("size", "blocks", "block", "other_block")
    )
    encoded_sets = materialize_as_table(_encode_skus_by_frequency(sku_sets)).withColumn(
        "size", F.size("owned")
    )
    prefix = F.slice(
        "owned", 1, floor(size * (1 - min_similarity) + 1e-9).cast("int") + 1
    )
    prefix_entries = encoded_sets.select("*", posexplode(prefix).alias("place", "sku"))
    block_counts = lookup_table(
        prefix_entries.groupBy("sku").agg(ceil(count("*") / BLOCK_SETS).alias("blocks"))
    )
    block_assignments = (
        skew_join(prefix_entries, block_counts, "sku")
        .withColumn("block", pmod(xxhash64("first_email"), num_blocks))
        .withColumn("other_block", explode(sequence(lit(0), num_blocks - 1)))
        .filter((block != other_block) | (num_blocks == 1))
    )
    tile_keys = {
        "sku": col("sku"),
        "low_block": least(block, other_block),
        "high_block": greatest(block, other_block),
    }
    suffix = F.slice("owned", col("place") + 2, size).alias("rest")
    tile_rows = block_assignments.withColumns(tile_keys).select(
        *tile_keys, "first_email", "is_open", "size", suffix
    )
    return tile_rows.repartition(get_shuffle_partitions(sku_sets), *tile_keys).groupBy(
        *tile_keys
    )


def _search(min_similarity: float, min_skus: int) -> SearchConfig:
    return SearchConfig(
        min_similarity,
        max(math.ceil(2 * min_skus * min_similarity / (1 + min_similarity) - 1e-9), 1),
        CROWD,
    )


def find_candidate_pairs(
    sku_sets: DataFrame, min_similarity: float, min_skus: int
) -> DataFrame:
    """Return the distinct (`first_email`, `partner`) candidate pairs for sets that still need a match (`is_open`)."""
    config = _search(min_similarity, min_skus)
    key_type = dict(sku_sets.dtypes)["first_email"]

    def generate_pairs(table: pa.Table) -> pa.Table:
        tile = Tile(table, config)
        emails = table["first_email"]
        pairs = np.hstack(list(tile.pairs()))
        pairs = np.hstack([pairs, pairs[::-1]])
        rows, candidates = pairs[:, tile.is_open[pairs[0]]]
        return pa.table(
            {"first_email": emails.take(rows), "partner": emails.take(candidates)}
        )

    return (
        _build_tiles(sku_sets, min_similarity)
        .applyInArrow(generate_pairs, f"first_email {key_type}, partner {key_type}")
        .distinct()
    )


def find_nearest_neighbours(
    sku_sets: DataFrame, min_similarity: float, min_skus: int
) -> DataFrame:
    """Return each open set's best `find_candidate_pairs` match, if similar enough. Tasks emit only best matches."""
    config = _search(min_similarity, min_skus)
    key_type = dict(sku_sets.dtypes)["first_email"]

    def find_best_in_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_email")
        (rows, best_matches, similarity), emails = (
            Tile(table, config).best_partners(),
            table["first_email"],
        )
        return pa.table(
            {
                "first_email": emails.take(rows),
                "partner": emails.take(best_matches),
                "similarity": similarity,
            }
        )

    schema = f"first_email {key_type}, partner {key_type}, similarity double"
    return _select_best_matches(
        _build_tiles(sku_sets, min_similarity).applyInArrow(find_best_in_tile, schema)
    )


def similar_customers(
    customers: DataFrame, min_skus: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return each matched customer's nearest neighbour, or a match scoring at least 0.8, with their Jaccard similarity.

    Args:
        customers: One row per email, with its sorted set of purchased SKUs in `owned`.
        min_skus: Customers with fewer SKUs are excluded.
        min_similarity: Minimum similarity for a match to be reported. Must be greater than 0.
    """
    customers = materialize(customers.filter(F.size("owned") >= min_skus))
    distinct_sets = customers.groupBy("owned").agg(
        F.min("email").alias("first_email"), F.max("email").alias("last_email")
    )
    sku_sets = materialize(spread(distinct_sets, "first_email"))
    has_identical_set = col("first_email") != col("last_email")

    approx_matches = materialize(
        _select_best_matches(
            _filter_similar_pairs(
                _sorted_neighbour_pairs(sku_sets),
                max(EARLY_STOP_SIMILARITY, min_similarity),
            )
        )
    )
    needs_match = (~has_identical_set & col("partner").isNull()).alias("is_open")
    flagged_sets = sku_sets.join(approx_matches, "first_email", "left").select(
        "first_email", "owned", needs_match
    )
    matches = approx_matches.union(
        find_nearest_neighbours(flagged_sets, min_similarity, min_skus)
    )

    identical_set_email = when(
        col("email") == col("first_email"), col("last_email")
    ).otherwise(col("first_email"))
    return (
        skew_join(customers, sku_sets.join(matches, "first_email", "left"), "owned")
        .select(
            "email",
            when(has_identical_set, identical_set_email)
            .otherwise(col("partner"))
            .alias("similar_email"),
            when(has_identical_set, 1.0)
            .otherwise(col("similarity"))
            .alias("similarity"),
        )
        .filter(col("similar_email").isNotNull())
    )
