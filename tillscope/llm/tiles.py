"""Find linked members within each group, without materialising all pairs or sending the whole group to one task.

Each member has a *side*. Members of the same side are already known to be connected, so they are not compared. A group
is split into blocks of bounded size, with its largest side in dedicated blocks. A *tile* is a pair of blocks, or a
block paired with itself, and no tiles are generated within the largest side. A group with one huge cluster and a few
other members therefore takes linear time. Each tile returns only a spanning forest of the links it finds.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillscope.llm.tasks import slice_batches
from tillscope.scaling.joins import shuffle_join, sparse_join, spread

BLOCK_BYTES = 4 * 1024 * 1024
# Minimum size counted per member, which also bounds the number of members in a block.
BYTES_PER_MEMBER = 2048
# Building a broadcast takes many times its size in memory, and one search builds several in succession.
BROADCAST_BYTES = 1024 * 1024
LINKS_PER_BATCH = 64 * 1024
TILE_KEYS = ["group", "low_block", "high_block"]

MatchPredicate = Callable[[int, np.ndarray], np.ndarray]


class Comparison(NamedTuple):
    """A strategy for comparing members.

    Attributes:
        payloads: The `payload` to compare for each `node`.
        read: Decodes a batch of payloads into one array per payload.
        check_of: Takes a tile's arrays and returns a predicate that tests one row against a set of candidate rows.
    """

    payloads: DataFrame
    read: Callable[[pa.Array], Sequence[np.ndarray]]
    check_of: Callable[[Sequence[np.ndarray]], MatchPredicate]


def assign_tiles(members_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each member into one row per tile it belongs to, dropping groups that have only one side."""
    sides_df = members_df.groupBy("group", "side").agg(
        F.sum(greatest("bytes", lit(BYTES_PER_MEMBER))).alias("bytes")
    )
    groups_df = sides_df.groupBy("group").agg(
        F.sum("bytes").alias("total"), F.max(struct("bytes", "side")).alias("main")
    )
    isolated_bytes = when(col("total") > block_bytes, col("main.bytes")).otherwise(0)
    layout_df = groups_df.filter(col("total") > col("main.bytes")).select(
        "group",
        when(isolated_bytes > 0, col("main.side")).alias("main_side"),
        ceil(isolated_bytes / block_bytes).alias("main_blocks"),
        ceil((col("total") - isolated_bytes) / block_bytes).alias("mixed_blocks"),
    )
    is_main_side = col("side") == col("main_side")
    n_mixed = col("mixed_blocks")
    n_main = col("main_blocks")
    node_hash = xxhash64("node")
    block_pairs_df = shuffle_join(members_df, layout_df, "group").select(
        "group",
        "side",
        "node",
        when(is_main_side, n_mixed + pmod(node_hash, n_main))
        .otherwise(pmod(node_hash, n_mixed))
        .alias("block"),
        explode(
            sequence(
                lit(0), when(is_main_side, n_mixed).otherwise(n_mixed + n_main) - 1
            )
        ).alias("partner"),
    )
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return block_pairs_df.withColumns(tile_columns).drop("partner")


def _spanning_forest(
    sides: np.ndarray, tile_halves: np.ndarray, is_match: MatchPredicate
) -> Iterator[tuple[int, int]]:
    """Yield links between matching rows that differ in both side and tile half. Visited rows are never candidates."""
    unvisited = np.ones(len(sides), bool)
    for root in range(len(sides)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            row = frontier.pop()
            candidates = np.flatnonzero(
                unvisited & (sides != sides[row]) & (tile_halves != tile_halves[row])
            )
            if len(candidates):
                matches = candidates[is_match(row, candidates)].tolist()
                unvisited[matches] = False
                frontier += matches
                yield from ((row, other) for other in matches)


def find_cross_side_links(
    members_df: DataFrame, comparison: Comparison, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return links (`group`, `node`, `other`) that span the connected components of the cross-side match graph.

    Args:
        members_df: Integer `group`, `side` and `node` columns, plus the node's payload size as `bytes`.
    """
    decode_payloads = comparison.read
    build_predicate = comparison.check_of

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "payload"):
            tile_keys = zip(*(batch[name].to_numpy().tolist() for name in TILE_KEYS))
            member_keys = zip(
                *(
                    batch[name].to_numpy().tolist()
                    for name in ("node", "side", "block", "version")
                )
            )
            yield from zip(tile_keys, member_keys, decode_payloads(batch["payload"]))

    def iter_links(rows: Iterable[tuple]) -> Iterator[tuple[int, int, int]]:
        for (group, low_block, high_block), tile_rows in groupby(rows, itemgetter(0)):
            payload_by_member = {
                member_key: payload for _, member_key, payload in tile_rows
            }
            nodes, sides, blocks, _ = np.array(list(payload_by_member)).T
            tile_halves = np.arange(len(nodes)) if low_block == high_block else blocks
            for row, other in _spanning_forest(
                sides, tile_halves, build_predicate(list(payload_by_member.values()))
            ):
                yield group, nodes[row], nodes[other]

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = iter_links(iter_rows(batches))
        while link_batch := list(islice(links, LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), ["group", "node", "other"]
            )

    joined_df = sparse_join(
        comparison.payloads,
        assign_tiles(members_df, block_bytes),
        "node",
        BROADCAST_BYTES,
    )
    tiles_df = (
        spread(joined_df, *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .withColumn("version", xxhash64("payload"))
    )
    return tiles_df.mapInArrow(
        find_partition_links, "group long, node long, other long"
    )
