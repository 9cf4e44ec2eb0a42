import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir, get_query_plan
from tillscope.llm import queries
from tillscope.llm.sharding import shard_by_bytes, write_document_shards


def collect_in_shard_order(sharded_df):
    """Collect rows ordered by shard and slot, asserting that each shard's slots are contiguous from zero."""
    rows = sharded_df.orderBy("shard", "slot").collect()
    row_counts = Counter(row.shard for row in rows).values()
    assert [row.slot for row in rows] == [
        slot for count in row_counts for slot in range(count)
    ]
    return rows


def bytes_per_shard(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_shards_are_sorted_and_balanced_despite_key_skew(spark, shards):
    key = when(col("id") % 3 == 0, 5).otherwise(
        shiftright(xxhash64("id"), 40) * col("id") * col("id")
    )
    df = spark.range(12_000).select(
        "id", key.alias("key"), (col("id") % 17 * col("id") % 5).alias("size")
    )
    sharded_rows = collect_in_shard_order(
        shard_by_bytes(
            df, [col("key"), col("id")], col("size"), shards, tolerance=0.004
        )
    )
    assert [(row.key, row.id) for row in sharded_rows] == sorted(
        (row.key, row.id) for row in df.collect()
    )
    totals = bytes_per_shard(sharded_rows)
    assert sorted(totals) == list(range(shards))
    assert list(totals.values()) == pytest.approx(
        [totals.total() / shards] * shards, rel=0.004
    )


def test_handles_extreme_null_and_duplicate_keys_with_edge_case_sizes(spark):
    rows = [
        (None, 5),
        (-(2**63) + 1, None),
        (-1, -9),
        (0, 10**6),
        (7, 5),
        (7, 5),
        (2**63 - 1, 0),
    ]
    df = with_extra_columns(
        spark.createDataFrame(rows, "slot long, shard long"), "key", "size", "cell"
    )
    sharded_df = shard_by_bytes(
        df.withColumn("was", col("slot")), [col("slot")], col("shard"), 24
    )
    sharded_rows = collect_in_shard_order(sharded_df)
    assert [row.was for row in sharded_rows] == [key for key, _ in rows]
    assert sharded_rows[4].shard == sharded_rows[5].shard and all(
        0 <= row.shard < 24 and row.key == "extra" for row in sharded_rows
    )


def test_handles_zero_byte_rows_and_empty_input(spark):
    assert (
        len(
            collect_in_shard_order(
                shard_by_bytes(spark.range(5), [col("id")], lit(0), 3)
            )
        )
        == 5
    )
    assert (
        collect_in_shard_order(shard_by_bytes(spark.range(0), [col("id")], lit(1), 3))
        == []
    )


def test_written_shards_contain_all_edge_case_documents(spark, tmp_path):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "z" * 10**6, "twin", "twin"], [*range(8), None, 9, 9]
    )
    write_document_shards(docs, str(tmp_path / "shards"), 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), docs
    )


def test_sample_shards_are_balanced_without_python_udfs(spark):
    result = queries.balanced_shards(spark, data_dir("sf0.01"))
    assert not any(
        keyword in get_query_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    sharded_rows = collect_in_shard_order(result)
    encoded = {
        row["doc_id"]: row["text"].encode()
        for row in load_sample_rows("documents", "sf0.01")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    totals = bytes_per_shard(sharded_rows)
    assert list(totals.values()) == pytest.approx(
        [totals.total() / 24] * 24, abs=max(row.size for row in sharded_rows)
    )


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, "twin", "twin"], []], ids=["odd", "none"]
)
def test_shard_assignments_are_read_from_written_document_shards(
    spark, tmp_path, texts
):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.balanced_shards(spark, str(tmp_path), 3, f"{tmp_path}/shards")
    stored_df = spark.read.schema(
        "doc_id long, text string, slot long, shard int"
    ).parquet(f"{tmp_path}/shards")
    assert set(result.inputFiles()) == set(
        stored_df.inputFiles()
    ) and result.count() == len(texts)
    assert_same_rows(
        stored_df,
        [
            (row.doc_id, texts[row.doc_id], row.slot, row.shard)
            for row in collect_in_shard_order(result)
        ],
    )
