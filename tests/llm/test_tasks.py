from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_table
from tillscope.llm import tasks
from tillscope.llm.expressions import SCAN_CHUNK, running


@pytest.mark.parametrize("partitions_per_sum", [1, tasks.PARTITIONS_PER_SUM])
def test_sums_arrays_across_tasks_and_blocks(spark, monkeypatch, partitions_per_sum):
    monkeypatch.setattr(tasks, "PARTITIONS_PER_SUM", partitions_per_sum)

    def update_counts(counts, batch):
        np.add.at(counts, batch["id"].to_numpy() % 40_000, 1)

    counts = tasks.sum_batches(
        spark.range(100_000, numPartitions=4), update_counts, (70_000,)
    )
    assert counts.tolist() == [3] * 20_000 + [2] * 20_000 + [0] * 30_000


def test_batch_sizes_are_restored_after_failure(spark):
    session = spark.newSession()
    original_values = [
        session.conf.get(setting) for setting in tasks.SMALL_BATCH_CONFIG
    ]
    with pytest.raises(InterruptedError), tasks.batch_sizes_restored(session):
        tasks.use_small_batches(session)
        assert {
            setting: int(session.conf.get(setting))
            for setting in tasks.SMALL_BATCH_CONFIG
        } == tasks.SMALL_BATCH_CONFIG
        raise InterruptedError
    assert [
        session.conf.get(setting) for setting in tasks.SMALL_BATCH_CONFIG
    ] == original_values


def test_slices_cover_all_rows_and_respect_row_boundaries():
    texts = pa.array(["ab", None, "x" * 50, "", "cd", "efghijk"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in tasks.iter_slices(texts, 10)
    ] == [(0, 2), (2, 5), (5, 6)]
    assert list(tasks.iter_slices(texts[:0])) == []


def test_running_totals_across_chunks(spark):
    lists = [
        list(range(1, size + 1))
        for size in (0, 1, SCAN_CHUNK - 1, SCAN_CHUNK, SCAN_CHUNK + 1, 3 * SCAN_CHUNK)
    ]
    totals = make_table(spark, values=pa.array(lists, pa.list_(pa.int32()))).select(
        running(col("values"), add)
    )
    assert [prefix_sums for (prefix_sums,) in totals.collect()] == [
        [0, *accumulate(values)] for values in lists
    ]
