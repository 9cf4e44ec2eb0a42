"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillscope.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: the checkpoint directory if set, or else one in the warehouse.

    Raises a RuntimeError on a cluster if the fallback is on the local filesystem, which executors do not share.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = f"{files.warehouse_folder(spark)}/tillscope-scratch"
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint `table` to the shared directory so that it can be reused without recomputation."""
    sc = table.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(table.sparkSession))
    return table.checkpoint()


def materialize_as_table(table: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which supports column pruning and gives Spark accurate size statistics.

    Iterative algorithms need this: a checkpoint inherits its plan's size estimate, which is squared by every self-join.
    """
    path = new_scratch_dir(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_with_metrics(
    table: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **metric_exprs: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `table` and return it with aggregate metrics computed over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(
        table.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return materialized_df, observation.get
