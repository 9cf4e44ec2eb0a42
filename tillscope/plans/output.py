"""Helpers for writing job output."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillscope.scaling.scratch import new_scratch_dir
from tillscope.sources.tables import write_table


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new directory in the shared scratch space."""
    return output_dir or new_scratch_dir(spark, "output")


def publish_table(
    df: DataFrame, output_dir: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write `df` to `<output_dir>/<name>`, overwriting any existing data, and return the written table."""
    return write_table(
        df, f"{resolve_output_dir(df.sparkSession, output_dir)}/{name}", file_format
    )


def write_concurrently(
    spark: SparkSession, write_fn: Callable[[str], DataFrame], names: Sequence[str]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently so that small stages do not leave the cluster idle.

    If a write fails, the remaining writes complete before its exception is raised.
    """
    with ThreadPoolExecutor(len(names) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_fn), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
