"""Helpers that increase parallelism when a single action or input is too small to use all cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in input order.

    Actions inherit the caller's job group and scheduler pool. An exception is raised only after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[str], Any], names: Iterable[str]
) -> dict:
    """Run ``action`` concurrently for each name and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(action, name) for name in names)),
            strict=True,
        )
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Rebalance a scan with fewer partitions than cores to parallelize expensive downstream work; otherwise a no-op."""
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.hint("rebalance", df.columns[0])
