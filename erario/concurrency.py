"""Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def _submit_actions[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit the actions under the caller's job group and wait for all of them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in submission order."""
    with _submit_actions(spark, actions) as futures:
        return [future.result() for future in futures]


def iter_completed_batches[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[T]]:
    """Run independent actions concurrently and yield batches of results as they complete."""
    with _submit_actions(spark, actions) as pending:
        while pending:
            done, pending = wait(pending, return_when=FIRST_COMPLETED)
            yield [future.result() for future in done]
