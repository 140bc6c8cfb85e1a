"""Run independent checks concurrently, since one small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_subtests(
    subtests: pytest.Subtests, names: Iterable[str], check: Callable[[str], None]
):
    """Run `check` for every name in a thread pool and report each result as a subtest."""
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check, name) for name in names}
    assert futures
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
