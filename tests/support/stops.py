"""Helpers to inject a failure at a chosen step of a job and track what a run writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from erario.sources.staged import StagedLedger


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Crash on the first `method` call whose arguments satisfy `when`; assert the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def stagings() -> Iterator[list[set[str]]]:
    """Record the source names of each `StagedLedger` write in the block."""
    original = StagedLedger._write
    sources_per_write = []

    def write_spy(*args: object) -> tuple[str, set[str]]:
        write_id, sources = original(*args)
        sources_per_write.append(sources)
        return write_id, sources

    with patch.object(StagedLedger, "_write", write_spy):
        yield sources_per_write
