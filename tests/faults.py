"""Fault injection for crashing a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from shelfwatch.sources.stored import StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at_commit(
    number: int, after: bool = False, table: StoredTable | type = StoredTable
) -> Iterator[None]:
    """Crash the block just before or after its ``number``-th commit to ``table`` (by default, any stored table)."""
    original_commit = table._commit
    commit_counter = count(1)

    def commit_or_crash(*args) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_commit(*args)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(table, "_commit", commit_or_crash)
        yield
