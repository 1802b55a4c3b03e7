"""Fault injection helpers that simulate node failures at critical points in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from spintally.sinks.table import StoredTable

STOP_MESSAGE = "stopped on purpose"


def stop(*_arguments, **_options) -> None:
    """Raise an injected failure. Accepts any arguments so it can replace any step."""
    raise RuntimeError(STOP_MESSAGE)


@contextmanager
def stopping_after_each_table() -> Iterator[None]:
    """Inject a failure immediately after the first commit to each table within the context."""
    original_publish = StoredTable._publish
    failed_paths = set()

    def publish_and_fail_once(table: StoredTable, commit) -> None:
        original_publish(table, commit)
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            stop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_publish", publish_and_fail_once)
        yield


def restart_until_done[T](job: Callable[[], T]) -> T:
    """Retry `job` after each injected failure until it succeeds. The first attempt must fail."""
    with pytest.raises(Exception, match=STOP_MESSAGE):
        job()
    while True:
        try:
            return job()
        except Exception as error:
            if STOP_MESSAGE not in str(error):
                raise


def run_with_failure_after_each_table[T](job: Callable[[], T]) -> T:
    """Retry `job` to completion, injecting a failure after the first commit to each table."""
    with stopping_after_each_table():
        return restart_until_done(job)
