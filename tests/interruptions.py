"""Fault injection helpers that fail a job after it writes data, just before or after the commit."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

import pytest

from installcast.sources.versioned import CommitLog
from installcast.streaming.runtime import write_batch


@contextmanager
def stopped_at_commit(
    number: int = 0, after_recording: bool = False, entry: str | None = None
) -> Iterator[None]:
    """Inject and expect a failure at commit `number` (zero-based), or at the commit log entry named `entry`."""
    original_record = CommitLog.record
    counter = itertools.count()

    def record_or_fail(commit_log: CommitLog, name: str) -> None:
        should_fail = name == entry if entry else next(counter) == number
        if after_recording or not should_fail:
            original_record(commit_log, name)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(CommitLog, "record", record_or_fail)
        yield


@contextmanager
def stopped_after_writing_batch(job: ModuleType) -> Iterator[None]:
    """Inject and expect a failure after the `job` module writes a micro-batch, so Spark replays it on restart."""

    def write_and_fail(*args) -> None:
        write_batch(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job, "write_batch", write_and_fail)
        yield
