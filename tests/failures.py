"""Fault injection helpers for failing a job at a chosen step."""

from contextlib import contextmanager
from itertools import count

import pyarrow.parquet as pq
import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping(owner, method, at_call=1, after=False):
    """Inject a failure before or after the nth call to a method, and assert the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != at_call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


def list_data_files(folder):
    """List the Parquet files under a folder recursively. Every write uses new file names."""
    return set(folder.rglob("part-*.parquet"))


@contextmanager
def writing_at_most(rows, folder):
    """Assert that the block writes between one and `rows` rows to new files under `folder`."""
    existing_files = list_data_files(folder)
    yield
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(folder) - existing_files
        )
        <= rows
    )
