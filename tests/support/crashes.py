"""Fault injection helpers for crashing jobs at specific points."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

CRASH_MESSAGE = "Crash planned by the test"


@contextmanager
def crash_in(owner, method, when=lambda *args, **kwargs: True, after=False):
    """Inject a failure at the first ``owner.method`` call matching ``when`` and expect the block to raise."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(CRASH_MESSAGE)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        yield


@contextmanager
def failing_tasks(attempts_for):
    """Make Parquet write tasks fail after writing their first batch of rows.

    ``attempts_for(path)`` returns the number of attempts of each task that should fail.
    """
    original = DataFrameWriter.parquet

    def write(writer, path, **options):
        if not (failing_attempts := attempts_for(path)):
            return original(writer, path, **options)

        def fail_after_first_batch(batches):
            for batch in batches:
                yield batch
                if TaskContext.get().attemptNumber() < failing_attempts:
                    raise RuntimeError(CRASH_MESSAGE)

        return original(
            writer._df.mapInArrow(fail_after_first_batch, writer._df.schema).write,
            path,
            **options,
        )

    with mock.patch.object(DataFrameWriter, "parquet", write):
        yield


def match_journal(name):
    """Return a ``when`` predicate that matches the journal whose path ends with ``name``."""
    return lambda journal, *args: journal.path.endswith(name)
