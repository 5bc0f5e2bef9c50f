"""Fault injection helpers that simulate a node failure partway through a job."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pytest
from pyspark.sql import DataFrameWriter

from railtempo.storage.files import HadoopFileSystem
from railtempo.storage.lake import Lake

Result = TypeVar("Result")
INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_after(lake: Lake, writes: int, within: str = "") -> Iterator[None]:
    """Raise once `writes` writes under the lake path prefix `within` have completed, and after each subsequent one."""
    write_counter = itertools.count(1)

    def inject_failure(write: Callable) -> Callable:
        def write_then_fail(self: object, path: str, *args: object) -> None:
            write(self, path, *args)
            if (
                path.startswith(f"{lake.root}/{within}")
                and next(write_counter) >= writes
            ):
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", inject_failure(DataFrameWriter.parquet)
        )
        patch.setattr(
            HadoopFileSystem,
            "publish_text",
            inject_failure(HadoopFileSystem.publish_text),
        )
        yield


def run_with_injected_failures(
    lake: Lake, job: Callable[[], Result], stride: int = 1
) -> Result:
    """Retry a job until it succeeds, injecting the failure `stride` writes later on each attempt."""
    for writes in itertools.count(stride, stride):
        try:
            with stopping_after(lake, writes):
                result = job()
        except Exception as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
        else:
            assert writes > stride, "the job was never stopped"
            return result
