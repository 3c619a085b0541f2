"""Fault injection helpers for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from meterline.sources import files


@contextmanager
def crash_after_write(number: int) -> Iterator[None]:
    """Inject a crash right after ``number`` Parquet writes and assert that the block raises it."""
    original_publish = files.publish_parquet
    published_paths = []

    def publish_then_crash(rows, path, **options):
        original_publish(rows, path, **options)
        published_paths.append(path)
        if len(published_paths) == number:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(files, "publish_parquet", publish_then_crash)
        yield
