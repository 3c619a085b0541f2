"""Measure the shuffle disk usage of the test suite's SparkContext."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession


def peak_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the peak observed total size of new shuffle files, in bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))
    done = Event()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        with suppress(FileNotFoundError):
            return file.stat().st_size
        return 0

    def poll_peak_bytes(existing_files: set[Path]) -> int:
        peak, finished = 0, False
        while not finished:
            finished = done.wait(0.05)
            peak = max(
                peak, sum(map(get_file_size, list_shuffle_files() - existing_files))
            )
        return peak

    with ThreadPoolExecutor(1) as pool:
        peak_future = pool.submit(poll_peak_bytes, list_shuffle_files())
        try:
            action()
        finally:
            done.set()
        return peak_future.result()
