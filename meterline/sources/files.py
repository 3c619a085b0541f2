"""Directory and small-file utilities for any Hadoop-compatible file system.

Like Structured Streaming checkpoints, publishing relies on an atomic rename.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import date, datetime, timezone

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession

from meterline.errors import JobError

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.{class_name}")


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = _get_hadoop_class(spark, "Path")(path)
    return location.getFileSystem(_get_hadoop_conf(spark)), location


def _hidden_sibling_path(path: str, prefix: str = "_staging") -> str:
    """Return a unique sibling of ``path``. Spark readers skip names starting with ``_`` or ``.``."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = _get_fs_and_path(spark, path)
    return file_system.exists(location)


def require_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise if ``output`` equals, contains or is inside an input, which an overwrite would damage."""

    def qualify_path(path: str) -> str:
        file_system, location = _get_fs_and_path(spark, path)
        return file_system.makeQualified(location).toString().rstrip("/") + "/"

    output_uri = qualify_path(output)
    for input_uri in map(qualify_path, inputs):
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise JobError(f"the output {output_uri} overlaps the input {input_uri}")


def require_only_part_files(spark: SparkSession, output: str) -> None:
    """Raise if ``output`` contains anything other than Spark part files and hidden marker files."""
    for name in list_names(spark, output):
        if not name.startswith(("part-", "_", ".")):
            raise JobError(
                f"{output} is not a table that may be replaced: it holds {name}"
            )


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, location = _get_fs_and_path(spark, path)
    file_system.mkdirs(location)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths matching a glob. Only wildcards trigger a directory listing."""
    file_system, glob_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or an empty list if it is missing."""
    return sorted(
        path.rpartition("/")[2] for path in find(spark, f"{folder}/{pattern}")
    )


def get_last_entry_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name ``list_names`` would return, without fetching the rest from the JVM."""
    file_system, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    statuses = file_system.globStatus(glob_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, location = _get_fs_and_path(spark, path)
    if not file_system.exists(location):
        return None
    with closing(file_system.open(location)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers see either the old or the new contents."""
    file_system, location = _get_fs_and_path(spark, path)
    hadoop_conf = _get_hadoop_conf(spark)
    if not hadoop_conf.get(
        f"fs.AbstractFileSystem.{file_system.getUri().getScheme()}.impl"
    ):
        # Stores without an AbstractFileSystem cannot rename over an existing file, but their
        # uploads only become visible once complete.
        _write_bytes(spark, file_system, location, text.encode())
        return
    _, staging_location = _get_fs_and_path(spark, _hidden_sibling_path(path))
    _write_bytes(spark, file_system, staging_location, text.encode())
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), hadoop_conf
    )
    file_context.rename(staging_location, location, options)


def _write_bytes(
    spark: SparkSession, file_system: JavaObject, location: JavaObject, content: bytes
) -> None:
    # Skip the checksum sidecar file, which would make a local file unreadable after a manual edit.
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        f"{_HADOOP_FS_PACKAGE}.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    with closing(file_system.create(location)) as stream:
        stream.write(bytearray(content))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent`` and delete it on exit."""
    path = f"{parent}/_temporary-{uuid.uuid4().hex}"
    file_system, location = _get_fs_and_path(spark, path)
    file_system.mkdirs(location)
    try:
        yield path
    finally:
        file_system.delete(location, True)


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory that is renamed to ``path`` only if the block succeeds.

    Never overwrites ``path``. A failed attempt leaves its staging directory, which readers ignore.
    """
    file_system, location = _get_fs_and_path(spark, path)
    if file_system.exists(location):
        raise JobError(f"{path} exists already")
    staging_path = _hidden_sibling_path(path)
    yield staging_path
    if file_system.exists(location) or not file_system.rename(
        _get_fs_and_path(spark, staging_path)[1], location
    ):
        raise JobError(
            f"could not publish {path}; is another job writing to the same table?"
        )


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Like ``staged_folder``, but replace an existing ``path`` if the block succeeds.

    The previous directory is kept as a hidden sibling backup named ``.former-<name>-<id>``.
    """
    staging_path = _hidden_sibling_path(path)
    yield staging_path
    file_system, location = _get_fs_and_path(spark, path)
    _, backup_location = _get_fs_and_path(
        spark, _hidden_sibling_path(path, f".former-{location.getName()}")
    )
    if file_system.exists(location) and not file_system.rename(
        location, backup_location
    ):
        raise JobError(f"could not move {path} aside")
    if not file_system.rename(_get_fs_and_path(spark, staging_path)[1], location):
        file_system.rename(backup_location, location)
        raise JobError(
            f"could not publish {path}; is another job writing to the same table?"
        )


def publish_parquet(
    rows: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    **options: str | int,
) -> None:
    """Atomically write ``rows`` to a new directory as Snappy-compressed Parquet."""
    with staged_folder(rows.sparkSession, path) as staging_path:
        writer = rows.write.options(compression="snappy", **options)
        writer.parquet(staging_path, partitionBy=partition_by)


def append_idempotent(rows: DataFrame, folder: str, load_id: str) -> str:
    """Append ``rows`` to ``folder`` as partition ``landed=<today>/load=<load_id>``; return its path.

    If the load already exists under any date, including one that has been compacted, nothing is
    written, so retries are safe. If ``folder`` contains undated ``load=`` partitions, the new load
    is also written without a date partition.
    """
    spark = rows.sparkSession
    load_partition = f"load={load_id}"
    if existing_paths := find(spark, f"{folder}/*landed=*/{load_partition}"):
        return existing_paths[0]
    date_prefix = (
        "" if get_last_entry_name(spark, folder, "load=*") else f"landed={today()}/"
    )
    path = f"{folder}/{date_prefix}{load_partition}"
    if not exists(spark, path):
        publish_parquet(rows, path)
    return path


def today() -> date:
    return datetime.now(timezone.utc).date()
