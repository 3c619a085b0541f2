"""Corpus table readers and column helpers shared by all operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from meterline.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0, 1 or null) for a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, selected by row hash so the result is reproducible."""
    row_hash = xxhash64(*df.columns)
    # The final step of a limit runs in a single task, so prefilter to slightly more than max_rows.
    fraction = (1.1 * max_rows + 1000) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with null as an empty string and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and once per element inside a
    higher-order array function, which is quadratic in the text length.
    """
    return transform(array(value), body)[0]


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def hash_shingles(words: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash for each shingle of ``shingle_size`` words, in order.

    A non-empty input with fewer words yields one short shingle.
    """

    def combine_hashes(word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_size, lit(0)))
        shingle_hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(word_hashes, start + i) for i in range(shingle_size))
            ),
        )
        return when(size(word_hashes) > 0, shingle_hashes).otherwise(array())

    return let(transform(words, lambda word: xxhash64(word)), combine_hashes)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.fieldNames()
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
