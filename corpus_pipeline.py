"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return the ``documents`` columns and drop any others. ``run`` materializes each stage's output to
shared storage and reads it back, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, treats null text as empty and a null id or source
as a regular value, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    crc32,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    zeroifnull,
)

from meterline.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from meterline.llm.mixing import interleave, build_schedule
from meterline.llm.packing import pack_documents
from meterline.llm.pii.detector import redact_pii
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.toxicity import drop_toxic, train_toxicity
from meterline.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    model = train_toxicity(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Also removes exact duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", zeroifnull(length("text")).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the large sources and interleave the remaining rows by the mixing schedule.

    Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return interleave(docs, build_schedule(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, in the storage order written by the mixing stage.

    Spark reads files by size rather than by name, so rows are ordered by file and position first.
    """
    sort_keys = [
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return pack_documents(docs, sort_keys).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the packed sequence segments."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
