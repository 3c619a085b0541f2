"""Process a corpus in several passes to reduce peak shuffle disk usage."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from meterline.llm.ngrams.blocks import SHUFFLE_CLEANUP_CONF
from meterline.session import session_defaults

# Each document is processed in exactly one pass, so this does not affect counts or scores.
PASSES = 3


def run_in_passes(
    docs_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    num_passes: int,
    output_dir: str,
) -> DataFrame:
    """Apply ``transform`` to one hash bucket of documents at a time, writing to ``output_dir``.

    ``transform`` must process each ``doc_id`` independently. Null IDs are included, and each pass
    releases its shuffle files once its output is written.
    """
    spark = docs_df.sparkSession
    bucket = pmod(xxhash64("doc_id"), lit(num_passes))
    paths = [f"{output_dir}/pass-{pass_index}" for pass_index in range(num_passes)]
    for pass_index, path in enumerate(paths):
        result_df = transform(docs_df.filter(bucket == pass_index))
        with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
            result_df.write.parquet(path, compression="zstd")
    return spark.read.schema(result_df.schema).parquet(*paths)
