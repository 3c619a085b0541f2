"""Document fingerprints as bottom-k sketches, using only built-in Spark functions.

A sketch holds the ``size`` smallest distinct hashes of a text's word shingles, in ascending order
(Broder, "On the resemblance and containment of documents", 1997). The hashes are a uniform sample
that is consistent across texts, so two sketches estimate the overlap of two shingle sets, and hash
density estimates a set's cardinality. With fewer than ``size`` shingles, all results are exact.

Sketches can be compared or merged only if they were built with the same ``size`` and ``width``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from meterline.llm.corpus import (
    let,
    text_or_empty,
    hash_shingles,
    with_struct_fields,
    extract_words,
)
from meterline.operators.ranking import top_n_per_key

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def compute_sketch(
    text: Column, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text, ignoring differences in case and whitespace.

    A text with fewer than ``width`` words is one shingle. A null or wordless text has no shingles.
    """
    words = extract_words(lower(coalesce(text, lit(""))))
    return _bottom_k(hash_shingles(words, width), size)


def merge_sketches(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets.

    If two chunks of a text overlap by ``width - 1`` words, this equals the sketch of the full text.
    """
    return _bottom_k(concat(left, right), size)


def estimate_jaccard(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""

    def jaccard(count_in_range: Callable[[Column], Column]) -> Column:
        n_common = F.size(array_intersect(left, right))
        return coalesce(
            try_divide(n_common, count_in_range(array_union(left, right))), lit(1.0)
        )

    return _estimate_over_common_range(left, right, size, jaccard)


def estimate_containment(
    part: Column, whole: Column, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``.

    Returns 1 if ``part`` has no shingles. Returns null if ``part`` is so much smaller than
    ``whole`` that none of its hashes fall in the range covered by the sketch of ``whole``.
    """

    def containment(count_in_range: Callable[[Column], Column]) -> Column:
        n_common = F.size(array_intersect(part, whole))
        return when(F.size(part) == 0, 1.0).otherwise(
            try_divide(n_common, count_in_range(part))
        )

    return _estimate_over_common_range(part, whole, size, containment)


def estimate_distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count (unbiased, with relative error near 1 / sqrt(size))."""
    range_fraction = get(sketch, size - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(size - 1), range_fraction), F.size(sketch).cast("double")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_hashes, ""))


def fingerprint_documents(
    docs: DataFrame, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and estimated ``distinct_shingles`` columns, without a shuffle.

    Null and empty texts get an empty sketch and a count of 0. Duplicate rows are preserved and get
    identical sketches. Empty input gives empty output. Existing columns with these two names are
    overwritten.
    """

    def build_fingerprint(sketch: Column) -> Column:
        count = estimate_distinct_shingles(sketch, size)
        return struct(sketch.alias("sketch"), count.alias("distinct_shingles"))

    return with_struct_fields(
        docs, let(compute_sketch(text_or_empty(), size, width), build_fingerprint)
    )


def merge_by_key(
    df: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge to one ``sketch`` per ``keys`` group, such as a document's chunks or a whole source.

    Each task sends at most ``size`` hashes per group to the final stage, regardless of group size.
    Null keys are grouped like any other value, and a null sketch is treated as empty.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    bottom_k = top_n_per_key(
        hashes.distinct(), ["key"], [asc_nulls_last("hash")], size, "rank"
    )
    sketches = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return sketches.select("key.*", "sketch")


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, size)


def _estimate_over_common_range(
    left: Column,
    right: Column,
    size: int,
    estimator: Callable[[Callable[[Column], Column]], Column],
) -> Column:
    """Call ``estimator`` with a function counting hashes in the range both sketches fully cover."""
    upper_bound = least(get(left, size - 1), get(right, size - 1), lit(2**63 - 1))
    return let(
        upper_bound,
        lambda bound: estimator(
            lambda hashes: F.size(F.filter(hashes, lambda h: h <= bound))
        ),
    )
