"""Sets of integer ids stored as bitmaps of 64-bit words.

Bit ``b`` of word ``w`` represents the id ``64 * w + b``. Ids are sequential, so packing them into
words deduplicates them and reduces the row count by up to 64 times before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

from meterline.operators.ordered import with_previous
from meterline.session import get_shuffle_partitions


def build_id_bitmaps(rows: DataFrame, id_col: str, **predicates: str) -> DataFrame:
    """Return one row per ``word``, with a bitmap of the ids matching each named SQL predicate."""
    bit_mask = f"shiftleft(1L, INT({id_col} & 63))"
    return (
        rows.filter(col(id_col).isNotNull())
        .groupBy(shiftright(id_col, 6).alias("word"))
        .agg(
            *(
                expr(f"bit_or(IF({predicate}, {bit_mask}, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
    )


def build_range_bitmaps(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row's id range, which must be of bounded length, into ``word`` and ``bits``."""
    # Spark sizes tasks by their input, which here is far smaller than their output.
    repartitioned = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), start_col
    )
    words = repartitioned.withColumn(
        "word", expr(f"explode(sequence({start_col} >> 6, {end_col} >> 6))")
    )
    start_mask = f"shiftleft(-1L, INT(greatest({start_col} - word * 64, 0)))"
    end_mask = f"shiftrightunsigned(-1L, INT(greatest(word * 64 + 63 - {end_col}, 0)))"
    return words.withColumn("bits", expr(f"{start_mask} & {end_mask}"))


def find_id_gaps(rows: DataFrame, id_col: str) -> DataFrame:
    """Return the ``gap_start`` and ``gap_end`` of each range missing between the ids in ``id_col``.

    A run of consecutive ids starts at a set bit whose lower neighbour is unset, and ends at one
    whose upper neighbour is unset. Each run start is paired with the previous run end, which for
    the first run in a word is the highest id (``top``) of the previous word.
    """

    def bitmap_to_ids_sql(bits: str) -> str:
        return f"transform(filter(sequence(0, 63), b -> getbit({bits}, b) = 1), b -> word * 64 + b)"

    max_id = expr("word * 64 + (length(bin(bits)) - 1)")
    words = build_id_bitmaps(rows, id_col, bits="true").withColumn("top", max_id)
    runs = with_previous(words, [], ["word"], ["top"]).selectExpr(
        f"{bitmap_to_ids_sql('bits & ~(bits << 1)')} AS run_start",
        f"array_prepend({bitmap_to_ids_sql('bits & ~(bits >>> 1)')}, previous_top) AS previous_end",
    )
    return (
        runs.selectExpr(
            "inline(slice(arrays_zip(previous_end, run_start), 1, size(run_start)))"
        )
        .filter("previous_end + 1 < run_start")
        .selectExpr("previous_end + 1 AS gap_start", "run_start - 1 AS gap_end")
    )
