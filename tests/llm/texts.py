"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÉCOLE İstanbul straße 😀 no break \x00 \x1c sep",
    "same same same same same same same same same same same same",
    "\n\nline\n\nline\r\n",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score spans sketch kept key row rows size count rank hash slot offset block bucket license "
    "fingerprint component perplexity n_words range part shard lot toxic odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of nonsense words with a long-tailed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )

    separators = rng.choices([" ", ". ", ".\n"], [40, 4, 1], k=num_words)
    return (
        "".join(generate_word() + separator for separator in separators).rstrip(". \n")
        + "."
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame. IDs default to 0, 1, ... and unspecified columns are null."""
    values = {name: [None] * len(texts) for name in SCHEMA.names}
    values |= {
        "doc_id": list(range(len(texts)) if ids is None else ids),
        "text": texts,
        **columns,
    }
    return spark.createDataFrame(pa.table(values, SCHEMA))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native_plan(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|InArrow", get_physical_plan(df))
