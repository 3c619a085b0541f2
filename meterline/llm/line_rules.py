"""Line-level text cleaning, using only built-in Spark functions.

Web text mixes prose with menus, banners and other noise. Filtering whole documents would either
keep the noise or drop the surrounding prose, so lines that fail a rule are removed first. A
document is rejected only if it loses too much text, or was already too short or repetitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from meterline.llm.corpus import (
    WORD,
    let,
    text_or_empty,
    hash_shingles,
    with_struct_fields,
    extract_words,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MAX_REMOVED_SHARE = 0.4

# Phrases from consent banners, footers and placeholders, in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "accept all cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "verwendet cookies",
    "tous droits réservés",
    "utilise des cookies",
    "todos los derechos reservados",
    "utiliza cookies",
)
# Link and button labels that appear alone on a line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "contact us",
    "about us",
    "(log|sign) ?(in|out|up)",
    "read more",
    "share this",
    "(next|previous) (page|post|article)",
    "back to top",
    "skip to (main )?content",
)
RULES = ("boilerplate", "navigation", "symbols", "exclamations", "unpunctuated")

# Longer lines containing a boilerplate phrase are assumed to be prose about that topic.
_MAX_BOILERPLATE_CHARS = 200
_WORDS_PER_MENU_ITEM = 4
_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|»›•·]| > "
_SENTENCE_END = r"[.!?…][\"'”’»)\]]*(\s|$)|[。！？؟।]"


def failed_rule(line: Column) -> Column:
    """Return the first of ``RULES`` that a line fails, or null. Lines without words pass.

    - ``boilerplate``: the line is short and contains a banner or footer phrase.
    - ``navigation``: the line is a menu label, or three or more short, delimited items.
    - ``symbols``: more than 20% of its characters are in ``#*$%&|<>``.
    - ``exclamations``: multiple runs such as ``!!`` or ``?!`` follow over a third of its words.
    - ``unpunctuated``: it contains no sentence ending. A paragraph that is merely truncated passes.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def is_dense(pattern: str, words_per_match: int) -> Column:
        return let(
            count_matches(pattern),
            lambda n: (n >= 2) & (count_matches(WORD) < n * words_per_match),
        )

    is_short = length(line) <= _MAX_BOILERPLATE_CHARS
    is_label = is_short & line.rlike(rf"(?iu)^\W*({'|'.join(MENU_LABELS)})[^\w.!?]*$")
    conditions = (
        is_short & line.rlike(rf"(?iu)\b({'|'.join(BOILERPLATE_PHRASES)})"),
        is_label | is_dense(_MENU_SEPARATOR, _WORDS_PER_MENU_ITEM + 1),
        count_matches(_SYMBOL) > length(line) / 5,
        is_dense(r"[!?]{2,}", 3),
        ~line.rlike(_SENTENCE_END) & line.rlike(WORD),
    )
    return coalesce(
        *(when(condition, name) for name, condition in zip(RULES, conditions))
    )


def clean_lines(text: Column) -> Column:
    """Return a struct of ``cleaned_text``, per-rule ``removed_lines`` counts and ``removed_share``.

    ``removed_share`` is the fraction of characters removed, or 0 for empty text.
    """

    def summarize(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return size(F.filter(lines, lambda line: line["rule"] == rule)).alias(rule)

        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        return let(
            array_join(valid_lines["line"], "\n"),
            lambda cleaned: struct(
                cleaned.alias("cleaned_text"),
                struct(*map(count_failures, RULES)).alias("removed_lines"),
                zeroifnull(1 - try_divide(length(cleaned), length(text))).alias(
                    "removed_share"
                ),
            ),
        )

    labeled_lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("line"), failed_rule(line).alias("rule")),
    )
    return let(labeled_lines, summarize)


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts computed over the full text.

    ``n_words`` and ``word_chars`` count words and their characters. ``n_symbols`` counts characters
    in ``#*$%&|<>``. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                hash_shingles(words, REPEAT_WINDOW), _count_words_in_repeated_windows
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(extract_words(text), compute_counts)


def clean_documents(
    docs: DataFrame, max_removed_share: float = MAX_REMOVED_SHARE
) -> DataFrame:
    """Add the fields of ``text_statistics`` and ``clean_lines``, plus two filter flags.

    ``base_failed`` flags texts with fewer than ten words, or with more than 20% of their words in
    repeated 5-grams. ``kept`` flags the remaining texts if line removal drops at most
    ``max_removed_share`` of their characters.

    No shuffle occurs, and the cost per text is O(n log n) in its length. Null text is treated as
    empty and therefore fails. Duplicate rows are preserved and get identical results. Empty input
    gives empty output, and existing columns with the same name as an added column are overwritten.
    """
    text = text_or_empty()
    with_stats = with_struct_fields(
        with_struct_fields(docs, text_statistics(text)), clean_lines(text)
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    is_kept = ~base_failed & (col("removed_share") <= max_removed_share)
    return with_stats.withColumns({"base_failed": base_failed, "kept": is_kept})


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Sort by hash to find duplicate windows, then sweep their starts to count covered words."""

    def find_repeated_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(windows, index + step)["hash"] for step in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    total = let(let(sort_array(windows), find_repeated_starts), count_covered_words)
    return when(_count_duplicates(hashes) > 0, total).otherwise(0)
