"""Text statistics (counts and ratios) as Spark column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each count is computed from the text column and its array of words.
COUNTS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _matches(text, r"[#*$%&|<>]"),
    "n_dup_lines": lambda text, words: _evaluate_once(
        _non_blank_lines(text), _count_duplicates
    ),
    "n_repeat_words": lambda text, words: _words_in_repeated_windows(words),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_capitals": lambda text, words: _matches(text, r"\p{Lu}"),
    "n_marks": lambda text, words: _matches(text, r"\p{Punct}"),
    "n_sentences": lambda text, words: _matches(text, r"[.!?](?!\S)"),
    "n_distinct_words": lambda text, words: size(array_distinct(words)),
    "n_short_words": lambda text, words: size(
        F.filter(words, lambda word: length(word) <= 3)
    ),
}

# Each ratio's numerator and denominator. A mark is an ASCII punctuation character or symbol.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
}


def compute_text_counts(df: DataFrame, ratio_names: Iterable[str]) -> DataFrame:
    """Replace ``text`` with the counts needed for the named ratios. Null text gives all zeros.

    Words are delimited by ASCII whitespace and lines by line feeds; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once. Each row is processed independently, in
    O(n log n) time for a text of length n.
    """
    required_counts = {
        count_name for name in ratio_names for count_name in RATIOS[name]
    }
    text = coalesce("text", lit(""))

    def build_counts(words: Column) -> Column:
        return struct(
            *(
                count_func(text, words).cast("long").alias(name)
                for name, count_func in COUNTS.items()
                if name in required_counts
            )
        )

    # Use a generator so that the counts are computed once, regardless of downstream filters.
    counts = inline_outer(
        transform(array(regexp_extract_all(text, lit(_WORD_PATTERN), 0)), build_counts)
    )
    return df.select("*", counts).drop("text")


def ratio(name: str) -> Column:
    """Compute the named ratio from ``compute_text_counts`` columns; 0 if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(denominator, lit(1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` without Spark re-evaluating ``value`` for each array element."""
    return transform(array(value), func)[0]


def _matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by 64-bit hash to make duplicates adjacent."""

    def hash_trigram(word: Column, start: Column) -> Column:
        key = xxhash64(word, words[start + 1], words[start + 2])
        return struct(key.alias("key"), start.alias("start"))

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram["key"] == get(sorted_trigrams, i - 1)["key"])
            | (trigram["key"] == get(sorted_trigrams, i + 1)["key"]),
        )

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram
    )
    starts = _evaluate_once(sort_array(trigrams), find_duplicates)["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))
