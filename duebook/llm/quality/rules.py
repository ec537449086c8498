"""Text quality measures and the filter rules based on them, all implemented as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NGRAM_SIZE = 5


@dataclass(frozen=True, eq=False)
class Measure:
    """A per-text value that ``compute`` derives from the dependencies listed in ``needs``.

    A rule is a boolean measure that is true for the texts it rejects. Measure names must be unique.
    """

    name: str
    needs: tuple[Measure, ...]
    compute: Callable[..., Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` exactly once regardless of where or how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams, compared by 64-bit hash (collision odds: 1 in 30 million at a million words)."""
    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    hashes = F.transform(
        starts,
        lambda i: F.xxhash64(
            words[i], *[words[i + offset] for offset in range(1, _NGRAM_SIZE)]
        ),
    )

    def count_words(ngram_hashes: Column) -> Column:
        has_repeats = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(
            has_repeats,
            _let(_repeated_ngram_starts(ngram_hashes), _count_covered_words),
        ).otherwise(0)

    return F.when(F.size(words) > _NGRAM_SIZE, _let(hashes, count_words)).otherwise(0)


def _repeated_ngram_starts(ngram_hashes: Column) -> Column:
    """Return the sorted start indices of repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    indexed_ngrams = F.transform(
        ngram_hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    return _let(F.sort_array(indexed_ngrams), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_doubled_words(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _regex_count_measure(name: str, pattern: str) -> Measure:
    return Measure(name, (TEXT,), lambda text: F.regexp_count(text, F.lit(pattern)))


def max_percent_rule(
    name: str, numerator: Measure, denominator: Measure, percent: int
) -> Measure:
    """Build a rule that rejects a text when ``numerator`` exceeds the given ``percent`` of ``denominator``."""
    return Measure(
        name,
        (numerator, denominator),
        lambda n, total: 100 * n.cast("bigint") > percent * total.cast("bigint"),
    )


# The input text, with null replaced by an empty string.
TEXT = Measure("text", (), lambda: F.coalesce(F.col("text"), F.lit("")))
# Words are delimited by whitespace: spaces, tabs, line breaks and form feeds.
WORDS = Measure(
    "words", (TEXT,), lambda text: F.regexp_extract_all(text, F.lit(r"\S+"), 0)
)
N_WORDS = Measure("n_words", (WORDS,), F.size)
TEXT_CHARS = Measure("text_chars", (TEXT,), F.length)
WORD_CHARS = Measure(
    "word_chars", (WORDS,), lambda words: F.length(F.array_join(words, ""))
)
N_SYMBOLS = _regex_count_measure("n_symbols", "[#*$%&|<>]")
N_CAPITALS = _regex_count_measure("n_capitals", r"\p{Lu}")
N_DIGITS = _regex_count_measure("n_digits", r"\d")
# Number of non-blank lines that duplicate an earlier line.
N_DUP_LINES = Measure("n_dup_lines", (TEXT,), _count_duplicate_lines)
# Number of words covered by any repeated 5-gram, including its first occurrence.
N_REPEAT_WORDS = Measure("n_repeat_words", (WORDS,), _count_words_in_repeated_ngrams)
# Number of words identical to the preceding word.
N_DOUBLED_WORDS = Measure("n_doubled_words", (WORDS,), _count_doubled_words)

TOO_FEW_WORDS = Measure("too_few_words", (N_WORDS,), lambda words: words < 10)
REPEATED_PASSAGES = max_percent_rule("repeated_passages", N_REPEAT_WORDS, N_WORDS, 20)

RULES = (
    TOO_FEW_WORDS,
    REPEATED_PASSAGES,
    Measure(
        "repeated_lines",
        (N_DUP_LINES, N_WORDS),
        lambda lines, words: (lines > 2) & (lines > words / 10),
    ),
    max_percent_rule("doubled_words", N_DOUBLED_WORDS, N_WORDS, 30),
    max_percent_rule("symbols", N_SYMBOLS, TEXT_CHARS, 5),
    max_percent_rule("capitals", N_CAPITALS, TEXT_CHARS, 35),
    max_percent_rule("digits", N_DIGITS, TEXT_CHARS, 50),
    Measure(
        "odd_word_length",
        (WORD_CHARS, N_WORDS),
        lambda chars, words: (chars / 2 < words) | (chars / 15 > words),
    ),
)
