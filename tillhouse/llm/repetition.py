"""Column expressions that measure repetition within a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.columns import WHITESPACE_CHARS, let

REPEAT_WINDOW = 8


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(non_blank, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    Each n-gram's hash and start offset are packed into one integer, so sorting groups equal n-grams
    together. Hashes only identify candidates; matches are confirmed by comparing the words.
    """
    num_ngrams = F.size(words) - REPEAT_WINDOW + 1

    def pack_entry(ngram_hash: Column, start: Column) -> Column:
        unsigned_hash = F.shiftrightunsigned(ngram_hash, 2)
        return unsigned_hash - unsigned_hash % num_ngrams + start

    def ngram_at(entry: Column) -> Column:
        return F.slice(words, (entry % num_ngrams + 1).cast("int"), REPEAT_WINDOW)

    def find_repeated_starts(entries: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            def is_candidate(other: Column) -> Column:
                return F.abs(entry - other) < num_ngrams

            def is_duplicate(other: Column) -> Column:
                return (
                    is_candidate(other)
                    & (entry != other)
                    & (ngram_at(entry) == ngram_at(other))
                )

            before = F.get(entries, i - 1)
            after = F.get(entries, i + 1)
            has_match = (
                is_duplicate(before)
                | is_duplicate(after)
                | F.exists(entries, is_duplicate)
            )
            return F.when(
                is_candidate(before) | is_candidate(after), has_match
            ).otherwise(False)

        return F.sort_array(
            F.transform(F.filter(entries, is_repeated), lambda x: x % num_ngrams)
        )

    def count_covered(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def count_repeated(hashes: Column) -> Column:
        starts = let(
            F.sort_array(F.transform(hashes, pack_entry)), find_repeated_starts
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < num_ngrams, let(starts, count_covered)
        ).otherwise(0)

    hashes = F.slice(_window_hashes(words, REPEAT_WINDOW), 1, num_ngrams)
    return F.when(num_ngrams > 1, let(hashes, count_repeated)).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the window of ``width`` words starting at each position.

    Each hash combines those of the window's two halves, so ``width`` must be a power of two.
    """
    if width == 1:
        return words
    half = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        return F.transform(
            half_hashes, lambda h, i: F.xxhash64(h, F.get(half_hashes, i + half))
        )

    return let(_window_hashes(words, half), combine_halves)
