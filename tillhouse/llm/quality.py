"""Filter out documents whose character or word distribution is atypical for their language.

Each document gets two histograms: one of character classes, and one of its language's most common
words with a final bin for all other words. Each is compared with the language's reference profile
by Jensen-Shannon distance. References are fitted on the corpus itself, or on a trusted one, and
hold the median share of each bin. All documents are used, split into three folds that keep
duplicates and near duplicates together. A common word must be frequent in every fold, and each
share is the median across folds. A duplicate cluster therefore has little effect on the
references, even if it outnumbers the other documents in its language.

A document's language is its ``lang``, unless it contains most of another language's common words
and more of those than of its own. This avoids rejecting a text for a wrong or null label. If the
resulting language has no reference, characters are compared with the pooled profile of all
languages and the word check is skipped.

Texts are never truncated. Null text is treated as empty and fails the minimum word count.
Duplicate rows get the same result, extra columns have no effect, and empty input produces empty
output.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_row, let, null_to_empty, unpack_row, split_words
from tillhouse.llm.repetition import duplicate_lines, repeated_words
from tillhouse.toolkit.scratch import materialize

# Character histogram bins, between a leading whitespace bin and a trailing catch-all bin. Each
# class is counted after the earlier ones are stripped from the text, so the most common is first.
CHARACTER_CLASSES = {
    "small or caseless letters": r"[a-z]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "symbols": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
    "digits": r"\p{N}+",
}
_SYMBOL_BIN = 1 + list(CHARACTER_CLASSES).index("symbols")

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ASSESSMENT_COLUMNS = (
    "base_failed",
    "kept",
    "language",
    "class_distance",
    "word_distance",
)

_ANY_LANGUAGE = ""
_FOLDS = 3


@dataclass(frozen=True)
class QualityRules:
    # Base rules: minimum word count, and maximum percentage of words in repeated windows.
    min_words: int = 20
    max_repeat_percent: int = 30
    # Distance thresholds, on a scale from 0 for identical histograms to 1 for disjoint ones.
    max_class_distance: float = 0.19
    max_word_distance: float = 0.27
    # Shorter texts skip the corresponding histogram check, because sampling noise dominates.
    class_guard_chars: int = 200
    word_guard_words: int = 100
    # Number of common words in the word histogram, and minimum distinct documents per reference.
    common_words: int = 12
    min_reference_docs: int = 10
    # References are embedded in the query plan, so their size is capped. Longer words go in the
    # catch-all bin, and labels outside the most frequent max_languages are treated as null.
    common_word_bytes: int = 64
    max_languages: int = 500


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference profile. Shares are None if too few documents were long enough."""

    common_words: list[str]
    class_shares: list[float] | None = None
    word_shares: list[float] | None = None


LanguageProfiles = Mapping[str, LanguageProfile]


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Assess each document against reference profiles fitted on the same corpus.

    Returns ``doc_id``, ``METRIC_COLUMNS`` and ``ASSESSMENT_COLUMNS``. A distance is null if its
    histogram check is skipped. Texts are scanned twice and never shuffled.
    """
    languages = _build_common_word_references(docs, rules)
    profiles = materialize(
        _profile_documents(_select_text_and_label(docs, "doc_id"), languages),
        "profiles",
    )
    assessed = _apply_quality_rules(
        profiles, _add_median_shares(languages, profiles, rules), rules
    )
    return assessed.select("doc_id", *METRIC_COLUMNS, *ASSESSMENT_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: LanguageProfiles | None = None,
) -> DataFrame:
    """Return the rows that pass ``rules``, with all columns. Takes one scan given ``references``."""
    references = references or fit_language_profiles(docs, rules)
    profiles = _profile_documents(
        pack_row(docs, text=null_to_empty("text"), label=_language_label()), references
    )
    return unpack_row(_apply_quality_rules(profiles, references, rules).filter("kept"))


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> LanguageProfiles:
    """Fit a reference profile per language, plus a pooled profile keyed by the empty string."""
    languages = _build_common_word_references(docs, rules)
    return _add_median_shares(
        languages,
        _profile_documents(_select_text_and_label(docs), languages, with_repeats=False),
        rules,
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two histograms.

    The histograms need not be normalised. The result is null if either is null or empty.
    """

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def normalize(counts: Column) -> Column:
        return F.transform(counts, lambda count: F.try_divide(count, array_sum(counts)))

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    divergence_terms = F.zip_with(
        normalize(first), normalize(second), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(array_sum(divergence_terms)) / 2)


def _language_label() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(_ANY_LANGUAGE))


def _select_text_and_label(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        *extra_cols,
        null_to_empty("text").alias("text"),
        _language_label().alias("label"),
    )


def _profiles_to_map(references: LanguageProfiles) -> Column:
    """Convert the references to a constant map column, which Spark parses once during planning."""
    fields = "common_words: array<string>, class_shares: array<double>, word_shares: array<double>"
    profiles_json = json.dumps(
        {name: asdict(profile) for name, profile in references.items()}
    )
    return F.from_json(F.lit(profiles_json), f"map<string, struct<{fields}>>")


def _fold(words: Column) -> Column:
    """Assign a fold from the MinHash of the word bigrams, which small edits rarely change."""
    bigram_hashes = F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
    )
    return F.pmod(F.array_min(bigram_hashes), F.lit(_FOLDS))


def _build_common_word_references(
    docs: DataFrame, rules: QualityRules
) -> LanguageProfiles:
    """Select each language's top words, ranked by their minimum document frequency across folds."""
    labelled = _select_text_and_label(docs).filter(F.col("label") != _ANY_LANGUAGE)
    doc_words = (
        labelled.select("label", split_words(F.lower("text")).alias("words"))
        .withColumn("fold", _fold(F.col("words")))
        .select("label", "fold", F.explode(F.array_distinct("words")).alias("word"))
        .filter(F.octet_length("word") <= rules.common_word_bytes)
    )
    min_doc_freq = F.least(
        *[F.count_if(F.col("fold") == fold) for fold in range(_FOLDS)]
    )
    order = F.desc("fewest"), F.desc("count"), "word"
    rank = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    top_words = (
        doc_words.groupBy("label", "word")
        .agg(min_doc_freq.alias("fewest"), F.count("*").alias("count"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
        .groupBy("label")
        .agg(F.sort_array(F.collect_list("word")), F.max("count").alias("count"))
        .orderBy(F.desc("count"), "label")
    )
    references = {
        label: LanguageProfile(words)
        for label, words, _ in top_words.take(rules.max_languages)
    }
    return {_ANY_LANGUAGE: LanguageProfile([]), **references}


def _profile_documents(
    docs: DataFrame, languages: LanguageProfiles, with_repeats: bool = True
) -> DataFrame:
    """Replace ``text`` and ``label`` with ``language``, ``fold``, histogram and metric columns.

    The columns are produced by a generator to block predicate pushdown, which would otherwise
    recompute them for every reference in a downstream filter.
    """
    profile_map = _profiles_to_map(languages)
    all_common_words = sorted(
        {word for profile in languages.values() for word in profile.common_words}
    )

    def compute_word_stats(words: Column, matches: Column) -> Column:
        def build_stats(language: Column) -> Column:
            counts = _word_counts(
                F.size(words), matches, profile_map[language]["common_words"]
            )
            return F.struct(language.alias("language"), counts.alias("word_counts"))

        return let(
            let(
                F.array_distinct(matches),
                lambda distinct: _detect_language(distinct, profile_map),
            ),
            build_stats,
        )

    def build_profile(words: Column) -> Column:
        matches = F.filter(
            F.transform(words, F.lower), lambda word: word.isin(all_common_words)
        )
        fields = [
            _fold(words).alias("fold"),
            F.size(words).cast("long").alias("n_words"),
            _char_class_counts(F.col("text"), F.concat_ws("", words)).alias(
                "class_counts"
            ),
            let(matches, lambda matched: compute_word_stats(words, matched)).alias(
                "wording"
            ),
        ]
        if with_repeats:
            fields.append(
                duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines")
            )
            fields.append(repeated_words(words).cast("long").alias("n_repeat_words"))
        return F.struct(*fields)

    profiled = docs.select(
        "*", F.inline(F.transform(F.array(split_words(F.col("text"))), build_profile))
    )
    class_counts = F.col("class_counts")
    return profiled.select(
        "*",
        "wording.*",
        (F.length("text") - class_counts[0]).cast("long").alias("word_chars"),
        class_counts[_SYMBOL_BIN].cast("long").alias("n_symbols"),
    ).drop("text", "label", "wording")


def _detect_language(matches: Column, profile_map: Column) -> Column:
    """Select a language from ``profile_map`` using a text's ``label`` and distinct common words."""

    def score_candidate(entry: Column) -> Column:
        name = entry["key"]
        common_words = entry["value"]["common_words"]
        overlap = F.size(F.array_intersect(common_words, matches))
        is_label = name == F.col("label")
        is_eligible = (
            is_label | (name == _ANY_LANGUAGE) | (2 * overlap > F.size(common_words))
        )
        return F.when(is_eligible, F.struct(overlap, is_label, name.alias("name")))

    return F.array_max(F.transform(F.map_entries(profile_map), score_candidate))["name"]


def _char_class_counts(text: Column, without_spaces: Column) -> Column:
    def count_classes(previous: Column, current: Column, patterns: list[str]) -> Column:
        if not patterns:
            tail_counts = F.array(F.length(current))
        else:
            stripped = F.regexp_replace(current, patterns[0], "")
            tail_counts = let(
                stripped, lambda rest: count_classes(current, rest, patterns[1:])
            )
        return F.concat(F.array(F.length(previous) - F.length(current)), tail_counts)

    return let(
        without_spaces,
        lambda rest: count_classes(text, rest, list(CHARACTER_CLASSES.values())),
    )


def _word_counts(n_words: Column, matches: Column, common_words: Column) -> Column:
    def append_other_bin(counts: Column) -> Column:
        return F.array_append(
            counts, F.aggregate(counts, n_words, lambda acc, count: acc - count)
        )

    common_counts = F.transform(
        common_words,
        lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
    )
    return let(common_counts, append_other_bin)


def _add_median_shares(
    languages: LanguageProfiles, profiles: DataFrame, rules: QualityRules
) -> LanguageProfiles:
    """Add bin shares to each reference, computed as the median of the per-fold medians.

    Only distinct document profiles that meet the minimum length are used.
    """
    num_bins = {"class": len(CHARACTER_CLASSES) + 2, "word": rules.common_words + 1}

    def aggregate_fold(kind: str, is_eligible: Column) -> Column:
        counts = F.when(is_eligible, F.col(f"{kind}_counts"))
        total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
        # Rounding limits each median to 10,001 distinct values, regardless of the document count.
        shares = [
            F.round(F.try_divide(F.get(counts, i), total), 4)
            for i in range(num_bins[kind])
        ]
        medians = F.array(*map(F.median, shares))
        return F.struct(
            medians.alias("shares"), F.count_if(is_eligible).alias("docs")
        ).alias(kind)

    def combine_folds(kind: str) -> Column:
        medians = F.array(
            *[F.median(F.col(kind)["shares"][i]) for i in range(num_bins[kind])]
        )
        has_min_docs = F.sum(F.col(kind)["docs"]) >= rules.min_reference_docs
        return F.when(has_min_docs, F.array_compact(medians))

    distinct_profiles = profiles.select(
        "language", "fold", "n_words", "word_chars", "class_counts", "word_counts"
    ).distinct()
    language_and_pooled = F.explode(
        F.array_distinct(F.array("language", F.lit(_ANY_LANGUAGE)))
    )
    class_eligible, word_eligible = _min_length_checks(rules)
    word_eligible &= F.col("language") != _ANY_LANGUAGE
    shares = (
        distinct_profiles.withColumn("language", language_and_pooled)
        .groupBy("language", "fold")
        .agg(
            aggregate_fold("class", class_eligible),
            aggregate_fold("word", word_eligible),
        )
        .groupBy("language")
        .agg(combine_folds("class"), combine_folds("word"))
    )
    shares_by_language = {
        name: (class_shares, word_shares)
        for name, class_shares, word_shares in shares.collect()
    }
    pooled_shares, _ = shares_by_language.get(_ANY_LANGUAGE, (None, None))
    references = {}
    for name, profile in languages.items():
        class_shares, word_shares = shares_by_language.get(name, (None, None))
        references[name] = replace(
            profile, class_shares=class_shares or pooled_shares, word_shares=word_shares
        )
    return references


def _min_length_checks(rules: QualityRules) -> tuple[Column, Column]:
    has_min_chars = F.col("word_chars") >= rules.class_guard_chars
    return has_min_chars, F.col("n_words") >= rules.word_guard_words


def _apply_quality_rules(
    profiles: DataFrame, references: LanguageProfiles, rules: QualityRules
) -> DataFrame:
    def compute_distance(kind: str, is_eligible: Column) -> Column:
        expected = _profiles_to_map(references)[F.col("language")][f"{kind}_shares"]
        return F.when(
            is_eligible, jensen_shannon_distance(F.col(f"{kind}_counts"), expected)
        )

    class_eligible, word_eligible = _min_length_checks(rules)
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    scored = profiles.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "class_distance": compute_distance("class", class_eligible),
            "word_distance": compute_distance("word", word_eligible),
        }
    )
    is_outlier = (F.col("class_distance") > rules.max_class_distance) | (
        F.col("word_distance") > rules.max_word_distance
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    )
