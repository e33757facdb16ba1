"""Quality rules: reject documents that are short, repetitive or outliers for their language.

Each document has two histograms: character counts by class, and word counts over the language's
most common words, with one bin for all others. Each is compared with the language's reference
distribution by Jensen-Shannon distance. The first detects symbol noise and excessive
capitalisation, and the second detects keyword lists.

Everything runs in the JVM. Texts are shuffled only if their duplicate counts or the references are
too large to broadcast.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    find_in_set,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stakewatch.llm.text import (
    WORD_PATTERN,
    let,
    regex_class_chars,
    null_to_empty,
    join_words,
    total,
    extract_words,
)
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.sources.scratch import materialize

# The less frequent character classes. A character is counted in the first class it matches.
_CHARACTER_CLASS_PATTERNS = {
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "symbol": r"#*$%&|<>",
    "emphasis": r"!?",
    "punctuation": r"\p{P}",
    "other": r"^\p{L}\p{M}",
}
CHARACTER_CLASSES = ("lower", "blank", *_CHARACTER_CLASS_PATTERNS)

# Common words are function words, so they are short and contain only letters.
_MAX_FUNCTION_WORD_LENGTH = 6
_LETTERS_PATTERN = r"^[\p{L}\p{M}]+\z"

# At most 1,000 words per language can reach this frequency, which bounds the collected list.
_MIN_COMMON_SHARE = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 (equal) to 1 (disjoint)."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_character_distance: float = 0.3
    max_word_distance: float = 0.25
    common_words: int = 24
    min_judged_characters: int = 300
    min_judged_words: int = 50
    min_reference_documents: int = 10


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between raw counts and reference probabilities."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    probs = let(
        total(counts), lambda n: transform(counts, lambda count: try_divide(count, n))
    )
    terms = zip_with(probs, reference, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(total(terms, "double"), lit(0.0)))


def _character_counts(text: Column, words: Column) -> Column:
    """Count code points per class. ``lower`` is the catch-all, and includes caseless letters."""

    def count_classes(chars: Column, pattern: str, *patterns: str) -> Column:
        def build_counts(remaining: Column) -> Column:
            matched = array(length(chars) - length(remaining))
            return (
                concat(matched, count_classes(remaining, *patterns))
                if patterns
                else matched
            )

        return let(regexp_replace(chars, f"[{pattern}]+", ""), build_counts)

    def prepend_lower_and_blank(counts: Column, n_blank: Column) -> Column:
        return concat(array(length(text) - n_blank - total(counts), n_blank), counts)

    class_counts = let(
        regexp_replace(
            text,
            f"[{regex_class_chars(string.ascii_lowercase + string.whitespace)}]+",
            "",
        ),
        lambda chars: count_classes(chars, *_CHARACTER_CLASS_PATTERNS.values()),
    )
    blank_count = aggregate(
        words, octet_length(text), lambda acc, word: acc - octet_length(word)
    )
    return let(
        class_counts,
        lambda counts: let(blank_count, partial(prepend_lower_and_blank, counts)),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def build_histogram(indices: Column) -> Column:
        n_matched = size(indices)
        counts = transform(
            common_words, lambda _, i: n_matched - size(array_remove(indices, i + 1))
        )
        return array_append(counts, size(words) - n_matched)

    def lookup_indices(vocabulary: Column) -> Column:
        return array_remove(
            transform(words, lambda word: find_in_set(word, vocabulary)), 0
        )

    return let(let(array_join(common_words, ","), lookup_indices), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _window_hashes(words: Column, window_size: int) -> Column:
    """Hash each sliding window of words. Reducing each word to one byte keeps slicing cheap."""
    word_bytes = transform(words, lambda word: char(F.hash(word).bitwiseAND(127)))
    starts = sequence(lit(1), greatest(size(words) - (window_size - 1), lit(1)))
    return let(
        concat_ws("", word_bytes).cast("binary"),
        lambda encoded: transform(
            starts, lambda i: xxhash64(encoded.substr(i, lit(window_size)))
        ),
    )


def _filter_duplicate_positions(
    positions: Column, value_at: Callable[[Column], Column]
) -> Column:
    """Return the ``positions`` whose value occurs more than once among them."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.value.isin(
                get(sorted_entries, i - 1).value, get(sorted_entries, i + 1).value
            )

        return F.filter(sorted_entries, is_duplicate).place

    entries = transform(
        positions, lambda pos: struct(value_at(pos).alias("value"), pos.alias("place"))
    )
    return let(sort_array(entries), find_duplicates)


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by any window of ``window_size`` words that occurs more than once.

    A hash prefilter rules out nearly all windows, and the remaining ones are compared exactly.
    """

    def window_text(start: Column) -> Column:
        return join_words(
            *(get(words, start + offset) for offset in range(window_size))
        )

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(window_size))

        return total(transform(starts, non_overlapping_length))

    def count_repeats(hashes: Column) -> Column:
        starts = sequence(lit(0), size(hashes) - 1)
        repeated = _filter_duplicate_positions(
            _filter_duplicate_positions(starts, partial(get, hashes)), window_text
        )
        may_repeat = size(array_distinct(hashes)) < size(hashes)
        return when(
            may_repeat, let(sort_array(repeated), count_covered_words)
        ).otherwise(0)

    return let(_window_hashes(words, window_size), count_repeats)


def _with_dedup_weights(documents: DataFrame) -> DataFrame:
    """Weight rows by 1 / copies, so each distinct text has a total weight of 1 per language."""
    join_keys = ["lang", "text_hash"]
    hashed_df = documents.select(
        "lang",
        "text",
        xxhash64("text").alias("text_hash"),
        xxhash64("doc_id").alias("id"),
    )
    duplicates_df = materialize(
        hashed_df.groupBy(*join_keys)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    weight = 1 / coalesce("copies", lit(1))
    return skew_safe_join(
        hashed_df, duplicates_df, join_keys, "left", nulls_match=True
    ).withColumn("vote", weight)


def _aggregate_histograms(documents: DataFrame, min_words: int) -> DataFrame:
    """Sum the weighted frequencies of character classes and short words by language, in one pass.

    ``mass`` is the sum. ``at`` is the class index, and all words use the index after the last class.
    """
    num_classes = len(CHARACTER_CLASSES)
    counts = _character_counts(col("text"), col("words"))
    terms = concat(array_repeat(lit(""), num_classes), "words")
    is_class = col("at") < num_classes
    frequency = when(is_class, get("counts", "at") / col("length"))
    return (
        _with_dedup_weights(documents)
        # Passing a value through a generator keeps the optimiser from computing it repeatedly.
        .withColumn("words", explode(array(extract_words("text"))))
        .withColumn("counts", explode(array(counts)))
        .withColumns({"n_words": size("words"), "length": total(col("counts"))})
        .filter(col("n_words") >= max(min_words, 1))
        .select("*", posexplode(terms).alias("at", "word"))
        .filter(length("word") <= _MAX_FUNCTION_WORD_LENGTH)
        .groupBy("lang", least("at", lit(num_classes)).alias("at"), "word")
        .agg(
            F.round(
                F.sum(col("vote") * frequency.otherwise(1 / col("n_words"))), 6
            ).alias("mass")
        )
    )


def language_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the mean histograms per ``lang`` over texts with at least ``rules.min_words`` words.

    Takes (doc_id, text, lang), and returns lang, documents, character_shares, common_words and
    word_shares. Null is treated as a separate language, and word frequency ties are broken by code
    point. Each distinct text counts once per language, including in ``documents``, so long or
    duplicated texts cannot bias the reference.
    """
    num_classes = len(CHARACTER_CLASSES)
    frequency = try_divide("mass", "votes")
    is_class = col("at") < num_classes
    is_common = (frequency >= _MIN_COMMON_SHARE) & col("word").rlike(_LETTERS_PATTERN)
    histograms_df = materialize(_aggregate_histograms(documents, rules.min_words))
    weights_df = (
        histograms_df.filter(is_class).groupBy("lang").agg(F.sum("mass").alias("votes"))
    )
    sorted_bins = sort_array(
        collect_list(struct("at", -frequency, "word", frequency.alias("share")))
    )
    languages_df = (
        skew_safe_join(
            histograms_df.withColumn("id", xxhash64("word")),
            weights_df,
            ["lang"],
            nulls_match=True,
        )
        .filter(is_class | is_common)
        .groupBy("lang", "votes")
        .agg(sorted_bins.alias("bins"))
    )
    word_bins = F.slice("bins", num_classes + 1, rules.common_words)
    other_frequency = greatest(1 - total(word_bins.share, "double"), lit(0.0))
    return materialize(
        languages_df.select(
            "lang",
            F.round("votes").cast("long").alias("documents"),
            F.slice("bins.share", 1, num_classes).alias("character_shares"),
            word_bins.word.alias("common_words"),
            array_append(word_bins.share, other_frequency).alias("word_shares"),
        )
    )


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    """Compute a text's counts and distances. Its row must be joined to its language reference."""

    def build_metrics(words: Column, char_counts: Column) -> Column:
        count_by_class = {
            name: char_counts[i] for i, name in enumerate(CHARACTER_CLASSES)
        }
        counts = {
            "n_words": size(words),
            "word_chars": total(char_counts) - count_by_class["blank"],
            "n_symbols": count_by_class["symbol"],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
            "n_characters": total(char_counts),
        }
        has_reference = col("documents") >= rules.min_reference_documents
        character_distance = when(
            has_reference & (total(char_counts) >= rules.min_judged_characters),
            jensen_shannon_distance(char_counts, col("character_shares")),
        )
        word_distance = when(
            has_reference
            & col("lang").isNotNull()
            & (size(words) >= rules.min_judged_words),
            let(
                _word_counts(words, col("common_words")),
                lambda word_counts: jensen_shannon_distance(
                    word_counts, col("word_shares")
                ),
            ),
        )
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            character_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    return let(
        extract_words(text),
        lambda words: let(
            _character_counts(text, words), partial(build_metrics, words)
        ),
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, num_bins: int, sample_size_col: str
) -> Column:
    """Check whether a distance exceeds the limit after correcting for finite-sample bias."""
    sampling_bias = try_divide(lit((num_bins - 1) / (8 * math.log(2))), sample_size_col)
    return coalesce(F.pow(distance_col, 2) > limit**2 + sampling_bias, lit(False))


def _apply_rules(
    documents: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    if references is None:
        references = language_references(documents, rules)
    keyed_df = documents.select(
        struct("*").alias("document"), "lang", xxhash64("doc_id").alias("id")
    )
    metrics_df = skew_safe_join(
        keyed_df, references, ["lang"], "left", nulls_match=True
    ).select(
        "document",
        inline(array(_compute_metrics(null_to_empty("document.text"), rules))),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_outlier = _exceeds_distance_limit(
        "character_distance",
        rules.max_character_distance,
        len(CHARACTER_CLASSES),
        "n_characters",
    ) | _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_outlier}
    )


def quality_report(
    documents: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return counts, distances and pass/fail flags for each row of (doc_id, text, lang).

    ``references`` come from :func:`language_references` and are computed from the input by default.
    A null text is treated as empty and fails the base rules. A distance is null, and its check is
    skipped, if the text is too short or its language has too few documents. If lang is null, the
    word distance is skipped. Ids do not affect the results, and duplicate rows get equal results.
    """
    return _apply_rules(
        documents.select("doc_id", "text", "lang"), references, rules
    ).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def filter_by_quality(
    documents: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`quality_report` marks as kept, with all their columns."""
    return (
        _apply_rules(documents, references, rules).filter("kept").select("document.*")
    )
