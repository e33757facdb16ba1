"""Find benchmark text in training documents by winnowing (Schleimer et al., 2003).

A window is a run of consecutive words of a benchmark item; a shorter item is one window. Winnowing
keeps the smallest k-gram hash in each window, and equal windows have equal minima, so no shared
window is missed. Adjacent windows usually share their minimum, which leaves about one fingerprint
per four words. Each document fingerprint that matches the benchmark is a seed: it is extended to
the surrounding windows, which are then compared exactly.

Everything runs in the JVM. The corpus is read once, and a fixed-size Bloom filter discards nearly
all clean text before the first shuffle, regardless of the benchmark's size.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.literals import typed_literal
from stakewatch.llm.text import (
    let,
    regex_class_chars,
    lower_ascii,
    row_key,
    shingles,
    join_words,
    total,
    extract_words,
)
from stakewatch.partitioning.joins import fits_broadcast
from stakewatch.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = (
    f"[^{regex_class_chars(c for c in map(chr, range(128)) if not c.isalnum())}]+"
)

# Windows under this length have weak fingerprints, and are winnowed separately from longer ones.
_SHORT_WINDOW_WORDS = 4

# The Bloom filter has at most this many rows of 64 bits, which bounds its broadcast size.
_FILTER_ROWS = 2**21

# Texts are winnowed in blocks of this many words, to avoid copying a long text once per word.
_BLOCK_WORDS = 256


def _tokenize(text: Column | str) -> Column:
    return extract_words(lower_ascii(text), _WORD_PATTERN)


def _gram_hashes(word_hashes: Sequence[Column], span: int) -> list[Column]:
    """Hash consecutive k-grams, with k just over half the guaranteed match length ``span``."""
    k = span // 2 + 1
    return [xxhash64(*word_hashes[i : i + k]) for i in range(len(word_hashes) - k + 1)]


def _grams_per_window(span: int) -> int:
    return span - span // 2


def _least(values: Sequence[Column]) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def _explode_word_positions(documents: DataFrame, overlap: int) -> DataFrame:
    """Return one row per word, with the block that contains it. An empty text yields one row."""

    def split_into_blocks(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            block_words = F.slice(words, offset + 1, _BLOCK_WORDS + overlap)
            return struct(
                size(words).cast("long").alias("n_words"),
                offset.alias("offset"),
                block_words.alias("words"),
                transform(block_words, lambda word: xxhash64(word)).alias("hashes"),
            )

        return transform(
            sequence(lit(0), last_index(words), lit(_BLOCK_WORDS)), build_block
        )

    def last_index(words: Column | str) -> Column:
        return greatest(size(words) - 1, lit(0))

    positions = sequence(lit(0), least(last_index("words"), lit(_BLOCK_WORDS - 1)))
    return (
        documents.select(row_key().alias("key"), "text")
        .select("key", inline(let(_tokenize("text"), split_into_blocks)))
        .withColumn("at", explode(positions))
    )


def winnow(
    documents: DataFrame, spans: Sequence[int], max_window_words: int
) -> DataFrame:
    """Select fingerprints that guarantee a hit on any shared word run with a length in ``spans``.

    A window yields a row unless it keeps the previous window's minimum, so a row covers at most
    as many windows as a window has k-grams. ``group`` is the index into ``spans``. The window
    starts at word ``first`` of the text, which is index ``at`` in ``words``: a block with enough
    overlap for windows of up to ``max_window_words`` words.
    """
    position = col("at")
    hash_cols = {
        f"hash_{n}": get("hashes", position + (n - 1)) for n in range(max(spans) + 1)
    }
    rows = _explode_word_positions(documents, max_window_words - 1).withColumns(
        hash_cols
    )
    seeds = []
    for span in spans:
        hashes = _gram_hashes([col(name) for name in hash_cols][: span + 1], span)
        gram_cols = {f"gram_{span}_{n}": gram for n, gram in enumerate(hashes)}
        outgoing, *window_grams = map(col, gram_cols)
        current_min = _least(window_grams)
        previous_min = _least([outgoing, *window_grams[:-1]])
        is_new_min = (
            (position == 0) | (current_min != previous_min) | (outgoing == previous_min)
        )
        rows = rows.withColumns(gram_cols)
        seeds.append(when(is_new_min, current_min))
    seed = posexplode(array(*seeds)).alias("group", "fingerprint")
    window_start = (col("offset") + position).alias("first")
    return rows.select("key", "n_words", "words", position, window_start, seed).filter(
        all_not_null("fingerprint")
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows, each with the ids of the items that contain it."""
    windows = let(_tokenize("text"), lambda words: shingles(words, window_words))
    item_windows = benchmark.select("item_id", explode(windows).alias("window"))
    return materialize(
        item_windows.groupBy("window").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
    )


def _group_window_lengths(windows: DataFrame, window_words: int) -> list[list[int]]:
    """Split the distinct window lengths into up to three groups, each winnowed as a unit."""
    distinct_lengths = windows.agg(collect_set(size(split("window", " ")))).first()[0]
    groups = groupby(
        sorted(distinct_lengths or [window_words]),
        lambda n: (n < _SHORT_WINDOW_WORDS, n < window_words),
    )
    return [list(lengths) for _, lengths in groups]


def _benchmark_fingerprints(windows: DataFrame, groups: list[list[int]]) -> DataFrame:
    def min_gram_hash(span: int) -> Column:
        return _least(
            _gram_hashes([xxhash64(get("words", i)) for i in range(span)], span)
        )

    group_fingerprints = (
        when(size("words").isin(lengths), min_gram_hash(min(lengths)))
        for lengths in groups
    )
    tokenized = windows.select(split("window", " ").alias("words"))
    return tokenized.select(
        coalesce(*group_fingerprints).alias("fingerprint")
    ).distinct()


def _find_candidate_seeds(
    documents: DataFrame, benchmark_fingerprints: DataFrame, groups: list[list[int]]
) -> DataFrame:
    """Return the seeds that pass the Bloom filter, with passages, plus each text's first seed."""
    fingerprint = col("fingerprint")
    filter_row = shiftright(fingerprint, 12).bitwiseAND(_FILTER_ROWS - 1).alias("row")
    shifts = (
        shiftright(fingerprint, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = benchmark_fingerprints.groupBy(filter_row).agg(
        bit_or(bitmask).alias("bits")
    )
    passes_filter = col("bits").bitwiseAND(bitmask) == bitmask
    is_first_seed = (col("first") == 0) & (col("group") == 0)
    spans = [min(lengths) for lengths in groups]
    max_window_words = max(groups[-1])
    passage_length = _grams_per_window(max(spans)) - 1 + max_window_words
    passage = when(
        passes_filter, join_words(F.slice("words", col("at") + 1, passage_length))
    ).alias("passage")
    return (
        winnow(documents, spans, max_window_words)
        .select("*", filter_row, is_first_seed.alias("opens_text"))
        .join(broadcast(bloom_filter), "row", "left")
        .filter(passes_filter | col("opens_text"))
        .select(
            "key", "n_words", "opens_text", "fingerprint", "group", "first", passage
        )
    )


def _extend_seeds(
    seeds: DataFrame, windows: DataFrame, groups: list[list[int]]
) -> DataFrame:
    """Find occurrences of benchmark windows around the seeds. Cost is linear in the seed count."""
    slices = [
        [
            {"skipped": n, "length": m}
            for n in range(_grams_per_window(min(lengths)))
            for m in lengths
        ]
        for lengths in groups
    ]
    slices_by_group = typed_literal(
        slices, "array<array<struct<skipped: int, length: int>>>"
    )
    words = col("words")
    offset = col("skipped")
    length = col("length")
    return (
        seeds.withColumn("words", split("passage", " "))
        .select("*", inline(get(slices_by_group, "group")))
        .filter(offset + length <= size(words))
        .select(
            "key",
            "n_words",
            struct((col("first") + offset).alias("start"), length).alias("occurrence"),
            join_words(F.slice(words, offset + 1, length)).alias("window"),
        )
        .join(windows, "window")
    )


def _merge_spans(occurrences: Column) -> Column:
    """Merge overlapping or adjacent occurrences into (start, end) word spans, end exclusive."""

    def to_spans(hit_positions: Column) -> Column:
        starts = F.filter(
            hit_positions, lambda pos, i: ~get(hit_positions, i - 1).eqNullSafe(pos - 1)
        )
        inclusive_ends = F.filter(
            hit_positions, lambda pos, i: ~get(hit_positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts,
            inclusive_ends,
            lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
        )

    positions = transform(
        occurrences, lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    return let(sort_array(array_distinct(flatten(positions))), to_spans)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the key and n_words of every row, and the match results for each key with a hit."""
    windows = _benchmark_windows(benchmark, window_words)
    groups = _group_window_lengths(windows, window_words)
    benchmark_fingerprints = materialize(_benchmark_fingerprints(windows, groups))
    candidates = materialize(
        _find_candidate_seeds(documents, benchmark_fingerprints, groups)
    )
    n_hit = total(transform("spans", lambda span: span.end - span.start))
    matches = (
        _extend_seeds(
            candidates.join(benchmark_fingerprints, "fingerprint", "left_semi"),
            windows,
            groups,
        )
        .groupBy("key", "n_words")
        .agg(
            _merge_spans(collect_set("occurrence")).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated", 100 * col("n_hit") >= min_hit_percent * col("n_words")
        )
    )
    return candidates.filter("opens_text").select("key", "n_words"), matches.drop(
        "n_words"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report the overlap of each (doc_id, text) row with a ``benchmark`` of (item_id, text).

    Returns doc_id, n_words, n_hit, spans (word ranges), item_ids and contaminated, which is true if
    some words match and they make up ``min_hit_percent`` or more. ASCII case and punctuation are
    ignored, and a null text has no words. An item with a null id still matches but is not listed.
    Duplicate rows get identical results, and rows with a duplicate or null id are each evaluated
    on their own text.
    """
    word_counts, matches = _find_benchmark_matches(
        documents, benchmark, window_words, min_hit_percent
    )
    defaults = {
        "n_hit": 0,
        "spans": array(),
        "item_ids": array(),
        "contaminated": False,
    }
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, lit(value)).alias(name) for name, value in defaults.items()),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    _, matches = _find_benchmark_matches(
        documents, benchmark, window_words, min_hit_percent
    )
    flagged = materialize(matches.filter("contaminated").select("key.*"))
    keys = flagged.select(struct("*").alias("key"))
    rows = documents.select(row_key().alias("key"), struct("*").alias("document"))
    uncontaminated = rows.join(
        broadcast(keys) if fits_broadcast(flagged) else keys, "key", "left_anti"
    )
    return uncontaminated.select("document.*")
