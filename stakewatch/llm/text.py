"""Column expressions for texts and arrays. All of them run in the JVM."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

# In Java regexes, whitespace is only the ASCII space and the controls from tab to carriage return.
WORD_PATTERN = r"\S+"


def regex_class_chars(characters: Iterable[str]) -> str:
    """Escape characters for use in a regex character class.

    Java matches listed characters with a single lookup, but checks ranges sequentially.
    """
    return "".join(f"\\x{{{ord(character):x}}}" for character in sorted(characters))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A to Z only, which gives the same result under every Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract ``pattern`` matches, by default non-whitespace runs. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return size(extract_words(text)).cast("long")


def join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def row_key() -> Column:
    """Build a compact, non-null join key that distinguishes texts with the same doc_id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression for every element of an array function that uses it.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def shingles(words: Column, shingle_size: int) -> Column:
    """Return space-joined n-grams of ``shingle_size`` words. A shorter, non-empty array gives one.

    ``words`` must be a materialized column or bound by :func:`let`.
    """
    start_words = F.slice(words, 1, greatest(size(words) - (shingle_size - 1), lit(1)))
    return transform(
        start_words, lambda _, i: join_words(F.slice(words, i + 1, shingle_size))
    )


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)
