"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stakewatch.llm.tables import SCHEMAS
from tests.support import arrow_table, make_df, physical_plan, shared_data_dir

FUNCTION_WORDS = ["the"] * 6 + ["of"] * 3 + ["and"] * 2 + ["to", "in", "a", "is", "it"]
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "or", "ple", "zin", "dra", "no"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "ÉCOLE İstanbul STRAßE \u212a",
    "no\u00a0break\u2003wide\u0085next\x1cseparator",
    "🎲 dice 🎲🎲 and\x00null",
    "same line\nsame line\n \n \nsame line\r\nsame line",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, with about one third being function words."""
    rng, tokens = Random(seed), []
    for _ in range(num_words):
        is_function_word = rng.random() < 0.35
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if is_function_word else word
        word = (
            word.capitalize()
            if not tokens or tokens[-1][-2:] in (". ", ".\n")
            else word
        )
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0])
    return "".join(tokens).strip()


def generate_low_quality_text(seed: int, num_words: int = 200) -> str:
    """Generate corrupted prose: symbol noise, all caps or a keyword list, depending on the seed."""
    tokens = generate_prose(seed, num_words).split()
    return [
        " ".join(word + "#*%&"[i % 4] * 3 for i, word in enumerate(tokens)),
        " ".join(word.upper() + "!!" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 4),
    ][seed % 3]


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return (doc_id, text, lang, source, None if text is None else len(text))


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in every column, a very long text, duplicates and an ID collision."""
    rows = [make_document(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = make_document(first_id + 50, generate_prose(-1))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        make_document(first_id + 51, generate_prose(9002)),
        make_document(first_id + 51, generate_prose(9003)),
        make_document(None, generate_prose(9004)),
        make_document(-(2**62), generate_prose(9005), lang=None, source=None),
        make_document(2**62, generate_prose(9006, 40_000)),
        (None, None, None, None, None),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, StructType.fromDDL(SCHEMAS[name]))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as two Parquet files and return the directory. Omitted tables are empty."""
    for name, schema_ddl in SCHEMAS.items():
        rows = list(tables.get(name, ()))
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(2):
            part_table = arrow_table(rows[part::2], StructType.fromDDL(schema_ddl))
            pq.write_table(part_table, path / f"{part}.parquet")
    return str(data_dir)


def read_shared_rows(name: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(f"{shared_data_dir(scale)}/{name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def with_clashing_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    clashing_names = (
        "document",
        "key",
        "id",
        "row",
        "count",
        "col",
        "odd.name",
        *names,
    )
    return rows.select("*", *(lit(f"my {name}").alias(name) for name in clashing_names))


def assert_efficient_jvm_plan(rows: DataFrame) -> None:
    plan = physical_plan(rows)
    assert not re.search("Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plan)
