"""Test that winnowing finds the same benchmark overlap as a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise
from random import Random

from stakewatch.llm import queries
from stakewatch.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, to_tuples


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", corpus.lower(text)))


def brute_force_overlap(rows: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        item_words = words(text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram[item_words[start : start + 13]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text, *_ in rows:
        doc_words = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := item_ids_by_ngram.get(doc_words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(doc_words)
        result.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    return result


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def assert_matches_brute_force(
    spark, tmp_path, rows: list[tuple], benchmark: list[tuple]
) -> None:
    expected = brute_force_overlap(rows, benchmark)
    assert 0 < sum(row[-1] for row in expected) < len(rows)
    data_dir = corpus.write_corpus(tmp_path, documents=rows, benchmark=benchmark)
    result = queries.benchmark_overlap(spark, data_dir)
    assert_same_rows(result, expected)
    corpus.assert_efficient_jvm_plan(result)


def test_matches_brute_force_on_shared_data(spark, tmp_path):
    tables = (
        corpus.read_shared_rows(name, "sf0.01") for name in ("documents", "benchmark")
    )
    assert_matches_brute_force(spark, tmp_path, *tables)


def test_matches_brute_force_with_varied_item_lengths_and_tied_hashes(
    spark, as_if_large, tmp_path
):
    rng = Random(0)

    def generate_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    benchmark = [(n, generate_repetitive_text(n)) for n in range(6, 40)]
    benchmark += [
        (100, "One"),
        (101, "two, words!"),
        (102, "x y z"),
        (103, "x y z x y"),
        (9, "q"),
    ]
    benchmark += [
        (104, None),
        (105, "?!"),
        (None, "🎲 dice"),
        (106, "c " * 20),
        (106, "c " * 20),
    ]
    rows = [
        make_document(n, generate_repetitive_text(n)) for n in range(80)
    ] + corpus.make_edge_case_documents()
    rows += [make_document(200 + n, "c " * n) for n in (12, 13, 500)] + [
        make_document(1, "q x y z x y z")
    ]
    assert_matches_brute_force(spark, tmp_path, rows, benchmark)


def test_flags_documents_with_at_least_five_percent_overlap(spark):
    item = make_numbered_words("q", 13)
    items = corpus.table(spark, "benchmark", [(7, item)])
    benchmark = corpus.with_clashing_columns(items, "window", "item_ids")
    rows = [
        make_document(1, f"{make_numbered_words('w', 247)} {item.upper()}"),
        make_document(2, f"{item} {make_numbered_words('w', 248)}"),
        make_document(3, make_numbered_words("q", 12)),
    ]
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows * 2),
        "n_words",
        "fingerprint",
        "contaminated",
    )
    actual = find_contamination(documents, benchmark).select(
        "doc_id", "spans", "contaminated"
    )
    assert {doc_id: rest for doc_id, *rest in to_tuples(actual)} == {
        1: [[{"start": 247, "end": 260}], True],
        2: [[{"start": 0, "end": 13}], False],
        3: [[], False],
    }
    assert_same_rows(
        drop_contaminated(documents, benchmark), documents.filter("doc_id > 1")
    )


def test_keeps_all_documents_when_benchmark_is_empty(spark):
    documents = corpus.table(
        spark, "documents", [make_document(1, "some words"), make_document(2, None)]
    )
    assert_same_rows(
        drop_contaminated(documents, corpus.table(spark, "benchmark", [])), documents
    )


def test_winnowing_selects_about_a_quarter_of_hashes_and_covers_every_window(spark):
    documents = corpus.table(
        spark, "documents", [make_document(1, make_numbered_words("w", 4000))]
    )
    starts = sorted(
        row.first for row in winnow(documents, [13], 13).select("first").collect()
    )
    assert 850 < len(starts) < 1150
    assert starts[0] == 0 and all(b - a <= 7 for a, b in pairwise([*starts, 4000]))


def test_detects_overlap_at_any_offset_in_long_text(spark, tmp_path):
    item = make_numbered_words("q", 13)
    rows = [
        make_document(n, f"{make_numbered_words('w', n)} {item}")
        for n in range(235, 270)
    ]
    assert_matches_brute_force(spark, tmp_path, rows, [(1, item)])
