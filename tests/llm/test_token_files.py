"""Tests that full and partial reads of token files return exactly the tokenizer's ids."""

import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stakewatch.llm import queries
from stakewatch.llm.grammar import Grammar, compress
from stakewatch.llm.token_files import read_tokens, write_tokens
from stakewatch.llm.tokenizing import TextEncoder
from tests.llm import corpus
from tests.support import assert_same_rows, physical_plan, to_tuples

BYTE_LEVEL_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
TOKENIZER = Tokenizer.from_file(str(BYTE_LEVEL_TOKENIZER_PATH))
FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ),
    *(
        "a",
        "The",
        "s",
        "'",
        "'ll",
        "7",
        "42",
        ".",
        "!?",
        "_",
        "é",
        "ß",
        "€",
        "中",
        "🎲",
        "\x00",
    ),
    *("<", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def encode_token_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_packed_tokens(text: str | None) -> bytes:
    return np.array([*encode_token_ids(text), 0], "<u4").tobytes()


def with_prefix_space(definition: str) -> str:
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


@pytest.mark.parametrize(
    "variant", [str, with_prefix_space], ids=["by pieces", "whole texts"]
)
def test_encoder_matches_tokenizer(variant):
    definition = variant(BYTE_LEVEL_TOKENIZER_PATH.read_text(encoding="utf-8"))
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_ids_match(texts: list[str]) -> None:
        ids, end_offsets = encoder.encode([text.encode() for text in texts])
        ids_per_text = [
            text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
        ]
        assert ids_per_text == [encode_token_ids(text, tokenizer) for text in texts]

    assert_ids_match()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 9), st.data())
def test_grammar_decodes_arbitrary_ranges(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32) * 20_000
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(grammar.extract(0, len(ids)), ids)
    assert np.array_equal(grammar.extract(start, stop), ids[start:stop])


@pytest.mark.parametrize("alphabet", [1, 300, 70_000])
def test_repeated_patterns_compress_into_nested_rules(alphabet):
    pattern = np.random.default_rng(0).permutation(max(alphabet, 300)) % alphabet
    ids = np.tile(pattern, 16).astype(np.uint32)
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 10 and grammar.lengths.max() > 16
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


def test_documents_round_trip_in_id_order(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*corpus.read_shared_rows("documents"), *corpus.make_edge_case_documents()]
    corpus_dir = corpus.write_corpus(tmp_path, documents=rows)
    stored = sorted(
        to_tuples(queries.token_output(spark, corpus_dir)), key=lambda row: row[1]
    )
    doc_ids, offsets, lengths, checksums = zip(*stored)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    encoded = [(doc_id, encode_packed_tokens(text)) for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(packed) // 4, zlib.crc32(packed)) for doc_id, packed in encoded
    ]
    assert_same_rows(zip(doc_ids, lengths, checksums), expected)


def test_read_tokens_pushes_down_id_range_filter(spark, tmp_path):
    rows = [corpus.make_document(10 * n, corpus.generate_prose(n)) for n in range(60)]
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows), "origin", "part", "text_hash"
    )
    write_tokens(
        documents, str(tmp_path), str(BYTE_LEVEL_TOKENIZER_PATH), shard_bytes=5000
    )
    offsets = accumulate(
        (len(encode_packed_tokens(row[1])) // 4 for row in rows), initial=0
    )
    expected = [
        (row[0], offset, encode_packed_tokens(row[1]))
        for row, offset in zip(rows, offsets)
    ]
    range_df = read_tokens(spark, str(tmp_path), (95, 210)).drop("n_tokens")
    assert_same_rows(range_df, expected[10:22])
    assert "GreaterThanOrEqual(last_id,95)" in physical_plan(range_df)
    assert read_tokens(spark, str(tmp_path), (11, 19)).isEmpty()
