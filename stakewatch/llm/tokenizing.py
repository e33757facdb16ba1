"""Batch-encode texts with the tokenizers library, caching the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text into words and encodes each independently. Text can
therefore be split at any guaranteed word boundary, and repeated segments served from a cache. The
ids are identical to those from encoding the whole text. Other tokenizer types receive whole texts.
"""

import codecs
import json
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stakewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The segment cache is cleared above this size, which includes 120 bytes of overhead per entry.
_MAX_CACHE_BYTES = 160 * 2**20
_CACHE_ENTRY_BYTES = 120

# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Bit flags for the character class of a byte.
_ALPHANUMERIC = 1
_PUNCTUATION = 2
_SPACE = 4
_NEWLINE = 8
_OPENS_WORD = 16


def _is_word(text: str) -> bool:
    return text.removeprefix(" ").isalpha()


def _byte_alphabet() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to U+0100 up."""
    fallbacks = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    )


def _splits_at_words(definition: dict) -> bool:
    """Check for a plain byte-level pre-tokenizer and no settings that cross word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _is_word(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _byte_flags() -> bytes:
    flags = np.zeros(256, np.uint8)
    flags[ord("!") :] = _OPENS_WORD
    flags[list(_UNICODE_SPACE_LEAD_BYTES)] = 0
    flags[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
    flags[list(string.punctuation.encode())] |= _PUNCTUATION
    flags[ord(" ")], flags[ord("\n")] = _SPACE, _NEWLINE
    return flags.tobytes()


def _find_safe_splits(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in the concatenated texts that are guaranteed word starts."""
    flags = np.frombuffer(b"\0" + data.translate(_byte_flags()) + b"\0\0", np.uint8)
    prev_flags = flags[:-2]
    curr_flags = flags[1:-1]
    next_flags = flags[2:].copy()
    next_flags[text_offsets[text_offsets > 0] - 1] = 0
    word_follows = next_flags & _OPENS_WORD > 0
    is_line_end = (curr_flags == _NEWLINE) & (
        prev_flags & (_ALPHANUMERIC | _PUNCTUATION) > 0
    )
    split_mask = (curr_flags == _SPACE) & word_follows | is_line_end
    split_mask |= (prev_flags & _ALPHANUMERIC > 0) & (curr_flags & _PUNCTUATION > 0)
    split_mask[1:] |= (is_line_end & word_follows)[:-1]
    return split_mask


class TextEncoder:
    """Caching wrapper for a tokenizer loaded from a JSON ``definition``. Truncation is disabled."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize_word = self._tokenizer.model.tokenize
        self._alphabet = _byte_alphabet()
        config = json.loads(definition)
        self._splits_at_words = _splits_at_words(config)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 ``texts`` and each text's end offset."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_offsets = self._cuts(data, text_offsets, texts)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._look_up(distinct), pa.large_binary()).take(
            dict_encoded.indices
        )
        _, offsets, token_ids = packed_ids.buffers()
        end_offsets = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(split_offsets, text_offsets[1:])
            ]
            // 4
        )
        return np.frombuffer(token_ids or b"", np.uint32, end_offsets[-1]), end_offsets

    def _cuts(
        self, data: bytes, text_offsets: np.ndarray, texts: list[bytes]
    ) -> np.ndarray:
        if not self._splits_at_words:
            return np.unique(text_offsets)
        split_mask = _find_safe_splits(data, text_offsets)
        # An added token may span several words, so texts containing one are not split.
        for token in filter(data.__contains__, self._added_tokens):
            for i in (i for i, text in enumerate(texts) if token in text):
                split_mask[text_offsets[i] : text_offsets[i + 1]] = False
        split_mask[text_offsets] = True
        return np.flatnonzero(split_mask)

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's token ids as packed 32-bit integers, encoding on a cache miss."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        results = list(map(self._known.get, segments))
        misses = [i for i, token_ids in enumerate(results) if token_ids is None]
        for i in misses:
            results[i] = self._known[segments[i]] = self._encode_piece(segments[i])
        self._known_bytes += sum(
            _CACHE_ENTRY_BYTES + len(segments[i]) + len(results[i]) for i in misses
        )
        return results

    def _encode_piece(self, segment: bytes) -> bytes:
        """Encode one segment, skipping pre-tokenization if it is a single word."""
        text = segment.decode(errors="replace")
        if self._splits_at_words and _is_word(text):
            byte_level_text, _ = codecs.charmap_decode(
                segment, "strict", self._alphabet
            )
            token_ids = [token.id for token in self._tokenize_word(byte_level_text)]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", token_ids).tobytes()
