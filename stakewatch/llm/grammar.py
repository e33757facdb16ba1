"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids.

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass
replaces many pairs, preferring the more frequent one where two overlap, so a pass takes only a few
array operations. Storing each rule's expanded length lets any range be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from stakewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A rule takes as much space as four 16-bit symbols, so replacing a rarer pair would save nothing.
MIN_PAIR_COUNT = 4

_FIRST_PASS_RULES = 256
_MIN_GAIN = 0.02
_MAX_SHORT_TERMINALS = 3 * 2**14
_TABLE_BITS = 19
_NO_RANK = 2**16 - 1

# 2^64 divided by the golden ratio, for multiplicative hashing.
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if that leaves enough symbols for rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals <= _MAX_SHORT_TERMINALS else "<u4")


class Grammar(NamedTuple):
    """A Re-Pair grammar whose symbols index the ``terminals`` (token ids), then the ``rules``.

    A rule is a pair of earlier symbols, and ``lengths`` holds the number of ids that it expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian unsigned integers."""
        return {name: array.tobytes() for name, array in self._asdict().items()}

    @classmethod
    def from_bytes(cls, terminals, rules, lengths, sequence) -> "Grammar":
        ids = np.frombuffer(terminals, "<u4")
        dtype = _symbol_dtype(len(ids))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            ids, pairs, np.frombuffer(lengths, "<u4"), np.frombuffer(sequence, dtype)
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``. Symbols outside that range are not expanded."""
        first_rule = len(self.terminals)
        symbol_lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        left_children, right_children = self.rules.T.astype(np.int64, order="C")
        ids = np.empty(stop - start, "<u4")
        symbols = self.sequence.astype(np.int64)
        sizes = symbol_lengths[symbols]
        offsets = np.cumsum(sizes) - sizes - start
        is_partial = len(ids) < sizes.sum()
        while len(symbols):
            if is_partial:
                overlaps_range = (offsets < len(ids)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                symbols = symbols[overlaps_range]
                offsets = offsets[overlaps_range]
            is_rule = symbols >= first_rule
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[offsets[terminal_indices]] = self.terminals[symbols[terminal_indices]]
            rules = symbols[rule_indices] - first_rule
            offsets = offsets[rule_indices]
            left = left_children[rules]
            symbols = np.concatenate([left, right_children[rules]])
            offsets = np.concatenate([offsets, offsets + symbol_lengths[left]])
        return ids


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(_FIBONACCI_HASH_MULTIPLIER >> (64 - bits)) >> (
        bits - _TABLE_BITS
    )


def _rank_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent first.

    Ties are broken by hash: with any regular ordering, a repeated passage could shrink by just one
    symbol per pass.
    """
    sorted_pairs = np.sort(pairs)
    is_frequent = np.r_[
        False,
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT],
        False,
    ]
    starts, ends = np.flatnonzero(is_frequent[1:] != is_frequent[:-1]).reshape(-1, 2).T
    frequent_pairs = sorted_pairs[starts]
    sort_keys = (starts - ends) << _TABLE_BITS | _hash_pairs(frequent_pairs).astype(
        np.int64
    )
    return frequent_pairs[np.argsort(sort_keys, kind="stable")]


def _find_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of ``candidates``.

    If two pairs collide in the hash table, the rarer one is deferred to a later pass.
    """
    hash_table = np.zeros(2**_TABLE_BITS, np.uint16)
    slots, best_ranks = np.unique(_hash_pairs(candidates), return_index=True)
    hash_table[slots] = best_ranks
    probed_ranks = hash_table.take(_hash_pairs(pairs))
    padded_ranks = np.full(len(pairs) + 2, _NO_RANK, np.uint16)
    padded_ranks[1:-1] = ranks = probed_ranks | (
        candidates.take(probed_ranks) != pairs
    ) * np.uint16(_NO_RANK)
    positions = np.flatnonzero(
        (ranks != _NO_RANK) & (ranks <= padded_ranks[:-2]) & (ranks <= padded_ranks[2:])
    )
    # Overlaps remain only within runs of a single symbol; keep every other position in each run.
    overlaps = np.flatnonzero(np.diff(positions) == 1) + 1
    overlap_starts = np.maximum.accumulate(
        overlaps * (np.diff(overlaps, prepend=-1) > 1)
    )
    positions = np.delete(positions, overlaps[(overlaps - overlap_starts) % 2 == 0])
    return positions, ranks[positions]


def _replace_pairs(
    sequence: np.ndarray, positions: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    sequence[positions] = symbols
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    return sequence.take(np.flatnonzero(keep_mask))


def compress(ids: np.ndarray) -> Grammar:
    """Replace pairs until none is frequent, the symbols run out, or a full pass saves under 2%."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    dtype = _symbol_dtype(len(terminals))
    bits = 8 * dtype.itemsize
    sequence = (np.cumsum(is_present) - 1).astype(dtype).take(ids)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(terminals), "<u4")
    while len(sequence) > MIN_PAIR_COUNT:
        pairs = sequence[:-1].astype(f"u{2 * dtype.itemsize}") << bits | sequence[1:]
        frequent_pairs = _rank_frequent_pairs(pairs)
        max_new_rules = min(
            max(_FIRST_PASS_RULES, 4 * len(rules)), 2**bits - len(lengths), _NO_RANK
        )
        candidates = frequent_pairs[:max_new_rules]
        if not len(candidates):
            break
        positions, ranks = _find_occurrences(pairs, candidates)
        is_used = np.bincount(ranks, minlength=len(candidates)) >= MIN_PAIR_COUNT // 2
        new_symbols = (len(lengths) + np.cumsum(is_used) - 1).astype(dtype)
        replace_mask = is_used.take(ranks)
        sequence = _replace_pairs(
            sequence, positions[replace_mask], new_symbols.take(ranks[replace_mask])
        )
        new_rules = np.column_stack(
            [candidates[is_used] >> bits, candidates[is_used]]
        ).astype(dtype)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(candidates) == len(frequent_pairs) and len(positions) < _MIN_GAIN * len(
            sequence
        ):
            break
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence)
