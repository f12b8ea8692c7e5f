"""Re-Pair grammar compression (Larsson and Moffat, 1999) of token ids, and its file format.

Re-Pair repeatedly replaces a frequent pair of symbols with a new symbol. Each pass here replaces
many pairs at once: every occurrence that does not overlap a more frequent pair. Each rule's
expansion length is stored, so any range of ids can be decoded without expanding the rest.

A shard consists of these little-endian sections, in order:

    header     "RPG1", then the terminal, document, rule and symbol counts (uint32)
    doc_ids    int64, ascending
    ends       uint32, the decompressed end offset of each document
    lengths    uint32, the expansion length of each rule
    marks      uint32, a seek index with the decompressed start offset of every 64th symbol
    rules      two symbols each; rule n defines the symbol `terminals + n`
    sequence   the compressed symbol sequence

Symbols are bit-packed at the width of the largest, and both symbol sections are byte-aligned.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from bidhouse.llm.arrays import sizes_to_bounds, run_bounds

MAGIC = b"RPG1"
HEADER = struct.Struct("<4s4I")
SYMBOLS_PER_INDEX_ENTRY = 64

# A rule takes the space of nearly four symbols, and each use saves one.
MIN_PAIR_COUNT = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.002


def compress(
    token_ids: np.ndarray, n_terminals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the compressed sequence, the rules as pairs, and each symbol's expansion length."""
    sequence = token_ids.astype(np.uint32)
    lengths = np.ones(n_terminals, np.int64)
    rules = [np.zeros((0, 2), np.uint32)]
    # A pair never becomes more frequent, so rare pairs do not need to be recounted.
    is_candidate = np.ones(len(sequence), bool)
    while is_candidate[:-1].any():
        positions, counts = _find_frequent_pairs(
            sequence, np.flatnonzero(is_candidate[:-1]), len(lengths)
        )
        replaced, use_counts = _resolve_overlaps(positions, counts, len(sequence))

        first_positions = replaced[sizes_to_bounds(use_counts)[:-1]]
        rules.append(
            np.column_stack([sequence[first_positions], sequence[first_positions + 1]])
        )
        sequence[replaced] = np.repeat(
            np.arange(len(use_counts), dtype=np.uint32) + len(lengths), use_counts
        )
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        is_candidate = np.zeros(len(sequence), bool)
        keep_mask = np.ones(len(sequence), bool)
        is_candidate[positions] = is_candidate[replaced - 1] = True
        keep_mask[replaced + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence[keep_indices]
        is_candidate = is_candidate[keep_indices]
        if len(replaced) <= MIN_GAIN * len(sequence):
            break
    return sequence, np.concatenate(rules), lengths


def serialize_shard(doc_ids: Sequence[int], documents: Sequence[np.ndarray]) -> bytes:
    """Compress and serialize the documents into a shard. Documents must be non-empty."""
    token_ids = np.concatenate(documents)
    n_terminals = int(token_ids.max()) + 1
    sequence, rules, lengths = compress(token_ids, n_terminals)
    ends = sizes_to_bounds([len(document) for document in documents])[1:]
    seek_index = sizes_to_bounds(lengths[sequence])[:-1:SYMBOLS_PER_INDEX_ENTRY]
    return b"".join(
        [
            HEADER.pack(MAGIC, n_terminals, len(documents), len(rules), len(sequence)),
            np.array(doc_ids, "<i8").tobytes(),
            *(
                section.astype("<u4").tobytes()
                for section in (ends, lengths[n_terminals:], seek_index)
            ),
            *(
                _pack(section.ravel(), _bits(len(lengths)))
                for section in (rules, sequence)
            ),
        ]
    )


class Shard:
    """Random-access shard reader. Document i spans token offsets `bounds[i]:bounds[i + 1]`."""

    def __init__(self, data: bytes) -> None:
        magic, self._terminals, n_documents, n_rules, self._size = HEADER.unpack_from(
            data
        )
        self._bits = _bits(self._terminals + n_rules)
        n_index_entries = -(-self._size // SYMBOLS_PER_INDEX_ENTRY)
        packed_sizes = [
            -(-n_symbols * self._bits // 8) for n_symbols in (2 * n_rules, self._size)
        ]
        sizes = [
            HEADER.size,
            8 * n_documents,
            4 * n_documents,
            4 * n_rules,
            4 * n_index_entries,
            *packed_sizes,
        ]
        if magic != MAGIC or sum(sizes) != len(data):
            raise ValueError("not a complete token shard")

        sections = np.split(np.frombuffer(data, np.uint8), np.cumsum(sizes[:-1]))
        _, doc_ids, ends, lengths, seek_index, rules, self._sequence = sections
        self.doc_ids = doc_ids.view("<i8").astype(np.int64)
        self.bounds = np.concatenate([[0], ends.view("<u4")])
        self._marks = seek_index.view("<u4").astype(np.int64)
        self._lengths = np.concatenate(
            [np.ones(self._terminals, np.int64), lengths.view("<u4")]
        )
        self._left, self._right = (
            _unpack(rules, self._bits, 2 * n_rules).reshape(-1, 2).T.copy()
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in `[start, end)`, expanding only symbols that overlap the range."""
        first_entry = self._marks.searchsorted(start, "right") - 1
        symbol_start = first_entry * SYMBOLS_PER_INDEX_ENTRY
        symbol_end = min(
            self._marks.searchsorted(end) * SYMBOLS_PER_INDEX_ENTRY, self._size
        )
        symbols = _unpack(
            self._sequence[symbol_start * self._bits // 8 :],
            self._bits,
            symbol_end - symbol_start,
        )
        offsets = (
            self._marks[first_entry]
            - start
            + sizes_to_bounds(self._lengths[symbols])[:-1]
        )

        token_ids = np.empty(end - start, "<u4")
        while len(symbols):
            in_range = (offsets < len(token_ids)) & (
                offsets + self._lengths[symbols] > 0
            )
            is_rule = symbols >= self._terminals
            terminals, nonterminals = (
                np.flatnonzero(in_range & mask) for mask in (~is_rule, is_rule)
            )
            token_ids[offsets[terminals]] = symbols[terminals]
            rules = symbols[nonterminals] - self._terminals
            offsets = offsets[nonterminals]
            left = self._left[rules]
            symbols = np.concatenate([left, self._right[rules]])
            offsets = np.concatenate([offsets, offsets + self._lengths[left]])
        return token_ids


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `positions` that start a frequent pair, grouped by pair, and each pair's count."""
    pairs = sequence[positions].astype(np.int64) * n_symbols + sequence[1:][positions]
    position_bits = _bits(len(sequence))
    if 2 * _bits(n_symbols) + position_bits < 64:
        # Sorting packed (pair, position) keys is several times faster than an argsort.
        packed_keys = np.sort(pairs << position_bits | positions)
        pairs = packed_keys >> position_bits
        positions = packed_keys & ((1 << position_bits) - 1)
    else:
        order = np.argsort(pairs, kind="stable")
        pairs, positions = pairs[order], positions[order]
    counts = np.diff(run_bounds(pairs))
    is_frequent = counts >= MIN_PAIR_COUNT
    return positions[np.repeat(is_frequent, counts)], counts[is_frequent]


def _resolve_overlaps(
    positions: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select occurrences that outrank both overlapping neighbours, for pairs that stay frequent.

    Frequency ties are broken randomly, so that a long repeat shrinks along its whole length. In a
    run of a single symbol, even positions take priority.
    """
    ranks = np.empty(len(counts), np.int32)
    tie_breakers = np.random.default_rng(0).random(len(counts))
    ranks[np.argsort(counts + tie_breakers)] = np.arange(len(counts))
    occurrence_priority = np.repeat(2 * ranks + 2, counts) - (positions & 1).astype(
        np.int32
    )
    priority = np.zeros(size + 2, np.int32)
    priority[1:][positions] = occurrence_priority
    is_local_max = (priority[1:-1] > np.maximum(priority[:-2], priority[2:]))[positions]
    use_counts = np.diff(sizes_to_bounds(is_local_max)[sizes_to_bounds(counts)])
    is_frequent = use_counts >= MIN_PAIR_COUNT
    return (
        positions[is_local_max & np.repeat(is_frequent, counts)],
        use_counts[is_frequent],
    )


def _bits(n_values: int) -> int:
    return max(n_values - 1, 1).bit_length()


def _pack(symbols: np.ndarray, bit_width: int) -> bytes:
    symbol_bytes = symbols.astype("<u4").view(np.uint8).reshape(-1, 4)
    low_bits = np.unpackbits(symbol_bytes, axis=1, count=bit_width, bitorder="little")
    return np.packbits(low_bits, bitorder="little").tobytes()


def _unpack(packed: np.ndarray, bit_width: int, count: int) -> np.ndarray:
    padded = np.concatenate(
        [packed[: -(-count * bit_width // 8)], np.zeros(8, np.uint8)]
    )
    word_at_byte = np.ndarray(len(padded) - 7, "<i8", padded, strides=1)
    bit_offsets = np.arange(count) * bit_width
    return word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << bit_width) - 1)
