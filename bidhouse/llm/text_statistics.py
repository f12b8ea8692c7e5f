"""Language-agnostic text quality statistics: length, character class ratios and repetition."""

from __future__ import annotations

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from bidhouse.llm.arrays import run_bounds
from bidhouse.llm.tasks import iter_text_slices
from bidhouse.llm.words import hash_words

PROSE_PUNCTUATION = ".,;:'\"-()?"

# Characters are classified by their UTF-8 lead byte. All non-ASCII characters count as letters.
BYTE_CLASSES = {
    "letter": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "prose_mark": PROSE_PUNCTUATION.encode(),
    "symbol": bytes(
        ord(char) for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "space": string.whitespace.encode(),
    "line_break": b"\n",
}
BYTE_CLASS_MASK = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)]
)
UTF8_START_MASK = np.arange(256) & 0xC0 != 0x80

STATISTIC_NAMES = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "log_word_length",
    "vocabulary_growth",
    "commonest_word_share",
    "doubled_word_share",
    "repeated_word_pair_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of finite statistics per text, in `STATISTIC_NAMES` order.

    Texts are not truncated. Null and empty texts produce all zeros.
    """
    stats = np.zeros((len(texts), len(STATISTIC_NAMES)))
    for text_slice in iter_text_slices(texts):
        hashes, bounds = hash_words(texts[text_slice])
        encoded = texts[text_slice].cast(pa.binary()).to_numpy(zero_copy_only=False)
        for row, text, (start, end) in zip(
            stats[text_slice], encoded, pairwise(bounds)
        ):
            if text:
                row[:] = _compute_statistics(text, hashes[start:end])
    return stats


def _compute_statistics(text: bytes, word_hashes: np.ndarray) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_characters = max(byte_counts @ UTF8_START_MASK, 1)
    byte_probs = byte_counts[byte_counts > 0] / len(text)

    n_words = max(len(word_hashes), 1)
    word_counts = np.diff(run_bounds(np.sort(word_hashes)))
    bigram_hashes = np.sort(3 * word_hashes[:-1] + word_hashes[1:])
    lines = [line for line in text.splitlines() if line]
    return [
        *(byte_counts @ BYTE_CLASS_MASK / n_characters),
        -byte_probs @ np.log2(byte_probs),
        math.log(n_words),
        math.log(n_characters / n_words),
        math.log1p(len(word_counts)) / math.log1p(n_words),
        (word_counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
