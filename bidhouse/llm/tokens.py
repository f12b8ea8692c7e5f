"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import batched
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bidhouse.llm.arrays import sizes_to_bounds
from bidhouse.llm.tasks import Batches, iter_text_slices
from bidhouse.llm.word_table import WordTokenCache
from bidhouse.sources.files import HadoopFileSystem

ID_TYPE = np.dtype("<u4")

WORDS_PER_CALL = 256

# Plain words have only ASCII and Latin-1 letters. `PUNCTUATION` is split from a preceding letter.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = "-.,;:!?#$%&*"
PLAIN_WORD_PATTERN = re.compile(f"[{LETTERS}]+")
# Added tokens matching this pattern cannot span two words or occur inside a plain word.
SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>|\[\w+\]")
# Synthetic text covering each kind of ASCII whitespace, letter and punctuation.
PROBE_TEXT = f" It 's\tof THE  1 2\n\n, .\r\nnewYork,\x0bÉ\x0c中 文 ends. so{PUNCTUATION} {LETTERS}!! "

# Each worker reuses its encoder across tasks until other work evicts the broadcast.
_encoder_cache: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. Paths without a scheme are driver-local."""
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(HadoopFileSystem(spark, path).read(path))


def encode_documents(
    batches: Batches, tokenizer: Broadcast[str], end_id: int
) -> Iterator[tuple]:
    """Yield each row's `doc_id` and the token ids of its full `text`, with `end_id` appended."""
    if tokenizer not in _encoder_cache:
        _encoder_cache[tokenizer] = Encoder(tokenizer.value)
    encoder = _encoder_cache[tokenizer]
    for batch in batches:
        for chunk in (
            batch[text_slice] for text_slice in iter_text_slices(batch["text"])
        ):
            ids, bounds = encoder.encode(chunk["text"])
            terminated_ids = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, len(bounds))
            yield from zip(
                chunk["doc_id"].to_pylist(), np.split(terminated_ids, ends[:-1])
            )


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    Two fast paths make encoding several times faster. Each is enabled only if it matches the
    tokenizer's output on `PROBE_TEXT`. If the tokenizer discards whitespace, ids are cached per
    word. If it lowercases and splits on punctuation, plain words skip normalization and
    pre-tokenization.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._model_spelling = {
            ord(letter): self._apply_rules(letter) for letter in LETTERS
        }
        self._table = WordTokenCache()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = self._skips_rules = all(
            map(SPECIAL_TOKEN_PATTERN.fullmatch, added_tokens)
        )
        self._skips_rules &= self._agrees_on_probe()
        self.by_word &= self._agrees_on_probe()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Null texts have no tokens."""
        if not self.by_word:
            ids = [
                np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids), sizes_to_bounds(
                [len(text_ids) for text_ids in ids]
            )

        raw_texts = [text or b"" for text in np.asarray(texts.cast(pa.binary()))]
        text, starts, ends = self._cut(b" " + b" ".join(raw_texts) + b" ")
        ids, counts = self._table.ids(text, starts, ends, self._spell)
        word_bounds = starts.searchsorted(
            sizes_to_bounds([len(raw) + 1 for raw in raw_texts])
        )
        return ids, sizes_to_bounds(counts)[word_bounds]

    def _cut(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return equivalent text and the start and end offsets of independently encodable words."""
        is_word = ~_character_mask(text, string.whitespace)
        is_start = is_word[1:] & ~is_word[:-1]
        is_end = is_word[:-1] & ~is_word[1:]
        if self._skips_rules:
            codes = np.frombuffer(text, np.uint8).copy()
            # Only lowercase before ASCII: case can affect how a letter combines with what follows.
            lowercase_mask = (
                is_start[:-1]
                & _character_mask(text, string.ascii_uppercase)[1:-1]
                & (codes[2:] < 128)
            )
            codes[1:-1] |= lowercase_mask.view(np.uint8) << 5
            is_split = (
                _character_mask(text, string.ascii_letters)[:-1]
                & _character_mask(text, PUNCTUATION)[1:]
            )
            text = codes.tobytes()
            is_start = is_start | is_split
            is_end = is_end | is_split
        return text, np.flatnonzero(is_start) + 1, np.flatnonzero(is_end) + 1

    def _spell(self, raw_words: list[bytes]) -> list[list[int]]:
        words = [word.decode(errors="replace") for word in raw_words]
        ids_per_word = [self._spell_plain(word) for word in words]
        for indices in batched(
            [i for i, ids in enumerate(ids_per_word) if not ids], WORDS_PER_CALL
        ):
            batch = [words[i] for i in indices]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for word_index, token_id in zip(encoding.word_ids, encoding.ids):
                ids_per_word[indices[word_index]].append(token_id)
        return ids_per_word

    def _spell_plain(self, word: str) -> list[int]:
        """Encode a plain word with the model alone. Return [] if this fast path does not apply."""
        if not (self._skips_rules and PLAIN_WORD_PATTERN.fullmatch(word)):
            return []
        return [
            token.id
            for token in self._model.tokenize(word.translate(self._model_spelling))
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _apply_rules(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer, and concatenate the pieces."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        pieces = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        return "".join(piece for piece, _ in pieces)

    def _agrees_on_probe(self) -> bool:
        ids_match = self.encode(pa.array([PROBE_TEXT]))[0].tolist() == self._ids(
            PROBE_TEXT
        )
        self._table.clear()
        return ids_match


def _character_mask(text: bytes, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(text.translate(table), bool)
