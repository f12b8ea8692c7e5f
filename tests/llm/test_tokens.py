"""Test that token IDs match the tokenizer and round-trip through compression and storage."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidhouse.llm import word_table
from bidhouse.llm.grammar import Shard, compress, serialize_shard
from bidhouse.llm.queries import get_tokenizer_path
from bidhouse.llm.token_store import read_token_store, write_token_store
from bidhouse.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text, token_ids
from tests.support import assert_rows

FRAGMENTS = [
    *"aZs'.,!-<|> \t\n\x1c\u00a0\u0301\u030cJΣİÉßÿ7",
    "<|endoftext|>",
    "The",
    "'ll",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.none()
)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_fast_paths_match_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(word_table, "SLOT_BITS", 7)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert encoded == [token_ids(text, path) for text in texts]

    assert_ids_match()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000]), min_size=1, max_size=300),
    st.integers(1, 9),
    st.data(),
)
def test_any_shard_range_decodes_losslessly(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert (
        Shard(serialize_shard([5], [ids])).ids(start, end).tolist()
        == ids[start:end].tolist()
    )


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    ids = np.array([0, 1, 2, 3, 0, 1, 2, 4, 0, 1, 2, 5, 0, 1, 2, 6, 1, 2])
    sequence, rules, lengths = compress(ids, 7)

    assert rules.tolist() == [[1, 2], [0, 7]]
    assert lengths[7:].tolist() == [2, 3]
    assert sequence.tolist() == [8, 3, 8, 4, 8, 5, 8, 6, 7]


def test_compresses_repeated_tokens_and_rejects_truncated_shard():
    passage = np.random.default_rng(0).integers(50_000, size=500)
    data = serialize_shard(range(101), [passage] * 100 + [np.zeros(50_000, int)])

    assert len(data) < 10_000
    with pytest.raises(ValueError, match="complete"):
        Shard(data[:-1])


def test_token_store_round_trips_documents_with_correct_offsets(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed % 7, 40) for seed in range(60))]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)] + [(2**62, "last")] * 2
    path = str(tmp_path / "tokens")
    docs_df = make_documents(spark, [*reversed(rows), (None, "no id")])
    write_token_store(docs_df, path, get_tokenizer_path(), end_id=2, shard_tokens=500)

    expected, offset = [], 0
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 2], "<u4")
        expected.append((doc_id, offset, ids.tobytes()))
        offset += len(ids)
    assert_rows(read_token_store(spark, path), expected)
    assert_rows(read_token_store(spark, path, (119, 134)), expected[20:23])
    assert_rows(read_token_store(spark, path, (121, 122)), [])
