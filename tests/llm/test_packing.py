"""Test that sequence packing preserves token IDs and that the segment tree matches a linear best-fit search."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedworks.llm.corpus import TOKENIZER_FILE
from deedworks.llm.packing import (
    OpenSequences,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from deedworks.llm.support.tokens import TOKEN_DTYPE, CachedWordEncoder, encoder_for
from tests.llm.texts import EDGE_CASE_TEXTS, documents_frame, generate_text
from tests.support import collect_sorted

hypothesis_settings = settings(deadline=None, database=None)
FOLDER = os.environ.get("TOKENIZER_DIR") or pytest.skip(
    "TOKENIZER_DIR is not set.", allow_module_level=True
)
TOKENIZER_JSON = Path(FOLDER, TOKENIZER_FILE).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
SMALL_CACHE_ENCODER = CachedWordEncoder(Tokenizer.from_str(TOKENIZER_JSON), slot_bits=3)
TEXT_FRAGMENTS = [*"aAΣİé'sd1., \t\n\r\x0b\x00\x1c\x85 家🏠", "the", "<|endoftext|>"]


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(texts):
    for encoder in (encoder_for(TOKENIZER_JSON), SMALL_CACHE_ENCODER):
        assert isinstance(encoder, CachedWordEncoder)
        ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encode_text(text) for text in texts
        ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(FOLDER, "byte_bpe_50k.json").read_text(encoding="utf-8")
    ids, _ = encoder_for(tokenizer_json).encode([b"two  words\n"])
    assert ids.tolist() == encode_text(
        "two  words\n", Tokenizer.from_str(tokenizer_json)
    )


@hypothesis_settings
@given(
    st.sampled_from([1, 7, 16]).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_places_each_chunk_in_best_fit_sequence(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    used_tokens = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= capacity),
            default=0,
        )
        sequence_id, offset = sequences.place(length)
        assert offset == used_tokens[sequence_id] == best_fit_offset
        used_tokens[sequence_id] += length


def test_every_document_round_trips_through_packed_sequences(cluster):
    rng = random.Random(9)
    texts = [
        *(generate_text(n, int(rng.expovariate(1 / 40))) for n in range(900)),
        "a " * 255,
        "a " * 256,
        *EDGE_CASE_TEXTS,
    ]
    chunks_df = chunk_documents(
        documents_frame(cluster, enumerate(texts)), TOKENIZER_JSON, 256
    )
    packed_df = pack_chunks(chunks_df, groups=3, capacity=256)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=7).collect()
    }

    restored_tokens = defaultdict(list)
    used_tokens = defaultdict(int)
    placements = collect_sorted(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset", "doc_tokens"
    )
    for doc_id, start, length, sequence_id, offset, doc_tokens in placements:
        assert start == len(restored_tokens[doc_id]) and length == min(
            256, doc_tokens - start
        )
        assert (offset, doc_id) in zip(
            sequences[sequence_id].offsets, sequences[sequence_id].doc_ids, strict=True
        )
        restored_tokens[doc_id] += np.frombuffer(
            sequences[sequence_id].ids, TOKEN_DTYPE
        )[offset : offset + length].tolist()
        used_tokens[sequence_id] += length
    assert list(restored_tokens.values()) == [[*encode_text(text), 2] for text in texts]
    for sequence_id, row in sequences.items():
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert row.n_tokens == used_tokens[sequence_id] <= 256
        assert (
            np.frombuffer(row.ids, TOKEN_DTYPE)[row.n_tokens :].tolist()
            == [7] * padding
        )
    assert sum(used_tokens.values()) > 0.99 * 256 * len(sequences)
    assert collect_sorted(
        pack_chunks(chunks_df.repartition(5), 3, 256)
    ) == collect_sorted(packed_df)


def test_packs_null_and_duplicate_rows(spark):
    packed_df = pack_documents(
        documents_frame(spark, [(1, "a b"), (1, "a b"), (None, "a"), (2, None)]),
        TOKENIZER_JSON,
        8,
    )
    assert collect_sorted(packed_df, "sequence_id", "offset", "length", "doc_id") == [
        (0, 0, 3, 1),
        (0, 3, 3, 1),
        (0, 6, 2, None),
        (1, 0, 1, 2),
    ]
