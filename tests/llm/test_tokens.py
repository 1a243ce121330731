"""Tests that cached per-word encoding is used only when it exactly matches the tokenizer's output."""

import random

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers

from deedworks.llm.support.tokens import CachedWordEncoder, encoder_for

ALPHABET = [*"abcAé1.▁ \n"]
TEXT_FRAGMENTS = [*ALPHABET, *"\t\r\x0b\x0c\x1c\xa0¨Σ", "e\u0301", "a b", "<x>"]
WHITESPACE_PRE_TOKENIZER = pre_tokenizers.WhitespaceSplit()
NORMALIZER = normalizers.Sequence(
    [normalizers.NFKD(), normalizers.StripAccents(), normalizers.Lowercase()]
)


@pytest.mark.parametrize(
    ("normalizer", "pre_tokenizer", "added", "by_word"),
    [
        (None, WHITESPACE_PRE_TOKENIZER, [AddedToken("<x>", single_word=True)], True),
        (NORMALIZER, pre_tokenizers.BertPreTokenizer(), ["<x>"], True),
        (
            normalizers.NFC(),
            pre_tokenizers.Sequence(
                [pre_tokenizers.Whitespace(), pre_tokenizers.Digits()]
            ),
            [],
            True,
        ),
        (None, None, [], False),
        (normalizers.Replace("a b", "c"), WHITESPACE_PRE_TOKENIZER, [], False),
        (normalizers.Prepend("▁"), WHITESPACE_PRE_TOKENIZER, [], False),
        (
            None,
            pre_tokenizers.Sequence(
                [
                    WHITESPACE_PRE_TOKENIZER,
                    pre_tokenizers.Metaspace(prepend_scheme="first"),
                ]
            ),
            [],
            False,
        ),
        (None, WHITESPACE_PRE_TOKENIZER, ["a b"], False),
        (None, WHITESPACE_PRE_TOKENIZER, [AddedToken("<x>", rstrip=True)], False),
    ],
    ids=range(9),
)
def test_selected_encoder_matches_tokenizer_ids(
    normalizer, pre_tokenizer, added, by_word
):
    tokens = ["?", *ALPHABET, *(f"{char}</w>" for char in ALPHABET), "ab</w>"]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.BPE(
            vocabulary, [("a", "b</w>")], unk_token="?", end_of_word_suffix="</w>"
        )
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizer, pre_tokenizer
    tokenizer.add_tokens(added)
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(500)
    ]

    encoder = encoder_for(tokenizer.to_str())
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]
    assert isinstance(encoder, CachedWordEncoder) == by_word
