"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer

from deedworks.llm.support.arrays import lengths_to_offsets, ragged_indices
from deedworks.llm.support.words import CASE_SENSITIVE_WHITESPACE_TABLE, split_words

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64

# Steps in a tokenizer definition. These normalisers preserve word boundaries and handle each word independently.
_WORDWISE_NORMALISERS = [
    *(
        {"type": name}
        for name in ("Lowercase", "NFC", "NFD", "NFKC", "NFKD", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# These pre-tokenisers split on all whitespace and drop it. The last keeps contractions, letters, digits and symbols.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    *({"type": name} for name in ("BertPreTokenizer", "Whitespace", "WhitespaceSplit")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
# These pre-tokenisers handle each piece independently of its position in the text.
_PIECEWISE_TYPES = {"ByteLevel", "Digits", "Punctuation", "Split"}


class TextEncoder:
    """Encodes texts by passing them directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text. No special tokens are added."""
        encodings = self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class CachedWordEncoder(TextEncoder):
    """Caches the token ids of recent words for a speedup of about 8x. Requires a tokenizer that drops whitespace.

    The cache is direct-mapped: a word hashes to one of ``2**slot_bits`` slots and evicts any other word there. Token
    ids are stored in a pool, and the cache is cleared when the pool is full, so the default uses at most 96 MB.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = 22):
        super().__init__(tokenizer)
        # Words never contain a newline, so it can delimit multiple words in a single call.
        tokenizer.add_special_tokens(["\n"])
        self._separator = tokenizer.token_to_id("\n")
        self._shift = 64 - slot_bits
        self._slots = np.zeros(
            2**slot_bits,
            [("word", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._pool = np.zeros(2 * 2**slot_bits, TOKEN_DTYPE)
        self._used = 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Tokenise the words, add them to the cache and return their cache entries."""
        ids, _ = super().encode(
            [b"\n".join(batch) + b"\n" for batch in batched(words, _WORDS_PER_CALL)]
        )
        entries = np.zeros(len(words), self._slots.dtype)
        entries["word"] = hashes
        entries["length"] = (
            np.diff(np.flatnonzero(ids == self._separator), prepend=-1) - 1
        )
        entries["start"] = self._used + lengths_to_offsets(entries["length"])[:-1]
        ids = ids[ids != self._separator]
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._used + len(ids))
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[hashes >> self._shift] = entries
        return entries

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= 2 * len(self._slots):
            self._slots[:], self._used = 0, 0
        words = split_words(texts, CASE_SENSITIVE_WHITESPACE_TABLE)
        entries = self._slots.take((words.hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["word"] != words.hashes)
        hashes, first_idx, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_idx]].tolist(),
            words.ends[misses[first_idx]].tolist(),
            strict=True,
        )
        entries[misses] = self._learn(
            hashes, [words.folded[start:end] for start, end in spans]
        )[inverse]
        word_idx, token_idx = ragged_indices(entries["length"])
        return (
            self._pool[entries["start"][word_idx] + token_idx],
            lengths_to_offsets(entries["length"])[words.bounds],
        )


def _flatten_steps(component: dict | None, children_key: str) -> list[dict]:
    if component and component["type"] == "Sequence":
        return [
            step
            for child in component[children_key]
            for step in _flatten_steps(child, children_key)
        ]
    return [component] if component else []


def _supports_word_caching(definition: dict) -> bool:
    """Return whether every step is known to tokenise words independently of context and emit no ids for whitespace."""
    splitter, *remaining_steps = _flatten_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    added_tokens = definition.get("added_tokens", [])
    return (
        all(
            step in _WORDWISE_NORMALISERS
            for step in _flatten_steps(definition.get("normalizer"), "normalizers")
        )
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] in _PIECEWISE_TYPES for step in remaining_steps)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the fastest exact encoder for a tokenizer's JSON definition. Each Python worker reuses it across tasks."""
    # Spark already runs one task per core, so extra threads would only use more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        CachedWordEncoder
        if _supports_word_caching(json.loads(definition))
        else TextEncoder
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return encoder_cls(tokenizer)
