"""MinHash LSH index of passages. Each entry is a run of consecutive passages that share a band signature."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend
from deedworks.llm.compact_windows import BORDER, build_compact_windows, join_intervals
from deedworks.llm.support.arrays import mix64, random_uint64
from deedworks.llm.support.tasks import map_chunks, utf8
from deedworks.llm.support.words import WHITESPACE_TABLE, split_words

# Each run is packed into one bigint for the large shuffle. Maps each field to its (bit offset, bit width).
RUN_FIELDS = {
    "first": (32, 31),
    "further": (20, 12),
    "to_centre": (8, 12),
    "band": (0, 8),
}
WORD_HASH_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PassageSearchConfig:
    """Similarity threshold and LSH parameters for duplicate passage detection.

    A duplicate is ``min_words`` consecutive words whose shingles have at least ``min_percent`` Jaccard similarity with
    an earlier passage. Passages are compared if all ``band_size`` min-hashes match in at least one of the ``bands``.
    With the defaults, recall is 96% for minimum-length passages right at the threshold, and nearly 100% for longer ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 4
    band_size: int = 2
    seed: int = 1

    def __post_init__(self):
        if not (
            1 <= self.width <= 2**12
            and 1 <= self.bands <= 2**8
            and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Expected passages of 1 to 4096 shingles, 1 to 256 bands, and a percentage above 0."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def stretch_words(self) -> int:
        """Number of words in a context window, which spans all passages that contain a given shingle."""
        return self.width - 1 + self.min_words


def index_entries(search: PassageSearchConfig, chunk: pa.RecordBatch) -> dict:
    """Build the index entries for a batch of texts: one per band and run of passages with the same signature."""
    words = split_words(utf8(chunk["text"]), WHITESPACE_TABLE)
    shingles = words.grams(search.shingle_words)
    is_full_shingle = words.begins_gram(search.shingle_words)
    multipliers = random_uint64(search.bands * search.band_size, search.seed).reshape(
        search.bands, -1
    ) | np.uint64(1)
    keys, doc_indices, packed_runs = [], [], []
    for band, band_multipliers in enumerate(multipliers):
        band_hashes = (
            np.where(is_full_shingle, shingles * multiplier >> 32 | 1, BORDER)
            for multiplier in band_multipliers
        )
        first, last, centres = join_intervals(
            [build_compact_windows(hashes, search.width) for hashes in band_hashes],
            search.width,
        )
        doc_indices.append(words.owners[first])
        keys.append(mix64(shingles[centres] + band_multipliers[:, None]).sum(axis=0))
        fields = (
            first - words.bounds[doc_indices[-1]],
            last - first,
            centres[0] - first,
            band,
        )
        packed_runs.append(
            sum(
                field << bit_offset
                for field, (bit_offset, _) in zip(
                    fields, RUN_FIELDS.values(), strict=True
                )
            )
        )
    return {
        "key": np.concatenate(keys).view(np.int64),
        "doc_id": chunk["doc_id"].take(np.concatenate(doc_indices)),
        "run": np.concatenate(packed_runs),
    }


def run_field(run_col: str, field_name: str) -> str:
    """Return a SQL expression that extracts one field from the packed run in ``run_col``."""
    bit_offset, bit_width = RUN_FIELDS[field_name]
    return f"(shiftright({run_col}, {bit_offset}) & {2**bit_width - 1})"


def _hash_words_batch(chunk: pa.RecordBatch) -> dict:
    words = split_words(utf8(chunk["text"]), WHITESPACE_TABLE)
    hashes_by_text = np.split(words.hashes.astype(WORD_HASH_DTYPE), words.bounds[1:-1])
    return {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "words": [hashes.tobytes() for hashes in hashes_by_text],
    }


def hash_document_words(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``doc_id`` and text, with its ``text_hash`` and packed word hashes in ``words``."""
    texts = extend(texts, text_hash="xxhash64(text)")
    hashed_docs = map_chunks(
        texts, _hash_words_batch, "doc_id bigint, text_hash bigint, words binary"
    )
    return hashed_docs.dropDuplicates(["doc_id", "text_hash"])
