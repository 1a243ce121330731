"""Compute and compare MinHash fingerprints, and match documents using LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.llm.support.arrays import mix64, random_uint64
from deedworks.llm.support.linking import (
    BLOCK_BYTES,
    SimilarityIndex,
    find_duplicate_clusters,
)
from deedworks.llm.support.minhash import min_hashes
from deedworks.llm.support.tasks import make_text_udf, utf8
from deedworks.llm.support.words import shingle_sets

_MINHASH_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class BandedMinHash(SimilarityIndex):
    """MinHash LSH with ``bands`` bands of ``band_size`` hashes. Documents that match on any whole band are candidates.

    With the defaults, the false negative rate for a pair at exactly 75% Jaccard similarity is 5 in a million.
    """

    bands: int = 32
    band_size: int = 4

    @property
    def length(self) -> int:
        """The number of permutations."""
        return self.bands * self.band_size

    @property
    def dtype(self) -> np.dtype:
        return _MINHASH_DTYPE

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        return min_hashes(sets, self.length, self.seed).astype(_MINHASH_DTYPE)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        salted_hashes = mix64(signatures + random_uint64(self.length, self.seed + 1))
        return salted_hashes.reshape(-1, self.bands, self.band_size).sum(axis=2)

    def proposes(self, match_mask: np.ndarray) -> np.ndarray:
        matches_by_offset = [
            match_mask[:, offset :: self.band_size] for offset in range(self.band_size)
        ]
        return np.logical_and.reduce(matches_by_offset).any(axis=1)


def fingerprint(
    spark: SparkSession, text: Column | str, scheme: BandedMinHash = BandedMinHash()
) -> Column:
    """Compute the MinHash fingerprint of the full text, as a binary value with four bytes per permutation.

    The fingerprint is deterministic across runs and depends only on the text's set of word shingles, so it ignores
    differences in whitespace and ASCII case. Null texts, empty texts and texts without words share one fingerprint.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict:
        return {
            "value": [
                signature.tobytes()
                for signature in scheme.signatures(
                    shingle_sets(texts, scheme.shingle_words)
                )
            ]
        }

    return make_text_udf(spark, compute_fingerprints, "value binary")(text)["value"]


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hashes in two fingerprints. Null if either is null."""
    hash_width = _MINHASH_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.length(left), F.lit(hash_width))

    def count_matches(acc: Column, start: Column) -> Column:
        return acc + (
            F.substring(left, start, hash_width)
            == F.substring(right, start, hash_width)
        ).cast("int")

    return F.aggregate(starts, F.lit(0), count_matches) * hash_width / F.length(left)


def compare_texts(
    spark: SparkSession, *texts: Column | str, scheme: BandedMinHash = BandedMinHash()
) -> Column:
    """Return a struct with the ``fingerprints`` of a row's texts and each one's similarity to the first (``likeness``).

    Equivalent to ``fingerprint`` and ``estimate_jaccard``, but duplicate texts within a batch are hashed only once.
    """

    def compare_batch(reference_texts: list[bytes], *other_columns: pa.Array) -> dict:
        text_to_index: dict[bytes, int] = {}
        text_indices = [
            [text_to_index.setdefault(text, len(text_to_index)) for text in column]
            for column in (reference_texts, *map(utf8, other_columns))
        ]
        signatures = scheme.signatures(
            shingle_sets(list(text_to_index), scheme.shingle_words)
        )[np.transpose(text_indices)]
        return {
            "fingerprints": [
                [signature.tobytes() for signature in row] for row in signatures
            ],
            "likeness": (signatures == signatures[:, :1]).mean(axis=2).tolist(),
        }

    return make_text_udf(
        spark, compare_batch, "fingerprints array<binary>, likeness array<double>"
    )(*texts)


def match_fingerprints(
    docs: DataFrame,
    scheme: BandedMinHash = BandedMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Join documents on their LSH bands and verify the Jaccard similarity on the full shingle sets.

    Returns, for each row, ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id in its connected component of
    verified matches. Null texts and texts without words match nothing. Rows with the same id share a ``class_id``,
    which is null if the id is null. Other columns are ignored. Empty input gives an empty result.
    """
    return find_duplicate_clusters(docs, scheme, block_bytes)
