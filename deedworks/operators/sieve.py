"""Prefilter a large table before a join's shuffle when the other side has too many keys to broadcast.

This is a blocked Bloom filter stored as a table: every key sets a few bits in one of a fixed number of 64-bit words.
It has at most one row per word regardless of the key count, so it can always be broadcast. A row whose bits are not
all set matches no key. The rest go on to the exact join, so a saturated filter costs time but changes no result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import to_aliased_columns

# About 100 MB when broadcast. The false positive rate is 1% for 10 million keys and 16% for 30 million.
MAX_WORDS = 2**21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter over the ``columns`` of ``keys``, sized for about ``expected_count`` distinct keys.

    Rows to be filtered must have those columns with the same types. Null is treated as a regular value.
    """

    def __init__(self, keys: DataFrame, columns: Sequence[str], expected_count: int):
        key_hash = f"xxhash64({', '.join(columns)})"
        num_words = min(expected_count // _KEYS_PER_WORD + 1, MAX_WORDS)
        word_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
        self.words = keys.groupBy(*to_aliased_columns(_sieve_word=word_index)).agg(
            *to_aliased_columns(_sieve_bits=f"bit_or({bitmask})")
        )
        self._passes = F.expr(
            f"{word_index} = _sieve_word AND (({bitmask}) & ~_sieve_bits) = 0"
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives, without shuffling them."""
        return rows.join(F.broadcast(self.words), self._passes, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key: the exact complement of ``possible``."""
        return rows.join(F.broadcast(self.words), self._passes, "left_anti")
