"""Bloom filter for pruning rows with no matching join key before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.runtime import materialize

WORDS = 2**18


class BloomFilter:
    """A Bloom filter over the `keys` of a DataFrame, in which each key sets three bits of one 64-bit word.

    It has at most `WORDS` rows regardless of key count, so it can always be broadcast. There are no false negatives,
    but the false positive rate is about 1% at a million keys, so it must be followed by an exact join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        hash_sql = f"xxhash64({', '.join(keys)})"
        self._word = F.expr(f"pmod(shiftright({hash_sql}, 18), {WORDS})")
        self._bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        words = df.groupBy(self._word.alias("sieve_word")).agg(
            F.bit_or(self._bits).alias("sieve_bits")
        )
        self._words = materialize(words)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = self._bits.bitwiseAND(F.bitwise_not("sieve_bits")) == 0
        return df.join(
            F.broadcast(self._words),
            (self._word == F.col("sieve_word")) & all_bits_set,
            how,
        )
