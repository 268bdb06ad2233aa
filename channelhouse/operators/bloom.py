"""A Bloom filter built from DataFrame operations, used to drop most rows before a shuffle.

The filter is stored as a table of its non-zero 64-bit words. Each hash selects one word and three
bits in it, so a membership test is a single broadcast join. The table never has more rows than the
filter has words: exceeding its capacity raises the false positive rate, which affects performance
but not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.sources.scratch import staged_table

NUM_PROBES = 3
# Sized for ten million keys at a false positive rate of about 1%.
DEFAULT_NUM_WORDS = 2**21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` 64-bit words.

    ``words`` has the columns ``filter_word``, a unique index below ``size``, and ``filter_bits``.
    """

    words: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, hash_col: Column, num_words: int = DEFAULT_NUM_WORDS
    ) -> BloomFilter:
        """Build a filter containing the 64-bit hash of every row."""
        return cls.of_cells(explode_bit_positions(df, hash_col, num_words), num_words)

    @classmethod
    def of_cells(cls, bit_positions: DataFrame, num_words: int) -> BloomFilter:
        """Build a filter of ``num_words`` words from the output of ``explode_bit_positions``.

        The positions must have been computed for a size that is a multiple of ``num_words``.
        """
        word_index = (F.shiftrightunsigned("cell", 6) % num_words).alias("filter_word")
        bits = F.bit_or(_bit_mask(F.col("cell") % 64)).alias("filter_bits")
        return cls(bit_positions.groupBy(word_index).agg(bits), num_words)

    def suspects(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter, without shuffling ``df``."""
        return self._select(df, hash_col, passing=True)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, building the filter once."""
        staged_filter = BloomFilter(staged_table(self.words), self.size)
        return staged_filter._select(df, hash_col, True), staged_filter._select(
            df, hash_col, False
        )

    def _select(self, df: DataFrame, hash_col: Column, passing: bool) -> DataFrame:
        join_condition = _word_index(hash_col, self.size) == F.col("filter_word")
        mask = reduce(
            lambda a, b: a.bitwiseOR(b), map(_bit_mask, _bit_offsets(hash_col))
        )
        might_contain = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = df.join(F.broadcast(self.words), join_condition, "left")
        return joined.filter(might_contain if passing else ~might_contain).drop(
            "filter_word", "filter_bits"
        )


def explode_bit_positions(df: DataFrame, hash_col: Column, num_words: int) -> DataFrame:
    """Emit one ``cell`` row per distinct bit that each input row sets in a ``num_words`` filter."""
    hash_value = F.col("hashed")
    positions = F.array(
        *(
            _word_index(hash_value, num_words) * 64 + offset
            for offset in _bit_offsets(hash_value)
        )
    )
    hashes = df.select(hash_col.alias("hashed"))
    return hashes.select(F.explode(F.array_distinct(positions)).alias("cell"))


def _word_index(hash_col: Column, num_words: int) -> Column:
    return F.shiftrightunsigned(hash_col, 6 * NUM_PROBES) % num_words


def _bit_offsets(hash_col: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(hash_col, 6 * probe).bitwiseAND(63)
        for probe in range(NUM_PROBES)
    ]


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
