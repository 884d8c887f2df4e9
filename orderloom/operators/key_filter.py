"""Bloom filter for pre-filtering a large table before a join, so that only candidate rows are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import stage

# Caps the broadcast at half a million 64-bit words. The false positive rate is about 3% per million keys.
_NUM_BITS = 1 << 25
_SPOT = "_orderloom_spot"
_WORD = "_orderloom_word"
_MASK = "_orderloom_mask"


class KeyFilter:
    """A staged Bloom filter over ``keys``, small enough to broadcast regardless of the key count."""

    def __init__(self, keys: DataFrame, n_bits: int = _NUM_BITS):
        self._spot = F.pmod(
            F.xxhash64(
                *(F.col(field.name).cast(field.dataType) for field in keys.schema)
            ),
            F.lit(n_bits),
        )
        bit_positions_df = keys.select(self._spot.alias(_SPOT))
        mask = F.bit_or(F.expr(f"shiftleft(1L, int({_SPOT} % 64))"))
        self._words = stage(
            bit_positions_df.groupBy(F.shiftright(_SPOT, 6).alias(_WORD)).agg(
                mask.alias(_MASK)
            )
        )

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a non-null ``flag_column`` that is true for every row matching a key, using null-safe equality.

        False positives are possible, so flagged rows still need an exact check.
        """
        hashed_df = df.withColumn(_SPOT, self._spot)
        joined_df = hashed_df.join(
            F.broadcast(self._words), F.shiftright(_SPOT, 6) == F.col(_WORD), "left"
        )
        is_set = F.getbit(_MASK, (F.col(_SPOT) % 64).cast("int")).eqNullSafe(1)
        return joined_df.withColumn(flag_column, is_set).drop(_SPOT, _WORD, _MASK)
