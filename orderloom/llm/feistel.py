"""A keyed permutation of mixed-radix numbers, implemented as an alternating Feistel network in column expressions.

The even and odd positions form the two halves. Each round adds a keyed hash of one half to every
digit of the other, modulo that digit's radix. Subtraction inverts a round, so the network is a
bijection on exactly the given domain, for any number of digits and any radices.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.expressions import let

ROUNDS = 10

# For a class covering a third of the domain, the probability of this many consecutive misses is below 1e-22.
_MAX_CYCLE_WALK_STEPS = 128


def permute(
    values: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation, or its ``inverse``, to an array of ints, each in ``[0, radix)``."""

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_index) % 2 == 0

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            offset = F.conv(F.substring(_digest(seed, position), 1, 12), 16, 10).cast(
                "bigint"
            )
            shifted = F.pmod(
                digit - offset if inverse else digit + offset, radices[position]
            ).cast("int")
            return F.when(is_active(position), shifted).otherwise(digit)

        inactive_half = F.filter(state, lambda _, position: ~is_active(position))
        round_seed = _digest(key, round_index, radices, inactive_half)
        return let(
            round_seed,
            lambda seed: F.transform(
                state, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )

    round_indices = sorted(range(ROUNDS), reverse=inverse)
    return F.aggregate(F.lit(round_indices), values.cast("array<int>"), apply_round)


def permute_within_class(
    values: Column,
    radices: Column,
    key: Column,
    classify: Callable[[Column], Column],
    inverse: bool = False,
) -> Column:
    """Repeat :func:`permute` until ``classify`` assigns the result to the same class as ``values``.

    This is cycle walking (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002), which is
    a bijection within each class. Each class must cover at least a third of the domain.
    """

    def apply_step(state: Column, step: Column) -> Column:
        is_done = (step > 1) & classify(state).eqNullSafe(classify(values))
        return F.when(is_done, state).otherwise(permute(state, radices, key, inverse))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
        values.cast("array<int>"),
        apply_step,
    )


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *(part.cast("string") for part in parts)), 256)
