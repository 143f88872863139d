"""A keyed Feistel permutation over mixed-radix numbers, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from startgate.llm.expressions import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of symbols, each in the range ``[0, radix)``.

    The Feistel halves are the even and odd positions. Each round adds a SHA-256 function of the key, the
    round number and the other half to one half, modulo its radices. ``inverse`` applies the inverse mapping.
    """

    def apply_rounds(moduli: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_symbol(seed: Column, symbol: Column, pos: Column) -> Column:
                shift = conv(
                    substring(sha2(concat_ws(":", seed, pos), 256), 1, 15), 16, 10
                ).cast("long")
                shifted = pmod(
                    symbol - shift if inverse else symbol + shift, moduli[pos]
                )
                return when(pos % 2 == round_index % 2, shifted).otherwise(symbol)

            other_half = F.filter(state, lambda _, pos: pos % 2 != round_index % 2)
            message = concat_ws(
                ":", key, round_index, moduli.cast("string"), other_half.cast("string")
            )
            return let(
                sha2(message, 256),
                lambda seed: transform(
                    state, lambda s, pos: shift_symbol(seed, s, pos)
                ),
            )

        rounds = list(range(ROUNDS))
        return aggregate(
            lit(rounds[::-1] if inverse else rounds),
            symbols.cast("array<long>"),
            apply_round,
        )

    return let(radices, apply_rounds)
