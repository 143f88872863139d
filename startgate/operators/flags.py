"""Pack flag columns into a bitmask. Shuffles and sorts use eight bytes per column, however small its type."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from startgate.schemas import FLAGS

# The bitmask, and a fallback array of the original values for rows where any flag is neither 0 nor 1.
PACKED_COLUMNS = _BITS, _OTHERS = "_flag_bits", "_other_flags"


def pack_flags(df: DataFrame) -> DataFrame:
    """Losslessly replace the flag columns with ``PACKED_COLUMNS``."""
    bitmask_expr = " | ".join(
        f"shiftleft({name}, {position})" for position, name in enumerate(FLAGS)
    )
    fallback_expr = (
        f"if(({' | '.join(FLAGS)}) IN (0, 1), NULL, array({', '.join(FLAGS)}))"
    )
    return df.withColumns(
        {_BITS: expr(bitmask_expr), _OTHERS: expr(fallback_expr)}
    ).drop(*FLAGS)


def unpack_flags(df: DataFrame) -> DataFrame:
    """Reverse ``pack_flags``, appending the flags as the last columns."""
    flag_columns = {
        name: expr(
            f"if({_OTHERS} IS NULL, shiftright({_BITS}, {position}) & 1, {_OTHERS}[{position}])"
        )
        for position, name in enumerate(FLAGS)
    }
    return df.withColumns(flag_columns).drop(*PACKED_COLUMNS)


def apply_with_packed_flags(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with the flags packed. It must only add columns and must not read the flags."""
    if not set(FLAGS) <= set(df.columns):
        return transform(df)
    transformed_df = unpack_flags(transform(pack_flags(df)))
    return transformed_df.select(*dict.fromkeys([*df.columns, *transformed_df.columns]))
