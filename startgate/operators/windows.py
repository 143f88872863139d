"""Skew-resistant window computations that stay distributed when one group is very large.

A plain window sorts each group in one task, which adaptive query execution cannot split. This module
first uses a bounded sample to detect whether any group would overload a task. If so, the rows are
range-partitioned into *slices* of roughly equal size and the window runs per slice. Each slice receives
the context it needs from earlier slices: their row count or their last few rows. Sampling affects
only the partitioning, never the result.

Slice boundaries are literals in the query plan, so a retried task gets the same rows. Computing the
boundaries and the cross-slice context each rescans the sort columns, so pass a stored or materialized table.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lead,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Use one slice per shuffle partition, within these bounds. Groups below the minimum are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.startgate.window.minSliceRows"
MIN_SLICE_ROWS = 25_000
MAX_SLICE_ROWS = 10_000_000
MAX_SLICES = 20_000
# Hash partitioning is balanced enough for groups up to this fraction of a slice.
SMALL_GROUP_FRACTION = 0.25
# The sample size depends on the slice count, so it stays bounded as the table grows.
SAMPLES_PER_SLICE = 20
MIN_SAMPLES = 2_000

_SLICE = "_slice"
_GROUP_HASH = "_group_hash"
_OFFSET = "_offset"
_BORROWED = "_borrowed"
_PLACE = "_place"


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering. A bare column name means ascending, nulls last."""

    name: str
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        value = col(self.name)
        if self.descending:
            return (
                value.desc_nulls_last() if self.nulls_last else value.desc_nulls_first()
            )
        return value.asc_nulls_last() if self.nulls_last else value.asc_nulls_first()

    def reversed(self) -> "SortKey":
        return SortKey(self.name, not self.descending, not self.nulls_last)

    def follows(self, other: Column) -> Column:
        """Return whether the row's value sorts after ``other``, assuming the two differ."""
        value = col(self.name)
        sorts_after = value < other if self.descending else value > other
        return coalesce(
            sorts_after, value.isNull() if self.nulls_last else other.isNull()
        )


SortOrder = Sequence[str | SortKey]


def desc_key(name: str) -> SortKey:
    """Return a descending sort key with nulls last."""
    return SortKey(name, descending=True)


def to_sort_keys(order: SortOrder) -> list[SortKey]:
    """Convert the bare column names in a sort order to ``SortKey`` objects."""
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def _group_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the group keys to use as a window's first partition column.

    The hash resolves most sort comparisons, which is faster than comparing keys with long common prefixes,
    such as race IDs. Its upper 32 bits depend only on the first key, so related rows stay together and
    compress well.
    """
    first_key_hash = F.hash(lit(0), *keys[:1])
    all_keys_hash = xxhash64(lit(0), *keys)
    return shiftleft(first_key_hash.cast("long"), 32).bitwiseOR(
        shiftrightunsigned(all_keys_hash, 32)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    position_col: str | None = None,
    in_key_order: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with row numbers in ``position_col`` if given.

    No slicing is needed, as Spark limits each group to ``limit`` rows per task before the shuffle.
    Within a task, groups are sorted by hash for speed, or by key if ``in_key_order`` is set.
    """
    window = Window.partitionBy(_GROUP_HASH, *keys).orderBy(
        *(k.column() for k in to_sort_keys(order))
    )
    row_number_col = position_col or _PLACE
    return (
        df.withColumn(_GROUP_HASH, lit(0) if in_key_order else _group_hash(keys))
        .withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) <= limit)
        .drop(_GROUP_HASH, _PLACE)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, position_col: str
) -> DataFrame:
    """Add a 1-based row number of type long within each group. With no keys, rows are numbered globally."""
    return OrderedGroups(df, keys, order).compute(df, count=position_col)


class OrderedGroups:
    """Computes window columns over totally ordered groups, splitting oversized groups into slices."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        n_rows: int | None = None,
    ):
        """Plan the slices. Pass ``n_rows`` to avoid recounting ``df`` when planning several sort orders."""
        self._keys = list(keys)
        self._table = self._hashed(df)
        self._group = [_GROUP_HASH, *keys]
        self._order = to_sort_keys(order)
        self._total_order = to_sort_keys([_GROUP_HASH, *order])
        self._cuts = self._plan_cuts(df.count() if n_rows is None else n_rows)

    @property
    def slices(self) -> int:
        """The number of slices, or 1 if no group needs splitting."""
        return len(self._cuts) + 1

    def compute(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]] | None = None,
        reach: int = 0,
        count: str | None = None,
        among: Column | None = None,
    ) -> DataFrame:
        """Add window columns to ``df``, which must have the same rows as the planned table but may have more columns.

        ``build_columns`` returns expressions over the given window that look back at most ``reach`` rows.
        ``count`` names an output column for the running row count, including the current row. If
        ``among`` is given, only rows matching that condition are included in the lookback and the count.
        """
        among = lit(True) if among is None else among
        if self._cuts:
            prepared = self._in_slices(
                self._hashed(df), among, reach, with_offsets=bool(count)
            )
            partition_cols = [*self._group, _SLICE]
            is_original = ~col(_BORROWED)
            offset = coalesce(_OFFSET, lit(0))
        else:
            prepared = self._hashed(df)
            partition_cols = self._group
            is_original = lit(True)
            offset = lit(0)

        window = Window.partitionBy(*partition_cols).orderBy(
            *(key.column() for key in self._order)
        )
        new_columns = build_columns(window) if build_columns else {}
        if count:
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            new_columns[count] = (
                count_if(among & is_original).over(running_window) + offset
            )
        return (
            prepared.withColumns(new_columns)
            .filter(is_original)
            .select(*dict.fromkeys([*df.columns, *new_columns]))
        )

    def _in_slices(
        self, df: DataFrame, among: Column, reach: int, with_offsets: bool
    ) -> DataFrame:
        """Repartition by slice, adding any offsets and lookback rows needed from earlier slices."""
        slice_id = self._slice_no()
        split_group_hashes = ", ".join({str(boundary.group) for boundary in self._cuts})
        split_groups = self._table.filter(
            f"{_GROUP_HASH} IN ({split_group_hashes})"
        ).withColumn(_SLICE, slice_id)
        df = df.withColumns({_SLICE: slice_id, _BORROWED: lit(False)})
        if with_offsets:
            df = self._with_offsets(df, split_groups, among)
        if reach:
            df = df.unionByName(
                self._lead_ins(split_groups.filter(among), reach),
                allowMissingColumns=True,
            )
        return df.repartitionById(self.slices, _SLICE)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_GROUP_HASH, _group_hash(self._keys))

    def _plan_cuts(self, n_rows: int) -> list[Row]:
        """Sample evenly spaced slice boundaries as ``group`` hash and JSON sort ``key``; empty if all groups are small."""
        conf = self._table.sparkSession.conf
        target_slices = max(
            int(conf.get("spark.sql.shuffle.partitions")), n_rows // MAX_SLICE_ROWS
        )
        min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
        n_slices = min(target_slices, n_rows // min_rows, MAX_SLICES)
        if n_slices < 2:
            return []

        sample_size = max(n_slices * SAMPLES_PER_SLICE, MIN_SAMPLES)
        sort_cols = [key.name for key in self._total_order]
        sample = (
            self._table.select(*sort_cols)
            .sample(min(1.0, sample_size / n_rows), seed=1)
            .orderBy(*(key.column() for key in self._total_order))
            .limit(2 * sample_size)
            .select(
                col(_GROUP_HASH).alias("group"),
                to_json(struct(*sort_cols)).alias("key"),
            )
            .collect()
        )
        stride = math.ceil(len(sample) / n_slices)
        max_group_size = (
            max(Counter(row.group for row in sample).values()) * n_rows / len(sample)
        )
        return (
            sample[stride::stride]
            if max_group_size > max(min_rows, SMALL_GROUP_FRACTION * n_rows / n_slices)
            else []
        )

    def _slice_no(self) -> Column:
        """Return the row's slice ID: the number of boundaries at or before it, found by binary search."""
        key_schema = self._table.select(*(key.name for key in self._total_order)).schema
        boundaries = from_json(
            lit(f"[{','.join(boundary.key for boundary in self._cuts)}]"),
            ArrayType(key_schema),
        )

        def is_at_or_after(boundary: Column) -> Column:
            condition = lit(True)
            for key in reversed(self._total_order):
                is_equal = col(key.name).eqNullSafe(boundary[key.name])
                condition = when(is_equal, condition).otherwise(
                    key.follows(boundary[key.name])
                )
            return condition

        def advance(index: Column, step: Column) -> Column:
            probe = index + step
            return when(
                (probe <= len(self._cuts)) & is_at_or_after(get(boundaries, probe - 1)),
                probe,
            ).otherwise(index)

        steps = [2**power for power in reversed(range(len(self._cuts).bit_length()))]
        return aggregate(lit(steps), lit(0), advance)

    def _with_offsets(
        self, df: DataFrame, split_groups: DataFrame, among: Column
    ) -> DataFrame:
        """Add the count of the group's rows matching ``among`` in earlier slices, or null if it has no earlier slice."""
        join_keys = [*self._keys, _SLICE]
        prior_slices = (
            Window.partitionBy(*self._group)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            split_groups.groupBy(_GROUP_HASH, *join_keys)
            .agg(count_if(among).alias("count"))
            .select(
                *(col(name).alias(f"_of_{name}") for name in join_keys),
                F.sum("count").over(prior_slices).alias(_OFFSET),
            )
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in join_keys
        ]
        # Safe to broadcast: at most two groups per slice are split, so there are at most 2 * MAX_SLICES offsets.
        return df.join(broadcast(offsets), join_condition, "left")

    def _lead_ins(self, split_groups: DataFrame, reach: int) -> DataFrame:
        """Return the lookback rows for each slice of a split group: copies of the ``reach`` preceding rows."""
        reverse_order = [key.reversed() for key in self._order]
        tail_rows = self._hashed(
            top_n_per_group(split_groups, [*self._keys, _SLICE], reverse_order, reach)
        )
        last_slice_by_group = {
            boundary.group: slice_id for slice_id, boundary in enumerate(self._cuts, 1)
        }
        map_entries = ", ".join(
            f"{group}L, {slice_id}" for group, slice_id in last_slice_by_group.items()
        )
        last_slice = expr(f"map({map_entries})[{_GROUP_HASH}]")
        # Replicate each row to every later slice, up to the one containing the row ``reach`` positions after it.
        group_window = Window.partitionBy(*self._group).orderBy(
            *(key.column() for key in self._order)
        )
        last_target_slice = coalesce(lead(_SLICE, reach).over(group_window), last_slice)
        return (
            tail_rows.withColumn("_until", last_target_slice)
            .filter(col("_until") > col(_SLICE))
            .withColumn(_SLICE, explode(sequence(col(_SLICE) + 1, "_until")))
            .withColumn(_BORROWED, lit(True))
            .drop("_until")
        )
