"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before them in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For many integers, sorting is quicker than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of indexes, in order."""
    packed = distinct(first.astype(np.int64) << 32 | second)
    return packed >> 32, packed & 0xFFFFFFFF


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every index inside the given ranges, as the number of its range and the index itself."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut all rows into consecutive slices that weigh at most ``limit``, or hold one heavier row."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite spans that overlap or touch within the texts at ``offsets``: each one's text, start and end."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    texts = np.searchsorted(offsets, starts, "right") - 1
    opens = run_start_mask(texts)
    opens[1:] |= starts[1:] > reach[:-1]
    return texts[opens], starts[opens], reach[np.roll(opens, -1)]


def group_values_by_row(
    rows: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Gather values into one list per row. ``rows`` is ascending and names the row of each value."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def build_span_lists(
    texts: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merged spans as a list of ``start`` and ``length`` per text, counted from that text's beginning."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[texts], ends - starts], ["start", "length"]
    )
    return group_values_by_row(texts, spans, len(offsets) - 1)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their ``text`` holds at most ``max_bytes``, or a single longer text."""
    for batch in batches:
        for rows in bounded_slices(
            np.diff(to_bytes_and_offsets(batch["text"])[1]), max_bytes
        ):
            yield batch[rows]


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer ``key``, so that none divides the rows of a key."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
