"""Test shuffling records in blocks, both directly and through intermediate relay stages."""

import numpy as np
import pyarrow as pa
import pytest

from startgate.llm import exchange
from startgate.llm.exchange import Exchange, iter_buckets


def generate_random_records(n_fields: int, n_records: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        -(1 << 63), 1 << 63, (n_fields, n_records)
    )


@pytest.mark.parametrize("fan_out, n_shuffles", [(50, 1), (8, 2), (4, 3)])
def test_each_record_reaches_its_bucket_exactly_once(
    spark, monkeypatch, fan_out, n_shuffles
):
    monkeypatch.setattr(exchange, "RECORDS_AT_ONCE", 7)
    shuffle = Exchange(50, fan_out)
    inputs = [
        generate_random_records(*shape, seed)
        for seed, shape in enumerate([(3, 500), (4, 300), (3, 1), (3, 0), (3, 400)])
    ]
    blocks = [
        shuffle.send(records, records[0].view(np.uint64), sender)
        for sender, records in enumerate(inputs)
    ]
    shuffled = shuffle.deliver(
        spark.createDataFrame(pa.Table.from_batches(blocks).combine_chunks())
    ).toArrow()

    actual = [
        (
            bucket,
            sorted(record for records in matrices for record in records.T.tolist()),
        )
        for bucket, matrices in iter_buckets(shuffled.to_batches())
    ]
    expected = sorted(record for records in inputs for record in records.T.tolist())
    assert len(shuffle.widths) == n_shuffles
    assert sorted(actual) == [
        (n, [record for record in expected if record[0] % 2**64 % 50 == n])
        for n in range(50)
    ]


@pytest.mark.parametrize(
    "n_buckets", [1, exchange.FAN_OUT, exchange.FAN_OUT + 1, 25_000_000, 10**10]
)
def test_block_count_is_bounded_by_fan_out(n_buckets):
    records = generate_random_records(3, 100_000)
    assert (
        len(Exchange(n_buckets).send(records, records[0].view(np.uint64), 0))
        <= exchange.FAN_OUT
    )


def test_task_retry_routing_is_independent_of_record_order():
    def get_relay_by_key(*batches):
        blocks = [
            Exchange(1_000, 10).send(batch, batch[0].view(np.uint64), 123)
            for batch in batches
        ]
        return {
            key: relay
            for relay, matrices in iter_buckets(blocks)
            for records in matrices
            for key in records[0]
        }

    records = generate_random_records(2, 300)
    assert get_relay_by_key(records) == get_relay_by_key(
        records[:, :99:-1], records[:, :100]
    )
