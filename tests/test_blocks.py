import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from topicrec.models import als_steps, blocks


@pytest.fixture(autouse=True)
def outside_a_worker(monkeypatch):
    monkeypatch.setattr(blocks, "_spare_worker_the_sweep", lambda: None)


def test_message_serialization_round_trip_is_zero_copy():
    sent = blocks.Message(1, 2, "vectors", np.arange(5), np.arange(15.0).reshape(5, 3))
    (received,) = blocks._deserialize_inbox(blocks._serialize_messages([sent]))[
        "vectors"
    ]
    assert received[:3] == sent[:3] and np.array_equal(received.values, sent.values)
    assert np.shares_memory(received.values, sent.values)


def test_downcast_preserves_values():
    columns = {
        "a": [-128, 127],
        "b": [0, 128],
        "c": [None, 2**63 - 1],
        "d": [-(2**31), -7],
    }
    downcast = blocks._downcast_batch(pa.record_batch(columns))
    assert downcast.to_pydict() == columns
    assert [dtype.bit_width for dtype in downcast.schema.types] == [8, 16, 64, 32]


@pytest.mark.parametrize(
    ("millions", "n_blocks"), [(12, 12), (13, 12), (16, 24), (73, 60)]
)
def test_large_matrix_block_count_is_multiple_of_task_slots(
    monkeypatch, millions, n_blocks
):
    monkeypatch.setattr(blocks, "task_slots", lambda spark: 12)
    assert (
        blocks.plan_partitions(None, millions * 10**6, limit=10**6).n_blocks == n_blocks
    )


def make_ratings_block(ids, partners, partner_blocks):
    columns = {"id": ids, "partner": partners, "partner_block": partner_blocks}
    return als_steps.pack_block(
        pa.table(columns | {"sum_for_partner": [False] * len(ids)})
    )


def test_received_vectors_are_indexed_in_arrival_order():
    block = make_ratings_block([1, 1, 2, 2], [10, 30, 20, 30], [1, 0, 1, 0])
    received = [
        *als_steps._send_to_partner_blocks(
            0, make_ratings_block([30, 30], [1, 2], [0, 0]), np.array([[30.0]])
        ),
        *als_steps._send_to_partner_blocks(
            1, make_ratings_block([10, 20], [1, 2], [0, 0]), np.array([[10.0], [20.0]])
        ),
    ]
    vectors = als_steps._rotate_vectors(received, np.eye(1))[:, 0]
    assert vectors.tolist() == [30, 10, 20, 0]
    assert vectors[block["held_partners"]].tolist() == [10, 30, 20, 30]


def test_messages_omit_per_vector_ids():
    block = make_ratings_block(range(100), [7] * 100, [3] * 100)
    vectors = np.ones((100, 10))
    (message,) = als_steps._send_to_partner_blocks(0, block, vectors)
    assert (
        message.block == 3
        and message.ids.nbytes + message.values.nbytes == vectors.nbytes + 8
    )
