from collections import Counter, defaultdict
from random import Random

import pyarrow as pa

from topicrec.llm import shared_keys
from topicrec.llm.shared_keys import find_shared_key_members
from topicrec.sources.scratch import materialize

SCHEMA = "member bigint, keys array<bigint>"


def test_finds_shared_keys_within_and_across_partitions(spark):
    rng, hot_key, min_int64 = Random(1), 0, -(2**63)
    member_keys = {
        member: rng.choices(range(1, 3000), k=member % 5) for member in range(600)
    }
    member_keys |= {
        member: [*member_keys[member], hot_key, hot_key] for member in range(0, 600, 3)
    }
    member_keys |= {min_int64: [min_int64], 2**63 - 1: [min_int64], 700: [-1, -1]}
    rows = [*member_keys.items(), *rng.choices(list(member_keys.items()), k=400)]
    rows += [(700, member_keys[700])] * 99
    rng.shuffle(rows)
    key_entries = defaultdict(set)
    for member, keys in rows:
        for key in keys:
            key_entries[key].add((key, member, keys.index(key)))

    result_df = find_shared_key_members(
        materialize(spark.createDataFrame(rows, SCHEMA), "keys")
    )
    expected = [
        entry
        for entries in key_entries.values()
        if len(entries) > 1
        for entry in entries
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_task_emits_at_most_two_hot_key_members_per_salt():
    batch = pa.record_batch({"member": range(5000), "keys": [[7]] * 5000})
    (entries,) = shared_keys._explode_and_salt_keys([batch, batch])
    assert len(entries) == 5000
    assert max(Counter(entries["salt"].to_pylist()).values()) == 2


def test_empty_input_or_empty_key_arrays_return_no_rows(spark):
    for rows in ([], [(1, []), (2, [])]):
        assert find_shared_key_members(spark.createDataFrame(rows, SCHEMA)).isEmpty()
