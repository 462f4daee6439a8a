import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from topicrec.llm import queries
from topicrec.llm.batches import limit_arrow_batch_bytes
from topicrec.llm.encoding import Encoder
from topicrec.llm.shard_format import get_bit_width, pack, unpack
from topicrec.llm.token_files import TokenFiles, write_token_files

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000aé1!'🙂",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 24, 31, 32])
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(9).integers(0, 2**bits, 1000), 2**bits - 1)
    packed = pack(ids, bits)
    assert get_bit_width(2**bits) == bits
    assert len(packed) == -(-len(ids) * bits // 8)
    assert unpack(packed, bits, len(ids)).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack(ids + 1, bits)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert [ids.tolist() for ids in encoder.encode(texts).split()] == list(
        map(encode, texts)
    )


def test_word_cache_eviction_preserves_token_ids(monkeypatch, corpus, path, encode):
    monkeypatch.setattr("topicrec.llm.encoding._REMEMBERED_BYTES", 2_000)
    small_cache_encoder = Encoder(path)
    for doc in corpus[:30]:
        assert small_cache_encoder.encode([doc["text"]]).values.tolist() == encode(
            doc["text"]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = queries.tokenizer_file("word_bpe_49k.json")
    texts = ["Two  WORDS here", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = Encoder(path).encode(texts).split()
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_special_tokens_can_be_encoded_as_plain_text(path):
    texts, eot_id = ["a <|endoftext|> b"], 50_256
    assert eot_id in Encoder(path).encode(texts).values
    ids = Encoder(path, plain_specials=True).encode(texts).values
    assert (
        eot_id not in ids and Tokenizer.from_file(path).decode(ids.tolist()) == texts[0]
    )


def test_sample_token_files_match_tokenizer_output(spark, corpus_dir, corpus, encode):
    expected, offset = [], 0
    for doc in sorted(corpus, key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_files(spark, corpus_dir).collect()) == expected


def test_edge_case_rows_form_contiguous_stream_with_random_access(
    spark, tmp_path, many_partitions, monkeypatch, path, encode
):
    monkeypatch.setattr("topicrec.llm.token_files.SLICE_BYTES", 1)
    texts = ["no id", *EDGE_CASE_TEXTS, "once", "twice", "twice"]
    ids = [None, *range(-3, len(EDGE_CASE_TEXTS) - 3), 2**62, 2**62, 2**62]
    out_dir = f"{tmp_path}/token files"
    write_token_files(
        documents(spark, texts[::-1], ids[::-1]), path, out_dir, 70_000, 1
    )
    # Simulate a partial shard left by a failed task.
    Path(out_dir, "shard-00000000-000000-lost.bin").write_bytes(b"half")

    token_files = TokenFiles.open(spark, out_dir)
    expected = [[*encode(t), 70_000] for t in texts]
    assert (token_files.bits, len(token_files.shards)) == (17, len(texts))
    rows = token_files.documents(spark).orderBy("start").collect()
    assert [row.doc_id for row in rows] == ids
    assert [row.ids for row in rows[:-3]] == expected[:-3]
    assert sorted(row.ids for row in rows[-3:]) == sorted(expected[-3:])
    stream = [token for row in rows for token in row.ids]
    for start, end in [
        (0, len(stream)),
        (3, 3),
        (5, 70),
        (len(stream) - 1001, len(stream) - 2),
    ]:
        assert token_files.read(start, end).tolist() == stream[start:end]
    with pytest.raises(IndexError):
        token_files.read(0, len(stream) + 1)


def test_empty_input_writes_empty_stream_and_overwrite_is_rejected(
    spark, tmp_path, path
):
    empty_df = documents(spark, [])
    assert (
        write_token_files(empty_df, path, f"{tmp_path}/tokens")
        .documents(spark)
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, path, f"{tmp_path}/tokens")


def test_arrow_batch_limit_applies_only_inside_context_manager(spark):
    texts_df = documents(spark, ["word " * 200] * 100).select("text").coalesce(1)

    def get_max_batch_size():
        def count_batch_rows(batches):
            return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

        return max(texts_df.mapInArrow(count_batch_rows, "n bigint").collect()).n

    with limit_arrow_batch_bytes(spark, 10_000):
        assert get_max_batch_size() <= 11
    assert get_max_batch_size() == 100
