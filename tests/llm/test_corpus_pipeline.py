from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words
from topicrec.llm.token_files import TokenFiles
from topicrec.sources.outputs import OutputStore


def test_applies_every_stage_and_reuses_outputs_on_rerun(
    spark, corpus_dir, corpus, tmp_path
):
    index = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dirs = OutputStore(spark, str(tmp_path)).finished()
    filtered, deduped, clean, mixed = (
        pq.read_table(f"{stage_dirs[name]}/rows").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(rows[0]) == list(corpus[0]) for rows in (filtered, deduped, clean, mixed)
    )
    assert len(corpus) > len(filtered) > len(deduped) > len(clean) > 0.6 * len(corpus)
    assert len({doc["text"] for doc in deduped}) == len(deduped)
    benchmark_items = pq.read_table(f"{corpus_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert not any(item in doc["text"] for doc in clean for item in benchmark_items)

    words_before, words_after = (
        sum(len(split_words(doc["text"])) for doc in rows) for rows in (clean, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=64)
    assert {doc["doc_id"] for doc in mixed} <= {doc["doc_id"] for doc in clean}
    assert Counter(row.doc_id for row in index) == Counter(
        doc["doc_id"] for doc in mixed
    )
    token_files = TokenFiles.open(spark, f"{stage_dirs['token_files']}/tokens")
    assert token_files.read(0, sum(row.n_tokens for row in index))[-1] == 0

    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(index)
    assert OutputStore(spark, str(tmp_path)).finished() == stage_dirs
    with pytest.raises(ValueError, match="belongs to a run"):
        corpus_pipeline.run(
            spark, corpus_dir.replace("sf0.01", "sf0.001"), str(tmp_path)
        )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "one row", "one row", "no id"]], ids=len
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, texts):
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None][: len(texts)]
    nulls = [None] * len(texts)
    docs = documents(spark, texts, ids, lang=nulls, source=nulls, n_chars=nulls)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert {row.doc_id for row in result_df.collect()} <= set(ids)
    assert name == "token_files" or result_df.columns == docs.columns
