"""Five-stage pipeline that converts raw documents into packed training tokens.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the labels and benchmark tables,
and processes the full output of the previous stage. All but the last preserve the document columns.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.llm.decontamination import drop_contaminated
from topicrec.llm.near_duplicates import drop_near_duplicates
from topicrec.llm.quality import fit_quality
from topicrec.llm.queries import (
    packed_tokens,
    read_corpus_table,
    plan_training_mix,
    trusted_documents,
)
from topicrec.session import create_session_builder
from topicrec.sources.outputs import OutputStore, compute_table_fingerprint
from topicrec.sources.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained with trusted documents as positives."""
    return fit_quality(docs, trusted_documents(spark, sf_dir)).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    mixed_df = plan_training_mix(docs).documents(docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return an index of each document's position, length and checksum."""
    return packed_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the output of the final stage.

    Each stage's result is written under ``output``, which defaults to a scratch directory. A rerun
    with the same output path and input tables resumes after the last completed stage.
    """
    output_store = OutputStore(spark, output or new_scratch_path(spark, "corpus"))
    if output:
        tables = ("documents", "labels", "benchmark")
        output_store.claim(
            {
                t: compute_table_fingerprint(read_corpus_table(spark, sf_dir, t))
                for t in tables
            }
        )

    def write_stage(stage, docs: DataFrame, folder: str) -> None:
        if stage is write_tokens:
            stage = partial(stage, folder=f"{folder}/tokens")
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/rows")

    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        folder = output_store.write_once(name, partial(write_stage, stage, docs))
        docs = spark.read.parquet(f"{folder}/rows")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="the folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    index = run(
        create_session_builder("corpus-pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
    )
    index.agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
