"""Predefined queries over a directory containing the documents, labels, benchmark and pages tables.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.llm.decontamination import report_contamination
from topicrec.llm.language import learn_profiles
from topicrec.llm.line_dedup import remove_repeated_lines
from topicrec.llm.mixing import Mix, MixSettings, plan_mix
from topicrec.llm.near_duplicates import SimilarityRule, group_near_duplicates
from topicrec.llm.quality import fit_quality
from topicrec.llm.token_counts import UnigramVocabulary, count_tokens
from topicrec.llm.token_files import write_token_files
from topicrec.llm.url_filter import ALLOW, BLOCK, RULES, apply_url_rules
from topicrec.session import create_small_dataframe
from topicrec.sources.files import is_directory, require_paths_exist
from topicrec.sources.parquet import read_table, read_text_table
from topicrec.sources.scratch import new_scratch_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SOURCE_WEIGHTS = (3, 1, 2)
# Allow and block rules for sites and their paths: (verdict, host, path).
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, advertising or spam sites.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of ``TABLES``. A single-file documents table is split across multiple tasks."""
    path = f"{sf_dir}/{name}.parquet"
    require_paths_exist(spark, path)
    read = (
        read_text_table
        if name == "documents" and not is_directory(spark, path)
        else read_table
    )
    return read(spark, path, TABLES[name])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, sf_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus in at most two passes, cycling through ``SOURCE_WEIGHTS``."""
    settings = MixSettings(volume=1.5, max_passes=2)
    return plan_mix(
        docs, lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))), settings
    )


def packed_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write byte-level BPE token ids to ``folder`` (default: scratch) and return their index."""
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    output_files = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    return output_files.documents(spark, with_ids=False)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that ``plan_training_mix`` selects from each document."""
    return plan_training_mix(read_corpus_table(spark, sf_dir)).usage()


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document using unigram segmentation with a SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    return count_tokens(read_corpus_table(spark, sf_dir), vocabulary)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language, with one of five folds ``held_out`` from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _assign_fold(5) == 0
    predictions = learn_profiles(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "distance"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, with one of three folds ``held_out`` from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _assign_fold(3) == 1
    scores = fit_quality(
        docs.where(~held_out), trusted_documents(spark, sf_dir)
    ).classify(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    rule = SimilarityRule(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_corpus_table(spark, sf_dir), rule)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's location, length and checksum."""
    return packed_tokens(read_corpus_table(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within an edit distance of two of an earlier line from each document."""
    return remove_repeated_lines(read_corpus_table(spark, sf_dir))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched item and its position."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return report_contamination(read_corpus_table(spark, sf_dir), benchmark)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict by site ``rule``, falling back to a host keyword ``pattern``."""
    site_rules = [(host, path, verdict, 1) for verdict, host, path in SITE_RULES]
    keyword_rules = [(f"*^{word}^*", "", BLOCK, 0) for word in UNWANTED_HOST_WORDS]
    columns = ("host", "path", "verdict", "priority")
    rules = [
        dict(zip(columns, rule, strict=True)) for rule in site_rules + keyword_rules
    ]
    verdicts = apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"),
        create_small_dataframe(spark, rules, RULES),
    )
    rule, pattern = (
        F.when(F.col("priority") == level, F.col("rule")) for level in (1, 0)
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
