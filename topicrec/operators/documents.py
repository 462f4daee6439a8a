"""The vocabulary and per-user bag-of-words documents, built from the nouns in book descriptions.

Documents have one row per user and term, so even the largest is distributed across tasks.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.functions.hashing import bucket
from topicrec.operators.joins import can_broadcast, skew_join
from topicrec.operators.ranking import add_row_number
from topicrec.session import task_slots
from topicrec.sources.scratch import materialize

TERMS_PER_CHUNK = 128
# Target number of rated-item terms per task, small enough to aggregate without spilling.
TERMS_PER_TASK = 500_000


@dataclass(frozen=True)
class Corpus:
    """Term counts for the book descriptions.

    ``vocabulary`` (term, term_id, n) covers all records, even if superseded or never purchased.
    ``item_terms`` (item_id, term_id, n) covers each item's latest record.
    """

    vocabulary: DataFrame
    item_terms: DataFrame


def count_terms_per_record(nouns: DataFrame) -> DataFrame:
    """Count each term's occurrences per record, returning record_id, item_id, term, n."""
    return nouns.groupBy("record_id", "item_id", "term").agg(F.count("*").alias("n"))


def aggregate_term_counts(record_terms: DataFrame) -> DataFrame:
    """Return each term's total count (``n``) and document frequency (``n_records``)."""
    return record_terms.groupBy("term").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_records")
    )


def get_frequency_order() -> list[Column]:
    """Return the vocabulary sort order: count descending, then term ascending."""
    return [F.desc("n"), F.asc("term")]


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Sum ``n`` per ``term`` and assign term ids from 0, ordered by ``get_frequency_order``."""
    totals = counts.groupBy("term").agg(F.sum("n").alias("n"))
    numbered = add_row_number(totals, get_frequency_order(), "term_id")
    return numbered.select("term", F.col("term_id").cast("int"), "n")


def get_latest_item_terms(texts: DataFrame, record_terms: DataFrame) -> DataFrame:
    """Return the term counts of each item's latest record: item_id, term, n."""
    latest = texts.groupBy("item_id").agg(F.max("record_id").alias("record_id"))
    return record_terms.join(latest.select("record_id"), "record_id", "left_semi").drop(
        "record_id"
    )


def attach_term_ids(
    terms: DataFrame, vocabulary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Map ``term`` to ``term_id``. Unknown terms are dropped, or get null with ``how="left"``."""
    return skew_join(terms, vocabulary.select("term", "term_id"), "term", how).drop(
        "term"
    )


def build_corpus(texts: DataFrame, nouns: DataFrame) -> Corpus:
    """Build a corpus from ``nouns`` (record_id, item_id, term) any analyser found in ``texts``."""
    record_terms = materialize(count_terms_per_record(nouns), "record-terms")
    vocabulary = build_vocabulary(record_terms)
    item_terms = attach_term_ids(get_latest_item_terms(texts, record_terms), vocabulary)
    return Corpus(
        vocabulary, materialize(item_terms.select("item_id", "term_id", "n"), "terms")
    )


def count_per_user(
    ratings: DataFrame, item_terms: DataFrame, term_column: str = "term_id"
) -> DataFrame:
    """Return term counts per user: user_id, ``term_column``, n. Each rated item counts once.

    If the item terms are materialized and small enough, they are broadcast to evenly repartitioned
    ratings. Otherwise a shuffle join is used, and the ratings need no separate repartition.
    """
    return _build_documents(ratings, item_terms, term_column)[0]


def _build_documents(
    ratings: DataFrame, item_terms: DataFrame, term_column: str
) -> tuple[DataFrame, int]:
    """Return the user documents and the number of tasks needed for their size.

    A user's items are joined to their terms in different tasks, so map-side aggregation would fill
    memory while barely reducing the shuffle. After the shuffle, a user's terms are in one
    partition, unless the user is skewed. There are at most four skewed users per task, and only
    their ids are collected to the driver.
    """
    user_items = materialize(ratings.select("user_id", "item_id"), "ratings")
    terms = item_terms.select("item_id", term_column, "n")
    item_lengths = materialize(
        terms.groupBy("item_id").agg(F.count("*").alias("length")), "lengths"
    )
    terms_per_user = (
        skew_join(user_items, item_lengths, "item_id")
        .groupBy("user_id")
        .agg(F.sum("length").alias("n"))
    )
    skewed_user_id = F.when(F.col("n") > TERMS_PER_TASK / 4, F.col("user_id"))
    total_terms, skewed_user_ids = terms_per_user.agg(
        F.sum("n"), F.collect_list(skewed_user_id)
    ).first()
    n_tasks = max(
        task_slots(ratings.sparkSession), ceil((total_terms or 0) / TERMS_PER_TASK)
    )
    # The join only passes terms through, so it needs a fraction of the aggregation's memory.
    n_join_tasks = max(task_slots(ratings.sparkSession), n_tasks // 4)

    chunks = _chunk_item_terms(terms, item_lengths, term_column)
    if can_broadcast(terms):
        user_chunks = user_items.repartition(n_join_tasks, *user_items.columns).join(
            F.broadcast(chunks), "item_id"
        )
    else:
        user_chunks = _join_term_chunks(user_items, chunks, item_lengths, n_join_tasks)
    salted = _salt_skewed_users(user_chunks, skewed_user_ids, n_tasks).repartition(
        n_tasks, "user_id", "lane"
    )
    counts = salted.select("user_id", "lane", F.inline(F.arrays_zip("terms", "counts")))
    per_term = counts.groupBy("user_id", "lane", F.col("terms").alias(term_column))
    return per_term.agg(F.sum("counts").alias("n")).drop("lane"), n_tasks


def _count_chunks() -> Column:
    return F.ceil(F.col("length") / TERMS_PER_CHUNK).cast("int")


def _chunk_item_terms(
    item_terms: DataFrame, item_lengths: DataFrame, term_column: str
) -> DataFrame:
    """Pack each item's ``terms`` and ``counts`` into arrays of up to about ``TERMS_PER_CHUNK``.

    Arrays take fewer bytes to shuffle than one row per term.
    """
    return (
        skew_join(item_terms, item_lengths, "item_id")
        .groupBy("item_id", bucket(_count_chunks(), term_column).alias("piece"))
        .agg(
            F.collect_list(F.struct(F.col(term_column).alias("term"), "n")).alias(
                "entries"
            )
        )
        .select("item_id", "piece", "entries.term", "entries.n")
        .toDF("item_id", "piece", "terms", "counts")
    )


def _join_term_chunks(
    user_items: DataFrame, chunks: DataFrame, item_lengths: DataFrame, n_tasks: int
) -> DataFrame:
    """Join user-item pairs to term chunks, salting the key to balance output across tasks.

    Spark sizes join tasks and detects skew from the input, which is many times smaller than the
    output. A popular book's chunks are replicated and its buyers are hashed across the replicas,
    so that no join key is too large for one task.
    """
    output_size = F.col("count") * F.least("length", F.lit(TERMS_PER_CHUNK))
    items = user_items.groupBy("item_id").count().join(item_lengths, "item_id")
    n_copies = F.ceil(4 * output_size / TERMS_PER_TASK).cast("int").alias("n_copies")
    items = materialize(items.select("item_id", "length", n_copies), "copies")
    salted_user_items = skew_join(user_items, items, "item_id").select(
        "user_id",
        "item_id",
        F.explode(F.sequence(F.lit(0), _count_chunks() - 1)).alias("piece"),
        bucket(F.col("n_copies"), "user_id").alias("copy"),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias("copy")
    replicated_chunks = chunks.join(items, "item_id").select(*chunks.columns, all_salts)
    keys = ["item_id", "piece", "copy"]
    salted_user_items, replicated_chunks = (
        df.repartition(n_tasks, *keys) for df in (salted_user_items, replicated_chunks)
    )
    return salted_user_items.join(replicated_chunks.hint("merge"), keys)


def _salt_skewed_users(
    user_chunks: DataFrame, skewed_user_ids: list[int], n_salts: int
) -> DataFrame:
    """Add the salt column ``lane``. Skewed users' chunks are exploded and salted by term."""
    all_positions = F.sequence(F.lit(1), F.size("terms"))
    position = F.explode_outer(
        F.when(F.col("user_id").isin(skewed_user_ids), all_positions)
    )
    return user_chunks.withColumn("place", position).select(
        "user_id",
        F.nvl2("place", bucket(n_salts, F.slice("terms", "place", 1)), F.lit(0)).alias(
            "lane"
        ),
        *(
            F.coalesce(F.slice(name, "place", 1), name).alias(name)
            for name in ("terms", "counts")
        ),
    )


def _collect_sorted_counts() -> Column:
    known_term_count = F.when(F.col("term_id").isNotNull(), F.struct("term_id", "n"))
    return F.sort_array(F.collect_list(known_term_count))


def build_sparse_vectors(ratings: DataFrame, corpus: Corpus) -> DataFrame:
    """Build a sparse document vector per user with ratings: ``size``, ``indices`` and ``counts``.

    This is an export format for other modelling tools. Row size is bounded by the vocabulary size.
    """
    documents, n_tasks = _build_documents(ratings, corpus.item_terms, "term_id")
    per_user = documents.repartition(n_tasks, "user_id").groupBy("user_id")
    vectors = per_user.agg(_collect_sorted_counts().alias("entries"))
    users = ratings.select("user_id").distinct()
    # Force a sort-merge join: Spark cannot estimate the vectors' size and must not broadcast them.
    return users.join(vectors.hint("merge"), "user_id", "left").select(
        "user_id",
        F.lit(corpus.vocabulary.count()).alias("size"),
        F.coalesce("entries.term_id", F.array()).alias("indices"),
        F.coalesce("entries.n", F.array()).cast("array<double>").alias("counts"),
    )


def encode_texts(
    texts: DataFrame, nouns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Encode one text per item with a fixed vocabulary, counting out-of-vocabulary nouns."""
    counts = attach_term_ids(count_terms_per_record(nouns), vocabulary, "left")
    item_counts = counts.groupBy("item_id").agg(
        _collect_sorted_counts().alias("known"),
        F.sum(F.when(F.col("term_id").isNull(), F.col("n"))).alias("n_unknown"),
    )
    return texts.join(item_counts, "item_id", "left").select(
        "item_id",
        F.coalesce("known.term_id", F.array()).alias("term_ids"),
        F.coalesce("known.n", F.array()).alias("counts"),
        F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"),
    )


def compute_document_sizes(
    ratings: DataFrame, texts: DataFrame, item_terms: DataFrame
) -> DataFrame:
    """Compute the document size per user with ratings, with a ``status`` explaining empty ones."""
    described_items = texts.select("item_id", F.lit(True).alias("described")).distinct()
    item_counts = (
        skew_join(ratings, described_items, "item_id", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_items"), F.count("described").alias("n_described"))
    )
    term_counts = (
        count_per_user(ratings, item_terms, "term")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n_tokens"), F.count("*").alias("n_terms"))
    )
    status = (
        F.when(F.col("n_described") == 0, "no_description")
        .when(F.col("n_tokens") == 0, "no_terms")
        .otherwise("ok")
    )
    sizes = item_counts.join(term_counts, "user_id", "left").fillna(
        0, ["n_tokens", "n_terms"]
    )
    return sizes.withColumn("status", status)
