"""Queries that preprocess item descriptions and build per-user bag-of-words documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.operators import documents, profiling
from topicrec.operators.descriptions import (
    get_latest_records,
    extract_line_texts,
    extract_record_texts,
)
from topicrec.operators.joins import skew_join
from topicrec.operators.korean import lexicon_to_dictionary, find_korean_nouns
from topicrec.operators.text import normalize, stem, collect_ordered_terms, tokenize
from topicrec.queries.files import FETCHED_TEXTS_SQL
from topicrec.queries.shared_sql import RATINGS_SQL, TEXTS_SQL
from topicrec.queries.shop import ShopDataset
from topicrec.sources.delimited import parse_description_lines
from topicrec.sources.scratch import materialize


def _normalize_sql(texts_sql: str) -> str:
    # DuckDB lowercases per character, so apply Unicode's final sigma and dotted I rules explicitly.
    final_sigma = (
        r"regexp_replace(text, '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g')"
    )
    lowered = f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"
    return f"""
SELECT record_id, item_id,
    list_reduce(
        [[{lowered}]] || rules, lambda so_far, rule: [replace(so_far[1], rule[1], rule[2])]
    )[1] AS text
FROM (
    SELECT *, (SELECT coalesce(list([old_text, new_text] ORDER BY rule_no), []) FROM text_rules)
        AS rules
    FROM {texts_sql}
)"""


def _tokenize_sql(texts_sql: str) -> str:
    return rf"""
SELECT record_id, unnest(range(len(tokens)))::int AS position, item_id, unnest(tokens) AS token
FROM (SELECT *, regexp_extract_all(text, '\p{{L}}+') AS tokens FROM ({_normalize_sql(texts_sql)}))"""


def _stem_sql(texts_sql: str) -> str:
    return f"""
SELECT record_id, position, item_id,
    coalesce(lemma, left(token, -cut), token) AS term, coalesce(pos, 'Noun') AS pos,
    CASE WHEN lemma IS NOT NULL THEN 'lexicon' WHEN cut > 0 THEN 'suffix' ELSE 'none' END AS source
FROM (
    SELECT *, (
        SELECT max(length(suffix)) FROM suffixes
        WHERE ends_with(token, suffix) AND suffix NOT IN ('', token)
    ) AS cut
    FROM ({_tokenize_sql(texts_sql)})
) LEFT JOIN lexicon ON surface = token"""


def _extract_nouns_sql(texts_sql: str) -> str:
    return f"(SELECT * FROM ({_stem_sql(texts_sql)}) WHERE pos = 'Noun' AND length(term) >= 2)"


_NOUNS_SQL = _extract_nouns_sql(TEXTS_SQL)
_IS_LATEST_SQL = (
    "record_id IN (SELECT max(record_id) FROM item_descriptions GROUP BY item_id)"
)

USER_TERMS_SQL = f"""
SELECT user_id, term, count(*) AS n
FROM {RATINGS_SQL} JOIN {_NOUNS_SQL} USING (item_id) WHERE {_IS_LATEST_SQL} GROUP BY user_id, term
"""


def text_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's intro, falling back to the title if the intro is missing or invalid."""
    return ShopDataset(spark, data_dir).texts()


TEXT_FALLBACK_SQL = f"SELECT * FROM {TEXTS_SQL}"


def corpus_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each description and apply the replacement rules."""
    shop = ShopDataset(spark, data_dir)
    return normalize(shop.texts(), shop.table("text_rules"))


CORPUS_NORMALIZE_SQL = _normalize_sql(TEXTS_SQL)


def corpus_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the normalized descriptions into one row per token."""
    tokens = tokenize(corpus_normalize(spark, data_dir))
    return tokens.select("record_id", "position", "item_id", "token")


CORPUS_TOKENIZE_SQL = _tokenize_sql(TEXTS_SQL)


def corpus_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's stem, part of speech and stemming source (lexicon, suffix or none)."""
    language = ShopDataset(spark, data_dir).language()
    return stem(corpus_tokenize(spark, data_dir), language.lexicon, language.suffixes)


CORPUS_STEM_SQL = _stem_sql(TEXTS_SQL)


def noun_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each description's nouns in order of appearance."""
    shop = ShopDataset(spark, data_dir)
    return collect_ordered_terms(shop.texts(), shop.nouns())


NOUN_TERMS_SQL = f"""
SELECT record_id, item_id, coalesce(terms, []) AS terms
FROM item_descriptions
LEFT JOIN (SELECT record_id, list(term ORDER BY position) AS terms FROM {_NOUNS_SQL} GROUP BY record_id)
    USING (record_id)
"""


def korean_noun_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each description's nouns by morphological analysis, using the lexicon as the dictionary."""
    shop = ShopDataset(spark, data_dir)
    dictionary = lexicon_to_dictionary(shop.table("lexicon"))
    return collect_ordered_terms(
        shop.texts(), find_korean_nouns(shop.texts(), dictionary)
    )


def korean_catalogue_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nouns from the Korean catalogue's descriptions using the Korean dictionary."""
    shop = ShopDataset(spark, data_dir)
    texts = extract_record_texts(shop.table("korean_descriptions"))
    return collect_ordered_terms(
        texts, find_korean_nouns(texts, shop.table("korean_dictionary"))
    )


def attach_item_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the nouns of its item's latest description, defaulting to an empty array."""
    shop = ShopDataset(spark, data_dir)
    texts = get_latest_records(shop.texts())
    terms = collect_ordered_terms(texts, shop.language().find_nouns(texts))
    return skew_join(shop.ratings(), terms, "item_id", "left").select(
        "user_id", "item_id", F.coalesce("terms", F.array()).alias("terms")
    )


ATTACH_ITEM_TERMS_SQL = f"""
SELECT user_id, item_id, coalesce(terms, []) AS terms
FROM {RATINGS_SQL} LEFT JOIN (SELECT * FROM ({NOUN_TERMS_SQL}) WHERE {_IS_LATEST_SQL}) USING (item_id)
"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each noun's total count and document frequency across all descriptions."""
    return documents.aggregate_term_counts(
        documents.count_terms_per_record(ShopDataset(spark, data_dir).nouns())
    )


TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS n, count(DISTINCT record_id) AS n_records FROM {_NOUNS_SQL} GROUP BY term
"""


def terms_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts sorted by descending frequency, e.g. to identify stop words."""
    return term_counts(spark, data_dir).orderBy(*documents.get_frequency_order())


TERMS_BY_FREQUENCY_SQL = f"{TERM_COUNTS_SQL} ORDER BY n DESC, term"


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each noun a zero-based term ID, ordered by descending frequency."""
    return documents.build_vocabulary(
        ShopDataset(spark, data_dir).nouns().withColumn("n", F.lit(1))
    )


VOCABULARY_SQL = f"""
SELECT term, (row_number() OVER (ORDER BY n DESC, term) - 1)::int AS term_id, n
FROM ({TERM_COUNTS_SQL})
"""


def encode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nouns in each item's latest description by term ID."""
    return ShopDataset(spark, data_dir).corpus().item_terms


ENCODE_TERMS_SQL = f"""
SELECT item_id, term_id, count(*) AS n
FROM {_NOUNS_SQL} JOIN ({VOCABULARY_SQL}) USING (term) WHERE {_IS_LATEST_SQL} GROUP BY item_id, term_id
"""


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unencoded noun counts (user_id, term, n) across each user's purchased items."""
    shop = ShopDataset(spark, data_dir)
    return documents.count_per_user(shop.ratings(), shop.item_terms(), "term")


def user_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user counts by term ID, which form the topic model's input documents."""
    shop = ShopDataset(spark, data_dir)
    return documents.count_per_user(shop.ratings(), shop.corpus().item_terms)


USER_TERM_COUNTS_SQL = f"""
SELECT user_id, term_id, counts.n
FROM ({USER_TERMS_SQL}) counts JOIN ({VOCABULARY_SQL}) USING (term)
"""


def user_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse term-count vector over the full vocabulary for each user with ratings."""
    shop = ShopDataset(spark, data_dir)
    return documents.build_sparse_vectors(
        materialize(shop.ratings(), "ratings"), shop.corpus()
    )


USER_TERM_VECTORS_SQL = f"""
SELECT user_id, (SELECT count(DISTINCT term) FROM {_NOUNS_SQL})::int AS size,
    coalesce(indices, []) AS indices, coalesce(counts, []) AS counts
FROM (SELECT DISTINCT user_id FROM {RATINGS_SQL})
LEFT JOIN (
    SELECT user_id, list(term_id ORDER BY term_id) AS indices,
        list(n::double ORDER BY term_id) AS counts
    FROM ({USER_TERM_COUNTS_SQL}) GROUP BY user_id
) USING (user_id)
"""


def user_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's document size. The clustered recommender only serves users with status ``ok``."""
    shop = ShopDataset(spark, data_dir)
    ratings = materialize(shop.ratings(), "ratings")
    return documents.compute_document_sizes(ratings, shop.texts(), shop.item_terms())


USER_DOCUMENT_SIZES_SQL = f"""
SELECT user_id, n_items, n_described,
    coalesce(tokens, 0) AS n_tokens, coalesce(terms, 0) AS n_terms,
    CASE WHEN n_described = 0 THEN 'no_description' WHEN tokens IS NULL THEN 'no_terms'
        ELSE 'ok' END AS status
FROM (
    SELECT user_id, count(*) AS n_items,
        count(*) FILTER (item_id IN (SELECT item_id FROM item_descriptions)) AS n_described
    FROM {RATINGS_SQL} GROUP BY user_id
) LEFT JOIN (
    SELECT user_id, sum(n)::bigint AS tokens, count(*) AS terms
    FROM ({USER_TERMS_SQL}) GROUP BY user_id
) USING (user_id)
"""


def encode_new_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode newly fetched descriptions with the existing vocabulary and count out-of-vocabulary nouns."""
    shop = ShopDataset(spark, data_dir)
    fetched_texts = extract_line_texts(
        parse_description_lines(shop.table("description_lines"))
    )
    texts = materialize(get_latest_records(fetched_texts), "texts")
    nouns = shop.language().find_nouns(texts)
    return documents.encode_texts(texts, nouns, vocabulary(spark, data_dir))


ENCODE_NEW_DESCRIPTIONS_SQL = f"""
SELECT item_id,
    coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
    coalesce(list(n ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS counts,
    coalesce(sum(n) FILTER (term_id IS NULL), 0)::bigint AS n_unknown
FROM ({FETCHED_TEXTS_SQL})
LEFT JOIN (
    SELECT item_id, term_id, count(*) AS n
    FROM {_extract_nouns_sql(f"({FETCHED_TEXTS_SQL})")} LEFT JOIN ({VOCABULARY_SQL}) USING (term)
    GROUP BY item_id, term_id
) USING (item_id)
GROUP BY item_id
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which nouns account for at least 0.1% of tokens across all user documents."""
    shop = ShopDataset(spark, data_dir)
    return profiling.estimate_frequent_terms(shop.ratings(), shop.item_terms())
