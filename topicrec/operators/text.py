"""Extract nouns from description texts using three curated lookup tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

NOUN = "Noun"
MIN_TERM_LENGTH = 2

# Rules are collected to the driver and embedded in the query plan, so limit the number per pass.
RULES_PER_PASS = 1000

# Maps (record_id, item_id, text) to one row per noun: (record_id, item_id, position, term).
NounFinder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LanguageResources:
    """Language-specific lookup tables for processing descriptions.

    ``rules`` (rule_no, old_text, new_text) are literal replacements that normalize a text.
    ``lexicon`` (surface, lemma, pos) maps known words to their lemma and part of speech.
    ``suffixes`` (suffix) are the endings that attach to nouns.
    """

    rules: DataFrame
    lexicon: DataFrame
    suffixes: DataFrame

    def find_nouns(
        self, texts: DataFrame, min_length: int = MIN_TERM_LENGTH
    ) -> DataFrame:
        """Explode ``text`` into one (position, term) row per noun of at least ``min_length``."""
        tagged = stem(
            tokenize(normalize(texts, self.rules)), self.lexicon, self.suffixes
        )
        is_eligible_noun = (F.col("pos") == NOUN) & (F.length("term") >= min_length)
        return tagged.where(is_eligible_noun).drop("pos", "source")


def _apply_rule(text: Column, rule: Column) -> Column:
    # contains() is several times faster than replace(), and most rules do not match.
    return F.when(text.contains(rule[0]), F.replace(text, rule[0], rule[1])).otherwise(
        text
    )


def normalize(
    texts: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Lowercase ``text``, then apply each rule once in ascending ``rule_no`` order."""
    texts = texts.withColumn("text", F.lower("text"))
    pending_rules = rules.where(F.col("old_text") != "")
    while batch := pending_rules.orderBy("rule_no").take(rules_per_pass):
        replacements = F.lit([[rule.old_text, rule.new_text] for rule in batch])
        texts = texts.withColumn("text", F.aggregate(replacements, "text", _apply_rule))
        if len(batch) < rules_per_pass:
            break
        texts = materialize(texts, "normalized")
        pending_rules = pending_rules.where(F.col("rule_no") > batch[-1].rule_no)
    return texts


def tokenize(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one ``token`` per run of letters, with a 0-based ``position``."""
    tokens = F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)
    return texts.select("*", F.posexplode(tokens).alias("position", "token")).drop(
        "text"
    )


def _with_suffix_length(tagged: DataFrame, suffixes: DataFrame) -> DataFrame:
    """For tokens without a ``lemma``, add the length of the longest suffix that leaves a stem."""
    token = F.col("token")
    suffix_lookup = suffixes.groupBy(
        F.substring("suffix", -1, 1).alias("last_letter")
    ).agg(F.collect_list("suffix").alias("endings"))
    match_lengths = F.transform(
        "endings",
        lambda suffix: F.when(
            token.endswith(suffix) & (token != suffix), F.length(suffix)
        ),
    )
    last_letter = F.when(F.col("lemma").isNull(), F.substring(token, -1, 1))
    with_join_key = tagged.withColumn("last_letter", last_letter)
    return skew_join(with_join_key, suffix_lookup, "last_letter", "left").select(
        *tagged.columns, F.array_max(match_lengths).alias("suffix_length")
    )


def stem(tokens: DataFrame, lexicon: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Replace ``token`` with its base form ``term``, part of speech ``pos`` and their ``source``.

    Out-of-vocabulary words are tagged as nouns, since most names and new words are nouns, and
    have their longest matching suffix stripped.
    """
    entries = lexicon.select(F.col("surface").alias("token"), "lemma", "pos")
    tagged = _with_suffix_length(skew_join(tokens, entries, "token", "left"), suffixes)
    stripped_token = F.col("token").substr(
        F.lit(1), F.length("token") - F.col("suffix_length")
    )
    return tagged.select(
        *(name for name in tokens.columns if name != "token"),
        F.coalesce("lemma", stripped_token, "token").alias("term"),
        F.coalesce("pos", F.lit(NOUN)).alias("pos"),
        F.when(F.col("lemma").isNotNull(), "lexicon")
        .when(F.col("suffix_length").isNotNull(), "suffix")
        .otherwise("none")
        .alias("source"),
    )


def collect_ordered_terms(texts: DataFrame, nouns: DataFrame) -> DataFrame:
    """Collect each record's nouns in order into the array ``terms``, which may be empty."""
    ordered_terms = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    record_terms = nouns.groupBy("record_id").agg(ordered_terms.alias("terms"))
    return texts.join(record_terms, "record_id", "left").select(
        "record_id", "item_id", F.coalesce("terms", F.array()).alias("terms")
    )
