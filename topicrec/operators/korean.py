"""Korean noun extraction by morphological analysis, with an optional dictionary.

A Korean word is a stem followed by particles (for nouns) or verb endings. A word often has several
candidate analyses: 고양이 could be a noun, or the noun 고양 with the particle 이. Candidates are
ranked by whether the stem is in the dictionary, then by whether it occurs in the corpus with other
endings for the same part of speech, then by heuristics on the ending. No step uses absolute
frequencies, so duplicating the corpus does not change the result.

The analysis runs on the distinct words and is joined back to the texts once.
"""

from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.functions.hangul import SYLLABLES, last_coda, get_stem_forms
from topicrec.operators import korean_grammar as grammar
from topicrec.operators.joins import skew_join
from topicrec.operators.korean_grammar import (
    LIGHT_VERB,
    OTHER,
    PRONOUN,
    SPELLING_CORRECTIONS,
    VERB,
)
from topicrec.operators.ranking import get_top_n_per_group
from topicrec.operators.text import MIN_TERM_LENGTH, NOUN
from topicrec.session import create_small_dataframe
from topicrec.sources.scratch import materialize

_PREDICATES = (VERB, "Adjective")
# Single syllables match too often to be used as parts of a compound.
_MIN_PART_LENGTH = 2


def normalize_spelling(text: Column) -> Column:
    """Normalize to NFC, lowercase, strip markup and correct misspelled endings."""
    nfc_text = F.pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")(text)
    text = F.lower(nfc_text)
    for pattern, replacement in {
        r"&(?:amp;)*+lt;": "<",
        r"&(?:amp;)*+gt;": ">",
        r"</?(?:b|i|u|em|strong)>|\p{Cf}": "",
        r"</?[a-z][^<>]*+>|&(?:amp;)*#?[a-z0-9]++;": " ",
        **SPELLING_CORRECTIONS,
    }.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def lexicon_to_dictionary(lexicon: DataFrame) -> DataFrame:
    """Convert a lexicon (lemma, pos) to a dictionary, assuming regular conjugation."""
    return lexicon.select(
        F.col("lemma").alias("word"), "pos", F.lit("").alias("conjugation")
    )


def find_korean_nouns(
    texts: DataFrame,
    dictionary: DataFrame | None = None,
    min_length: int = MIN_TERM_LENGTH,
) -> DataFrame:
    """Explode ``text`` into one (position, term) row per Hangul noun of at least ``min_length``.

    ``dictionary`` has the columns word, pos (Noun, Verb, Adjective, Adverb or Determiner) and
    conjugation, which is empty for regular verbs and adjectives. It does not need to be complete.
    """
    known_words = create_small_dataframe(
        texts.sparkSession, list(grammar.iter_frequent_words()), grammar.WORDS_SCHEMA
    )
    if dictionary is not None:
        known_words = known_words.unionByName(dictionary.select(*known_words.columns))
    hangul_tokens = F.regexp_extract_all(
        normalize_spelling(F.col("text")), F.lit("[가-힣]+"), 0
    )
    tokens = texts.select(
        "*", F.posexplode(hangul_tokens).alias("position", "token")
    ).drop("text")
    tokens = materialize(tokens, "tokens")
    word_counts = tokens.groupBy("token").agg(F.count("*").alias("n"))
    noun_tokens = materialize(
        analyse_words(word_counts, known_words).where(F.col("pos") == NOUN), "words"
    )

    noun_counts = noun_tokens.groupBy("stem").agg(F.sum("n").alias("n"))
    dictionary_nouns = known_words.where(F.col("pos") == NOUN).select(
        F.col("word").alias("stem")
    )
    token_parts = noun_tokens.join(
        split_compounds(noun_counts, dictionary_nouns), "stem"
    ).select("token", "parts")
    return (
        skew_join(tokens, token_parts, "token")
        .select("*", F.posexplode("parts").alias("part", "term"))
        .where(F.length("term") >= min_length)
        .withColumn("position", F.col("position") * 2**32 + F.col("part"))
        .drop("token", "parts", "part")
    )


def analyse_words(word_counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``stem`` and part of speech (``pos``) to each distinct word (token, n).

    A light verb is tagged as a noun if its root is a noun.
    """
    candidates = materialize(_generate_candidate_analyses(word_counts), "readings")
    with_evidence = (
        candidates.join(
            materialize(_aggregate_noun_evidence(candidates, dictionary), "stems"),
            "stem",
            "left",
        )
        .join(_build_verb_forms(candidates, dictionary), ["stem", "shape"], "left")
        .where(F.col("shape").isNull() | F.col("listed_verb").isNotNull())
    )
    pos = F.col("pos")
    dictionary_pos = F.col("listed_as")
    allows_ending = F.when(dictionary_pos == OTHER, F.col("cut") == 0).otherwise(
        dictionary_pos.isNotNull()
    )
    in_dictionary = (pos == NOUN) & ~F.col("disagrees") & allows_ending
    has_noun_root = (
        (dictionary_pos == NOUN) | (F.col("n_marks") > 0) | F.col("names_action")
    )
    is_verbal_noun = (pos == LIGHT_VERB) & has_noun_root
    resolved_pos = (
        F.when(in_dictionary, dictionary_pos).when(is_verbal_noun, NOUN).otherwise(pos)
    )
    best_analyses = get_top_n_per_group(
        with_evidence, ["token"], _get_analysis_order(in_dictionary, is_verbal_noun), 1
    )
    return best_analyses.select("token", "n", "stem", resolved_pos.alias("pos"))


def _get_analysis_order(in_dictionary: Column, is_verbal_noun: Column) -> list[Column]:
    """Return sort keys for a word's analyses. One-syllable stems match by chance, so rank lower."""
    pos, ending_length, coda_mismatch, is_ambiguous = map(
        F.col, ("pos", "cut", "disagrees", "doubtful")
    )
    is_noun = pos == NOUN
    has_long_stem = F.length("stem") > 1
    has_long_ending = (pos != VERB) & ~coda_mismatch & (ending_length > 1)
    is_likely_noun = (
        (is_noun & F.col("ends_in_noun")) | is_verbal_noun | has_long_ending
    )
    conditions_by_priority = [
        in_dictionary & has_long_stem,
        (F.col("listed_verb") & has_long_stem) | (in_dictionary & (ending_length > 1)),
        is_noun & (F.col("n_marks") > 1) & has_long_stem,
        in_dictionary | F.col("listed_verb"),
        is_likely_noun & has_long_stem,
        F.col("shape").isNotNull(),
    ]
    evidence_rank = F.coalesce(
        *(
            F.when(condition, rank)
            for rank, condition in enumerate(conditions_by_priority)
        )
    )
    return [
        evidence_rank.asc_nulls_last(),
        F.when(in_dictionary & has_long_stem, ending_length),
        coda_mismatch & evidence_rank.isNotNull(),
        F.when(is_noun, F.col("n_endings")).otherwise(1).desc(),
        is_ambiguous & (~has_long_stem | coda_mismatch),
        ending_length.desc(),
        coda_mismatch,
        pos.desc(),
    ]


def _generate_candidate_analyses(word_counts: DataFrame) -> DataFrame:
    """Generate every split of each ``token`` into a ``stem`` and an ending from the grammar.

    Template-generated texts contain particles that do not agree with the stem's final coda, so
    those candidates are kept and flagged with ``disagrees``.
    """
    ending_rows = [ending._asdict() for ending in grammar.endings()]
    endings = create_small_dataframe(
        word_counts.sparkSession, ending_rows, grammar.ENDINGS_SCHEMA
    )
    max_ending_length = F.least(
        F.length("token") - 1, F.lit(max(len(row["ending"]) for row in ending_rows))
    )
    splits = word_counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), max_ending_length))
    ).withColumns(
        {
            "stem": F.left("token", F.length("token") - F.col("cut")),
            "ending": F.right("token", "cut"),
        }
    )
    return (
        splits.join(F.broadcast(endings), "ending")
        .withColumn("disagrees", ~F.col("after").contains(last_coda("stem")))
        .where(~F.col("disagrees") | (F.col("pos") == NOUN))
        .drop("after")
    )


def _aggregate_noun_evidence(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each stem's dictionary part of speech (``listed_as``) and noun ending statistics."""
    pos = F.col("pos")
    marks_noun = F.col("marks_noun")
    uninflected = dictionary.where(
        pos.isin(NOUN, PRONOUN, OTHER, "Adverb", "Determiner")
    )
    dictionary_stems = uninflected.groupBy(F.col("word").alias("stem")).agg(
        F.min(F.when(pos.isin(NOUN, PRONOUN), pos).otherwise(OTHER)).alias("listed_as")
    )
    corpus_stats = (
        candidates.where(pos != VERB)
        .groupBy("stem")
        .agg(
            F.count_if(pos == NOUN).alias("n_endings"),
            F.count_if((pos == NOUN) & marks_noun).alias("n_marks"),
            F.bool_or((pos == LIGHT_VERB) & marks_noun).alias("names_action"),
        )
    )
    stems = corpus_stats.join(dictionary_stems, "stem", "left")

    # Compounds are too rare to occur with many particles, so use their last part as evidence.
    confident_nouns = stems.where(
        (F.col("listed_as") == NOUN) | (F.col("n_marks") >= 5)
    ).select("stem")
    suffixes = F.array(*(F.right("stem", F.lit(length)) for length in (2, 3)))
    compounds = (
        stems.where(F.length("stem") >= 2 * _MIN_PART_LENGTH)
        .select("stem", F.explode(suffixes).alias("tail"))
        .transform(skew_join, confident_nouns.toDF("tail"), "tail", "left_semi")
        .select("stem", F.lit(True).alias("ends_in_noun"))
    )
    return stems.join(compounds.distinct(), "stem", "left")


def _build_verb_forms(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build the forms (``stem``, ``shape``) of dictionary verbs and corpus-inferred verbs."""

    @F.arrow_udf("array<struct<shape: string, stem: string>>")
    def conjugate(stems: pa.Array, irregular: pa.Array) -> pa.Array:
        stem_forms = map(get_stem_forms, stems.to_pylist(), irregular.to_pylist())
        return pa.array(
            stem_forms, pa.list_(pa.struct({"shape": pa.string(), "stem": pa.string()}))
        )

    dictionary_verbs = dictionary.where(F.col("pos").isin(*_PREDICATES)).select(
        F.regexp_replace("word", r"다\z", ""), F.col("conjugation") != "", F.lit(True)
    )
    is_past_or_light_verb = (last_coda("stem") == "ㅆ") | F.col("stem").rlike(
        r"[하되]\z"
    )
    base_stems = candidates.where(
        F.col("ending").isin(*grammar.STEM_EVIDENCE_ENDINGS) & ~is_past_or_light_verb
    )
    inferred_verbs = base_stems.select(
        "stem", F.explode(F.lit([False, True])), F.lit(False)
    )
    verbs = (
        dictionary_verbs.union(inferred_verbs)
        .toDF("verb", "irregular", "listed")
        .distinct()
    )
    return (
        verbs.where(F.col("verb").rlike(SYLLABLES))
        .withColumn("shapes", conjugate("verb", "irregular"))
        .select("verb", "listed", F.inline("shapes"))
        .groupBy("stem", "shape")
        .agg(F.bool_or("listed").alias("listed_verb"))
    )


def split_compounds(noun_counts: DataFrame, dictionary_nouns: DataFrame) -> DataFrame:
    """Split each distinct noun (stem, n) into ``parts``: its component nouns, or just itself.

    A noun is split if the geometric mean of its parts' counts exceeds its own count (Koehn and
    Knight, 2003). Nouns in ``dictionary_nouns`` are never split, and always count as frequent
    enough to be a part.
    """

    @F.arrow_udf("array<string>")
    def find_best_splits(stems: pa.Array, candidate_spans: pa.Array) -> pa.Array:
        def split_stem(stem: str, spans: list[dict]) -> list[str]:
            best_by_end = {0: (0.0, 0)}
            for start, end, count_ratio in sorted(
                tuple(span.values()) for span in spans
            ):
                if start in best_by_end:
                    candidate = (
                        round(best_by_end[start][0] + log(count_ratio), 9),
                        start,
                    )
                    best_by_end[end] = max(best_by_end.get(end, candidate), candidate)
            if best_by_end.get(len(stem), (0.0,))[0] <= 1e-6:
                return [stem]
            parts, end = [], len(stem)
            while end:
                parts.append(stem[best_by_end[end][1] : end])
                end = best_by_end[end][1]
            return parts[::-1]

        return pa.array(
            map(split_stem, stems.to_pylist(), candidate_spans.to_pylist()),
            pa.list_(pa.string()),
        )

    flagged_nouns = dictionary_nouns.distinct().withColumn("listed", F.lit(True))
    vocabulary = materialize(noun_counts.join(flagged_nouns, "stem", "full"), "nouns")
    noun_lengths = [
        length for (length,) in vocabulary.select(F.length("stem")).distinct().collect()
    ]
    part_length = F.col("size")
    start = F.col("start")
    stem_length = F.length("stem")
    substrings = (
        vocabulary.where(F.col("listed").isNull())
        .select(
            "stem", "n", F.explode(F.lit(noun_lengths).cast("array<int>")).alias("size")
        )
        .where(part_length.between(_MIN_PART_LENGTH, stem_length - _MIN_PART_LENGTH))
        .withColumn("start", F.explode(F.sequence(F.lit(0), stem_length - part_length)))
        .withColumn("part", F.col("stem").substr(start + 1, part_length))
    )
    count_ratio = F.greatest(F.col("n_part") / F.col("n"), F.when(F.col("listed"), 2.0))
    compounds = (
        skew_join(substrings, vocabulary.toDF("part", "n_part", "listed"), "part")
        .groupBy("stem")
        .agg(
            F.collect_list(F.struct(start, start + part_length, count_ratio)).alias(
                "options"
            )
        )
        .select("stem", find_best_splits("stem", "options").alias("parts"))
    )
    return noun_counts.join(compounds, "stem", "left").select(
        "stem", F.coalesce("parts", F.array("stem")).alias("parts")
    )
