"""Benchmark contamination detection using greedy string tiling, which tolerates reordered text.

A seed is the hash of ``min_match`` consecutive words. A single scan reduces each document to the
words covered by seeds that pass a Bloom filter of the benchmark, which eliminates most documents.
The remaining seeds are joined with the item seeds. Candidate pairs with enough shared seeds are
then tiled, and match if the tiles cover enough of the item. The filter is bounded in size and is
only an optimization, so the benchmark can be arbitrarily large.

Many items may share a phrase, such as a question template, which would pair each of them with
every document containing it. These common seeds are pruned from the join and assumed to match, as
long as they cover too little of an item to produce a match on their own. Pruning therefore
introduces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.llm.batches import Columns, build_list_array, map_rows, map_texts
from topicrec.llm.bloom import BloomFilter
from topicrec.llm.characters import (
    Sequences,
    to_code_points,
    translate,
    hash_words,
    find_word_spans,
)
from topicrec.llm.joins import materialize_lookup_table
from topicrec.llm.string_tiling import greedy_tiles
from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, item_words int, covered_words int, coverage double, "
    "tiles array<struct<item_word: int, n_words: int, start: bigint, end: bigint>>"
)
# Seeds occurring more often than this in the benchmark are common. Affects performance only.
_COMMON_SEED_THRESHOLD = 8


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item matches if shared runs of at least ``min_match`` words cover at least ``min_coverage``
    of it. Words are lowercased alphanumeric runs. Items shorter than ``min_match`` words never
    match, since their overlap is indistinguishable from chance.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive and min_coverage lie between 0 and 1"
            )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (item_id, text).

    The columns are doc_id, item_id, item_words, covered_words, coverage and tiles. Each tile has
    its starting word index in the item, its length, and its code point span in the document. Both
    inputs are deduplicated, null ids are preserved, and texts without words never match.
    """
    schema = "n_words int, pattern binary, seeds array<bigint>"
    distinct_items = benchmark.select("item_id", "text").distinct()
    items = map_texts(
        distinct_items, partial(_tokenize_items, rule), schema, keep=["item_id"]
    )
    items = materialize(
        items.withColumn("item", F.xxhash64("item_id", "pattern")), "items"
    )

    schema = "words binary, spans binary, seeds array<bigint>"
    seed_filter = BloomFilter(items.select(F.explode("seeds")))
    excerpts = map_texts(
        docs, partial(_extract_candidate_spans, rule, seed_filter), schema
    )
    excerpt_key = F.struct("doc_id", F.xxhash64("words", "spans").alias("hash")).alias(
        "excerpt"
    )
    excerpts = materialize(
        excerpts.select("*", excerpt_key).dropDuplicates(["excerpt"]), "excerpts"
    )

    doc_seeds = excerpts.select("excerpt", F.explode("seeds").alias("seed"))
    hits = skew_join(doc_seeds, _select_join_seeds(items, rule), "seed")
    hit_counts = hits.groupBy("excerpt", "item", "n_words", "n_granted").count()
    max_coverage = (F.col("n_granted") + F.col("count") * rule.min_match) / F.col(
        "n_words"
    )
    pairs = hit_counts.where(max_coverage >= rule.min_coverage).select(
        "excerpt", "item"
    )
    patterns = items.select("item", "item_id", "pattern").distinct()
    candidates = skew_join(skew_join(pairs, patterns, "item"), excerpts, "excerpt")
    tiling_input = candidates.select("doc_id", "item_id", "pattern", "words", "spans")
    return map_rows(tiling_input, partial(_tile_candidate_pairs, rule), _MATCHES_SCHEMA)


def report_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report the contamination status and best-matching benchmark item for each input row.

    The columns are doc_id, contaminated, n_items, and the item_id, coverage and tiles of the match
    with the highest coverage. Ties go to the lowest item_id. Clean rows have a null item_id,
    coverage 0 and no tiles. Rows with the same doc_id, including null, get the same result.
    """
    ranked = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
    )
    matches = find_benchmark_items(docs, benchmark, rule).groupBy(
        F.col("doc_id").alias("holder")
    )
    best_matches = matches.agg(
        F.count("*").alias("n_items"), F.min(ranked).alias("best")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("holder"))
    return (
        docs.select("doc_id")
        .join(
            materialize_lookup_table(best_matches, "contaminated"),
            join_condition,
            "left",
        )
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.tiles", F.array()).alias("tiles"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``report_contamination`` would flag, preserving all columns."""
    contaminated_ids = (
        find_benchmark_items(docs, benchmark, rule).select("doc_id").distinct()
    )
    contaminated_ids = materialize_lookup_table(contaminated_ids, "contaminated")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _normalize_characters(texts: list[str]) -> Sequences:
    return translate(
        to_code_points(texts), lambda c: ord(c.lower()[0]) if c.isalnum() else 0
    )


def _hash_seeds(words: Sequences, rule: OverlapRule) -> Sequences:
    seeds = words.shingles(rule.min_match)
    return seeds.where(np.repeat(words.sizes >= rule.min_match, seeds.sizes))


def _tokenize_items(rule: OverlapRule, texts: list[str]) -> Columns:
    words = hash_words(_normalize_characters(texts))
    seeds = _hash_seeds(words, rule)
    return {
        "n_words": words.sizes,
        "pattern": [pattern.tobytes() for pattern in words.split()],
        "seeds": build_list_array(seeds.values.view(np.int64), seeds.sizes),
    }


def _select_join_seeds(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one (item, n_words, n_granted, seed) row per seed to use as a join key.

    ``n_granted`` is the number of words covered by pruned seeds, which are assumed to match.
    """
    item_seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    common_seeds = (
        item_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _COMMON_SEED_THRESHOLD)
    )
    positions_by_frequency = F.sort_array(
        F.collect_set(F.struct("count", "place")), asc=False
    )["place"]
    common_positions = (
        skew_join(item_seeds, common_seeds, "seed")
        .groupBy("item")
        .agg(positions_by_frequency.alias("common"))
    )
    annotated_items = items.join(common_positions, "item", "left").select(
        "item", "n_words", "seeds", F.coalesce("common", F.array()).alias("common")
    )
    schema = "item bigint, n_words int, n_granted int, seeds array<bigint>"
    join_seeds = materialize(
        map_rows(annotated_items, partial(_prune_common_seeds, rule), schema), "seeds"
    )
    return join_seeds.withColumn("seed", F.explode("seeds")).drop("seeds")


def _prune_common_seeds(rule: OverlapRule, items: Iterator[Any]) -> Iterator[tuple]:
    for item, n_words, seeds, common_positions in items:
        assumed_covered = set()
        keep_mask = np.ones(len(seeds), bool)
        for position in common_positions.tolist():
            newly_covered = (
                set(range(position, position + rule.min_match)) - assumed_covered
            )
            if (
                len(assumed_covered) + len(newly_covered)
            ) / n_words < rule.min_coverage:
                assumed_covered |= newly_covered
                keep_mask[position] = False
        yield item, n_words, len(assumed_covered), seeds[keep_mask]


def _extract_candidate_spans(
    rule: OverlapRule, seed_filter: BloomFilter, texts: list[str]
) -> Columns:
    """Extract the words covered by seeds that pass the Bloom filter.

    A zero sentinel separates non-adjacent runs of words so that tiles cannot span a gap.
    """
    characters = _normalize_characters(texts)
    words, (starts, ends) = hash_words(characters), find_word_spans(characters)
    seeds = _hash_seeds(words, rule)
    seed_indices = Sequences(np.arange(len(seeds.values)), seeds.bounds)
    columns = {"row": [], "words": [], "spans": [], "seeds": []}
    for row, hits in enumerate(
        seed_indices.where(seed_filter.passes(seeds.values)).split()
    ):
        if not len(hits):
            continue
        first_word_indices = hits - seeds.bounds[row] + words.bounds[row]
        covered = np.unique(first_word_indices[:, None] + np.arange(rule.min_match))
        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
        spans = (
            np.column_stack([starts[covered], ends[covered]]) - characters.bounds[row]
        )
        columns["row"].append(row)
        columns["words"].append(np.insert(words.values[covered], gaps, 0).tobytes())
        columns["spans"].append(np.insert(spans, gaps, 0, axis=0).tobytes())
        columns["seeds"].append(np.unique(seeds.values[hits]).view(np.int64))
    return columns


def _tile_candidate_pairs(rule: OverlapRule, pairs: Iterator[Any]) -> Iterator[tuple]:
    for pair in pairs:
        pattern, words = (
            np.frombuffer(data, np.uint64) for data in (pair.pattern, pair.words)
        )
        tiles = sorted(greedy_tiles(pattern, words, rule.min_match))
        n_covered = sum(tile.length for tile in tiles)
        if (coverage := n_covered / len(pattern)) >= rule.min_coverage:
            starts, ends = np.frombuffer(pair.spans, np.int64).reshape(-1, 2).T
            tile_spans = [
                (item_pos, n, starts[doc_pos], ends[doc_pos + n - 1])
                for item_pos, doc_pos, n in tiles
            ]
            yield pair.doc_id, pair.item_id, len(
                pattern
            ), n_covered, coverage, tile_spans
