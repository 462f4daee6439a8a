"""Near-duplicate detection using SetSketch LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in later steps.
2. Each sketch band is hashed to a bucket. Every member is compared with its bucket's leader (the
   smallest id), which connects even a very large near-duplicate cluster in linear time.
3. Buckets that still span multiple components are resolved in tiles of bounded size: members
   outside a bucket's largest component are compared with all others. Bucket size is not capped,
   but hot buckets are first pruned of members that provably cannot match any other member.

Each comparison estimates the similarity from the sketches and, unless the likelihood test rejects
the pair, intersects the two sets of 64-bit shingle hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.llm import set_sketch
from topicrec.llm.batches import Columns, build_list_array, map_texts
from topicrec.llm.characters import Sequences, to_code_points, hash_whitespace_tokens
from topicrec.llm.components import connected_components
from topicrec.llm.joins import (
    cut_into_tiles,
    find_edges_within_tiles,
    materialize_lookup_table,
    join_with_prefilter,
)
from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

# When sizing tiles, a document with this many shingles counts as two documents.
_SHINGLES_PER_SLOT = 4_000


@dataclass(frozen=True)
class SimilarityRule:
    """Matches documents whose word shingle sets have a Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. For a pair exactly at the threshold,
    banding and the sketch estimate each have a false negative rate of ``miss_rate``; the rate is
    much lower for more similar pairs. A tile holds two chunks of about ``chunk_size`` documents;
    this setting does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 5e-6
    chunk_size: int = 400

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.chunk_size < 1:
            raise ValueError("shingle_words and chunk_size must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @cached_property
    def band_width(self) -> int:
        """The number of registers per LSH band."""
        return set_sketch.band_width(self.threshold, self.miss_rate)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def sets(self, texts: list[str]) -> Sequences:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        return (
            hash_whitespace_tokens(to_code_points(texts))
            .shingles(self.shingle_words)
            .distinct()
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sorted sets meet the Jaccard threshold, using exact arithmetic."""
        n_shared = int(
            (left.take(left.searchsorted(right), mode="clip") == right).sum()
        )
        numerator, denominator = self._ratio
        return denominator * n_shared >= numerator * (len(left) + len(right) - n_shared)


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and kept for each row.

    component_id is the smallest id in the connected component. Texts without words and rows with a
    null id are never matched and always kept; the latter have a null component_id. Rows that share
    an id count as one document, which can match through any of their texts.
    """
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    signatures = materialize(
        map_texts(docs, partial(_compute_signatures, rule), schema), "signatures"
    )
    eligible = signatures.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    duplicates = materialize_lookup_table(_find_exact_duplicates(eligible), "copies")
    representatives = eligible.join(duplicates, ["doc_id", "digest"], "left_anti")
    members = materialize(_find_shared_bucket_members(representatives), "members")

    candidate_ids = members.select("doc_id").distinct()
    texts = join_with_prefilter(
        docs.select("doc_id", "text"), candidate_ids, "doc_id", "contested"
    )
    shingle_sets = map_texts(
        texts,
        partial(_compute_sketches_and_shingles, rule),
        "sketch binary, shingles array<bigint>",
    )
    shingle_sets = materialize(shingle_sets, "sets")

    edges = _find_edges(rule, shingle_sets, _rebucket_by_leader(members)).union(
        duplicates.select("doc_id", "original")
    )
    initial_components = materialize_lookup_table(
        connected_components(edges).toDF("doc_id", "component"), "components"
    )
    unresolved = _prune_hot_buckets(
        rule, shingle_sets, _find_unresolved_buckets(members, initial_components)
    )
    edges = _find_edges(rule, shingle_sets, unresolved).union(initial_components)
    final_components = materialize_lookup_table(
        connected_components(edges).toDF("doc_id", "component"), "components"
    )

    component = F.coalesce("component", "doc_id")
    return signatures.join(final_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep each cluster's lowest-id document with all its columns, and drop its duplicate rows."""
    row_counts = group_near_duplicates(docs, rule).groupBy("doc_id", "kept").count()
    duplicates = materialize_lookup_table(
        row_counts.where(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    deduplicated = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(repeated_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _compute_signatures(rule: SimilarityRule, texts: list[str]) -> Columns:
    shingle_sets = rule.sets(texts)
    buckets = set_sketch.bands(set_sketch.sketch(shingle_sets), rule.band_width)
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.split()
        ],
        "buckets": build_list_array(
            buckets.reshape(-1), np.full(len(texts), buckets.shape[1])
        ),
    }


def _compute_sketches_and_shingles(rule: SimilarityRule, texts: list[str]) -> Columns:
    shingle_sets = rule.sets(texts)
    return {
        "sketch": [
            registers.tobytes() for registers in set_sketch.sketch(shingle_sets)
        ],
        "shingles": build_list_array(
            shingle_sets.values.view(np.int64), shingle_sets.sizes
        ),
    }


def _find_duplicates_by_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return rows whose key is shared by multiple documents, adding the minimum id as ``name``."""
    id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("last")
    )
    duplicate_keys = id_bounds.where(F.col(name) < F.col("last")).drop("last")
    return skew_join(rows, materialize_lookup_table(duplicate_keys, f"{name}s"), key)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    duplicates = _find_duplicates_by_key(
        signatures.select("doc_id", "digest"), "digest", "original"
    )
    return duplicates.where(F.col("doc_id") != F.col("original"))


def _find_shared_bucket_members(signatures: DataFrame) -> DataFrame:
    members = signatures.select(
        "doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    return _find_duplicates_by_key(members, "bucket", "leader")


def _rebucket_by_leader(members: DataFrame) -> DataFrame:
    """Merge buckets that share a leader, so the leader is compared with each member once."""
    return members.select(
        F.col("leader").alias("bucket"),
        F.lit(0).alias("band"),
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("component"),
        (F.col("doc_id") == F.col("leader")).alias("active"),
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose non-leader members span multiple components.

    Members of a bucket's largest component need not be compared with each other, so only the
    remaining members are marked active.
    """
    non_leaders = (
        members.where(F.col("doc_id") != F.col("leader"))
        .join(components, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    components_by_bucket = (
        non_leaders.groupBy("bucket", "component").count().groupBy("bucket")
    )
    largest_component = F.max_by("component", "count").alias("largest")
    bucket_stats = components_by_bucket.agg(
        largest_component, F.count("*").alias("n_parts")
    )
    unresolved = materialize_lookup_table(
        bucket_stats.where(F.col("n_parts") > 1), "unfinished"
    )
    is_active = (F.col("component") != F.col("largest")).alias("active")
    return skew_join(non_leaders, unresolved, "bucket").select(
        "bucket", "band", "doc_id", "n_shingles", "component", is_active, "n_parts"
    )


def _prune_hot_buckets(
    rule: SimilarityRule, shingle_sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Drop documents from hot buckets if they have too many unshared shingles to match.

    Boilerplate shared by many otherwise different documents fills buckets with such documents.
    """
    is_hot = F.col("n_parts") > rule.chunk_size // 4
    if members.where(is_hot).isEmpty():
        return members
    hot_doc_ids = materialize_lookup_table(
        members.where(is_hot).select("doc_id").distinct(), "crowd"
    )
    hot_sets = shingle_sets.join(hot_doc_ids, "doc_id", "left_semi")
    shingles = hot_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    unshared_counts = (
        shingle_counts.where(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    sizes = hot_sets.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("n_all"))
    max_overlaps = sizes.join(unshared_counts, "doc_id").select(
        "doc_id", (F.col("n_all") - F.col("n_private")).alias("n_shareable")
    )
    can_match = (
        F.coalesce("n_shareable", "n_shingles") / F.col("n_shingles") >= rule.threshold
    )
    joined = members.join(
        materialize_lookup_table(max_overlaps, "shareable"), "doc_id", "left"
    )
    return joined.where(~is_hot | can_match).drop("n_shareable")


def _find_edges(
    rule: SimilarityRule, shingle_sets: DataFrame, members: DataFrame
) -> DataFrame:
    load = (1 + F.col("n_shingles") / _SHINGLES_PER_SLOT) / rule.chunk_size
    tiles = skew_join(cut_into_tiles(members, load), shingle_sets, "doc_id")
    return find_edges_within_tiles(tiles, partial(_find_tile_edges, rule))


def _find_tile_edges(
    rule: SimilarityRule, rows: Sequence[Any], meetings: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest over a tile's components."""
    shingle_sets = [row.shingles.view(np.uint64) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.stack(
        [np.frombuffer(row.sketch, set_sketch.REGISTER_DTYPE) for row in rows]
    )
    earlier_bands = set_sketch.bands(sketches, rule.band_width)[:, : rows[0].band]
    components = np.array([row.component for row in rows])
    for i, start in meetings:
        # Pairs that share an earlier band were already compared in that band's bucket.
        compared = (earlier_bands[start:] == earlier_bands[i]).any(axis=1)
        candidates = start + np.flatnonzero(
            ~compared & (components[start:] != components[i])
        )
        if not len(candidates):
            continue
        estimate = set_sketch.JointEstimate(
            sketches[i], sizes[i], sketches[candidates], sizes[candidates]
        )
        for j in candidates[
            estimate.may_reach(rule.threshold, rule.miss_rate)
        ].tolist():
            if components[j] != components[i] and rule.links(
                shingle_sets[i], shingle_sets[j]
            ):
                components[components == components[j]] = components[i]
                yield rows[i].doc_id, rows[j].doc_id
