"""Remove exact and near-duplicate lines using a partition-based similarity join.

Each line is split into ``max_edits + 1`` segments, so ``max_edits`` edits must leave at least one
unchanged (Li et al., 2011). Segments are indexed by segment number and line length. Each line
probes the indexes for lengths up to ``max_edits`` below its own, using only the substrings that
could match an unchanged segment. Candidate pairs that share a key are verified by edit distance.

Only 64-bit hashes are shuffled until a key is known to be shared, and exact duplicates count once.
Lines under a hot key are resegmented at the positions where they vary most. Buckets that remain
oversized are compared in tiles of bounded size rather than capped, so no match is lost.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.llm.batches import Columns, build_list_array, map_rows, map_texts
from topicrec.llm.characters import RollingHash, to_code_points, mix64
from topicrec.llm.components import connected_components
from topicrec.llm.edit_distance import is_within_edit_distance
from topicrec.llm.joins import (
    cut_into_tiles,
    find_edges_within_tiles,
    materialize_lookup_table,
    join_with_prefilter,
)
from topicrec.llm.shared_keys import find_shared_key_members
from topicrec.operators.joins import skew_join
from topicrec.operators.ranking import get_top_n_per_group
from topicrec.sources.scratch import materialize

# A line of this length counts as two rows when sizing tiles.
_CHARACTERS_PER_SLOT = 2_000
_HISTOGRAM_BINS = 64
# Lines sampled per hot key to choose new split points. The split points do not affect results.
_SAMPLE_LINES = 64


@dataclass(frozen=True)
class LineRule:
    """Matching rule: lines match if they are identical or within ``max_edits`` code point edits.

    Lines shorter than ``min_length`` must match exactly, since any two short lines are only a few
    edits apart. A tile holds two chunks of about ``chunk_size`` lines; this does not affect results.
    """

    max_edits: int = 2
    min_length: int = 10
    chunk_size: int = 500

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length or self.chunk_size < 1:
            raise ValueError(
                "Needs 0 <= max_edits < min_length and a positive chunk_size"
            )

    def substrings(self) -> list[tuple[int, int, int]]:
        """Return (length_diff, segment, shift) for a line's index keys, then its probe keys.

        ``length_diff`` is how much shorter the indexed line is. At least one unchanged segment has
        no more edits than segments on each side of it, which bounds its shift.
        """
        segments = range(self.max_edits + 1)
        index_specs = [(0, segment, 0) for segment in segments]
        probe_specs = [
            (length_diff, segment, shift)
            for length_diff in segments
            for segment in segments
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= self.max_edits - segment
            and (length_diff or shift)
        ]
        return index_specs + probe_specs


def find_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return all but the first line of each cluster, by doc_id (nulls first) and line number.

    A cluster is a connected component of matching lines. Lines are split on line feeds and numbered
    from 0; blank lines are ignored. Output columns are doc_id, text_hash (distinguishes texts with
    the same id), line_no, first_doc_id, first_line_no and exact (whether the line is identical to
    the cluster's first line). Rows with the same id and text are treated as one document.
    """
    texts = docs.select("doc_id", "text", _text_hash())
    schema = "line_no int, line bigint, keys array<bigint>"
    indexed = map_texts(
        texts, partial(_index_lines, rule), schema, keep=("doc_id", "text_hash")
    )
    lines = materialize(indexed, "lines")

    members = materialize(_find_candidate_lines(lines, rule), "members")
    line_texts = materialize(_lookup_line_texts(texts, lines, members), "wording")
    row_weight = (1 + F.length("text") / _CHARACTERS_PER_SLOT) / rule.chunk_size
    tiles = cut_into_tiles(_split_hot_buckets(members, line_texts, rule), row_weight)
    edges = find_edges_within_tiles(tiles, partial(_find_tile_edges, rule.max_edits))
    clusters = materialize_lookup_table(
        connected_components(edges).toDF("line", "class"), "classes"
    )

    occurrences = skew_join(lines, clusters, "line", "left").select(
        F.coalesce("class", "line").alias("class"),
        F.struct("doc_id", "text_hash", "line_no", "line").alias("place"),
    )
    first_occurrences = occurrences.groupBy("class").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicate_clusters = materialize_lookup_table(
        first_occurrences.where(F.col("n") > 1).drop("n"), "first-lines"
    )
    duplicates = skew_join(occurrences, duplicate_clusters, "class").where(
        F.col("place") != F.col("first")
    )
    return duplicates.select(
        "place.doc_id",
        "place.text_hash",
        "place.line_no",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        (F.col("place.line") == F.col("first.line")).alias("exact"),
    ).distinct()


def remove_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove the duplicate lines identified by ``find_repeated_lines`` from each document.

    Returns doc_id, text, n_lines, n_removed and removed for each row. ``removed`` is an array of
    (line_no, first_doc_id, first_line_no, exact) structs. A null text stays null and has no lines.
    Duplicate input rows all get the same result.
    """
    removal_entry = F.struct("line_no", "first_doc_id", "first_line_no", "exact")
    duplicates_by_doc = find_repeated_lines(docs, rule).groupBy(_null_safe_doc_key())
    removals = duplicates_by_doc.agg(
        F.sort_array(F.collect_list(removal_entry)).alias("removed")
    )
    doc_lines = docs.select(
        "doc_id", _text_hash(), F.split("text", "\n").alias("lines")
    )
    joined = doc_lines.select("*", _null_safe_doc_key()).join(
        materialize_lookup_table(removals, "removals"), "document", "left"
    )
    lines = F.col("lines")
    removed = F.coalesce("removed", F.array())
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed["line_no"]
    )
    return joined.select(
        "doc_id",
        F.array_join(
            F.transform(retained_line_numbers, lambda line_no: lines[line_no]), "\n"
        ).alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
        F.array_size(removed).alias("n_removed"),
        removed.alias("removed"),
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _null_safe_doc_key() -> Column:
    """Return a struct join key that also matches null document ids."""
    return F.struct("doc_id", "text_hash").alias("document")


def _index_lines(rule: LineRule, texts: list[str]) -> Columns:
    records = [
        (row, line_no, line)
        for row, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
        if line and not line.isspace()
    ]
    rows, line_numbers, lines = zip(*records, strict=True) if records else ((), (), ())
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(line.encode()) for line in lines], np.uint64
    )
    keys, n_keys = _compute_segment_keys(rule, lines)
    return {
        "row": rows,
        "line_no": line_numbers,
        "line": hashes.view(np.int64),
        "keys": build_list_array(keys, n_keys),
    }


def _compute_segment_keys(
    rule: LineRule, lines: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (indexed length, segment, substring) hashes in line order and the count per line."""
    code_points = to_code_points(lines)
    n_segments = rule.max_edits + 1
    length_diffs, segments, shifts = np.array(rule.substrings()).T
    lengths = (code_points.sizes - 1)[:, None] - length_diffs
    line_idx, spec_idx = np.nonzero(lengths >= rule.min_length)
    length = lengths[line_idx, spec_idx]
    segment = segments[spec_idx]
    offset = code_points.bounds[line_idx] + shifts[spec_idx]
    substring_hashes = RollingHash(code_points.values).of(
        offset + length * segment // n_segments,
        offset + length * (segment + 1) // n_segments,
    )
    keys = substring_hashes + mix64((length * n_segments + segment).astype(np.uint64))
    return keys.view(np.int64), np.bincount(line_idx, minlength=len(lines))


def _find_candidate_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return (bucket, line, active) for buckets with an indexed line and at least one other line.

    ``active`` is true for indexed lines and false for lines that only probe the bucket.
    """
    entries = find_shared_key_members(lines.withColumnRenamed("line", "member"))
    active = (F.col("place") <= rule.max_edits).alias("active")
    members = materialize(
        entries.select("bucket", F.col("member").alias("line"), active), "met"
    )
    indexed_buckets = materialize_lookup_table(
        members.where("active").select("bucket").distinct(), "indexed-keys"
    )
    return skew_join(members, indexed_buckets, "bucket", "left_semi")


def _lookup_line_texts(
    texts: DataFrame, lines: DataFrame, members: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each candidate ``line`` from one document that contains it."""
    candidate_hashes = materialize_lookup_table(
        members.select("line").distinct(), "wanted-lines"
    )
    occurrences_by_line = skew_join(
        lines, candidate_hashes, "line", "left_semi"
    ).groupBy("line")
    first_occurrences = occurrences_by_line.agg(
        F.min(F.struct(_null_safe_doc_key(), "line_no")).alias("place")
    )
    requests = first_occurrences.groupBy("place.document").agg(
        F.collect_list(F.struct("line", "place.line_no")).alias("wanted")
    )
    matched_docs = join_with_prefilter(
        texts.select(_null_safe_doc_key(), "text"), requests, "document", "requests"
    )
    # Explode a one-element array so each text is split once rather than once per requested line.
    doc_lines = matched_docs.select(
        "wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    requested_lines = F.transform(
        "wanted",
        lambda request: F.struct(
            request["line"], F.col("lines")[request["line_no"]].alias("text")
        ),
    )
    return doc_lines.select(F.inline(requested_lines).alias("line", "text")).distinct()


def _split_hot_buckets(
    members: DataFrame, line_texts: DataFrame, rule: LineRule
) -> DataFrame:
    """Join members to their ``text`` and rekey those in hot buckets using new split points.

    Lines from one template can share entire segments without being near-duplicates. Any
    segmentation leaves one segment of a true match unchanged, so the new split points are chosen
    to spread the variation evenly across segments.
    """
    members_with_text = members.join(line_texts, "line").select(
        "bucket", "line", "active", "text"
    )
    is_hot = (F.count("*") > rule.chunk_size) & (F.count_if("active") > 1)
    buckets = members.groupBy("bucket").agg(is_hot.alias("crowded"))
    hot_buckets = materialize_lookup_table(
        buckets.where("crowded").select("bucket"), "crowded"
    )
    if hot_buckets.isEmpty():
        return members_with_text
    indexed_members = skew_join(
        members_with_text.where("active"), hot_buckets, "bucket", "left_semi"
    )
    samples = get_top_n_per_group(
        indexed_members, ["bucket"], ["line"], _SAMPLE_LINES
    ).groupBy("bucket")
    split_points = map_rows(
        samples.agg(F.collect_list("text").alias("texts")),
        lambda rows: (
            (row.bucket, _find_balanced_splits(row.texts, rule.max_edits + 1))
            for row in rows
        ),
        "bucket bigint, cuts array<bigint>",
    )
    hot_members = skew_join(
        members_with_text, materialize_lookup_table(split_points, "cuts"), "bucket"
    )
    rekeyed = materialize(
        map_rows(hot_members, partial(_rekey, rule), members_with_text.schema),
        "rekeyed",
    )
    return skew_join(members_with_text, hot_buckets, "bucket", "left_anti").unionByName(
        rekeyed
    )


def _find_balanced_splits(lines: Sequence[str], n_segments: int) -> list[int]:
    """Return split points that divide equal-length lines into segments of similar selectivity."""
    code_points = to_code_points(lines).values.reshape(len(lines), -1)[:, :-1]
    collision_probability = sum(
        (code_points == line).mean(axis=0) for line in code_points
    ) / len(lines)
    cumulative_entropy = np.cumsum(1e-6 - np.log(collision_probability))
    split_points, length = [0], code_points.shape[1]
    for segment in range(1, n_segments):
        ideal_split = 1 + int(
            np.abs(
                cumulative_entropy - cumulative_entropy[-1] * segment / n_segments
            ).argmin()
        )
        split_points.append(
            min(max(ideal_split, split_points[-1] + 1), length - n_segments + segment)
        )
    return [*split_points, length]


def _rekey(rule: LineRule, members: Iterator[Any]) -> Iterator[tuple]:
    key_specs = rule.substrings()
    for bucket, line_hash, active, text, split_points in members:
        is_indexed = defaultdict(bool)
        for length_diff, segment, shift in key_specs:
            if length_diff == len(text) - split_points[-1]:
                substring = text[
                    split_points[segment] + shift : split_points[segment + 1] + shift
                ]
                key = (
                    xxhash.xxh3_64_intdigest(f"{bucket} {segment} {substring}".encode())
                    - 2**63
                )
                is_indexed[key] |= active and not shift
        yield from (
            (key, line_hash, indexed, text) for key, indexed in is_indexed.items()
        )


def _find_tile_edges(
    max_edits: int, rows: Sequence[Any], meetings: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between matching lines in a tile, skipping already connected pairs."""
    code_points = to_code_points([row.text for row in rows])
    bin_indices = (
        code_points.owners() * _HISTOGRAM_BINS + code_points.values % _HISTOGRAM_BINS
    )
    histograms = np.bincount(
        bin_indices, minlength=len(rows) * _HISTOGRAM_BINS
    ).reshape(len(rows), -1)
    cluster_ids = np.arange(len(rows))
    for left, start in meetings:
        # Prefilter by histogram distance: each edit changes at most two character counts.
        is_candidate = (
            np.abs(histograms[start:] - histograms[left]).sum(axis=1) <= 2 * max_edits
        )
        for right in start + np.flatnonzero(
            is_candidate & (cluster_ids[start:] != cluster_ids[left])
        ):
            in_different_clusters = cluster_ids[right] != cluster_ids[left]
            if in_different_clusters and is_within_edit_distance(
                rows[left].text, rows[right].text, max_edits
            ):
                cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
                yield rows[left].line, rows[right].line
