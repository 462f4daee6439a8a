"""Mix sources to target weights in fixed-size blocks allocated by the Sainte-Laguë method.

Each source's documents are concatenated in a seeded random order, once per allowed pass, and split
into blocks with a fixed word count. Each block is allocated to the source with the highest
``target / (2 * allocated blocks + 1)``. Every ``blocks_per_shard`` consecutive allocations form a
shard, so each shard has integer quotas proportional to the mix. A source fills its quotas one pass
at a time. A final partial pass takes consecutive blocks from a seeded start offset, so only the
documents at the boundaries of that range are truncated.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.llm.batches import map_rows
from topicrec.sources.scratch import materialize

# Planning the allocation collects one row per source to the driver.
MAX_SOURCES = 100_000
_BLOCK_KEYS = ["source_no", "block"]
_SPACE = r"\x20\x09-\x0D"

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, capped at ``max_passes``."""

    volume: float = 1.0
    max_passes: int = 2
    block_words: int = 64
    blocks_per_shard: int = 65_536
    seed: int = 11

    def __post_init__(self) -> None:
        if (
            min(self.volume, self.max_passes, self.block_words, self.blocks_per_shard)
            <= 0
        ):
            raise ValueError(
                "volume, max_passes and the block and shard sizes must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    ``sources``  source_no, source, source_size and target
    ``quotas``   shard, source_no, first_draw and n_blocks: the allocation per source and shard
    ``layout``   each input row's doc_id, size, source_no and word ``offset`` within its source
    ``blocks``   one row per document span (doc_id, pass_no, first_word, n_words) in the block
                 identified by shard, source_no and draw
    """

    sources: DataFrame
    quotas: DataFrame
    layout: DataFrame
    blocks: DataFrame
    settings: MixSettings

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken and source for each input row."""
        join_keys = ["source_no", "offset", "size"]
        words_taken = self.blocks.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = self.layout.join(words_taken, join_keys, "left").fillna(0, "taken")
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each selected row once per use, with all its columns.

        ``docs`` must be the rows the mix was planned on. Partially used texts are truncated to the
        selected words.
        """
        spans = self.blocks.groupBy("identity", "offset", "size", "pass_no", "run").agg(
            F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
        )
        # Match the stored key's exact type so deduplication and the join share one text shuffle.
        join_key = _random_sort_key(self.settings.seed).cast(
            spans.schema["identity"].dataType
        )
        keyed_docs = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
        words = F.regexp_extract_all("row.text", F.lit(f"[^{_SPACE}]+[{_SPACE}]*"), 0)
        excerpt = F.slice(
            words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        )
        is_full_text = F.col("n_words") == F.col("size")
        text = F.when(is_full_text, F.col("row.text")).otherwise(
            F.array_join(excerpt, "")
        )
        selected = keyed_docs.dropDuplicates(["identity"]).join(spans, "identity")
        return selected.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Plan a mix of documents (doc_id, text, source), measuring size in words.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    sorted by code point. Null is a regular source and sorts last; sources without a weight are
    excluded. Each source ends up within about one block of its target. Texts without words are
    never selected. Every row is a separate document, including duplicates and rows with a null id.
    The plan depends on the rows and the seed, not on row order or partitioning.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        "doc_id", "source", size.alias("size"), _random_sort_key(settings.seed)
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    names, sizes = _collect_source_sizes(doc_sizes)
    weight_by_source = weights(names) if callable(weights) else weights
    source_weights = np.array([weight_by_source.get(name, 0) for name in names], float)
    limits = sizes * settings.max_passes
    targets = allocate_capped_shares(
        source_weights, settings.volume * sizes.sum(), limits
    )

    capacities = np.where(targets > 0, limits // settings.block_words, 0)
    n_blocks = int(min(round(targets.sum() / settings.block_words), capacities.sum()))
    block_counts = sainte_lague(targets, n_blocks, capacities)
    sources = F.broadcast(
        _build_source_table(spark, names, sizes, targets, block_counts)
    )
    quotas = _compute_shard_quotas(
        spark, targets, capacities, n_blocks, settings.blocks_per_shard
    )
    layout = _assign_offsets(doc_sizes, sources)
    selected = _select_blocks(quotas.join(sources, "source_no"), settings)
    # Force a sort-merge join: Spark would estimate the size from the small quotas table and
    # broadcast all the exploded blocks.
    blocks = _compute_block_spans(layout, settings.block_words).join(
        selected.hint("merge"), _BLOCK_KEYS
    )
    return Mix(sources.drop("awarded", "start"), quotas, layout, blocks, settings)


def allocate_capped_shares(
    weights: np.ndarray, total: float, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``limits`` proportionally."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative")
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        rate = (
            (total - limits[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        shares = np.where(is_capped, limits, weights * rate)
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits


def sainte_lague(votes: np.ndarray, n_seats: int, limits: np.ndarray) -> np.ndarray:
    """Allocate seats by the highest ``votes / (2 * seats + 1)``, breaking ties by lowest index.

    Increasing ``n_seats`` never reduces a party's allocation. Each party starts from a guaranteed
    lower bound, so the runtime depends on the number of parties rather than the number of seats.
    """
    lower_bounds = votes * max(0, n_seats - len(votes)) / (votes.sum() or 1)
    seats = np.minimum(lower_bounds.astype(np.int64), limits)

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * seats[party] + 1), party

    heap = sorted(make_heap_entry(party) for party in np.flatnonzero(seats < limits))
    for _ in range(n_seats - seats.sum()):
        _, party = heapq.heappop(heap)
        seats[party] += 1
        if seats[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return seats


def _random_sort_key(seed: int) -> Column:
    """Build a seeded random sort key that only duplicate rows share."""
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("lot")
    return F.struct(row_hash, "doc_id").alias("identity")


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"At most {MAX_SOURCES} sources can be mixed")
    totals.sort(key=lambda row: (row.source is None, row.source))
    return [row.source for row in totals], np.array(
        [row.size for row in totals], np.int64
    )


def _build_source_table(
    spark: SparkSession,
    names: list[Source],
    sizes: np.ndarray,
    targets: np.ndarray,
    block_counts: np.ndarray,
) -> DataFrame:
    columns = {
        "source_no": np.arange(len(names), dtype=np.int32),
        "source": pa.array(names, pa.string()),
        "source_size": sizes,
        "target": targets.astype(float),
        "awarded": block_counts,
        "start": np.cumsum(sizes) - sizes,
    }
    return spark.createDataFrame(pa.table(columns))


def _compute_shard_quotas(
    spark: SparkSession,
    targets: np.ndarray,
    capacities: np.ndarray,
    n_blocks: int,
    shard_size: int,
) -> DataFrame:
    def allocate_quotas(shards: Iterator[Any]) -> Iterator[tuple]:
        for (shard,) in shards:
            starts = sainte_lague(targets, shard * shard_size, capacities)
            ends = sainte_lague(
                targets, min(n_blocks, (shard + 1) * shard_size), capacities
            )
            for source_no in np.flatnonzero(ends > starts):
                yield shard, source_no, starts[source_no], ends[source_no] - starts[
                    source_no
                ]

    schema = "shard bigint, source_no int, first_draw bigint, n_blocks bigint"
    return map_rows(spark.range(ceil(n_blocks / shard_size)), allocate_quotas, schema)


def _assign_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's word ``offset`` within its source.

    Prefix sums run in parallel over range partitions, which spreads a skewed source across tasks.
    """

    def add_running_sum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            yield batch.append_column(
                "before", pa.array(total + np.cumsum(sizes) - sizes)
            )
            total += sizes.sum()

    with_source_no = doc_sizes.join(
        sources, doc_sizes["source"].eqNullSafe(sources["source"])
    )
    sorted_docs = (
        with_source_no.select("source_no", "identity", "doc_id", "size")
        .repartitionByRange("source_no", "identity")
        .sortWithinPartitions("source_no", "identity")
        .withColumn("range", F.spark_partition_id())
    )
    schema = sorted_docs.withColumn("before", F.col("size")).schema
    offsets = materialize(sorted_docs.mapInArrow(add_running_sum, schema), "layout")
    totals = (
        offsets.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("range")
    )
    sizes = totals["size"].to_numpy()
    range_starts = pa.table(
        {"range": totals["range"], "range_start": np.cumsum(sizes) - sizes}
    )
    return (
        offsets.join(
            F.broadcast(doc_sizes.sparkSession.createDataFrame(range_starts)), "range"
        )
        .join(sources, "source_no")
        .withColumn("offset", F.col("range_start") + F.col("before") - F.col("start"))
        .drop("range", "range_start", "before", "start")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _select_blocks(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Map each draw in each quota to a ``block``. Consecutive blocks share a ``run`` id."""
    block_words = settings.block_words
    source_size = F.col("source_size")
    draw = F.col("draw")
    draws = F.sequence("first_draw", F.col("first_draw") + F.col("n_blocks") - 1)
    pass_no = _div((draw + 1) * block_words - 1, source_size)
    start = _div(pass_no * source_size, block_words)
    end = _div((pass_no + 1) * source_size, block_words)
    random_offset = F.pmod(F.xxhash64(F.lit(settings.seed), "source"), end - start)
    offset = F.when(F.col("awarded") < end, random_offset).otherwise(0)
    block = start + (draw - start + offset) % (end - start)
    return quotas.withColumn("draw", F.explode(draws)).select(
        "shard", "source_no", "draw", block.alias("block"), (block - draw).alias("run")
    )


def _compute_block_spans(layout: DataFrame, block_words: int) -> DataFrame:
    """Compute each document's word span per block, for every full or partial pass of its source."""
    size = F.col("size")
    source_size = F.col("source_size")
    passes = F.sequence(F.lit(0), _div(F.col("awarded") * block_words - 1, source_size))
    start = F.col("pass_no") * source_size + F.col("offset")
    blocks = F.sequence(_div(start, block_words), _div(start + size - 1, block_words))
    first_word = F.greatest(F.col("block") * block_words - start, F.lit(0))
    end_word = F.least((F.col("block") + 1) * block_words - start, size)
    return (
        layout.where((size > 0) & (F.col("awarded") > 0))
        .withColumn("pass_no", F.explode(passes))
        .withColumn("block", F.explode(blocks))
        .withColumns({"first_word": first_word, "n_words": end_word - first_word})
        .drop("source", "source_size", "target", "awarded")
    )
