"""Store a corpus as one stream of bit-packed token ids, in shard files written in parallel.

Each task attempt writes uniquely named files. ``manifest.json`` is written last and lists only the
files from successful attempts, so orphaned files from a lost executor are never read.
The folder may be on any file system that PyArrow can access from the executors.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.llm.batches import (
    limit_arrow_batch_bytes,
    build_list_array,
    iter_text_slices,
)
from topicrec.llm.characters import Sequences
from topicrec.llm.encoding import Encoder
from topicrec.llm.pieces import SLICE_BYTES
from topicrec.llm.shard_format import ShardReader, ShardWriter, get_bit_width
from topicrec.sources import files

SHARD_TOKENS = 1 << 28
_TOKENS_PER_READ = 1 << 20
_DOCUMENT_INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class TokenFiles:
    """A stored token dataset. Each ``shards`` entry has a file name, start, n_tokens and n_docs."""

    folder: str
    bits: int
    end_id: int
    shards: list[dict]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        """Load a folder's manifest. Fails if the write did not complete."""
        manifest = files.read_json(spark, f"{folder}/manifest.json")
        return cls(files.qualify_path(spark, folder), **manifest)

    def documents(self, spark: SparkSession, with_ids: bool = True) -> DataFrame:
        """Read all documents as doc_id, start, n_tokens, ids_crc32 and, optionally, ids.

        ``start`` is the document's global token offset. The checksum is computed over its token
        ids as little-endian unsigned 32-bit integers.
        """
        shard_ids = spark.range(
            len(self.shards), numPartitions=max(1, len(self.shards))
        )
        schema = (
            f"{_DOCUMENT_INDEX_SCHEMA}, ids array<int>"
            if with_ids
            else _DOCUMENT_INDEX_SCHEMA
        )
        return shard_ids.mapInArrow(
            partial(_read_shards, self.folder, self.shards, with_ids), schema
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)`` directly in the calling process."""
        if not 0 <= start <= end <= sum(shard["n_tokens"] for shard in self.shards):
            raise IndexError(f"The stream has no ids from {start} to {end}")
        parts = [np.empty(0, "<u4")]
        for shard in self.shards:
            low = max(start - shard["start"], 0)
            high = min(end - shard["start"], shard["n_tokens"])
            if low < high:
                with _open_shard(self.folder, shard["file"]) as reader:
                    parts.append(reader.read(low, high))
        return np.concatenate(parts)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
    plain_specials: bool = False,
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write the ids to a new folder in doc_id order.

    A null or empty text produces only ``end_id``. Rows are not deduplicated; null doc_ids sort
    first, and ties on doc_id are broken by text hash. The token stream does not depend on the
    shard boundaries. See ``Encoder`` for ``plain_specials``.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path, plain_specials)
    bits = get_bit_width(max(encoder.vocab_size, end_id + 1))
    folder = files.qualify_path(spark, files.ManagedDirectory(spark, folder).path)
    order = "doc_id", F.xxhash64("text")
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    # Workers keep broadcasts across tasks, so the encoder and its word cache are reused.
    worker_cache = spark.sparkContext.broadcast({})

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_encoder = worker_cache.value.setdefault("encoder", encoder)
        return _write_shards(
            folder, cached_encoder, bits, end_id, shard_tokens, batches
        )

    summaries = ordered.mapInArrow(
        write_partition, "file string, n_tokens bigint, n_docs bigint"
    )
    # Keep batches slightly below the slice size to avoid a small trailing slice per batch.
    with limit_arrow_batch_bytes(spark, SLICE_BYTES - SLICE_BYTES // 8):
        rows = sorted(summaries.collect())
    starts = accumulate((row.n_tokens for row in rows), initial=0)
    shards = [
        row.asDict() | {"start": start}
        for row, start in zip(rows, starts, strict=False)
    ]
    manifest = {"bits": bits, "end_id": end_id, "shards": shards}
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenFiles.open(spark, folder)


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path.

    Hadoop uses unescaped ``file:/`` URIs for local paths and the ``s3a`` scheme for S3.
    """
    uri = folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(f"{uri}/{name}")


@contextmanager
def _open_shard(folder: str, name: str) -> Iterator[ShardReader]:
    file_system, path = _resolve_path(folder, name)
    with file_system.open_input_file(path) as file:
        yield ShardReader(file)


def _write_shards(
    folder: str,
    encoder: Encoder,
    bits: int,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        (batch["doc_id"][rows], encoder.encode(texts))
        for batch in batches
        for rows, texts in iter_text_slices(batch["text"], SLICE_BYTES)
    )
    for index, first_slice in zip(count(), slices):
        name = f"shard-{TaskContext.get().partitionId():08}-{index:06}-{uuid.uuid4().hex[:12]}.bin"
        file_system, path = _resolve_path(folder, name)
        with file_system.open_output_stream(path) as stream:
            writer = ShardWriter(stream, bits)
            for doc_ids, ids in chain([first_slice], slices):
                writer.append(
                    doc_ids,
                    ids.sizes + 1,
                    np.insert(ids.values, ids.bounds[1:], end_id),
                )
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
        summary = {"file": name, "n_tokens": writer.n_tokens, "n_docs": writer.n_docs}
        yield pa.RecordBatch.from_pylist([summary])


def _read_shards(
    folder: str, shards: list[dict], with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        shards[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        with _open_shard(folder, shard["file"]) as reader:
            doc_ids, bounds = reader.documents()
            chunk_starts = np.unique(
                bounds[:-1] // _TOKENS_PER_READ, return_index=True
            )[1]
            for start, end in pairwise([*chunk_starts, len(doc_ids)]):
                offsets = bounds[start : end + 1]
                ids = Sequences(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = {
                    "doc_id": pa.array(doc_ids[start:end], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": ids.sizes,
                    "ids_crc32": [zlib.crc32(document) for document in ids.split()],
                }
                if with_ids:
                    columns["ids"] = build_list_array(
                        ids.values.view(np.int32), ids.sizes
                    )
                yield pa.record_batch(columns)
