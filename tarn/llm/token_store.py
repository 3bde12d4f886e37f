"""Store token ids on disk as compressed bit or byte planes.

The token ids of all documents form a single stream ordered by doc_id. A *chunk* contains whole
documents and is split into fixed-size *blocks*. Each block is transposed into *planes*, one per
byte or bit of an id, which are compressed separately with zstandard. The high-order planes are
nearly constant, so they compress very well. A store is a directory with two tables, both written
and committed by Spark so that it works on any filesystem and tolerates executor loss:

- `chunks` has one row per chunk, with its planes, document ids and document lengths.
  Parquet is only used as a container, with its own compression disabled.
- `index` records each chunk's stream offset, doc_id range and file name. It is written last, so
  its presence marks the store as complete.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
)

from tarn.llm.corpus import select_keyed_text
from tarn.llm.ordering import with_offsets
from tarn.llm.tasks import Batches, map_batches, broadcast_resource, shuffles_freed
from tarn.llm.text_encoder import TextEncoder
from tarn.operators.joins import broadcast_if_small

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19

_CHUNKS_SCHEMA = """shard int, chunk int, start_in_shard long, n_ids long, crc32 long, block_ids int,
    plane_bits int, doc_ids array<long>, doc_lengths array<long>, blocks array<array<binary>>"""
_INDEX_SCHEMA = """shard int, chunk int, start long, n_ids long, n_docs int, first_doc_id long,
    last_doc_id long, file string"""

# Keep row groups small, since a reader loads a whole row group into memory.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def pack_block(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split a block of 32-bit ids into compressed planes, least significant first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if plane_bits == 1:
        planes = [
            np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
        ]
    compressor = zstandard.ZstdCompressor()
    return [compressor.compress(plane) for plane in planes]


def unpack_block(compressed: list[bytes], plane_bits: int, count: int) -> np.ndarray:
    """Decode the output of `pack_block` back into its `count` ids."""
    planes = np.array(
        [np.frombuffer(zstandard.decompress(p), np.uint8) for p in compressed]
    )
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=1, count=count).reshape(4, 8, count)
        planes = np.bitwise_or.reduce(
            bits << np.arange(8, dtype=np.uint8)[:, None], axis=1
        )
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _iter_chunks(
    encoded_docs: Iterable[tuple], chunk_ids: int
) -> Iterator[list[tuple]]:
    chunk, n_ids = [], 0
    for doc_id, ids in encoded_docs:
        chunk.append((doc_id, ids))
        n_ids += len(ids) // 4
        if n_ids >= chunk_ids:
            yield chunk
            chunk, n_ids = [], 0
    if chunk:
        yield chunk


def _read_chunk_ids(chunk: dict, start: int, stop: int) -> np.ndarray:
    """Read the ids in [start, stop) from a chunk, decompressing only the overlapping blocks."""
    size = chunk["block_ids"]
    blocks = [
        unpack_block(
            chunk["blocks"][i],
            chunk["plane_bits"],
            min(size, chunk["n_ids"] - i * size),
        )
        for i in range(start // size, -(-stop // size))
    ]
    return np.concatenate(blocks)[start % size :][: stop - start]


class TokenStore:
    """Reads and writes a tokenized corpus in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._chunks = f"{folder}/chunks"
        self._index = f"{folder}/index"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        by_word: bool = False,
        plane_bits: int = 8,
        block_ids: int = BLOCK_IDS,
        chunk_ids: int = CHUNK_IDS,
    ) -> None:
        """Tokenize each text without truncation, append `eos_id` and write in doc_id order.

        Null or empty text is stored as just the EOS token. Rows are not deduplicated. Rows with the
        same doc_id are ordered by text hash, and null doc_ids sort last. Other columns are ignored.
        If the store already exists, the write fails without modifying it.
        """
        if plane_bits not in (1, 8):
            raise ValueError("a plane holds 1 or 8 bits of each id")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        get_encoder = broadcast_resource(
            self._spark, tokenizer_json, lambda text: TextEncoder(text, by_word)
        )
        eos_bytes = pack("<I", eos_id)

        def encode_partition(batches: Batches) -> Iterator[list]:
            shard = TaskContext.get().partitionId()
            offset = 0
            encode = get_encoder()
            rows = chain.from_iterable(
                zip(*batch.to_pydict().values()) for batch in batches
            )
            encoded_docs = ((doc_id, encode(text) + eos_bytes) for doc_id, text in rows)
            for chunk_index, chunk in enumerate(_iter_chunks(encoded_docs, chunk_ids)):
                doc_ids, packed = zip(*chunk)
                ids = np.frombuffer(b"".join(packed), "<u4")
                split_points = range(block_ids, len(ids), block_ids)
                blocks = [
                    pack_block(block, plane_bits)
                    for block in np.split(ids, split_points)
                ]
                header = (
                    shard,
                    chunk_index,
                    offset,
                    len(ids),
                    zlib.crc32(ids),
                    block_ids,
                    plane_bits,
                )
                yield [
                    [value]
                    for value in (
                        *header,
                        doc_ids,
                        [len(p) // 4 for p in packed],
                        blocks,
                    )
                ]
                offset += len(ids)

        # Shuffle before tokenizing, or range partition sampling would run the tokenizer twice.
        sort_cols = [asc_nulls_last("doc_id"), "text_hash"]
        sorted_docs = (
            select_keyed_text(docs)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        chunks = map_batches(
            sorted_docs.select("doc_id", col("text").cast("binary")),
            encode_partition,
            _CHUNKS_SCHEMA,
        )
        with shuffles_freed(self._spark):
            chunks.write.options(**_ROW_GROUP_OPTIONS).parquet(
                self._chunks, compression="none"
            )
        self._write_index()

    def _write_index(self) -> None:
        entries = self._read_chunks().select(
            *("shard", "chunk", "start_in_shard", "n_ids"),
            array_size("doc_ids").alias("n_docs"),
            array_min("doc_ids").alias("first_doc_id"),
            array_max("doc_ids").alias("last_doc_id"),
            col("_metadata.file_name").alias("file"),
        )
        entries_with_offsets = with_offsets(entries, "shard", col("n_ids"))
        index = entries_with_offsets.withColumn(
            "start", col("offset") + col("start_in_shard")
        )
        index.drop("offset", "start_in_shard").hint("rebalance").write.parquet(
            self._index
        )

    def _read_chunks(self, files: Iterable[str] = ("",)) -> DataFrame:
        return self._spark.read.schema(_CHUNKS_SCHEMA).parquet(
            *(f"{self._chunks}/{f}" for f in files)
        )

    def index(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def _placed(self, chunks: DataFrame) -> DataFrame:
        """Add a `start` column with each chunk's offset in the token stream."""
        shard_offsets = self.index().where("chunk = 0").select("shard", "start")
        joined = chunks.join(broadcast_if_small(shard_offsets), "shard")
        return joined.withColumn("start", col("start") + col("start_in_shard"))

    def documents(self) -> DataFrame:
        """Read documents as (doc_id, start, token_ids), with ids packed as little-endian uint32.

        The job fails if any chunk has a checksum mismatch.
        """

        def unpack_documents(batches: Batches) -> Iterator[tuple]:
            for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
                ids = _read_chunk_ids(chunk, 0, chunk["n_ids"])
                if zlib.crc32(ids) != chunk["crc32"]:
                    raise ValueError(
                        f"chunk {chunk['chunk']} of shard {chunk['shard']} is damaged"
                    )
                doc_offsets = np.cumsum([0, *chunk["doc_lengths"][:-1]])
                packed = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids, doc_offsets[1:])
                ]
                yield chunk["doc_ids"], chunk["start"] + doc_offsets, packed

        chunks = self._placed(self._read_chunks())
        return map_batches(
            chunks, unpack_documents, "doc_id long, start long, token_ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the stream range [start, stop) as one (start, token_ids) row per chunk.

        Uses the index to skip files outside the range. There is one file per shard.
        """
        chunk_end = col("start") + col("n_ids")
        overlaps = greatest("start", lit(start)) < least(chunk_end, lit(stop))
        files = self.index().where(overlaps).select("file").distinct().collect()

        def slice_chunks(batches: Batches) -> Iterator[tuple]:
            for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
                low = max(start - chunk["start"], 0)
                high = min(stop - chunk["start"], chunk["n_ids"])
                yield [chunk["start"] + low], [
                    _read_chunk_ids(chunk, low, high).tobytes()
                ]

        chunks = self._placed(self._read_chunks(row.file for row in files)).where(
            overlaps
        )
        return map_batches(chunks, slice_chunks, "start long, token_ids binary")
