"""Storage for a corpus as a single stream of token ids, in entropy-coded blocks that support concurrent readers.

Directory layout::

    frequencies.bin    frequency table shared by all blocks: one u32 per token id, zlib-compressed
    shards/*.rans      concatenated blocks; file names sort in stream order
    index/             Parquet, one row per block: file, offset, length, first_token, n_tokens

Documents never span blocks. Block format (little-endian)::

    header: "RANS", body length in bytes u32, body CRC-32 seeded with the document count u32, document count u32
    per document: doc_id i64, has_id u32, n_tokens u32
    token ids, encoded by :mod:`rans`

The index is written last, so a store without one is incomplete. A null or empty text is stored as just the end id.
Duplicate rows are kept and stored consecutively; rows that share only an id are ordered by a hash of their text.
Null ids sort last.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Batches, rebatch_by_bytes
from shelfpulse.llm.files import create_file, open_file, require_empty_folder
from shelfpulse.llm.rans import RansCoder, CorruptBlockError, normalize_frequencies
from shelfpulse.llm.rows import text_of
from shelfpulse.llm.tokenizing import TextEncoder, vocabulary_size
from shelfpulse.operators.ordering import running_sums
from shelfpulse.sources import filesystem
from shelfpulse.workspace import Scratch, shuffles_freed

BLOCK_TOKENS = 1 << 21

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sIII"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = "file string, offset long, length long, n_tokens long"
_BLOCKS_PER_READ_TASK = 32


def _with_stream_position(docs: DataFrame, shards: int | None) -> DataFrame:
    """Sort the texts and add a monotonically increasing ``position``, with gaps between partitions."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )
    tiebreakers = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    partition_args = sort_keys if shards is None else [shards, *sort_keys]
    ordered = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*partition_args)
        .sortWithinPartitions(*sort_keys)
    )
    text = F.make_valid_utf8("text").cast("binary").alias("text")
    return ordered.select(
        F.monotonically_increasing_id().alias("position"), "doc_id", text
    )


def _tokenize_texts(
    texts: DataFrame, definition: str, end_id: int, typecode: str
) -> DataFrame:
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Batches) -> Batches:
        worker_state = broadcast_state.value
        end_token = np.array([end_id], typecode).tobytes()
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(
                worker_state["definition"], np.dtype(typecode)
            )
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            ids = [
                encoded + end_token
                for encoded in worker_state["encoder"].encode(batch["text"].to_pylist())
            ]
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(ids, pa.binary())
            )
            # Arrow's memory pool would otherwise retain the freed hash tables, which dominate worker memory usage.
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(tokenize, "position long, doc_id long, ids binary")


def _count_token_ids(tokens: DataFrame, vocab_size: int, typecode: str) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", 4 << 20):
            counts += np.bincount(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), typecode),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _documents_by_file(batches: Batches) -> Iterator[tuple[str, int | None, bytes]]:
    """Assign one shard file to each run of consecutive positions, however Spark splits or coalesces its input."""
    file_name, expected_position = "", None
    for batch in rebatch_by_bytes(batches, "ids", 4 << 20):
        for position, doc_id, ids in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if position != expected_position:
                file_name = f"{position:016x}.rans"
            expected_position = position + 1
            yield file_name, doc_id, ids


def _group_into_blocks(
    documents: Iterable[tuple], block_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    block, size = [], 0
    for _, doc_id, ids in documents:
        block.append((doc_id, ids))
        size += len(ids) + _ENTRY_DTYPE.itemsize
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _pack_block(
    documents: list[tuple[int | None, bytes]], coder: RansCoder, id_type: np.dtype
) -> tuple[bytes, int]:
    entries = [
        (doc_id or 0, doc_id is not None, len(ids) // id_type.itemsize)
        for doc_id, ids in documents
    ]
    ids = np.frombuffer(b"".join(ids for _, ids in documents), id_type)
    body = np.array(entries, _ENTRY_DTYPE).tobytes() + coder.encode(ids)
    return struct.pack(
        _HEADER_FORMAT, _MAGIC, len(body), zlib.crc32(body, len(entries)), len(entries)
    ) + body, len(ids)


def _unpack_block(block: bytes) -> tuple[np.ndarray, bytes]:
    """Validate a block and return its document entries and encoded token ids."""
    body = block[struct.calcsize(_HEADER_FORMAT) :]
    if body:
        *header_fields, n_documents = struct.unpack_from(_HEADER_FORMAT, block)
        if header_fields == [_MAGIC, len(body), zlib.crc32(body, n_documents)]:
            entries = np.frombuffer(body, _ENTRY_DTYPE, n_documents)
            return entries, body[entries.nbytes :]
    raise CorruptBlockError("a block is cut short or does not match its checksum")


def _write_blocks(
    tokens: DataFrame, uri: str, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    def write_partition(batches: Batches) -> Batches:
        coder = _load_coder(uri)
        for name, documents in groupby(_documents_by_file(batches), itemgetter(0)):
            rows = []
            with create_file(f"{uri}/shards", name) as shard:
                for block_docs in _group_into_blocks(
                    documents, block_tokens * id_type.itemsize
                ):
                    block, n_tokens = _pack_block(block_docs, coder, id_type)
                    rows.append(
                        {
                            "file": name,
                            "offset": shard.tell(),
                            "length": len(block),
                            "n_tokens": n_tokens,
                        }
                    )
                    shard.write(block)
            yield pa.RecordBatch.from_pylist(rows)

    return tokens.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)


def _load_coder(uri: str) -> RansCoder:
    with open_file(f"{uri}/frequencies.bin") as frequency_file:
        return RansCoder(np.frombuffer(zlib.decompress(frequency_file.read()), "<u4"))


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order to a new or empty ``folder``.

    ``tokenizer_file`` is read on the driver. The frequency table is computed over the entire corpus.
    ``shards`` is the approximate number of output files; by default it follows the session's shuffle settings.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    uri = require_empty_folder(docs.sparkSession, folder)
    definition = Path(tokenizer_file).read_text("utf-8")
    vocab_size = max(vocabulary_size(definition), end_id + 1)
    typecode = "H" if vocab_size <= 1 << 16 else "I"

    scratch = Scratch(docs.sparkSession, "tokenizing")
    with shuffles_freed(docs.sparkSession):
        tokens = scratch.store(
            _tokenize_texts(
                _with_stream_position(docs, shards), definition, end_id, typecode
            )
        )
    frequencies = normalize_frequencies(_count_token_ids(tokens, vocab_size, typecode))
    with create_file(uri, "frequencies.bin") as frequency_file:
        frequency_file.write(zlib.compress(frequencies.astype("<u4").tobytes()))
    blocks = scratch.store(
        _write_blocks(tokens, uri, np.dtype(typecode), block_tokens), replacing=tokens
    )

    index = running_sums(
        blocks.withColumn("stop", F.col("n_tokens")), [], ["file", "offset"], ["stop"]
    )
    index.select(
        *blocks.columns, F.expr("stop - n_tokens AS first_token")
    ).write.parquet(f"{folder}/index")
    scratch.discard(blocks)


def _decode_documents(
    block: bytes, coder: RansCoder, first_token: int, start_range: range
) -> Batches:
    entries, encoded = _unpack_block(block)
    offsets = np.append(0, np.cumsum(entries["n_tokens"], dtype=np.int64))
    low, high = np.searchsorted(
        first_token + offsets[:-1], [start_range.start, start_range.stop]
    )
    if low < high:
        entries = entries[low:high]
        offsets = offsets[low : high + 1]
        ids = np.split(
            coder.decode(encoded, offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["has_id"] == 0
                ),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array([document.tobytes() for document in ids], pa.binary()),
            }
        )


def read_tokens(
    spark: SparkSession, folder: str, starting_in: range = range(2**63 - 1)
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian u32).

    ``starting_in`` filters documents by ``start``. Only the relevant blocks are read, and decoding begins at the
    nearest checkpoint. A checksum mismatch in any of those blocks fails the job.
    """
    uri = filesystem.to_qualified_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        coder = _load_coder(uri)
        for name, blocks in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with open_file(f"{uri}/shards/{name}") as shard:
                for row in blocks:
                    block = shard.read_at(row["length"], row["offset"])
                    yield from _decode_documents(
                        block, coder, row["first_token"], starting_in
                    )

    index = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, first_token long").parquet(
        f"{folder}/index"
    )
    index = index.filter(
        f"first_token < {starting_in.stop} AND first_token + n_tokens > {starting_in.start}"
    )
    n_partitions = max(
        index.count() // _BLOCKS_PER_READ_TASK, spark.sparkContext.defaultParallelism
    )
    partitioned_index = index.repartitionByRange(
        n_partitions, "first_token"
    ).sortWithinPartitions("first_token")
    return partitioned_index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
