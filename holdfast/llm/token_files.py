"""On-disk storage for token ids, Huffman-coded using corpus-wide token frequencies.

A token directory has two Parquet tables, so it uses Spark's commit protocol on any file system:

- `documents`: doc_id, n_tokens, payload and checkpoints, ascending by id within and across files.
  The payload holds the document's encoded token ids, and the checkpoints are the bit offsets at
  which its blocks start. Each block can be decoded independently.
- `codebook`: a single row with block_ids and lengths (one byte per token id). It is written last,
  so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import add_running_total, valid_utf8_text
from holdfast.llm.huffman import HuffmanCodebook, compute_code_lengths
from holdfast.llm.tokenizing import TokenizerFile
from holdfast.sources.scratch import WorkingTable, scratch_scope

_IDS_PER_CHUNK = 1 << 20
_PART_NUMBER_PATTERN = r"part-(\d+)"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile | None = None,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize every document and write a token directory at `path`, which must not exist yet.

    Each document ends with the tokenizer's EOS id, so a null or empty text yields only that id.
    Long texts are never truncated. All rows are written, including duplicates: null doc ids sort
    last, and ties are broken by token count, then by payload hash. Empty input produces a valid,
    empty token directory. Other columns are not stored.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or TokenizerFile()
    with scratch_scope():
        staging_table = WorkingTable()
        ids = tokenizer.ids_of(spark, valid_utf8_text())
        tokenized = staging_table.save(docs.select("doc_id", ids.alias("ids")))
        code_lengths = compute_code_lengths(
            _count_token_ids(tokenized, tokenizer.id_type, tokenizer.id_limit), max_bits
        )
        encoded = _huffman_encode(
            F.col("ids"), tokenizer.id_type, code_lengths, block_ids
        )
        encoded_docs = staging_table.save(
            tokenized.select("doc_id", encoded.alias("coded")).select(
                "doc_id", "coded.*"
            )
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "n_tokens", F.xxhash64("payload")]
        sorted_docs = encoded_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_docs.write.options(compression="none", maxRecordsPerFile=0).parquet(
            f"{path}/documents"
        )
    codebook_cols = F.lit(block_ids).alias("block_ids"), F.lit(
        code_lengths.tobytes()
    ).alias("lengths")
    spark.range(1, numPartitions=1).select(*codebook_cols).write.parquet(
        f"{path}/codebook"
    )


def read_tokens(spark: SparkSession, path: str, **summaries: Column) -> DataFrame:
    """Decode a token directory into `doc_id`, `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, and `start` is the document's global token
    offset in file order. If `summaries` (expressions over `ids`) are given, they are returned
    instead of `ids`, which avoids shuffling the token ids.
    """
    ((block_ids, code_lengths),) = spark.read.parquet(f"{path}/codebook").collect()
    decoded = spark.read.parquet(f"{path}/documents").select(
        "doc_id",
        "n_tokens",
        F.regexp_extract("_metadata.file_name", _PART_NUMBER_PATTERN, 1)
        .cast("long")
        .alias("block"),
        F.col("_metadata.row_index").alias("row"),
        _huffman_decode(np.frombuffer(code_lengths, np.uint8), block_ids).alias("ids"),
    )
    output_cols = summaries or {"ids": F.col("ids")}
    with_offsets = add_running_total(
        decoded.withColumns(output_cols), [], ["row"], F.col("n_tokens"), "start"
    )
    return with_offsets.select("doc_id", "start", "n_tokens", *output_cols)


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, id_limit: int
) -> np.ndarray:
    """Count occurrences of each token id, collecting at most one row per id to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(id_limit, np.int64)
        for ids in arrays.iter_text_chunks(batch["ids"] for batch in batches):
            local_counts += np.bincount(
                arrays.to_byte_buffer(ids)[0].view(id_type), minlength=id_limit
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "uses": local_counts[local_counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, uses bigint"
    )
    counts = np.zeros(id_limit, np.int64)
    for token_id, count in partial_counts.groupBy("id").agg(F.sum("uses")).collect():
        counts[token_id] = count
    return counts


def _huffman_encode(
    ids: Column, id_type: np.dtype, code_lengths: np.ndarray, block_ids: int
) -> Column:
    @F.arrow_udf("n_tokens bigint, checkpoints array<bigint>, payload binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codebook = HuffmanCodebook(code_lengths, block_ids)
        for chunk in arrays.iter_text_chunks(batches, _IDS_PER_CHUNK):
            data, offsets = arrays.to_byte_buffer(chunk)
            counts = np.diff(offsets) // id_type.itemsize
            payload, byte_offsets, checkpoints, checkpoint_offsets = codebook.encode(
                data.view(id_type), counts
            )
            columns = {
                "n_tokens": counts,
                "checkpoints": pa.ListArray.from_arrays(
                    checkpoint_offsets.astype(np.int32), checkpoints
                ),
                "payload": arrays.to_binary_array(payload, byte_offsets),
            }
            yield pa.record_batch(columns).to_struct_array()

    return encode(ids)


def _huffman_decode(code_lengths: np.ndarray, block_ids: int) -> Column:
    @F.arrow_udf("binary")
    def decode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codebook = HuffmanCodebook(code_lengths, block_ids)
        for n_tokens, checkpoints, payloads in batches:
            for chunk in arrays.slice_by_size(
                n_tokens.to_numpy() + block_ids, _IDS_PER_CHUNK
            ):
                counts = n_tokens[chunk].to_numpy()
                bit_offsets = checkpoints[chunk].flatten().to_numpy()
                ids = codebook.decode(
                    *arrays.to_byte_buffer(payloads[chunk]), bit_offsets, counts
                )
                yield arrays.to_binary_array(
                    ids.astype("<u4", copy=False), arrays.lengths_to_offsets(counts)
                )

    return decode("n_tokens", "checkpoints", "payload")
