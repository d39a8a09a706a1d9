"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the `documents`, `labels` and `benchmark` tables. Each stage writes its
output to Parquet and the next stage reads it back, so executor loss recomputes only part of one
stage. Every stage handles nulls, duplicates, texts of any length, extra columns and empty input.

The stages share executors, so memory retained by one stage is unavailable to the next. Stages that
send text to Python workers therefore call `limit_arrow_batch_size`, whose setting persists for the
rest of the session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.jobs import SOURCE_WEIGHTS, export_with_manifest, toxicity_model
from holdfast.llm.mixing import sample_mixed_corpus
from holdfast.llm.toxicity import drop_toxic
from holdfast.session import limit_arrow_batch_size, build_session
from holdfast.sources.scratch import new_scratch_path, write_parquet
from holdfast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on `labels`.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over word 5-grams. Duplicate rows
    collapse to one. Null and empty texts never match another document, so they are all kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts follow the source weights.

    Copies keep their id. A null source is treated as its own source. A text with no words gets only
    the base number of copies given to every document from its source.
    """
    return sample_mixed_corpus(docs, SOURCE_WEIGHTS)


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write Huffman-coded token ids in document id order and return the manifest read from them.

    Every row is written, with copies adjacent. Null or empty text encodes to just the end token id.
    """
    limit_arrow_batch_size(spark)
    return export_with_manifest(docs, token_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the manifest of the token files.

    Writes one table per stage and a `tokens` subdirectory to `output_dir`, which defaults to a new
    directory under `spark.checkpoint.dir`.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        options = {"token_dir": f"{base_dir}/tokens"} if stage is encode else {}
        docs = write_parquet(
            stage(spark, docs, data_dir, **options), f"{base_dir}/{name}.parquet"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    folders = vars(parser.parse_args())
    run(build_session(), **folders).show()
