"""Test that each pipeline stage consumes the previous stage's output. Toxic text is synthetic."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm.token_files import read_tokens
from holdfast.session import limit_arrow_batch_size
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_concurrently,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.data import assert_same_rows, to_tuples
from tests.support.running import session_with

QUESTION = generate_text(15, "question")
CLEAN_ROWS = [(n, generate_text(60, n), "abc"[n % 3]) for n in range(90)]
TOXIC_ROWS = [(100, f"{generate_text(60, 100)} you stupid idiot", "a")]
# The first row is kept: its only near duplicate is the toxic row, which is filtered out earlier.
DUPLICATE_ROWS = [
    (101, generate_text(60, 100), "a"),
    (102, generate_text(60, 1) + " more", "b"),
    (103, generate_text(60, 2), "c"),
]
CONTAMINATED_ROWS = [(104, f"{generate_text(30, 104)} {QUESTION}", "b")]
EDGE_CASE_DOCS = [(*row, None) for row in EDGE_CASE_ROWS]
ROWS = CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + EDGE_CASE_DOCS


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("pipeline")

    def run_pipeline(name, rows):
        docs = documents(spark, rows, ("doc_id", "text", "source"))
        labelled_docs = docs.filter("doc_id BETWEEN 0 AND 100")
        tables = {
            "documents": with_conflicting_columns(docs),
            "labels": labelled_docs.select(
                "doc_id", F.expr("int(doc_id = 100) AS toxic")
            ),
            "benchmark": documents(
                spark, [(1, QUESTION)][: len(rows)], ("item_id", "text")
            ),
        }
        for table_name, df in tables.items():
            df.write.parquet(f"{root}/{name}/{table_name}.parquet")
        return corpus_pipeline.run(spark, f"{root}/{name}", f"{root}/{name}-out")

    manifests = collect_concurrently(
        spark,
        full=partial(run_pipeline, "full", ROWS),
        empty=partial(run_pipeline, "empty", []),
    )
    return root, manifests


@pytest.fixture(scope="module")
def after(spark, folders):
    input_dtypes = spark.read.parquet(f"{folders[0]}/full/documents.parquet").dtypes

    def read_stage_output(stage):
        output_df = spark.read.parquet(f"{folders[0]}/full-out/{stage}.parquet")
        assert output_df.dtypes == input_dtypes
        return Counter(to_tuples(output_df.select("doc_id", "text", "source")))

    return {stage: read_stage_output(stage) for stage, _ in corpus_pipeline.STAGES[:-1]}


def test_each_filter_drops_only_expected_rows(after):
    assert Counter(ROWS) - after["toxicity"] == Counter(TOXIC_ROWS)
    dropped_duplicates = after["toxicity"] - after["near_copies"]
    expected_ids = [-2, 102, 103, 2**63 - 1, 2**41, 2**41, None]
    assert Counter(doc_id for doc_id, _, _ in dropped_duplicates.elements()) == Counter(
        expected_ids
    )
    assert after["near_copies"] - after["decontamination"] == Counter(CONTAMINATED_ROWS)
    assert (
        Counter(ROWS)
        >= after["toxicity"]
        >= after["near_copies"]
        >= after["decontamination"]
    )


def test_mixing_upsamples_small_sources_to_repeat_limit(after):
    assert after["mixing"].keys() <= after["decontamination"].keys()
    assert {after["mixing"][row] for row in CLEAN_ROWS if row[2] == "a"} == {3}
    word_counts = Counter()
    for _, text, source in after["mixing"].elements():
        word_counts[source] += len(split_words(text))
    assert word_counts["b"] == pytest.approx(2 * word_counts["c"], abs=90)


def test_token_files_contain_all_mixed_rows(spark, folders, after):
    root, manifests = folders
    mixed_ids = [row[:1] for row in after["mixing"].elements()]
    assert_same_rows([row[:1] for row in manifests["full"]], mixed_ids)
    tokens_df = read_tokens(spark, f"{root}/full-out/tokens")
    assert_same_rows(tokens_df.withColumn("ids", F.crc32("ids")), manifests["full"])


def test_empty_tables_pass_through_every_stage(folders):
    assert folders[1]["empty"] == []


def test_encode_limits_arrow_batch_size(spark, tmp_path):
    def iter_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    corpus_pipeline.encode(
        session, documents(session, [(1, "a")]), "", f"{tmp_path}/tokens"
    )
    texts_df = session.range(3000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'a') AS text"
    )
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(iter_batch_sizes, "size long").collect()
        )
        < 5 << 20
    )


def test_explicit_arrow_batch_size_is_not_overridden(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = session_with(spark, {config_key: "1m"})
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1m"
