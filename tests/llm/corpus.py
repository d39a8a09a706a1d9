"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import run_concurrently

VOCABULARY = [
    a + b for a in ("ka", "lo", "mi", "né", "Ru", "É") for b in string.ascii_lowercase
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    record key row block draw tie shard slot size copies target priority name level keep_id kept
    position tokens words node first score terms reading secrets ids host rule fitting _offset
    entries both decoded term counts documents value rank levels result code error
""".split()


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choices(
            VOCABULARY[:9], k=rng.randrange(2)
        )
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


LONG_TEXT = generate_text(12_000, "long")
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-5, ""),
    (-4, " \t\r\n\x0b\x0c "),
    (-3, "one"),
    (-2, "ONE"),
    (-1, "no\u00a0break \x00 nul \N{EAR OF MAIZE} İ ΟΔΟΣ\u2028end\x1f"),
    (2**63 - 1, LONG_TEXT),
    (2**40, LONG_TEXT + " tail"),
    *[(2**41, generate_text(30, "repeated row"))] * 3,
    (2**42, generate_text(30, "one id")),
    (2**42, generate_text(31, "two texts")),
    (None, generate_text(30, "repeated row")),
    (None, generate_text(12, "no id")),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], columns=("doc_id", "text")
) -> DataFrame:
    """Create a multi-partition DataFrame with one bigint column followed by string columns."""
    types = [pa.int64(), *[pa.string()] * (len(columns) - 1)]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(zip(columns, types)))
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns likely to cause name collisions or type errors in an operator."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        {**extra_columns, "a.b": F.lit(1), "tags": F.create_map(F.lit(1), F.lit(2))}
    )


def collect_concurrently(
    spark: SparkSession, **queries: Callable[[], DataFrame]
) -> dict[str, list]:
    """Collect several queries concurrently, since scheduling overhead dominates on small data."""

    def collect_rows(query: Callable[[], DataFrame]) -> list:
        return query().collect()

    return run_concurrently(
        spark, {name: partial(collect_rows, query) for name, query in queries.items()}
    )
