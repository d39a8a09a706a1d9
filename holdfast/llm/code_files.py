"""Store quantized vectors together with the codebooks needed to decode them.

Both tables are committed atomically as one version of a directory, so a reader never sees codes and
codebooks from different runs, even if a writer fails partway through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.vector_codes import Codebooks, decode_vectors
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import Version


def write_codes(codes_df: DataFrame, codebooks: Codebooks, path: str) -> DataFrame:
    """Commit the output of `encode_vectors` with its `codebooks` and return the stored rows.

    The `embedding` column is dropped. All rows and other columns are kept. The input may be empty.
    """
    n_subspaces, _, subspace_dim = codebooks.entries.shape
    columns = {
        "part": range(n_subspaces),
        "scale": [codebooks.scale] * n_subspaces,
        "width": [subspace_dim] * n_subspaces,
        "entries": pa.array(codebooks.entries.tolist(), pa.list_(pa.list_(pa.int64()))),
    }
    codebooks_df = codes_df.sparkSession.createDataFrame(pa.table(columns))
    with Version(codes_df.sparkSession, path) as version:
        return version.write(
            {"codes": codes_df.drop("embedding"), "codebooks": codebooks_df}
        )["codes"]


def read_codes(spark: SparkSession, path: str) -> tuple[DataFrame, Codebooks]:
    """Read the latest committed codes and their codebooks, which can also encode new vectors."""
    tables = TableFolder(spark, path)
    rows = tables["codebooks"].orderBy("part").collect()
    shape = len(rows), len(rows[0].entries), rows[0].width
    entries = np.array([row.entries for row in rows], np.int64).reshape(shape)
    return tables["codes"], Codebooks(entries, rows[0].scale)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored rows and add a `restored` column with each row's decoded vector."""
    return decode_vectors(*read_codes(spark, path))
