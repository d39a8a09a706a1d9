"""State for iterative computations that update a shrinking set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.joins import union_by_name
from holdfast.operators.merge import merge_changes
from holdfast.sources.scratch import WorkingTable


class RevisableTable:
    """A merge-on-read table: base rows written once, plus revisions for recomputed keys."""

    def __init__(self, key: str) -> None:
        self._key = key
        self._first = WorkingTable()
        self._again = WorkingTable()
        self._original = self._revised = None

    @property
    def rows(self) -> DataFrame:
        """The current rows with revisions applied, valid until the next `put`."""
        if self._revised is None:
            return self._original
        return merge_changes(self._original, self._revised, self._key)

    @property
    def newest(self) -> DataFrame:
        """The rows written by the most recent `put`."""
        if self._revised is None:
            return self._original
        return self._revised.filter("is_newest").select(*self._original.columns)

    @property
    def revisions(self) -> DataFrame | None:
        """The revised rows plus an `is_deleted` tombstone per revised key, or None if unrevised."""
        return self._revised

    def of(self, keys: DataFrame | None) -> DataFrame:
        """Return the current `rows` for `keys`, or all if None. Filters before the merge shuffles."""
        original = filter_by_keys(self._original, keys)
        if self._revised is None:
            return original
        return merge_changes(original, filter_by_keys(self._revised, keys), self._key)

    def put(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Store `df` as the base rows or, if `keys` is given, replace the rows for those keys."""
        if keys is None:
            self._original = self._first.save(df)
            return
        parts = [
            df.selectExpr("*", "true is_newest"),
            keys.selectExpr("*", "true is_deleted"),
        ]
        if self._revised is not None:
            parts.append(
                self._revised.drop("is_newest").join(keys, self._key, "left_anti")
            )
        self._revised = self._again.save(
            union_by_name(parts).fillna(False, "is_deleted")
        )

    def compact(self) -> None:
        """Merge `revisions` into the base rows so later iterations need not reprocess them."""
        if self._revised is not None:
            self._original, self._revised = self._first.save(self.rows), None
            self._again.discard()


def filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Semi-join `df` with `keys`, or return it unchanged if `keys` is None."""
    return df if keys is None else df.join(keys, keys.columns, "left_semi")
