"""Reason codes for rejected rows, and helpers to assign and filter on them."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Reason:
    """Reason codes used in the `reason` column."""

    OK = "OK"
    UNKNOWN_TARGET = "UNKNOWN_TARGET"
    BAD_ROW = "BAD_ROW"
    STATEMENT_UNDONE = "STATEMENT_UNDONE"

    TOO_LONG = "TOO_LONG"
    NOT_A_NUMBER = "NOT_A_NUMBER"
    OUT_OF_RANGE = "OUT_OF_RANGE"
    BAD_DATE = "BAD_DATE"

    NULL_KEY = "NULL_KEY"
    DUPLICATE_KEY = "DUPLICATE_KEY"
    KEY_STORED = "KEY_STORED"
    KEY_REPEATED = "KEY_REPEATED"
    KEY_TAKEN = "KEY_TAKEN"
    DUPLICATE_HOUSE_NO = "DUPLICATE_HOUSE_NO"
    NUMBER_STORED = "NUMBER_STORED"
    NUMBER_REPEATED = "NUMBER_REPEATED"

    NOT_FOUND = "NOT_FOUND"
    RESIDENT_NOT_FOUND = "RESIDENT_NOT_FOUND"
    NOT_A_WORKER = "NOT_A_WORKER"
    NO_PARENT = "NO_PARENT"
    HAS_CHILDREN = "HAS_CHILDREN"
    RESTRICTED = "RESTRICTED"

    HOUSE_NOT_FOUND = "HOUSE_NOT_FOUND"
    CAPACITY_NULL = "CAPACITY_NULL"
    HOUSE_FULL = "HOUSE_FULL"


def first_matching_case(*cases: tuple[Column, Column | str]) -> Column:
    """Return the value of the first (condition, value) case that matches, or null if none does."""
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))


def verdict(*rejection_rules: tuple[Column, Column | str]) -> Column:
    """Build a `reason` column from the first matching rejection rule, defaulting to OK."""
    return first_matching_case(*rejection_rules).otherwise(Reason.OK).alias("reason")


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def is_ok() -> Column:
    """Return whether the row's `reason` is OK."""
    return F.col("reason") == Reason.OK


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows, whose `reason` is OK."""
    return validated_df.filter(is_ok())


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, whose `reason` is not OK."""
    return validated_df.filter(~is_ok())
