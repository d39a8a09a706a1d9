"""Format and parse SQL literals: unquoted numbers and NULL, and quoted strings and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single- or double-quoted string. Possessive quantifiers make it safe to match at any length.
STRING_LITERAL_PATTERN = "|".join(
    rf"{q}(?:[^{q}\\]++|\\[\s\S]|{q}{q})*+{q}" for q in "'\""
)

# Backslash escapes for control characters. Any other escaped character maps to itself.
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "Z": "\x1a", "0": "\0"}


def to_literal(value: Column, sql_type: str) -> Column:
    """Format `value` as a SQL literal, escaping single quotes and backslashes by doubling them."""
    text = value.cast("string")
    if sql_type in ("string", "date"):
        text = F.concat(
            F.lit("'"), F.regexp_replace(text, r"(['\\])", "$1$1"), F.lit("'")
        )
    return F.coalesce(text, F.lit("NULL"))


def _unescape(body: Column, quote: Column) -> Column:
    expanded = body
    for letter, character in _ESCAPES.items():
        expanded = F.regexp_replace(
            expanded, rf"(?<!\\)((?:\\\\)*+)\\{letter}", f"$1{character}"
        )
    escape_pattern = F.when(quote == "'", r"\\([\s\S])|'(')").otherwise(
        r'\\([\s\S])|"(")'
    )
    unescaped = F.regexp_replace(expanded, escape_pattern, F.lit("$1$2"))
    quotes_unescaped = F.replace(body, F.repeat(quote, 2), quote)
    return F.when(body.contains("\\"), unescaped).otherwise(quotes_unescaped)


def from_literal(literal: Column, sql_type: str) -> Column:
    """Parse a SQL literal into its text value, returning null for an unquoted NULL."""
    quote = F.substring(literal, 1, 1)
    body = F.substring(literal, 2, F.char_length(literal) - 2)
    parsed = F.when(
        quote.isin("'", '"'), _unescape(body, quote) if sql_type == "string" else body
    )
    return parsed.when(F.upper(literal) != "NULL", literal)
