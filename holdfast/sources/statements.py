"""Parse SQL text files into statements, and INSERT statements into rows and values.

Files are read as text, using a semicolon at the end of a line as the record separator, so a file of
any size is read in parallel. Only a single statement has to fit in memory, as it must for a database.
A separator inside a string literal or comment is detected from the preceding fragments, and the
affected fragments are merged.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import STRING_LITERAL_PATTERN
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordered import Timeline, before, running_inclusive
from holdfast.sources.files import escape_glob, read_first_bytes
from holdfast.sources.scratch import materialize

MAX_STATEMENT_BYTES = 64 << 20

_LINE_COMMENT = r"(?:--|#)[^\n]*+"
_BLOCK_COMMENT = r"/\*[\s\S]*?\*/"
_COMMENT = f"{_LINE_COMMENT}|{_BLOCK_COMMENT}"
# Characters that can start a string literal or comment.
_OPENING_CHARS = "'\"#/-"
WHITESPACE_OR_COMMENTS = rf"(?:[\s\ufeff]++|{_COMMENT})*+"
_PARENTHESIZED = (
    rf"\((?:[^(){_OPENING_CHARS}]++|{STRING_LITERAL_PATTERN}|{_COMMENT}|[/-])*+\)"
)
# Captures the first character of an unterminated string literal or comment.
_UNTERMINATED_TOKEN = rf"\A(?:[^{_OPENING_CHARS}]++|{STRING_LITERAL_PATTERN}|{_LINE_COMMENT}\n|{_BLOCK_COMMENT}|-(?!-)|/(?!\*))*+(.?)"
_STATEMENT = rf"(?:[^;{_OPENING_CHARS}]++|{STRING_LITERAL_PATTERN}|{_COMMENT}|[{_OPENING_CHARS}])++"
_INSERT_KEYWORDS = (
    r"(?:INSERT|REPLACE)(?:\s++(?:LOW_PRIORITY|HIGH_PRIORITY|DELAYED|IGNORE|INTO)\b)*+"
)
_INSERT_HEADER = rf"(?i)\A{WHITESPACE_OR_COMMENTS}{_INSERT_KEYWORDS}{WHITESPACE_OR_COMMENTS}([^\s(]++){WHITESPACE_OR_COMMENTS}({_PARENTHESIZED})?{WHITESPACE_OR_COMMENTS}VALUES?\b"
# Statements that contain no data: empty statements, DDL, settings, locks and queries.
_NON_DATA_STATEMENT = (
    rf"(?i)\A{WHITESPACE_OR_COMMENTS}(?:\z|(?:CREATE|ALTER|DROP|USE|SET|LOCK|UNLOCK|START|BEGIN|COMMIT|GRANT|REVOKE"
    r"|FLUSH|ANALYZE|SELECT|SHOW|DESCRIBE|EXPLAIN|DELIMITER)\b)"
)
_REPLACE_STATEMENT = rf"(?i)\A{WHITESPACE_OR_COMMENTS}REPLACE\b"
_QUOTED_OR_COMMENT = rf"{STRING_LITERAL_PATTERN}|{_COMMENT}|`[^`]*+`"
_CREATE_TABLE_STATEMENT = rf"(?i)\A{WHITESPACE_OR_COMMENTS}CREATE\s++(?:OR\s++REPLACE\s++|TEMPORARY\s++)*+TABLE\b"
# DDL that drops or restructures any existing rows. The group captures the affected tables.
_DESTRUCTIVE_DDL = (
    rf"(?i)\A{WHITESPACE_OR_COMMENTS}(?:DROP\s++(?:DATABASE|SCHEMA)\b|(?:DROP\s++TABLES?(?:\s++IF\s++EXISTS)?"
    r"|ALTER\s++TABLE(?=[\s\S]*\s(?:DROP|RENAME|CHANGE|TRUNCATE)\s))"
    r"\s*+([^\s,]++(?:\s*+,\s*+[^\s,]++)*+))"
)
# A client directive that starts a block of stored programs, or ends it if the group is empty.
_DELIMITER = rf"(?i)(?:\A{WHITESPACE_OR_COMMENTS}DELIMITER[ \t]++(\S)(?![\s\S]*\sDELIMITER\s*+\z)|\sDELIMITER\s*+\z)"
_ROW = rf"{_COMMENT}|({_PARENTHESIZED}|[^\s,]++)"
_CELL = rf"{_COMMENT}|({STRING_LITERAL_PATTERN}|[^\s,()'\"#]++)"
_FRAGMENT_KEY = ["file", "split", "piece"]
POSITION_COLUMNS = [*_FRAGMENT_KEY, "part"]


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read `text` fragments separated by `cut`, inferring line endings from each file's first line."""
    files_by_separator = defaultdict(list, {";\n": []})
    for file in map(unquote, spark.read.text(path).inputFiles()):
        first_line = read_first_bytes(spark, file, 1 << 16).partition(b"\n")[0]
        files_by_separator[";\r\n" if first_line.endswith(b"\r") else ";\n"].append(
            escape_glob(file)
        )
    fragments = union_by_name(
        spark.read.text(paths or path, lineSep=separator)
        .filter(F.lit(bool(paths)))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("piece"),
            F.col("value").alias("text"),
            F.lit(separator).alias("cut"),
        )
        for separator, paths in files_by_separator.items()
    )
    return fragments.withColumns(
        {
            "bytes": F.octet_length("text") + F.length("cut"),
            "open_from_code": F.regexp_extract("text", _UNTERMINATED_TOKEN, 1),
            "open_from_text": F.regexp_extract(
                F.concat(F.lit("'"), "text"), _UNTERMINATED_TOKEN, 1
            ),
            "may_direct": F.upper("text").contains("DELIMITER"),
        }
    )


def _find_broken_fragments(fragments: DataFrame, file_timeline: Timeline) -> DataFrame:
    """Find fragments split inside a string or comment, each with its group's `first` fragment."""
    # A fragment preserves the "inside a string" state, toggles it, or resets it to a fixed value.
    end_state_from_code, end_state_from_string = (
        f"""int(open_from_{start} = "'")""" for start in ("code", "text")
    )
    unsupported_error, too_long_error = (
        f"raise_error('{message}: ' || file)"
        for message in (
            'A /* comment */ or "text" must not end a line with a semicolon',
            "A statement is too long, or a quote is never closed",
        )
    )
    states = file_timeline.scan(
        fragments.drop("text"),
        {
            "flips": before(
                "sum", f"int({end_state_from_code} > {end_state_from_string})"
            ),
            "offset": before("sum", "bytes"),
        },
        {
            "fixed": before(
                "last",
                f"IF({end_state_from_code} = {end_state_from_string}, {end_state_from_string} - flips, NULL)",
            )
        },
        {
            "open": "IF(pmod(flips + coalesce(fixed, 0), 2) = 1, open_from_text, open_from_code)"
        },
        {
            "continues": before(
                "last", f"""IF(open IN ('/', '"'), {unsupported_error}, open != '')"""
            )
        },
        {
            "first": running_inclusive(
                "last", "IF(continues, NULL, struct(split, piece, offset))"
            )
        },
        {
            "first": f"IF(offset - first.offset > {MAX_STATEMENT_BYTES}, {too_long_error}, first)"
        },
        cheap=True,
    )
    return states.filter("continues OR open != ''").select(*_FRAGMENT_KEY, "first")


def _merge_broken_fragments(fragments: DataFrame, broken: DataFrame) -> DataFrame:
    """Merge each group in `broken`, which is materialized so a few rows never force a full shuffle."""
    if broken.isEmpty():
        return fragments.select(*_FRAGMENT_KEY, "text")
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(*_FRAGMENT_KEY, F.concat("text", "cut").alias("text")))
    )
    merged_text = F.array_join(sorted_fragments["text"], "").alias("text")
    merged = (
        fragments.join(broken, _FRAGMENT_KEY)
        .groupBy("file", "first.split", "first.piece")
        .agg(merged_text)
    )
    return (
        fragments.join(broken, _FRAGMENT_KEY, "left_anti")
        .select(*_FRAGMENT_KEY, "text")
        .unionByName(merged)
    )


def _exclude_stored_programs(
    statements: DataFrame, file_timeline: Timeline
) -> DataFrame:
    """Filter out trigger and procedure bodies, which a script defines but does not run."""
    opens_block = F.when(
        F.col("text").rlike(_DELIMITER), F.regexp_extract("text", _DELIMITER, 1) != ""
    )
    block_markers = statements.select(*POSITION_COLUMNS, opens_block.alias("opens"))
    states = file_timeline.scan(block_markers, {"opened": before("last", "opens")})
    return statements.join(
        states.filter("opened OR opens IS NOT NULL"), POSITION_COLUMNS, "left_anti"
    )


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read the `text` of every statement under `path`. `POSITION_COLUMNS` give the source order."""
    fragments = materialize(_pieces(spark, path))
    file_timeline = Timeline.of(fragments, ["file"], _FRAGMENT_KEY[1:])
    exploded_text = F.posexplode(
        F.regexp_extract_all("text", F.lit(_STATEMENT), 0)
    ).alias("part", "text")
    statements = _merge_broken_fragments(
        fragments, materialize(_find_broken_fragments(fragments, file_timeline))
    ).select(*_FRAGMENT_KEY, exploded_text)
    if fragments.filter("may_direct").isEmpty():
        return statements
    return _exclude_stored_programs(
        statements, replace(file_timeline, order=tuple(POSITION_COLUMNS[1:]))
    )


def _matches(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of each match, skipping comments, which leave it empty."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def parse_inserts(statements: DataFrame) -> DataFrame:
    """Parse INSERT and REPLACE statements into `table`, `columns` (null if not listed) and `rows`.

    `replaces` marks statements that overwrite any earlier row with the same key.
    """
    table, column_list = (
        F.lower(F.translate(F.regexp_extract("text", _INSERT_HEADER, group), '`"', ""))
        for group in (1, 2)
    )
    return statements.filter(table != "").select(
        *POSITION_COLUMNS,
        F.substring_index(table, ".", -1).alias("table"),
        F.when(column_list != "", _matches(column_list, _CELL)).alias("columns"),
        _matches(F.regexp_replace("text", _INSERT_HEADER, ""), _ROW).alias("rows"),
        is_replace().alias("replaces"),
    )


def is_replace() -> Column:
    """Return whether a statement's `text` is a REPLACE."""
    return F.col("text").rlike(_REPLACE_STATEMENT)


def find_unsupported_statements(statements: DataFrame) -> DataFrame:
    """Find statements that `parse_inserts` skips but that may change data, so must not be ignored.

    These include DDL that populates a table from a query or undoes an earlier insert.
    """
    text = F.col("text")
    has_query = F.regexp_replace(text, _QUOTED_OR_COMMENT, " ").rlike(
        r"(?i)\b(?:SELECT|AS\s+TABLE)\b"
    )
    is_unsupported = (
        ~text.rlike(_INSERT_HEADER) & ~text.rlike(_NON_DATA_STATEMENT)
        | text.rlike(_CREATE_TABLE_STATEMENT) & has_query
    )
    return statements.filter(is_unsupported).unionByName(
        _find_ddl_undoing_inserts(statements)
    )


def _find_ddl_undoing_inserts(statements: DataFrame) -> DataFrame:
    """Find destructive DDL on populated tables. An empty table name means the whole database."""
    position = F.struct(*POSITION_COLUMNS)
    tables = F.explode(F.array("table", F.lit("")))
    inserts = parse_inserts(statements).withColumn("table", tables)
    first_inserts = inserts.groupBy("table").agg(F.min(position).alias("first"))
    table_list = F.lower(
        F.regexp_replace(F.regexp_extract("text", _DESTRUCTIVE_DDL, 1), r'[\s`"]', "")
    )
    ddl_targets = (
        statements.filter(F.col("text").rlike(_DESTRUCTIVE_DDL))
        .withColumn("table", F.explode(F.split(table_list, ",")))
        .withColumn("table", F.substring_index("table", ".", -1))
    )
    ddl_after_insert = lookup_join(ddl_targets, first_inserts, "table", "inner").filter(
        F.col("first") < position
    )
    return ddl_after_insert.select(*statements.columns).distinct()


def raise_parse_error(message: str) -> Column:
    """Return an expression that fails the job, reporting the `row` and its `file`."""
    return F.raise_error(F.format_string(f"{message} in %s: %s", "file", "row"))


def explode_rows(statements: DataFrame) -> DataFrame:
    """Explode inserts into each `row`, its index `nth` in the statement, and its `literals`.

    A row must have as many literals as the statement's `width`, if known. An unquoted DEFAULT
    becomes null, like an omitted column.
    """
    is_malformed = (F.size("literals") != F.col("width")) | ~F.col("row").like("(%)")
    normalized_literals = F.transform(
        "literals", lambda cell: F.when(~cell.rlike(r"(?i)\ADEFAULT\z"), cell)
    )
    validated_literals = F.when(
        is_malformed, raise_parse_error("Malformed row")
    ).otherwise(normalized_literals)
    return (
        statements.select("*", F.posexplode("rows").alias("nth", "row"))
        .drop("rows")
        .withColumn("literals", _matches("row", _CELL))
        .withColumn("literals", validated_literals)
    )
