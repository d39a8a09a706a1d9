"""An incremental daily snapshot of all ten tables that can be read as of any day.

The first version holds the opening tables. Each later version appends `days`, with their
`row_increments` and `total_increments` partitioned by `batch_day`, and the patient queue from
which the next run resumes. Storage is append-only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import increments
from holdfast.operators.merge import to_stored_schema
from holdfast.operators.ordered import as_of_join
from holdfast.operators.patients import clinic_roster
from holdfast.operators.replay import replay
from holdfast.operators.totals import with_totals
from holdfast.schema import TABLES, Tables, to_ddl
from holdfast.sources.feed import materialize_by_target
from holdfast.sources.partitions import (
    ValuePartitionedTable,
    create_cross_version_reader,
)
from holdfast.sources.scratch import materialize, new_scratch_path, scratch_scope
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import (
    Version,
    list_committed_paths,
    list_committed_versions,
)

_DAYS_SCHEMA = {"batch_day": "date", "last_seq": "bigint", "request_count": "bigint"}


class DailySnapshot:
    """A view of the data committed to `folder`, up to and including `day` if one is given."""

    def __init__(
        self, spark: SparkSession, folder: str, day: date | None = None
    ) -> None:
        versions = list_committed_versions(spark, folder)

        def read_table(name: str, columns: dict[str, str]) -> DataFrame:
            reader = create_cross_version_reader(spark, folder).schema(to_ddl(columns))
            df = reader.parquet(*list_committed_paths(spark, folder, name, versions))
            return df.filter(F.col("batch_day") <= day) if day else df

        self.written = TableFolder(spark, folder, versions)
        self._opening = TableFolder(spark, folder, versions[:1])
        self.days = read_table("days", _DAYS_SCHEMA)
        self.rows = read_table("row_increments", increments.ROW_INCREMENT_SCHEMA)
        total_increments = read_table(
            "total_increments", increments.TOTAL_INCREMENT_SCHEMA
        )
        self.totals = increments.compute_closing_totals(
            self._opening["opening_totals"], total_increments
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all ten tables with their totals as of the end of the last day."""
        opening_tables = {
            table: self._opening[f"opening_{table.name}"] for table in TABLES
        }
        return {
            table.name: increments.build_closing_table(
                table, df, self.rows, self.totals
            )
            for table, df in opening_tables.items()
        }


@scratch_scope()
def write_daily_increments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2026, 1, 1),
    last_day: date | None = None,
) -> DataFrame:
    """Append the feed's new days to the daily snapshot and return each day's changed rows.

    A request's batch day is the latest issue date up to its position in the log. Changes that
    cancel out within a day are omitted. The source tables are read only on the first run into
    `output_dir`, which must be a dedicated folder. Later runs resume from the snapshot, and the
    feed may then start anywhere at or before its first new request.

    Each day is written once, so use `last_day` to exclude an incomplete day. Further requests for a
    written day roll over to the next. A new request sequenced before a written one is an error.
    """
    db = TableFolder(spark, data_dir)
    folder = output_dir or new_scratch_path(spark, "daily")
    if is_first_run := not list_committed_versions(spark, folder):
        _write_opening_tables(db, folder)
    snapshot = DailySnapshot(spark, folder)
    feed, days = _get_new_requests(db["change_requests"], snapshot, first_day, last_day)
    if not days.isEmpty():
        tables = (
            db
            if is_first_run
            else {name: materialize(df) for name, df in snapshot.tables().items()}
        )
        _write_days(snapshot, tables, feed, days)
    row_increments = DailySnapshot(spark, folder).rows
    return row_increments.select(
        "batch_day", "table_name", "row_id", "change", "changed_columns"
    )


def read_daily_table(
    spark: SparkSession, data_dir: str, table: str, day: date | None = None
) -> DataFrame:
    """Read a snapshot table with its totals as of the end of `day`, by default the latest day."""
    return DailySnapshot(spark, data_dir, day).tables()[table]


def _write_opening_tables(db: TableFolder, folder: str) -> None:
    tables = {table.name: to_stored_schema(db[table.name], table) for table in TABLES}
    tables |= {**with_totals(tables), "totals": increments.opening_totals(tables)}
    with Version(db.spark, folder) as version:
        version.write({f"opening_{name}": df for name, df in tables.items()})


def _get_new_requests(
    requests: DataFrame, snapshot: DailySnapshot, first_day: date, last_day: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated requests to write, and the `first_seq` of each `batch_day`."""
    last_written_day, last_written_seq = snapshot.days.agg(
        F.max("batch_day"), F.max("last_seq")
    ).first()
    if last_written_day:
        _check_no_late_requests(
            requests.filter(F.col("seq") <= last_written_seq), snapshot.days
        )
        requests = requests.filter(F.col("seq") > last_written_seq)
    feed = materialize_by_target(requests.distinct())
    days = materialize(
        increments.compute_batch_days(feed, last_written_day or first_day)
    )
    if last_written_day:
        (next_day,) = (
            days.filter(F.col("batch_day") > last_written_day)
            .agg(F.min("batch_day"))
            .first()
        )
        adjusted_day = F.greatest("batch_day", F.lit(next_day))
        days = days.filter(F.lit(next_day is not None)).withColumn(
            "batch_day", adjusted_day
        )
    if last_day:
        (cutoff_seq,) = (
            days.filter(F.col("batch_day") > last_day).agg(F.min("first_seq")).first()
        )
        days = days.filter(F.col("batch_day") <= last_day)
        if cutoff_seq is not None:
            feed = feed.filter(F.col("seq") < cutoff_seq)
    return feed, days


def _check_no_late_requests(requests: DataFrame, days: DataFrame) -> None:
    """Raise if a written day has more distinct `requests` than its recorded `request_count`."""
    day_boundaries = days.selectExpr("~last_seq AS backwards", "batch_day")
    seqs = requests.selectExpr("~seq AS backwards").distinct()
    counts = (
        as_of_join(seqs, day_boundaries, [], {"batch_day": "last"}, "backwards")
        .groupBy("batch_day")
        .count()
    )
    if (
        violation := counts.join(days, "batch_day")
        .filter("count > request_count")
        .first()
    ):
        raise ValueError(
            f"The feed has new requests within {violation.batch_day}, which is written."
        )


def _write_days(
    snapshot: DailySnapshot, db: Tables, feed: DataFrame, days: DataFrame
) -> None:
    queue = (
        snapshot.written["patient_queue"]
        if snapshot.written.holds("patient_queue")
        else None
    )
    replay_result = replay(
        db, feed, clinic_roster(snapshot.written["opening_clinics"]), queue
    )
    row_increments = materialize(
        increments.row_increments(db, replay_result.history(), days)
    )
    patient_moves = increments.with_batch_day(replay_result.patient_moves(), days)
    total_increments = materialize(
        increments.total_increments(db, snapshot.totals, row_increments, patient_moves)
    )
    day_aggregates = F.max("seq").alias("last_seq"), F.count("*").alias("request_count")
    tables = {
        "row_increments": ValuePartitionedTable(
            row_increments.select(*increments.ROW_INCREMENT_SCHEMA), "batch_day"
        ),
        "total_increments": ValuePartitionedTable(total_increments, "batch_day"),
        "days": increments.with_batch_day(feed, days)
        .groupBy("batch_day")
        .agg(*day_aggregates),
        "patient_queue": replay_result.queue,
    }
    with Version(feed.sparkSession, snapshot.written.folder) as version:
        version.write(tables)
