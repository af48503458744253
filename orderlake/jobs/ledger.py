"""The load ledger, which tracks the ingestion status of each order file by base name."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import get_last_per_key
from orderlake.sources.files import FileSystemClient
from orderlake.sources.json_files import read_json_lines
from orderlake.sources.scratch import create_control_df

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_EVENT_SCHEMA = (
    "file_name string, source_name string, status string, started_at timestamp, "
    "completed_at timestamp, row_count bigint, error_message string, sequence bigint"
)


@dataclass(frozen=True)
class LedgerEntry:
    """The load state of one file. SUCCESS is terminal and means loaded into raw, not published."""

    file_name: str
    source_name: str = "orders"
    status: str | None = None
    started_at: datetime | None = None
    completed_at: datetime | None = None
    row_count: int | None = None
    error_message: str | None = None

    def started(self, now: datetime) -> LedgerEntry:
        return replace(
            self, status=RUNNING, started_at=now, completed_at=None, error_message=None
        )

    def succeeded(self, now: datetime, row_count: int) -> LedgerEntry:
        return replace(self, status=SUCCESS, completed_at=now, row_count=row_count)

    def failed(self, now: datetime, message: str) -> LedgerEntry:
        return replace(self, status=FAILED, completed_at=now, error_message=message)


class Ledger:
    """An append-only event log stored as JSON Lines. A file's latest event is its current state.

    An event is a few hundred bytes, so it is written directly rather than by a Spark job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        return bool(self._files.names(self.path))

    def events(self) -> DataFrame:
        """Return the full event history. Restored rows have `sequence` 0."""
        if not self._files.exists(self.path):
            return create_control_df(self.spark, [], _EVENT_SCHEMA)
        return read_json_lines(self.spark, self.path, _EVENT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current state of each file."""
        return get_last_per_key(self.events(), ["file_name"], ["sequence"])

    def describe(self) -> DataFrame:
        """Summarize each file's state. `attempted` is false for entries that were only restored."""
        return self.read().selectExpr(
            "file_name",
            "source_name",
            "status",
            "row_count",
            "sequence > 0 AS attempted",
            "error_message IS NOT NULL AS has_error",
            "error_message",
        )

    def entries(self, file_names: Sequence[str]) -> dict[str, LedgerEntry]:
        """Return the current entry for each given file. Unknown files have a status of None."""
        events = (
            self.events().filter(F.col("file_name").isin(list(file_names))).toArrow()
        )
        entries_by_name = {name: LedgerEntry(name) for name in file_names}
        for event in events.sort_by("sequence").drop_columns("sequence").to_pylist():
            entries_by_name[event["file_name"]] = LedgerEntry(**event)
        return entries_by_name

    def record(self, entries: Iterable[LedgerEntry]) -> None:
        """Append the entries atomically."""
        sequence = len(self._files.names(self.path)) + 1
        lines = [
            json.dumps(
                {**asdict(entry), "sequence": sequence}, default=datetime.isoformat
            )
            + "\n"
            for entry in entries
        ]
        self._files.create_text(
            f"{self.path}/events-{sequence:010d}.json", "".join(lines)
        )

    def restore(self, snapshot: DataFrame) -> None:
        """Initialize an empty ledger from an external snapshot with one row per file."""
        if self.exists():
            raise FileExistsError(f"the ledger at {self.path} is not empty")
        writer = snapshot.withColumn("sequence", F.lit(0)).write.mode("append")
        writer.json(self.path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
