"""Publish a table to its recent folder and its date-partitioned archive."""

from datetime import date

from pyspark.sql import DataFrame

from chatledger.sinks.archive import Archive, with_run_date
from chatledger.sinks.outputs import Output


class Publication:
    """Publishes a table for a single run date.

    The table is computed once, written to the recent folder, and copied from there to the archive
    partition. Both copies therefore hold identical rows, including non-deterministic tokens.
    Republishing overwrites them without creating duplicates.
    """

    def __init__(
        self, table: DataFrame, recent: Output, archive: Output, run_date: date
    ):
        self._dated = with_run_date(table, run_date)
        self._recent = recent
        self.archive = Archive(table.sparkSession, archive, self._dated.schema)
        self._run_date = run_date

    def write(self) -> "Publication":
        """Write the recent copy, then the archive copy."""
        self.write_recent()
        self.write_archive()
        return self

    def write_recent(self) -> None:
        """Overwrite the recent folder with the table and its four date columns."""
        self._recent.write(self._dated, "overwrite")

    def write_archive(self) -> None:
        """Overwrite the run date's archive partition with the rows in the recent folder."""
        self.archive.write_day(self.read_recent(), self._run_date)

    def read_recent(self) -> DataFrame:
        """Read the recent copy."""
        return self._recent.read(self._dated.sparkSession, self._dated.schema)

    def read_archive(self) -> DataFrame:
        """Read the run date's archive partition."""
        return self.archive.read_day(self._run_date)
