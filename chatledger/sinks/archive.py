"""An archive table partitioned by date into ``year=/month=/day=`` directories."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatledger.runtime.folders import Folder
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch
from chatledger.sinks.outputs import Output

# String metadata columns and their date formats. The last three are the partition columns.
DATE_COLUMNS = {"insert_date": "yyyyMMdd", "year": "yyyy", "month": "MM", "day": "dd"}
PARTITION_COLUMNS = ["year", "month", "day"]

_EXPIRY_MARKER = "_expired_before"
_REWRITES_DIR = "_rewrites"
_STAGING_DIR_PATTERN = re.compile("scratch-[0-9a-f]{32}")
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


def with_run_date(df: DataFrame, run_date: date | Column) -> DataFrame:
    """Add ``insert_date``, ``year``, ``month`` and ``day`` as zero-padded strings."""
    day = F.lit(run_date)
    return df.withColumns(
        {name: F.date_format(day, fmt) for name, fmt in DATE_COLUMNS.items()}
    )


def archive_day() -> Column:
    """Return an archived row's partition date. Filtering on it enables partition pruning."""
    return F.make_date(*(F.col(name).cast("int") for name in PARTITION_COLUMNS))


def get_partition_path(day: date) -> str:
    """Return the partition path for ``day``, relative to the archive root."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


class Archive:
    """A date-partitioned archive that supports one writer at a time.

    ``schema`` includes the date columns. It is cached from the last write, or otherwise merged from
    all files, so that a rewrite preserves columns present in only some of them.
    """

    def __init__(
        self, spark: SparkSession, output: Output, schema: StructType | None = None
    ):
        self.spark = spark
        self.output = output
        self.schema = schema

    def write_day(self, df: DataFrame, day: date) -> None:
        """Overwrite the partition for ``day`` with ``df``, even if ``df`` is empty."""
        self.finish_rewrites()
        self._write_folder(self._dated(df, day), day)

    def write_days(self, df: DataFrame, day: Column, append: bool = False) -> None:
        """Overwrite or append to the partitions given by the ``day`` column, in a single job.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        dated_df = self._dated(df, day).hint("rebalance", *PARTITION_COLUMNS)
        self._write_folders(dated_df, "append" if append else "overwrite")

    def backfill(self, df: DataFrame, day: Column) -> None:
        """Write a plain file scan like `write_days`, with no shuffle if it is clustered by day.

        An incrementally appended table usually is, so each task writes only one or two files. A
        scan with too few splits for the available cores is repartitioned by day.
        """
        num_tasks = df.rdd.getNumPartitions()
        parallelism = self.spark.sparkContext.defaultParallelism
        dated_df = self._dated(df, day)
        if 2 * num_tasks <= parallelism:
            dated_df = dated_df.repartitionById(parallelism, F.unix_date(day))
        elif not _is_clustered_by_day(df, day, num_tasks):
            dated_df = dated_df.hint("rebalance", *PARTITION_COLUMNS)
        self._write_folders(dated_df, "overwrite")

    def read(
        self, include_expired: bool = False, with_files: bool = False
    ) -> DataFrame:
        """Read the archive; ``with_files`` adds each row's ``file_path`` and ``file_size``."""
        metadata_cols = (
            ["_metadata.file_path", "_metadata.file_size"] if with_files else []
        )
        df = self._scan(self.output).select("*", *metadata_cols)
        for staging_dir, days in self._unfinished_rewrites():
            staged_df = self._scan(self._staged(staging_dir)).select(
                "*", *metadata_cols
            )
            df = df.filter(~archive_day().isin(days)).unionByName(staged_df)
        cutoff = None if include_expired else self._cutoff()
        return df.filter(archive_day() >= cutoff) if cutoff else df

    def has_day(self, day: date) -> bool:
        """Return whether the partition for ``day`` exists, even if empty, and hasn't expired."""
        partition_exists = self.output.child(get_partition_path(day)).exists(self.spark)
        return partition_exists and day >= (self._cutoff() or day)

    def is_empty(self) -> bool:
        """Return whether the archive has no partitions."""
        return not any(name.startswith("year=") for name in self._folder("").names())

    def read_day(self, day: date) -> DataFrame:
        """Read the partition for ``day``, usually without listing files in other partitions."""
        if not self.has_day(day) or any(
            day in days for _, days in self._unfinished_rewrites()
        ):
            return self.read().filter(archive_day() == day)
        partition = self.output.child(get_partition_path(day))
        schema = self.schema or self._schema_of(partition)
        return partition.read(self.spark, schema, {"basePath": self.output.path})

    def expire_before(self, cutoff: date) -> None:
        """Truncate the partitions before ``cutoff``, so direct file readers also see no rows.

        A marker first hides them from `read` atomically, even if the truncation is interrupted.
        """
        self.finish_rewrites()
        self._folder(_EXPIRY_MARKER).mark(cutoff.isoformat())
        expired_df = self.read(include_expired=True).filter(archive_day() < cutoff)
        self._empty(
            [day for (day,) in expired_df.select(archive_day()).distinct().collect()]
        )

    def rewrite(self, days: Iterable[date], df: DataFrame) -> None:
        """Overwrite the partitions for ``days`` with ``df``, which may be read from this archive.

        The new data is first written to a staging directory. Once staging completes, `read` serves
        these days from there until the copy into the partitions finishes. An interruption at any
        point therefore neither loses nor duplicates rows, and the next write completes the copy.
        """
        days = sorted(days)
        if not days:
            return
        staging_dir = Scratch(self.spark, f"{self.output.path}/{_REWRITES_DIR}")
        try:
            self._staged(staging_dir).write(
                df, "errorifexists", partition_by=PARTITION_COLUMNS
            )
            staging_dir.write_text("days", "\n".join(map(date.isoformat, days)))
        except Exception:
            staging_dir.discard()
            raise
        self._finish(
            [other for other in self._open_stages() if other.path != staging_dir.path]
        )
        staging_dir.mark("staged")
        self._copy_in(staging_dir, days)
        staging_dir.discard()

    def finish_rewrites(self) -> None:
        """Complete any `rewrite` that was interrupted after staging, and clear all staged data."""
        self._finish(self._open_stages())

    def _finish(self, staging_dirs: list[Folder]) -> None:
        for staging_dir, days in self._unfinished_rewrites():
            self._copy_in(staging_dir, days)
        for staging_dir in staging_dirs:
            # Erasure and expiry only cover the date partitions, so no staged copies may remain.
            self._staged(staging_dir).write(self.spark.range(0), "overwrite")
            staging_dir.mark("emptied")

    def _copy_in(self, staging_dir: Folder, days: list[date]) -> None:
        staged_df = self._scan(self._staged(staging_dir))
        self.output.write(
            staged_df, "overwrite", _DYNAMIC_OVERWRITE_OPTIONS, PARTITION_COLUMNS
        )
        self._empty(
            [
                day
                for day in days
                if not staging_dir.has(f"rows/{get_partition_path(day)}")
            ]
        )
        self._folder(_REWRITES_DIR).mark(_get_completion_marker(staging_dir))

    def _empty(self, days: list[date]) -> None:
        empty_df = self._scan(self.output).limit(0)
        run_together(
            self.spark, [partial(self._write_folder, empty_df, day) for day in days]
        )

    def _open_stages(self) -> list[Folder]:
        """Return this archive's staging directories that may still contain rows."""
        names = filter(
            _STAGING_DIR_PATTERN.fullmatch, self._folder(_REWRITES_DIR).names()
        )
        staging_dirs = (self._folder(f"{_REWRITES_DIR}/{name}") for name in names)
        return [
            staging_dir
            for staging_dir in staging_dirs
            if not staging_dir.has("emptied")
        ]

    def _unfinished_rewrites(self) -> Iterator[tuple[Folder, list[date]]]:
        for staging_dir in self._open_stages():
            if staging_dir.has("staged") and not self._folder(_REWRITES_DIR).has(
                _get_completion_marker(staging_dir)
            ):
                yield staging_dir, list(
                    map(date.fromisoformat, staging_dir.read_text("days").split())
                )

    def _dated(self, df: DataFrame, day: date | Column) -> DataFrame:
        dated_df = with_run_date(df, day)
        self.schema = dated_df.schema
        return dated_df

    def _write_folders(self, dated_df: DataFrame, mode: str) -> None:
        self.finish_rewrites()
        self.output.write(dated_df, mode, _DYNAMIC_OVERWRITE_OPTIONS, PARTITION_COLUMNS)

    def _write_folder(self, dated_df: DataFrame, day: date) -> None:
        self.output.child(get_partition_path(day)).write(
            dated_df.drop(*PARTITION_COLUMNS), "overwrite"
        )

    def _cutoff(self) -> date | None:
        return max(
            map(date.fromisoformat, self._folder(_EXPIRY_MARKER).names()), default=None
        )

    def _scan(self, output: Output) -> DataFrame:
        self.schema = self.schema or self._schema_of(self.output)
        return output.read(self.spark, self.schema)

    def _schema_of(self, output: Output) -> StructType:
        # Partition type inference would otherwise read 'month=04' as the integer 4.
        stored_df = output.read(self.spark, options={"mergeSchema": "true"}).drop(
            *PARTITION_COLUMNS
        )
        return with_run_date(stored_df, F.current_date()).schema

    def _staged(self, staging_dir: Folder) -> Output:
        return replace(self.output, path=f"{staging_dir.path}/rows")

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.output.path}/{name}")


def _get_completion_marker(staging_dir: Folder) -> str:
    return staging_dir.path.rpartition("/")[2] + ".finished"


def _is_clustered_by_day(df: DataFrame, day: Column, num_tasks: int) -> bool:
    """Return whether writing ``df`` unshuffled yields at most twice the files of a sorted write."""
    task_days_df = df.select(F.spark_partition_id(), day.alias("day")).distinct()
    num_files, num_days = task_days_df.agg(
        F.count("*"), F.approx_count_distinct("day")
    ).first()
    return num_files <= 2 * (num_tasks + num_days)
