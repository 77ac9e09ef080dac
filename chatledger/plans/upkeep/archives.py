"""Expire old archive partitions and compact small files to keep reads fast."""

import math
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.sinks.archive import PARTITION_COLUMNS, Archive, archive_day

TARGET_FILE_BYTES = 128 * 1024 * 1024

_REPORT_SCHEMA = pa.schema(
    {
        "archive_day": pa.date32(),
        "outcome": pa.string(),
        "rows_before": pa.int64(),
        "rows_after": pa.int64(),
        "files_before": pa.int64(),
        "files_after": pa.int64(),
    }
)


@dataclass(frozen=True)
class PartitionStats:
    """Row count, file count and size in bytes of one daily partition, as visible to readers."""

    rows: int = 0
    files: int = 0
    bytes: int = 0


def get_partition_stats(archive: Archive) -> dict[date, PartitionStats]:
    """Return stats per non-empty partition. Reads no data columns and collects one row per day."""
    daily_stats = (
        archive.read(with_files=True)
        .groupBy(archive_day().alias("archive_day"), "file_path", "file_size")
        .count()
        .groupBy("archive_day")
        .agg(F.sum("count"), F.count("*"), F.sum("file_size"))
    )
    return {day: PartitionStats(*stats) for day, *stats in daily_stats.collect()}


def compact(
    archive: Archive, stats_by_day: dict[date, PartitionStats], target_file_bytes: int
) -> None:
    """Compact the partitions in ``stats_by_day`` that would fit in at most half as many files.

    Whole files are assigned to bins by path hash, so large partitions are compacted in parallel.
    """
    bin_counts = {
        day: math.ceil(stats.bytes / target_file_bytes)
        for day, stats in stats_by_day.items()
    }
    bin_counts = {
        day: count
        for day, count in bin_counts.items()
        if 2 * count <= stats_by_day[day].files
    }
    if not bin_counts:
        return
    bin_lookup = pa.table(
        {"_day": list(bin_counts), "_bins": list(bin_counts.values())}
    )
    df = archive.read(with_files=True).filter(archive_day().isin(list(bin_counts)))
    # The lookup table has one row per day, so it is small enough to broadcast.
    binned = df.join(
        F.broadcast(archive.spark.createDataFrame(bin_lookup)),
        archive_day() == F.col("_day"),
    )
    num_partitions = max(
        archive.spark.sparkContext.defaultParallelism,
        sum(bin_counts.values()) - len(bin_counts),
    )
    repartitioned = binned.repartition(
        num_partitions, *PARTITION_COLUMNS, F.pmod(F.xxhash64("file_path"), "_bins")
    )
    archive.rewrite(
        bin_counts, repartitioned.drop("file_path", "file_size", "_day", "_bins")
    )


def maintain_archive(
    archive: Archive, cutoff: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Expire partitions before ``cutoff``, compact the rest, and report stats for each one."""
    archive.finish_rewrites()
    stats_before = get_partition_stats(archive)
    archive.expire_before(cutoff)
    compact(
        archive,
        {day: stats for day, stats in stats_before.items() if day >= cutoff},
        target_file_bytes,
    )
    stats_after = get_partition_stats(archive)
    report = [
        {
            "archive_day": day,
            "outcome": "expired" if day < cutoff else "kept",
            "rows_before": stats.rows,
            "rows_after": stats_after.get(day, PartitionStats()).rows,
            "files_before": stats.files,
            "files_after": stats_after.get(day, PartitionStats()).files,
        }
        for day, stats in sorted(stats_before.items())
    ]
    return archive.spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))
