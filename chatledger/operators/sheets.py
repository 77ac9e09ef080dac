"""Concatenate unrelated reports side by side, as in a spreadsheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.columns import quote_identifier
from chatledger.operators.unions import union_by_name
from chatledger.runtime.scratch import Scratch

ROW_NUMBER_COLUMN = "row_no"

_ROWS_PER_CHUNK = 4096


def concat_reports_horizontally(
    reports: Sequence[DataFrame], scratch: Scratch
) -> DataFrame:
    """Combine reports into one sheet aligned on ``row_no``, casting their values to strings.

    Each report keeps its own sort order; nulls and padding become ``''``. Rows are numbered within
    each partition and offset by the sizes of earlier partitions, so no report has to pass through
    a single task. The result is readable only while ``scratch`` exists.
    """
    header = [
        ROW_NUMBER_COLUMN,
        *(name.lower() for report in reports for name in report.columns),
    ]
    if duplicates := sorted({name for name in header if header.count(name) > 1}):
        raise ValueError(
            f"a sheet needs distinct column names, but these repeat: {duplicates}"
        )

    report_filters = [
        F.col("report") == report_idx for report_idx in range(len(reports))
    ]
    report_rows = scratch.save(
        union_by_name(
            report.select(
                F.lit(report_idx).alias("report"),
                F.spark_partition_id().alias("task"),
                F.monotonically_increasing_id().alias("serial"),
                F.array(
                    *(F.col(quote_identifier(c)).cast("string") for c in report.columns)
                ).alias("cells"),
            )
            for report_idx, report in enumerate(reports)
        )
    )
    running_cnt = F.sum("size").over(Window.partitionBy("report").orderBy("task"))
    offsets = (
        report_rows.groupBy("report", "task")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select("report", "task", (running_cnt - F.col("last_serial")).alias("shift"))
    )
    cells = [
        F.coalesce(F.max(F.when(in_report, F.col("cells")))[col_idx], F.lit("")).alias(
            name
        )
        for report, in_report in zip(reports, report_filters, strict=True)
        for col_idx, name in enumerate(report.columns)
    ]
    # Safe to broadcast: there is one offset per partition, regardless of report size.
    joined = report_rows.join(F.broadcast(offsets), ["report", "task"])
    return joined.groupBy(
        (F.col("serial") + F.col("shift")).alias(ROW_NUMBER_COLUMN)
    ).agg(*cells)


def to_single_sorted_partition(sheet: DataFrame) -> DataFrame:
    """Sort a sheet into one partition for single-file output.

    Chunks of consecutive rows are sorted in parallel. The final task only orders and explodes them.
    """
    chunk_id = F.floor(F.col(ROW_NUMBER_COLUMN) / _ROWS_PER_CHUNK).alias("stretch")
    sorted_rows = F.sort_array(F.collect_list(F.struct("*")))
    chunks = sheet.groupBy(chunk_id).agg(sorted_rows.alias("rows"))
    return (
        chunks.repartition(1).sortWithinPartitions("stretch").select(F.inline("rows"))
    )
