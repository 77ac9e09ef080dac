"""Configured output locations, each with a path, a file format and a write mode."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatledger.runtime.folders import Folder

log = logging.getLogger(__name__)

# Spark's CSV defaults trim whitespace, drop microseconds and cannot round-trip embedded newlines.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": _LOSSLESS_CSV_OPTIONS}


class UnsupportedFormatError(ValueError):
    """An output is configured with an unsupported file format."""


@dataclass(frozen=True)
class Output:
    """A table's output location. ``options`` are passed to Spark's writer and the file system."""

    path: str
    format: str = "parquet"
    mode: str = "overwrite"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def new_folder(cls, path: str, format: str = "parquet") -> "Output":
        """Create an output whose writes fail if ``path`` already exists."""
        return cls(path, format, "errorifexists")

    def check(self) -> None:
        """Raise `UnsupportedFormatError` unless the format is Parquet or CSV."""
        if self.format not in FORMAT_OPTIONS:
            supported = " or ".join(FORMAT_OPTIONS)
            raise UnsupportedFormatError(
                f"{self.path}: unknown format {self.format!r}, expected {supported}"
            )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the output directory exists."""
        return Folder(spark, self.path).exists()

    def child(self, name: str) -> "Output":
        """Return an output for a subdirectory, with the same settings."""
        return replace(self, path=f"{self.path}/{name}")

    def partition(self, column: str, value: object) -> "Output":
        """Return an output for the Hive-style ``column=value`` partition directory."""
        return self.child(f"{column}={quote(str(value), safe='')}")

    def write(
        self,
        df: DataFrame,
        mode: str | None = None,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> None:
        """Write ``df``; ``mode`` and ``options`` override the configured values."""
        writer = df.write.options(**self._options(options))
        writer.save(self.path, self.format, mode or self.mode, partition_by)
        log.info("wrote %s", self.path)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the table. Without a schema, Parquet uses its own and CSV columns are strings."""
        options = self._options(options)
        if self.format == "csv":
            # Nulls are written as empty fields and empty strings as "". The reader distinguishes
            # them only if nullValue is a sentinel that never occurs in the data.
            options.setdefault("nullValue", uuid4().hex)
        return spark.read.options(**options).load(self.path, self.format, schema)

    def _options(self, overrides: Mapping[str, str] | None) -> dict[str, str]:
        self.check()
        return {**FORMAT_OPTIONS[self.format], **self.options, **(overrides or {})}
