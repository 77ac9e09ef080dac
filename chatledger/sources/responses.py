"""Classify pulled HTTP responses and parse their records.

A response is ``unhealthy`` unless its status is 200, ``malformed`` unless its whole body is a JSON
array of objects, and otherwise ``usable``. Records are parsed only from usable responses.
"""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chatledger.functions.json_parsing import parse_json
from chatledger.functions.json_shape import json_object_count
from chatledger.operators.columns import add_pushdown_barrier, rename_fields, snake_case
from chatledger.runtime.folders import Folder
from chatledger.sources import schemas
from chatledger.sources.extra_fields import ExtraFields

HEALTHY_STATUS = 200
USABLE = "usable"


class NoHealthyResponseError(RuntimeError):
    """Raised when a pull has no usable response, to avoid overwriting tables with empty data."""


@dataclass(frozen=True)
class Feed:
    """An API endpoint, its record schema, and any extra fields to ingest."""

    endpoint: str
    record_schema: str
    extras: ExtraFields = field(default_factory=ExtraFields, compare=False)

    def select(self, responses: DataFrame) -> DataFrame:
        """Filter the responses to this feed's endpoint."""
        return responses.filter(F.col("endpoint") == self.endpoint)

    def records(
        self, usable_responses: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Explode each ``body`` into one row per record, with snake_case names like the raw tables.

        ``passthrough_columns`` precede the record fields. Fields of the wrong type become null.
        """
        base_schema = StructType.fromDDL(self.record_schema)
        parsed = parse_json(F.col("body"), ArrayType(self.extras.widen(base_schema)))
        records = usable_responses.select(
            *passthrough_columns, F.explode(parsed).alias("record")
        )
        fields = self.extras.typed_fields(F.col("record"), base_schema)
        return rename_fields(records.select(*passthrough_columns, *fields), snake_case)

    def extra_columns(self) -> list[str]:
        """Return the names of the columns that `records` adds to the declared schema."""
        return self.extras.columns(StructType.fromDDL(self.record_schema))


USERS = Feed("users", schemas.USER_RECORD_SCHEMA)
MESSAGES = Feed("messages", schemas.MESSAGE_RECORD_SCHEMA)


def filter_pulled_through(responses: DataFrame, run_date: date) -> DataFrame:
    """Return the responses pulled on or before ``run_date``."""
    return responses.filter(F.col("pulled_at").cast("date") <= run_date)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, and ``record_cnt`` for the usable ones."""
    is_healthy = F.col("status_code").eqNullSafe(HEALTHY_STATUS)
    with_counts = responses.withColumn(
        "record_cnt", F.when(is_healthy, json_object_count(F.col("body")))
    )
    outcome = F.when(~is_healthy, "unhealthy").when(F.isnull("record_cnt"), "malformed")
    return add_pushdown_barrier(with_counts, "record_cnt").withColumn(
        "outcome", outcome.otherwise(USABLE)
    )


def parse_records(
    classified: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Return one row per record of the feed's usable responses, ``passthrough_columns`` first."""
    return feed.records(
        feed.select(classified).filter(F.col("outcome") == USABLE), *passthrough_columns
    )


class LandingZone:
    """Stores one feed's pull as JSON Lines files, partitioned by outcome.

    Each usable body is written as one line, so the files are splittable, unlike multiline JSON.
    Other responses are quarantined, each as a line with all its columns and a ``reason``.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark = spark
        self.path = path
        self.feed = feed

    def write(self, responses: DataFrame) -> None:
        """Write the feed's responses in a single pass, and raise if none of them is usable."""
        # Safe to replace: in well-formed JSON, raw line breaks only occur between tokens.
        body_line = F.replace(
            F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
        )
        rejected_line = F.to_json(
            F.struct(F.col("outcome").alias("reason"), *responses.columns),
            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        )
        line = F.when(F.col("outcome") == USABLE, body_line).otherwise(rejected_line)
        lines = classify_responses(self.feed.select(responses)).select(
            line.alias("line"), "outcome"
        )
        (
            lines.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("outcome")
            .text(self.path)
        )
        if not Folder(self.spark, self.path).has(f"outcome={USABLE}"):
            raise NoHealthyResponseError(
                f"no healthy response from endpoint {self.feed.endpoint!r}"
            )

    def records(self) -> DataFrame:
        """Read the usable responses and parse their records."""
        return self.feed.records(
            self.spark.read.text(f"{self.path}/outcome={USABLE}").toDF("body")
        )

    def rejected(self) -> DataFrame:
        """Read the quarantined responses, each with its rejection ``reason``."""
        reader = self.spark.read.schema(
            f"{schemas.API_RESPONSES_SCHEMA}, reason string, outcome string"
        )
        return reader.json(self.path).filter(F.col("outcome") != USABLE).drop("outcome")


def read_responses_from_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read each JSON file under ``path``, single-line or multiline, as one healthy response."""
    modified_at = F.col("_metadata.file_modification_time")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.lit(feed.endpoint).alias("endpoint"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("pulled_at"),
        F.lit(HEALTHY_STATUS).alias("status_code"),
        F.col("value").alias("body"),
    )
