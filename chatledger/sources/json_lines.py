"""Parse JSON Lines with an explicit schema and record a parse outcome for each line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.json_parsing import parse_json
from chatledger.functions.json_shape import is_json_object

_CORRUPT_RECORD_COLUMN = "_misfit"


def parse_lines(lines: DataFrame, text_column: str, record_schema: str) -> DataFrame:
    """Add each line's parse ``outcome``, and its parsed ``record`` if the outcome is ``ok``.

    The other outcomes are ``blank``, ``malformed`` (not exactly one JSON object) and ``wrong_type``
    (a field doesn't match its declared type). String fields accept any value verbatim.
    """
    text = F.col(text_column)
    parsed = parse_json(
        text,
        f"{record_schema}, {_CORRUPT_RECORD_COLUMN} string",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    outcome = (
        F.when(text.isNull() | text.rlike(r"(?U)\A\s*\z"), "blank")
        .when(~is_json_object(text), "malformed")
        .when(F.col("record")[_CORRUPT_RECORD_COLUMN].isNotNull(), "wrong_type")
        .otherwise("ok")
    )
    valid_record = F.when(
        F.col("outcome") == "ok", F.col("record").dropFields(_CORRUPT_RECORD_COLUMN)
    )
    return (
        lines.withColumn("record", parsed)
        .withColumn("outcome", outcome)
        .withColumn("record", valid_record)
    )
