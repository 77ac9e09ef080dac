"""An as-of join that uses a union and a running aggregate instead of a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.running import RunningAggregator, apply_with_skew_split
from chatledger.operators.skew import HotKeys


def max_as_of(events: DataFrame, facts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """For each event, find the maximum fact value for its key at or before its timestamp.

    ``events`` has the columns (key, timestamp) and ``facts`` (key, timestamp, value). The result
    has these three plus ``event_cnt``, since duplicate events may be merged into one row. To get
    the latest value, use a struct whose first field is the fact's timestamp. Null keys and
    timestamps never match.
    """
    key_col, time_col, value_col = facts.columns

    def match_events(
        aggregator: RunningAggregator, events: DataFrame, facts: DataFrame
    ) -> DataFrame:
        if aggregator.sliced:
            # Slicing cannot split rows with the same key and timestamp, so pre-aggregate them.
            events = events.groupBy(key_col, time_col).agg(
                F.count("*").alias("event_cnt")
            )
            facts = facts.groupBy(key_col, time_col).agg(
                F.max(value_col).alias(value_col)
            )
        else:
            events = events.withColumn("event_cnt", F.lit(1).cast("bigint"))
        timeline = events.unionByName(facts, allowMissingColumns=True)
        valid_value = F.when(
            F.isnotnull(key_col) & F.isnotnull(time_col), F.col(value_col)
        )
        # Facts have a null event_cnt, so they sort before events with the same timestamp.
        matched = aggregator.max_before(
            timeline, [time_col, "event_cnt"], **{value_col: valid_value}
        )
        return matched.filter(F.isnotnull("event_cnt"))

    return apply_with_skew_split(
        [key_col], hot_keys, match_events, events.toDF(key_col, time_col), facts
    )
