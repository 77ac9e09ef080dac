"""Readers for the raw tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding file reads for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using a raw table's schema."""
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(folder)
