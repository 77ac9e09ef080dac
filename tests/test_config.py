"""Tests for merging configuration overrides with the defaults."""

from chatledger.config import Config
from chatledger.runtime.session import build_session
from chatledger.sinks.outputs import Output


def test_overriding_one_output_setting_preserves_other_defaults():
    config = Config.create("/a/", "/b", {"outputs": {"msg_recent": {"format": "csv"}}})
    assert config.outputs["msg_recent"] == Output("/a/msg/recent", "csv")
    assert config.outputs["msg_en_recent"] == Output("/b/msg_en/recent", "parquet")


def test_outputs_inherit_writer_options_unless_overridden():
    overrides = {
        "writer_options": {"compression": "zstd", "maxRecordsPerFile": "9"},
        "outputs": {"msg_recent": {"options": {"compression": "gzip"}}},
    }
    outputs = Config.create("/a", "/b", overrides).outputs
    assert outputs["user_archive"].options == overrides["writer_options"]
    assert outputs["msg_recent"].options == {
        "compression": "gzip",
        "maxRecordsPerFile": "9",
    }


def test_custom_reports_replace_only_their_section():
    config = Config.create("/a", "/b", {"analytics": {"one": {"sql": "SELECT 1"}}})
    assert list(config.analytics) == ["one"] and len(config.quality) == 10


def test_explicit_spark_conf_overrides_recommended_defaults(spark):
    assert (
        build_session("tests").conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
