"""Path, format and report configuration: ``defaults.toml`` merged with user overrides."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chatledger.runtime.scratch import new_scratch_path
from chatledger.sinks.archive import Archive
from chatledger.sinks.outputs import Output
from chatledger.sinks.publication import Publication
from chatledger.sources.extra_fields import ExtraFields
from chatledger.sources.responses import Feed

_REPORT_SECTIONS = ("analytics", "quality")


@dataclass(frozen=True)
class Report:
    """A SQL query over the five views, with its column mapping to the long-format table."""

    sql: str
    long: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Config:
    """All run settings except the run date and encryption key. See ``defaults.toml``."""

    root: str
    folders: Mapping[str, str]
    encrypted: Mapping[str, Sequence[str]]
    extra_fields: Mapping[str, ExtraFields]
    outputs: Mapping[str, Output]
    views: Mapping[str, str]
    analytics: Mapping[str, Report]
    quality: Mapping[str, Report]
    camel_case_columns: bool
    row_numbers: bool

    @classmethod
    def create(
        cls, root: str, protected_root: str, overrides: Mapping[str, Any] | None = None
    ) -> "Config":
        """Build a config from the defaults under two non-overlapping root paths.

        ``overrides`` has the same structure as the TOML file.
        """
        root_prefix = root.rstrip("/") + "/"
        protected_prefix = protected_root.rstrip("/") + "/"
        if root_prefix.startswith(protected_prefix) or protected_prefix.startswith(
            root_prefix
        ):
            raise ValueError(
                "encrypted copies need a root apart from the readable tables"
            )

        settings = _merge_with_defaults(overrides or {})

        def resolve_path(path: str) -> str:
            return path.format(
                root=root_prefix[:-1], protected_root=protected_prefix[:-1]
            )

        def build_output(entry: Mapping[str, Any]) -> Output:
            options = {**settings["writer_options"], **entry.get("options", {})}
            return Output(
                **{**entry, "path": resolve_path(entry["path"]), "options": options}
            )

        return cls(
            root=root_prefix[:-1],
            folders={
                name: resolve_path(path) for name, path in settings["folders"].items()
            },
            encrypted=settings["encrypted"],
            extra_fields={
                feed: ExtraFields(fields)
                for feed, fields in settings["extra_fields"].items()
            },
            outputs={
                name: build_output(entry) for name, entry in settings["outputs"].items()
            },
            views=settings["views"],
            analytics={
                name: Report(**entry) for name, entry in settings["analytics"].items()
            },
            quality={
                name: Report(**entry) for name, entry in settings["quality"].items()
            },
            **settings["reporting"],
        )

    @classmethod
    def from_file(cls, root: str, protected_root: str, path: str) -> "Config":
        """Build a config with overrides from a local TOML file."""
        return cls.create(
            root, protected_root, tomllib.loads(Path(path).read_text("utf-8"))
        )

    @classmethod
    def in_work_folder(
        cls,
        spark: SparkSession,
        purpose: str,
        overrides: Mapping[str, Any] | None = None,
    ) -> "Config":
        """`create` with both roots in a new folder under ``spark.checkpoint.dir``."""
        scratch_dir = new_scratch_path(spark, purpose)
        return cls.create(
            f"{scratch_dir}/readable", f"{scratch_dir}/protected", overrides
        )

    @property
    def sheets(self) -> dict[str, Mapping[str, Report]]:
        """Report definitions for each sheet, keyed by dataset name."""
        return {"analytics_op": self.analytics, "dq_op": self.quality}

    def feed(self, feed: Feed) -> Feed:
        """Return a copy of ``feed`` with its configured extra fields."""
        return replace(feed, extras=self.extra_fields[feed.endpoint])

    def archived_datasets(self) -> list[str]:
        """List the datasets that have an archive, from both the daily run and the stream."""
        return [
            name.removesuffix("_archive")
            for name in self.outputs
            if name.endswith("_archive")
        ]

    def published_datasets(self) -> list[str]:
        """List the datasets that have both a recent output and an archive."""
        return [
            name
            for name in self.archived_datasets()
            if f"{name}_recent" in self.outputs
        ]

    def publication(self, dataset: str, df: DataFrame, run_date: date) -> Publication:
        """Build a `Publication` of ``df`` to ``<dataset>_recent`` and ``<dataset>_archive``."""
        recent, archive = (
            self.outputs[f"{dataset}_{suffix}"] for suffix in ("recent", "archive")
        )
        return Publication(df, recent, archive, run_date)

    def archive(self, spark: SparkSession, dataset: str) -> Archive:
        """Return the date-partitioned archive of a dataset."""
        return Archive(spark, self.outputs[f"{dataset}_archive"])


def _merge_with_defaults(overrides: Mapping[str, Any]) -> dict[str, Any]:
    settings = tomllib.loads(
        (resources.files(__package__) / "defaults.toml").read_text()
    )
    for section, values in overrides.items():
        if section not in settings:
            raise ValueError(f"unknown configuration section {section!r}")
        is_report_section = section in _REPORT_SECTIONS
        settings[section] = (
            values if is_report_section else _deep_merge(settings[section], values)
        )
    return settings


def _deep_merge(default: Any, override: Any) -> Any:
    if not (isinstance(default, Mapping) and isinstance(override, Mapping)):
        return override
    return {
        **default,
        **{
            name: _deep_merge(default.get(name), value)
            for name, value in override.items()
        },
    }
