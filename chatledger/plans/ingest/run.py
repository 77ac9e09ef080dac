"""The daily pipeline: land API responses, publish tables, then write reports and encrypted copies.

Each step overwrites only the outputs for its run date, so runs are idempotent and an interrupted
run resumes when restarted. If the responses, config or encryption key have changed in the
meantime, the run starts from the beginning instead.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache, partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.functions.hashing import row_hash
from chatledger.model.messages import build_message_table
from chatledger.model.users import current_rows, parse_user_versions
from chatledger.operators.encryption import ENCRYPTED_SUFFIX, encrypt_columns
from chatledger.operators.unions import union_by_name
from chatledger.plans.reports.configured import (
    register_message_view,
    register_user_views,
    split_users,
    write_sheet,
)
from chatledger.runtime.journal import Journal, list_attempts
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch
from chatledger.sinks.publication import Publication
from chatledger.sources.responses import MESSAGES, USERS, Feed, LandingZone


class NoCompletedRunError(RuntimeError):
    """Raised when published tables are missing or were partly overwritten by an interrupted run."""


def get_last_run_date(spark: SparkSession, config: Config) -> date:
    """Return the date of the run that populated the recent folders."""
    # Skip attempts that never got past landing, since they did not modify the published tables.
    attempt = next(
        (a for a in list_attempts(spark, config.folders["runs"]) if a.steps_done), None
    )
    if attempt is None or not attempt.finished:
        raise NoCompletedRunError(f"finish a daily run under {config.root} first")
    return date.fromisoformat(attempt.name.partition("_")[0])


class Run:
    """A pipeline run for one date. On completion, `tables` and `sheets` hold its outputs by name.

    The run has a ``landing`` step plus one step per configured output, named after that output.
    If ``stop_after`` is set, the run raises `RunStopped` once that step completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Config,
        run_date: date,
        stop_after: str | None = None,
    ):
        for output in config.outputs.values():
            output.check()
        self.spark = spark
        self.config = config
        self.run_date = run_date
        self.stop_after = stop_after
        self.tables: dict[str, Publication] = {}
        self.sheets: dict[str, DataFrame] = {}
        self._attempt = 0

    def everything(self, responses: DataFrame, key: FernetKey) -> "Run":
        """Publish both feeds' tables, both reports and the encrypted copies."""
        journal = self._ingest(
            "everything", responses, [USERS, MESSAGES], key.check_value()
        )
        run_together(
            self.spark,
            [
                *(partial(self._sheet, journal, name) for name in self.config.sheets),
                *(
                    partial(self._protect, journal, name, key)
                    for name in self.config.encrypted
                ),
            ],
        )
        journal.finish()
        return self

    def tables_only(
        self, responses: DataFrame, feeds: Sequence[Feed] = (USERS, MESSAGES)
    ) -> "Run":
        """Publish the plaintext tables for ``feeds`` and register them as SQL views."""
        self._ingest(
            "-".join(feed.endpoint for feed in feeds), responses, feeds
        ).finish()
        return self

    def output_counts(self) -> DataFrame:
        """Read back the run's outputs and return ``row_cnt`` per ``dataset`` and ``location``."""
        outputs = {(name, "recent"): sheet for name, sheet in self.sheets.items()}
        for name, table in self.tables.items():
            outputs[name, "recent"] = table.read_recent()
            outputs[name, "archive"] = table.read_archive()
        return union_by_name(
            df.agg(
                F.lit(dataset).alias("dataset"),
                F.lit(location).alias("location"),
                F.lit(self.run_date).alias("run_date"),
                F.count("*").alias("row_cnt"),
            )
            for (dataset, location), df in sorted(outputs.items())
        )

    def landing(self, feed: Feed) -> LandingZone:
        """Return this attempt's landing zone for ``feed``, isolated from earlier attempts."""
        folder = f"{self.config.folders['landing']}/{feed.endpoint}/{self.run_date}"
        return LandingZone(
            self.spark, f"{folder}/attempt-{self._attempt}", self.config.feed(feed)
        )

    def _ingest(
        self,
        run_type: str,
        responses: DataFrame,
        feeds: Sequence[Feed],
        key_check: str = "",
    ) -> Journal:
        """Open or resume the journal, land the responses and publish the plaintext tables."""
        get_fingerprint = cache(
            partial(_compute_run_fingerprint, responses, self.config, key_check)
        )
        journal = Journal(
            self.spark,
            self.config.folders["runs"],
            f"{self.run_date}_{run_type}",
            self.stop_after,
            resume=lambda steps_done: get_fingerprint() in steps_done,
        )
        self._attempt = journal.number

        def land_responses() -> None:
            writes = (partial(self.landing(feed).write, responses) for feed in feeds)
            run_together(self.spark, [*writes, get_fingerprint])
            journal.note(get_fingerprint())

        journal.step("landing", land_responses)
        publishers = {USERS: self._publish_users, MESSAGES: self._publish_messages}
        run_together(self.spark, [partial(publishers[feed], journal) for feed in feeds])
        return journal

    def _publish_users(self, journal: Journal) -> None:
        versions = parse_user_versions(self.landing(USERS).records())
        # Tables that are already written need only a schema, so unfiltered versions are enough.
        tables = split_users(self.config, versions)
        with Scratch(self.spark) as scratch:
            if not all(journal.has_done(f"{dataset}_recent") for dataset in tables):
                # Selecting current rows takes several passes, so materialize to parse JSON once.
                current = scratch.save(current_rows(scratch.save(versions)))
                tables = split_users(self.config, current)
            writes = [
                partial(self._publish, journal, *table) for table in tables.items()
            ]
            register_user_views(
                self.config, dict(zip(tables, run_together(self.spark, writes)))
            )

    def _publish_messages(self, journal: Journal) -> None:
        messages = build_message_table(self.landing(MESSAGES).records())
        register_message_view(self.config, self._publish(journal, "msg", messages))

    def _protect(self, journal: Journal, dataset: str, key: FernetKey) -> None:
        plaintext = self.tables[dataset].read_recent()
        encrypted = encrypt_columns(plaintext, self.config.encrypted[dataset], key)
        self._publish(journal, dataset + ENCRYPTED_SUFFIX, encrypted)

    def _publish(self, journal: Journal, dataset: str, table: DataFrame) -> DataFrame:
        publication = self.config.publication(dataset, table, self.run_date)
        journal.step(f"{dataset}_recent", publication.write_recent)
        journal.step(f"{dataset}_archive", publication.write_archive)
        self.tables[dataset] = publication
        return publication.read_recent()

    def _sheet(self, journal: Journal, dataset: str) -> None:
        journal.step(
            f"{dataset}_recent", partial(write_sheet, self.spark, self.config, dataset)
        )
        self.sheets[dataset] = self.config.outputs[f"{dataset}_recent"].read(self.spark)


def _compute_run_fingerprint(
    responses: DataFrame, config: Config, key_check: str
) -> str:
    """Hash the responses, config and key check value to detect changes without exposing them."""
    checksum = F.sum(row_hash(*responses.columns).cast("decimal(38,0)"))
    hash_inputs = (*responses.agg(F.count("*"), checksum).first(), config, key_check)
    return f"inputs-{sha256(repr(hash_inputs).encode()).hexdigest()[:32]}"
