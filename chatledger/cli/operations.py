"""Commands for day-to-day pipeline operations."""

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chatledger.cli.arguments import (
    add_command,
    add_config_arguments,
    load_config_from_args,
    key_file,
    key_files,
)
from chatledger.model.messages import daily_counts, build_message_table
from chatledger.model.users import (
    load_user_versions,
    build_user_table,
    parse_user_versions,
)
from chatledger.operators.encryption import decrypt_columns
from chatledger.plans.ingest.run import Run
from chatledger.plans.privacy.erasure import erase_published
from chatledger.plans.privacy.protection import rotate_table_key
from chatledger.plans.privacy.requests import load_requesters
from chatledger.plans.quality.published import audit_copies
from chatledger.plans.upkeep import merges
from chatledger.plans.upkeep.archives import maintain_archive
from chatledger.plans.upkeep.rollback import roll_back
from chatledger.runtime import session
from chatledger.runtime.scratch import Scratch
from chatledger.sinks.archive import Archive
from chatledger.sinks.keyed_table import KeyedTable
from chatledger.sinks.outputs import Output
from chatledger.sources.responses import MESSAGES, USERS, read_responses_from_files
from chatledger.sources.schemas import (
    API_RESPONSES_SCHEMA,
    RAW_MESSAGES_SCHEMA,
    RAW_USERS_SCHEMA,
)
from chatledger.streaming import ingest, patterns, reports
from chatledger.streaming.job import StreamJob

# Streaming jobs whose only required setting is a folder.
_SIMPLE_STREAM_JOBS = {
    "users-latest": ingest.LatestUsers,
    "message-dedupe": ingest.MessageDeduplicator,
    "messages-per-day": reports.MessagesPerDay,
    "lonely-users": reports.UsersWithoutReceivedMessages,
    "sender-bursts": patterns.SenderBursts,
    "conversation-sessions": patterns.ConversationSessions,
    "quick-replies": patterns.QuickReplies,
}

# Merge key column for each target table.
_MERGE_KEYS = {
    "users": "user_id",
    "subscriptions": "user_id",
    "messages": "msg_id",
    "daily-counts": "created_at_dt",
}


def register(subparsers) -> None:
    """Register this module's subcommands."""
    parser = add_command(subparsers, "daily-run", daily_run)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--responses", help="a Parquet table of pulled responses")
    source_group.add_argument(
        "--json", nargs=2, metavar=("USERS", "MESSAGES"), help="JSON documents"
    )
    parser.add_argument(
        "--date", type=date.fromisoformat, help="the run date; default: today, UTC"
    )
    parser.add_argument(
        "--key-file", required=True, type=key_file, help="holds a Fernet key"
    )
    add_config_arguments(parser)

    parser = add_command(subparsers, "audit", audit)
    parser.add_argument(
        "--key-file", required=True, type=key_file, help="holds a Fernet key"
    )
    add_config_arguments(parser)

    parser = add_command(subparsers, "rollback", rollback)
    parser.add_argument(
        "--to", required=True, type=date.fromisoformat, help="an archived run date"
    )
    add_config_arguments(parser)

    parser = add_command(subparsers, "merge", merge)
    parser.add_argument("kind", choices=_MERGE_KEYS)
    parser.add_argument(
        "--delivery", required=True, help="a Parquet table of new raw rows"
    )
    parser.add_argument(
        "--name", required=True, help="the delivery's name, the same on a retry"
    )
    parser.add_argument(
        "--folder", required=True, help="where the stored table is kept"
    )
    parser.add_argument(
        "--out", help="a new folder for a plain Parquet copy of the merged table"
    )

    parser = add_command(subparsers, "stream", stream)
    parser.add_argument(
        "name", choices=["messages-ingest", "freemium-messages", *_SIMPLE_STREAM_JOBS]
    )
    parser.add_argument(
        "--inbox", required=True, nargs="+", help="per input; users come first"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    parser.add_argument("--folder", help="where progress and results are kept")
    parser.add_argument(
        "--out", help="a new folder for a plain Parquet copy of the result"
    )
    parser.add_argument(
        "--data", help="for freemium-messages: the folder with the raw tables"
    )
    parser.add_argument(
        "--key-file", type=key_file, help="for messages-ingest, like the roots"
    )
    add_config_arguments(parser, required=False)

    parser = add_command(subparsers, "maintain-archive", maintain)
    parser.add_argument("archive", help="the folder that holds the year= folders")
    parser.add_argument("--keep-from", required=True, type=date.fromisoformat)

    parser = add_command(subparsers, "erase", erase)
    parser.add_argument(
        "--data", required=True, help="the folder with privacy_requests.parquet"
    )
    add_config_arguments(parser)

    decrypt_parser = add_command(subparsers, "decrypt", decrypt)
    rotate_parser = add_command(subparsers, "rotate-key", rotate_key)
    for parser in (decrypt_parser, rotate_parser):
        parser.add_argument("table", help="an encrypted Parquet table")
        parser.add_argument(
            "--columns", required=True, nargs="+", help="named without _en"
        )
        parser.add_argument(
            "--key-files", required=True, type=key_files, help="comma-separated"
        )
        parser.add_argument("--out", required=True, help="a new folder for the result")
    rotate_parser.add_argument("--new-key-file", required=True, type=key_file)


def daily_run(options: Namespace) -> None:
    """Publish an API extract with reports and encrypted copies, or resume an interrupted run."""
    config = load_config_from_args(options)
    spark = session.build_session("daily-run")
    run = Run(spark, config, options.date or datetime.now(UTC).date())
    run.everything(_load_responses(spark, options), options.key_file)
    run.output_counts().show(truncate=False)


def audit(options: Namespace) -> None:
    """Fail if the last run's archived or encrypted copies differ from its recent tables."""
    config = load_config_from_args(options)
    spark = session.build_session("audit")
    with Scratch(spark) as scratch:
        audit_df = scratch.save(audit_copies(spark, config, [options.key_file]))
        audit_df.show(truncate=False)
        if not audit_df.filter("NOT matches_recent").isEmpty():
            raise SystemExit("some copies differ from their recent table")


def rollback(options: Namespace) -> None:
    """Restore the recent tables from an archived run date and rebuild both report sheets."""
    config = load_config_from_args(options)
    roll_back(session.build_session("rollback"), config, options.to)


def merge(options: Namespace) -> None:
    """Merge a batch of raw rows into a target table. The merge is idempotent."""
    spark = session.build_session(f"merge-{options.kind}")
    table = KeyedTable(spark, f"{options.folder}/table", [_MERGE_KEYS[options.kind]])
    source = Output(options.delivery)
    if options.kind == "users":
        merges.merge_users(
            table,
            build_user_table(parse_user_versions(source.read(spark, RAW_USERS_SCHEMA))),
        )
    elif options.kind == "subscriptions":
        merges.merge_subscriptions(
            table, parse_user_versions(source.read(spark, RAW_USERS_SCHEMA))
        )
    elif options.kind == "messages":
        quarantine_output = Output(f"{options.folder}/without_id").partition(
            "delivery", options.name
        )
        merges.merge_messages(
            table, source.read(spark, RAW_MESSAGES_SCHEMA), quarantine_output
        )
    else:
        counts_df = daily_counts(
            build_message_table(source.read(spark, RAW_MESSAGES_SCHEMA))
        )
        merges.add_counts(table, counts_df, options.name)
    if options.out:
        Output.new_folder(options.out).write(table.read())


def stream(options: Namespace) -> None:
    """Start or resume a streaming job that reads Parquet files from its input directories."""
    job = _create_stream_job(session.build_session(options.name), options)
    if len(options.inbox) != len(job.inputs):
        raise SystemExit(
            f"{options.name} needs an inbox for each of: {', '.join(job.inputs)}"
        )
    job.start(*options.inbox, every=options.every).awaitTermination()
    if options.out:
        Output.new_folder(options.out).write(job.result())


def maintain(options: Namespace) -> None:
    """Drop an archive's expired date partitions and compact the fragmented ones."""
    archive = Archive(
        session.build_session("maintain-archive"), Output(options.archive)
    )
    maintain_archive(archive, options.keep_from).groupBy("outcome").sum().show()


def erase(options: Namespace) -> None:
    """Delete users who requested erasure from all published tables and their archives."""
    config = load_config_from_args(options)
    requester_ids = load_requesters(
        session.build_session("erase"), options.data, "erase"
    )
    erase_published(config, requester_ids).groupBy("dataset").sum().show()


def decrypt(options: Namespace) -> None:
    """Write a decrypted copy of a table. Fail on any token that none of the keys can decrypt."""
    encrypted_df = Output(options.table).read(session.build_session("decrypt"))
    decrypted_df = decrypt_columns(encrypted_df, options.columns, options.key_files)
    Output.new_folder(options.out).write(decrypted_df)


def rotate_key(options: Namespace) -> None:
    """Re-encrypt a table with a new key and quarantine rows that the old keys cannot decrypt."""
    encrypted_df = Output(options.table).read(session.build_session("rotate-key"))
    keys = options.key_files, options.new_key_file
    rotate_table_key(
        encrypted_df, options.columns, *keys, Output.new_folder(options.out)
    )


def _load_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.responses:
        return spark.read.schema(API_RESPONSES_SCHEMA).parquet(options.responses)
    users_path, messages_path = options.json
    return read_responses_from_files(spark, users_path, USERS).unionByName(
        read_responses_from_files(spark, messages_path, MESSAGES)
    )


def _create_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    def require_option(name: str):
        if getattr(options, name) is None:
            raise SystemExit(f"{options.name} needs --{name.replace('_', '-')}")
        return getattr(options, name)

    if options.name == "messages-ingest":
        return ingest.MessageIngest(
            spark, load_config_from_args(options), require_option("key_file")
        )
    if options.name == "freemium-messages":
        user_versions_df = load_user_versions(spark, require_option("data"))
        return reports.FreemiumMessages(
            spark, require_option("folder"), user_versions_df
        )
    return _SIMPLE_STREAM_JOBS[options.name](spark, require_option("folder"))
