"""Publishing, decryption and key rotation of encrypted copies for readers without PII access."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.functions.times import from_utc_clock
from chatledger.keys import NEXT_KEY_ENV_VAR, get_key_from_env, get_decryption_keys
from chatledger.model.messages import MESSAGE_COLUMNS, load_messages
from chatledger.model.users import current_rows, load_user_versions, build_user_table
from chatledger.operators.encryption import (
    ENCRYPTED_SUFFIX,
    encrypt_columns,
    is_bad_token,
    rotate_key,
    with_decrypted_columns,
)
from chatledger.runtime.parallel import ensure_min_partitions
from chatledger.runtime.scratch import new_scratch_path
from chatledger.samples import LAST_RAW_DATE
from chatledger.sinks.outputs import Output
from chatledger.sources.tables import read_table

_MESSAGE_METADATA_COLUMNS = ["msg_id", "created_at", "sender_id", "receiver_id"]


def users_encrypt_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_RAW_DATE,
    key: FernetKey | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Publish the current users under the protected root, with names and address encrypted.

    Identical plaintexts produce different tokens, so the copy doesn't reveal who shares a name.
    Returns the stored tokens alongside their decrypted values.
    """
    config = config or Config.in_work_folder(spark, "users-encrypted")
    users = build_user_table(
        current_rows(ensure_min_partitions(load_user_versions(spark, data_dir)))
    )
    passthrough_columns = [
        "user_id",
        "updated_at",
        "city",
        "country",
        "zip_code",
        "email",
    ]
    return _publish_and_decrypt(
        config, "user", users, passthrough_columns, run_date, key
    )


def messages_encrypt_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_RAW_DATE,
    key: FernetKey | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Publish the messages under the protected root, with their text encrypted.

    Sender, receiver and timestamp remain in plaintext. Returns the stored tokens alongside their
    decrypted values.
    """
    config = config or Config.in_work_folder(spark, "messages-encrypted")
    messages = ensure_min_partitions(
        load_messages(spark, data_dir).select(MESSAGE_COLUMNS)
    )
    return _publish_and_decrypt(
        config, "msg", messages, _MESSAGE_METADATA_COLUMNS, run_date, key
    )


def _publish_and_decrypt(
    config: Config,
    dataset: str,
    df: DataFrame,
    passthrough_columns: Sequence[str],
    run_date: date,
    key: FernetKey | None,
) -> DataFrame:
    """Publish a dataset's encrypted copy, then read and decrypt it to verify the round trip."""
    key = key or get_key_from_env()
    pii_columns = config.encrypted[dataset]
    publication = config.publication(
        dataset + ENCRYPTED_SUFFIX, encrypt_columns(df, pii_columns, key), run_date
    )
    plaintext_columns = [
        name
        for name in [*passthrough_columns, "insert_date"]
        if name not in pii_columns
    ]
    stored = (
        publication.write()
        .read_recent()
        .select(*plaintext_columns, *(name + ENCRYPTED_SUFFIX for name in pii_columns))
    )
    return with_decrypted_columns(stored, pii_columns, [key])


def messages_decrypt(
    spark: SparkSession, data_dir: str, keys: Sequence[FernetKey] = ()
) -> DataFrame:
    """Decrypt each message with the matching key and flag tokens that no key can decrypt.

    ``outcome`` is ``ok``, ``absent`` for a null token, or ``failed``. Signatures are verified before
    decryption, so a corrupt or forged token never yields plaintext or fails the job.
    """
    encrypted = _load_encrypted_table(spark, data_dir, "sealed_messages")
    decrypted = with_decrypted_columns(
        encrypted, ["message"], keys or get_decryption_keys()
    )
    outcome = F.when(F.isnull("message_en"), "absent").when(
        is_bad_token("message"), "failed"
    )
    return decrypted.select(*MESSAGE_COLUMNS, outcome.otherwise("ok").alias("outcome"))


def rotate_table_key(
    encrypted: DataFrame,
    columns: Sequence[str],
    old_keys: Sequence[FernetKey],
    new_key: FernetKey,
    root: Output,
) -> DataFrame:
    """Re-encrypt a table with the new key, write it, and read back all rows with their ``table``.

    A single pass writes two partitions under ``root``: ``table=rotated`` and ``table=quarantine``.
    Rows with a token that no old key can decrypt are quarantined unchanged.
    """
    destination = F.when(F.col("bad_token"), "quarantine").otherwise("rotated")
    routed = rotate_key(encrypted, columns, old_keys, new_key).select(
        *encrypted.columns, destination.alias("table")
    )
    root.write(
        routed, options={"partitionOverwriteMode": "static"}, partition_by=["table"]
    )
    return root.read(encrypted.sparkSession, routed.schema)


def sealed_key_rotation(
    spark: SparkSession,
    data_dir: str,
    old_keys: Sequence[FernetKey] = (),
    new_key: FernetKey | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Re-encrypt the messages with a new key without writing any decrypted text.

    Rows that no old key can decrypt are quarantined unchanged, in case their key is recovered.
    Returns the rotated rows with their text decrypted using the new key.
    """
    encrypted = _load_encrypted_table(spark, data_dir, "sealed_messages")
    stored = _rotate_and_decrypt(encrypted, ["message"], old_keys, new_key, folder)
    return stored.filter(F.col("table") == "rotated").drop("table")


def users_key_rotation(
    spark: SparkSession,
    data_dir: str,
    old_keys: Sequence[FernetKey] = (),
    new_key: FernetKey | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Re-encrypt user names and addresses with a new key, atomically per row.

    Tokens in the same row may use different old keys. If any token cannot be decrypted, the row is
    ``quarantined`` unchanged. Returns all rows, with decrypted values only for ``rotated`` ones.
    """
    pii_columns = ["first_name", "last_name", "address"]
    token_columns = [name + ENCRYPTED_SUFFIX for name in pii_columns]
    encrypted = _load_encrypted_table(spark, data_dir, "sealed_users")
    is_rotated = F.col("table") == "rotated"
    return _rotate_and_decrypt(
        encrypted, pii_columns, old_keys, new_key, folder
    ).select(
        *encrypted.drop(*token_columns).columns,
        F.when(is_rotated, "rotated").otherwise("quarantined").alias("outcome"),
        *token_columns,
        *(F.when(is_rotated, F.col(name)).alias(name) for name in pii_columns),
    )


def _rotate_and_decrypt(
    encrypted: DataFrame,
    columns: Sequence[str],
    old_keys: Sequence[FernetKey],
    new_key: FernetKey | None,
    folder: str | None,
) -> DataFrame:
    """Run `rotate_table_key` into a new folder and decrypt the result with the new key."""
    old_keys = old_keys or get_decryption_keys()
    new_key = new_key or get_key_from_env(NEXT_KEY_ENV_VAR)
    root = Output.new_folder(
        folder or new_scratch_path(encrypted.sparkSession, "key-rotation")
    )
    stored = rotate_table_key(encrypted, columns, old_keys, new_key, root)
    return with_decrypted_columns(stored, columns, [new_key])


def _load_encrypted_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    encrypted = ensure_min_partitions(read_table(spark, data_dir, name))
    ntz_columns = [
        column for column, dtype in encrypted.dtypes if dtype == "timestamp_ntz"
    ]
    return encrypted.withColumns(
        {column: from_utc_clock(F.col(column)) for column in ntz_columns}
    )
