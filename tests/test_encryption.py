"""Encryption tests. All keys, plaintexts and corrupted tokens are synthetic or publicly known."""

import base64
import hmac
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from chatledger.functions.fernet import FernetKey
from chatledger.keys import CURRENT_KEY_ENV_VAR, MissingKeyError
from chatledger.operators.encryption import (
    decrypt_columns,
    encrypt_columns,
    rotate_key,
    with_decrypted_columns,
)
from chatledger.plans.privacy import protection
from chatledger.sinks.outputs import Output
from tests.awkward_tables import TEXTS
from tests.sample_keys import CURRENT_KEY, NEXT_KEY, RETIRED_KEY
from tests.support import (
    ask,
    collect_multiset,
    list_data_files,
    get_executed_plan,
    rows,
    settings,
    table,
    write_tables,
)

KEY = FernetKey(b"signing-half-16b" + b"ciphering-half16")
OTHER_KEY = FernetKey(bytes(range(32)))

# Test vector from the Fernet specification; the token decrypts to "hello".
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU"
    "4IwqDA=="
)


def has_valid_signature(token, key):
    """Verify a token's version byte and HMAC using only the standard library."""
    try:
        raw = base64.b64decode(token, b"-_", validate=True)
    except ValueError:
        return False
    return (
        raw[:1] == b"\x80"
        and hmac.digest(key.secret[:16], raw[:-32], "sha256") == raw[-32:]
    )


def decrypt_tokens(spark, tokens, keys):
    encrypted_df = table(spark, "text_en string", [(token,) for token in tokens])
    return [
        text
        for (text,) in rows(decrypt_columns(encrypted_df, ["text"], keys, strict=False))
    ]


def encrypt_texts(spark, texts, key):
    plaintext_df = table(spark, "text string", [(text,) for text in texts])
    return [token for (token,) in rows(encrypt_columns(plaintext_df, ["text"], key))]


def test_decrypts_fernet_spec_token(spark):
    assert decrypt_tokens(
        spark, [SPEC_TOKEN], [KEY, FernetKey.from_text(SPEC_KEY)]
    ) == ["hello"]


@pytest.mark.parametrize("inline", ["false", "true"])
def test_round_trip_with_and_without_forced_inlining(spark, inline):
    texts = [*TEXTS, "x" * 16, "\0", "é" * 100_000]
    with settings(spark, {"spark.sql.optimizer.collapseProjectAlwaysInline": inline}):
        tokens = encrypt_texts(spark, texts, KEY)
        assert decrypt_tokens(spark, tokens, [OTHER_KEY, KEY]) == texts
    assert [token is None for token in tokens] == [text is None for text in texts]
    assert all(has_valid_signature(token, KEY) for token in tokens if token is not None)


def test_constant_plaintext_produces_distinct_tokens(spark):
    constant_df = spark.range(50).selectExpr("'same' AS text")
    assert len(collect_multiset(encrypt_columns(constant_df, ["text"], KEY))) == 50


def test_invalid_tokens_decrypt_to_null(spark):
    (token,) = encrypt_texts(spark, ["secret words"], KEY)
    raw = base64.urlsafe_b64decode(token)
    bit_flipped = [
        raw[:i] + bytes([raw[i] ^ 1]) + raw[i + 1 :] for i in range(len(raw))
    ]
    invalid_tokens = [
        *(base64.urlsafe_b64encode(payload).decode() for payload in bit_flipped),
        *(token[:length] for length in range(len(token))),
        *encrypt_texts(spark, ["secret words"], OTHER_KEY),
        *["====", "A===", "not a token!", token + "\n", "é" * 100],
    ]
    assert set(decrypt_tokens(spark, invalid_tokens, [KEY])) == {None}


def test_strict_decryption_raises_on_wrong_key(spark):
    encrypted_df = encrypt_columns(table(spark, "text string", [("a",)]), ["text"], KEY)
    with pytest.raises(PySparkException, match="no key opens"):
        decrypt_columns(encrypted_df, ["text"], [OTHER_KEY]).collect()


def test_preserves_column_order_and_unencrypted_column_names(spark):
    plaintext_df = table(
        spark, "a string, a_entity string, b string", [("1", "2", None)]
    )
    encrypted_df = encrypt_columns(plaintext_df, ["a", "b"], KEY)
    decrypted_df = decrypt_columns(encrypted_df, ["a", "b"], [KEY])
    assert encrypted_df.columns == ["a_en", "a_entity", "b_en"]
    assert (decrypted_df.columns, rows(decrypted_df)) == (
        plaintext_df.columns,
        rows(plaintext_df),
    )


def test_query_plan_has_no_key_material_or_python_udfs(spark):
    encrypted_df = encrypt_columns(
        spark.range(3).selectExpr("string(id) AS text"), ["text"], KEY
    )
    df = with_decrypted_columns(encrypted_df, ["text"], [KEY])
    debug_output = (
        get_executed_plan(df) + df._jdf.queryExecution().toString() + repr(KEY)
    ).lower()
    hmac_inner_key = bytes(byte ^ 0x36 for byte in KEY.secret[:16])
    for secret in (KEY.secret[:16], KEY.secret[16:], hmac_inner_key):
        assert (
            secret.hex() not in debug_output
            and secret.decode().lower() not in debug_output
        )
    assert "python" not in debug_output


def test_key_must_be_32_bytes():
    with pytest.raises(ValueError):
        FernetKey(b"short")


def test_published_users_decrypt_to_current_users(spark, data_dir):
    published = rows(protection.users_encrypt_publish(spark, data_dir))
    expected = ask(
        data_dir,
        """SELECT user_id, updated_at, city, country, zip_code, email, '20240331',
               first_name, last_name, address
           FROM current_rows""",
    )
    assert Counter(row[:7] + row[10:] for row in published) == Counter(expected)
    assert all(
        has_valid_signature(token, CURRENT_KEY)
        for row in published
        for token in row[7:10]
        if token
    )


def test_published_messages_decrypt_to_source_messages(spark, data_dir):
    published = rows(protection.messages_encrypt_publish(spark, data_dir))
    columns = "msg_id, created_at, sender_id, receiver_id, '20240331', message"
    expected = ask(data_dir, f"SELECT {columns} FROM messages")
    tokens = [row[5] for row in published if row[6] is not None]
    assert Counter(row[:5] + row[6:] for row in published) == Counter(expected)
    assert len(set(tokens)) == len(tokens)


def expected_outcomes(data_dir):
    def get_outcome(token):
        if token is None:
            return "absent"
        return (
            "ok"
            if has_valid_signature(token, RETIRED_KEY)
            or has_valid_signature(token, CURRENT_KEY)
            else "failed"
        )

    return [
        (*row[:4], get_outcome(row[4])) for row in ask(data_dir, "FROM sealed_messages")
    ]


def test_decrypts_only_messages_with_valid_signatures(spark, sample_dir):
    result = rows(protection.messages_decrypt(spark, sample_dir))
    assert Counter(row[:4] + row[5:] for row in result) == Counter(
        expected_outcomes(sample_dir)
    )
    assert {(row[5], row[4] is None) for row in result} == {
        ("ok", False),
        ("failed", True),
        ("absent", True),
    }


def test_rotation_preserves_decryptable_messages(spark, data_dir):
    before = rows(protection.messages_decrypt(spark, data_dir))
    after = rows(protection.sealed_key_rotation(spark, data_dir))
    expected = Counter(row[:5] for row in before if row[5] != "failed")
    assert Counter(row[:4] + row[5:] for row in after) == expected
    for token in (row[4] for row in after if row[5] is not None):
        assert [
            has_valid_signature(token, key)
            for key in (RETIRED_KEY, CURRENT_KEY, NEXT_KEY)
        ] == [0, 0, 1]


def test_rotation_quarantines_invalid_tokens_and_writes_no_plaintext(spark, tmp_path):
    (valid_token,) = encrypt_texts(spark, ["a very private remark"], KEY)
    encrypted_df = table(
        spark,
        "id int, text_en string",
        [(1, valid_token), (2, None), (3, valid_token[:-8]), (4, "")],
    )
    output = Output(str(tmp_path), options={"compression": "none"})
    result_df = protection.rotate_table_key(
        encrypted_df, ["text"], [KEY], OTHER_KEY, output
    )
    rotated_df = result_df.filter("table = 'rotated'").drop("table")

    assert sorted(rows(decrypt_columns(rotated_df, ["text"], [OTHER_KEY]))) == [
        (1, "a very private remark"),
        (2, None),
    ]
    assert sorted(rows(output.child("table=quarantine").read(spark))) == [
        (3, valid_token[:-8]),
        (4, ""),
    ]
    assert not any(
        b"private" in path.read_bytes() for path in list_data_files(tmp_path)
    )


def test_row_with_invalid_token_is_not_rotated(spark):
    (valid_token,) = encrypt_texts(spark, ["a name"], KEY)
    encrypted_df = table(spark, "a_en string, b_en string", [(valid_token, "damaged")])
    assert rows(rotate_key(encrypted_df, ["a", "b"], [KEY], OTHER_KEY)) == [
        (valid_token, "damaged", True)
    ]


def test_rotation_is_atomic_per_user(spark, tmp_path):
    (retired_token,) = encrypt_texts(spark, ["Zoë"], RETIRED_KEY)
    current_token, empty_text_token = encrypt_texts(spark, ["Zoë", ""], CURRENT_KEY)
    (next_key_token,) = encrypt_texts(spark, ["already rotated"], NEXT_KEY)
    tokens = [
        (retired_token, current_token, empty_text_token),
        (None, None, None),
        (retired_token, "", None),
        (retired_token, current_token, next_key_token),
    ]
    records = [(user_id, *[None] * 7, *row) for user_id, row in enumerate(tokens)]
    result_df = protection.users_key_rotation(
        spark, write_tables(tmp_path, sealed_users=records)
    )
    mixed_key_row, null_row, *quarantined_rows = (
        row[8:] for row in sorted(rows(result_df))
    )

    assert (mixed_key_row[0], *mixed_key_row[4:]) == (
        "rotated",
        "Zoë",
        "Zoë",
        "",
    ) and mixed_key_row[1] != mixed_key_row[2]
    assert all(has_valid_signature(token, NEXT_KEY) for token in mixed_key_row[1:4])
    assert null_row == ("rotated", *[None] * 6)
    assert quarantined_rows == [
        ("quarantined", *row, None, None, None) for row in tokens[2:]
    ]


def test_rotation_reports_outcome_for_every_user(spark, sample_dir):
    def get_outcome(tokens):
        valid_flags = (
            t is None
            or has_valid_signature(t, RETIRED_KEY)
            or has_valid_signature(t, CURRENT_KEY)
            for t in tokens
        )
        return "rotated" if all(valid_flags) else "quarantined"

    expected = [
        (*row[:8], get_outcome(row[8:])) for row in ask(sample_dir, "FROM sealed_users")
    ]
    result = rows(protection.users_key_rotation(spark, sample_dir))
    assert Counter(row[:9] for row in result) == Counter(expected)


def test_encryption_raises_on_missing_key(spark, tiny_dir, monkeypatch):
    monkeypatch.delenv(CURRENT_KEY_ENV_VAR)
    with pytest.raises(MissingKeyError, match=CURRENT_KEY_ENV_VAR):
        protection.messages_encrypt_publish(spark, tiny_dir)
