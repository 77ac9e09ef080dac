"""Encryption keys for the sample tables. For tests only: anyone can derive them."""

from base64 import urlsafe_b64encode
from hashlib import sha256

from chatledger import keys
from chatledger.functions.fernet import FernetKey

RETIRED_KEY, CURRENT_KEY, NEXT_KEY, PSEUDONYM_KEY = (
    FernetKey(sha256(f"test-key-{number}".encode()).digest()) for number in (1, 2, 3, 4)
)

ENVIRONMENT = {
    env_var: urlsafe_b64encode(key.secret).decode()
    for env_var, key in [
        (keys.OLD_KEYS_ENV_VAR, RETIRED_KEY),
        (keys.CURRENT_KEY_ENV_VAR, CURRENT_KEY),
        (keys.NEXT_KEY_ENV_VAR, NEXT_KEY),
        (keys.PSEUDONYM_KEY_ENV_VAR, PSEUDONYM_KEY),
    ]
}
