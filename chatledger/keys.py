"""Load keys from the environment when a job's caller passes none. There is no built-in key."""

import os

from chatledger.functions.fernet import FernetKey

# Environment variables that hold URL-safe base64 keys. Old keys are comma-separated.
CURRENT_KEY_ENV_VAR = "CHATLEDGER_KEY"
OLD_KEYS_ENV_VAR = "CHATLEDGER_OLD_KEYS"
NEXT_KEY_ENV_VAR = "CHATLEDGER_NEXT_KEY"
PSEUDONYM_KEY_ENV_VAR = "CHATLEDGER_PSEUDONYM_KEY"


class MissingKeyError(RuntimeError):
    """Raised when a required key is neither passed to the job nor set in the environment."""


def get_key_from_env(env_var: str = CURRENT_KEY_ENV_VAR) -> FernetKey:
    """Read a Fernet key from the given environment variable."""
    if not os.environ.get(env_var):
        raise MissingKeyError(f"pass a key to this job, or set {env_var}")
    return FernetKey.from_text(os.environ[env_var])


def get_decryption_keys() -> list[FernetKey]:
    """Return the current key and any old keys that stored tokens may be encrypted with."""
    old_keys = filter(None, os.environ.get(OLD_KEYS_ENV_VAR, "").split(","))
    return [get_key_from_env(), *map(FernetKey.from_text, old_keys)]
