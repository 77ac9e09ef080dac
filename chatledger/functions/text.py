"""String parsing and normalization. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"


def email_domain(email: Column) -> Column:
    """Extract the text after the first ``@``, up to the next ``@`` or ``.com`` if present."""
    host = F.split_part(email, F.lit("@"), F.lit(2))
    return F.when(email.contains("@"), F.substring_index(host, ".com", 1))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal with up to two places; return null for ``n/a``, ``24,50`` or ``$5``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text).cast("decimal(18,2)")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
