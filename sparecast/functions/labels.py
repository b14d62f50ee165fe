"""Series key formatting: labels for wide exports and normalised keys for audits.

Jobs always keep the keys in separate columns and compare them exactly.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, split, translate, trim

SEPARATOR = "_"

# Chinese input methods can produce full-width forms of the space and of every visible ASCII character.
_FULL_WIDTH_BLANK = "\u3000"
_FULL_WIDTH_OFFSET = 0xFEE0


def normal_form(key: Column | str) -> Column:
    """Normalise a key: convert full-width forms to ASCII, uppercase ASCII letters and trim spaces."""
    ascii_chars = string.ascii_letters + string.digits + string.punctuation
    full_width = "".join(
        chr(ord(character) + _FULL_WIDTH_OFFSET) for character in ascii_chars
    )
    return trim(
        translate(
            key,
            _FULL_WIDTH_BLANK + full_width + ascii_chars,
            f" {ascii_chars}{ascii_chars}".upper(),
        )
    )


def series_label(*keys: Column | str) -> Column:
    """Concatenate the keys with underscores. Labels can collide if a key contains an underscore."""
    return concat_ws(SEPARATOR, *keys)


def split_label(label: Column | str) -> Column:
    """Split a label on every underscore, keeping empty strings."""
    return split(label, SEPARATOR)


def escaped_label(*keys: Column | str) -> Column:
    """Build a unique series label by percent-encoding `%` and `_` within keys."""
    percent_escaped = (replace(key, lit("%"), lit("%25")) for key in keys)
    return series_label(
        *(replace(key, lit(SEPARATOR), lit("%5F")) for key in percent_escaped)
    )
