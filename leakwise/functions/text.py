"""Text helpers: name normalisation, hashing, white-space stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it for ASCII
# input: blank, tab, newline, carriage return, vertical tab and form feed.
_OUTER_WS = r"^[\s]+|[\s]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs included.

    Spark's ``trim`` only removes blanks; hashing and name checks need tabs
    removed as well.
    """
    return F.regexp_replace(col, _OUTER_WS, "")


def norm_name(col: Column) -> Column:
    """Normalised company name used by every matching rule.

    Deletes every character other than ASCII letters, digits and the space
    character, trims blanks at both ends and lower-cases.  Inner double
    blanks stay and accented letters are deleted, not folded.
    """
    return F.lower(F.trim(F.regexp_replace(col, r"[^A-Za-z0-9 ]", "")))


def sha256_normalized(col: Column) -> Column:
    """Lower-case hex SHA-256 of the lower-cased, white-space-stripped text.

    Null when the input is null or the empty string.  Text that is only
    white space hashes the empty string, as the source pipeline does.
    """
    return F.when(
        col.isNull() | (col == ""), F.lit(None).cast("string")
    ).otherwise(F.sha2(F.lower(strip_ws(col)), 256))


def email_company(email: Column) -> Column:
    """Company guessed from an e-mail address.

    The text after the first ``@`` up to the next dot (all of it when there
    is no dot), kept as written.  Null for a null or empty address or one
    without ``@``.
    """
    after_at = F.get(F.split(email, "@", 2), 1)
    return F.when(
        email.isNull() | (email == "") | (F.instr(email, "@") == 0),
        F.lit(None).cast("string"),
    ).otherwise(F.substring_index(after_at, ".", 1))


def blank_to_null(col: Column) -> Column:
    """Trim blanks and turn the empty result into null."""
    trimmed = F.trim(col)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)
