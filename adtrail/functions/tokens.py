"""Column expressions for the token demo stream.

A line holds tokens separated by lower-case 'w' (upper-case 'W' is an ordinary
character).  A token's first code point is its tag and the rest its key; the value is
the key plus 'pre' when the tag is '#', else the key plus 'hou'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.fields import col_

TOKEN_SEP = "w"
PREFIX_TAG = "#"
PREFIX_SUFFIX = "pre"
OTHER_SUFFIX = "hou"
JOIN_SEP = "??"


def tokens(line: Column | str) -> Column:
    """The non-empty tokens of a line, in order."""
    return F.filter(F.split(col_(line), TOKEN_SEP, -1), lambda t: t != F.lit(""))


def token_key(token: Column | str) -> Column:
    """The token without its first code point (may be empty)."""
    return F.substring(col_(token), 2, 1 << 30)


def is_prefix(token: Column | str) -> Column:
    return F.startswith(col_(token), F.lit(PREFIX_TAG))


def token_value(token: Column | str) -> Column:
    """key + 'pre' for a '#' token, else key + 'hou'."""
    t = col_(token)
    return F.concat(token_key(t), F.when(is_prefix(t), F.lit(PREFIX_SUFFIX)).otherwise(F.lit(OTHER_SUFFIX)))
