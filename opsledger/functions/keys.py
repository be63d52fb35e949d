"""Stable surrogate keys.

Serial and random ids change from run to run; these are derived from the natural key, so a
rerun gives the same ids and no global numbering (a single-task sort) is needed.

Each key part is written as its text with a length prefix ("7:Nolette"), NULL as "~", and
the parts are joined with "|"; the id is the md5 of that text. The encoding is unambiguous
(no two keys share a text) and any SQL engine can reproduce it. Collisions of the 60-bit
ids are audited by the key checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*parts: Column | str) -> Column:
    encoded = []
    for part in parts:
        text = (F.col(part) if isinstance(part, str) else part).cast("string")
        encoded.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.concat_ws("|", *encoded)


def stable_long_id(*parts: Column | str) -> Column:
    """A non-negative 60-bit id: the first 15 hex digits of the key text's md5."""
    return F.conv(F.substring(F.md5(key_text(*parts)), 1, 15), 16, 10).cast("bigint")


def stable_uuid(*parts: Column | str) -> Column:
    """A UUID-shaped text id: the key text's md5 in 8-4-4-4-12 groups."""
    h = F.md5(key_text(*parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
