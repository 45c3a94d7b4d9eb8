"""Text expressions: the match text of each side, hashed token buckets and title keys."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Token rule of the hashing encoder: maximal runs of Unicode letters (L*) and numbers (N*).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
HASH_BUCKETS = 256


def match_text(title: Column | str, body: Column | str) -> Column:
    """Title, one space, then the body text; a null part reads as ''. No trimming or folding."""
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(body) if isinstance(body, str) else body
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(b, F.lit("")))


def tokens(text: Column | str) -> Column:
    """Lower-case the text (full Unicode mapping) and split it into letter/number runs."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0)


def token_bucket(token: Column | str) -> Column:
    """Bucket of a token: first 8 hex digits of its MD5 as an integer, modulo 256.

    The value of the leading 8 hex digits modulo 256 is the value of digits 7 and 8.
    """
    t = F.col(token) if isinstance(token, str) else token
    return F.conv(F.substring(F.md5(t), 7, 2), 16, 10).cast("int")


def _normalize_titles(titles: pd.Series) -> pd.Series:
    def one(value):
        if value is None:
            return None
        text = unicodedata.normalize("NFC", value).strip()
        return _SPACES.sub(" ", text).casefold()

    return titles.map(one)


_SPACES = re.compile(r"\s+")
_normalize_udf = F.pandas_udf(_normalize_titles, StringType())


def normalized_title(title: Column | str) -> Column:
    """NFC, leading/trailing white space removed, inner runs made one space, then case folding.

    Spark has no Unicode normalization built in, so this is a vectorized (Arrow-batched)
    pandas UDF over the standard library's ``unicodedata`` and ``str.casefold``.
    """
    t = F.col(title) if isinstance(title, str) else title
    return _normalize_udf(t)


# Reference SQL (DuckDB) for the match texts of both sides, used to test the match-text job.
MATCH_TEXT_SQL = """
WITH board_markets AS (SELECT title, unnest(markets) AS m FROM board_events)
SELECT 'market' AS side, m.ticker AS item_key, coalesce(title, '') || ' ' || coalesce(m.rules_primary, '') AS text
FROM board_markets
WHERE m.status = 'active'
UNION ALL
SELECT 'listing' AS side, id AS item_key, coalesce(title, '') || ' ' || coalesce(description, '') AS text
FROM listing_events
WHERE closed = false
"""
