"""Scalar column functions for listing fields.

Every function maps Columns to a Column built from Spark's own expressions, so
they stay inside whole-stage code generation and need no Python workers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from raw amenity text before it is re-joined.
STAGING_TAG_STRIP = '[]"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def postal_code_shape_ok(c: Column | str) -> Column:
    """True for a non-null code of exactly five characters or ending in '.0'."""
    c = _col(c)
    return c.isNotNull() & ((F.length(c) == 5) | c.endswith(".0"))


def plain_number(c: Column | str) -> Column:
    """Text in decimal notation as a double; anything else gives NULL.

    A cast alone would also read suffixes such as '1234d' and hexadecimal.
    """
    c = _col(c)
    decimal = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    return F.when(c.rlike(decimal), c.try_cast("double"))


def normalize_postal_code(c: Column | str) -> Column:
    """Parse the code as a number, truncate it and pad it to five digits.

    '4410.0' gives '04410'. Text that does not parse gives NULL, so callers can
    drop it; NULL is never formatted as text.
    """
    as_long = plain_number(c).try_cast("bigint")
    return F.when(as_long.isNotNull(), F.format_string("%05d", as_long))


def price_from_log(c: Column | str) -> Column:
    """Whole nightly price from its natural log.

    exp() is rounded to six decimals before truncation so that ln(120) gives
    120 rather than 119.
    """
    return F.floor(F.round(F.exp(_col(c)), 6)).try_cast("int")


def format_coordinate(c: Column | str, decimals: int = 6) -> Column:
    """Degrees as text with a fixed number of decimals; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))


def amenity_text(c: Column | str, strip: str = STAGING_TAG_STRIP) -> Column:
    """Staging form of an amenity list.

    Removes the given characters, then joins the pieces split at each comma
    plus following white space with ', '. NULL becomes ''.
    """
    cleaned = F.regexp_replace(F.translate(_col(c), strip, ""), r",\s*", ", ")
    return F.coalesce(cleaned, F.lit(""))


def flatten_string_arrays(df: DataFrame, sep: str = ", ") -> DataFrame:
    """Join every array<string> column with ``sep``; NULL arrays become ''."""
    arrays = {
        f.name: F.concat_ws(sep, F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType)
    }
    return df.withColumns(arrays) if arrays else df


def parse_ymd(c: Column | str) -> Column:
    """Date from YYYY-MM-DD text; NULL when missing or not a valid date."""
    c = _col(c)
    text = F.trim(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def days_since_epoch(c: Column | str) -> Column:
    """Whole days since 1970-01-01 of a date column."""
    return F.unix_date(_col(c))


def parse_percent(c: Column | str) -> Column:
    """'95%' gives 95.0: the last character is dropped and the rest parsed."""
    c = _col(c)
    return plain_number(F.when(F.length(c) > 0, c.substr(F.lit(1), F.length(c) - 1)))


def log_offset(c: Column | str, offset: float = 0.1) -> Column:
    """Natural log of ``c + offset`` (not log1p); NULL stays NULL."""
    return F.ln(_col(c) + F.lit(offset))


def policy_rank(c: Column | str, ranks: Mapping[str, int], default: int = 0) -> Column:
    """Ordinal code from an exact, case-sensitive mapping; others get ``default``."""
    c = _col(c)
    expr = None
    for value, rank in ranks.items():
        expr = (F.when(c == value, F.lit(rank)) if expr is None else expr.when(c == value, F.lit(rank)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)).cast("int")


def yes_no_flag(c: Column | str, yes: str = "t", no: str = "f") -> Column:
    """1 for ``yes``, 0 for ``no``, NULL for anything else."""
    c = _col(c)
    return F.when(c == yes, F.lit(1)).when(c == no, F.lit(0)).cast("int")


def hash_bucket(key: Column | str, seed: int | str, modulus: int) -> Column:
    """Repeatable bucket of a key: the first 32 bits of md5('<seed>:<key>') mod ``modulus``.

    The bucket depends only on the key, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)).cast("int")
