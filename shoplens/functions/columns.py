"""Column helpers shared by every operator.

All helpers return Catalyst expressions, so they stay inside whole-stage
code generation. Spark runs with ANSI mode on, so every division goes through
``safe_div`` and every text-to-date conversion through the ``try_`` family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading and trailing white space, Unicode aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ISO_DATE = "yyyy-MM-dd"
_ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A strict "yyyy-MM-dd HH:mm:ss" stamp: two-digit fields, real clock values.
_STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round like numpy: scale, round half to even on the double, unscale."""
    scale = float(10**digits)
    if digits == 0:
        return F.rint(col_of(c))
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL instead of raising when the divisor is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def trim_space(c: str | Column) -> Column:
    """Trim leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def trim_strings(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Trim every string column of ``df`` in one projection."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name not in exclude:
            cols.append(trim_space(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def strict_date(c: str | Column) -> Column:
    """Read text strictly as yyyy-MM-dd; anything else (incl. 2024-1-7, 2024-02-30) is NULL."""
    text = col_of(c)
    return F.when(text.rlike(_ISO_DATE_PATTERN), F.try_to_date(text, _ISO_DATE))


def strict_stamp_parts(c: str | Column) -> tuple[Column, Column]:
    """Split a strict ``yyyy-MM-dd HH:mm:ss`` text into (date, 'HH:mm').

    Works on the text itself so the session time zone cannot shift the day.
    Malformed text or an impossible date gives (NULL, NULL).
    """
    text = col_of(c)
    ok = text.rlike(_STAMP_PATTERN)
    day = F.when(ok, F.try_to_date(F.substring(text, 1, 10), _ISO_DATE))
    clock = F.when(day.isNotNull(), F.substring(text, 12, 5))
    return day, clock


def trunc_int(c: Column) -> Column:
    """Python ``int()`` on a double: truncate toward zero."""
    return c.cast("int")


def is_blank(c: str | Column) -> Column:
    """NULL, empty or white space only."""
    return col_of(c).isNull() | (trim_space(col_of(c)) == "")


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail before any job runs when a required input column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def round_exact(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals by the exact binary value of the double, ties to even.

    This is Python's ``round(x, digits)``. The scaled product x * 10^d is split
    into its double value p and the exact rounding error e (Dekker's product,
    10^d needs few bits so the partial products are exact); the fraction of p
    is then compared with one half without further rounding.
    """
    x = col_of(c).cast("double")
    scale = float(10**digits)
    a = F.abs(x)
    p = a * F.lit(scale)
    split = a * F.lit(134217729.0)
    hi = split - (split - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p).cast("double")
    over_half = (p - f) - F.lit(0.5)
    up = F.when(over_half > -err, F.lit(1.0)).when(over_half < -err, F.lit(0.0)).otherwise(
        F.when(F.pmod(f, F.lit(2.0)) == 0, F.lit(0.0)).otherwise(F.lit(1.0))
    )
    magnitude = (f + up) / F.lit(scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.when(x < 0, -magnitude).otherwise(magnitude))
