"""Scalar Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker is 1 to 10 upper-case letters or digits after trimming.
SYMBOL_PATTERN = r"^[A-Z0-9]{1,10}\z"
# A quote date is written exactly as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Landing files: new_data/<year>/<month>/<day>/boardNNNNN_<yyyyMMdd>_<HHmm>.csv
FOLDER_PATTERN = r"^new_data/([0-9]{1,4}/[0-9]{1,2}/[0-9]{1,2})/"
FETCH_TIME_PATTERN = r"_([0-9]{4})\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """Text without white space around it, tabs and line ends included."""
    return F.trim(_col(c), F.lit(" \t\n\r\f\x0b"))


def normalise_symbol(c: Column | str) -> Column:
    """Ticker text with surrounding white space removed, upper-cased."""
    return F.upper(stripped(c))


def valid_symbol(c: Column | str) -> Column:
    """True when an already normalised ticker is 1-10 characters of A-Z and 0-9."""
    return F.coalesce(_col(c).rlike(SYMBOL_PATTERN), F.lit(False))


def whole_number(c: Column | str) -> Column:
    """Trimmed text read as a decimal; a whole number of at least 0 becomes a
    bigint, anything else (``N/A``, empty, negative, fractional) is NULL.

    ``22400.0`` gives 22400: integers written with a decimal point are accepted.
    Plain integer text takes a cheap integer cast; only other text is parsed
    as a decimal.  A written fraction must be all zeros, however long.
    """
    t = stripped(c)
    plain = t.try_cast("bigint")
    d = t.try_cast("decimal(30,10)")
    whole = (d == F.floor(d)) & (t.rlike("[eE]") | ~t.rlike("[.][0-9]*[1-9]"))
    from_decimal = F.when((d >= 0) & whole, d.try_cast("bigint"))
    return F.when(plain.isNotNull(), F.when(plain >= 0, plain)).otherwise(from_decimal)


def strict_date(c: Column | str) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def folder_day(path: Column | str) -> Column:
    """The landing day encoded in a ``new_data/Y/M/D/`` path (unpadded), or NULL."""
    ymd = F.regexp_extract(_col(path), FOLDER_PATTERN, 1)
    return F.when(ymd != "", F.try_to_date(ymd, "y/M/d"))


def fetch_hhmm(path: Column | str) -> Column:
    """Fetch time ``HHmm`` taken from the end of a landing file name, as an int."""
    return F.regexp_extract(_col(path), FETCH_TIME_PATTERN, 1).try_cast("int")


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to two decimals, as a double.

    Both inputs are integers; the rounding is done in exact integer arithmetic,
    ``sign * ((200|a| + |b|) div 2|b|) / 100``, so no binary-float tie can move
    a value by one step.  NULL when ``den`` is 0 or NULL.
    """
    return _round_ratio(num, den, 1)


# Below this, an integer can be multiplied by 20,000 within 64 bits.
_SMALL = 400_000_000_000_000


def _round_ratio(num: Column, den: Column, times: int) -> Column:
    """``times * num / den`` rounded; large numbers are multiplied as decimals."""
    a, b = num.cast("bigint"), den.cast("bigint")

    def quotient(kind: str) -> Column:
        x, y = F.abs(a.cast(kind)), F.abs(b.cast(kind))
        return F.call_function("div", x * (200 * times) + y, y * 2).cast("double")

    small = (F.abs(a) < _SMALL) & (F.abs(b) < _SMALL)
    q = F.when(small, quotient("bigint")).otherwise(quotient("decimal(20,0)"))
    sign = F.when((a < 0) != (b < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(b != 0, sign * q / F.lit(100.0))


def pct_change(last: Column, first: Column) -> Column:
    """Percent change ``(last - first) * 100 / first``, exactly rounded; NULL on a zero base."""
    return _round_ratio(last - first, first, 100)


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday."""
    return ~F.dayofweek(_col(d)).isin(1, 7)


def dayoff_of(d: Column | str) -> Column:
    """``Yes`` on Saturday and Sunday, ``No`` otherwise."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit("Yes")).otherwise(F.lit("No"))


def weekday_name(d: Column | str) -> Column:
    """English weekday name in lower case: ``monday`` ... ``sunday``."""
    return F.lower(F.date_format(_col(d), "EEEE"))


def color_of(change: Column | str) -> Column:
    """``red`` below zero, ``green`` otherwise, including zero and NULL."""
    c = _col(change)
    return F.when(c < 0, F.lit("red")).otherwise(F.lit("green"))


def scale_price_exact(price_text: Column | str) -> Column:
    """Board price text times 1000 in decimal arithmetic, truncated toward zero.

    ``16.15`` gives 16150.  NULL for empty, NULL or non-numeric text.
    """
    d = F.trim(_col(price_text)).try_cast("decimal(30,12)")
    return (d * F.lit(1000)).try_cast("bigint")


def scale_price_float(price_text: Column | str) -> Column:
    """The same scaling done in 64-bit binary floating point, as a float-based
    crawler does it: ``16.15`` gives 16149."""
    d = F.trim(_col(price_text)).try_cast("double")
    return (d * F.lit(1000.0)).try_cast("bigint")

# Decimal widths above are kept at 30 digits so that Spark's comparisons and
# products of two decimals stay within 38 digits and never drop scale.
