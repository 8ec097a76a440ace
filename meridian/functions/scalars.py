"""Column -> Column functions shared by batch and streaming jobs.

Every function here builds a Catalyst expression from built-in functions, so
it stays inside whole-stage code generation; none calls into Python per row.
Casts that may meet bad text use ``try_cast`` / ``try_to_timestamp`` so that
ANSI mode turns unreadable values into NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal types used for money and quantities: quantities and unit prices are
# read at two decimals, their product keeps four.
QUANTITY_TYPE = "decimal(20,2)"
PRICE_TYPE = "decimal(20,2)"
ITEMS_TOTAL_TYPE = "decimal(38,2)"
AMOUNT_TYPE = "decimal(38,4)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- payloads and parsing ----------------------------------------------------

def decode_payload(c: ColumnOrName) -> Column:
    """File bytes as UTF-8 text."""
    return _col(c).cast("string")


def read_decimal(c: ColumnOrName, decimal_type: str) -> Column:
    """Text read as an exact decimal after trimming; empty or non-numeric is NULL."""
    return F.trim(_col(c)).try_cast(decimal_type)


def line_total(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Quantity times unit price, both numeric text, as an exact decimal(38,4)."""
    q = F.trim(_col(quantity)).try_cast("decimal(19,6)")  # only the product is rounded
    p = F.trim(_col(unit_price)).try_cast("decimal(19,6)")
    return (q * p).cast(AMOUNT_TYPE)


def hash_key(*cols: ColumnOrName) -> Column:
    """Non-negative 64-bit id from a 32-bit Murmur3 hash of the columns.

    The hash is widened before ``abs`` so the minimum integer cannot overflow.
    Equal inputs give equal ids, but ids collide: never use one as a key.
    """
    return F.abs(F.hash(*[_col(c) for c in cols]).cast("long"))


# Formats accepted for order timestamps, all read as UTC: ISO 8601 with a
# trailing Z (optionally with a fraction of a second) and a plain
# 'yyyy-MM-dd HH:mm:ss'.
_ISO_Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"
_PLAIN_FORMAT_UTC = "yyyy-MM-dd HH:mm:ssX"


def parse_event_time(c: ColumnOrName) -> Column:
    """Order time text to a UTC timestamp; any other text gives NULL."""
    s = _col(c)
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"),
                 F.try_to_timestamp(s, F.lit(_ISO_Z_FORMAT)))
    plain = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                   F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(_PLAIN_FORMAT_UTC)))
    return F.coalesce(iso, plain)


def day_text(ts: ColumnOrName) -> Column:
    """The calendar day of a timestamp as 'yyyy-MM-dd' (session zone, UTC in jobs)."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def day_key(ts_or_date: ColumnOrName) -> Column:
    """Integer day key yyyyMMdd of a date or timestamp."""
    return F.date_format(_col(ts_or_date), "yyyyMMdd").cast("int")


def surrogate_key(date_id: ColumnOrName, window_start: ColumnOrName, window_end: ColumnOrName,
                  customer_id: ColumnOrName, product_id: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of day, window bounds, customer and product joined by '_'.

    Window bounds are printed 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC
    in the jobs).  ``concat_ws`` skips NULLs, so callers send rows with a NULL
    part to a rejects output instead of keying them.
    """
    return F.sha2(
        F.concat_ws(
            "_",
            _col(date_id).cast("string"),
            F.date_format(_col(window_start), "yyyy-MM-dd HH:mm:ss"),
            F.date_format(_col(window_end), "yyyy-MM-dd HH:mm:ss"),
            _col(customer_id).cast("string"),
            _col(product_id).cast("string"),
        ),
        256,
    )


def normalize_date_key(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd' text becomes 'yyyyMMdd'; every other value passes through.

    Only a 10-character value that is a valid date is rewritten, so applying
    it twice equals applying it once.
    """
    s = _col(c).cast("string")
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    return F.when(
        (F.length(s) == 10) & s.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull(),
        F.date_format(parsed, "yyyyMMdd"),
    ).otherwise(s)


def read_date_key(c: ColumnOrName) -> Column:
    """A day key read as a date from 'yyyy-MM-dd' or 'yyyyMMdd' text; else NULL."""
    s = _col(c).cast("string")
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")),
        F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd")),
    )


def read_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text read as a date in one exact format; anything else is NULL."""
    s = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, fmt))
    return F.try_to_date(s, fmt)


def years_since(c: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Elapsed days divided by 365, floored (not calendar years)."""
    return F.floor(F.datediff(_col(as_of), _col(c)) / F.lit(365)).cast("long")


def days_since(c: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Days from the date in ``c`` to ``as_of``."""
    return F.datediff(_col(as_of), _col(c))


def age_from_year(c: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Year of ``as_of`` minus a year number."""
    return F.year(_col(as_of)) - _col(c)


def range_midpoint(c: ColumnOrName) -> Column:
    """'50,000-75,000' becomes 62500.0: the mean of the two parts, commas removed.

    Text without a dash, or with a part that is not a number, gives NULL.
    """
    s = F.regexp_replace(_col(c), ",", "")
    has_dash = F.instr(s, "-") > 0
    parts = F.split(s, "-")
    low = F.trim(F.get(parts, 0)).try_cast("double")
    high = F.trim(F.get(parts, 1)).try_cast("double")
    return F.when(has_dash & (F.size(parts) == 2), (low + high) / 2)


def session_clock() -> list[Column]:
    """Query time and the session zone."""
    return [F.current_timestamp().alias("current_time"), F.current_timezone().alias("current_timezone")]


# -- recoding ----------------------------------------------------------------

def flag_in(c: ColumnOrName, values: Iterable) -> Column:
    """1 when the value is in ``values``, else 0 (NULL included)."""
    return F.when(_col(c).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def recode(c: ColumnOrName, mapping: Mapping, default) -> Column:
    """Map exact values through ``mapping``; everything else, NULL too, is ``default``."""
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(_col(c) == F.lit(src), F.lit(dst)) if expr is None
                else expr.when(_col(c) == F.lit(src), F.lit(dst)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def ordinal_encode(c: ColumnOrName, levels: Iterable[str]) -> Column:
    """The position of the value in ``levels`` as a double; others NULL."""
    expr = None
    for i, level in enumerate(levels):
        cond = _col(c) == F.lit(level)
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr.otherwise(F.lit(None).cast("double"))
