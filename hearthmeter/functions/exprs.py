"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. The one exception is Unicode case folding, which Spark's `lower`
does not do fully; it is an Arrow-batched pandas UDF applied only to distinct
labels.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthmeter import config as C

# Characters Python's str.strip() and str.split() treat as white space.
_WS = (r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}")
_WS_CLASS = f"[{_WS}]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x, d: int) -> Column:
    """Half-even rounding to d places after snapping to 9 places.

    Snapping first makes the result independent of the order in which a sum
    was accumulated; `rint` is half-even. Adding 0.0 clears negative zero.
    """
    snapped = F.rint(col(x) * F.lit(1e9))
    return F.rint(snapped / F.lit(10.0 ** (9 - d))) / F.lit(10.0 ** d) + F.lit(0.0)


def snap9(x) -> Column:
    """Snap to 9 places, so near-equal means compare as equal."""
    return F.rint(col(x) * F.lit(1e9)) / F.lit(1e9) + F.lit(0.0)


def is_one_json_value(text: Column) -> Column:
    """Whether a text is one whole JSON value with nothing after it; repeated members are allowed.

    Read as the first of two elements of an array: text behind the value breaks
    the array or changes its length. Single quotes, raw control characters in
    strings and NaN, which Spark would otherwise take, are not JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", strict)
    return F.coalesce(F.size(values) == 2, F.lit(False))


def strip_ws(x) -> Column:
    """Remove leading and trailing white space (Unicode, as Python does)."""
    return F.regexp_replace(col(x), f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def blank_to_null(x) -> Column:
    """Trim, and turn empty text into NULL."""
    s = strip_ws(x)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def collapse_ws(x) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(col(x), f"{_WS_CLASS}+", " ")


def ts_lit(value: _dt.datetime | str) -> Column:
    """A naive timestamp literal, built from text so the session time zone never shifts it."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: _dt.date | _dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def newest_first_key(ts="ts", reading_id="reading_id") -> Column:
    """Ordering key whose maximum is the newest reading, lowest id on ties."""
    return F.struct(col(ts).alias("ts"), (-col(reading_id)).alias("neg_id"))


def micros_between(later, earlier) -> Column:
    """Microseconds from earlier to later, on the wall clock of naive timestamps.

    `timestamp_diff` on naive timestamps ignores the session time zone, so a
    daylight-saving change in that zone never adds or removes an hour.
    """
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later))


def hours_between(later, earlier) -> Column:
    """Difference of two timestamps in hours, as a double."""
    return micros_between(later, earlier) / F.lit(3.6e9)


def seconds_between(later, earlier) -> Column:
    return micros_between(later, earlier) / F.lit(1e6)


def truncate_ts(ts, unit: str) -> Column:
    """A naive timestamp cut to the 'hour' or 'minute', built from its own fields (zone-free)."""
    t = col(ts)
    minute = F.minute(t) if unit == "minute" else F.lit(0)
    made = F.try_make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute,
                                    F.lit(0).cast("decimal(16,6)"))
    return F.when(t.isNotNull(), made)


def iso_text(ts) -> Column:
    """yyyy-MM-ddTHH:mm:ss of a naive timestamp's own clock; `date_format` would go through the session zone."""
    text = col(ts).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))


def iso_utc(ts) -> Column:
    """yyyy-MM-ddTHH:mm:ss+00:00 for a naive UTC timestamp."""
    return F.concat(iso_text(ts), F.lit("+00:00"))


def hour_label(h) -> Column:
    """Two-digit hour followed by ':00'."""
    return F.format_string("%02d:00", col(h))


def hour_range_label(h) -> Column:
    """HH:00–HH:00 (en dash) for an hour and the next, modulo 24."""
    return F.when(col(h).isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%02d:00–%02d:00", col(h), F.pmod(col(h) + 1, F.lit(24))))


def weekday0(d) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(col(d))


def local_tariff_hour(ts) -> Column:
    """Hour of a UTC timestamp on the tariff zone's clock (daylight saving followed)."""
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(C.TARIFF_ZONE), col(ts).cast("timestamp_ntz")))


def is_tariff_peak(ts) -> Column:
    h = local_tariff_hour(ts)
    return (h >= C.PEAK_START_HOUR) & (h < C.PEAK_END_HOUR)


def baseline_for_size(size) -> Column:
    """Hourly baseline kWh by exact size class, default otherwise."""
    expr = F.lit(C.BASELINE_DEFAULT)
    for name, value in reversed(list(C.BASELINE_BY_SIZE.items())):
        expr = F.when(col(size) == name, F.lit(value)).otherwise(expr)
    return expr


# Icon categories of appliance names, tried in order, ASCII case-insensitive.
# "air" and "ac" must be whole words so that "Washing Machine" is laundry.
_W = "(?<![A-Za-z0-9_])"
_E = "(?![A-Za-z0-9_])"
CATEGORY_PATTERNS = (
    ("hvac", f"{_W}air{_E}|{_W}ac{_E}|conditioning"),
    ("refrigeration", "fridge|refrigerator"),
    ("lighting", "lamp|light"),
    ("tv", "tv|television"),
    ("laundry", r"wash(ing)?\s*machine"),
    ("dishwasher", "dishwasher"),
    ("microwave", "microwave"),
    ("computer", "computer|pc|laptop"),
)


def appliance_category(name) -> Column:
    expr = F.lit("other")
    for category, pattern in reversed(CATEGORY_PATTERNS):
        expr = F.when(col(name).rlike(f"(?i)(?:{pattern})"), F.lit(category)).otherwise(expr)
    return F.when(col(name).isNull(), F.lit(None).cast("string")).otherwise(expr)


def _casefold_udf():
    """Full Unicode case folding ('ẞ' and 'ß' become 'ss') as an Arrow-batched UDF.

    Built inside a function so the worker receives the code itself and never
    has to import this package.
    """
    def fold(s: pd.Series) -> pd.Series:
        return s.str.casefold()

    return F.pandas_udf(fold, StringType())


casefold = _casefold_udf()


def normalise_label(x) -> Column:
    """Trimmed and case-folded text, for matching typed names to labels."""
    return casefold(strip_ws(col(x)))


def nan_to_null(x) -> Column:
    return F.when(F.isnan(col(x)), F.lit(None).cast("double")).otherwise(col(x))


_LOCAL_TS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?$"


def parse_local_ts(text, with_seconds: bool) -> Column:
    """Strict yyyy-MM-ddTHH:mm[:ss] text as a naive timestamp, NULL when it does not parse.

    Built from the parts with `try_make_timestamp_ntz`, so the session time
    zone never shifts the wall-clock value and impossible dates give NULL.
    """
    pattern = _LOCAL_TS.replace("(?::(\\d{2}))?", ":(\\d{2})" if with_seconds else "")
    t = col(text)

    def part(i):
        return F.regexp_extract(t, pattern, i).cast("int")

    sec = part(6) if with_seconds else F.lit(0)
    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), sec.cast("decimal(16,6)"))
    return F.when(t.rlike(pattern), made)


def exact_median(histogram, keys, value: str = "value", count: str = "cnt"):
    """Exact median per key from a histogram of (keys, value, count) rows.

    Cumulative counts over the distinct values locate the middle rank(s), so
    no aggregation buffer ever holds all values of a key; the mean of the two
    middle values is taken for an even total.
    """
    keys = list(keys)
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = (histogram.withColumn("_cum", F.sum(count).over(running))
         .withColumn("_n", F.sum(count).over(Window.partitionBy(*keys))))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return h.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) +
          F.min(F.when(F.col("_cum") >= hi, F.col(value)))) / F.lit(2.0)).alias("median"))
