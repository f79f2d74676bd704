"""Scalar column helpers shared by the pipelines.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer kinds a JSON number can be decoded to by the variant reader.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_int_field(text: str | Column, field: str) -> Column:
    """Integer field ``field`` of a JSON object held as text.

    NULL when the text is not a JSON object, the field is missing, or its value
    is not a JSON integer (strings, fractions and booleans give NULL).
    """
    v = F.try_parse_json(col_(text))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    value = F.try_variant_get(v, f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    return F.when(is_object & kind.isin(*_INTEGER_KINDS),
                  F.try_variant_get(v, f"$.{field}", "bigint"))


def epoch_micros(c: str | Column, ntz: bool = False) -> Column:
    """Microseconds since the epoch; wall-clock (NTZ) values are read as UTC."""
    c = col_(c)
    if ntz:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c)
    return F.unix_micros(c)


def utc_clock(instant: str | Column) -> Column:
    """The UTC wall-clock time (no zone) of an instant, whatever zone the session is in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(instant)), epoch)


def utc_trunc(unit: str, instant: str | Column) -> Column:
    """The instant at which the UTC month or year of ``instant`` began, whatever zone the session is in."""
    return F.timestamp_seconds(86400 * F.unix_date(F.trunc(utc_clock(instant).cast("date"), unit)).cast("long"))


def wall_clock_literal(value) -> Column:
    """A wall-clock (NTZ) literal from a naive ``datetime``, built from its text
    so neither the Python process's nor the session's time zone shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_in_month(ts: str | Column) -> Column:
    """Number of days in the month of a timestamp or date."""
    return F.dayofmonth(F.last_day(col_(ts)))


def cosine_similarity(a: str | Column, b: str | Column) -> Column:
    """dot(a, b) / sqrt(|a|^2 * |b|^2) in double.

    NULL when either array is NULL or empty, the lengths differ, or a norm is 0.
    Evaluated with higher-order functions, so it runs in the JVM.
    """
    a, b = col_(a), col_(b)
    zero = F.lit(0.0).cast("double")
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    dot = F.aggregate(products, zero, lambda acc, p: acc + p)
    na = F.aggregate(a, zero, lambda acc, x: acc + x.cast("double") * x.cast("double"))
    nb = F.aggregate(b, zero, lambda acc, x: acc + x.cast("double") * x.cast("double"))
    valid = (a.isNotNull() & b.isNotNull() & (F.size(a) > 0) & (F.size(a) == F.size(b))
             & (na > 0) & (nb > 0))
    return F.when(valid, dot / F.sqrt(na * nb))


def wall_clock(instant: str | Column, zone: str | Column) -> Column:
    """The local wall-clock time (no zone) of an instant in a named time zone,
    for comparing local times such as a sensor's clock with ``now``."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, utc_clock(instant))


# JSON text options that keep timestamps to the microsecond and NULL fields.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
