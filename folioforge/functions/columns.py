"""Column expressions: key cleaning, normalised text keys, ids and seeded draws.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's UNICODE_CHARACTER_CLASS).
_OUTER_WS = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove outer white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def clean_key(c: str | Column) -> Column:
    """Raw id to clean id: drop every CR and LF, then strip outer white space."""
    return strip_ws(F.regexp_replace(col(c), "[\r\n]", ""))


def upper_key(c: str | Column) -> Column:
    """Case- and space-insensitive text key; null when empty."""
    k = F.upper(strip_ws(c))
    return F.when(k != "", k)


def lower_key(c: str | Column) -> Column:
    k = F.lower(strip_ws(c))
    return F.when(k != "", k)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; null if either is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def _hash_text(seed, tag: str, key: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key.cast("string")))


def row_uuid(seed, tag: str, key: str | Column) -> Column:
    """A 36-character id formatted 8-4-4-4-12, a pure function of (seed, tag, key).

    Deriving ids from a key rather than a random generator means a retried
    task or a rerun job produces the same ids, so separate writes agree.
    """
    h = _hash_text(seed, tag, col(key))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def draw(seed, tag: str, key: str | Column) -> Column:
    """A uniform value in [0, 1) that depends only on (seed, tag, key).

    Unlike ``rand(seed)`` it does not change with partitioning or task retries.
    Uses the first 13 hex digits (52 bits) of an MD5 digest.
    """
    h = _hash_text(seed, tag, col(key))
    bits = F.conv(F.substring(h, 1, 13), 16, 10).cast("long")
    return bits.cast("double") / F.lit(float(2 ** 52))


def rand_int(u: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both ends included, from a uniform draw."""
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def email_address(first_name: str | Column, last_name: str | Column, domain: str | Column) -> Column:
    """``first.last@domain`` with case, spaces and accents as they are; null if a part is."""
    return F.concat(col(first_name), F.lit("."), col(last_name), F.lit("@"), col(domain))


def exp_volume(u: Column, rate: float = 6.0) -> Column:
    """Exponential value with the given rate, rounded to six places."""
    return F.round(-F.log(F.lit(1.0) - u) / F.lit(rate), 6).cast("decimal(15,6)")


def to_second(ts: str | Column) -> Column:
    """Cut a timestamp without zone to whole seconds, keeping its type."""
    ts = col(ts)
    return F.make_timestamp_ntz(*(part(ts) for part in (F.year, F.month, F.day, F.hour, F.minute, F.second)))


def to_hour(ts: str | Column) -> Column:
    """Cut a timestamp without zone to its hour, keeping its type."""
    ts = col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def round_product(a: str | Column, b: str | Column, scale: int, whole_digits: int = 10,
                  fraction_digits: int = 11) -> Column:
    """``round(a * b, scale)`` half away from zero, without an intermediate rounding.

    Spark types a product of two wide decimals (say DECIMAL(25,6) times
    DECIMAL(20,11)) with fewer fraction digits than the exact product has, so
    the product is rounded once on the way and a second ``round`` can land one
    unit off.  Splitting ``b`` into its whole part and its fraction keeps both
    partial products exact: ``a * whole`` has no more fraction digits than
    ``a`` and ``a * fraction`` fits DECIMAL(38) at full scale.  Both parts
    carry the sign of the product, so rounding the second and adding the first
    equals rounding the sum.  ``b`` must have at most ``whole_digits`` whole
    digits and ``fraction_digits`` fraction digits.
    """
    a, b = col(a), col(b)
    frac = b % F.lit(1)
    whole = (b - frac).cast(f"decimal({whole_digits},0)")
    exact_frac = frac.cast(f"decimal({fraction_digits},{fraction_digits})")
    return F.round(a * whole, scale) + F.round(a * exact_frac, scale)
