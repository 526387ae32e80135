"""Human-readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of base-1024 sizes, smallest first.
UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]

_D = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of non-negative whole decimals: the remainder is taken off first."""
    return ((a - F.pmod(a, b)) / b).cast(_D)


def format_size(size_bytes: Column) -> Column:
    """Base-1024 size with exactly two decimals and a unit (``1152`` -> ``1.12 KB``); NULL -> ``N/A``.

    The value is divided by 1024 while it is at least 1024 and a larger unit
    exists, so 1024 PB and more stay in PB.  Rounding is half-to-even on the
    exact quotient, in whole-number arithmetic: ``bytes*100 div 1024^i`` and
    its remainder decide the last digit, so no binary fraction can tip a tie.
    """
    b = size_bytes.cast(_D)
    idx = F.lit(0)
    divisor = F.lit(1).cast(_D)
    for i in range(1, len(UNITS)):
        step = b >= F.lit(1024 ** i).cast(_D)
        idx = F.when(step, F.lit(i)).otherwise(idx)
        divisor = F.when(step, F.lit(1024 ** i).cast(_D)).otherwise(divisor)
    scaled = b * F.lit(100).cast(_D)
    q = _int_div(scaled, divisor)
    r = scaled - q * divisor
    twice = r * F.lit(2).cast(_D)
    up = (twice > divisor) | ((twice == divisor) & (F.pmod(q, F.lit(2).cast(_D)) == 1))
    cents = F.when(up, q + 1).otherwise(q).cast(_D)
    whole = _int_div(cents, F.lit(100).cast(_D))
    frac = (cents - whole * 100).cast("int")
    unit = F.element_at(F.array(*[F.lit(u) for u in UNITS]), idx + 1)
    text = F.format_string("%s.%02d %s", whole.cast("string"), frac, unit)
    return F.when(size_bytes.isNull(), F.lit("N/A")).otherwise(text)
