"""Column expressions: cleaning, rounding, binning, clamping, scorecards and seeded draws.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import BUCKET_EDGES, BUCKET_LABELS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number; NULL for NULL, NaN and infinities."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(None)).otherwise(c)


def missing(c: str | Column) -> Column:
    """True when a value is NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def normalize_group(c: str | Column) -> Column:
    """Group label compared without surrounding white space or case."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round to ``scale`` places: scale up in double arithmetic, round ties to even, scale back.

    NaN becomes NULL.
    """
    factor = F.lit(float(10**scale))
    return F.rint(finite_or_inf(c) * factor) / factor


def finite_or_inf(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """One- or two-sided clamp. NULL and NaN stay missing (NULL), never become a bound."""
    c = finite_or_inf(c)
    out = c
    if lo is not None and hi is not None:
        out = F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
    elif lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(c)
    elif hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(c)
    return out


def ratio(num: str | Column, den: str | Column, scale: int | None = 3) -> Column:
    """``num / den`` rounded half-even; NULL when either side is missing or ``den`` is 0."""
    num, den = finite_or_inf(num), finite_or_inf(den)
    value = F.when(den != 0, num / den)
    return value if scale is None else round_half_even(value, scale)


def bucketize(c: str | Column, edges: Sequence[float] = BUCKET_EDGES,
              labels: Sequence[str] = BUCKET_LABELS) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``; NULL outside."""
    c = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def ordinal_code(c: str | Column, categories: Sequence[str], strict: bool = True) -> Column:
    """Code a value by its position in ``categories``; NULL stays NULL; unknown values raise."""
    c = col(c)
    pos = F.array_position(F.array(*[F.lit(x) for x in categories]), c)
    coded = (pos - 1).cast("bigint")
    if not strict:
        return F.when(pos > 0, coded)
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(pos > 0, coded)
            .otherwise(F.raise_error(F.concat(F.lit("unknown category: "), c)).cast("bigint")))


# Default linear scorecard: (weight, expression) terms, summed.
SCORECARD_TERMS: tuple[tuple[float, str], ...] = (
    (0.45, "(credit_score - 300) / 550"),
    (0.25, "(1 - debt_to_income)"),
    (0.15, "annual_income / 250000"),
    (0.10, "employment_years / 35"),
    (-0.15, "previous_defaults"),
)


def weighted_score(terms: Sequence[tuple[float, str | Column]] = SCORECARD_TERMS) -> Column:
    """Sum of ``weight * term`` in double arithmetic."""
    total = None
    for weight, term in terms:
        expr = F.expr(term) if isinstance(term, str) else term
        part = F.lit(float(weight)) * expr.cast("double")
        total = part if total is None else total + part
    return total


def group_offset(c: str | Column, group: str | Column, offsets: Mapping[str, float]) -> Column:
    """Add a constant chosen by exact text equality of ``group``; other groups are unchanged."""
    c, group = col(c), col(group)
    delta = None
    for value, offset in offsets.items():
        cond = group == F.lit(value)
        delta = F.when(cond, F.lit(float(offset))) if delta is None else delta.when(cond, F.lit(float(offset)))
    return c + F.coalesce(delta, F.lit(0.0))


TWO_TO_32 = 4294967296.0


def uniform_draw(seed: str, key: str | Column) -> Column:
    """Portable uniform draw in (0, 1) from the md5 of ``seed:key``.

    ``(h + 0.5) / 2^32`` where ``h`` is the first 8 hex digits of the digest. The same seed and key
    give the same draw on any partitioning, any engine and any run.
    """
    text = F.concat(F.lit(seed + ":"), col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_TO_32)


def gaussian_noise(sd: float, key: str | Column, seed: str) -> Column:
    """Seeded normal noise by Box-Muller on two independent uniform draws of the key."""
    u1 = uniform_draw(seed + ":1", key)
    u2 = uniform_draw(seed + ":2", key)
    return F.lit(float(sd)) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def add_noise(c: str | Column, key: str | Column, sd: float, seed: str) -> Column:
    return finite_or_inf(c) + gaussian_noise(sd, key, seed)
