"""Vector column helpers over ARRAY<FLOAT> / ARRAY<DOUBLE> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.text import col_of

# Five decimals: the index stores components as trunc(x * 100000 + 0.5) / 100000.
QUANTIZE_SCALE = 100000


def vector_prefix(vec: str | Column, n: int = 5) -> Column:
    """First ``n`` components; shorter vectors whole, empty stays empty, null stays null."""
    return F.slice(col_of(vec), 1, int(n))


def all_finite(vec: str | Column) -> Column:
    """True when no component is NaN, infinite or null."""
    v = col_of(vec)
    return F.forall(
        v,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def sum_squares(vec: str | Column) -> Column:
    v = col_of(vec)
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(vec: str | Column) -> Column:
    return F.sqrt(sum_squares(vec))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product in double; null when lengths differ."""
    av, bv = col_of(a), col_of(b)
    prod = F.zip_with(av, bv, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(prod, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(av) == F.size(bv), total)


def cosine(a: str | Column, b: str | Column) -> Column:
    """dot(a, b) / (|a| |b|) in double; null for a zero norm or unequal lengths."""
    denom = l2_norm(a) * l2_norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def similarity_score(cos: str | Column, digits: int = 3) -> Column:
    """The index's score for a cosine match, (1 + cos) / 2, rounded half-even."""
    return F.bround((F.lit(1.0) + col_of(cos)) / F.lit(2.0), digits)


def quantize(vec: str | Column, mode: str = "trunc", scale: int = QUANTIZE_SCALE) -> Column:
    """Round every component to ``log10(scale)`` decimals, as ARRAY<DOUBLE>.

    ``trunc`` is the index loader's formula ``trunc(x * scale + 0.5) / scale``, which
    cuts toward zero, so negative halves land one step high (-0.5 gives -0.49999).
    ``half_up`` rounds halves away from zero. Going through BIGINT never yields -0.0;
    components too large to have decimals stay as they are.
    A vector holding NaN or infinity gives null; null and empty vectors stay so.
    """
    v = col_of(vec)
    s = F.lit(float(scale))
    if mode not in ("trunc", "half_up"):
        raise ValueError(f"unknown quantize mode {mode!r}")

    def step(x: Column) -> Column:
        y = x.cast("double") * s
        rounded = y + F.lit(0.5) if mode == "trunc" else F.signum(y) * F.floor(F.abs(y) + F.lit(0.5))
        return F.when(F.abs(y) < float(2**52), rounded.cast("bigint").cast("double") / s).otherwise(x.cast("double"))

    scaled = F.transform(v, step)
    return F.when(v.isNull(), F.lit(None).cast("array<double>")).when(
        all_finite(v), scaled
    )
