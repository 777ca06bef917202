"""Object-listing helpers: prefix tests and size labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.text import col_of


def under_prefix(key: str | Column, prefix: str) -> Column:
    """True when the key starts with ``prefix``, compared byte for byte, case-sensitive."""
    return col_of(key).startswith(F.lit(prefix))


def size_label(size: str | Column) -> Column:
    """Bytes as megabytes: size / 10^6 rounded half-even to 2 decimals, then `` M``.

    Written with the fewest digits but at least one decimal, so 2,000,000 gives
    ``2.0 M`` and 1,234,567 gives ``1.23 M``. Decimal arithmetic keeps the rounding
    exact rather than dependent on binary fractions.
    """
    mb = F.bround(col_of(size).cast("decimal(38,0)") / F.lit(1000000).cast("decimal(38,0)"), 2)
    text = F.regexp_replace(mb.cast("decimal(38,2)").cast("string"), "0$", "")
    return F.concat(text, F.lit(" M"))


def date_in_key(key: str | Column, pattern: str) -> Column:
    """The valid ``yyyy-MM-dd`` date captured by group 1 of ``pattern``, else null."""
    raw = F.regexp_extract(col_of(key), pattern, 1)
    parsed = F.try_to_date(raw, "yyyy-MM-dd")
    return F.when((raw != "") & (F.date_format(parsed, "yyyy-MM-dd") == raw), parsed)
