"""SQL text for the stand-in hashing embedder, shared by the expected-result SQL of several jobs.

It mirrors :class:`ragloom.operators.models.HashingEmbedder` in DuckDB: tokens are
``[a-z0-9]+`` runs of the lower-cased text, the component is the first 8 hex digits
of md5(token) modulo the dimension and the sign is -1 when the ninth digit is 8 or more.
"""

from __future__ import annotations


def hash_embedding_ctes(src: str, keys: list[str], text: str, out: str, dim: int = 128) -> str:
    """CTEs ending in ``out``: every row of ``src`` plus ``embedding`` FLOAT[dim].

    ``keys`` must identify a row of ``src`` (nulls compare equal).
    """
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM e.{c}" for c in keys)
    return f"""
{out}_tok AS (
  SELECT {k}, unnest(regexp_extract_all(lower({text}), '[a-z0-9]+')) AS tok FROM (SELECT DISTINCT {k}, {text} FROM {src})
),
{out}_comp AS (
  SELECT {k}, (('0x' || substr(md5(tok), 1, 8))::BIGINT % {dim})::INT AS m,
         sum(CASE WHEN substr(md5(tok), 9, 1) >= '8' THEN -1 ELSE 1 END) AS v
  FROM {out}_tok GROUP BY ALL
),
{out}_pairs AS (
  SELECT {k}, list(struct_pack(m := m, v := v)) AS pairs FROM {out}_comp GROUP BY ALL
),
{out} AS (
  SELECT s.*, list_transform(range({dim}), lambda i: coalesce(list_sum(list_transform(list_filter(e.pairs, lambda p: p.m = i), lambda p: p.v)), 0)::FLOAT) AS embedding
  FROM {src} s LEFT JOIN {out}_pairs e ON {on}
)"""
