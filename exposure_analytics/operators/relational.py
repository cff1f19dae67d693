"""Filters and joins shared by the cohort, funnel and exposure jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, ts_lit


def time_range_filter(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Keep rows with ``start <= ts <= end`` (closed at both ends)."""
    return df.filter(F.col(ts).between(ts_lit(start), ts_lit(end)))


def valid_item_condition(excluded_providers=(7,), spam_code: int | None = 2,
                         require_public: bool = False) -> Column:
    """Provider known and not excluded; spam status NULL or not the spam code;
    optionally both public flags TRUE (NULL fails)."""
    cond = F.col("provider_id").isNotNull() & ~F.col("provider_id").isin(*excluded_providers)
    if spam_code is not None:
        cond = cond & ~F.col("spam_status").eqNullSafe(spam_code)
    if require_public:
        cond = (cond & F.col("ever_public").eqNullSafe(True)
                & F.col("is_published").eqNullSafe(True))
    return cond


def valid_item_filter(items: DataFrame, excluded_providers=(7,),
                      spam_code: int | None = 2,
                      require_public: bool = False) -> DataFrame:
    return items.filter(valid_item_condition(excluded_providers, spam_code,
                                             require_public))


def presence_filter(df: DataFrame, present=(), absent=()) -> DataFrame:
    """Require some fields to exist and others to be missing."""
    cond = F.lit(True)
    for c in present:
        cond = cond & F.col(c).isNotNull()
    for c in absent:
        cond = cond & F.col(c).isNull()
    return df.filter(cond)


def exclude_ids(df: DataFrame, col: str, ids) -> DataFrame:
    """Drop rows whose id is on a deny list; NULL ids go as well."""
    c = F.col(col)
    cond = c.isNotNull()
    if ids:
        cond = cond & ~c.isin(*ids)
    return df.filter(cond)


def public_ids(guids: DataFrame, content_type: int, key: str, name: str) -> DataFrame:
    """Public ids of one object type, keyed for a join on ``key``.

    Item and account numbers overlap, so the type filter must come before the
    join; filtering the id table first keeps unmatched rows of the left side.
    """
    return (guids.filter(F.col("content_type_id") == content_type)
            .select(F.col("object_id").alias(key), F.col("_id").alias(name)))


def resolve_public_id(df: DataFrame, guids: DataFrame, key: str,
                      content_type: int, name: str) -> DataFrame:
    """Left join of ``df[key]`` to the public id of that object type."""
    return df.join(public_ids(guids, content_type, key, name), on=key, how="left")


BROADCAST_ROWS = 100_000


def lookup_join(fact: DataFrame, dim: DataFrame, on, small: bool = False,
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left equi-join to a dimension.

    ``small`` marks a dimension expected to stay small (such as the provider
    list).  Its rows are counted first, and only a dimension within
    ``max_rows`` is broadcast; a larger one is joined by a shuffle, sized
    and split by adaptive execution.
    """
    if small and dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how="left")


def first_per_key(df: DataFrame, keys: list[str], order: str | Column,
                  value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    agg = F.min_by(packed, col_of(order)).alias("_first")
    return df.groupBy(*keys).agg(agg).select(*keys, "_first.*")


def with_group_values(df: DataFrame, keys: list[str], *aggs: Column,
                      how: str = "inner") -> DataFrame:
    """Attach per-key aggregates to every row of ``df``.

    The same result as the aggregates over an unordered window on ``keys``,
    but computed as a partial-then-final aggregate joined back to the rows:
    a key holding a large share of the rows collapses map-side instead of
    being buffered in one task, and adaptive execution can split its join
    partition.  Keys are matched null-safely, as a window groups NULLs.
    """
    alias = {k: f"_key_{i}" for i, k in enumerate(keys)}
    groups = df.groupBy(*[F.col(k).alias(alias[k]) for k in keys]).agg(*aggs)
    cond = [F.col(k).eqNullSafe(F.col(alias[k])) for k in keys]
    return df.join(groups, on=cond, how=how).drop(*alias.values())
