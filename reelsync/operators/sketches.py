"""Single-pass planning estimates from mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelsync.catalog import PEOPLE_FIELD_ROLES, PERSONS, Catalog
from reelsync.functions.analyzer import StopWords
from reelsync.functions.instants import micros_between, to_utc_date
from reelsync.functions.sql import is_in, map_of, quoted
from reelsync.operators import analysis
from reelsync.operators.links import fan_out, get_valid_links, union_all

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
_KLL_SIZE = 8192


def estimate_field_cardinalities(catalog: Catalog) -> DataFrame:
    """Return the exact ``items`` count and approximate distinct count for each field."""
    id_fields = {role: f"{path}.id" for path, role in PEOPLE_FIELD_ROLES.items()}
    field_by_role = map_of({role: quoted(field) for role, field in id_fields.items()})
    credits = get_valid_links(catalog.in_roles(*id_fields), PERSONS)
    tokens = analysis.tokens(analysis.extract_film_texts(catalog.films))
    items = union_all(
        [
            tokens.selectExpr("field", "token AS item"),
            catalog.films.selectExpr("'title.raw' AS field", "title AS item"),
            credits.selectExpr(f"{field_by_role}[role] AS field", "person_id AS item"),
        ]
    )
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    distinct_expr = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(item), {_HLL_BITS}))"
    field_counts = (
        items.where("item IS NOT NULL")
        .groupBy("field")
        .agg(expr("count(*) AS items"), expr(f"{distinct_expr} AS distinct_estimate"))
    )
    field_names = ", ".join(
        f"'{f}'" for f in (*analysis.TEXT_FIELDS, "title.raw", *id_fields.values())
    )
    fields = items.sparkSession.sql(f"VALUES {field_names} AS fields(field)")
    return fields.join(field_counts, "field", "left").fillna(0)


def estimate_rebuild_volume(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Count changes per UTC day, with daily and cumulative estimates of the films affected."""
    dated_changes = changes.selectExpr(
        "change_id", "source", "id", f"{to_utc_date('committed_at')} AS day"
    )
    # Aggregate first so each row is joined to its links once, however many times or days it changed.
    changed_keys = dated_changes.groupBy("source", "id").agg(
        expr("sort_array(collect_set(day)) AS days")
    )
    daily_sketches = (
        fan_out(catalog, changed_keys)
        .groupBy("days")
        .agg(expr(f"hll_sketch_agg(xxhash64(film_work_id), {_HLL_BITS}) AS films"))
        .selectExpr("explode(days) AS day", "films")
        .groupBy("day")
        .agg(expr("hll_union_agg(films) AS films"))
    )
    daily_counts = dated_changes.groupBy("day").agg(
        expr("count(DISTINCT change_id) AS changes")
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    cumulative_sketch = (
        "hll_union_agg(films) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    return daily_counts.join(daily_sketches, "day", "left").selectExpr(
        "day",
        "changes",
        "coalesce(hll_sketch_estimate(films), 0) AS films_estimate",
        f"hll_sketch_estimate({cumulative_sketch}) AS running_estimate",
    )


def estimate_commit_lags(
    changes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate per-source percentiles of the lag from ``updated_at`` to commit, in microseconds."""
    lag = micros_between("updated_at", "committed_at")
    sketches = (
        changes.where("updated_at IS NOT NULL")
        .selectExpr("source", "change_id", f"{lag} AS lag")
        .distinct()
        .groupBy("source")
        .agg(
            expr("count(*) AS changes"),
            expr(f"kll_sketch_agg_bigint(lag, {_KLL_SIZE}) AS sketch"),
        )
    )
    quantiles = map_of(
        {p: f"kll_sketch_get_quantile_bigint(sketch, {p / 100}d)" for p in percentiles}
    )
    return sketches.selectExpr(
        "*", f"explode({quantiles}) AS (percent, lag_micros)"
    ).select("source", "percent", "changes", "lag_micros")


def find_frequent_tokens(
    texts: DataFrame, stop_words: StopWords, min_share: float = 0.001
) -> DataFrame:
    """Return the tokens that make up at least ``min_share`` of all tokens, excluding stop words.

    No token below half that share is reported, and count errors are at most half that share.
    """
    # The sketch error is below 3.5 / max_tracked of the total, under a fifth of min_share.
    max_tracked = ceil(20 / min_share)
    cutoff = 0.75 * min_share
    tokens = analysis.tokens(texts).where(f"NOT {is_in('token', stop_words.all)}")
    # Merge sketches in two stages so that no task receives one from every input split.
    num_merge_groups = texts.sparkSession.sparkContext.defaultParallelism
    partial_sketches = tokens.groupBy(
        expr(f"pmod(spark_partition_id(), {num_merge_groups})")
    ).agg(
        expr(f"approx_top_k_accumulate(token, {max_tracked}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Spark cannot combine an empty partition's sketches unless the aggregation has a grouping key.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    top_tokens_expr = f"approx_top_k_estimate(sketch, {ceil(2 / min_share)})"
    estimates = merged.selectExpr(
        f"inline({top_tokens_expr}) AS (token, count_estimate)", "total"
    )
    return estimates.where(f"count_estimate >= {cutoff}d * total")
