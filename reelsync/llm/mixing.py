"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

Each node splits its budget among its children by weight. A child's allocation is capped at the
capacity of its subtree, and any shortfall is redistributed to its siblings. A shortfall therefore
reaches an ancestor's siblings only once that ancestor's subtree is exhausted. Each leaf then
samples its documents in epochs, with a different seeded order per epoch, until its budget is met.

Everything is implemented with Spark expressions. Selection does not shuffle the texts: it reduces
to one cutoff per leaf, which is computed without sorting the leaf's documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from reelsync.operators.skew import skew_join
from reelsync.workspace import Materialize, ScratchSpace, materialize

HIERARCHY_LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

# Weights are scaled to millionths so that budgets can be split with exact integer arithmetic.
_WEIGHT_UNITS = 10**6
_PATH_SEPARATOR = "\x1f"
# Radix selection narrows the cutoff by its first byte, then its second byte, then the full key.
_RADIX_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    ``weights`` maps a node's path to its weight relative to its siblings. Paths look like
    ``("web",)``, ``("web", "en")`` or ``("web", "en", "crawl")``. Unlisted nodes use
    ``default_weight``, and a weight of 0 excludes a subtree. ``domains`` maps each source to its
    domain. Unmapped sources get the domain ``unknown``; null languages and sources are also
    treated as ``unknown``.

    The total token budget is ``tokens`` or, if unset, ``corpus_share`` times the corpus token
    count. No document is used more than ``max_epochs`` times, even if the budget is not met.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [
            *self.weights.values(),
            self.default_weight,
            self.tokens or 0,
            self.corpus_share,
        ]
        if min(amounts) < 0 or self.max_epochs < 1:
            raise ValueError(
                "Weights and budgets cannot be negative, and one epoch is the least"
            )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-delimited words. This is the default token count for a document."""
    return regexp_count(text_col, lit(r"\S+"))


def mix_sources(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``n_tokens`` and the
    zero-based ``epoch``. ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source`` columns.

    Each leaf samples whole documents, up to and including the one that meets its budget. Exact
    duplicate rows all count toward the budget and are selected or dropped together. Documents
    without tokens, such as null and empty texts, are never selected. Null ids need no special
    handling. Input columns with the same names as the added columns are overwritten, and empty
    input produces empty output.
    """
    added_cols = ("domain", "n_tokens", "epoch")
    sampled = _explode_epochs(docs, recipe, token_count)
    return sampled.withColumn("doc", col("doc").dropFields(*added_cols)).select(
        "doc.*", *added_cols
    )


def get_mixed_documents(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return the same rows as ``mix_sources``, with only the original columns of ``docs``."""
    return _explode_epochs(docs, recipe, token_count).select("doc.*")


def compute_leaf_budgets(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return ``(domain, lang, source, supply, budget)``: available and allocated tokens per leaf."""
    doc_sizes = materialize(_placed(docs, recipe, token_count).drop("doc")).where(
        "n_tokens > 0"
    )
    return _allocate_budgets(doc_sizes, recipe, materialize)


def _explode_epochs(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None
) -> DataFrame:
    annotated = _placed(docs, recipe, token_count)
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.materialize(annotated.drop("doc")).where("n_tokens > 0")
        plan = _build_epoch_plan(doc_sizes, recipe, scratch.materialize)
    num_epochs = col("whole_epochs") + when(
        _sampling_key(recipe) <= col("cut"), 1
    ).otherwise(0)
    # Avoid a filter here: predicate pushdown would move it below the join and recount all tokens.
    is_selected = (num_epochs > 0) & (col("n_tokens") > 0)
    epochs = when(is_selected, sequence(lit(0), (num_epochs - 1).cast("int")))
    return skew_join(annotated, plan, HIERARCHY_LEVELS).withColumn(
        "epoch", explode(epochs)
    )


def _placed(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add its leaf path, token count and identity hash."""
    lang, source = (
        coalesce(col(name).cast("string"), lit(UNKNOWN))
        for name in HIERARCHY_LEVELS[1:]
    )
    return docs.select(
        struct("*").alias("doc"),
        _lookup(recipe.domains, source, UNKNOWN).alias("domain"),
        lang.alias("lang"),
        source.alias("source"),
        (word_count() if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
    )


def _allocate_budgets(
    doc_sizes: DataFrame, recipe: MixRecipe, materialize_fn: Materialize
) -> DataFrame:
    leaves = materialize_fn(
        doc_sizes.groupBy(*HIERARCHY_LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    paths = [HIERARCHY_LEVELS[: depth + 1] for depth in range(len(HIERARCHY_LEVELS))]
    for path in paths:
        leaves = leaves.where(_node_weight(recipe, path) > 0)

    parents = None
    for path in paths:
        nodes = leaves.groupBy(*path).agg(F.sum("supply").alias("supply"))
        if parents is None:
            nodes = nodes.withColumn("budget", lit(total_budget).cast("long"))
        else:
            nodes = nodes.join(parents.drop("supply"), list(path[:-1]))
        parents = _split_parent_budget(nodes, path, recipe)
    return parents


def _split_parent_budget(
    nodes: DataFrame, path: tuple[str, ...], recipe: MixRecipe
) -> DataFrame:
    """Replace the parent's ``budget`` on each node with that node's share of it.

    Uses water-filling: siblings are ordered by capacity-to-weight ratio, those that saturate are
    allocated their full capacity, and the others split the remainder by weight. Rounding the
    running total makes the shares sum exactly. The windows contain one row per sibling, never
    individual documents.
    """
    sibling_window = Window.partitionBy(*path[:-1], "budget")
    saturation_order = sibling_window.orderBy(col("capacity") / col("weight"), path[-1])
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")

    remaining_budget = budget - F.sum(capacity).over(running_window)
    remaining_weight = F.sum(weight).over(sibling_window) - F.sum(weight).over(
        running_window
    )
    unsaturated_weight = when(col("is_dry"), 0).otherwise(weight)
    saturated_capacity = when(col("is_dry"), capacity).otherwise(0)
    share = "(rest * open_so_far) div open - (rest * (open_so_far - weight)) div open"
    return (
        nodes.withColumn("capacity", col("supply") * recipe.max_epochs)
        .withColumn("weight", _node_weight(recipe, path).cast("decimal(24, 0)"))
        .withColumn("is_dry", capacity * remaining_weight <= remaining_budget * weight)
        .withColumns(
            {
                "rest": budget - F.sum(saturated_capacity).over(sibling_window),
                "open": F.sum(unsaturated_weight).over(sibling_window),
                "open_so_far": F.sum(unsaturated_weight).over(running_window),
            }
        )
        .selectExpr(*path, "supply", f"if(is_dry, capacity, {share}) AS budget")
    )


def _build_epoch_plan(
    doc_sizes: DataFrame, recipe: MixRecipe, materialize_fn: Materialize
) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and ``cut``, the largest sampling key in its partial epoch."""
    epoch_exprs = ("budget div supply AS whole_epochs", "budget % supply AS wanted")
    plan = materialize_fn(
        _allocate_budgets(doc_sizes, recipe, materialize_fn).selectExpr(
            *HIERARCHY_LEVELS, *epoch_exprs
        )
    )
    cutoffs = plan.where("wanted > 0")
    matches_prefix = lit(True)
    for shift in _RADIX_SHIFTS:
        prefix = shiftright(_sampling_key(recipe), shift)
        candidates = skew_join(doc_sizes, cutoffs, HIERARCHY_LEVELS).where(
            matches_prefix
        )
        buckets = candidates.groupBy(
            *HIERARCHY_LEVELS, "whole_epochs", "wanted", prefix.alias("cut")
        )
        bucket_totals = buckets.agg(F.sum("n_tokens").alias("n_tokens"))
        cumulative_tokens = F.sum("n_tokens").over(
            Window.partitionBy(*HIERARCHY_LEVELS).orderBy("cut")
        )
        remaining = bucket_totals.withColumn(
            "wanted", col("wanted") - cumulative_tokens + col("n_tokens")
        )
        cutoffs = materialize_fn(
            remaining.where("wanted BETWEEN 1 AND n_tokens").drop("n_tokens")
        )
        matches_prefix = prefix == col("cut")
    return materialize(
        plan.drop("wanted").join(
            cutoffs.select(*HIERARCHY_LEVELS, "cut"), list(HIERARCHY_LEVELS), "left"
        )
    )


def _sampling_key(recipe: MixRecipe) -> Column:
    """Return the seeded hash that orders documents in their leaf's final, partial epoch."""
    return xxhash64(lit(recipe.seed).cast("long"), "whole_epochs", "identity")


def _node_weight(recipe: MixRecipe, path: tuple[str, ...]) -> Column:
    scaled_weights = {
        _PATH_SEPARATOR.join(node): round(weight * _WEIGHT_UNITS)
        for node, weight in recipe.weights.items()
        if len(node) == len(path)
    }
    default = round(recipe.default_weight * _WEIGHT_UNITS)
    return _lookup(scaled_weights, concat_ws(_PATH_SEPARATOR, *path), default)


def _lookup(
    mapping: Mapping[str, str | int], key: Column, default: str | int
) -> Column:
    if not mapping:
        return lit(default)
    map_literal = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(map_literal, key), lit(default))
