"""Identify languages with interpolated Kneser-Ney character models.

Each language has a model of the next character given the previous few (Chen and Goodman, "An
empirical study of smoothing techniques for language modeling", 1998). The predicted language is
the one with the lowest cross-entropy in bits per character. The prediction is rejected if that
cross-entropy is higher than on nearly all held-out texts of the same language.

Text is normalised to lower-case letters and marks; every run of other characters becomes one space.
Spark counts the n-grams of all training texts and computes the smoothed weights without pruning.
The most frequent contexts, up to a size limit, are sent to every task as sorted hash arrays, so
nearly all characters are scored map-side. The remaining characters are scored with a join against
the full weights table, so the size limit does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from math import inf, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    log2,
    map_from_arrays,
    md5,
    percentile_approx,
    pmod,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from reelsync.llm.corpus import limit_text_batch_size
from reelsync.llm.texts import (
    SPACE,
    Chunk,
    chunks,
    hash_rows,
    run_offsets,
    normalize_whitespace,
)
from reelsync.operators.skew import HotKeys, skew_join
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    eager_shuffle_cleanup,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# In every language, unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16
# One in this many training texts is held out from the models used for calibration.
_CALIBRATION_FOLDS = 10
_TEMPERATURES = (1, 2, 4, 8, 16, 32, 64, 128, 256, 1024, 4096)
# Above roughly this length, cross-entropy varies more with topic than with sampling noise.
_STABLE_LENGTH_CHARS = 200

_COSTS_SCHEMA = "digest binary, gram string, count long, bits array<double>"
_LANGUAGE_SCHEMA = (
    "struct<lang:string,confidence:double,cross_entropy:double,accepted:boolean>"
)


@dataclass(frozen=True)
class HashArray:
    """A map from 64-bit hashes to numbers, backed by sorted arrays and binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class InMemoryModels:
    """The subset of each language model cached in tasks. A context is never partially cached.

    ``weights`` holds each n-gram's discounted probability given its context, and ``spent`` the sum
    of those probabilities per context. The remaining mass backs off to the shorter context:
    ``P(c | h) = weights[hc] + (1 - spent[h]) * P(c | h without its first character)``.
    """

    order: int
    weights: list[HashArray]
    spent: list[HashArray]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of the last code point in each row, for each language.

        The result is NaN where the row's context is not cached.
        """
        if not grams.shape[1]:
            return np.full((len(self.weights), len(grams)), 1 / _ALPHABET_SIZE)
        hashes, first_idx, inverse, _ = np.unique_all(hash_rows(grams))
        # Binary search is several times faster when the lookup keys are sorted.
        contexts, context_idx = np.unique_inverse(hash_rows(grams[first_idx, :-1]))
        context_mass = np.array([lang_mass.get(contexts) for lang_mass in self.spent])
        backoff = np.where(context_mass.any(axis=0), 1 - context_mass, np.nan)
        probs = self.probabilities(grams[first_idx, 1:]) * backoff.take(
            context_idx, axis=1
        )
        for lang_probs, lang_weights in zip(probs, self.weights):
            lang_probs += lang_weights.get(hashes)
        return probs.take(inverse, axis=1)

    def costs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score ``(digest, text)`` batches and yield rows matching ``_COSTS_SCHEMA``.

        Each text yields one row with a null gram, holding its character ``count`` and the total
        ``bits`` of the characters whose context is cached. Additional rows hold the n-gram counts
        for the cache misses.
        """
        for batch in batches:
            bits = np.zeros((len(batch), len(self.weights)))
            sizes = np.zeros(len(batch), np.int64)
            for chunk in chunks(batch["text"]):
                grams, gram_ids, lengths = _grams(chunk, self.order)
                gram_bits = -np.log2(self.probabilities(grams))
                rows = chunk.rows[lengths > 0]
                starts = run_offsets(lengths)[lengths > 0]
                np.add.at(sizes, chunk.rows, lengths)
                for lang_bits, cached_bits in zip(bits.T, np.nan_to_num(gram_bits)):
                    np.add.at(
                        lang_bits,
                        rows,
                        np.add.reduceat(cached_bits.take(gram_ids), starts),
                    )

                miss_positions = np.flatnonzero(np.isnan(gram_bits[0]).take(gram_ids))
                miss_rows = rows[np.searchsorted(starts, miss_positions, "right") - 1]
                pairs, counts = np.unique_counts(
                    miss_rows << 32 | gram_ids[miss_positions]
                )
                uncached = _ngrams_to_strings(grams[pairs & 0xFFFFFFFF])
                yield _build_cost_batch(
                    batch["digest"].take(pairs >> 32), counts, grams=uncached
                )
            yield _build_cost_batch(batch["digest"], sizes, bits=pa.array(list(bits)))


@dataclass(frozen=True)
class CharacterModels:
    """Models for all languages: a ``(lang, gram, weight)`` table and its in-memory subset."""

    languages: list[str]
    weights: DataFrame
    held: InMemoryModels

    def measure(
        self, df: DataFrame, materialize_fn: Materialize = materialize
    ) -> DataFrame:
        """Return each input ``row`` as a struct, with its text's ``size`` in characters and its
        ``entropies`` in bits per character for each language. Text with no letters has size 0.
        """
        spark, text = df.sparkSession, col("text")
        digest = unhex(md5(coalesce(text, lit("")))).alias("digest")
        texts = df.select(digest, when(text.rlike(_LETTER_PATTERN), text).alias("text"))
        with ScratchSpace(spark, "zstd") as scratch, eager_shuffle_cleanup(spark):
            with limit_text_batch_size(spark):
                costs = scratch.materialize(
                    texts.mapInArrow(self.held.costs, _COSTS_SCHEMA)
                )
            hits = costs.where("gram IS NULL").selectExpr(
                "digest", "count AS size", "bits"
            )
            misses = self._priced(
                costs.where("gram IS NOT NULL").drop("bits"), scratch.materialize
            )
            # Duplicate texts scale both sums equally, so the ratio is unaffected.
            entropies = (
                try_divide(F.sum(col("bits")[lang_idx]), F.sum("size"))
                for lang_idx in range(len(self.languages))
            )
            by_text = hits.unionByName(misses, allowMissingColumns=True).groupBy(
                "digest"
            )
            scores = by_text.agg(
                F.max("size").alias("size"), array(*entropies).alias("entropies")
            )
            keyed = df.select(digest, struct("*").alias("row"))
            return skew_join(
                keyed, materialize_fn(scores), "digest", "left", keys_from=hits
            ).drop("digest")

    def _priced(self, counts: DataFrame, materialize_fn: Materialize) -> DataFrame:
        """Score each ``(digest, gram, count)`` row as ``(digest, bits)`` using the weights table.

        The formula from ``InMemoryModels`` is applied in steps: step ``2n`` multiplies by the
        backoff weight of an n-gram's context, and step ``2n + 1`` adds the n-gram's weight.
        """
        steps = f"explode(sequence(2, {2 * self.held.order + 1})) AS step"
        lookups = materialize_fn(counts.select("gram").distinct()).selectExpr(
            "gram", steps
        )
        lookups = lookups.selectExpr(
            "*", "left(right(gram, step div 2), (step - 1) div 2) AS part"
        )
        # If this set of hashes is small enough, the semi join filters the weights map-side.
        lookup_hashes = materialize_fn(
            lookups.selectExpr("xxhash64(step, part) AS wanted").distinct()
        )
        terms = self.weights.selectExpr(
            "lang",
            "stack(2, 2 * length(gram), left(gram, length(gram) - 1), 2 * length(gram) + 1, gram)"
            " AS (step, part)",
            "weight",
        )
        terms = terms.join(
            lookup_hashes, expr("xxhash64(step, part) = wanted"), "left_semi"
        )
        terms = terms.groupBy("step", "part", "lang").agg(
            F.sum("weight").alias("weight")
        )
        sorted_terms = expr(
            "sort_array(collect_list(struct(step, lang, weight))) AS terms"
        )
        gram_terms = (
            _merge_join(lookups, terms, ["step", "part"])
            .groupBy("gram")
            .agg(sorted_terms)
        )

        def apply_term(probability: Column, term: Column) -> Column:
            backoff_prob = (1 - term.weight) * probability
            return when(term.step % 2 == 0, backoff_prob).otherwise(
                probability + term.weight
            )

        def compute_bits(lang: Column) -> Column:
            lang_terms = F.filter("terms", lambda term: term.lang == lang)
            return -log2(aggregate(lang_terms, lit(1 / _ALPHABET_SIZE), apply_term))

        gram_bits = gram_terms.select(
            "gram", transform(lit(self.languages), compute_bits).alias("prices")
        )
        scored = _merge_join(counts, materialize_fn(gram_bits), ["gram"])
        return scored.selectExpr(
            "digest", "transform(prices, price -> price * count) AS bits"
        )


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters fitted on held-out texts. The defaults reject nothing.

    ``temperature`` scales the posterior over the languages. ``usual_bits`` is each language's
    median cross-entropy, and ``max_excess`` is the largest length-normalised excess over that
    median at which a text is still accepted.
    """

    temperature: float = 1.0
    usual_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = inf


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier, as returned by ``train_language_identifier``."""

    models: CharacterModels
    calibration: Calibration

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``language`` struct column with these fields:

        - ``lang``: the language with the lowest cross-entropy; ties are broken alphabetically.
        - ``confidence``: its calibrated probability among the trained languages.
        - ``cross_entropy``: its bits per character.
        - ``accepted``: false if the text is probably in none of the trained languages.

        Text that is null or has no letters is labelled ``und``, with confidence 0, null
        cross-entropy and ``accepted`` false, as is all text if no language was trained. The result
        depends only on ``text``, which is never truncated, so duplicate rows get identical results.
        Empty input produces empty output.
        """
        languages = self.models.languages
        calibration = self.calibration
        undetermined = struct(*map(lit, (UNDETERMINED, 0.0, None, False))).cast(
            _LANGUAGE_SCHEMA
        )
        if not languages:
            return docs.withColumn("language", undetermined)

        min_entropy = array_min("entropies")
        size = col("size")
        best_idx = array_position("entropies", min_entropy).cast("int") - 1
        median_bits = lit([calibration.usual_bits.get(lang, inf) for lang in languages])
        is_accepted = (
            _excess_cross_entropy(min_entropy, median_bits[best_idx], size)
            <= calibration.max_excess
        )
        confidence = 1 / _total_relative_likelihood(calibration.temperature)
        prediction = struct(
            lit(languages)[best_idx], confidence, min_entropy, is_accepted
        ).cast(_LANGUAGE_SCHEMA)
        row = col("row").withField(
            "language", when(size > 0, prediction).otherwise(undetermined)
        )
        return self.models.measure(docs).select(row.alias("row")).select("row.*")


def train_language_identifier(
    labelled_df: DataFrame,
    order: int = 5,
    false_rejection_rate: float = 0.01,
    held_ngrams: int = 1_000_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    About ``false_rejection_rate`` of the texts in a trained language will be rejected. Each process
    caches at most ``held_ngrams`` n-grams, which affects speed but not results. Rows are not
    deduplicated. If there are no valid rows, the returned identifier has no languages.
    """
    valid_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    is_holdout = pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0
    texts = valid_df.select(
        col("lang").cast("string"), is_holdout.alias("held_back"), "text"
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order),
        "lang string, held_back boolean, gram string, count long",
    )
    totals = partial_counts.groupBy("lang", "gram").agg(
        expr("sum(count) AS count"),
        expr("sum(if(held_back, 0, count)) AS count_in_trial"),
    )
    spark = labelled_df.sparkSession
    with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
        materialize_fn = scratch.materialize
        with limit_text_batch_size(spark):
            counts = materialize_fn(totals)
        train_counts = counts.selectExpr(
            "lang", "gram", "count_in_trial AS count"
        ).where("count > 0")
        trial_models = _build_character_models(
            materialize_fn(_smooth_counts(train_counts, order, materialize_fn)),
            order,
            held_ngrams,
        )
        calibration = _calibrate(
            trial_models, texts.where("held_back"), false_rejection_rate, materialize_fn
        )
        weights = materialize(
            _smooth_counts(counts.drop("count_in_trial"), order, materialize_fn)
        )
    return LanguageIdentifier(
        _build_character_models(weights, order, held_ngrams), calibration
    )


def _grams(chunk: Chunk, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the ID of the one ending at each character, and segment lengths.

    Each segment of the chunk is left-padded with spaces, so a full-order n-gram ends at every
    character.
    """
    code_points, lengths = normalize_whitespace(chunk.folded("LM"), chunk.starts)
    padded = np.insert(code_points, np.repeat(run_offsets(lengths), order), SPACE)
    windows = sliding_window_view(padded, order)
    window_idx = np.arange(len(code_points)) + np.repeat(
        np.arange(len(lengths)) * order + 1, lengths
    )
    gram_ids, unique_hashes = pd.factorize(
        hash_rows(windows).take(window_idx), size_hint=2**16
    )
    unique_window_idx = np.empty(len(unique_hashes), np.int64)
    unique_window_idx[gram_ids] = window_idx
    return windows[unique_window_idx], gram_ids, lengths


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.select(["lang", "held_back"])
        for rows in labels.to_pandas().groupby(labels.column_names).indices.values():
            for chunk in chunks(batch["text"].take(rows)):
                grams, gram_ids, _ = _grams(chunk, order)
                gram_labels = labels.take(np.full(len(grams), rows[0]))
                counts = pa.array(np.bincount(gram_ids))
                yield gram_labels.append_column(
                    "gram", _ngrams_to_strings(grams)
                ).append_column("count", counts)


def _ngrams_to_strings(grams: np.ndarray) -> pa.Array:
    return pa.array(grams.view(f"U{grams.shape[1]}").ravel(), pa.string())


def _build_cost_batch(
    digests: pa.Array,
    counts: np.ndarray,
    grams: pa.Array | None = None,
    bits: pa.Array | None = None,
) -> pa.RecordBatch:
    grams = grams or pa.nulls(len(counts), pa.string())
    bits = bits or pa.nulls(len(counts), pa.list_(pa.float64()))
    return pa.record_batch(
        {"digest": digests, "gram": grams, "count": counts, "bits": bits}
    )


def _merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a sort-merge join that splits hot keys.

    N-grams are far larger in memory than on disk, so they are never broadcast.
    """
    return HotKeys.of(left, on).join(left, right.hint("merge"))


def _smooth_counts(
    counts: DataFrame, order: int, materialize_fn: Materialize
) -> DataFrame:
    """Smooth highest-order ``(lang, gram, count)`` rows into ``(lang, gram, weight, level)`` rows
    for all orders. ``level`` is the log-scale bucket of the context's count across all languages.
    """
    # Lower orders use continuation counts: the number of distinct preceding characters.
    suffix_expr = (
        f"explode(transform(sequence(1, {order}), size -> right(gram, size))) AS gram"
    )
    suffixes = counts.selectExpr("lang", suffix_expr, "count").where("length(gram) > 1")
    suffixes = suffixes.groupBy("lang", "gram").agg(expr("sum(count) AS seen"))
    continuations = suffixes.groupBy("lang", expr("substring(gram, 2) AS gram")).agg(
        expr("count(*) AS count"), expr("sum(seen) AS seen")
    )
    grams = counts.withColumn("seen", col("count")).unionByName(continuations)
    grams = materialize_fn(grams.withColumn("size", length("gram")))

    n1 = "count_if(count = 1)"
    n2 = "count_if(count = 2)"
    discount = expr(f"({n1} + 1) / ({n1} + 2 * {n2} + 2) AS discount")
    discounts = materialize_fn(grams.groupBy("lang", "size").agg(discount))
    with_discount = skew_join(grams, discounts, ["lang", "size"])
    by_context = with_discount.selectExpr(
        "*", "left(gram, size - 1) AS context"
    ).repartition("context")
    return by_context.selectExpr(
        "lang",
        "gram",
        "(count - discount) / sum(count) OVER (PARTITION BY context, lang) AS weight",
        "floor(16 * log2(sum(seen) OVER (PARTITION BY context))) AS level",
    )


def _build_character_models(
    weights: DataFrame, order: int, held_ngrams: int
) -> CharacterModels:
    """Build the models, caching the highest levels of ``weights`` that fit in ``held_ngrams``."""
    levels = weights.groupBy("level").agg(count("*"), collect_set("lang")).collect()
    languages = sorted({lang for _, _, level_langs in levels for lang in level_langs})
    is_cached, capacity = lit(False), held_ngrams
    for level, size, _ in sorted(levels, reverse=True):
        if (capacity := capacity - size) >= 0:
            is_cached = col("level") >= level
    table = weights.where(is_cached).drop("level").toArrow()
    cache = InMemoryModels(order, [], [])
    for lang in languages:
        lang_table = table.filter(pc.field("lang") == lang)
        # Leading zeros leave a hash unchanged, so n-grams of all orders share one matrix.
        padded = (
            pc.utf8_lpad(lang_table["gram"], order, "\0").to_numpy().astype(f"U{order}")
        )
        grams = padded.view(np.uint32).reshape(-1, order)
        gram_weights = lang_table["weight"].to_numpy()
        cache.weights.append(HashArray.summing(hash_rows(grams), gram_weights))
        cache.spent.append(HashArray.summing(hash_rows(grams[:, :-1]), gram_weights))
    return CharacterModels(languages, weights, cache)


def _calibrate(
    models: CharacterModels,
    holdout_df: DataFrame,
    false_rejection_rate: float,
    materialize_fn: Materialize,
) -> Calibration:
    if not models.languages:
        return Calibration()
    scored = models.measure(
        holdout_df.where(col("lang").isin(models.languages)), materialize_fn
    )
    label_idx = array_position(lit(models.languages), col("row.lang")).cast("int") - 1
    bits = col("entropies")[label_idx].alias("bits")
    scored = materialize_fn(scored.select("row.lang", "size", "entropies", bits)).where(
        "size > 0"
    )
    log_likelihood_gap = (col("bits") - array_min("entropies")) * col("size") * log(2)
    losses = (
        log_likelihood_gap / t + F.log(_total_relative_likelihood(t))
        for t in _TEMPERATURES
    )
    by_language = scored.groupBy("lang").agg(
        percentile_approx("bits", 0.5), array(*map(F.sum, losses)), count("*")
    )
    if not (summary := by_language.collect()):
        return Calibration()
    languages, medians, loss_sums, counts = map(list, zip(*summary))
    temperature = _TEMPERATURES[np.sum(loss_sums, axis=0).argmin()]
    # Conformal quantile. If there are too few texts to guarantee the rate, reject nothing.
    quantile = (1 - false_rejection_rate) * (sum(counts) + 1) / sum(counts)
    if quantile > 1:
        return Calibration(temperature)
    median_bits = map_from_arrays(lit(languages), lit(medians))[col("lang")]
    threshold_df = scored.agg(
        percentile_approx(
            _excess_cross_entropy(col("bits"), median_bits, col("size")), quantile
        )
    )
    return Calibration(
        temperature, dict(zip(languages, medians)), threshold_df.first()[0]
    )


def _total_relative_likelihood(temperature: float) -> Column:
    """Sum a text's temperature-scaled likelihoods over all languages, relative to the highest."""
    min_entropy = array_min("entropies")
    scale = col("size") / temperature
    likelihoods = transform(
        "entropies", lambda bits: F.pow(2.0, (min_entropy - bits) * scale)
    )
    return aggregate(likelihoods, lit(0.0), lambda acc, x: acc + x)


def _excess_cross_entropy(bits: Column, median_bits: Column, size: Column) -> Column:
    """Return the excess over the median, normalised for the higher variance of short texts."""
    return (bits - median_bits) / (1 / size + 1 / _STABLE_LENGTH_CHARS) ** 0.5
