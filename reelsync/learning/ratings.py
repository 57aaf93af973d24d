"""Predict a film's rating from its genres, people and words.

Each feature is target encoded as an effect: the mean deviation of its training films from the
global mean rating, shrunk toward zero for rare features. The effects are stored as a table, so
the number of features is unbounded. A small linear regression then combines a film's mean effect
for each feature kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from reelsync.catalog import INDEXED_ROLES, Catalog
from reelsync.functions.analyzer import Analyzer, StopWords
from reelsync.functions.ids import unpack, unpack_ids
from reelsync.functions.sql import map_of
from reelsync.learning.holdout import TRAIN_TEST_SPLIT_EXPR
from reelsync.operators.analysis import FULL_TEXT_EXPR
from reelsync.operators.documents import GENRE_ROLE, get_film_members
from reelsync.operators.skew import HotKeys, skew_join, repartition_if_small
from reelsync.sinks.journal import Journal
from reelsync.sources.tables import read_catalog
from reelsync.workspace import materialize, run_concurrently, resolve_work_folder

_FEATURE_KINDS = (GENRE_ROLE, *INDEXED_ROLES, "word")
_EXPLODED_FEATURE_COLUMNS = ("_no", "kind", "explode(features) AS feature")

# Pseudo-count: each effect is smoothed as if this many average-rated films also had the feature.
_SHRINKAGE = 5


def extract_film_features(catalog: Catalog) -> DataFrame:
    """Return ``(id, kind, features)`` rows with arrays of each film's distinct features.

    Features are hashed, and ``kind`` is an index into ``_FEATURE_KINDS``. A very large cast is
    split across several rows.
    """
    films = repartition_if_small(catalog.films, "id")
    catalog = catalog.packed
    kind_to_index = map_of({kind: str(i) for i, kind in enumerate(_FEATURE_KINDS)})
    members = get_film_members(catalog).selectExpr(
        "film_work_id",
        f"{kind_to_index}[role] AS kind",
        f"xxhash64(role, {unpack('id')}) AS feature",
    )
    hot_keys = HotKeys.of(catalog.links, "film_work_id")
    salted = members.selectExpr(
        "*", f"pmod(feature, {hot_keys.slice_count()}) AS slice"
    )
    member_features = (
        salted.repartition("film_work_id", "slice")
        .groupBy("film_work_id", "slice", "kind")
        .agg(expr("collect_set(feature) AS features"))
        .selectExpr("film_work_id AS id", "kind", "features")
    )
    hashes = f"transform({Analyzer(StopWords()).distinct_terms(FULL_TEXT_EXPR)}, s -> xxhash64(s))"
    word_features = films.selectExpr(
        "id", f"{_FEATURE_KINDS.index('word')} AS kind", f"{hashes} AS features"
    )
    return unpack_ids(member_features, "id").unionByName(word_features)


@dataclass(frozen=True)
class RatingModel:
    """A linear regression over target-encoded features.

    ``effects`` holds each ``feature``'s training film count (``films``) and the sum of those
    films' deviations from the mean rating (``total``).
    """

    effects: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def train(cls, ratings: DataFrame, features: DataFrame) -> RatingModel:
        """Fit the model on ``(id, rating)`` rows. ``ratings`` must not be empty."""
        mean_rating = ratings.agg(avg("rating")).first()[0]
        ratings, keyed_features = _assign_surrogate_keys(
            ratings.select("id", "rating"), features, "rating"
        )
        deviations = keyed_features.selectExpr(
            *_EXPLODED_FEATURE_COLUMNS, f"rating - {mean_rating}d AS deviation"
        )
        effects = materialize(
            deviations.groupBy("feature").agg(
                expr("count(*) AS films"), expr("sum(deviation) AS total")
            )
        )
        # Exclude each film's own rating from its effects, or rare features would leak the target.
        leave_one_out_expr = f"(total - deviation) / (films - 1 + {_SHRINKAGE})"
        film_effects = skew_join(deviations, effects, "feature")
        regression = LinearRegression(
            labelCol="rating", solver="normal", regParam=1e-4, standardization=False
        )
        return cls(
            effects,
            regression.fit(
                materialize(
                    _with_mean_effects(ratings, film_effects, leave_one_out_expr)
                )
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        folder = Journal(spark, path).published_folder()
        regression = LinearRegressionModel.load(f"{folder}/regression")
        return cls(spark.read.parquet(f"{folder}/effects"), regression)

    def save(self, spark: SparkSession, path: str) -> None:
        with Journal(spark, path).publishing() as folder:
            run_concurrently(
                spark,
                lambda: self.effects.write.parquet(f"{folder}/effects"),
                lambda: self.regression.save(f"{folder}/regression"),
            )

    def estimate(self, films: DataFrame, features: DataFrame) -> DataFrame:
        """Add ``estimate``: each film's predicted rating, clamped to [0, 10]."""
        keyed_films, keyed_features = _assign_surrogate_keys(films, features)
        film_effects = skew_join(
            keyed_features.selectExpr(*_EXPLODED_FEATURE_COLUMNS),
            self.effects,
            "feature",
        )
        feature_vectors = _with_mean_effects(
            keyed_films, film_effects, f"total / (films + {_SHRINKAGE})"
        )
        predictions = self.regression.transform(feature_vectors)
        return predictions.selectExpr(
            *films.columns, "least(10d, greatest(0d, prediction)) AS estimate"
        )


def _assign_surrogate_keys(
    films: DataFrame, features: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the films and their features keyed by ``_no``, a numeric surrogate for the long id."""
    keyed_films = materialize(
        films.selectExpr("*", "monotonically_increasing_id() AS _no")
    )
    keyed_features = features.join(
        keyed_films.select("id", "_no", *extra_columns), "id"
    )
    return keyed_films, materialize(keyed_features.drop("id"))


def _with_mean_effects(
    films: DataFrame, film_effects: DataFrame, effect_expr: str
) -> DataFrame:
    """Add ``features``: a vector of the film's mean effect per feature kind, 0 for missing kinds."""
    mean_effects = film_effects.groupBy("_no").agg(
        *(
            expr(f"avg(if(kind = {i}, {effect_expr}, NULL)) {kind}_effect")
            for i, kind in enumerate(_FEATURE_KINDS)
        )
    )
    effect_array = expr(
        f"array({', '.join(f'coalesce({kind}_effect, 0)' for kind in _FEATURE_KINDS)})"
    )
    return films.join(mean_effects, "_no", "left").select(
        *films.columns, array_to_vector(effect_array).alias("features")
    )


def estimate_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save the rating model, and predict a rating for every film."""
    catalog = read_catalog(spark, data_dir)
    split_expr = (
        f"if(rating BETWEEN 0 AND 10, {TRAIN_TEST_SPLIT_EXPR}, 'unrated') AS split"
    )
    films = catalog.films.selectExpr("id", split_expr, "rating")
    train_films = films.where("split = 'train'")
    if train_films.isEmpty():
        return films.selectExpr("*", "double(NULL) AS estimate")
    features = materialize(extract_film_features(catalog))
    model = RatingModel.train(train_films, features)
    model.save(spark, f"{resolve_work_folder(spark, work_dir)}/rating_model")
    return model.estimate(films, features)
