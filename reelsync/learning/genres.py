"""Predict a film's genre from its title and description.

The model is complement naive Bayes over stemmed words (Rennie et al., "Tackling the poor
assumptions of naive Bayes text classifiers", 2003), which trains in one aggregation and is robust
to class imbalance. It is stored as a table with one row per word, so the vocabulary does not have
to fit on a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelsync.catalog import GENRES
from reelsync.functions.analyzer import Analyzer, StopWords
from reelsync.learning.holdout import TRAIN_TEST_SPLIT_EXPR
from reelsync.operators.analysis import FULL_TEXT_EXPR
from reelsync.operators.links import get_valid_links
from reelsync.operators.skew import skew_join, repartition_if_small
from reelsync.sinks.journal import Journal
from reelsync.sources.tables import read_catalog
from reelsync.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_work_folder,
)

_SMOOTHING = 3


def with_words(films: DataFrame) -> DataFrame:
    """Add the ``words`` feature column: the distinct stems of the title and description."""
    stems = Analyzer(StopWords()).distinct_terms(FULL_TEXT_EXPR)
    # Add an empty token to every film. It acts as the class prior for films without text.
    return films.selectExpr("*", f"array_union({stems}, array('')) AS words")


@dataclass(frozen=True)
class GenreModel:
    """Complement naive Bayes weights for each word and genre.

    A weight is the word's negative log-likelihood outside the genre, up to a per-word constant.
    It equals the genre's ``base``, plus a ``boost`` if the word occurs in the genre.
    """

    words: DataFrame  # (word, boosts), where boosts is an array of (label, boost)
    genres: DataFrame  # (label, base)

    @classmethod
    def train(cls, examples: DataFrame) -> GenreModel:
        """Fit the model on ``(words, label)`` rows, one per film and label."""
        occurrences = examples.selectExpr("label", "explode(words) AS word")
        counts = materialize(occurrences.groupBy("word", "label").count())
        counts_by_word = counts.groupBy("word").agg(
            expr("sum(count) AS total"),
            expr("collect_list(struct(label, count)) AS counts"),
        )
        boost_expr = (
            f"ln((total + {_SMOOTHING}) / (total - own.count + {_SMOOTHING})) AS boost"
        )
        boosts_expr = f"transform(counts, own -> struct(own.label AS label, {boost_expr})) AS boosts"
        words, metrics = materialize_with_metrics(
            counts_by_word.selectExpr("word", "total", boosts_expr),
            expr(f"coalesce(sum(total + {_SMOOTHING}), 0) AS mass"),
        )
        genres = counts.groupBy("label").agg(
            expr(f"ln({metrics['mass']} - sum(count)) AS base")
        )
        return cls(words.drop("total"), materialize(genres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreModel:
        folder = Journal(spark, path).published_folder()
        return cls(
            spark.read.parquet(f"{folder}/words"),
            spark.read.parquet(f"{folder}/genres"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        with Journal(spark, path).publishing() as folder:
            self.words.write.parquet(f"{folder}/words")
            self.genres.write.parquet(f"{folder}/genres")

    def suggest(self, films: DataFrame) -> DataFrame:
        """Add the predicted ``genre_id`` and its ``confidence`` to films with a ``words`` column.

        Both are null if the training set was empty.
        """
        # Use numeric surrogate keys, since film and genre ids would be repeated for every word.
        keyed_films = materialize(
            films.selectExpr("*", "monotonically_increasing_id() AS _no")
        )
        word_boosts = self.words.selectExpr(
            "word",
            "transform(boosts, own -> xxhash64(own.label)) AS code",
            "boosts.boost AS boost",
        )
        matched = skew_join(
            keyed_films.selectExpr("_no", "explode(words) AS word"), word_boosts, "word"
        )
        # Shuffle the arrays intact and explode them only in the task that aggregates each film.
        exploded = matched.repartition("_no").selectExpr(
            "_no", "posexplode(arrays_zip(code, boost))"
        )
        boost_sums = exploded.groupBy("_no", "col.code").agg(
            expr("sum(col.boost) AS boost"), expr("count_if(pos = 0) AS lists")
        )
        genres = self.genres.selectExpr("*", "xxhash64(label) AS code")
        score_expr = (
            "round(sum(lists) OVER (PARTITION BY _no) * base + boost, 9) AS score"
        )
        scores = skew_join(boost_sums, genres, "code").selectExpr(
            "_no", "label", score_expr
        )
        score_gaps = scores.selectExpr(
            "*", "max(score) OVER (PARTITION BY _no) - score AS shortfall"
        )
        predictions = score_gaps.groupBy("_no").agg(
            expr("min(if(shortfall = 0, label, NULL)) AS genre_id"),
            expr("1 / sum(exp(-shortfall)) AS confidence"),
        )
        return keyed_films.join(predictions, "_no", "left").drop("_no")


def suggest_genres(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save the genre model, and predict a genre for every film."""
    catalog = read_catalog(spark, data_dir)
    labels = (
        get_valid_links(catalog, GENRES)
        .groupBy(expr("film_work_id AS id"))
        .agg(expr("collect_set(genre_id) AS labels"))
    )
    films_with_labels = with_words(repartition_if_small(catalog.films, "id")).join(
        labels, "id", "left"
    )
    split_expr = f"if(labels IS NULL, 'unlabelled', {TRAIN_TEST_SPLIT_EXPR}) AS split"
    films = materialize(
        films_with_labels.selectExpr("id", "words", "labels", split_expr)
    )

    examples = films.where("split = 'train'").selectExpr(
        "words", "explode(labels) AS label"
    )
    model = GenreModel.train(examples)
    model.save(spark, f"{resolve_work_folder(spark, work_dir)}/genre_model")
    return model.suggest(films).select("id", "split", "genre_id", "confidence")
