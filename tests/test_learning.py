import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelsync.learning.genres import GenreModel, suggest_genres, with_words
from reelsync.learning.ratings import (
    RatingModel,
    estimate_ratings,
    extract_film_features,
)
from reelsync.sources.tables import read_catalog
from tests.support.compare import assert_same_rows
from tests.support.data import TableFolder, create_df
from tests.support.odd_tables import generate_edge_case_tables


def is_holdout(film_id):
    return film_id is not None and film_id[-1] in "012"


def test_genre_suggestions_beat_majority_class_baseline(spark, sample, work_dir):
    genres = {genre.id for genre in sample.rows("genre")}
    labels = defaultdict(set)
    for film, genre in sample.rows("genre_film_work"):
        labels[film] |= {genre} & genres
    predictions_df = suggest_genres(spark, sample.path, work_dir)
    rows = predictions_df.collect()

    assert sorted(row.id for row in rows) == sorted(
        film.id for film in sample.rows("film_work")
    )
    for row in rows:
        expected_split = "test" if is_holdout(row.id) else "train"
        assert row.split == (expected_split if labels[row.id] else "unlabelled")
        assert 0 <= row.confidence <= 1
    train_counts = Counter(
        genre for row in rows if row.split == "train" for genre in labels[row.id]
    )
    test_rows = [row for row in rows if row.split == "test"]
    baseline = np.mean(
        [max(train_counts, key=train_counts.get) in labels[row.id] for row in test_rows]
    )
    assert {row.genre_id for row in rows} <= train_counts.keys()
    assert (
        np.mean([row.genre_id in labels[row.id] for row in test_rows]) > baseline + 0.2
    )

    loaded_model = GenreModel.load(spark, f"{work_dir}/genre_model")
    rescored_df = loaded_model.suggest(
        with_words(read_catalog(spark, sample.path).films)
    )
    assert_same_rows(
        rescored_df.select("id", "genre_id"), predictions_df.select("id", "genre_id")
    )


def test_rare_word_determines_prediction_in_large_vocabulary(spark):
    common_df = spark.range(6000).selectExpr(
        "array_append(transform(sequence(0, 99), n -> string(id div 2 * 100 + n)), '') AS words",
        "if(id % 2 = 0, 'drama', 'western') AS label",
    )
    rare_df = create_df(
        spark, words=[["", "tears"], ["", "lasso"]], label=["drama", "western"]
    )
    model = GenreModel.train(common_df.union(rare_df))
    assert model.words.count() == 300_003
    predictions = model.suggest(rare_df.withColumnRenamed("label", "id")).collect()
    assert all(row.genre_id == row.id and row.confidence > 0.5 for row in predictions)


def test_rating_estimates_beat_mean_baseline(spark, sample, work_dir):
    predictions_df = estimate_ratings(spark, sample.path, work_dir)
    rows = predictions_df.collect()

    ratings = sample.sql("SELECT id, rating FROM film_work")
    assert_same_rows(predictions_df.select("id", "rating"), ratings)
    for row in rows:
        expected_split = "test" if is_holdout(row.id) else "train"
        is_rated = row.rating is not None and 0 <= row.rating <= 10
        assert row.split == (expected_split if is_rated else "unrated")
        assert 0 <= row.estimate <= 10
    train_mean = np.mean([row.rating for row in rows if row.split == "train"])
    y_true, y_pred = np.array([row[2:] for row in rows if row.split == "test"]).T
    assert np.linalg.norm(y_true - y_pred) < 0.9 * np.linalg.norm(y_true - train_mean)

    catalog = read_catalog(spark, sample.path)
    loaded_model = RatingModel.load(spark, f"{work_dir}/rating_model")
    rescored_df = loaded_model.estimate(catalog.films, extract_film_features(catalog))
    assert_same_rows(
        rescored_df.select("id", "estimate"), predictions_df.select("id", "estimate")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "table", "alter"),
    [
        (suggest_genres, "genre_film_work", lambda link: (link[0], "g9")),
        (estimate_ratings, "film_work", lambda film: (*film[:3], 1.0, film[4])),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd, tmp_path, job, table, alter
):
    tables = generate_edge_case_tables()
    tables[table] = [alter(row) if is_holdout(row[0]) else row for row in tables[table]]
    altered_data = TableFolder.create(tmp_path, **tables)
    assert_same_rows(
        *(job(spark, data.path).drop("split", "rating") for data in (odd, altered_data))
    )


@pytest.mark.parametrize(
    ("film", "suggestion", "estimate"),
    [("f0", (None, None), None), ("f9", ("g", 1.0), 4.0)],
)
def test_handles_single_labelled_film_without_text(
    spark, tmp_path, film, suggestion, estimate
):
    data = TableFolder.create(
        tmp_path,
        film_work=[(film, None, None, 4.0, None), ("new", "Unseen", None, None, None)],
        genre=[("g", "Drama", None)],
        genre_film_work=[(film, "g")],
    )
    assert_same_rows(
        suggest_genres(spark, data.path).drop("id", "split"), [suggestion] * 2
    )
    assert_same_rows(
        estimate_ratings(spark, data.path).select("estimate"), [(estimate,)] * 2
    )
