"""Sentence-level toxicity scoring, trained on document-level labels.

A document is a bag of sentences and is toxic if any sentence is: multiple-instance learning with a
noisy-or, ``P(document) = 1 - (1 - leak) * product(1 - P(sentence))`` (Viola, Platt and Zhang,
"Multiple instance boosting for object detection", 2005). Sentence probabilities come from a
logistic model over words and their prefixes, so inflected forms share features. Weights are
non-negative, and a sentence with no weighted features has probability 0, so clean text neither
lowers nor raises a document's score. The leak term accounts for labels that no sentence explains.

The model is trained on a bounded sample. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from reelsync.llm.corpus import KEY_COLUMNS, key_columns
from reelsync.llm.texts import (
    GOLDEN_RATIO_64,
    NEWLINE,
    SPACE,
    Chunk,
    chunks,
    mix_hashes,
    run_starts,
)
from reelsync.workspace import ScratchSpace

THRESHOLD = 0.7

# Chunks are sized so that their hashes fit in the CPU cache.
_CHUNK_CHARS = 2**17
_FEATURE_BITS = 22
# Sentinel index for a missing word feature. Its weight is always 0.
_ABSENT_FEATURE = 2**_FEATURE_BITS
_PREFIX_LENGTHS = range(3, 9)
_SENTENCE_TERMINATORS = np.array([ord(char) for char in ".!?…。！？"], np.uint32)
# Long sentences are scored in segments of this many words, so weak signals cannot accumulate.
_SENTENCE_WORDS = 50

# Feature selection thresholds: minimum number of toxic texts containing the feature, minimum
# precision, and minimum G-test statistic (a significance level of about 1%).
_LEAST_TOXIC_TEXTS = 2
_LEAST_PRECISION = 0.4
_LEAST_G_STATISTIC = 7.0
_BIAS = -4.0
_STEPS, _STEP_SIZE, _START_LEAK = 300, 0.15, -6.0

_SENTENCE_SCHEMA = "struct<start:long,end:long,score:double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: hashed ``features``, their non-zero ``weights``, and the ``leak`` logit."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add a ``toxicity`` struct column, replacing any existing column with that name.

        ``score`` is the probability that the text is toxic. ``sentences`` lists flagged sentences
        as ``(start, end, score)``, with zero-based, end-exclusive code point offsets. A sentence is
        flagged if it reaches ``sentence_threshold``. If the text reaches the threshold but no
        sentence does, the highest-scoring sentence is flagged.

        Null, empty and wordless texts score the leak probability and have no flagged sentences.
        Only ``text`` is read, without truncation, so duplicate rows get identical results. Empty
        input produces an empty result.
        """
        return docs.withColumn("toxicity", self._judge(sentence_threshold))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(self._judge(threshold)["score"] < threshold)

    def _judge(self, sentence_threshold: float) -> Column:
        @arrow_udf(f"struct<score:double,sentences:array<{_SENTENCE_SCHEMA}>>")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return self._score(texts, sentence_threshold)

        return score_toxicity("text")

    def _score(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        weight_lookup = np.zeros(_ABSENT_FEATURE + 1, np.float32)
        weight_lookup[self.features] = self.weights
        doc_hazards = np.full(len(texts), _softplus(self.leak))
        max_scores = np.zeros(len(texts))
        candidates = [(*[np.zeros(0, np.int64)] * 3, np.zeros(0))]
        for sentences in map(_Sentences.of, chunks(texts, _CHUNK_CHARS)):
            word_weights = weight_lookup.take(sentences.features).sum(axis=0)
            sentence_hazards = _hazard(np.bincount(sentences.of_word, word_weights))
            np.add.at(doc_hazards, sentences.rows, sentence_hazards)
            np.maximum.at(
                max_scores, sentences.rows, scores := -np.expm1(-sentence_hazards)
            )
            columns = (sentences.rows, sentences.starts, sentences.ends, scores)
            candidates.append([column[sentence_hazards > 0] for column in columns])

        doc_scores = -np.expm1(-doc_hazards)
        rows, starts, ends, scores = map(np.concatenate, zip(*candidates))
        is_flagged = (doc_scores[rows] >= threshold) & (
            scores >= np.minimum(threshold, max_scores[rows])
        )
        flagged = pa.record_batch(
            {"start": starts, "end": ends, "score": scores}
        ).filter(is_flagged)
        offsets = np.searchsorted(rows[is_flagged], np.arange(len(texts) + 1))
        flagged_by_doc = pa.ListArray.from_arrays(offsets, flagged.to_struct_array())
        return pa.record_batch(
            {"score": doc_scores, "sentences": flagged_by_doc}
        ).to_struct_array()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_chars: int = 24_000_000,
    l1_penalty: float = 2.0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels (doc_id, toxic)``.

    The sample contains at most ``max_documents`` complete texts and ``max_chars`` characters, with
    half of each limit per class. It is drawn by text hash and reweighted to the true class sizes.
    ``l1_penalty`` applies to a feature at the significance threshold and decays with the square of
    the G statistic, which stops spuriously correlated words from fitting label noise.

    Null ids, null labels and null or empty texts are ignored. Identical texts are deduplicated and
    treated as toxic if any of their labels is. With no toxic examples, every text scores about 0.
    """
    texts, is_toxic, sample_weights = _sample_training_data(
        docs, labels, max_documents // 2, max_chars // 2
    )
    features, g_statistics = _select_toxic_features(texts, is_toxic, sample_weights)
    penalties = l1_penalty * (_LEAST_G_STATISTIC / g_statistics) ** 2
    weights, leak = _SentenceFeatureMatrix.of(texts, features).fit(
        is_toxic, sample_weights, penalties
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


@dataclass(frozen=True)
class _Sentences:
    """The sentences in a chunk, delimited by terminal punctuation or newlines."""

    features: np.ndarray  # feature hashes, one column per word
    of_word: np.ndarray  # sentence index of each word
    rows: np.ndarray  # row index of each sentence's source text
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk) -> _Sentences:
        code_points = chunk.folded("LMN")
        word_boundaries = np.flatnonzero(np.diff(code_points != SPACE, prepend=False))
        word_starts = word_boundaries[0::2]
        word_ends = word_boundaries[1::2]
        terminators = np.flatnonzero(
            (chunk.points == NEWLINE) | np.isin(chunk.points, _SENTENCE_TERMINATORS)
        )
        sentence_ids = np.searchsorted(terminators, word_starts)
        word_idx = np.arange(len(word_starts))
        first_word_idx = run_starts(sentence_ids)
        word_position = word_idx - np.repeat(
            first_word_idx, np.diff(first_word_idx, append=len(word_idx))
        )
        is_start = word_position % _SENTENCE_WORDS == 0
        starts = word_starts[is_start]
        ends = word_ends[np.roll(is_start, -1)]
        segment_idx = np.searchsorted(chunk.starts, starts, "right") - 1
        shift = (chunk.offsets - chunk.starts)[segment_idx]
        features = _hash_word_features(
            code_points, word_starts, word_ends - word_starts
        )
        return cls(
            features,
            np.cumsum(is_start) - 1,
            chunk.rows[segment_idx],
            starts + shift,
            ends + shift,
        )


def _hash_word_features(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word and its prefixes using a single polynomial rolling hash."""
    powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(code_points), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(powers * code_points)]
    )
    start_sums = prefix_sums[starts]
    start_inverses = inverse_powers[starts]

    def hash_prefixes(sizes: np.ndarray) -> np.ndarray:
        return mix_hashes(
            (prefix_sums[starts + sizes] - start_sums) * start_inverses
        ) >> (64 - _FEATURE_BITS)

    prefix_hashes = [
        np.where(
            lengths >= size, hash_prefixes(np.minimum(lengths, size)), _ABSENT_FEATURE
        )
        for size in _PREFIX_LENGTHS
    ]
    # Include the trailing space to distinguish a whole word from an identical prefix.
    return np.array([*prefix_hashes, hash_prefixes(lengths + 1)], np.int64)


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int,
    max_chars_per_class: int,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return a stratified sample's texts, labels and weights (labelled texts per sampled text)."""
    spark = docs.sparkSession
    text_hash = xxhash64("text").alias("draw")
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) = 1 AS toxic").dropna().distinct()
    )
    metadata_df = docs.select(
        *key_columns(), text_hash, length("text").alias("chars")
    ).where("chars > 0")
    grouped_by_text = metadata_df.join(valid_labels, "doc_id").groupBy(
        "draw", "text_crc32", "chars"
    )
    class_samples = []
    with ScratchSpace(spark) as scratch:
        labelled_df = scratch.materialize(
            grouped_by_text.agg(
                F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
            )
        ).where(col("chars") <= max_chars_per_class)
        for label, class_size in labelled_df.groupBy("toxic").count().collect():
            class_df = labelled_df.where(col("toxic") == label)
            candidates = class_df.orderBy("draw").limit(max_docs_per_class).toArrow()
            selected = candidates.filter(
                np.cumsum(candidates["chars"], dtype=np.int64) <= max_chars_per_class
            )
            sample_weights = np.full(len(selected), class_size / len(selected))
            class_samples.append(
                selected.append_column("importance", pa.array(sample_weights))
            )
    if not class_samples:
        return pa.chunked_array([], pa.string()), np.zeros(0, bool), np.zeros(0)
    sample_keys_df = broadcast(spark.createDataFrame(pa.concat_tables(class_samples)))
    sample_df = (
        docs.select(*key_columns(), "text")
        .join(sample_keys_df, list(KEY_COLUMNS))
        .dropDuplicates(["draw"])
    )
    sample = sample_df.toArrow().sort_by("draw")
    return sample["text"], sample["toxic"].to_numpy(), sample["importance"].to_numpy()


def _select_toxic_features(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly associated with toxic texts, and their G statistics."""
    doc_frequencies = np.zeros((2, _ABSENT_FEATURE + 1), np.int32)
    for sentences in map(_Sentences.of, chunks(texts, _CHUNK_CHARS)):
        pairs = np.sort(
            sentences.features * len(texts) + sentences.rows[sentences.of_word], None
        )
        features, rows = np.divmod(pairs[run_starts(pairs)], len(texts))
        np.add.at(
            doc_frequencies.ravel(),
            is_toxic[rows] * (_ABSENT_FEATURE + 1) + features,
            np.int32(1),
        )

    candidates = np.flatnonzero(
        doc_frequencies[1, :_ABSENT_FEATURE] >= _LEAST_TOXIC_TEXTS
    )
    class_sizes = np.bincount(is_toxic, minlength=2)[:, None]
    observed = np.array(
        [doc_frequencies[:, candidates], class_sizes - doc_frequencies[:, candidates]]
    )
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / max(len(texts), 1)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    clean_counts, toxic_counts = (
        observed[0]
        * np.bincount(is_toxic, sample_weights, 2)[:, None]
        / class_sizes.clip(1)
    )
    predicts_toxic = (ratios[0, 1] > 1) & (
        toxic_counts >= _LEAST_PRECISION * (clean_counts + toxic_counts)
    )
    is_selected = predicts_toxic & (g_statistics >= _LEAST_G_STATISTIC)
    return candidates[is_selected], g_statistics[is_selected]


@dataclass(frozen=True)
class _SentenceFeatureMatrix:
    """Sparse sentence-by-feature matrix of the sampled sentences containing a selected feature."""

    columns: np.ndarray  # feature index of each entry
    sentences: np.ndarray  # sentence index of each entry
    rows: np.ndarray  # row index of each sentence's source text

    @classmethod
    def of(cls, texts: pa.ChunkedArray, features: np.ndarray) -> _SentenceFeatureMatrix:
        feature_to_column = np.full(_ABSENT_FEATURE + 1, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        chunk_entries = [[np.zeros(0, np.int64)] * 3]
        sentence_offset = 0
        for sentences in map(_Sentences.of, chunks(texts, _CHUNK_CHARS)):
            columns = feature_to_column.take(sentences.features)
            feature_types, word_idx = np.nonzero(columns >= 0)
            chunk_entries.append(
                [
                    columns[feature_types, word_idx],
                    sentence_offset + sentences.of_word[word_idx],
                    sentences.rows,
                ]
            )
            sentence_offset += len(sentences.rows)
        columns, sentence_ids, rows = map(np.concatenate, zip(*chunk_entries))
        unique_ids, dense_ids = np.unique(sentence_ids, return_inverse=True)
        return cls(columns, dense_ids, rows[unique_ids])

    def fit(
        self, is_toxic: np.ndarray, sample_weights: np.ndarray, penalties: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the weights and leak that minimise the penalised log loss, using projected Adam.

        Penalties are warmed up: applied in full from the start, they would pin small weights at 0.
        """
        params = np.append(np.zeros(len(penalties)), _START_LEAK)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, _STEPS + 1):
            gradient = self._gradient(params[:-1], params[-1], is_toxic, sample_weights)
            gradient[:-1] += penalties * min(1, 3 * step / _STEPS)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            params -= _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
            params[:-1] = params[:-1].clip(min=0)
        return params[:-1], params[-1].item()

    def _gradient(
        self,
        weights: np.ndarray,
        leak: float,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
    ) -> np.ndarray:
        weight_sums = np.bincount(self.sentences, weights[self.columns])
        hazards = _softplus(leak) + np.bincount(
            self.rows, _hazard(weight_sums), len(is_toxic)
        )
        grad_hazards = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        grad_sums = grad_hazards[self.rows] * _sigmoid(_BIAS + weight_sums)
        grad_weights = np.bincount(
            self.columns, grad_sums[self.sentences], len(weights)
        )
        return np.append(grad_weights, grad_hazards.sum() * _sigmoid(leak))


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log P(clean)`` per sentence, making the noisy-or a sum. Zero weight gives 0."""
    return _softplus(_BIAS + weight_sums) - _softplus(_BIAS)


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0.0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logits))
