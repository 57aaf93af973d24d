"""Count tokens without encoding full texts.

Each text is split into pre-tokens at boundaries that no vocabulary piece can span, so its token
count is the sum of its pre-tokens' counts. Each distinct pre-token in the corpus is tokenized once.
The resulting counts are joined to per-document pre-token frequencies and summed, so token ids are
never materialized for a full text.

A bounded set of the most frequent pre-tokens is broadcast-joined and aggregated map-side. Only the
rare pre-tokens, which are not hot keys, are shuffled.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, octet_length, xxhash64
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelsync.llm.corpus import key_columns, limit_text_batch_size
from reelsync.operators.links import union_all
from reelsync.operators.skew import skew_join, repartition_if_small
from reelsync.workspace import ScratchSpace, materialize, eager_shuffle_cleanup

# SentencePiece's whitespace marker. In input text it is equivalent to a space.
_SPACE_MARK = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_WHITE_SPACE = [*filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))]

_WINDOW_BYTES = 2**20
_MAX_CACHED_TOKEN_BYTES = 32


class TokenModel(ABC):
    """A tokenizer and its rules for splitting text into pre-tokens."""

    # Indexed by adjacent byte pair: True if splitting between them could change the tokenization.
    _binds: np.ndarray

    def pre_tokens(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield ``(row indices, pre-tokens)`` in text order, in batches of about one megabyte."""
        data, starts = _get_buffer_and_offsets(
            self._as_read(texts.cast(pa.large_binary()).fill_null(b""))
        )
        byte_values = np.frombuffer(data, np.uint8)
        token_start = 0
        for window_start in range(0, starts[-1], _WINDOW_BYTES):
            window_end = min(window_start + _WINDOW_BYTES, starts[-1])
            window = byte_values[window_start : min(window_end + 1, starts[-1])]
            is_end = np.ones(window_end - window_start, bool)
            is_end[: len(window) - 1] = ~self._binds[window[:-1], window[1:]]
            is_end[
                starts[(window_start < starts) & (starts <= window_end)]
                - window_start
                - 1
            ] = True
            boundaries = np.append(
                token_start, window_start + 1 + np.flatnonzero(is_end)
            )
            rows = starts.searchsorted(boundaries[:-1], "right") - 1
            buffers = [None, pa.py_buffer(boundaries)]
            yield rows, pa.Array.from_buffers(
                pa.large_binary(), len(rows), [*buffers, data]
            )
            token_start = boundaries[-1]

    @abstractmethod
    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""

    def _as_read(self, texts: pa.Array) -> pa.Array:
        """Apply the tokenizer's text-level normalization to the raw bytes of each text."""
        return texts


class PieceModel(TokenModel):
    """A SentencePiece model. Texts are split between bytes that are never adjacent in a piece.

    The model must use byte fallback, since a run of unknown characters would otherwise become a
    single token. It must also leave text unnormalized, apart from adding a leading space.
    """

    def __init__(self, model_file: str, folder: str | None = None):
        """Load ``model_file`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        self._proto = _read_model_bytes(model_file, folder)
        processor = _load_processor(self._proto)
        piece_ids = range(processor.vocab_size())
        probe = "  " + "".join(map(chr, range(0xD800))) + "  "
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        if not (preserves_text and any(map(processor.is_byte, piece_ids))):
            raise ValueError(
                f"{model_file} rewrites its texts, or has no fallback on bytes"
            )

        self._binds = np.zeros((256, 256), bool)
        for piece_id in piece_ids:
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id)):
                piece = list(
                    processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                self._binds[piece[:-1], piece[1:]] = True
        # Prefixing a character that never merges makes a pre-token encode as it would mid-text.
        self._guard = bytes([np.flatnonzero(~self._binds[:128].any(axis=1))[0]])
        self._binds[:, _CONTINUATION_BYTES] = True

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        prefixed = [
            self._guard + pre_token for pre_token in [b"", *pre_tokens.to_pylist()]
        ]
        guard_count, *counts = map(
            len, _load_processor(self._proto).encode(prefixed, num_threads=1)
        )
        return pa.array([count - guard_count for count in counts], pa.int64())

    def _as_read(self, texts: pa.Array) -> pa.Array:
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, empty), empty, space)
        return pc.binary_join_element_wise(prefixes, texts, empty)


class WordModel(TokenModel):
    """A ``tokenizers`` JSON model. Texts are split before each space that follows a word.

    The tokenizer must also split at those boundaries, as byte-level BPE and WordPiece do. It is
    rejected if any piece spans such a boundary, or if splitting changes a probe text's token count.
    """

    def __init__(self, model_file: str, folder: str | None = None):
        """Load ``model_file`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        self._json = _read_model_bytes(model_file, folder)
        self._binds = np.ones((256, 256), bool)
        self._binds[:, ord(" ")] = False
        self._binds[[space.encode()[-1] for space in _WHITE_SPACE], ord(" ")] = True

        tokenizer = _load_tokenizer(self._json)
        id_sequences = [[piece_id] for piece_id in tokenizer.get_vocab().values()]
        pieces = (
            tokenizer.decode(ids, skip_special_tokens=False).rstrip()
            for ids in id_sequences
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            f"{word} of the  {word} \n 12 's," for word in ["One", *added_tokens]
        )
        split_counts = (
            self.count_pieces(batch) for _, batch in self.pre_tokens(pa.array([probe]))
        )
        expected_count = len(tokenizer.encode(probe, add_special_tokens=False))
        is_additive = pc.sum(pa.chunked_array(split_counts)).as_py() == expected_count
        if not is_additive or any(re.search(r"\S ", piece) for piece in pieces):
            raise ValueError(f"{model_file} does not encode each word by itself")

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        encode = partial(_load_tokenizer(self._json).encode, add_special_tokens=False)
        return pa.array(
            [len(encode(word.decode())) for word in pre_tokens.to_pylist()], pa.int64()
        )


def load_model(model_file: str, folder: str | None = None) -> TokenModel:
    """Load a ``.json`` file as a ``tokenizers`` model, or any other file as SentencePiece."""
    return (WordModel if model_file.endswith(".json") else PieceModel)(
        model_file, folder
    )


def count_tokens(
    docs: DataFrame, model: TokenModel, max_broadcast_pre_tokens: int = 2**18
) -> DataFrame:
    """Return ``(doc_id, text_crc32, n_bytes, n_tokens)`` for each row of a corpus.

    ``n_tokens`` is the encoded length of the text, excluding BOS and EOS tokens; special token
    names are treated as ordinary text. Null and empty texts have zero bytes and zero tokens. Each
    duplicate row gets its own count, ids may be null or non-unique, and other columns are ignored.
    Empty input produces an empty result. Long texts are processed in windows without truncation.

    At most ``max_broadcast_pre_tokens`` pre-tokens of up to 32 bytes are broadcast. This setting
    does not affect the result.
    """
    spark = docs.sparkSession
    text_hash = xxhash64("text").alias("version")
    texts = repartition_if_small(docs.select(key_columns()[0], text_hash, "text"))
    with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(
        spark
    ), limit_text_batch_size(spark):
        materialize_fn = scratch.materialize
        lookup_df = materialize_fn(piece_counts(texts, model))
        is_frequent = _build_cache_condition(lookup_df, max_broadcast_pre_tokens)
        frequent_df, rare_df = (
            lookup_df.where(condition).drop("uses")
            for condition in (is_frequent, f"NOT ({is_frequent})")
        )

        schema = "doc_id bigint, version bigint, pre_token binary, n bigint"
        frequencies = texts.mapInArrow(
            partial(_count_pre_tokens_by_document, model), schema
        )
        joined_df = frequencies.join(broadcast(frequent_df), "pre_token", "left")
        # Collapse each document's broadcast matches into one row: null pre_token, token total in n.
        unmatched_pre_token = expr("if(pieces IS NULL, pre_token, NULL) AS pre_token")
        subtotal = expr("sum(n * coalesce(pieces, 1)) AS n")
        subtotals_df = materialize_fn(
            joined_df.groupBy("doc_id", "version", unmatched_pre_token).agg(subtotal)
        )

        metadata_df = materialize_fn(
            docs.select(*key_columns(), text_hash, octet_length("text").alias("size"))
        )
        return materialize(_sum_document_tokens(metadata_df, subtotals_df, rare_df))


def piece_counts(docs: DataFrame, model: TokenModel) -> DataFrame:
    """Return ``(pre_token, uses, pieces)``: each distinct pre-token's frequency and token count."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_pre_tokens, model), "pre_token binary, uses bigint"
    )
    frequencies = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return model.count_pieces(pre_tokens)

    return frequencies.withColumn(
        "pieces", arrow_udf(count_pieces, "bigint")("pre_token")
    )


def _build_cache_condition(lookup_df: DataFrame, max_pre_tokens: int) -> str:
    """Build a SQL predicate for the most frequent short pre-tokens, up to ``max_pre_tokens``."""
    is_short = f"length(pre_token) <= {_MAX_CACHED_TOKEN_BYTES}"
    bin_expr = "int(8 * log2(uses))"
    histogram = sorted(
        lookup_df.where(is_short).groupBy(expr(bin_expr)).count().collect()
    )[::-1]
    cumulative_counts = accumulate(count for _, count in histogram)
    excluded_bins = [
        bin_id
        for (bin_id, _), count in zip(histogram, cumulative_counts)
        if count > max_pre_tokens
    ]
    return f"{is_short} AND {bin_expr} > {max(excluded_bins, default=-1)}"


def _sum_document_tokens(
    metadata_df: DataFrame, subtotals_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Join in the rare pre-token counts, then divide each document's total by its copy count."""
    key_expr = "struct(doc_id, version) AS key"
    rare_counts_df = skew_join(
        subtotals_df.where("pre_token IS NOT NULL"), rare_df, "pre_token"
    )
    partial_dfs = [
        subtotals_df.where("pre_token IS NULL").selectExpr(
            key_expr, "n AS tokens", "0 AS copies"
        ),
        rare_counts_df.selectExpr(key_expr, "n * pieces AS tokens", "0 AS copies"),
        metadata_df.selectExpr(key_expr, "0L AS tokens", "1 AS copies"),
    ]
    totals_df = (
        union_all(partial_dfs)
        .groupBy("key")
        .agg(expr("sum(tokens) div sum(copies) AS n_tokens"))
    )
    return skew_join(
        metadata_df.selectExpr("*", key_expr), totals_df, "key"
    ).selectExpr(
        "doc_id", "text_crc32", "bigint(coalesce(size, 0)) AS n_bytes", "n_tokens"
    )


def _count_pre_tokens(
    model: TokenModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, pre_tokens in model.pre_tokens(batch["text"]):
            distinct, counts = pre_tokens.value_counts().flatten()
            yield pa.record_batch(
                {"pre_token": distinct.cast(pa.binary()), "uses": counts}
            )


def _count_pre_tokens_by_document(
    model: TokenModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, pre_tokens in model.pre_tokens(batch["text"]):
            encoded = pre_tokens.dictionary_encode()
            pairs, counts = np.unique(
                rows << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            pre_token_values = encoded.dictionary.cast(pa.binary()).take(
                pairs & 0xFFFFFFFF
            )
            doc_keys = batch.select(["doc_id", "version"]).take(pairs >> 32)
            yield doc_keys.append_column("pre_token", pre_token_values).append_column(
                "n", pa.array(counts)
            )


def _get_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and the start offset of each text, followed by the end offset."""
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[starts[0] :], starts - starts[0]


def _read_model_bytes(model_file: str, folder: str | None) -> bytes:
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), model_file).read_bytes()


@lru_cache(maxsize=4)
def _load_processor(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


@lru_cache(maxsize=4)
def _load_tokenizer(json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
