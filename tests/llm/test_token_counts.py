import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models

from reelsync.llm import jobs, token_counts
from reelsync.llm.token_counts import PieceModel, count_tokens, load_model, piece_counts
from reelsync.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r\n",
    ";\r",
    "\t",
    "\0",
    "\N{BYTE ORDER MARK}",
]
EDGE_CASE_FRAGMENTS += [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "the",
    "ing",
    "'s",
    "...",
    "----",
    "12",
]
EDGE_CASE_FRAGMENTS += ["é", "e\N{COMBINING ACUTE ACCENT}", "ﬁ", "при", "数据", "😀"]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "\xa0",
    "\x85",
    "\x1f",
    "\u3000",
    "ΟΣ",
    "İ",
]

TOKENIZER_JSON_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def get_tokenizer_path(file):
    return str(Path(os.environ["TOKENIZER_DIR"], file))


@pytest.fixture(scope="module", params=[jobs.TOKENIZER, *TOKENIZER_JSON_FILES])
def file(request):
    return request.param


@pytest.fixture(scope="module")
def model(file):
    return load_model(file)


@pytest.fixture(scope="module")
def encoded_length(file):
    if file in TOKENIZER_JSON_FILES:
        tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    tokenizer = SentencePieceProcessor(get_tokenizer_path(file))
    return lambda text: len(tokenizer.encode(text or ""))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    ),
    st.sampled_from([1, 5, 2**20]),
)
def test_pre_token_counts_sum_to_encoded_length(
    model, encoded_length, texts, window_bytes
):
    counts = [0] * len(texts)
    with mock.patch.object(token_counts, "_WINDOW_BYTES", window_bytes):
        for row_indices, pre_tokens in model.pre_tokens(
            pa.array(["skipped", *texts])[1:]
        ):
            for row_index, n_pieces in zip(
                row_indices, model.count_pieces(pre_tokens).to_pylist(), strict=True
            ):
                counts[row_index] += n_pieces
    assert counts == list(map(encoded_length, texts))


@pytest.mark.parametrize("held", [0, 50, 2**18])
def test_edge_case_counts_are_independent_of_cache_size(
    odd_docs, as_if_large, model, encoded_length, held
):
    counts = count_tokens(odd_docs, model, held).drop("text_crc32")
    expected = [
        (n, len((text or "").encode()), encoded_length(text))
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(counts, expected)


def test_pre_tokens_are_deduplicated_and_cache_is_bounded(spark, model):
    docs = documents(
        spark, [(n, f"{generate_text(n % 5, 200)} {'-' * 80}") for n in range(50)]
    )
    lexicon = materialize(piece_counts(docs, model))
    assert lexicon.count() == lexicon.select("pre_token").distinct().count() < 1000
    cached_rows = lexicon.where(
        token_counts._build_cache_condition(lexicon, 20)
    ).collect()
    assert 0 < len(cached_rows) <= 20 and all(
        len(row.pre_token) <= 32 for row in cached_rows
    )


def test_empty_table(no_docs, model):
    assert count_tokens(no_docs, model).isEmpty()


def test_rejects_model_that_normalizes_text():
    normalize_patch = mock.patch.object(
        SentencePieceProcessor, "normalize", lambda _, text: text.lower()
    )
    with normalize_patch, pytest.raises(ValueError, match="rewrites"):
        PieceModel(jobs.TOKENIZER)


def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path):
    vocab = {"a": 0, "b": 1, " ": 2, " b": 3, "a b": 4}
    cross_word_tokenizer = Tokenizer(models.BPE(vocab, [(" ", "b"), ("a", " b")]))
    rstrip_tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_JSON_FILES[0]))
    rstrip_tokenizer.add_special_tokens([AddedToken("<turn>", rstrip=True)])
    for tokenizer in (cross_word_tokenizer, rstrip_tokenizer):
        tokenizer.save(str(tmp_path / "own.json"))
        with pytest.raises(ValueError, match="each word by itself"):
            load_model("own.json", str(tmp_path))


def test_ignores_truncation_and_padding_in_tokenizer_file(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_JSON_FILES[0]))
    words = ["a", "qzx" * 20]
    expected = [len(tokenizer.encode(word)) for word in words]
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding(length=4)
    tokenizer.save(str(tmp_path / "own.json"))
    model = load_model("own.json", str(tmp_path))
    assert model.count_pieces(pa.array(words, pa.binary())).to_pylist() == expected


def test_sample_counts_match_reference_tokenizer(spark, sample, file, encoded_length):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), encoded_length(doc["text"]))
        for doc in read_sample_rows(sample, "documents")
    ]
    counts = jobs.document_token_counts(spark, sample.path, tokenizer=file)
    assert_same_rows(counts, [(*row, row[2] > 4096) for row in expected])
