import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from featureloom.errors import SettingsError
from featureloom.llm.lattice import Lattice
from featureloom.llm.pieces import (
    DEFAULT_MODEL,
    SPACE,
    PieceModel,
    decode_documents,
    encode_documents,
    read_model_file,
)
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, make_df, physical_plan


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_model_file())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


@settings(max_examples=200)
@given(
    st.text("ab", max_size=10),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(-9, -0.1)),
)
def test_unigram_segmentation_maximizes_likelihood(text, scores):
    scores = {"a": -3.0, "b": -4.0} | scores
    lattice = Lattice(scores, by_merges=False)
    pieces = lattice.segment(text)
    _, oov_ids, piece_ids = lattice.segment_words(["abab", "abc", text]).to_pylist()
    assert (oov_ids, [list(scores)[piece_id] for piece_id in piece_ids]) == ([], pieces)
    best_score = max(
        sum(map(scores.get, candidate))
        for candidate in enumerate_segmentations(text, scores)
    )
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == pytest.approx(best_score)


@settings(max_examples=500)
@given(
    st.text()
    | st.text(f"aeinst .1\n{SPACE}é梦🙂", max_size=80)
    | st.text(" =-", max_size=80)
)
def test_token_ids_match_sentencepiece_on_arbitrary_text(model, library, text):
    ids = model.encode([text])
    assert ids.to_pylist() == [library.encode(text)]
    assert model.decode(ids).to_pylist() == [text.replace(SPACE, " ")]


def test_token_ids_match_sentencepiece_on_sample_documents(model, library, data_dir):
    texts = pq.read_table(data_dir / "sf0.01" / "documents.parquet")["text"].to_pylist()
    assert model.encode(texts).to_pylist() == library.encode(texts, num_threads=1)


def test_encodes_and_decodes_edge_case_rows(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " <s>\t</s> "),
        (3, "x"),
        (3, "x"),
        (4, "unbroken" * 30_000),
    ]
    encoded_df = encode_documents(make_documents_df(spark, [*rows, (5, SPACE)]))
    expected = [
        (doc_id, len(library.encode(text or "")), True) for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.drop("ids"), [*expected, (5, 1, False)])
    expected_texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(decode_documents(encoded_df), [*expected_texts, (5, " ")])
    assert "Exchange" not in physical_plan(encoded_df)


def test_decodes_null_and_invalid_token_ids(spark, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    unk_text = library.decode([library.unk_id()])
    rows = [
        (1, None),
        (2, [library.bos_id(), invalid_byte_id]),
        (3, [invalid_byte_id, None, -1, 10**6]),
    ]
    assert_same_rows(
        decode_documents(make_df(spark, "doc_id bigint, ids array<int>", rows)),
        [(1, ""), (2, "�"), (3, "�" + 3 * unk_text)],
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(make_documents_df(spark, [])).isEmpty()


def test_raises_when_model_path_is_not_configured(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingsError):
        read_model_file()
