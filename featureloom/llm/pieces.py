"""SentencePiece encoding and decoding of text columns, without a shuffle.

Each task splits a few megabytes of text into words and segments each distinct word once with
`Lattice`. The resulting token ids match SentencePiece's own output.
"""

import os
from collections.abc import Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featureloom.errors import SettingsError
from featureloom.llm.documents import text_or_empty
from featureloom.llm.lattice import Lattice
from featureloom.llm.workers import arrow_slice_udf

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_MAX_VECTORIZED_CHARS = 24


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids`, `n_tokens` and `round_trips`.

    `model_path` is a SentencePiece model file and defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.
    `round_trips` is false if decoding does not restore the text, due to normalization,
    out-of-vocabulary characters or a literal U+2581 (the model's whitespace marker). No control
    tokens are added, and control token strings in the input are treated as plain text.

    Null and empty texts have no ids; long texts are not truncated. Rows are processed
    independently, so null ids and duplicate rows are preserved. Empty input returns no rows. Other
    columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        read_model_file(model_path)
    )

    def encode(texts: pa.Array) -> pa.Array:
        model = _load_cached_model(broadcast_model.value)
        ids = model.encode(texts.to_pylist())
        round_trips = pc.equal(model.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trips"])

    encoded = arrow_slice_udf(encode, "struct<ids: array<int>, round_trips: boolean>")(
        text_or_empty()
    )
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.ids",
        F.size("encoded.ids").cast("long").alias("n_tokens"),
        "encoded.round_trips",
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`.

    Null and empty lists decode to an empty string. Control ids produce no text, null and
    out-of-range ids decode as the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        read_model_file(model_path)
    )
    decode = arrow_slice_udf(
        lambda ids: _load_cached_model(broadcast_model.value).decode(ids), "string"
    )
    return encoded.select("doc_id", decode("ids").alias("text"))


def read_model_file(path: str | None = None) -> bytes:
    """Read the model file at `path`, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("name a SentencePiece model file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


class PieceModel:
    """A SentencePiece model that uses the library only to load the file and normalize text."""

    def __init__(self, serialized: bytes) -> None:
        self._file = sp = SentencePieceProcessor(model_proto=serialized)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        regular_ids = (
            i
            for i in range(sp.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        self._ids = {sp.id_to_piece(token_id): token_id for token_id in regular_ids}
        self._id_array = np.array(list(self._ids.values()), np.int32)
        self._spans_lines = any("\n" in piece for piece in self._ids)
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        word_lists = pc.split_pattern(
            pa.array(map(self._with_cuts, texts), pa.string()), " "
        )
        words = word_lists.flatten().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        ids_by_rank = self._word_ids(words.dictionary.take(order))
        ids_by_word = ids_by_rank.take(np.argsort(order)[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = self._file.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, unk_id
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        token_bytes = pa.ListArray.from_arrays(offsets, self._spellings.take(valid_ids))
        text_bytes = pc.binary_join(token_bytes, b"")
        dummy_prefix = b" " if self._file.normalize("a").startswith(SPACE) else b""
        texts = [
            raw.removeprefix(dummy_prefix).decode(errors="replace")
            for raw in text_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _lattice(self) -> Lattice:
        scores = {
            piece: self._file.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        # BPE scores are negated merge ranks; unigram log probabilities are never all integers.
        return Lattice(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )

    def _with_cuts(self, text: str) -> str:
        """Normalize `text`, which escapes spaces, then add a space at boundaries no piece spans."""
        normalized = self._file.normalize(text)
        if self._spans_words:
            return normalized
        if not self._spans_lines:
            normalized = normalized.replace("\n", " \n ")
        delimited = normalized.replace(SPACE, " " + SPACE)
        split_space_run = f"{SPACE} {SPACE}"
        # Replace twice, since one pass removes only every other delimiter in a run of spaces.
        return delimited.replace(split_space_run, 2 * SPACE).replace(
            split_space_run, 2 * SPACE
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Batch-encode words, with a per-word fallback for long words and unknown characters."""
        short_words = pc.if_else(
            pc.greater(pc.utf8_length(words), _MAX_VECTORIZED_CHARS), "", words
        )
        segments = self._lattice.segment_words(
            short_words.to_numpy(zero_copy_only=False)
        )
        needs_fallback = (segments.value_lengths().to_numpy() == 0) & (
            pc.binary_length(words).to_numpy() > 0
        )
        ids = pa.ListArray.from_arrays(
            segments.offsets, self._id_array[segments.values.to_numpy()]
        )
        fallback_ids = pa.array(
            map(self._ids_of, words.filter(needs_fallback).to_pylist()), ids.type
        )
        indices = np.where(
            needs_fallback,
            len(ids) + np.cumsum(needs_fallback) - 1,
            np.arange(len(ids)),
        )
        return pa.concat_arrays([ids, fallback_ids]).take(indices)

    def _ids_of(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self._lattice.segment(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._file.is_byte(self._file.piece_to_id("<0x00>")):
                ids += [
                    self._file.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
                ]
            elif ids[-1:] != [self._file.unk_id()]:
                ids.append(self._file.unk_id())
        return ids

    @cached_property
    def _spellings(self) -> pa.Array:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._file.id_to_piece(token_id)
            if self._file.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            if self._file.is_control(token_id) or self._file.is_unknown(token_id):
                return self._file.decode([token_id]).encode()
            return piece.replace(SPACE, " ").encode()

        return pa.array(map(id_to_bytes, range(self._file.vocab_size())), pa.binary())


@lru_cache(maxsize=1)
def _load_cached_model(serialized: bytes) -> PieceModel:
    """Build the model's lookup tables once per worker, so only the model file is broadcast."""
    return PieceModel(serialized)
