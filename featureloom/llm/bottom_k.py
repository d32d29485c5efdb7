"""Shingle sets, bottom-k sketches and minimum sketch overlap for near-duplicate detection."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from featureloom.errors import SettingsError

SKETCH_TYPE = """struct<
    n_shingles: bigint, set_digest: binary, sketch: array<bigint>, least_common: int,
    parity: array<bigint>
>"""
COMPARISON_TYPE = (
    "struct<is_link: boolean, n_shingles: bigint, difference: array<bigint>>"
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARITY_BITS_PER_VALUE = 4
_DIFFERENCE_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and sketch settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its
    distinct sequences of `shingle_words` consecutive words; a shorter text forms a single shingle.
    Texts match if the Jaccard similarity of their sets is at least `threshold`. A sketch keeps the
    `sketch_size` smallest hashes of a set, and the sketch filters have a false negative probability
    of at most twice `miss_chance`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise SettingsError(
                "sizes must be positive and the threshold lie in (0, 1]"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so a similarity equal to it counts as a match."""
        return Fraction(str(self.threshold))

    @property
    def parity_words(self) -> int:
        """The length, in 64-bit words, of a sketch's parity bitmap."""
        return math.ceil(self.sketch_size * _PARITY_BITS_PER_VALUE / 64)

    def compare(self, text: str, reference: str) -> tuple[bool, int, np.ndarray]:
        """Compare two texts using their full, unhashed shingle sets.

        Returns a `COMPARISON_TYPE` tuple: the match flag, the size of the first set, and the parity
        bitmap of the symmetric difference. For two texts compared with the same `reference`, the
        Hamming distance between their bitmaps is a lower bound on the size of their own symmetric
        difference.
        """
        shingles = self._shingles(text)
        reference_shingles = self._shingles(reference)
        symmetric_diff = shingles ^ reference_shingles
        overlap = (len(shingles) + len(reference_shingles) - len(symmetric_diff)) // 2
        is_match = overlap > 0 and overlap >= self.ratio * (
            overlap + len(symmetric_diff)
        )
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(b" ".join, symmetric_diff)), np.int64
        )
        num_words = len(reference_shingles) * _DIFFERENCE_BITS_PER_SHINGLE // 64 + 1
        return is_match, len(shingles), _build_parity_bitmap(hashes, num_words)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Build a `SKETCH_TYPE` struct for each text.

        Equal shingle sets have equal digests, and an empty set has a null digest. Each sketch value
        flips one bit of `parity`, so the Hamming distance between two bitmaps is a lower bound on
        the number of differing sketch values. This prunes most pairs without reading the sketches.
        """
        hash_sets = self._hashed_sets(texts)
        sketches = [hashes[: self.sketch_size] for hashes in hash_sets]
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in hash_sets
        ]
        parities = [
            _build_parity_bitmap(sketch, self.parity_words) for sketch in sketches
        ]
        fields = {
            "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
            "set_digest": pa.array(digests, pa.binary()),
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "least_common": pa.array(
                (least_common(self, len(hashes)) for hashes in hash_sets), pa.int32()
            ),
            "parity": pa.array(parities, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Each word is hashed once per batch."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )
        word_hashes = vocabulary_hashes[encoded.indices.to_numpy()]
        non_empty_mask = pc.not_equal(pc.list_element(tokens, 0), "").to_pylist()
        return [
            self._hashed_set(word_hashes[start : stop if has_words else start])
            for (start, stop), has_words in zip(
                pairwise(tokens.offsets.to_pylist()), non_empty_mask
            )
        ]

    def _hashed_set(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return np.empty(0, np.int64)
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _ODD_MULTIPLIER
            hashes ^= hashes >> 32
        sorted_hashes = np.sort(hashes.view(np.int64))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


@lru_cache(maxsize=1 << 16)
def least_common(similarity: SimilarityConfig, n_shingles: int) -> int:
    """Return the minimum union-sketch overlap between a set of this size and any near-duplicate.

    The union's sketch is a uniform sample of the union, so the number of its values found in only
    one set is hypergeometric. The bound is that distribution's `miss_chance` quantile for the
    largest union a near-duplicate allows. It is guaranteed when the sketch holds the whole union.
    """
    threshold = similarity.ratio
    sketch_size = similarity.sketch_size
    min_overlap = math.ceil(threshold * n_shingles)
    max_union = math.floor(n_shingles / threshold)
    if max_union <= sketch_size:
        return min_overlap
    diff_size = math.ceil((1 - threshold) * max_union)
    tail_probability = 0.0
    for overlap in range(
        max(sketch_size - diff_size, 0), min(sketch_size, max_union - diff_size) + 1
    ):
        log_combinations = _log_choose(max_union - diff_size, overlap) + _log_choose(
            diff_size, sketch_size - overlap
        )
        tail_probability += math.exp(
            log_combinations - _log_choose(max_union, sketch_size)
        )
        if tail_probability > similarity.miss_chance:
            break
    return max(min(overlap, min_overlap), 1)


def _build_parity_bitmap(hashes: np.ndarray, num_words: int) -> np.ndarray:
    """Build a bitmap of `num_words` 64-bit words by flipping one bit per hash."""
    num_bits = 64 * num_words
    return np.packbits(np.bincount(hashes % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
