"""Detect benchmark contamination in documents using approximate word-level matching.

An item allowed k word edits is split into k + 1 segments. Each edit affects at most one segment, so
every match contains at least one segment unchanged. An Aho-Corasick automaton finds all segments in
a single pass over a document, and only the window around each hit is verified, using the
bit-parallel edit distance of Myers (1999). No match within the edit limit is missed, and documents
are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.llm.documents import (
    document_key,
    join_by_doc_key,
    join_words_padded,
    split_words,
    text_or_empty,
)
from featureloom.llm.workers import row_udf
from featureloom.sources.scratch import materialize

_MATCHES_TYPE = (
    "array<struct<item_id: bigint, edits: int, item_words: int, end_word: int>>"
)
# Longer segments are indexed by their suffix. This still finds every occurrence of the full segment
# and limits the automaton's depth: the library overflows the stack on very deep tries.
_KEY_CHARS = 100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    Texts are compared word by word, ignoring case, whitespace and punctuation. A passage matches if
    at most `error_rate` of the item's words must be inserted, deleted or replaced. Items with fewer
    than `min_words` words are too short to indicate contamination and never match; neither do null
    or empty items. The output columns are `doc_id`, `item_id`, `edits` (minimum edit distance),
    `item_words`, `end_word` (exclusive end of the first best match) and `doc_key`.

    The benchmark is broadcast in blocks of at most `block_chars` characters, with an oversized item
    in a block of its own. Each block requires one scan of the documents.

    Null and empty documents never match; long ones are searched in full. Rows of both inputs are
    matched independently, so null ids and duplicate rows are preserved. If either input is empty,
    so is the result. Other columns are ignored.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise SettingsError("error_rate must lie in [0, 1) and min_words be positive")
    keyed_docs = docs.select(
        "doc_id", document_key().alias("doc_key"), text_or_empty().alias("text")
    )
    match_dfs = []
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        matcher_bc = docs.sparkSession.sparkContext.broadcast(
            ItemMatcher(items, error_rate, min_words)
        )
        search_udf = row_udf(
            lambda text, bc=matcher_bc: bc.value.search(text), _MATCHES_TYPE
        )
        match_dfs.append(
            materialize(
                keyed_docs.select("doc_id", F.inline(search_udf("text")), "doc_key")
            )
        )
        matcher_bc.destroy()
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` not matched by `find_contamination`, preserving all columns."""
    return join_by_doc_key(
        docs, materialize(matches.select("doc_key").distinct()), "left_anti"
    )


class ItemMatcher:
    """Searches texts for a block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_words: int
    ) -> None:
        tokenized = ((item_id, split_words(text)) for item_id, text in items)
        self.items = [
            (item_id, words, math.floor(round(error_rate * len(words), 9)))
            for item_id, words in tokenized
            if len(words) >= min_words
        ]

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return (id, edit distance, word count, end) for each item found within its edit limit."""
        if not self.items:
            return []
        words, matches = split_words(text), []
        for item_idx, starts in self._proposed_starts(words).items():
            item_id, item_words, max_edits = self.items[item_idx]
            edits, end = min(
                find_best_passage(item_words, words, start, stop)
                for start, stop in _merge_candidate_windows(
                    starts, len(item_words), max_edits
                )
            )
            if edits <= max_edits:
                matches.append((item_id, edits, len(item_words), end))
        return matches

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        """Automaton mapping each segment to its (item index, end word offset) occurrences."""
        segment_index = defaultdict(list)
        for item_idx, (_, words, max_edits) in enumerate(self.items):
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, stop in pairwise(boundaries):
                segment_index[
                    join_words_padded(words[start:stop])[-_KEY_CHARS:]
                ].append((item_idx, stop))
        automaton = ahocorasick.Automaton()
        for segment, occurrences in segment_index.items():
            automaton.add_word(segment, occurrences)
        automaton.make_automaton()
        return automaton

    def _proposed_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Map each item with a segment in `words` to candidate start offsets, assuming no edits."""
        padded_text = join_words_padded(words)
        starts = defaultdict(set)
        word_offset = char_offset = 0
        for match_end, occurrences in self._pieces.iter(padded_text):
            word_offset += padded_text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_idx, stop in occurrences:
                starts[item_idx].add(word_offset - stop)
        return starts


def find_best_passage(
    pattern: list[str], words: list[str], start: int, stop: int
) -> tuple[int, int]:
    """Return the edit distance and end of the best match for `pattern` in `words[start:stop]`.

    Ties resolve to the earliest end. Each column of the distance matrix is encoded as two bit
    vectors: its positive and negative vertical deltas. Python's arbitrary-precision integers allow
    patterns of any length.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, start)
    for end, word in enumerate(words[start:stop], start + 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _merge_candidate_windows(
    starts: set[int], item_length: int, max_edits: int
) -> list[list[int]]:
    """Return the candidate match windows, merging overlaps so no word is verified twice."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        window_start = max(start - max_edits, 0)
        window_stop = start + item_length + max_edits
        if windows and window_start <= windows[-1][1]:
            windows[-1][1] = window_stop
        else:
            windows.append([window_start, window_stop])
    return windows


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield benchmark items in size-limited blocks, or one empty block if there are no items."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", text_or_empty()).toLocalIterator():
        if block and size + len(text) >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block
