"""License detection with a positional inverted index of rare words, using only Spark built-ins.

The first pass computes the document frequency of each template word. The index then maps each
template's rarest words to their offsets in that template. The second pass looks up each document's
indexed words. A hit yields a candidate start position for a template; the template's other postings
must align with that position (or a nearby one, for a notice), and its key phrases must occur there.
The index is a plan literal no larger than the templates, so only word counts are shuffled and no
document or license can cause skew.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.functions.records import bind, json_literal
from featureloom.llm.documents import text_or_empty
from featureloom.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are enumerated
# because Java regex uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

_INDEX_TYPE = """struct<
    postings: map<string, array<struct<template: int, offset: int>>>,
    templates: array<struct<
        label: string, is_name: boolean, length: int, slack: int, phrases: array<string>,
        shifts: array<int>, postings: array<struct<word: string, offset: int, weight: double>>
    >>
>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    rare_words: int = 6,
    max_shift: int = 3,
    min_score: float = 0.6,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and license `matches`, sorted by position.

    Each match has a `start` (zero-based word offset), `label`, `is_name` and `score`. The score is
    the IDF-weighted fraction of the template's `rare_words` rarest words found within `max_shift`
    words of their expected position. A license name matches at every occurrence and scores 1. A
    notice must reach `min_score` and is reported at its best-scoring position within `max_shift`
    words of each candidate start, so a reworded notice may be reported at several nearby positions.

    Null and empty texts have no words or matches; long texts are not truncated. Rows are processed
    independently, so null ids and duplicate rows are preserved. IDF ties are broken by position.
    Empty input returns no rows. Other columns are ignored.
    """
    if not templates or not all(_tokenize(template.text) for template in templates):
        raise SettingsError("a scan needs templates, and each template needs words")
    # Lowercasing non-ASCII letters too keeps word boundaries and is much cheaper than `translate`.
    lowered = F.lower(text_or_empty())
    tokenized = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(_WORD), 0).alias("words")
    )
    idf = _compute_idf(
        tokenized, {word for template in templates for word in _tokenize(template.text)}
    )
    compiled = [
        _compile_template(template, idf, rare_words, max_shift)
        for template in templates
    ]
    words = F.col("words")
    postings = _build_postings(compiled, min_score)

    def match_candidates(index: Column) -> Column:
        candidates = _find_candidate_starts(words, index["postings"], sorted(postings))
        indexed_templates = index["templates"]
        return F.transform(
            candidates,
            lambda c: _find_best_match(
                words, indexed_templates[c["template"]], c["start"], min_score
            ),
        )

    matches = bind(
        json_literal({"postings": postings, "templates": compiled}, _INDEX_TYPE),
        match_candidates,
    )
    return tokenized.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.sort_array(F.array_distinct(F.array_compact(matches))).alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word, collecting one row per word."""
    present = F.array_intersect("words", F.lit(sorted(vocabulary)))
    # The empty string is never a word, so it serves as a sentinel for the total document count.
    doc_words = tokenized.select(F.explode(F.array_append(present, "")).alias("word"))
    counts = dict(doc_words.groupBy("word").count().collect())
    n_docs = counts.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _compile_template(
    template: LicenseTemplate, idf: Mapping[str, float], rare_words: int, max_shift: int
) -> dict:
    words = _tokenize(template.text)
    rare_offsets = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])[
        :rare_words
    ]
    total_idf = sum(idf[words[offset]] for offset in rare_offsets)
    phrases = template.key_phrases or [template.text]
    slack = max_shift if template.key_phrases else 0
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "length": len(words),
        "slack": slack,
        "shifts": sorted(range(-slack, slack + 1), key=abs),
        "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
        "postings": [
            {
                "word": words[offset],
                "offset": offset,
                "weight": idf[words[offset]] / total_idf,
            }
            for offset in rare_offsets
        ],
    }


def _build_postings(
    compiled: Sequence[dict], min_score: float
) -> dict[str, list[dict]]:
    """Index each template's rarest words, stopping once the rest cannot match on their own.

    Common words such as "the" therefore generate no candidates but still count toward the score.
    Every match has an aligned indexed word, so it is within the template's slack of a candidate.
    """
    index: dict[str, list[dict]] = {}
    for template_id, template in enumerate(compiled):
        remaining_weight = 1.0
        for posting in template["postings"]:
            entry = {"template": template_id, "offset": posting["offset"]}
            index.setdefault(posting["word"], []).append(entry)
            remaining_weight -= posting["weight"]
            if template["is_name"] or round(remaining_weight, 9) < min_score:
                break
    return index


def _find_candidate_starts(
    words: Column, postings: Column, indexed_words: list[str]
) -> Column:
    """Return the distinct (`template`, `start`) candidates for the document's indexed words."""

    def lookup_starts(word: Column, position: Column) -> Column:
        starts = F.transform(
            postings[word],
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (position - posting["offset"]).alias("start"),
            ),
        )
        return F.when(word.isin(indexed_words), starts)

    # Lambdas are interpreted per word, so use a codegen expression to skip texts without a hit.
    words_to_scan = F.when(
        F.arrays_overlap(words, F.lit(indexed_words)), words
    ).otherwise(F.array())
    return F.array_distinct(
        F.flatten(F.array_compact(F.transform(words_to_scan, lookup_starts)))
    )


def _find_best_match(
    words: Column, template: Column, start: Column, min_score: float
) -> Column:
    """Return the best match within the template's slack of `start` (nearest on ties), or null."""

    def select_best(matches: Column) -> Column:
        return F.get(
            F.filter(matches, lambda m: m["score"] == F.array_max(matches["score"])), 0
        )

    def match_at_shift(shift: Column) -> Column:
        return _match_template(words, template, start + shift, min_score)

    return bind(F.transform(template["shifts"], match_at_shift), select_best)


def _match_template(
    words: Column, template: Column, start: Column, min_score: float
) -> Column:
    """Return the match at `start`, or null if it scores below `min_score` or lacks a key phrase."""

    def slice_with_slack(offset: Column | int, length: Column | int) -> Column:
        first = F.greatest(start + offset - template["slack"], F.lit(0))
        end = start + offset + length + template["slack"]
        return F.slice(words, first + 1, F.greatest(end - first, F.lit(0)))

    def accumulate_score(acc: Column, posting: Column) -> Column:
        is_aligned = F.array_contains(
            slice_with_slack(posting["offset"], 1), posting["word"]
        )
        return acc + F.when(is_aligned, posting["weight"]).otherwise(0.0)

    def finalize_match(score: Column) -> Column:
        passage = F.concat(
            F.lit(" "),
            F.array_join(slice_with_slack(0, template["length"]), " "),
            F.lit(" "),
        )
        has_phrases = F.forall(
            template["phrases"], lambda phrase: F.contains(passage, phrase)
        )
        match = F.struct(
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            template["label"].alias("label"),
            template["is_name"].alias("is_name"),
            F.round(score, 9).alias("score"),
        )
        return F.when((F.round(score, 9) >= min_score) & has_phrases, match)

    return F.aggregate(
        template["postings"], F.lit(0.0), accumulate_score, finalize_match
    )
