"""Candidate span extraction and labeling functions for PII detection.

Four kinds use strict rules and need no voting. For the others, a permissive regex generates
candidates, and three labelers each vote positive (1), negative (-1) or abstain (0): a stricter
pattern or checksum, a gazetteer, and the preceding words. Every regex runs in linear time.
"""

import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from featureloom.llm import pii_lists as lists
from featureloom.llm.documents import split_words

STRICT_KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "gazetteer", "context")
LENGTH_CLASSES, WORD_BUCKETS = 8, 128

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4
_DIGIT = re.compile(r"[0-9]")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]++"
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Dear|Contact)"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class CandidateFeatures(NamedTuple):
    """Model inputs for a candidate span. Low cardinality allows aggregating them into counts."""

    kind: str
    pattern: int
    gazetteer: int
    context: int
    length_class: int
    word_before: int


@dataclass(frozen=True)
class _KindRules:
    """A kind's candidate regex (using its last matched group or full match) and two labelers."""

    proposes: re.Pattern
    pattern_vote: Callable[[str], int]
    gazetteer_vote: Callable[[str], int]
    has_digits: bool = True


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict kind's leftmost non-overlapping matches that validate, ordered by kind."""
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, lambda found: 8 <= len(_extract_digits(found)) <= 15),
        ):
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def find_candidate_spans(
    text: str, excluded: list[Span]
) -> Iterator[tuple[Span, CandidateFeatures]]:
    """Yield candidate spans and their features by kind, skipping any that overlap `excluded`."""
    excluded = sorted(excluded, key=lambda span: span.start)
    starts = [span.start for span in excluded]
    running_max_end = list(accumulate((span.end for span in excluded), max, initial=0))
    has_digits = _DIGIT.search(text) is not None
    for kind, rules in VOTED_KINDS.items():
        for match in (
            rules.proposes.finditer(text) if has_digits or not rules.has_digits else ()
        ):
            start, end = match.span(match.lastindex or 0)
            if running_max_end[bisect_left(starts, end)] <= start:
                yield Span(kind, start, end), _extract_features(kind, text, start, end)


def _extract_features(kind: str, text: str, start: int, end: int) -> CandidateFeatures:
    rules = VOTED_KINDS[kind]
    span_text = text[start:end]
    context = split_words(text[max(start - _CONTEXT_CHARS, 0) : start])[
        -_CONTEXT_WORDS:
    ]
    return CandidateFeatures(
        kind,
        rules.pattern_vote(span_text),
        rules.gazetteer_vote(span_text.lower()),
        _vote(
            lists.POSITIVE_CUES[kind].intersection(context),
            lists.NEGATIVE_CUES.intersection(context),
        ),
        min(len(span_text).bit_length(), LENGTH_CLASSES - 1),
        zlib.crc32("".join(context[-1:]).encode()) % WORD_BUCKETS,
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backward from each domain, avoiding quadratic time on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        min_start = domain.end() if has_local_part else domain.start() + 1


def _extract_digits(found: str) -> str:
    return "".join(_DIGIT.findall(found))


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    digits = list(map(int, _extract_digits(found)))
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _vote(positive: object, negative: object = False) -> int:
    return bool(positive) - bool(negative)


def _make_pattern_labeler(
    positive_pattern: str, negative_pattern: str
) -> Callable[[str], int]:
    """Build a labeler that votes 1 on `positive_pattern`, else -1 on `negative_pattern`, else 0."""
    return lambda found: _vote(re.fullmatch(positive_pattern, found)) or -_vote(
        re.fullmatch(negative_pattern, found)
    )


def _vote_iban_checksum(found: str) -> int:
    compact = found.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 1 if int(number) % 97 == 1 else -1


def _vote_person_name(found: str) -> int:
    words = found.split()
    if not lists.NON_PERSON_WORDS.isdisjoint(words):
        return -1
    return _vote(words[0] in lists.GIVEN_NAMES or words[-1] in lists.SURNAMES)


VOTED_KINDS = {
    "address": _KindRules(
        re.compile(rf"[0-9](?<![\w.].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}"),
        _make_pattern_labeler(r"[1-9][0-9]{0,2} .*", r"(?:0|(?:19|20)[0-9]{2} ).*"),
        lambda found: 1 if found.split()[-1] in lists.STREET_TYPES else -1,
    ),
    "birthdate": _KindRules(
        re.compile(r"[0-9](?<!\w.)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}\b"),
        _make_pattern_labeler(
            r"19[0-9]{2}\D.*|.*\D19[0-9]{2}", r"(?!.*(?:19|20)[0-9]{2}).*"
        ),
        lambda found: 0,
    ),
    "iban": _KindRules(
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _vote_iban_checksum,
        lambda found: _vote(found[:2] in lists.IBAN_COUNTRIES),
    ),
    "name": _KindRules(
        re.compile(
            rf"(?=[A-ZÀ-Þ])\b(?:{_TITLE}\.? ({_CAPITALISED}(?: {_CAPITALISED}){{0,2}})"
            rf"|({_CAPITALISED}(?: [A-Z]\.)?(?: {_CAPITALISED}){{1,4}}))"
        ),
        _make_pattern_labeler(r"\w+ [A-Z]\. \w+", r"(?:\w+ ){3,}\w+"),
        _vote_person_name,
        has_digits=False,
    ),
    "secret": _KindRules(
        re.compile(
            r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[A-Za-z0-9_+-]{20,}+"
        ),
        # Abstain on hexadecimal strings, which could equally be hash digests.
        _make_pattern_labeler(
            r"(?=.*[A-Z])(?=.*[a-z])\w{32,}", r"(?:[^_-]++[_-]){3}.*"
        ),
        lambda found: _vote(found.startswith(lists.KEY_PREFIXES)),
    ),
    "ssn": _KindRules(
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _make_pattern_labeler(r"(?!000|666|9)...-(?!00)..-(?!0000)....", r".*"),
        lambda found: -_vote(found in lists.SAMPLE_SSNS),
    ),
    "telephone": _KindRules(
        re.compile(
            r"[(0-9](?<![\w.+-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{4}(?![\w-])"
        ),
        _make_pattern_labeler(
            r"(?:\([2-9]..\) |[2-9]..[.-])[2-9]..[.-]....", r"[^(]*\).*|\([^)]*"
        ),
        lambda found: -_vote(_extract_digits(found)[:3] in lists.TOLL_FREE_CODES),
    ),
}
