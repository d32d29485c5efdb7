"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A wrapper is initialised from one page
and aligned with each subsequent page. Each mismatch generalises it: an element missing from either
side becomes optional, a recurrence of an earlier element turns the range between them into a
repeated group, and differing texts become a slot. Two wrappers can be aligned in the same way, so a
site's wrapper can be built by merging partial wrappers.

Short runs of containers with the same label, such as layout table cells, are numbered and aligned
by position. They are collapsed into one repeated term only when their count differs between pages.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Set
from dataclasses import dataclass, field, fields, replace
from functools import wraps
from itertools import zip_longest

import xxhash

from featureloom.llm.html_blocks import TEXT, Block

# A slot is template text if it has at least this many distinct articles per distinct text.
_ARTICLES_PER_TEMPLATE_TEXT = 3
# Above this count, sibling containers with the same label are treated as a list, not a layout.
_MAX_NUMBERED = 8
# Shared by all terms without checksums, since an empty set uses more memory than a term.
_EMPTY_SET: Set[int] = frozenset()


def once_per_term(function: Callable) -> Callable:
    """Cache the result of `function` on a term until that term is realigned.

    This keeps the cost of processing a page proportional to its size, regardless of wrapper size.
    """

    @wraps(function)
    def memoized(term: "Term"):
        if term.derived is None:
            term.derived = {}
        if function not in term.derived:
            term.derived[function] = function(term)
        return term.derived[function]

    return memoized


@dataclass(slots=True)
class Term:
    """An element or text node of a wrapper, with counts aggregated over all its matches.

    `number` is its position among siblings with the same label, or 0 if it matches all of them.
    `repeated` means it is in a repeated group, and `continues` means the previous term is in the
    same group. `texts` and `articles` hold the checksums of a slot's texts and of the articles they
    appeared with. When those are counted outside the wrapper, `n_texts` and `n_articles` are used
    instead.
    """

    label: str
    number: int = 0
    optional: bool = False
    repeated: bool = False
    continues: bool = False
    seen: int = 0
    chars: int = 0
    link_chars: int = 0
    texts: Set[int] = _EMPTY_SET
    articles: Set[int] = _EMPTY_SET
    n_texts: int = 0
    n_articles: int = 0
    terms: list["Term"] = field(default_factory=list)
    derived: dict | None = field(default=None, init=False, repr=False, compare=False)

    @property
    def is_template_text(self) -> bool:
        n_texts = self.n_texts or len(self.texts)
        n_articles = self.n_articles or len(self.articles)
        return 0 < n_texts * _ARTICLES_PER_TEMPLATE_TEXT <= n_articles

    def slots(self) -> Iterator["Term"]:
        """Yield the text terms of this subtree in document order."""
        if self.label == TEXT:
            yield self
        for term in self.terms:
            yield from term.slots()

    def size(self) -> int:
        return 1 + sum(term.size() for term in self.terms)

    def expression(self) -> str:
        """Render the term in regex notation, with `#slot` for variable text, otherwise `#fixed`."""
        if self.label == TEXT:
            return "#slot" if (self.n_texts or len(self.texts)) > 1 else "#fixed"
        groups: list[list[Term]] = []
        for term in self.terms:
            groups.append([*groups.pop(), term] if term.continues else [term])
        rendered_groups = []
        for group in groups:
            group_expr = " ".join(
                term.expression() + "?" * term.optional for term in group
            )
            rendered_groups.append(
                f"({group_expr})+" if group[0].repeated else group_expr
            )
        return f"{self.label}[{' '.join(rendered_groups)}]"

    def place(self, label: str, number: int) -> int | None:
        positions = _positions_by_key(self)
        return positions.get((label, number), positions.get((label, 0)))

    def places(self, block: Block) -> list[int | None]:
        """Return the index in `terms` for each child of `block`, or None for unmatched children."""
        return [
            self.place(child.label, n)
            for child, n in zip(block.children, _child_numbers(block))
        ]

    def matches(self, block: Block) -> bool:
        required, group_bounds = _find_anchors(self)

        def can_skip(start: int, stop: int) -> bool:
            return bisect_left(required, start) == bisect_left(required, stop)

        position = -1
        for child, target in zip(block.children, self.places(block)):
            if target is None or not (child.text or self.terms[target].matches(child)):
                return False
            if target <= position:
                group = bisect_left(group_bounds, target + 1)
                start, stop = group_bounds[group - 1 : group + 1]
                is_in_group = self.terms[target].repeated and position < stop
                if not (is_in_group and can_skip(position + 1, stop)):
                    return False
                position = start - 1
            if not can_skip(position + 1, target):
                return False
            position = target
        return can_skip(position + 1, len(self.terms))


class Wrapper:
    """The inferred expression for one site, with terms covering every node of its pages."""

    def __init__(self, root: Term | None = None) -> None:
        self.root = root or Term("body")
        self.size = self.root.size()

    @classmethod
    def from_json(cls, json_str: str) -> "Wrapper":
        def decode(values: list) -> Term:
            term = Term(*values[:-1], [decode(child) for child in values[-1]])
            term.texts, term.articles = _merge_sets(
                _EMPTY_SET, term.texts
            ), _merge_sets(_EMPTY_SET, term.articles)
            return term

        return cls(root=decode(json.loads(json_str)))

    @classmethod
    def from_parts(cls, parts: Iterable["Wrapper"]) -> "Wrapper":
        """Merge partial wrappers into one. `parts` may be mutated and must not be reused.

        Similarly sized parts are merged first, to avoid traversing a large wrapper per small one.
        """
        stack = [cls()]
        for part in parts:
            stack.append(part)
            while len(stack) > 1 and stack[-2].size <= 2 * stack[-1].size:
                top = stack.pop()
                stack[-1].add_wrapper(top)
        for part in stack[1:]:
            stack[0].add_wrapper(part)
        return stack[0]

    def to_json(self) -> str:
        names = [term_field.name for term_field in fields(Term) if term_field.init]

        def encode(obj: Term | Set[int]) -> list:
            return (
                [getattr(obj, name) for name in names]
                if isinstance(obj, Term)
                else sorted(obj)
            )

        return json.dumps(self.root, default=encode, separators=(",", ":"))

    def add_page(self, page: Block) -> None:
        """Generalise the wrapper to also match `page`."""
        # Identify an article by its longest text, so duplicates don't make it look like a template.
        article_checksum = _checksum(max(page.texts(), key=len, default=""))
        self._align(self.root, _literal_term(page, 0, article_checksum))

    def add_wrapper(self, other: "Wrapper") -> None:
        """Generalise the wrapper to also match all pages of `other`."""
        self._align(self.root, other.root)

    def take_checksums(self) -> list[tuple[Set[int], Set[int]]]:
        """Remove and return each slot's `texts` and `articles` for external counting."""
        checksums = []
        for slot in self.root.slots():
            checksums.append((slot.texts, slot.articles))
            slot.texts = slot.articles = _EMPTY_SET
        return checksums

    def slot_numbers(self, part: "Wrapper") -> list[int]:
        """Map each slot of an already merged `part` to its slot index in this wrapper."""
        slot_indices = _slot_numbers(self.root)

        def map_slots(term: Term, sample: Term) -> Iterator[int]:
            if term.label == TEXT:
                yield slot_indices[id(term)]
            for child in sample.terms:
                yield from map_slots(
                    term.terms[term.place(child.label, child.number)], child
                )

        return list(map_slots(self.root, part.root))

    def matches(self, page: Block) -> bool:
        return self.root.matches(page)

    def fitted_to(self, page: Block) -> "Wrapper":
        """Return this wrapper if it matches `page`, otherwise a copy generalised to match it."""
        if self.matches(page):
            return self
        copy = Wrapper()
        copy.add_wrapper(self)
        copy.add_page(page)
        return copy

    def _align(self, term: Term, sample: Term) -> None:
        term.derived = None
        if term.label == TEXT:
            term.chars += sample.chars
            term.link_chars += sample.link_chars
            term.texts = _merge_sets(term.texts, sample.texts)
            term.articles = _merge_sets(term.articles, sample.articles)
            # A new page may collapse already counted slots whose overlap is unknown. Merge their
            # counts conservatively, so that text is kept rather than treated as template text.
            term.n_texts += sample.n_texts
            term.n_articles = max(term.n_articles, sample.n_articles)
        elif list_labels := _labels_with_count_mismatch(term, sample):
            self.size -= term.size() - 1
            previous, term.terms, term.seen = _clear_numbering(term, list_labels), [], 0
            self._align(term, previous)
            self._align_terms(term, _clear_numbering(sample, list_labels))
        else:
            self._align_terms(term, sample)
        term.seen += sample.seen

    def _align_terms(self, term: Term, sample: Term) -> None:
        terms = term.terms
        position = -1
        group_start = None
        keys = [(child.label, child.number) for child in terms]
        known_keys = set(keys)
        for incoming, next_term in zip_longest(sample.terms, sample.terms[1:]):
            key = incoming.label, incoming.number
            group_start = group_start if incoming.continues else None
            if key not in known_keys:
                in_group = position + 1 < len(terms) and terms[position + 1].continues
                is_optional = term.seen > 0 or position + 1 < len(terms)
                terms.insert(position + 1, Term(*key, is_optional, in_group, in_group))
                keys.insert(position + 1, key)
                known_keys.add(key)
                self.size += 1
            is_next = keys[position + 1 : position + 2] == [key]
            target = position + 1 if is_next else keys.index(key)
            group_start = group_start or key
            _allow_transition(terms, position, target)
            position = target
            terms[target].optional |= incoming.optional
            if incoming.repeated and not (next_term and next_term.continues):
                _allow_transition(terms, target, keys.index(group_start))
            self._align(terms[target], incoming)
        for skipped in terms[position + 1 :]:
            skipped.optional = True


@once_per_term
def _positions_by_key(term: Term) -> dict[tuple[str, int], int]:
    return {
        (child.label, child.number): index for index, child in enumerate(term.terms)
    }


@once_per_term
def _slot_numbers(root: Term) -> dict[int, int]:
    return {id(slot): index for index, slot in enumerate(root.slots())}


@once_per_term
def _find_anchors(term: Term) -> tuple[list[int], list[int]]:
    """Return the indices of the required child terms and the boundaries of all child groups."""
    required = [index for index, child in enumerate(term.terms) if not child.optional]
    group_starts = [
        index for index, child in enumerate(term.terms) if not child.continues
    ]
    return required, [*group_starts, len(term.terms)]


def _child_numbers(block: Block) -> list[int]:
    """Return the `Term.number` of each child."""
    labels = [child.label for child in block.children if child.is_container]
    if not labels:
        return [0] * len(block.children)
    totals = Counter(labels)
    running_counts = Counter()
    numbers = []
    for child in block.children:
        running_counts[child.label] += 0 < totals[child.label] <= _MAX_NUMBERED
        numbers.append(running_counts[child.label])
    return numbers


def _literal_term(block: Block, number: int, article_checksum: int) -> Term:
    """Build a term that matches only this block."""
    if block.tag != TEXT:
        terms = [
            _literal_term(*child, article_checksum)
            for child in zip(block.children, _child_numbers(block))
        ]
        return Term(block.label, number, seen=1, terms=terms)
    return Term(
        TEXT,
        seen=1,
        chars=len(block.text),
        link_chars=block.link_chars,
        texts={_checksum(block.text)},
        articles={article_checksum},
    )


def _labels_with_count_mismatch(term: Term, sample: Term) -> set[str]:
    """Return the child labels that occur on both sides with different counts."""
    left, right = (
        {(child.label, child.number) for child in side.terms} for side in (term, sample)
    )
    if left == right:
        return set()
    return dict(left ^ right).keys() & dict(left).keys() & dict(right).keys()


def _clear_numbering(term: Term, labels: set[str]) -> Term:
    terms = [
        replace(child, number=0) if child.label in labels else child
        for child in term.terms
    ]
    return replace(term, terms=terms)


def _checksum(text: str) -> int:
    """Hash `text` to 63 bits so that the result fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _merge_sets(existing: Set[int], new_values: Collection[int]) -> Set[int]:
    """Return the union of both inputs, updating `existing` in place unless it is empty."""
    if not existing:
        return set(new_values) if new_values else _EMPTY_SET
    existing.update(new_values)
    return existing


def _group_bounds(terms: list[Term], first: int, last: int) -> tuple[int, int]:
    """Return slice bounds covering `first` through `last` and any groups they overlap."""
    while terms[first].continues:
        first -= 1
    while last + 1 < len(terms) and terms[last + 1].continues:
        last += 1
    return first, last + 1


def _mark_repeated(terms: list[Term], first: int, last: int) -> None:
    """Merge terms `first` through `last` and any overlapping groups into one repeated group."""
    if terms[first].repeated and all(
        term.continues for term in terms[first + 1 : last + 1]
    ):
        return
    first, stop = _group_bounds(terms, first, last)
    # A merged subgroup must still be able to repeat without the rest of the new group.
    has_subgroup = any(term.repeated for term in terms[first:stop])
    for i, term in enumerate(terms[first:stop]):
        term.repeated, term.continues, term.optional = (
            True,
            i > 0,
            term.optional or has_subgroup,
        )


def _allow_transition(terms: list[Term], position: int, target: int) -> None:
    """Resolve a mismatch by allowing the term at `target` to follow the one at `position`."""
    if target <= position:
        _mark_repeated(terms, target, position)
    for skipped in _terms_between(terms, position, target):
        skipped.optional = True


def _terms_between(terms: list[Term], position: int, target: int) -> list[Term]:
    """Return the terms skipped from `position` to `target`, wrapping around the group if needed."""
    if target > position:
        return terms[position + 1 : target]
    start, stop = _group_bounds(terms, target, position)
    return terms[position + 1 : stop] + terms[start:target]
