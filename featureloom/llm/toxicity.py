"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A sentence's probability is a logistic function of its terms, and a document is toxic if any
sentence is (noisy-OR). A single toxic sentence is therefore not diluted by document length, and
the model that scores a document also identifies the sentence. A term is a word such as `fool`, or
a stem such as `fool-` that matches all longer words; stem lengths are learned from the labels.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.documents import join_words_padded, split_words, text_or_empty
from featureloom.llm.noisy_or import BIAS, Bags, fit_weights, select_terms
from featureloom.llm.workers import row_udf
from featureloom.sources.scratch import materialize

_SENTENCE = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
# Tokens longer than `_LONGEST_WORD` are represented only by their stems.
_SHORTEST_STEM = 4
_LONGEST_STEM = 10
_LONGEST_WORD = 100
_PREDICTION_TYPE = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"

# A candidate term must be at least `_MIN_LIFT` times as likely in toxic documents. The selection
# threshold is set so that at most about `_LUCKY_TERMS` of all terms would pass it by chance.
_MIN_LIFT, _LUCKY_TERMS = 2.0, 3
# A longer term replaces a stem if it accounts for more than this fraction of the stem's hits.
_MAJORITY_THRESHOLD = 0.75


class TermFinder:
    """Aho-Corasick matcher that finds a fixed set of terms in one pass over a text."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            self._automaton.add_word(join_words_padded([term]).removesuffix("- "), term)
        self._automaton.make_automaton()

    def by_sentence(self, text: str) -> Iterator[tuple[re.Match, list[str]]]:
        """Yield each sentence that contains a term, along with its matched terms."""
        if self._automaton and any(self._found_in(text)):
            for sentence in _SENTENCE.finditer(text):
                if terms := set(self._found_in(sentence[0])):
                    yield sentence, sorted(terms)

    def _found_in(self, text: str) -> Iterator[str]:
        line = join_words_padded(split_words(text))
        # A word match includes its trailing space; a stem match must be followed by a letter.
        return (
            term
            for end, term in self._automaton.iter(line)
            if line[end + 1 : end + 2] != " "
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model that scores sentences using per-term weights.

    `leak` is the probability that a document with no matching terms is toxic. A sentence with no
    matching terms has probability 0, so length alone never makes a text toxic.
    """

    weights: Mapping[str, float]
    leak: float

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the document score, and the span and score of each sentence predicted toxic."""
        clean_prob, toxic_spans = 1 - self.leak, []
        for sentence, terms in self._finder.by_sentence(text):
            logit = BIAS + sum(self.weights[term] for term in terms)
            toxic_prob = 1 / (1 + math.exp(-logit))
            clean_prob *= 1 - toxic_prob
            if toxic_prob >= 0.5:
                toxic_spans.append((*sentence.span(), toxic_prob))
        return 1 - clean_prob, toxic_spans

    @cached_property
    def _finder(self) -> TermFinder:
        return TermFinder(self.weights)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split reserved for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled documents are sampled by id hash. Spark selects the `max_terms`
    terms most associated with the label and reduces each document to the sentences containing
    them; only these lists of term ids are collected to the driver for fitting.

    Null ids and labels are ignored. Duplicate ids are resolved by taking the maximum label and the
    maximum text. Unless both classes are present, the model predicts nothing as toxic.
    """
    targets = labels.filter(
        F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1)
    )
    targets = targets.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched = targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = F.broadcast(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id")
    examples = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    terms, n_scored = _select_toxic_terms(examples, max_terms)
    if not terms:
        return ToxicityModel({}, 0.0)
    bags = _encode_examples(examples, terms)
    weights, leak = fit_weights(
        bags, select_terms(bags, math.log1p(n_scored / _LUCKY_TERMS))
    )
    return ToxicityModel(
        {terms[term_id]: weight for term_id, weight in weights.items()}, leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and toxic `sentences`.

    Each sentence has `start` and `end` (code points, end exclusive) and a `score` of at least 0.5.
    Scores depend only on the text. Null and empty texts get the model's leak probability; long
    texts are not truncated. Rows are scored independently, so null ids and duplicate rows are
    preserved. Empty input returns no rows. Other columns are ignored.
    """
    return docs.select("doc_id", _toxicity_prediction(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` that score strictly below `threshold`, preserving all columns."""
    return docs.filter(_toxicity_prediction(model)["score"] < threshold)


def _toxicity_prediction(model: ToxicityModel) -> Column:
    return row_udf(model.judge, _PREDICTION_TYPE)(text_or_empty())


def _term_counts(examples: DataFrame) -> DataFrame:
    """Count each `term` overall (`n`) and in toxic texts (`hits`). A word counts once per text."""
    words = F.explode(
        row_udf(lambda text: list(set(split_words(text))), "array<string>")("text")
    )
    by_word = examples.select("toxic", words.alias("word")).groupBy("word")
    by_word = by_word.agg(F.count_if("toxic").alias("hits"), F.count("*").alias("n"))
    full_word = F.when(F.length("word") <= _LONGEST_WORD, F.col("word"))
    stems = (
        F.when(
            F.length("word") > stem_len,
            F.concat(F.substring("word", 1, stem_len), F.lit("-")),
        )
        for stem_len in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    terms = by_word.withColumn(
        "term", F.explode(F.array_compact(F.array(full_word, *stems)))
    )
    return terms.groupBy("term").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> tuple[list[str], int]:
    """Return the terms overrepresented in toxic texts, and the number of terms scored.

    Terms are ranked by descending log-likelihood ratio. A stem is dropped if a longer term accounts
    for most of its hits, because the longer term matches fewer unseen words.
    """
    n_toxic, n_total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if n_toxic in (0, n_total):
        return [], 0
    toxic_rate = n_toxic / n_total
    counts = materialize(_term_counts(examples).filter("n > 1"))
    hits = F.col("hits")
    n = F.col("n")

    def llr_component(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    lift = hits / (n - hits + 0.5) * (1 - toxic_rate) / toxic_rate
    llr = llr_component(hits, n * toxic_rate) + llr_component(
        n - hits, n * (1 - toxic_rate)
    )
    ranked_terms = counts.filter((hits > 1) & (lift >= _MIN_LIFT)).orderBy(
        llr.desc(), "term"
    )
    term_hits = dict(ranked_terms.limit(max_terms).select("term", "hits").collect())
    stems = {
        term: term.removesuffix("-")[:-1][:_LONGEST_STEM] + "-" for term in term_hits
    }
    redundant_stems = {
        stem
        for term, stem in stems.items()
        if term_hits[term] > _MAJORITY_THRESHOLD * term_hits.get(stem, 0)
    }
    return [term for term in term_hits if term not in redundant_stems], counts.count()


def _encode_examples(examples: DataFrame, terms: list[str]) -> Bags:
    """Encode each example as a bag of sentences, each holding indices into `terms`."""
    finder = TermFinder(terms)
    term_ids = {term: term_id for term_id, term in enumerate(terms)}

    def to_bag(text: str) -> list[list[int]]:
        return [
            [term_ids[term] for term in matched]
            for _, matched in finder.by_sentence(text)
        ]

    bag = row_udf(to_bag, "array<array<int>>")("text")
    table = (
        examples.select("doc_id", "toxic", bag.alias("bag")).toArrow().sort_by("doc_id")
    )
    doc_bags = table["bag"].combine_chunks()
    sentences = doc_bags.flatten()
    sentence_idx = sentences.value_parent_indices().to_numpy()
    doc_idx = doc_bags.value_parent_indices().to_numpy()[sentence_idx]
    return Bags(
        table["toxic"].to_numpy(), doc_idx, sentence_idx, sentences.flatten().to_numpy()
    )
