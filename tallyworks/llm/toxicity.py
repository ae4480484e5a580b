"""Toxicity scoring based on fuzzy matches against a lexicon of abusive terms, weighted by context."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrays_zip,
    avg,
    char_length,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    try_divide,
)

from tallyworks.llm import training
from tallyworks.llm.columns import with_text_results
from tallyworks.llm.fuzzy_lexicon import MAX_EDITS, MAX_TERM_LETTERS, FuzzyLexicon
from tallyworks.llm.ragged import RaggedArray, character_mask, code_points
from tallyworks.sources.scratch import Scratch

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_CUES = (
    """you your yours yourself u ur du dich dir dein deine ihr euch tu toi vous votre
    tú eres usted ustedes vosotros""".split()
)
REPORTED_SPEECH_CUES = """said says wrote writes called quoted quote word term slur insult sagte schrieb
    nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término""".split()
QUOTATION_MARKS = "\"'‘’‚“”„«»‹›"
# Treated as part of a word when they appear between two letters.
MASKING_CHARS = "@$*#"
CUE_WINDOW = 4
QUOTATION_WINDOW = 25
WEIGHT_PER_EDIT = 0.8
MIN_WEIGHT = 0.5
# Prior odds that a rare word is abusive.
TERM_PRIOR_ODDS = 1e-4
# Expected fraction of toxic texts among those matching an abusive term at edit distance 0, 1 and 2.
EXPECTED_PRECISION = (0.9, 0.7, 0.7)
CONTEXTS = ("plain", "addressed", "quoted")
# The intercept (log odds with no hits), then the coefficient of log(1 + evidence) for each context.
DEFAULT_COEFFICIENTS = (-3.0, 5.5, 8.0, 1.0)
PRIOR_STRENGTH = 1.0
# Cumulative sums use fixed-point integers so a score does not depend on earlier texts in the batch.
EVIDENCE_UNIT = 2.0**-32


class Term(NamedTuple):
    """A lowercase word and its hit weights, indexed by edit distance."""

    word: str
    weights: tuple[float, ...]

    @classmethod
    def of(cls, word: str) -> Term:
        """Create a term with default weights, allowing one edit for 4+ letters and two for 6+."""
        max_edits = (len(word) >= 4) + (len(word) >= 6)
        return cls(
            word.lower(),
            tuple(WEIGHT_PER_EDIT**distance for distance in range(max_edits + 1)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic regression coefficients used to score its hits.

    ``harmless`` is an allowlist of benign words that resemble a term but never count as hits.
    Term weights are calibrated for texts of up to ``typical_words`` words.
    """

    terms: tuple[Term, ...]
    harmless: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS
    typical_words: float = math.inf

    @classmethod
    def from_words(
        cls, words: Iterable[str], allowlist: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model from a custom word list, without labelled data."""
        return cls(tuple(map(Term.of, words)), tuple(map(str.lower, allowlist)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str | Column = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_hits`` and one evidence column per context, without a shuffle.

    A hit is a word that fuzzy-matches a term; if several terms match, the highest weight is used.
    Its context is the first that applies: ``quoted`` inside quotation marks, ``addressed`` near a
    cue such as "you", ``quoted`` near a cue such as "wrote", otherwise ``plain``. Evidence is
    summed over the whole text. Hits with weight 1 are unaffected by text length, while weaker hits
    are discounted because chance matches are more likely in longer texts. To catch toxic passages
    in long texts, a window of ``typical_words`` words starting at each hit is also scored. The
    maximum score is returned along with its evidence.

    Null and empty texts score the same as texts with no hits. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through,
    including nulls, unless their names collide with an output column.
    """
    lexicon = _build_lexicon(model.terms)
    term_weights = np.zeros((len(model.terms), MAX_EDITS + 1))
    for row, term in zip(term_weights, model.terms):
        row[: len(term.weights)] = term.weights
    coefficients = np.array(model.coefficients)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = _TokenizedTexts(texts)
        word_ids, term_ids, distances = lexicon.matches(words.distinct).T
        word_weights = np.zeros(len(words.distinct))
        np.maximum.at(word_weights, word_ids, term_weights[term_ids, distances])
        hits = np.flatnonzero(
            ((word_weights > 0) & ~words.among(model.harmless))[words.numbers]
        )
        rows = words.starts.row_at(hits)
        evidence = np.zeros((len(texts), len(CONTEXTS)))
        hit_weights = word_weights[words.numbers[hits]]
        noise_weights = (1 - hit_weights) * np.maximum(
            words.starts.lengths[rows] / model.typical_words, 1
        )
        contexts = words.contexts(hits)
        np.add.at(
            evidence, (rows, contexts), hit_weights / (hit_weights + noise_weights)
        )

        is_long = words.starts.lengths[rows] > model.typical_words
        ends = np.minimum(hits + model.typical_words, words.starts.offsets[rows + 1])
        window_evidence = _window_evidence(
            hits[is_long], ends[is_long], contexts[is_long], hit_weights[is_long]
        )
        evidence = np.concatenate([evidence, window_evidence])
        text_ids = np.concatenate([np.arange(len(texts)), rows[is_long]])
        log_odds = training.weighted_sum(_design_matrix(evidence), coefficients)
        order = np.lexsort((-log_odds, text_ids))
        best_indices = order[np.searchsorted(text_ids[order], np.arange(len(texts)))]
        scores = training.sigmoid(log_odds[best_indices])
        return [
            scores,
            np.bincount(rows, minlength=len(texts)),
            *evidence[best_indices].T,
        ]

    evidence_schema = ", ".join(f"{context} double" for context in CONTEXTS)
    return with_text_results(
        docs, text, score_batch, f"score double, n_hits bigint, {evidence_schema}"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = training.MAX_EXAMPLES,
    min_precision: float = 0.8,
    min_share: float = 0.002,
) -> ToxicityModel:
    """Fit the terms, allowlist and context coefficients from ``(doc_id, label)`` rows.

    Samples at most ``max_examples`` labelled documents and removes near-duplicates. A term must
    occur in at least ``min_share`` of the toxic documents (and no fewer than two), and at least
    ``min_precision`` of the documents containing it must be toxic. Neither the candidate terms nor
    the allowlist is capped, so model size is bounded only by the sample. With no labels, the model
    has no terms and gives every text a low score.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = training.sample_labelled_examples(docs, labels, max_examples)
        examples = scratch.save(_deduplicate_examples(sample))
        toxic_count, toxic_share, typical_words = examples.agg(
            F.sum("label"), avg("label"), greatest(avg(size(_lower_words())), lit(1.0))
        ).first()
        if not toxic_count or toxic_share == 1:
            return ToxicityModel(())
        counts = scratch.save(_word_counts(examples))
        is_predictive = col("toxic") >= min_precision * (col("toxic") + col("clean"))
        candidate_counts = counts.filter(
            is_predictive & (col("toxic") >= max(2, min_share * toxic_count))
        )
        candidates = list(
            map(Term.of, _collect_words_by_frequency(candidate_counts, "toxic"))
        )
        terms = _fit_term_weights(candidates, counts, toxic_share)
        benign_matches = scratch.save(
            _fuzzy_match_terms(terms, counts.filter(~is_predictive))
            .select("word", "clean")
            .distinct()
        )
        allowlist = _collect_words_by_frequency(benign_matches, "clean")
        # Avoid label leakage: exclude allowlist entries supported by only one clean example.
        training_allowlist = _collect_words_by_frequency(
            benign_matches.filter("clean > 1"), "clean"
        )
        initial_model = ToxicityModel(
            terms, training_allowlist, typical_words=typical_words
        )
        scored = score_toxicity(examples, initial_model)
        evidence, targets = training.collect_examples(
            scored.select(*CONTEXTS, "label"), max_examples
        )
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = training.fit_logistic(
        _design_matrix(evidence), targets, prior, PRIOR_STRENGTH
    )
    return ToxicityModel(terms, allowlist, tuple(coefficients.tolist()), typical_words)


def _build_lexicon(terms: Sequence[Term]) -> FuzzyLexicon:
    return FuzzyLexicon([(term.word, len(term.weights) - 1) for term in terms])


def _design_matrix(evidence: np.ndarray) -> np.ndarray:
    return training.with_intercept(np.log1p(evidence))


def _window_evidence(
    hits: np.ndarray, ends: np.ndarray, contexts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the evidence per context over each ``[hit, end)`` window, with no length discount."""
    fixed_point_weights = np.zeros((len(hits) + 1, len(CONTEXTS)), np.int64)
    fixed_point_weights[np.arange(len(hits)) + 1, contexts] = np.rint(
        weights / EVIDENCE_UNIT
    )
    prefix_sums = fixed_point_weights.cumsum(axis=0)
    return (prefix_sums[np.searchsorted(hits, ends)] - prefix_sums[:-1]) * EVIDENCE_UNIT


def _lower_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate texts by label and the MinHash of their three-word shingles.

    Otherwise every rare word in a heavily duplicated toxic text would look like an abusive term.
    """
    shingles = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    minhash = array_min(expr(shingles))
    grouped = examples.withColumn("words", _lower_words()).groupBy("label", minhash)
    return grouped.agg(F.min("text").alias("text")).select("text", "label")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return ``(word, toxic, clean, brevity)`` with each word's document frequency per class.

    ``brevity`` is the sum of log(average length / text length) over the toxic texts containing
    the word, with length measured in distinct words.
    """
    texts = examples.select(array_distinct(_lower_words()).alias("words"), "label")
    avg_length = texts.agg(avg(size("words"))).scalar()
    # Cast to decimal so the sum does not depend on task completion order.
    brevity = log(try_divide(avg_length, size("words"))).cast("decimal(8,4)")
    words = texts.select("label", brevity.alias("brevity"), "words").select(
        "label", "brevity", explode("words").alias("word")
    )
    return (
        words.filter(char_length("word") <= MAX_TERM_LETTERS)
        .groupBy("word")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - col("label")).alias("clean"),
            F.sum(col("label") * col("brevity")).alias("brevity"),
        )
    )


def _collect_words_by_frequency(counts: DataFrame, column: str) -> tuple[str, ...]:
    return tuple(row.word for row in counts.orderBy(desc(column), "word").collect())


def _fuzzy_match_terms(terms: Sequence[Term], counts: DataFrame) -> DataFrame:
    """Return one row per fuzzy match of ``word``, adding the ``term`` index and edit ``distance``."""
    lexicon = _build_lexicon(terms)

    def match_batch(words: pa.Array) -> list[pa.Array]:
        matches = lexicon.matches(code_points(words))
        word_ids, term_ids, distances = matches[np.argsort(matches[:, 0])].T
        lengths = np.bincount(word_ids, minlength=len(words))
        return [
            RaggedArray.from_lengths(column, lengths).to_lists()
            for column in (term_ids, distances)
        ]

    matched = with_text_results(
        counts, "word", match_batch, "term array<bigint>, distance array<bigint>"
    )
    return matched.select(*counts.columns, inline(arrays_zip("term", "distance")))


def _fit_term_weights(
    candidates: Sequence[Term], counts: DataFrame, toxic_share: float
) -> tuple[Term, ...]:
    """Estimate hit weights as P(term is abusive) times chance-corrected precision.

    Inexact matches found in multiple clean texts are excluded because they will be allowlisted.
    Precision for misspellings is estimated from words seen only once, as a proxy for unseen words.
    The probability of a chance occurrence is proportional to text length, so a short toxic text is
    strong evidence that its words are abusive, while a long one is weak evidence.
    """
    matches = _fuzzy_match_terms(candidates, counts).filter(
        "distance = 0 OR clean <= 1"
    )
    in_precision_sample = expr("distance = 0 OR toxic + clean = 1").cast("int")
    sums = (
        F.sum(col(label) * mask)
        for mask in (1, in_precision_sample)
        for label in ("toxic", "clean")
    )
    by_distance = matches.groupBy("term", "distance").agg(
        *sums, F.sum("brevity").cast("double")
    )
    totals = np.zeros((5, len(candidates), MAX_EDITS + 1))
    for term_id, distance, *aggregates in by_distance.collect():
        totals[:, term_id, distance] = aggregates
    toxic, clean, sample_toxic, sample_clean, brevity = totals

    expected_precision = np.array(EXPECTED_PRECISION)
    log_ratios = toxic * np.log(expected_precision / toxic_share) + brevity
    log_ratios += clean * np.log((1 - expected_precision) / (1 - toxic_share))
    # Clip at zero so benign fuzzy matches do not penalize a term whose exact spelling is abusive.
    log_odds = (
        np.log(TERM_PRIOR_ODDS)
        + log_ratios[:, 0]
        + log_ratios[:, 1:].clip(min=0).sum(axis=1)
    )
    prior_precision = WEIGHT_PER_EDIT ** np.arange(MAX_EDITS + 1)
    precision = (sample_toxic + prior_precision) / (sample_toxic + sample_clean + 1)
    weights = (
        training.sigmoid(log_odds)[:, None]
        * (precision - toxic_share)
        / (1 - toxic_share)
    )

    cutoffs = np.cumprod(weights >= MIN_WEIGHT, axis=1).sum(axis=1)
    return tuple(
        Term(term.word, tuple(row[: min(cutoff, len(term.weights))]))
        for term, row, cutoff in zip(candidates, weights.tolist(), cutoffs)
        if cutoff
    )


class _TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch, with context lookups."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
        chars = code_points(padded)
        is_word_char = character_mask(np.char.isalnum, chars.values)
        masked_positions = _find_char_positions(MASKING_CHARS, chars.values)
        is_word_char[masked_positions] = (
            is_word_char[masked_positions - 1] & is_word_char[masked_positions + 1]
        )
        words, self.starts = chars.runs(is_word_char)
        self.distinct, self.numbers = words.distinct()

        quotes = _find_char_positions(QUOTATION_MARKS, chars.values)
        quotes = quotes[~(is_word_char[quotes - 1] & is_word_char[quotes + 1])]
        self._word_after_mark = np.searchsorted(self.starts.values, quotes)
        self._mark_opens = is_word_char[quotes + 1] | (chars.values[quotes] == ord("«"))

    def among(self, words: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the distinct words that appear in ``words``."""
        encoded_words = code_points(pa.array(words, pa.string())).to_binary()
        return pc.is_in(self.distinct.to_binary(), encoded_words).to_numpy(
            zero_copy_only=False
        )

    def contexts(self, hits: np.ndarray) -> np.ndarray:
        """Return the ``CONTEXTS`` index for each word position in ``hits``."""
        plain, addressed, quoted = range(len(CONTEXTS))
        conditions = [
            self._in_quotation(hits),
            self._beside(SECOND_PERSON_CUES, hits),
            self._beside(REPORTED_SPEECH_CUES, hits),
        ]
        return np.select(conditions, [quoted, addressed, quoted], plain)

    def _window(self, hits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.starts.row_at(hits)
        offsets = self.starts.offsets
        return (hits - radius).clip(min=offsets[rows]), (hits + radius + 1).clip(
            max=offsets[rows + 1]
        )

    def _beside(self, cues: Sequence[str], hits: np.ndarray) -> np.ndarray:
        cue_positions = np.flatnonzero(self.among(cues)[self.numbers])
        start, end = self._window(hits, CUE_WINDOW)
        return np.searchsorted(cue_positions, end) > np.searchsorted(
            cue_positions, start
        )

    def _in_quotation(self, hits: np.ndarray) -> np.ndarray:
        """Return whether each hit's previous quote opens and next quote closes, within the window."""
        quotes = np.concatenate([[-1], self._word_after_mark, [len(self.numbers) + 1]])
        is_opening = np.concatenate([[False], self._mark_opens, [True]])
        next_quote = np.searchsorted(quotes, hits, side="right")
        start, end = self._window(hits, QUOTATION_WINDOW)
        in_window = (quotes[next_quote - 1] >= start) & (quotes[next_quote] <= end)
        return is_opening[next_quote - 1] & ~is_opening[next_quote] & in_window


def _find_char_positions(chars: str, codepoints: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        character_mask(lambda table: np.isin(table, list(chars)), codepoints)
    )
