"""Toxicity scoring by fuzzy lexicon matching, with each match weighted by its context.

The lexicon is seeded with common insults and extended with words and stems learned from the labels. A Levenshtein
automaton over its trie finds terms and their misspellings. A word's weight is the probability that it is abusive: its
similarity to a term sets the prior, which is updated from the labelled documents containing the word, so that
"crash" is not mistaken for "trash". Quoted matches are down-weighted and direct address is up-weighted. A logistic
model computes the score from the maximum match weight, the maximum window sum, the total weight and the density.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from supplyweave.functions.sql import literal
from supplyweave.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    mix64,
    slice_bounds,
    split_text_batches,
)
from supplyweave.llm.corpus import materialize, select_texts
from supplyweave.llm.levenshtein import SUFFIX_WILDCARD, LexiconAutomaton
from supplyweave.llm.word_context import TokenizedTexts
from supplyweave.operators.relational import aggregate_by

# Seed lexicon of common English insults, used even without labels.
INSULTS = tuple(
    """asshole assholes bastard bastards bitch bitches braindead clown cretin cretins dickhead dimwit dipshit
    disgusting douchebag dumbass fucker fuckers halfwit idiot idiotic idiots imbecile imbeciles jackass loser losers
    lowlife moron moronic morons motherfucker numbskull pathetic scum scumbag scumbags shithead slut stupid trash twat
    wanker whore worthless""".split()
)

_INSULT_PRIOR = 0.97
_STEM_SIMILARITY = 0.8
_STEM_LENGTHS = range(3, 9)
_EXPECTED_TERMS = 30
_TOXIC_GIVEN_TERM = 0.9
_MIN_TERM_WEIGHT = 0.2
_WINDOW_WORDS = 50
_MAX_AUTOMATON_STATES = 200_000
# Intercept, max weight, max window sum, total weight, density. Fitting starts from and regularises towards these.
_PRIOR_COEFFICIENTS = (-5.0, 1.5, 1.5, 0.5, 1.5)
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration coefficients. The default model is untrained and uses only ``INSULTS``.

    ``evidence`` maps words that match the lexicon to their toxic and clean document counts and a reliability weight
    for how independent those documents are. ``log_ratios`` holds the log-likelihood ratios that one clean and one
    toxic document add to a word's log odds.
    """

    insults: tuple[str, ...] = INSULTS
    learned_terms: tuple[str, ...] = ()
    evidence: dict[str, tuple[int, int, float]] = field(default_factory=dict)
    log_ratios: tuple[float, float] = (0.0, 0.0)
    word_prior: float = 1e-3
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null and empty texts are scored as having no matches.

        The score depends only on the row's text, so duplicate rows, invalid ids and other columns have no effect.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(self)
            for texts in (batch.fill_null("") for batch in batches):
                chunks = [
                    extractor.features(texts.slice(start, length))
                    for start, length in slice_bounds(texts)
                ]
                yield pa.array(
                    _sigmoid((np.concatenate(chunks) * self.coefficients).sum(axis=1))
                )

        return arrow_udf(score_batches, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    max_labelled: int = 30_000,
    max_terms: int = 2_000,
    max_evidence: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_labelled`` documents, sampled by id hash. The model stores at most ``max_terms``
    learned terms and the counts of ``max_evidence`` words, which bounds the data sent to executors.
    Null labels and labels of unknown documents are ignored, and a document is toxic if any of its labels is toxic.
    Unless both classes are present, the model uses only ``insults``. For null or duplicate ids, see
    ``corpus.deduplicate_documents``.
    """
    texts = select_texts(docs)
    doc_labels = aggregate_by(
        labels.filter("toxic IS NOT NULL"),
        ["doc_id"],
        "max(CAST(toxic AS INT) != 0) AS toxic",
    )
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    n_labelled, n_toxic = sampled_labels.selectExpr(
        "count(*)", "count_if(toxic)"
    ).first()
    model = ToxicityModel(tuple(dict.fromkeys(insults)))
    if not 0 < n_toxic < n_labelled:
        return model

    sample = materialize(
        texts.join(broadcast(sampled_labels), "doc_id").hint("rebalance")
    )
    model = _learn_lexicon(
        model,
        materialize(_count_words(sample)),
        n_toxic / n_labelled,
        max_terms,
        max_evidence,
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(model)
        for batch in split_text_batches(batches):
            features = extractor.features(
                batch["text"], batch["toxic"].to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "features": features.tolist(),
                }
            )

    features_df = sample.mapInArrow(
        extract_features, "doc_id BIGINT, toxic BOOLEAN, features ARRAY<DOUBLE>"
    )
    examples = features_df.toArrow().sort_by("doc_id")
    coefficients = _calibrate(
        np.array(examples["features"].to_pylist()), examples["toxic"].to_numpy()
    )
    return replace(model, coefficients=coefficients)


def _count_words(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each word, with a reliability weight (``trust``).

    Near-duplicates of one toxic text would make all its rare words look abusive. They repeat each word with the same
    neighbours, so the counts are weighted by neighbour diversity, estimated with two 64-bit sketches.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            vocab_size, text_ids = len(words.vocabulary), np.repeat(
                np.arange(len(batch)), np.diff(words.offsets)
            )
            first_indices = np.unique(
                text_ids * vocab_size + words.codes, return_index=True
            )[1]
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
                text_ids[first_indices]
            ]
            toxic, clean, sketches = (
                first_indices[is_toxic],
                first_indices[~is_toxic],
                np.zeros((2, vocab_size), np.int64),
            )
            for sketch, bits in zip(sketches, _neighbour_bits(words, toxic)):
                np.bitwise_or.at(sketch, words.codes[toxic], bits)
            counts = (
                np.bincount(words.codes[positions], minlength=vocab_size)
                for positions in (toxic, clean)
            )
            yield pa.record_batch(
                [words.vocabulary, *counts, *sketches],
                ["word", "toxic", "clean", "before", "after"],
            )

    partial_counts = sample.mapInArrow(
        count_batches,
        "word STRING, toxic BIGINT, clean BIGINT, before BIGINT, after BIGINT",
    )
    diversity_expr = "least(bit_count(bit_or(before)), bit_count(bit_or(after)))"
    reliability_expr = (
        f"coalesce(try_divide({diversity_expr}, sum(toxic)), 1D) AS trust"
    )
    return aggregate_by(
        partial_counts,
        ["word"],
        "sum(toxic) AS toxic",
        "sum(clean) AS clean",
        reliability_expr,
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix. ``trust`` is the ratio of distinct toxic words to the total toxic count."""
    lengths_expr = f"explode(sequence({_STEM_LENGTHS[0]}, least({_STEM_LENGTHS[-1]}, length(word) - 1))) AS letters"
    return aggregate_by(
        word_counts.filter(f"length(word) > {_STEM_LENGTHS[0]}").selectExpr(
            "*", lengths_expr
        ),
        [f"left(word, letters) || {literal(SUFFIX_WILDCARD)} AS word"],
        "sum(toxic) AS toxic",
        "sum(clean) AS clean",
        "try_divide(count_if(toxic > 0), sum(toxic)) AS trust",
    )


def _neighbour_bits(words: TokenizedTexts, positions: np.ndarray) -> list[np.ndarray]:
    """Hash the previous and the next word at each position to single-bit, 64-bit masks."""
    data, offsets = flatten_bytes(words.vocabulary)
    prefixes = sliding_uint64(data)[offsets[:-1]] << (
        8 * np.maximum(8 - np.diff(offsets), 0)
    ).view(np.uint64)
    bits = 1 << (mix64(prefixes) >> np.uint64(58)).view(np.int64)
    text_ids = words.text_of(positions)
    first = words.offsets[text_ids]
    last = words.offsets[text_ids + 1] - 1
    return [
        bits[words.codes[np.clip(positions + step, first, last)]] for step in (-1, 1)
    ]


def _learn_lexicon(
    model: ToxicityModel,
    word_counts: DataFrame,
    toxic_rate: float,
    max_terms: int,
    max_evidence: int,
) -> ToxicityModel:
    """Extend the lexicon with likely abusive words and stems, and store the counts of words that match a term."""
    p_toxic_given_term = max(_TOXIC_GIVEN_TERM, (1 + toxic_rate) / 2)
    clean_llr = math.log((1 - p_toxic_given_term) / (1 - toxic_rate))
    toxic_llr = math.log(p_toxic_given_term / toxic_rate)
    word_prior = min(
        0.01, _EXPECTED_TERMS / max(word_counts.filter("toxic + clean > 1").count(), 1)
    )
    llr = expr(f"trust * (toxic * {literal(toxic_llr)} + clean * {literal(clean_llr)})")
    min_llr = float(_logit(_MIN_TERM_WEIGHT) - _logit(word_prior))
    is_new_term = (
        (llr >= min_llr)
        & expr("trust * toxic > 1.5")
        & ~col("word").isin(*model.insults)
    )
    candidates = word_counts.union(_count_stems(word_counts)).filter(is_new_term)
    top_terms = candidates.orderBy(llr.desc(), "word").limit(max_terms).collect()
    learned_terms = tuple(row.word for row in top_terms)
    terms = model.insults + learned_terms

    def filter_lexicon_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            yield batch.filter(
                pa.array(
                    [
                        bool(automaton.matches(word))
                        for word in batch["word"].to_pylist()
                    ]
                )
            )

    matched_words = word_counts.mapInArrow(filter_lexicon_matches, word_counts.schema)
    most_frequent = (
        matched_words.orderBy(expr("toxic + clean").desc(), "word")
        .limit(max_evidence)
        .collect()
    )
    evidence = {
        row.word: (row.toxic, row.clean, row.trust) for row in most_frequent + top_terms
    }
    return ToxicityModel(
        model.insults, learned_terms, evidence, (clean_llr, toxic_llr), word_prior
    )


class _FeatureExtractor:
    """Extracts the logistic model's features from texts within a single task."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._terms = model.insults + model.learned_terms
        self._automaton = LexiconAutomaton(self._terms)
        self._term_priors = np.where(
            np.arange(len(self._terms)) < len(model.insults),
            _INSULT_PRIOR,
            model.word_prior,
        )
        self._is_stem = np.array(
            [term.endswith(SUFFIX_WILDCARD) for term in self._terms]
        )
        llr, self._term_trust = self._support(self._terms)
        self._term_odds = _logit(self._term_priors) + llr
        self._term_weights = _sigmoid(self._term_odds)

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return one feature row per text. Pass training ``labels`` for leave-one-out features, to avoid leakage."""
        words = TokenizedTexts(texts)
        positions, weights = self._hits(words, labels)
        weights *= words.intent(positions)
        text_ids = words.text_of(positions)
        max_weight, max_window_sum = np.zeros((2, len(texts)))
        np.maximum.at(max_weight, text_ids, weights)
        np.maximum.at(
            max_window_sum,
            text_ids,
            words.window_sums(positions, _WINDOW_WORDS, positions, weights),
        )
        total_weight = np.bincount(text_ids, weights, len(texts))
        density = 100 * total_weight / (np.diff(words.offsets) + 10)
        return np.column_stack(
            [
                np.ones(len(texts)),
                max_weight,
                *np.log1p([max_window_sum, total_weight, density]),
            ]
        )

    def _hits(
        self, words: TokenizedTexts, labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of words that match the lexicon, and the probability that each is abusive."""
        if len(self._automaton) > _MAX_AUTOMATON_STATES:
            self._automaton = LexiconAutomaton(self._terms)
        vocabulary = words.vocabulary.to_pylist()
        matched = {
            code: matches
            for code, matches in enumerate(map(self._automaton.matches, vocabulary))
            if matches
        }
        match_id_by_code = np.full(len(vocabulary), -1)
        match_id_by_code[list(matched)] = np.arange(len(matched))
        positions = np.flatnonzero(match_id_by_code[words.codes] >= 0)
        if not len(positions):
            return positions, np.empty(0)
        match_ids = match_id_by_code[words.codes[positions]]
        exact_term, fuzzy_term, similarity = (
            np.array(values)[match_ids]
            for values in zip(*map(self._kin, matched.values()))
        )
        llr, reliability = (
            values[match_ids]
            for values in self._support([vocabulary[code] for code in matched])
        )

        fuzzy_log_odds = self._term_odds[fuzzy_term]
        if labels is not None:
            text_ids = words.text_of(positions)
            held_out_llr = np.array(self._model.log_ratios)[
                labels[text_ids].astype(int)
            ]
            key_base = text_ids * len(self._terms)
            text_has_term = np.isin(
                key_base + fuzzy_term, (key_base + exact_term)[exact_term >= 0]
            )
            variant_keys = np.sort(
                (key_base + fuzzy_term)[
                    np.unique(text_ids * len(matched) + match_ids, return_index=True)[1]
                ]
            )
            n_variants = np.searchsorted(
                variant_keys, key_base + fuzzy_term, "right"
            ) - np.searchsorted(variant_keys, key_base + fuzzy_term)
            held_out_counts = np.where(
                self._is_stem[fuzzy_term], n_variants, text_has_term
            )
            llr = llr - reliability * held_out_llr
            fuzzy_log_odds -= (
                held_out_counts * self._term_trust[fuzzy_term] * held_out_llr
            )
        exact_prior = np.where(
            exact_term >= 0, self._term_priors[exact_term], self._model.word_prior
        )
        return positions, _sigmoid(
            _logit(np.maximum(exact_prior, similarity * _sigmoid(fuzzy_log_odds))) + llr
        )

    def _kin(self, matches: tuple[tuple[int, int], ...]) -> tuple[int, int, float]:
        """Return a word's exact term, its best fuzzy or stem term, and the latter's similarity. -1 means no match."""
        exact_term, candidates = -1, [(0.0, -1, 0.0)]
        for term, edits in matches:
            if edits or self._is_stem[term]:
                similarity = (
                    (1 - 2 * edits / len(self._terms[term])) ** edits
                    if edits
                    else _STEM_SIMILARITY
                )
                candidates.append(
                    (self._term_weights[term] * similarity, term, similarity)
                )
            else:
                exact_term = term
        return exact_term, *max(candidates)[1:]

    def _support(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's weighted log-likelihood ratio (LLR) and the reliability weight applied to it."""
        toxic, clean, reliability = (
            np.array([self._model.evidence.get(word, (0, 0, 0.0)) for word in words])
            .reshape(-1, 3)
            .T
        )
        clean_llr, toxic_llr = self._model.log_ratios
        return reliability * (toxic * toxic_llr + clean * clean_llr), reliability


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by coordinate descent.

    Only the intercept may be negative, so a match never lowers the score.
    """
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    log_odds = features @ prior
    columns = np.ascontiguousarray(features.T)
    for _ in range(200):
        for i, column in enumerate(columns):
            probs = _sigmoid(log_odds)
            gradient = column @ (probs - labels) + _PRIOR_STRENGTH * (
                coefficients[i] - prior[i]
            )
            step = np.clip(
                -gradient / (column**2 @ (probs * (1 - probs)) + _PRIOR_STRENGTH), -1, 1
            )
            step = max(step, -coefficients[i]) if i else step
            coefficients[i] += step
            log_odds += step * column
    return tuple(coefficients.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
