"""Score texts for toxicity with gradient-boosted trees over dense features.

The features are hit densities for three lexicons (a default list, plus words and prefixes learned
from the labels), the proximity of hits to second-person words, and the rates of capitals,
punctuation and obfuscation. Isotonic calibration converts the trees' margin to a probability.
Learned lexicons let the model work in any language covered by the labels.

Term counts and features are computed on the executors. The driver collects only the lexicon and one
feature row per example, both bounded in size. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.boosting import CalibratedTrees, fit_calibrated
from tillworks.llm.frames import (
    Columns,
    map_blocks,
    pack_row,
    sanitize_text,
    unpack_row,
    add_computed_columns,
)
from tillworks.llm.samples import collect_examples, sample_labelled_documents
from tillworks.llm.texts import (
    CAPITAL,
    MARK,
    PUNCTUATION,
    CodePointTables,
    to_code_points,
    find_runs,
    unicode_alphabet,
)
from tillworks.sources.scratch import temporary_steps

# Common English insults and swear words.
DEFAULT_LEXICON = """
    asshole bastard bitch bullshit cretin crap dickhead disgusting dumb dumbass fool fuck fucking
    idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid ugly
    worthless
"""
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
"""
# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "*": "*",
}

_STEM_LENGTHS = range(3, 8)
_NEAR_WORDS, _PASSAGE_WORDS = 4, 100
# Cap on one example's contribution to a term's count. A learned term's toxic count must exceed it.
_MAX_TERM_COUNT = 3
# Minimum ratio of a learned term's toxic odds to the base odds.
_MIN_ODDS_RATIO = 30
_FILTER_BITS = 20


class _TokenizedBlock:
    """Words and terms of a block of texts, after lowercasing and leetspeak normalization."""

    def __init__(self, texts: pa.Array, alphabet: CodePointTables):
        self.points, self.bounds = to_code_points(texts)
        self.kinds = alphabet.kinds.take(self.points, mode="clip")
        self.letters = alphabet.lower_case.take(self.points, mode="clip")
        self.in_word = self.kinds >= MARK
        self.masks = self._unmask()
        self.words = find_runs(self.in_word, self.bounds)

    def _unmask(self) -> np.ndarray:
        """Decode up to two leetspeak characters before a letter and return their positions."""
        replacements = np.zeros(128, np.uint8)
        replacements[list(map(ord, LEETSPEAK_MAP))] = list(
            map(ord, LEETSPEAK_MAP.values())
        )
        positions = np.flatnonzero(replacements.take(self.points, mode="clip") > 0)
        positions = positions[
            arrays.lookup_sorted(self.bounds, positions + 1) == len(self.bounds)
        ]
        for _ in range(2):
            self.in_word[positions] = self.in_word[positions + 1]
        positions = positions[self.in_word[positions]]
        self.letters[positions] = replacements[self.points[positions]]
        return positions

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's hash and source word index. Whole words come first, in order."""
        hashes = arrays.SpanHashes(self.letters)
        starts = self.words.starts
        terms = [hashes.of(starts, self.words.ends)]
        word_idx = [np.arange(len(starts))]
        for length in _STEM_LENGTHS:
            word_idx.append(np.flatnonzero(self.words.lengths > length))
            terms.append(
                ~hashes.of(starts[word_idx[-1]], starts[word_idx[-1]] + length)
            )
        return np.concatenate(terms).view(np.int64), np.concatenate(word_idx)

    def style(self) -> dict[str, np.ndarray]:
        """Compute each text's rates of capitals, punctuation and obfuscation."""

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, self.bounds))

        char_counts = np.maximum(np.diff(self.bounds), 1)
        word_counts = np.maximum(self.words.counts, 1)
        is_repeat = (self.letters == np.roll(self.letters, 1)) & self.in_word
        is_repeat[self.words.starts] = False
        return {
            "capitals": count_per_text(np.flatnonzero(self.kinds == CAPITAL))
            / char_counts,
            "punctuation": count_per_text(np.flatnonzero(self.kinds == PUNCTUATION))
            / char_counts,
            "exclamations": count_per_text(np.flatnonzero(self.points == ord("!")))
            / word_counts,
            "masked_letters": count_per_text(self.masks) / word_counts,
            "stretched_letters": count_per_text(
                np.flatnonzero(is_repeat[1:] & is_repeat[:-1])
            )
            / word_counts,
            "lone_letters": count_per_text(self.words.starts[self.words.lengths == 1])
            / word_counts,
        }


class Lexicon:
    """Learned terms with their counts in toxic and clean examples, plus the default word lists."""

    def __init__(self, counts: pa.Table, base_odds: float, alphabet: CodePointTables):
        counts = counts.sort_by("term")
        self._terms, self._toxic, self._clean = (
            counts[name].to_numpy() for name in ("term", "toxic", "clean")
        )
        self._base_odds = base_odds
        self._alphabet = alphabet
        self._stock, self._second_person = map(
            self._hashes, (DEFAULT_LEXICON, SECOND_PERSON_WORDS)
        )
        # Almost no terms in a text are listed. This prefilter rejects the rest with one lookup.
        self._may_be_listed = np.zeros(1 << _FILTER_BITS, bool)
        for term_hashes in self._terms, self._stock, self._second_person:
            self._may_be_listed[term_hashes >> (64 - _FILTER_BITS)] = True

    def _hashes(self, words: str) -> np.ndarray:
        terms, _ = _TokenizedBlock(pa.array([words]), self._alphabet).terms()
        return terms[: len(words.split())]

    def features(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Compute the dense features of each text.

        Pass ``labels`` for texts the lexicon was trained on. Each text is then excluded from the
        counts used for its own features (leave-one-out), which avoids target leakage.
        """
        tokenized = _TokenizedBlock(texts, self._alphabet)
        bounds = tokenized.words.bounds
        terms, word_idx = tokenized.terms()
        candidates = np.flatnonzero(self._may_be_listed[terms >> (64 - _FILTER_BITS)])
        terms = terms[candidates]
        word_idx = word_idx[candidates]
        is_whole_word = candidates < bounds[-1]

        text_idx = _get_text_indices(word_idx, bounds)
        evidence = self._evidence(terms, text_idx, labels)
        is_default = np.isin(terms, self._stock)
        is_learned = evidence > 0
        hit_masks = {
            "stock": is_default,
            "word": is_learned & is_whole_word,
            "stem": is_learned & ~is_whole_word,
            "any": is_default | is_learned,
        }
        word_counts = np.maximum(np.diff(bounds), 1)
        features = tokenized.style()
        for name, is_hit in hit_masks.items():
            hits = np.diff(np.searchsorted(np.unique(word_idx[is_hit]), bounds))
            features |= {f"{name}_hits": hits, f"{name}_density": hits / word_counts}
        features["strongest_evidence"] = _max_per_text(evidence, text_idx, len(texts))
        features["evidence_density"] = (
            np.bincount(text_idx, evidence**2, len(texts)) / word_counts
        )
        second_person_idx = word_idx[np.isin(terms, self._second_person)]
        return features | _compute_proximity_features(
            np.unique(word_idx[hit_masks["any"]]), second_person_idx, bounds
        )

    def _evidence(
        self, terms: np.ndarray, text_idx: np.ndarray, labels: np.ndarray | None
    ) -> np.ndarray:
        """Return each term's log odds in excess of the hit threshold, or 0 if it is not a hit."""
        term_idx = arrays.lookup_sorted(self._terms, terms)
        toxic, clean = (
            np.append(counts, 0)[term_idx] for counts in (self._toxic, self._clean)
        )
        if labels is not None:
            term_text_keys = term_idx * len(labels) + text_idx
            _, inverse, term_freqs = np.unique(
                term_text_keys, return_inverse=True, return_counts=True
            )
            own_counts = np.minimum(term_freqs[inverse], _MAX_TERM_COUNT) * (
                term_idx < len(self._terms)
            )
            toxic = toxic - own_counts * labels[text_idx]
            clean = clean - own_counts * (1 - labels[text_idx])
        ratios = toxic / (clean + 1) / (self._base_odds * _MIN_ODDS_RATIO)
        return np.log(np.maximum(ratios, 1)) * (toxic > _MAX_TERM_COUNT)


def _get_text_indices(word_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, word_idx, side="right") - 1


def _max_per_text(
    values: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    maxima = np.zeros(num_texts)
    np.maximum.at(maxima, text_idx, values)
    return maxima


def _compute_proximity_features(
    hits: np.ndarray, second_person_idx: np.ndarray, bounds: np.ndarray
) -> Columns:
    """Measure how close each text's lexicon hits are to second-person words and to each other."""
    text_idx = _get_text_indices(hits, bounds)
    num_texts = len(bounds) - 1
    padded = np.concatenate([[-1], second_person_idx, bounds[-1:]])
    next_idx = np.searchsorted(padded, hits)
    prev_pos = padded[next_idx - 1]
    next_pos = padded[next_idx]
    distances = np.minimum(
        np.where(prev_pos >= bounds[text_idx], hits - prev_pos, np.inf),
        np.where(next_pos < bounds[text_idx + 1], next_pos - hits, np.inf),
    )
    passage_ends = np.minimum(hits + _PASSAGE_WORDS, bounds[text_idx + 1])
    passage_hits = np.searchsorted(hits, passage_ends) - np.arange(len(hits))
    return {
        "second_person_proximity": _max_per_text(
            1 / np.maximum(distances, 1), text_idx, num_texts
        ),
        "addressed_hits": np.bincount(text_idx, distances <= _NEAR_WORDS, num_texts),
        "hits_in_one_passage": _max_per_text(passage_hits, text_idx, num_texts),
    }


def _to_feature_matrix(features: Columns) -> np.ndarray:
    return np.column_stack(list(features.values()))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.trees.probabilities(
            _to_feature_matrix(self.lexicon.features(texts))
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 15_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents labelled 1 (toxic) or 0 (clean).

    The lexicon keeps up to ``max_terms`` terms, ranked by frequency in toxic examples. If only one
    class is present, every text gets that label as its score; with no examples, the score is 0.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label_column, max_examples, id_column, text_column
    )
    with temporary_steps(documents.sparkSession) as materialize:
        sample_df = materialize(sample_df)
        lexicon = _learn_lexicon(sample_df, max_terms)

        def compute_training_features(rows: pa.StructArray) -> Columns:
            matrix = _to_feature_matrix(
                lexicon.features(rows.field("text"), rows.field("label").to_numpy())
            )
            return {"features": list(matrix)}

        features_df = add_computed_columns(
            sample_df,
            F.struct("text", "label"),
            compute_training_features,
            "features array<double>",
        )
        examples = collect_examples(features_df, "features", max_examples)
    feature_matrix = np.array(examples["features"].to_numpy().tolist())
    return ToxicityModel(
        lexicon, fit_calibrated(feature_matrix, examples["label"].to_numpy())
    )


def _count_terms_by_label(
    alphabet: CodePointTables, examples: pa.RecordBatch
) -> Columns:
    tokenized = _TokenizedBlock(examples["text"], alphabet)
    terms, word_idx = tokenized.terms()
    encoded = pa.array(terms).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_text_keys = (
        term_ids * len(examples)
        + arrays.get_segment_ids(tokenized.words.bounds)[word_idx]
    )
    term_text_keys, term_freqs = np.unique(term_text_keys, return_counts=True)
    term_idx, text_idx = np.divmod(term_text_keys, len(examples))
    counts = np.zeros((2, len(encoded.dictionary)), np.int64)
    np.add.at(
        counts,
        (examples["label"].to_numpy()[text_idx], term_idx),
        np.minimum(term_freqs, _MAX_TERM_COUNT),
    )
    return {"term": encoded.dictionary, "toxic": counts[1], "clean": counts[0]}


def _learn_lexicon(sample_df: DataFrame, max_terms: int) -> Lexicon:
    alphabet = unicode_alphabet()
    num_toxic, num_clean = sample_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    base_odds = (num_toxic + 1) / (num_clean + 1)
    counts = (
        map_blocks(
            sample_df,
            partial(_count_terms_by_label, alphabet),
            "term bigint, toxic long, clean long",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") > _MAX_TERM_COUNT)
        # Also keep terms that only qualify as hits when one clean example is left out.
        .filter(
            F.col("toxic")
            >= (F.col("clean") + 1 - _MAX_TERM_COUNT) * base_odds * _MIN_ODDS_RATIO
        )
    )
    top_terms = counts.orderBy(F.desc("toxic"), "term").limit(max_terms)
    return Lexicon(top_terms.toArrow(), base_odds, alphabet)


def score(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the calibrated probability that the text is labelled toxic.

    Null or empty text is scored with all-zero features. Long texts are not truncated. Rows are
    scored independently, so duplicate rows get the same score and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": model.probabilities(texts)}

    return add_computed_columns(
        documents, sanitize_text(text_column), score_batch, "score double"
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below the threshold, with all input columns unchanged."""
    packed_df = pack_row(documents, text=F.col(text_column))
    return unpack_row(score(packed_df, model).filter(F.col("score") < threshold))
