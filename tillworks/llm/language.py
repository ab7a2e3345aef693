"""Span-level language identification.

A word is a run of letters in a single script. The script restricts the candidates to the languages
that use it, and a naive Bayes model over character unigrams, character trigrams and whole words
scores the word for each candidate. The Viterbi algorithm then finds the label sequence with the
highest total score, minus a penalty for each language switch.

Feature counting is distributed, the model size is fixed per language, and inference needs no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.frames import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    sanitize_text,
    add_computed_columns,
)
from tillworks.llm.texts import (
    LETTER,
    MARK,
    CodePointTables,
    Runs,
    to_code_points,
    find_runs,
    unicode_alphabet,
)
from tillworks.session import create_small_dataframe

UNDETERMINED_LANGUAGE = "und"

# Unicode ranges for each script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_INHERITED_SCRIPT = _OTHER_SCRIPT + 1

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Minimum fraction of a language's letters that a script must cover to count as one of its scripts.
_MIN_SCRIPT_FRACTION = 0.02
# Interpolation weight for smoothing each language's frequencies toward the mean of all languages.
_SMOOTHING = 0.05
# A word's features overlap and are not independent observations, so each is down-weighted.
_EVIDENCE_WEIGHT = 0.4
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = (
    "language string, score double,"
    " spans array<struct<start: int, end: int, language: string, confidence: double>>"
)


@dataclass(frozen=True)
class _WordFeatures:
    """Word boundaries, scripts and hashed feature buckets for a block of texts."""

    runs: Runs
    text_bounds: np.ndarray
    scripts: np.ndarray
    word_buckets: np.ndarray
    letter_buckets: np.ndarray
    triple_buckets: np.ndarray


class _FeatureExtractor:
    """Extracts words and their hashed features. Characters outside any word map to bucket 0."""

    def __init__(self, unicode_tables: CodePointTables):
        scripts = np.full(len(unicode_tables.kinds), _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                scripts[first : last + 1] = script_id
        scripts[unicode_tables.kinds < LETTER] = 0
        scripts[unicode_tables.kinds == MARK] = _INHERITED_SCRIPT
        self._scripts = scripts
        self._lower_case = unicode_tables.lower_case

    def words(self, texts: pa.Array) -> _WordFeatures:
        code_points, bounds = to_code_points(texts)
        scripts = self._scripts.take(code_points, mode="clip")
        marks = find_runs(scripts == _INHERITED_SCRIPT, bounds)
        inherited = np.where(
            np.isin(marks.starts, bounds), 0, scripts[marks.starts - 1]
        )
        scripts[arrays.concat_ranges(marks.starts, marks.lengths)] = np.repeat(
            inherited, marks.lengths
        )

        runs = find_runs(scripts, bounds)
        in_word = scripts > 0
        letters = self._lower_case.take(code_points, mode="clip")
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[runs.starts] = next_letters[runs.ends - 1] = ord(" ")
        unigram_hashes = letters * np.uint32(0x9E3779B1)
        trigram_hashes = (
            unigram_hashes
            + prev_letters * np.uint32(0x85EBCA77)
            + next_letters * np.uint32(0xC2B2AE3D)
        )
        word_hashes = arrays.SpanHashes(letters).of(runs.starts, runs.ends)
        return _WordFeatures(
            runs,
            bounds,
            scripts[runs.starts],
            (word_hashes >> (64 - _BUCKET_BITS)).astype(np.intp),
            ((unigram_hashes >> (32 - _BUCKET_BITS)) * in_word).astype(np.intp),
            ((trigram_hashes >> (32 - _BUCKET_BITS)) * in_word).astype(np.intp),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature bucket weights and the scripts each language is a candidate for."""

    languages: list[str]
    weights: np.ndarray
    candidate_for: np.ndarray
    reader: _FeatureExtractor

    def label(self, texts: pa.Array, switch_penalty: float) -> Columns:
        words = self.reader.words(texts)
        scores = self._word_scores(words)
        path = viterbi(scores, words.runs.bounds, switch_penalty)
        spans = find_runs(path + 1, words.runs.bounds)
        span_word_bounds = np.append(spans.starts, len(path))
        span_labels = path[spans.starts]

        span_scores = arrays.reduce_segments(
            np.add, scores.T.astype(np.float64), span_word_bounds
        )
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(span_labels)), span_labels
        ] / likelihoods.sum(axis=1)

        text_ids = arrays.get_segment_ids(spans.bounds)
        letters_per_span = arrays.reduce_segments(
            np.add, words.runs.lengths, span_word_bounds
        )
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts, (text_ids, span_labels), letters_per_span * confidence
        )
        letters_per_text = arrays.reduce_segments(
            np.add, letters_per_span, spans.bounds
        )
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        span_structs = arrays.to_struct_array(
            start=words.runs.starts[spans.starts] - words.text_bounds[text_ids],
            end=words.runs.ends[spans.ends - 1] - words.text_bounds[text_ids],
            language=names.take(span_labels),
            confidence=confidence,
        )
        return {
            "language": names.take(
                np.where(
                    letters_per_text, weighted_counts.argmax(axis=1), len(names) - 1
                )
            ),
            "score": weighted_counts.max(axis=1) / np.maximum(letters_per_text, 1),
            "spans": arrays.to_list_array(span_structs, spans.bounds),
        }

    def _word_scores(self, words: _WordFeatures) -> np.ndarray:
        """Return a (language, word) score matrix, skipping languages with no matching script."""
        scores = np.full(
            (len(self.languages), len(words.scripts)), _EXCLUDED_SCORE, np.float32
        )
        for language_scores, weights, script_mask in zip(
            scores, self.weights, self.candidate_for
        ):
            is_candidate = script_mask.take(words.scripts)
            if is_candidate.any():
                letter_scores = weights.take(words.letter_buckets) + weights.take(
                    words.triple_buckets
                )
                word_scores = np.add.reduceat(letter_scores, words.runs.starts)
                np.add(
                    word_scores,
                    weights[words.word_buckets],
                    out=language_scores,
                    where=is_candidate,
                )
        return scores


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each word from (state, word) scores; ``bounds`` delimits the texts.

    All texts are decoded together, one word per step. They are ordered longest first, so the active
    texts form a prefix and each step operates on slices. Ties are broken in favor of the current
    state, then the lowest state index.
    """
    lengths = np.diff(bounds)
    steps = arrays.concat_ranges(0, lengths)
    step_bounds = arrays.lengths_to_bounds(np.bincount(steps))
    length_ranks = np.argsort(np.argsort(-lengths))
    time_major_indices = step_bounds[steps] + np.repeat(length_ranks, lengths)

    # Score of the best path into each state, relative to the best path into any state.
    relative_scores = np.empty_like(scores)
    relative_scores[:, time_major_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(step_bounds[:-1].tolist(), step_bounds[1:].tolist()):
        current = np.maximum(previous[:, : end - start], -penalty)
        current += relative_scores[:, start:end]
        current -= np.maximum.reduce(current)
        relative_scores[:, start:end] = previous = current
    relative_scores = relative_scores.take(time_major_indices, axis=1)

    # Backtrack one span at a time, jumping to where the path last switched into its current state.
    switches = np.roll(relative_scores < -penalty, 1, axis=1) | (steps == 0)
    last_switch = np.maximum.accumulate(
        switches * np.arange(len(steps), dtype=np.int32), axis=1
    )
    path = np.empty(len(steps), np.int64)
    span_ends = bounds[1:][lengths > 0] - 1
    while len(span_ends):
        states = relative_scores[:, span_ends].argmax(axis=0)
        span_starts = last_switch[states, span_ends]
        path[arrays.concat_ranges(span_starts, span_ends - span_starts + 1)] = (
            np.repeat(states, span_ends - span_starts + 1)
        )
        span_ends = span_starts[steps[span_starts] > 0] - 1
    return path


def fit(
    documents: DataFrame,
    *,
    language_column: str = "lang",
    text_column: str = "text",
    examples_per_language: int = 5_000,
    max_languages: int = 500,
) -> LanguageModel:
    """Train a language identifier on labelled documents, ignoring null labels and texts.

    Languages with more than ``examples_per_language`` documents are randomly downsampled to about
    that many. The model uses 256 KB per language. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    labelled = documents.select(
        F.col(language_column).cast("string").alias("name"),
        F.col(text_column).alias("text"),
    ).dropna()
    sorted_counts = labelled.groupBy("name").count().orderBy(F.desc("count"), "name")
    language_counts = sorted_counts.take(max_languages + 1)
    if len(language_counts) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    sampling_rates = create_small_dataframe(
        documents.sparkSession,
        [
            (name, index, examples_per_language / count)
            for index, (name, count) in enumerate(language_counts)
        ],
        "name string, language int, rate double",
    )
    sample = labelled.join(F.broadcast(sampling_rates), "name").filter(
        F.rand(0) < F.col("rate")
    )

    extractor = _FeatureExtractor(unicode_alphabet())
    counts = _count_features(
        sample.select("language", sanitize_text("text").alias("text")), extractor
    )
    count_matrix = np.zeros((len(language_counts), _NUM_BUCKETS + _INHERITED_SCRIPT))
    count_matrix[counts["language"].to_numpy(), counts["slot"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    feature_counts, script_counts = np.hsplit(count_matrix, [_NUM_BUCKETS])

    uses_script = _normalize_counts(script_counts) >= _MIN_SCRIPT_FRACTION
    frequencies = _normalize_counts(feature_counts) + 1e-12
    ratios = frequencies * len(language_counts) / frequencies.sum(axis=0)
    weights = _EVIDENCE_WEIGHT * np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    weights[:, 0] = 0
    names = [row.name for row in language_counts]
    return LanguageModel(
        names,
        weights.astype(np.float32),
        uses_script | ~uses_script.any(axis=0),
        extractor,
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_features(sample: DataFrame, extractor: _FeatureExtractor) -> pa.Table:
    """Count by ``language`` and ``slot``. Slots cover feature buckets, then letters per script."""

    def count_block_features(block: pa.RecordBatch) -> Columns:
        languages = block["language"].to_numpy()
        unique_languages = np.unique(languages)
        count_vectors = []
        for language in unique_languages:
            words = extractor.words(block["text"].filter(languages == language))
            features = words.word_buckets, words.letter_buckets, words.triple_buckets
            bucket_counts = sum(
                np.bincount(feature, minlength=_NUM_BUCKETS) for feature in features
            )
            bucket_counts[0] = 0
            script_counts = np.bincount(
                words.scripts, words.runs.lengths, _INHERITED_SCRIPT
            )
            count_vectors.append(
                np.concatenate([bucket_counts, script_counts.astype(np.int64)])
            )
        count_matrix = np.stack(count_vectors)
        rows, slots = np.nonzero(count_matrix)
        return {
            "language": unique_languages[rows],
            "slot": slots,
            "count": count_matrix[rows, slots],
        }

    partial_counts = map_blocks(
        sample,
        count_block_features,
        "language int, slot int, count bigint",
        2 * BLOCK_BYTES,
    )
    return (
        partial_counts.groupBy("language", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    switch_penalty: float = 15.0,
) -> DataFrame:
    """Add ``spans``, the text's main ``language``, and its ``score``.

    Each span has a ``start`` and an exclusive ``end`` (zero-based code point offsets), a
    ``language`` and a ``confidence``. A language's score is the fraction of letters in its spans,
    weighted by span confidence. The highest-scoring language is selected, with ties going to the
    one with more training documents. If no trained language uses a script, all are candidates.

    The language is ``und``, with score 0 and no spans, if the text is null or has no letters, or if
    the model has no languages. Texts are never truncated and rows are labelled independently, so
    duplicate rows get identical results and empty input gives an empty result.
    """

    def predict(texts: pa.Array) -> Columns:
        if model.languages:
            return model.label(texts, switch_penalty)
        num_rows = len(texts)
        return {
            "language": [UNDETERMINED_LANGUAGE] * num_rows,
            "score": [0.0] * num_rows,
            "spans": [[]] * num_rows,
        }

    # Working memory scales with the number of words times the number of languages.
    block_bytes = 32 * BLOCK_BYTES // max(len(model.languages), 16)
    return add_computed_columns(
        documents, sanitize_text(text_column), predict, _RESULT_SCHEMA, block_bytes
    )
