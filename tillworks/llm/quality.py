"""Score text quality with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover its full length. In each chunk the bytes are
embedded, convolved with a bank of learned filters, and max-pooled per filter. One hidden layer
maps the pooled features to a logit, and the mean logit over all chunks gives the probability.

The network is fitted on the driver, on a bounded sample. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_bounds,
    get_bytes_and_bounds,
    get_segment_ids,
    concat_ranges,
    rows_to_binary_array,
    sigmoid,
)
from tillworks.llm.frames import (
    Columns,
    map_blocks,
    sanitize_text,
    add_computed_columns,
)
from tillworks.llm.samples import collect_examples, sample_labelled_documents
from tillworks.sources.scratch import temporary_steps

_CHUNK, _OVERLAP = 256, 16
_EMBEDDING = 6
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 16

# The filters are too narrow to detect repeated words, so each byte has a second embedding, used
# when the 4-gram starting at that byte also occurs up to this many bytes earlier.
_REPEAT_LOOKBACK = 24
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF

_CHUNKS_PER_BATCH = 32
_BATCH_TEXTS, _BATCH_CHUNKS = 48, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05


@dataclass(frozen=True)
class QualityNetwork:
    """Weights of the quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        data, bounds = get_bytes_and_bounds(texts)
        counts = np.maximum(-((_OVERLAP - np.diff(bounds)) // (_CHUNK - _OVERLAP)), 1)
        chunks = _extract_evenly_spaced_chunks(data, bounds, counts)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            _, responses = self._convolve(_to_embedding_indices(chunks[batch]))
            _, logits[batch] = self._head(responses.max(axis=1).astype(np.float64))
        return sigmoid(np.add.reduceat(logits, lengths_to_bounds(counts)[:-1]) / counts)

    def _convolve(self, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded byte windows and filter responses for each chunk and position."""
        embedded = self.embedding.take(input_ids, axis=0).reshape(len(input_ids), -1)
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ].copy()
        return windows, windows @ self.filters

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> QualityNetwork:
        """Compute the gradient of the mean log loss.

        ``chunks`` must be ordered by text, with the same number of chunks for each text.
        """
        input_ids = _to_embedding_indices(chunks)
        windows, responses = self._convolve(input_ids)
        chunk_idx = np.arange(len(chunks))[:, None]
        max_idx = responses.argmax(axis=1)
        pooled = responses[chunk_idx, max_idx, np.arange(_FILTERS)]
        activations, logits = self._head(pooled)

        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        pooled_ids = sliding_window_view(input_ids, _WIDTH, axis=1)[
            chunk_idx, max_idx
        ].ravel()
        grad_embedding = [
            np.bincount(pooled_ids, column, len(self.embedding))
            for column in grad_windows.T
        ]
        return QualityNetwork(
            embedding=np.stack(grad_embedding, axis=1),
            filters=np.einsum("cfw,cf->wf", windows[chunk_idx, max_idx], grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def _extract_evenly_spaced_chunks(
    data: np.ndarray, bounds: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Extract ``counts[i]`` evenly spaced chunks spanning text ``i``, padding short texts."""
    text_idx = get_segment_ids(lengths_to_bounds(counts))
    max_offsets = np.maximum(np.diff(bounds)[text_idx] - _CHUNK, 0)
    offsets = (
        concat_ranges(0, counts) * max_offsets // np.maximum(counts[text_idx] - 1, 1)
    )
    return _extract_chunks_at(data, bounds, text_idx, offsets)


def _extract_chunks_at(
    data: np.ndarray, bounds: np.ndarray, text_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Extract one chunk for each (text index, offset) pair, padding short texts."""
    chunks = sliding_window_view(np.pad(data, (0, _CHUNK)), _CHUNK)[
        bounds[text_idx] + offsets
    ]
    chunks[np.arange(_CHUNK) >= np.diff(bounds)[text_idx, None]] = _PADDING_BYTE
    return chunks


def _to_embedding_indices(chunks: np.ndarray) -> np.ndarray:
    """Map each byte to its embedding index: its value, plus 256 if it starts a repeated 4-gram."""
    ngrams = np.ascontiguousarray(
        sliding_window_view(chunks, 4, axis=1).view(np.uint32)[..., 0].T
    )
    is_repeat = np.zeros(chunks.shape[::-1], bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance : len(ngrams)] |= ngrams[distance:] == ngrams[:-distance]
    return chunks + 256 * (is_repeat.T & (chunks != _PADDING_BYTE))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 8_000,
    steps: int = 400,
) -> QualityNetwork:
    """Train the network on at most ``max_examples`` documents labelled 1 (good) or 0.

    Each step samples new chunks from anywhere in its texts, so any byte can contribute to training,
    and their mean logit estimates the mean over all of the text's chunks. Only the sampled chunks
    are collected to the driver: 24 KB per step, regardless of text length. With no training
    examples, the network scores every text 0.5.
    """
    rng = np.random.default_rng(0)
    network = _init_network(rng)
    sample = sample_labelled_documents(
        documents, labels, label_column, max_examples, id_column, text_column
    )
    with temporary_steps(documents.sparkSession) as checkpoint:
        sample = checkpoint(sample.withColumn("length", F.octet_length("text")))
        examples = collect_examples(sample, "length", max_examples)
        if not len(examples):
            return network
        example_idx = rng.integers(len(examples), size=(steps, _BATCH_TEXTS))
        chunks = _sample_chunks(
            sample, examples.take(example_idx.repeat(_BATCH_CHUNKS)), rng
        )
    batches = chunks.reshape(steps, _BATCH_TEXTS * _BATCH_CHUNKS, _CHUNK)
    return _train(network, batches, examples["label"].to_numpy()[example_idx])


def _sample_chunks(
    sample: DataFrame, examples: pa.Table, rng: np.random.Generator
) -> np.ndarray:
    """Return one chunk per example, taken around a random byte of its text."""
    lengths = examples["length"].to_numpy()
    midpoints = rng.integers(np.maximum(lengths, 1))
    offsets = np.clip(midpoints - _CHUNK // 2, 0, np.maximum(lengths - _CHUNK, 0))
    key_order = np.argsort(examples["key"].to_numpy())
    sorted_keys = examples["key"].to_numpy()[key_order]

    def extract_chunks(block: pa.RecordBatch) -> Columns:
        start, end = (
            sorted_keys.searchsorted(block["key"], side) for side in ("left", "right")
        )
        example_idx = key_order[concat_ranges(start, end - start)]
        text_idx = get_segment_ids(lengths_to_bounds(end - start))
        chunks = _extract_chunks_at(
            *get_bytes_and_bounds(block["text"]), text_idx, offsets[example_idx]
        )
        return {"draw": example_idx, "chunk": rows_to_binary_array(chunks)}

    keyed_texts = sample.select(F.xxhash64("text").alias("key"), "text")
    chunk_table = (
        map_blocks(keyed_texts, extract_chunks, "draw bigint, chunk binary")
        .toArrow()
        .sort_by("draw")
    )
    return get_bytes_and_bounds(chunk_table["chunk"].combine_chunks())[0].reshape(
        -1, _CHUNK
    )


def _init_network(rng: np.random.Generator) -> QualityNetwork:
    def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    # Embeddings of bytes unseen in training stay close to 0, so they barely affect the score.
    embedding = init_weights(512, _EMBEDDING, 0.1)
    embedding[256:, 0] += 1
    return QualityNetwork(
        embedding=embedding,
        filters=init_weights(
            _WIDTH * _EMBEDDING, _FILTERS, (_WIDTH * _EMBEDDING) ** -0.5
        ),
        hidden=init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=np.zeros(_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _train(
    network: QualityNetwork, batches: np.ndarray, labels: np.ndarray
) -> QualityNetwork:
    """Run one AdamW step per batch, decaying the learning rate linearly to 0."""
    weights = vars(network)
    first_moments = {name: np.zeros_like(weight) for name, weight in weights.items()}
    second_moments = {name: np.zeros_like(weight) for name, weight in weights.items()}
    for step, batch in enumerate(batches):
        learning_rate = _LEARNING_RATE * (1 - step / len(batches))
        for name, grad in vars(network.gradient(batch, labels[step])).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            mean = first_moments[name] / (1 - 0.9 ** (step + 1))
            rms = np.sqrt(second_moments[name] / (1 - 0.99 ** (step + 1)))
            weights[name] -= learning_rate * (
                mean / (rms + 1e-8) + _WEIGHT_DECAY * weights[name]
            )
    return network


def score(
    documents: DataFrame, network: QualityNetwork, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text would be labelled good, to six decimals.

    A null or empty text is scored as one chunk of padding. Long texts are not truncated. Rows are
    scored independently, so duplicate rows get identical scores and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": network.probabilities(texts).round(6)}

    return add_computed_columns(
        documents, sanitize_text(text_column), score_batch, "score double"
    )
