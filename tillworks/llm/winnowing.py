"""Fingerprint texts by winnowing, using only Spark built-in functions.

Each k-gram of tokens gets a rolling hash. The minimum of every ``window`` consecutive hashes is
selected, the rightmost on a tie, and stored with its position. Two texts that share a passage of
``window + k - 1`` tokens are guaranteed to share a hash within it, and shared passages shorter than
``k`` tokens are ignored. See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for
document fingerprinting", SIGMOD 2003.

A token is a lowercased run of letters and digits, or a single character of a script written without
spaces, so matching ignores case, spacing and punctuation. Each row is processed independently, in
time linear in the length of its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import bind

# Thai and Lao, then kana and the common Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
_TOKEN_PATTERN = rf"[{_UNSPACED_SCRIPT_RANGES}]|[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+"

_POSITION_BITS = 31
_MAX_POSITION = (1 << _POSITION_BITS) - 1


def fingerprint(text: Column, *, k: int = 5, window: int = 8) -> Column:
    """Return the selected ``(position, hash)`` pairs, ordered by zero-based token position.

    Null text or text without tokens has an empty fingerprint. Any other text has at least one pair:
    fewer than ``k`` tokens are hashed as one k-gram, and fewer than ``window`` hashes form one window.
    """
    if not 1 <= k <= _POSITION_BITS or window < 1:
        raise ValueError(
            f"k must be from 1 to {_POSITION_BITS}, and the window at least 1"
        )
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
    token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    return F.transform(
        F.array_distinct(
            _compute_window_minima(_build_kgram_sort_keys(token_hashes, k), window)
        ),
        lambda key: F.struct(
            (_MAX_POSITION - key.bitwiseAND(_MAX_POSITION))
            .cast("int")
            .alias("position"),
            F.shiftrightunsigned(key, _POSITION_BITS).alias("hash"),
        ),
    )


def _build_kgram_sort_keys(token_hashes: Column, k: int) -> Column:
    """Build one bigint sort key per k-gram, ordering by hash and then by descending position.

    The rolling hash is a polynomial over GF(2): each step shifts one bit and XORs in the next token.
    Spark's array functions keep no state between elements, so the k steps are unrolled per k-gram.
    """

    def pad_to_k(hashes: Column) -> Column:
        pad_length = F.when(F.size(hashes) > 0, k - F.size(hashes)).otherwise(0)
        return F.concat(hashes, F.array_repeat(F.lit(0).cast("bigint"), pad_length))

    def hash_kgrams(hashes: Column) -> Column:
        def build_sort_key(first_hash: Column, position: Column) -> Column:
            next_hashes = (hashes[position + step] for step in range(1, k))
            kgram_hash = reduce(
                lambda acc, x: F.shiftleft(acc, 1).bitwiseXOR(x),
                next_hashes,
                first_hash,
            )
            return (
                F.shiftrightunsigned(kgram_hash, 1)
                .bitwiseOR(_MAX_POSITION)
                .bitwiseXOR(position)
            )

        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - k + 1, F.lit(0))),
            build_sort_key,
        )

    return bind(bind(token_hashes, pad_to_k), hash_kgrams)


def _compute_window_minima(keys: Column, window: int) -> Column:
    """Compute sliding-window minima recursively from the minima of half-width windows."""
    if window == 1:
        return keys
    shift = window // 2

    def merge_minima(minima: Column) -> Column:
        num_windows = F.greatest(F.size(minima) - shift, F.lit(1))
        is_short = F.size(minima).between(1, shift)
        slices = F.slice(minima, 1, num_windows), F.slice(
            minima, shift + 1, num_windows
        )
        pairwise_minima = F.zip_with(*slices, lambda left, right: F.least(left, right))
        return F.when(is_short, F.array(F.array_min(minima))).otherwise(pairwise_minima)

    return bind(_compute_window_minima(keys, window - shift), merge_minima)


def add_fingerprints(
    documents: DataFrame,
    *,
    text_column: str = "text",
    result_column: str = "fingerprint",
    k: int = 5,
    window: int = 8,
) -> DataFrame:
    """Add a column containing each text's ``fingerprint``.

    Long texts are not truncated. Rows are processed independently, so identical texts and duplicate
    rows get the same fingerprint and empty input gives empty output.
    """
    return documents.withColumn(
        result_column, fingerprint(F.col(text_column), k=k, window=window)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def match_fingerprints(left: Column, right: Column) -> Column:
    """Return each shared hash's first ``position`` in ``left`` and ``other_position`` in ``right``.

    Uses a sort-merge of the two fingerprints, so repetitive texts cost no more than others.
    """

    def tag_with_side(entries: Column, side: int) -> Column:
        return F.transform(
            entries,
            lambda entry: F.struct(
                entry["hash"].alias("hash"),
                F.lit(side).alias("side"),
                entry["position"].alias("at"),
            ),
        )

    def deduplicate_per_side(entries: Column) -> Column:
        def is_first_occurrence(entry: Column, index: Column) -> Column:
            previous = F.get(entries, index - 1)
            is_duplicate = (previous["hash"] == entry["hash"]) & (
                previous["side"] == entry["side"]
            )
            return (index == 0) | ~is_duplicate

        return F.filter(entries, is_first_occurrence)

    def extract_matches(entries: Column) -> Column:
        def match_previous(entry: Column, index: Column) -> Column:
            previous = F.get(entries, index - 1)
            positions = F.struct(
                previous["at"].alias("position"), entry["at"].alias("other_position")
            )
            return F.when(previous["hash"] == entry["hash"], positions)

        return F.array_compact(F.transform(entries, match_previous))

    merged = F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1)))
    return F.sort_array(bind(bind(merged, deduplicate_per_side), extract_matches))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` pairs."""
    pairs = F.transform(
        entries, lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"]))
    )
    return F.array_join(pairs, " ")
