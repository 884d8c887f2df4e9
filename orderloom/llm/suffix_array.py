"""In-memory construction of the suffix array and permuted longest common prefix (PLCP) array for one shard.

Sorting uses SA-IS (Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting", 2009). A suffix is S-type if it is smaller than the next one and L-type otherwise;
an S-type suffix after an L-type one is *leftmost S-type* (LMS). The order of the LMS suffixes induces
that of all others, and is itself found by recursively sorting a text of at most half the length.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm.arrays import find_run_starts

_COMPARISON_BATCH_SIZE = 1 << 22


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. ``text`` must be small positive integers plus a final 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    if text.max() < 1 << 16:
        text = text.astype(np.uint16, copy=False)
    is_s = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s[1:] & ~is_s[:-1]])
    lms = np.flatnonzero(is_lms).astype(np.int32)

    partially_sorted = _induced_sort(
        text, is_s, lms[np.argsort(text[lms], kind="stable")]
    )
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    ranks = _rank_lms_substrings(text, lms, sorted_lms)
    if ranks.max() < len(lms) - 1:
        sorted_lms = lms[suffix_array(ranks)]
    return _induced_sort(text, is_s, sorted_lms)


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in the suffix array and their common prefix length.

    If both are preceded by the same symbol, that length is the previous one minus 1, so only the other pairs
    are compared (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    preceding_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(preceding_symbols != preceding_symbols[predecessors])
    match_ends = np.zeros(len(text), np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    match_ends[-1] = len(text) - 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(
        len(text), dtype=np.int32
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _induced_sort(text: np.ndarray, is_s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Place ``lms`` at the ends of their buckets, then induce L-type suffixes forwards and S-type backwards."""
    bucket_sizes = np.bincount(text)
    s_counts = np.bincount(text[is_s], minlength=len(bucket_sizes))
    bucket_ends = np.cumsum(bucket_sizes)
    is_s_slot = np.repeat(
        np.tile([False, True], len(bucket_sizes)),
        np.column_stack([bucket_sizes - s_counts, s_counts]).ravel(),
    )

    suffixes = np.zeros(len(text), np.int32)
    first_symbols = text[lms]
    lms_offsets = bucket_ends - np.cumsum(
        np.bincount(first_symbols, minlength=len(bucket_sizes))
    )
    suffixes[lms_offsets[first_symbols] + np.arange(len(lms))] = lms
    _induce_pass(text, suffixes, ~is_s_slot, bucket_ends - bucket_sizes, ~is_s)
    _induce_pass(
        text,
        suffixes[::-1],
        is_s_slot[::-1],
        len(text) - bucket_ends,
        is_s,
        filled=(len(text) - 1,),
    )
    return suffixes


def _induce_pass(
    text: np.ndarray,
    slots: np.ndarray,
    fill_mask: np.ndarray,
    bucket_heads: np.ndarray,
    type_mask: np.ndarray,
    filled: tuple = (),
) -> None:
    """Scan ``slots`` once and, for each suffix ``i``, append suffix ``i - 1`` to its bucket if it is in ``type_mask``.

    All slots before the next pending one are final, so they are processed in one vectorized step.
    """
    pending = np.append(fill_mask, True)
    pending[list(filled)] = False
    preceding_buckets = np.concatenate(
        [np.zeros(1, text.dtype), text[:-1] * type_mask[:-1]]
    )
    start = 0
    while start < len(slots):
        end = start + int(pending[start:].argmax())
        block, start = slots[start:end], end
        buckets = preceding_buckets.take(block)
        source_indices = buckets.nonzero()[0]
        if not len(source_indices):
            continue
        source_indices = source_indices.take(
            buckets.take(source_indices).argsort(kind="stable")
        )
        buckets = buckets.take(source_indices)
        run_starts = find_run_starts(buckets)
        counts = np.concatenate([run_starts[1:], [len(buckets)]]) - run_starts
        unique_buckets = buckets.take(run_starts)
        target_indices = (bucket_heads.take(unique_buckets) - run_starts).repeat(
            counts
        ) + np.arange(len(buckets))
        slots[target_indices] = block.take(source_indices) - 1
        pending[target_indices] = False
        bucket_heads[unique_buckets] += counts


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return, in text order, the rank of the substring from each LMS position to the next; ties share a rank."""
    values_by_position = np.zeros(len(text), np.int32)
    values_by_position[lms] = np.diff(lms, append=len(text) - 1) + 1
    lengths = values_by_position[sorted_lms]
    equals_next = lengths[1:] == lengths[:-1]
    candidates = np.flatnonzero(equals_next)
    equals_next[candidates] = (
        _common_prefix_lengths(
            text,
            sorted_lms[candidates],
            sorted_lms[candidates + 1],
            lengths[candidates],
        )
        >= lengths[candidates]
    )
    values_by_position[sorted_lms] = np.concatenate([[0], np.cumsum(~equals_next)])
    return values_by_position[lms]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of pairs of distinct suffixes, using doubling strides. May stop early at ``limits``."""
    lengths = np.zeros(len(left), np.int32)
    active_pairs, offset, stride = np.arange(len(left)), 0, 4
    while len(active_pairs):
        padded = np.concatenate([text[offset:], np.zeros(stride, text.dtype)])
        blocks = np.ndarray(
            len(text) - offset,
            f"V{stride * text.itemsize}",
            padded,
            strides=text.itemsize,
        )
        left_blocks, right_blocks = (
            blocks[starts[active_pairs]].view(text.dtype).reshape(-1, stride)
            for starts in (left, right)
        )
        mismatches = left_blocks != right_blocks
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active_pairs] = offset + np.where(is_full_match, stride, first_mismatch)
        offset += stride
        active_pairs = active_pairs[is_full_match & (limits[active_pairs] > offset)]
        stride = max(
            4, min(2 * stride, _COMPARISON_BATCH_SIZE // max(len(active_pairs), 1))
        )
    return lengths
