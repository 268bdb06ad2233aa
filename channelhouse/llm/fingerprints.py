"""64-bit fingerprints of words and sliding word windows, plus span merging."""

from collections.abc import Iterable

import numpy as np
import xxhash

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
CHUNK_SIZE = 2**13


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return one 64-bit fingerprint per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects every output bit."""
    values = values * HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(32)
    return values


def hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the fingerprint of every full sliding window of ``length`` words.

    Each hash combines two shorter windows that cover it, so the cost grows with ``log(length)``.
    Long inputs are processed in chunks that fit in the CPU cache.
    """
    if len(word_hashes) >= CHUNK_SIZE + length:
        chunks = (
            word_hashes[i : i + CHUNK_SIZE + length - 1]
            for i in range(0, len(word_hashes), CHUNK_SIZE)
        )
        return np.concatenate([hash_windows(chunk, length) for chunk in chunks])
    hashes, width = word_hashes, 1
    while width < length:
        step = min(width, length - width)
        hashes = mix_bits(hashes[:-step] * HASH_MULTIPLIERS[1] + hashes[step:])
        width += step
    return hashes


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct fingerprints of a text's shingles after lowercasing A-Z."""
    word_hashes = hash_words(text.lower().split())
    shingles = np.sort(hash_windows(word_hashes, min(shingle_words, len(word_hashes))))
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans. The input must be sorted by start."""
    if not len(starts):
        return []
    max_stops = np.maximum.accumulate(stops)
    gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_stops[np.append(gaps, -1)].tolist(),
        )
    )
