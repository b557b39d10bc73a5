"""Compute word shingle hashes, SuperMinHash signatures and LSH band keys.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from gaugeworks.llm.batches import slice_by_size

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.uint64(2**64 - 1)

# Sets are ranked in batches of up to this many elements to bound the size of the permutation table.
_ELEMENT_BATCH_SIZE = 30_000


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `shingle_size`-word shingles in a UTF-8 text.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words
    yields one shingle, or an empty array if it has no words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles *= np.uint64(_GOLDEN_GAMMA)
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _compute_min_ranks(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute the minimum rank in each signature slot for each set.

    Each element permutes the slots and gives the slot at level j of its permutation a rank between j and j + 1.
    All elements advance their Fisher-Yates shuffle by one step per level. A set finishes once all its slots
    are filled, since later levels cannot produce a lower rank. Large sets finish after one level.
    """
    seeds = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    ranks = np.full((len(sets), num_slots), _EMPTY_SLOT)
    permutations = offsets = None
    for level in range(num_slots):
        random_bits = _splitmix64(seeds + np.uint64(level * _GOLDEN_GAMMA % 2**64))
        swap_indices = level + (
            (random_bits & 0xFFFFFF) * (num_slots - level) >> 24
        ).view(np.int64)
        if permutations is None:
            slots = swap_indices
        else:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + level]
        np.minimum.at(
            ranks.reshape(-1),
            set_indices * num_slots + slots,
            np.uint64(level << 48) | random_bits >> 16,
        )
        unfinished = (ranks == _EMPTY_SLOT).any(axis=1)[set_indices]
        seeds = seeds[unfinished]
        set_indices = set_indices[unfinished]
        if not len(seeds):
            break
        if permutations is None:
            permutations = np.tile(np.arange(num_slots, dtype=np.uint16), len(seeds))
            offsets = np.arange(len(seeds)) * num_slots
            permutations[offsets + swap_indices[unfinished]] = 0
        else:
            offsets = offsets[unfinished]
    return ranks


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature of `num_slots` ranks per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    """
    if not 0 < num_slots < 2**16:
        raise ValueError(f"a signature cannot have {num_slots} slots")
    lengths = np.array([len(elements) for elements in sets], np.int64)
    sorted_indices = np.argsort(lengths)
    signatures = np.empty((len(sets), num_slots), np.uint64)
    for batch in slice_by_size(
        lengths[sorted_indices] + num_slots // 8, _ELEMENT_BATCH_SIZE
    ):
        signatures[sorted_indices[batch]] = _compute_min_ranks(
            [sets[index] for index in sorted_indices[batch]], num_slots
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, slots_per_band: int) -> np.ndarray:
    """Return a signed 64-bit key for each LSH band of each signature. Each band is hashed with a different seed."""
    bands = signatures.reshape(len(signatures), -1, slots_per_band)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * np.uint64(_GOLDEN_GAMMA)
    for slot in range(slots_per_band):
        keys = _splitmix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def compute_num_bands(
    similarity: float, slots_per_band: int, false_negative_rate: float
) -> int:
    """Return the number of bands needed to miss pairs of this similarity with probability at most `false_negative_rate`."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**slots_per_band))
    )
