"""Fuzzy keys from the binary Golay code: fingerprints within Hamming distance 3 always share a key.

The code is perfect, so every 23-bit word decodes to exactly one of 4,096 codewords. A fingerprint
is split into three segments. With three differing bits, either each segment differs by one bit, or
one segment is identical and another differs by at most one bit. Each case has its own key scheme:

- the codeword indices of all three segments;
- one segment's exact bits combined with a codeword index of another.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A word's one-bit neighbours decode to its own codeword or to one of five others.
_MAX_INDICES = 6
_ABSENT = 2**_INDEX_BITS


def _check_bits() -> np.ndarray:
    """Compute each codeword index's check bits: its remainder modulo the generator polynomial."""
    remainders = np.arange(2**_INDEX_BITS) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return remainders


_CHECKS = _check_bits()


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _CHECKS[words >> _CHECK_BITS] ^ (words & (2**_CHECK_BITS - 1))


def _error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of up to three bits."""
    bit_sets = (
        bits for count in range(4) for bits in combinations(range(_LENGTH), count)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    return patterns[np.argsort(_syndromes(patterns))]


_ERRORS = _error_patterns()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys (about 50 per 64-bit fingerprint) and the fingerprint index of each key."""
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in _SEGMENTS]
    nearby = [
        _nearby_indices(words, width) for words, (_, width) in zip(segments, _SEGMENTS)
    ]
    schemes = [(np.zeros_like(fingerprints), nearby)]
    schemes += [
        (segments[exact], [nearby[fuzzy]]) for exact, fuzzy in permutations(range(3), 2)
    ]

    all_keys, all_source_indices = [], []
    for scheme_id, (keys, fuzzy_parts) in enumerate(schemes):
        source_indices = np.arange(len(fingerprints))
        for indices in fuzzy_parts:
            rows, columns = np.nonzero(indices[source_indices] != _ABSENT)
            source_indices = source_indices[rows]
            keys = keys[rows] << _INDEX_BITS | indices[source_indices, columns]
        all_keys.append(keys * len(schemes) + scheme_id)
        all_source_indices.append(source_indices)
    return np.concatenate(all_keys), np.concatenate(all_source_indices)


def _nearby_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Return a padded row of codeword indices per word; words within one bit share an index.

    Words one bit apart have opposite parity. An even-parity word emits only its own index, while
    an odd-parity word emits the indices of all its neighbours.
    """
    is_odd = np.bitwise_count(words).astype(np.int64) & 1
    indices = np.sort(
        decode(words[:, None] ^ (is_odd[:, None] << np.arange(width))), axis=1
    )
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _ABSENT
    return np.sort(indices, axis=1)[:, :_MAX_INDICES]
