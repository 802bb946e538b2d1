"""Vectorized 64-bit hashing of NumPy arrays. All arithmetic wraps on overflow."""

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


class HashedText:
    """A byte array with precomputed polynomial prefix hashes for constant-time substring hashing.

    For a given odd ``base``, equal substrings have the same hash regardless of position or source text.
    """

    def __init__(self, data: np.ndarray, base: int = GOLDEN_GAMMA):
        self.data, self.base = data, base
        powers = np.full(len(data) + 1, base, np.uint64)
        np.cumprod(powers, out=powers)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, powers[:-1], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)
        powers *= np.uint64(pow(base, -len(powers), 2**64))
        self._inverse_powers = powers[::-1]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._inverse_powers[starts]

    def sliding_hashes(self, length: int) -> np.ndarray:
        """Return the rolling hash of every substring of the given length, in order."""
        return (
            self._prefixes[length:] - self._prefixes[:-length]
        ) * self._inverse_powers[:-length]
