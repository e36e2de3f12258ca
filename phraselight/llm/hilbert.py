"""Order vectors along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES = 16
_BITS = 8

# With this slope, the logistic function approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.7


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates as a row of big-endian bytes.

    Implements Skilling's transposition algorithm (2004), vectorised over the rows.
    """
    axes = coordinates.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            is_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_bits
            axis ^= swap_bits
    bit_planes = axes.T[:, None, :] >> np.arange(bits, dtype=np.uint32)[::-1, None] & 1
    gray_code = bit_planes.reshape(len(coordinates), bits * len(axes)).astype(np.uint8)
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)


def lift(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto the unit sphere by scaling them and appending one coordinate.

    For a query from `lift_queries`, the nearest lifted vector has the maximum inner product.
    """
    scaled = vectors / max_norm
    residual = 1 - np.square(scaled).sum(axis=1, keepdims=True)
    return np.hstack([scaled, np.sqrt(residual.clip(0))])


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalise non-zero vectors to unit length and append a zero coordinate to match `lift`."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.pad(unit_vectors, [(0, 0), (0, 1)])


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own random projection and diagonal shift.

    Nearby points separated by a cell boundary on one curve share a cell on another.
    """

    centre: np.ndarray
    projections: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_curves: int, seed: int = 0) -> HilbertCurves:
        """Centre the projections on a sample of points and scale each axis to unit variance."""
        shape = (n_curves, points.shape[1], min(_AXES, points.shape[1]))
        axes = np.linalg.qr(np.random.default_rng(seed).normal(size=shape)).Q
        std_devs = (points @ axes).std(axis=1, keepdims=True)
        return cls(points.mean(axis=0), axes / np.maximum(std_devs, 1e-9))

    def keys(self, points: np.ndarray, curve_index: int) -> list[bytes]:
        """Return sort keys that order the points along the given curve."""
        projected = (points - self.centre) @ self.projections[curve_index]
        uniform = (1 + np.tanh(_LOGISTIC_SLOPE / 2 * projected)) / 2
        shifted = (uniform + curve_index / len(self.projections)) / 2
        return [key.tobytes() for key in hilbert_keys(shifted * (1 << _BITS), _BITS)]
