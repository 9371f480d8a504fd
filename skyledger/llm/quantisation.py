"""Binary codes for cosine similarity search, learned by iterative quantisation (ITQ).

Unit vectors are centred, projected onto their principal components and rotated towards the vertices
of a hypercube, so that their signs give balanced bits. Rotations from several random
initialisations are concatenated into a long code, which is split into one substring per hash table.
"""

from dataclasses import dataclass

import numpy as np

_MAX_COMPONENTS = 64
_MAX_TABLES = 96
_MAX_SUBSTRING_BITS = 31
_ITERATIONS = 20
_NUM_PROBES = 4000


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows of any magnitude in double precision. Zero rows are unchanged."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0]
    rotation = rotation.astype(np.float32)
    projected = projected.astype(np.float32)
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.copysign(1, projected @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as `tables` substrings of `bits` bits each.

    `radius` is the maximum Hamming distance between the codes of a candidate pair.
    """

    mean: np.ndarray
    directions: np.ndarray
    tables: int
    bits: int
    radius: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of substrings per vector, padding or wrapping mismatched dimensions."""
        dim = len(self.mean)
        vectors = normalise_rows(vectors)
        if vectors.shape[1] != dim:
            padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dim)))
            vectors = normalise_rows(padded.reshape(len(vectors), -1, dim).sum(axis=1))
        signs = (vectors - self.mean) @ self.directions > 0
        signs = signs.reshape(len(vectors), self.tables, self.bits)
        return (signs @ (1 << np.arange(self.bits))).astype(np.int32)

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int, threshold: float, recall: float, seed: int
    ) -> "Quantiser":
        """Fit enough hash tables to reach the target `recall` for pairs at `threshold`.

        Recall is measured on probes: sample vectors paired with synthetic neighbours at exactly
        that cosine similarity. `bits` per substring is reduced if it would need too many tables.
        """
        rng, sample = np.random.default_rng(seed), normalise_rows(sample)
        mean = sample.mean(axis=0)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]
        probes = [
            vectors - mean for vectors in _generate_probes(sample, threshold, rng)
        ]

        directions = np.zeros((len(mean), 0))
        bit_diffs = np.zeros((_NUM_PROBES, 0), bool)
        for bits in range(min(bits, _MAX_SUBSTRING_BITS), -1, -1):
            retrieved = np.zeros(_NUM_PROBES, bool)
            for num_tables in range(1, _MAX_TABLES + 1):
                code_length = num_tables * bits
                while directions.shape[1] < code_length:
                    projection = components @ learn_rotation(centred @ components, rng)
                    directions = np.hstack([directions, projection])
                    bit_diffs = np.hstack(
                        [
                            bit_diffs,
                            (probes[0] @ projection > 0)
                            != (probes[1] @ projection > 0),
                        ]
                    )
                retrieved |= ~bit_diffs[:, code_length - bits : code_length].any(axis=1)
                if retrieved.mean() >= recall:
                    radius = int(bit_diffs[:, :code_length].sum(axis=1).max())
                    return cls(
                        mean, directions[:, :code_length], num_tables, bits, radius
                    )
        raise ValueError("recall must not exceed 1")


def _generate_probes(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Generate pairs at the given cosine by rotating sample vectors towards other samples."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _NUM_PROBES))]
    targets = targets + 1e-6 * rng.standard_normal(anchors.shape)
    orthogonal = normalise_rows(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal]
