"""Cross-polytope LSH for unit vectors (Andoni et al. 2015, "Practical and optimal LSH").

A vector is rotated by three rounds of random sign flips and a Hadamard transform. Its hash is the
nearest signed axis. A table's bucket key combines several such hashes, the last of which may use
fewer axes. With multi-probing, a vector also probes the buckets in which one hash is replaced by
the second-nearest axis.

A separate rotation gives each vector a sketch quantized to four bits per coordinate, which
estimates cosine similarity to within about 0.01.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from alphaloom.errors import SettingError

MAX_TABLES = 2_000

_NUM_TRANSFORMS = 3
_MIN_WIDTH = 64
_MIN_AXES = 4
_CALIBRATION_PAIRS = 2_000
_CALIBRATION_HASHES = 32

_SKETCH_COORDINATES = 256
_SKETCH_SEED = 1
# Step size of the optimal 16-level uniform quantizer for a standard normal variable (Max 1960).
_SKETCH_STEP = 0.3352


@dataclass(frozen=True)
class CrossPolytopes:
    n_tables: int
    n_hashes: int
    last_axes: int | None = None

    @classmethod
    def for_fill(
        cls, sample: np.ndarray, n_vectors: int, cosine: float, max_collisions: float
    ) -> "CrossPolytopes":
        """Configure one table to average at most `max_collisions` false positives per vector.

        The rate is estimated from sample pairs with similarity below `cosine`, so vectors that
        share a common direction get more hashes. A pair's collision count over many single hashes
        estimates its probability of colliding on several at once.
        """
        directions = unit(sample)
        hashes = cls(_CALIBRATION_HASHES, 1).codes(directions)[:, :, 0, 0].T.copy()
        collisions = sum(
            (values[:, None] == values).view(np.uint8) for values in hashes
        )
        histogram = np.bincount(
            collisions[np.triu(directions @ directions.T < cosine, 1)]
        ).tolist()

        def estimate_collisions(n_hashes: int) -> float:
            n_pairs = sum(
                n * math.comb(hits, n_hashes) for hits, n in enumerate(histogram)
            )
            return (
                n_vectors
                * 2
                * n_pairs
                / len(sample) ** 2
                / math.comb(_CALIBRATION_HASHES, n_hashes)
            )

        n_hashes = next(
            (
                n
                for n in range(1, _CALIBRATION_HASHES)
                if estimate_collisions(n) <= max_collisions
            ),
            _CALIBRATION_HASHES,
        )
        without_last = estimate_collisions(n_hashes - 1)
        with_last = estimate_collisions(n_hashes)
        if n_hashes == 1 or not 0 < with_last <= max_collisions:
            return cls(1, n_hashes)
        last_hash_fraction = math.log(
            without_last / max_collisions, without_last / with_last
        )
        n_vertices = (2 * _width(sample.shape[1])) ** last_hash_fraction
        return cls(1, n_hashes, max(_MIN_AXES, math.ceil(n_vertices / 2)))

    def for_recall(
        self, dimension: int, cosine: float, recall: float
    ) -> "CrossPolytopes":
        """Return a copy with enough tables to reach `recall` for pairs at exactly `cosine`.

        Collision probabilities have no closed form, so they are estimated from random pairs at that
        angle. Raises `SettingError` if more than `MAX_TABLES` tables are needed.
        """
        single_table = replace(self, n_tables=1)
        left, right = (
            single_table.codes(side)[:, 0]
            for side in _sample_calibration_pairs(dimension, cosine)
        )
        match_rate = (left[..., 0] == right[..., 0]).mean(axis=0)
        probe_rate = (left == right[..., ::-1]).any(axis=-1).mean(axis=0)
        multiprobe_prob = (
            np.where(np.eye(self.n_hashes), probe_rate, match_rate).prod(axis=1).sum()
        )
        collision_prob = min(match_rate.prod() + multiprobe_prob, 0.9)
        if MAX_TABLES * math.log1p(-collision_prob) > math.log1p(-recall):
            raise SettingError(
                f"a recall of {recall:g} at a cosine of {cosine:g} needs over {MAX_TABLES} tables "
                "for these vectors; raise the threshold or slice_rows, or lower the recall"
            )
        return replace(
            self, n_tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest and second-nearest signed axis for each vector, table and hash."""
        rng = np.random.default_rng(0)
        vector_indices = np.arange(len(vectors))
        codes = []
        for n_axes in ([None] * (self.n_hashes - 1) + [self.last_axes]) * self.n_tables:
            rotated = _apply_random_rotation(vectors, rng)[:n_axes]
            magnitudes = np.abs(rotated)
            for _ in range(2):
                axis = magnitudes.argmax(axis=0)
                codes.append(2 * axis + (rotated[axis, vector_indices] < 0))
                magnitudes[axis, vector_indices] = -1
        return np.array(codes, np.int32).T.reshape(-1, self.n_tables, self.n_hashes, 2)

    def probes(self) -> list[dict]:
        """List the buckets to probe, as indices into a vector's flattened codes.

        Each table has one home bucket, which uses the nearest axis for every hash.
        """
        hash_indices = range(self.n_hashes)
        return [
            {
                "table": table,
                "is_home": perturbed is None,
                "places": [
                    2 * (table * self.n_hashes + h) + (h == perturbed)
                    for h in hash_indices
                ],
            }
            for table in range(self.n_tables)
            for perturbed in [None, *hash_indices]
        ]


def probes_home_bucket(query_codes: np.ndarray, target_codes: np.ndarray) -> np.ndarray:
    """Check for each pair of codes in one table whether the query probes the target's home bucket."""
    differs = query_codes[..., 0] != target_codes[..., 0]
    is_missed = differs & (query_codes[..., 1] != target_codes[..., 0])
    return ~is_missed.any(axis=-1) & (differs.sum(axis=-1) <= 1)


def sketches(directions: np.ndarray) -> np.ndarray:
    """Quantize each vector to a row of bytes, packing two rotated coordinates per byte."""
    rotated = _apply_random_rotation(directions, np.random.default_rng(_SKETCH_SEED))
    std_dev = len(rotated) ** ((_NUM_TRANSFORMS - 1) / 2)
    levels = rotated[:_SKETCH_COORDINATES] / (std_dev * _SKETCH_STEP) + 8
    high, low = np.split(levels.clip(0, 15).astype(np.uint8), 2)
    return (high << 4 | low).T


def sketched_directions(rows: np.ndarray) -> np.ndarray:
    """Dequantize the output of `sketches` into single-precision unit vectors."""
    levels = np.hstack([rows >> 4, rows & 15]) - np.float32(7.5)
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)


def sketch_cutoff(dimension: int, cosine: float, miss_rate: float) -> float:
    """Return the sketch similarity cutoff that rejects a fraction `miss_rate` of pairs at `cosine`."""
    left, right = (
        sketched_directions(sketches(side))
        for side in _sample_calibration_pairs(dimension, cosine)
    )
    # The Fisher z-transformation makes the errors approximately normal.
    fisher_z = np.arctanh((left * right).sum(axis=1).clip(max=0.99), dtype=np.float64)
    return math.tanh(fisher_z.mean() + NormalDist().inv_cdf(miss_rate) * fisher_z.std())


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column."""
    stride = 1
    while stride < len(columns):
        pairs = columns.reshape(-1, 2, stride * columns.shape[1])
        sums_and_differences = [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]]
        columns = np.stack(sums_and_differences, axis=1).reshape(columns.shape)
        stride *= 2
    return columns


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _apply_random_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply the next random rotation drawn from `rng` and return the vectors as columns."""
    width = _width(vectors.shape[1])
    columns = np.zeros((width, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    for signs in rng.choice(np.float32([-1, 1]), (_NUM_TRANSFORMS, width, 1)):
        columns = hadamard_transform(columns * signs)
    return columns


def _sample_calibration_pairs(
    dimension: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    left, noise = np.random.default_rng(0).normal(
        size=(2, _CALIBRATION_PAIRS, _width(dimension))
    )
    left = unit(left)
    orthogonal = unit(noise - left * (noise * left).sum(axis=1, keepdims=True))
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal


def _width(dimension: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
