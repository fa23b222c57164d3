"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice (Jegou et al., 2008)."""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.words import splitmix64_mix

RANK = 8
SKETCH_BITS = 128

_BLOCK_COUNTS = range(2, 7)
_TRIAL_PAIRS = 4000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row (Conway and Sloane, 1982).

    E8 consists of the integer vectors with an even sum, plus those vectors shifted by 0.5 on every axis.
    """
    int_points = _nearest_even_sum_points(points)
    half_int_points = _nearest_even_sum_points(points - 0.5) + 0.5
    is_int_closer = ((points - int_points) ** 2).sum(axis=1) <= (
        (points - half_int_points) ** 2
    ).sum(axis=1)
    return np.where(is_int_closer[:, None], int_points, half_int_points)


@functools.cache
def neighbour_steps() -> np.ndarray:
    """Return the zero offset, followed by the offsets to a lattice point's 240 nearest neighbours."""
    int_offsets, half_int_offsets = (
        itertools.product(values, repeat=RANK) for values in ((-1, 0, 1), (-0.5, 0.5))
    )
    offsets = np.array([*int_offsets, *half_int_offsets])
    is_neighbour = ((offsets**2).sum(axis=1) == 2) & (offsets.sum(axis=1) % 2 == 0)
    return np.vstack([np.zeros(RANK), offsets[is_neighbour]])


def nearest_cells(points: np.ndarray, n_cells: int, salt: int = 0) -> np.ndarray:
    """Return the keys of the `n_cells` cells nearest to each row, starting with its own cell.

    A cell has one lattice point for each block of eight coordinates.
    """
    offsets = neighbour_steps()
    row_indices = np.arange(len(points))[:, None]
    multipliers = splitmix64_mix(np.arange(1, RANK + 1, dtype=np.uint64))
    keys = np.full((len(points), 1), salt, np.uint64)
    costs = np.zeros((len(points), 1))
    for block in np.split(points, points.shape[1] // RANK, axis=1):
        quantized = nearest_points(block)
        offset_costs = np.maximum(
            (offsets**2).sum(axis=1) - 2 * (block - quantized) @ offsets.T, 1e-12
        )
        offset_costs[:, 0] = 0
        probe_indices = np.argpartition(offset_costs, n_cells - 1, axis=1)[:, :n_cells]
        block_hashes = (2 * (quantized[:, None] + offsets[probe_indices])).astype(
            np.int64
        ).view(np.uint64) @ multipliers
        keys = (keys[:, :, None] + block_hashes[:, None]).reshape(len(points), -1)
        costs = (
            costs[:, :, None] + offset_costs[row_indices, probe_indices][:, None]
        ).reshape(len(points), -1)
        top_indices = np.argsort(costs, axis=1)[:, :n_cells]
        keys = splitmix64_mix(keys[row_indices, top_indices])
        costs = costs[row_indices, top_indices]
    return keys


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH index of unit vectors with `tables` random projections and `probes` cells per table.

    Each projection maps to `blocks` lattices. Projected coordinates have standard deviation `scale`,
    in lattice units.
    """

    blocks: int
    tables: int
    probes: int
    scale: float
    seed: int

    @classmethod
    def sized(
        cls,
        near_dist: float,
        far_dist: float,
        recall: float,
        selectivity: float,
        probes: int,
        seed: int,
    ) -> LatticeIndex:
        """Build an index that achieves `recall` for pairs at `near_dist`, and higher recall for closer ones.

        Uses enough blocks, up to six, that pairs at `far_dist` collide with probability at most
        `selectivity`. Projections are Gaussian, so both probabilities depend only on distance and
        can be estimated from random offsets.
        """
        rng = np.random.default_rng(seed)
        scale = 0.16 / max(near_dist, 0.01)

        def estimate_collision_prob(
            distance: float, n_blocks: int, n_cells: int
        ) -> float:
            points = rng.uniform(0, 2, (_TRIAL_PAIRS, n_blocks * RANK))
            perturbed_points = points + rng.normal(0, scale * distance, points.shape)
            collisions = (
                nearest_cells(points, n_cells) == nearest_cells(perturbed_points, 1)
            ).any(axis=1)
            return (collisions.sum() + 1) / (_TRIAL_PAIRS + 2)

        block_prob = estimate_collision_prob(far_dist, 1, 1)
        n_blocks = next(
            (count for count in _BLOCK_COUNTS if block_prob**count <= selectivity),
            _BLOCK_COUNTS[-1],
        )
        n_tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-estimate_collision_prob(near_dist, n_blocks, probes))
        )
        return cls(n_blocks, max(2, n_tables), probes, scale, seed)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's probe keys: its own cell in every table first, then the neighbouring cells."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, unit_vectors.shape[1], 1 + table])
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], self.blocks * RANK)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, self.blocks * RANK)
            keys.append(
                nearest_cells(points, self.probes, salt=int(rng.integers(2**63)))
            )
        return np.stack(keys, axis=2).reshape(len(unit_vectors), -1).view(np.int64)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash over `SKETCH_BITS` random hyperplanes, packed into 64-bit integers."""
        hyperplanes = np.random.default_rng(
            [self.seed, unit_vectors.shape[1], 0]
        ).normal(size=(unit_vectors.shape[1], SKETCH_BITS))
        return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Round every coordinate; if a row's sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return rounded
