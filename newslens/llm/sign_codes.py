"""One-bit codes of rotated vectors, with guaranteed bounds on inner products.

A vector is rotated at random and written as a sum of a few sign vectors, each scaled
by the alignment between it and what is left of the vector. A query's rotated numbers
are rounded to a few bits each, so that popcounts give its product with every sign
vector. What the codes leave out has a stored length, and the inequality of Cauchy and
Schwarz turns it into an interval that holds the true inner product.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

QUERY_BITS = 6
# Covers the rounding of 64-bit floating-point sums, as a share of both vectors' lengths.
_SLACK = 1e-9
_ROWS = 8192


def rotated(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """The rows after a fixed random rotation: two rounds of sign flips and a Hadamard transform.

    Rows are padded with zeros to a power of two, 64 at least."""
    width = max(64, 1 << max(0, vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    for flips in np.random.default_rng(seed).choice([-1.0, 1.0], (2, width)):
        out *= flips
        half = 1
        while half < width:
            pairs = out.reshape(len(out), width // (2 * half), 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(out.shape)
            half *= 2
        out /= np.sqrt(width)
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass
class SignCodes:
    """Codes of many vectors: ``bits[level, word, vector]``, each level's alignments with
    what the earlier ones left, and the lengths of the rest and of the whole vectors."""

    bits: np.ndarray
    alignments: np.ndarray
    rest: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, levels: int = 4) -> SignCodes:
        """Encode the rows of a matrix, a bounded number at a time."""
        parts = [cls._of(vectors[at:at + _ROWS], levels) for at in range(0, max(1, len(vectors)), _ROWS)]
        return cls(*(np.concatenate([getattr(part, f.name) for part in parts], axis=-1) for f in fields(cls)))

    @classmethod
    def _of(cls, vectors: np.ndarray, levels: int) -> SignCodes:
        left = rotated(vectors)
        lengths, bits, alignments = np.linalg.norm(left, axis=1), [], []
        for _ in range(levels):
            positive = left >= 0
            bits.append(_packed(positive).T)
            alignments.append(np.abs(left).sum(axis=1) / np.sqrt(left.shape[1]))
            left -= np.where(positive, 1.0, -1.0) * (alignments[-1] / np.sqrt(left.shape[1]))[:, None]
        return cls(np.array(bits), np.array(alignments), np.linalg.norm(left, axis=1), lengths)

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds between which the inner products of a rotated ``query`` with all vectors lie."""
        width, length = len(query), np.linalg.norm(query)
        step = max(np.ptp(query) / (2**QUERY_BITS - 1), np.finfo(float).tiny)
        numbers = np.rint((query - query.min()) / step).astype(np.uint8)
        rounded = query.min() + step * numbers
        planes = _packed(np.stack([np.ones(width, bool), *(numbers >> b & 1 for b in range(QUERY_BITS))]))
        weights = 2 * np.array([query.min(), *(step * 2**b for b in range(QUERY_BITS))]) / np.sqrt(width)
        unsure = np.abs(query - rounded).sum() / np.sqrt(width)
        estimate = np.zeros(len(self.rest))
        for bits, alignment in zip(self.bits, self.alignments):
            product = np.full(len(self.rest), -rounded.sum() / np.sqrt(width))
            for plane, weight in zip(planes, weights):
                for word, mask in zip(bits, plane):
                    product += weight * np.bitwise_count(word & mask)
            estimate += alignment * product
        # The rest is orthogonal to the last sign vector; only the query's part beside it counts.
        beside = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(product) - unsure, 0) ** 2, 0))
        reach = self.alignments.sum(axis=0) * unsure + self.rest * beside + _SLACK * length * self.lengths
        return estimate - reach, estimate + reach
