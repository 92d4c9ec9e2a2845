"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples that two documents
share cancel in the XOR of their sketches, so its population count depends only on the few that
differ. At high similarity, a 128-byte sketch is nearly as accurate as the 1,024-byte signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from spindrift.llm.arrays import to_list_array, to_struct_array, matrix_to_list_array

SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: binary, bands: array<long>, parity: array<long>>"
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. Candidate pairs match on all `band_rows` samples of some band.
    A candidate is rejected without exact verification only if its sketch estimate is `margin`
    standard deviations below the threshold. With the defaults, the false negative rate is 3e-6
    for a pair exactly at the threshold and 2e-9 for a pair at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    band_rows: int = 6
    bits: int = 1024
    margin: float = 6.0
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a text after ASCII lowercasing.

        A text with fewer than `shingle_words` words gives a single shingle of all its words.
        """
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = hashes
        for shift in range(1, min(self.shingle_words, len(words))):
            shingles = _splitmix64_finalise(shingles[:-1]) + hashes[shift:]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def sets(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the shingle set of each text."""
        sets = [self.shingles(text) for text in texts.to_pylist()]
        return to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))

    def sketches(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Compute each text's shingle count, shingle set fingerprint, band keys and odd sketch."""
        sets = [self.shingles(text) for text in texts.to_pylist()]
        sample_ids = np.arange(self.samples, dtype=np.uint64)
        multipliers = (
            _splitmix64_finalise(
                sample_ids + np.uint64(1 + self.seed * self.samples)
            ).astype(np.uint32)
            | 1
        )
        minhashes = np.stack(
            [_compute_minhashes(shingles, multipliers) for shingles in sets]
        )
        samples = _splitmix64_finalise(sample_ids << np.uint64(32) | minhashes)

        banded = samples[:, : self.samples - self.samples % self.band_rows]
        bands = banded.reshape(len(sets), -1, self.band_rows).sum(axis=2)
        parity_bits = np.zeros((len(sets), self.bits), np.uint8)
        np.bitwise_xor.at(
            parity_bits, (np.arange(len(sets))[:, None], samples % self.bits), 1
        )
        return to_struct_array(
            n_shingles=np.array(list(map(len, sets))),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            bands=matrix_to_list_array(bands.view(np.int64)),
            parity=matrix_to_list_array(
                np.packbits(parity_bits, axis=1).view(np.int64)
            ),
        )

    def estimate(self, parity: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate one odd sketch's similarity to each row of `others`; low values are imprecise."""
        hamming_distance = np.bitwise_count((parity ^ others).view(np.uint64)).sum(
            axis=-1
        )
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.bits, 1 / self.bits)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate to go on to exact verification."""
        threshold = self.percent / 100
        return threshold - self.margin * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature, using each odd multiplier to permute the 32-bit integers."""
    signature = np.full_like(multipliers, 2**32 - 1)
    shingles_32 = shingles.astype(np.uint32)
    for start in range(0, len(shingles_32), _SHINGLES_PER_BATCH):
        permuted = shingles_32[start : start + _SHINGLES_PER_BATCH, None] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
