"""Word shingles and their circulant MinHash signatures.

The signature follows Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation"
(2022). An initial permutation shuffles the shingles, and a second, circularly shifted by one
position per coordinate, ranks them. All coordinates of a shingle are thus one contiguous read.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from orderlake.llm.runtime import map_texts
from orderlake.llm.text_arrays import sizes_to_bounds, extend_hashes, split_words

SHINGLE_WORDS = 5

# Shingles are hashed into this many slots, which is also the length of both permutations.
_NUM_SLOTS = 1 << 22
_SEED = 0

# Small enough for the ranks of one batch to fit in the CPU cache.
_SHINGLES_PER_BATCH = 512


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A shorter text yields one shingle containing all its words. A text with no words yields none.
    """
    words = split_words(texts)
    word_hashes = words.vocabulary[words.codes]
    ngram_hashes = [word_hashes]
    for length in range(1, shingle_size):
        ngram_hashes.append(extend_hashes(ngram_hashes[-1][:-1], word_hashes[length:]))
    hash_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        length = min(shingle_size, max(1, end - start))
        sorted_hashes = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        hash_sets.append(sorted_hashes[is_first])
    return hash_sets


def minhash_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum shingle rank under each of ``size`` shifts of the second permutation."""
    initial_permutation, shifted_ranks = _permutations(size)
    slots = initial_permutation[shingles % np.uint64(_NUM_SLOTS)]
    signature = np.full(size, _NUM_SLOTS, np.uint32)
    for start in range(0, len(slots), _SHINGLES_PER_BATCH):
        ranks = shifted_ranks[slots[start : start + _SHINGLES_PER_BATCH]]
        np.minimum(signature, ranks.min(axis=0), out=signature)
    return signature


def text_hash() -> Column:
    """Hash ``text`` into a ``content`` column that distinguishes texts with the same ``doc_id``."""
    return xxhash64("text").alias("content")


def sketch_documents(
    docs: DataFrame, num_bands: int, band_size: int, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``content``, ``n_shingles``, ``fingerprint`` and LSH ``buckets`` per row.

    The fingerprint is the hash of the shingle set, and a bucket is the hash of one signature band.
    Two sets with Jaccard similarity J collide in each band with probability ``J ** band_size``.
    An empty set has no buckets.
    """

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hash_sets = shingle_sets(batch["text"], shingle_size)
        shingle_counts = np.array([len(shingles) for shingles in hash_sets])
        signatures = [
            minhash_signature(shingles, num_bands * band_size)
            for shingles in hash_sets
            if len(shingles)
        ]
        buckets = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), len(signatures))
        for coordinate in np.array(signatures, np.uint64).reshape(-1, band_size).T:
            buckets = extend_hashes(buckets, coordinate)
        offsets = sizes_to_bounds(num_bands * (shingle_counts > 0)).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_shingles": shingle_counts,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in hash_sets
                ],
                "buckets": pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
            }
        )

    schema = "doc_id long, content long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_texts(
        docs.select(col("doc_id").cast("long"), text_hash(), "text"),
        sketch_batch,
        schema,
    )


@lru_cache(maxsize=1)
def _permutations(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each slot's rank under every shift of the second."""
    initial_permutation, ranks = np.tile(np.arange(_NUM_SLOTS, dtype=np.uint32), (2, 1))
    # Unlike the newer Generator API, RandomState is reproducible across NumPy versions.
    rng = np.random.RandomState(_SEED)
    rng.shuffle(initial_permutation)
    rng.shuffle(ranks)
    return initial_permutation, sliding_window_view(
        np.concatenate([ranks, ranks[: size - 1]]), size
    )
