"""Near-duplicate candidates by MinHash.

MinHash signatures are taken over a set of shingle hashes (Broder 1997). Two sets become
candidates when all rows of at least one band agree (locality-sensitive hashing), and candidates
are checked with their exact Jaccard similarity.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from logtables.session import ship_by_value


def _mix64(x: np.ndarray) -> np.ndarray:
    # The splitmix64 finalizer: a bijective, well-mixing map on 64-bit words.
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def minhash_rows(hash_arrays: Iterable, num_hashes: int, seed: int) -> list:
    """MinHash signatures of arrays of 64-bit hashes, one vectorized step per array."""
    with np.errstate(over="ignore"):
        salts = _mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) + np.uint64(seed))
        out = []
        for arr in hash_arrays:
            if arr is None or len(arr) == 0:
                out.append(None)
                continue
            h = np.asarray(arr, dtype=np.int64).view(np.uint64)
            out.append(_mix64(h[:, None] ^ salts[None, :]).min(axis=0).view(np.int64))
    return out


def minhash_signature(hashes: Column, num_hashes: int, seed: int = 17) -> Column:
    """An array of ``num_hashes`` minima of seeded hashes over an array of longs.

    Arrow-batched: each set's signature is one numpy reduction over a
    ``(set size, num_hashes)`` matrix.
    """

    def signature(batch: pd.Series) -> pd.Series:
        return pd.Series(minhash_rows(batch, num_hashes, seed))

    return F.pandas_udf(signature, ArrayType(LongType()))(hashes)


def band_keys(signature: Column, bands: int, rows: int) -> Column:
    """Per band, a hash of the band's ``rows`` signature values, with the band number."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(
            b.alias("band"),
            F.xxhash64(F.slice(signature, b * rows + 1, rows)).alias("bucket"),
        ),
    )


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays taken as sets."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter / union


ship_by_value(__name__)
