"""Affiliation fingerprint: XXH3-64 (seed 0) of the UTF-8 bytes, 16 lower-case hex digits.

Spark has no XXH3 (its ``xxhash64`` is a different function), so the hash runs
as an Arrow-batched pandas function.  Each batch is factorised first, so a
string that repeats within a batch (popular affiliations do) is hashed once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

try:
    import xxhash
except ImportError:  # pragma: no cover - the package is part of the runtime image
    xxhash = None


def fingerprint_text(text: str) -> str:
    """Fingerprint of one string, for code outside Spark and for tests."""
    if xxhash is None:
        raise RuntimeError("the xxhash package is required for affiliation fingerprints")
    return xxhash.xxh3_64_hexdigest(text.encode("utf-8"))


@pandas_udf(StringType())
def _fingerprint_batch(values: pd.Series) -> pd.Series:
    codes, uniques = pd.factorize(values, use_na_sentinel=True)
    hashed = [fingerprint_text(u) for u in uniques]
    out = pd.Series([hashed[c] if c >= 0 else None for c in codes], index=values.index,
                    dtype=object)
    return out


# The hash is deterministic, but marking it otherwise keeps the optimizer from
# moving it: a filter inferred from a join on the fingerprint would otherwise
# be pushed below the aggregation that reduces rows before hashing, and the
# Python function would run once per raw row instead of once per group.
_fingerprint_placed = _fingerprint_batch.asNondeterministic()


def fingerprint(col: Column | str) -> Column:
    """Column of fingerprints of a string column (null stays null).

    Evaluated exactly where it is placed in the plan (see above).
    """
    return _fingerprint_placed(col)
