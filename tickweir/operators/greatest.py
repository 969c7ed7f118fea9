"""Select the maximum row per key without sorting the whole table.

Spark needs a sort-based aggregate for the maximum of a struct, but uses a hash aggregate for the maximum of a number.
Pre-filtering on that number leaves only a few candidate rows for the struct comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# These limits cap the broadcast of per-key maximums at about 40 MB.
MAX_PEAKS = 2**17
_MAX_KEY_BYTES = 256


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the ``order_by`` columns and then the remaining ones.

    Nulls sort lowest. Also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("greatest")
    )
    return max_rows.select(*keys, "greatest.*").select(*df.columns)


def filter_max_candidates(
    df: DataFrame, keys: Sequence[str], leading_col: str
) -> DataFrame:
    """Keep the rows that could be their key's maximum when ordered first by the numeric or time ``leading_col``.

    The first scan reads only the keys and ``leading_col``, and no input row is shuffled. If there are too many keys to
    broadcast, those with the fewest rows are left unfiltered. A stream cannot be scanned twice and is returned unchanged.
    """
    if df.isStreaming or not keys:
        return df
    max_per_key = (
        df.groupBy(*keys)
        .agg(F.max(leading_col).alias("lead_peak"), F.count("*").alias("key_rows"))
        .orderBy(F.desc("key_rows"))
        .limit(MAX_PEAKS)
        # Filter after the limit, or Spark would push this predicate down and evaluate it on every input row.
        .filter(F.octet_length(F.to_json(F.struct(*keys))) <= _MAX_KEY_BYTES)
    )
    joined = df.join(F.broadcast(max_per_key), list(keys), "left")
    return joined.filter(
        F.col("lead_peak").isNull() | (F.col(leading_col) == F.col("lead_peak"))
    ).select(*df.columns)
