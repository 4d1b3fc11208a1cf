"""Exact running totals and ranks without moving every row to one task.

A window ordered over a whole table (``Window.orderBy`` with no partition)
sends every row to a single task.  Here rows are first assigned to ordered
buckets (ranges of the ordering key), each bucket is totalled, the bounded
table of bucket totals yields each bucket's offset, and the window runs only
inside each bucket.  The result is exact and the work stays spread over the
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    sums: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running totals of ``sums`` within each ``by`` group.

    Rows are taken in ascending ``bucket`` order, then by ``order`` inside a
    bucket; ``bucket`` must agree with ``order`` (a higher bucket never holds
    an earlier row) and ``order`` must be total for the totals to be exact.
    Adds ``<prefix><name>`` per summed column and ``_group_<name>`` with the
    group total.
    """
    by = list(by)
    totals = df.groupBy(*by, bucket).agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        bucket,
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"_group_{c}") for c in sums],
    )
    if not by:
        # One row per bucket at most, a bound fixed by the bucket function.
        offsets = F.broadcast(offsets)
    joined = df.join(offsets, [*by, bucket])
    inside = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for c in sums:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(inside))
    return out.drop(*[f"_off_{c}" for c in sums])


def running_max(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[Column], columns: Sequence[str],
                prefix: str, inclusive: bool = True) -> DataFrame:
    """Add ``<prefix><name>``: the greatest value of each column so far within a ``by`` group, nulls passed over.

    Buckets work as in ``running_totals``.  With ``inclusive`` off, a row's own
    value doesn't count.  ``by`` and ``bucket`` must not be null.
    """
    tops = df.groupBy(*by, bucket).agg(*[F.max(c).alias(f"_top_{c}") for c in columns])
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = tops.select(*by, bucket, *[F.max(f"_top_{c}").over(before).alias(f"_old_{c}") for c in columns])
    inside = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    return df.join(earlier, [*by, bucket]).select(
        *df.columns, *[F.greatest(F.col(f"_old_{c}"), F.max(c).over(inside)).alias(f"{prefix}{c}") for c in columns]
    )


def hash_bucket(h: Column, n_bits: int = 16) -> Column:
    """Ordered bucket of a signed 64-bit hash: its top ``n_bits`` bits, from 0 up."""
    return F.shiftright(h, 64 - n_bits) + F.lit(1 << (n_bits - 1))


def split_hash(id_col: Column, seed: int) -> Column:
    """Seeded 64-bit hash of the key; depends only on the seed and the key value."""
    return F.xxhash64(F.lit(f"{seed}:"), id_col)


def train_test_split(df: DataFrame, id_col: str = "Id", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded, unstratified split: exactly ``ceil(test_fraction * n)`` test rows.

    Rows are ranked by a seeded hash of the key (the key breaks hash ties), so
    the same keys and seed give the same split whatever the row order or
    partitioning, and every model trained on the table shares it.  Adds the
    boolean column ``is_test``.
    """
    h = split_hash(F.col(id_col), seed)
    staged = df.withColumn("_h", h).withColumn("_b", hash_bucket(F.col("_h"))).withColumn("_one", F.lit(1))
    ranked = running_totals(staged, [], "_b", [F.col("_h"), F.col(id_col)], ["_one"])
    n_test = F.ceil(F.lit(float(test_fraction)) * F.col("_group__one"))
    return ranked.withColumn("is_test", F.col("cum__one") <= n_test).drop("_h", "_b", "_one", "cum__one", "_group__one")
