"""Per-key aggregation building blocks: ordered lists, caller-defined combines, means.

Ordered lists are built in two levels when a bucket column is given: first one sorted
list per (key, bucket) — many tasks share the work of a hot key — then one row per key
that concatenates the bucket lists in bucket order.  Only the final concatenation of a
key's lists happens in one task, which the one-row-per-key output requires anyway.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.fields import col_


def ordered_list(
    df: DataFrame,
    key: Sequence[str],
    order: Column,
    value: Column,
    bucket: Column | None = None,
    out: str = "items",
    distinct: bool = False,
) -> DataFrame:
    """One row per key with `out` = array of `value` sorted by `order`.

    With `bucket` (a column increasing with `order`, e.g. the time pane), lists are
    sorted per (key, bucket) first and then concatenated in bucket order, which is the
    merge of pane lists a sliding window does.  With `distinct`, equal (order, value)
    pairs count once: copies of a record fall into the same bucket, so they are removed
    while collecting, with no deduplication shuffle of their own.
    """
    pair = F.struct(order.alias("o"), value.alias("v"))
    collect = F.collect_set if distinct else F.collect_list
    if bucket is None:
        g = df.groupBy(*key).agg(F.array_sort(collect(pair)).alias("_l"))
        return g.select(*key, F.transform("_l", lambda x: x["v"]).alias(out))
    per_bucket = df.groupBy(*key, bucket.alias("_b")).agg(F.array_sort(collect(pair)).alias("_l"))
    per_bucket = per_bucket.select(*key, "_b", F.transform("_l", lambda x: x["v"]).alias("_l"))
    merged = per_bucket.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_b").alias("b"), F.col("_l").alias("l")))).alias("_p")
    )
    return merged.select(*key, F.flatten(F.transform("_p", lambda x: x["l"])).alias(out))


#: Values of a key that one task holds in a list, about.
LONGEST = 10_000


def fold_levels(most: int, longest: int = LONGEST) -> list[int]:
    """Into how many slices each level splits a key of `most` values; the last level has one slice."""
    levels = [max(1, -(-2 * most // longest))]  # half full on average, so that chance overfills few
    while levels[-1] > 1:
        levels.append(max(1, -(-2 * levels[-1] // longest)))
    return levels


def fold_by_key(
    df: DataFrame,
    key: Sequence[str],
    value: Column,
    merge: Callable[[Column, Column], Column],
    row_hash: Column,
    create: Callable[[Column], Column] | None = None,
    out: str = "combined",
    longest: int = LONGEST,
) -> DataFrame:
    """Per-key fold with caller-supplied functions, written as Column lambdas.

    `create` makes a combiner of a value (by default the value itself), `merge` one combiner of two;
    the order and grouping of values must not matter to it. The rows of a key are folded in slices of
    about `longest` values by `row_hash` (a hash of the row's identity), the slices' combiners in slices
    again, and so on, so no task holds a hot key's values at once. The rows are read twice: first to
    count those of the most frequent key.
    """
    most = df.groupBy(*key).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    rows = df.select(*key, (create(value) if create else value).alias("_c"), row_hash.alias("_h"))
    for slices in fold_levels(most, longest):
        split = [F.pmod("_h", F.lit(slices)).alias("_h")] if slices > 1 else []
        rows = rows.groupBy(*key, *split).agg(F.collect_list("_c").alias("_cs"))
        folded = F.reduce(F.expr("slice(_cs, 2, size(_cs))"), F.element_at("_cs", 1), merge)
        rows = rows.select(*key, folded.alias("_c"), *(["_h"] if split else []))
    return rows.withColumnRenamed("_c", out)


def truncated_mean(total: Column, n: Column) -> Column:
    """Sum divided by count, truncated toward zero (integer division), not a float mean."""
    t, c = col_(total).cast("bigint"), col_(n).cast("bigint")
    return ((t - t % c).cast("decimal(38,0)") / c).cast("bigint")
