"""Attribution: attach clicks to the impressions they name.

Relationally this is a left outer join of deduplicated sides:

    one impression per key  LEFT JOIN  one click A per key  [LEFT JOIN  one click B per key]

It is planned as a single aggregation keyed on the match key (plus the window, when
there is one) over the union of impressions and clicks, instead of two aggregations and
a join: one shuffle, and the partial aggregation before it keeps at most one winning
impression and one winning click per key and map task.  Copies of a record cannot
change a min or max, so no separate deduplication shuffle is needed, and a hot key is
collapsed map-side before it reaches its reducer.

The earliest impression wins by (ord, ad_index); the latest click of each feed wins by
ord, and both payload fields come from that one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.operators.decode import encode_detail

SLOT_KEY = ("sid", "pos", "slot")
ITEM_KEY = ("sid", "infoid")


def _imp_pick() -> Column:
    """Earliest impression of a group: min over (ord, ad_index, attributes)."""
    is_imp = F.col("kind") == L.KIND_IMPRESSION
    return F.min(
        F.when(
            is_imp,
            F.struct(
                F.col("ord").alias("ord"),
                F.col("ad_index").alias("ad_index"),
                F.struct(
                    "sid", "pos", "slot", "infoid", "stime", "adtype", "aduserid", "price", "bid", "imp_line",
                ).alias("imp"),
            ),
        )
    )


def _click_pick(kind: str) -> Column:
    """Latest click of a feed in a group: max over (ord, payloads)."""
    return F.max(F.when(F.col("kind") == kind, F.struct(F.col("ord").alias("ord"), F.struct("p1", "p2").alias("p"))))


def attribute(
    records: DataFrame,
    key: Sequence[str],
    feeds: Sequence[str] = (L.KIND_CLICK_A,),
    group_extra: Sequence[str | Column] = (),
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Attribute clicks of `feeds` to impressions on `key`, one row per key with an impression.

    `records` is decode.keyed_records output with an `ord` column.  `group_extra` adds
    grouping columns such as a window.  Output columns: the group columns, imp_ord,
    imp_ad_index, the impression attributes (the key columns are taken from the group
    itself), click_a_1/2 and click_b_1/2 for the chosen feeds (NULL when unmatched),
    click_a_ord / click_b_ord (order of the winning click), detail, and the columns of
    `extra_aggs` (name -> aggregate column).
    """
    extra_aggs = extra_aggs or {}
    aggs = [_imp_pick().alias("_imp")]
    for kind in feeds:
        aggs.append(_click_pick(kind).alias(f"_{kind}"))
    aggs += [c.alias(name) for name, c in extra_aggs.items()]
    grouped = records.groupBy(*group_extra, *key).agg(*aggs).filter(F.col("_imp").isNotNull())

    group_cols = [c for c in grouped.columns if not c.startswith("_") or c in extra_aggs]
    cols = list(group_cols)
    for a in ("sid", "pos", "slot", "infoid", "stime", "adtype", "aduserid", "price", "bid", "imp_line"):
        if a not in key:
            cols.append(F.col("_imp.imp")[a].alias(a))
    cols += [F.col("_imp.ord").alias("imp_ord"), F.col("_imp.ad_index").alias("imp_ad_index")]
    payloads = {}
    for kind, short in ((L.KIND_CLICK_A, "click_a"), (L.KIND_CLICK_B, "click_b")):
        if kind in feeds:
            p1, p2 = F.col(f"_{kind}.p.p1"), F.col(f"_{kind}.p.p2")
            cols += [F.col(f"_{kind}.ord").alias(f"{short}_ord")]
        else:
            p1 = p2 = F.lit(None).cast("string")
        payloads[short] = (p1, p2)
        cols += [p1.alias(f"{short}_1"), p2.alias(f"{short}_2")]
    out = grouped.select(*cols)
    return out.withColumn(
        "detail",
        encode_detail(F.col("imp_line"), F.col("click_a_1"), F.col("click_a_2"), F.col("click_b_1"), F.col("click_b_2")),
    )


def attribute_in_windows(
    records: DataFrame, key: Sequence[str], size_s: int, slide_s: int, feeds: Sequence[str] = (L.KIND_CLICK_A,), once: bool = False,
) -> DataFrame:
    """Attribute clicks to impressions on `key` inside each window, one row per window and key with an impression.

    Windows of `size_s` seconds start every `slide_s`. `records` have their `pane`, the start of the
    `slide_s` seconds they came in, and are few for a pane and key, as `winners` leaves them. With `once`,
    an impression counts only in the window that begins with its own pane.

    The records of a key meet once, in order of time. An impression is the earliest of every window that
    holds it and no impression before it, so it is copied into these windows only after the shuffle.
    """
    reach = (-(-size_s // slide_s) - 1) * slide_s
    in_order = Window.partitionBy(*key).orderBy("_pane", "ord", "ad_index")
    near = Window.partitionBy(*key).orderBy("_pane").rangeBetween(-reach, reach)
    is_imp = F.col("kind") == L.KIND_IMPRESSION
    rows = records.withColumn("_pane", F.unix_seconds("pane"))
    rows = rows.withColumn("_before", F.max(F.when(is_imp, F.col("_pane"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    clicks = {kind: F.when(F.col("kind") == kind, F.struct("ord", "p1", "p2", "_pane")) for kind in feeds}
    rows = rows.select("*", *(F.collect_list(c).over(near).alias(f"_{kind}") for kind, c in clicks.items()))
    rows = rows.filter(is_imp & (F.col("_before").isNull() | (F.col("_before") < F.col("_pane"))))
    first = F.col("_pane") if once else F.greatest(F.col("_pane") - reach, F.col("_before") + slide_s)
    rows = rows.select("*", F.explode(F.sequence(first, "_pane", F.lit(slide_s).cast("bigint"))).alias("_start"))

    def latest(kind: str) -> Column:
        inside = lambda c: (c["_pane"] >= F.col("_start")) & (c["_pane"] <= F.col("_start") + reach)
        return F.array_max(F.filter(f"_{kind}", inside))

    payloads = {}
    for kind, short in ((L.KIND_CLICK_A, "click_a"), (L.KIND_CLICK_B, "click_b")):
        click = latest(kind) if kind in feeds else None
        for n in (1, 2):
            payloads[f"{short}_{n}"] = F.lit(None).cast("string") if click is None else click[f"p{n}"]
    rows = rows.select(
        F.timestamp_seconds("_start").alias("window_start"), "sid", "pos", "slot", "infoid", "stime", "adtype", "aduserid", "price", "bid",
        "imp_line", *(c.alias(name) for name, c in payloads.items()))
    return rows.withColumn("detail", encode_detail(F.col("imp_line"), *(F.col(name) for name in payloads)))


def winners(records: DataFrame, key: Sequence[str], extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """The records that can win a key: its earliest impression and the latest click of each feed.

    They have the columns of `records`, and those of `extra_aggs` over the records of their key and kind.
    Attribution of the winners of any parts of the records equals that of all records.
    """
    place = F.struct("ord", "ad_index", F.struct(*records.columns).alias("r"))
    is_imp, extra = F.col("kind") == L.KIND_IMPRESSION, extra_aggs or {}
    kept = records.groupBy(*key, F.col("kind").alias("_kind")).agg(
        F.min(F.when(is_imp, place)).alias("_first"), F.max(F.when(~is_imp, place)).alias("_last"), *(c.alias(n) for n, c in extra.items()))
    return kept.select(F.coalesce("_first.r", "_last.r").alias("r"), *extra).select("r.*", *extra)


def orphan_clicks(clicks: DataFrame, impressions: DataFrame, key: Sequence[str] = SLOT_KEY) -> DataFrame:
    """Clicks whose key equals no impression's key: clicks LEFT ANTI JOIN impression keys.

    The impression side is reduced to its distinct keys first (partially aggregated
    before its shuffle), so the join moves keys, not impression rows.  Skewed keys are
    left to adaptive execution's skew-join splitting.
    """
    return clicks.join(impressions.select(*key).distinct(), list(key), "left_anti")
