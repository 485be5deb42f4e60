"""Decoding log lines into records, impressions and keyed records.

The input is any "line frame": a DataFrame with a `line` text column, an `arrival_ts`
timestamp, an `ord` struct giving the order of the line, and identity columns (`seq`
for log files; topic, partition, offset and line_index for messages).  All columns are
carried through, so the same functions serve log files, message topics, batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions import ads_json as J
from adtrail.functions.fields import field, join_fields, kind_of, payload, split_fields, wire

def materialize(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column `name` = `expr`, evaluated exactly once per row.

    A one-element explode produces the column, so later filters on it cannot be pushed
    below and re-evaluate the expression: the optimizer otherwise inlines a column's
    expression into every predicate that uses it, which for a split line or a parsed
    JSON list repeats the costliest work of the decoder.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def classify(lines: DataFrame) -> DataFrame:
    """Add fields (array), n_fields and kind (by field count alone)."""
    return (
        materialize(lines, "fields", split_fields("line"))
        .withColumn("n_fields", F.size("fields").cast("int"))
        .withColumn("kind", kind_of("n_fields"))
    )


def decode(lines: DataFrame) -> DataFrame:
    """classify, then parse the ad list of 26-field lines and add the rejection reason.

    Adds `ads` (array<map<string,string>> for searches whose list parses, else NULL) and
    `reason` (NULL for lines that decode; field_count, bad_json or missing_ad_key).
    The list is parsed once per line.
    """
    df = classify(lines)
    df = materialize(
        df, "ads", F.when(F.col("kind") == L.KIND_SEARCH, J.parse_ad_list(field("fields", L.SEARCH_AD_LIST)))
    )
    return df.withColumn("reason", J.ad_list_reason("n_fields", "ads"))


def rejected(decoded: DataFrame) -> DataFrame:
    """Lines that cannot yield a record, with their reason."""
    return decoded.filter(F.col("reason").isNotNull())


def valid_searches(decoded: DataFrame) -> DataFrame:
    """Search lines whose ad list is a valid list of complete ad objects, with the ads as structs."""
    return decoded.filter((F.col("kind") == L.KIND_SEARCH) & F.col("reason").isNull()).withColumn(
        "ad_list", J.ad_structs("ads")
    )


def impressions(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ad with a non-empty slot of every valid search.

    Columns: the identity/order columns in `keep`, ad_index (0-based place in the list),
    sid, stime, search_fields (fields 0-24), the nine ad values, and imp_line, the
    impression's 34 fields joined by the separator.
    """
    s = valid_searches(decoded)
    # posexplode_outer adds no inferred filter on the list (which would re-evaluate it
    # below the explode); empty lists give one NULL row, dropped here.
    exploded = s.select(
        *keep,
        field("fields", L.SEARCH_SID).alias("sid"),
        field("fields", L.SEARCH_STIME).alias("stime"),
        F.slice("fields", 1, L.N_SEARCH_CARRIED).alias("search_fields"),
        F.posexplode_outer("ad_list").alias("ad_index", "ad"),
    )
    exploded = exploded.filter(F.col("ad").isNotNull() & (F.col("ad.slot") != F.lit("")))
    ad_cols = [F.col("ad")[k].alias(k) for k in L.AD_KEYS]
    imp_line = F.concat_ws(
        L.SEP, F.array_join("search_fields", L.SEP), *[F.col("ad")[k] for k in L.AD_KEYS]
    )
    return exploded.select(
        *keep, F.col("ad_index").cast("int").alias("ad_index"), "sid", "stime", "search_fields",
        *ad_cols, imp_line.alias("imp_line"),
    )


def click_a_records(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Click A lines with their slot key, item and payloads ('-' payload values as NULL)."""
    return decoded.filter(F.col("kind") == L.KIND_CLICK_A).select(
        *keep,
        field("fields", L.CLICK_A_SID).alias("sid"),
        field("fields", L.CLICK_A_POS).alias("pos"),
        field("fields", L.CLICK_A_SLOT).alias("slot"),
        field("fields", L.CLICK_A_INFOID).alias("infoid"),
        payload("fields", L.CLICK_A_PAYLOAD_1).alias("p1"),
        payload("fields", L.CLICK_A_PAYLOAD_2).alias("p2"),
    )


def click_b_records(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Click B lines (partner feed) with their item key and payloads."""
    return decoded.filter(F.col("kind") == L.KIND_CLICK_B).select(
        *keep,
        field("fields", L.CLICK_B_SID).alias("sid"),
        F.lit(None).cast("string").alias("pos"),
        F.lit(None).cast("string").alias("slot"),
        field("fields", L.CLICK_B_INFOID).alias("infoid"),
        payload("fields", L.CLICK_B_PAYLOAD_1).alias("p1"),
        payload("fields", L.CLICK_B_PAYLOAD_2).alias("p2"),
    )


RECORD_FIELDS = ("kind", "ad_index", "sid", "pos", "slot", "infoid", "stime", "adtype", "aduserid", "price", "bid",
                 "imp_line", "p1", "p2")


def _record(**values) -> Column:
    null_s = F.lit(None).cast("string")
    cols = []
    for name in RECORD_FIELDS:
        v = values.get(name)
        if v is None:
            v = F.lit(None).cast("int") if name == "ad_index" else null_s
        cols.append(v.alias(name))
    return F.struct(*cols)


def keyed_records(decoded: DataFrame, keep: tuple[str, ...] = (), feeds: tuple[str, ...] = (L.KIND_CLICK_A,)) -> DataFrame:
    """Impressions and clicks of the chosen feeds in one frame, ready for attribution.

    Every line turns into an array of records - the impressions of a valid search, the
    single record of a click line, nothing for other lines - and one explode yields
    them, so the input is read once for all record kinds.

    Columns: keep..., kind, ad_index (NULL for clicks), sid, pos, slot, infoid, and the
    impression attributes stime, adtype, aduserid, price, bid and imp_line (NULL for
    clicks), p1 and p2 (NULL for impressions).
    """
    kind = F.col("kind")
    valid_search = (kind == L.KIND_SEARCH) & F.col("reason").isNull()
    sid = field("fields", L.SEARCH_SID)
    stime = field("fields", L.SEARCH_STIME)
    carried = F.array_join(F.slice("fields", 1, L.N_SEARCH_CARRIED), L.SEP)
    imps = F.filter(
        F.transform(
            J.ad_structs("ads"),
            lambda ad, i: _record(
                kind=F.lit(L.KIND_IMPRESSION), ad_index=i, sid=sid, pos=ad["pos"], slot=ad["slot"],
                infoid=ad["infoid"], stime=stime, adtype=ad["adtype"], aduserid=ad["aduserid"], price=ad["price"],
                bid=ad["bid"], imp_line=F.concat_ws(L.SEP, carried, *[ad[k] for k in L.AD_KEYS]),
            ),
        ),
        lambda r: r["slot"] != F.lit(""),
    )
    per_line = F.when(valid_search, imps)
    if L.KIND_CLICK_A in feeds:
        per_line = per_line.when(kind == L.KIND_CLICK_A, F.array(_record(
            kind=F.lit(L.KIND_CLICK_A), sid=field("fields", L.CLICK_A_SID), pos=field("fields", L.CLICK_A_POS),
            slot=field("fields", L.CLICK_A_SLOT), infoid=field("fields", L.CLICK_A_INFOID),
            p1=payload("fields", L.CLICK_A_PAYLOAD_1), p2=payload("fields", L.CLICK_A_PAYLOAD_2),
        )))
    if L.KIND_CLICK_B in feeds:
        per_line = per_line.when(kind == L.KIND_CLICK_B, F.array(_record(
            kind=F.lit(L.KIND_CLICK_B), sid=field("fields", L.CLICK_B_SID), infoid=field("fields", L.CLICK_B_INFOID),
            p1=payload("fields", L.CLICK_B_PAYLOAD_1), p2=payload("fields", L.CLICK_B_PAYLOAD_2),
        )))
    wanted = (kind == L.KIND_SEARCH) | kind.isin(*feeds)
    out = decoded.filter(wanted).select(*keep, F.explode(per_line).alias("_r"))
    return out.select(*keep, *[F.col("_r")[c].alias(c) for c in RECORD_FIELDS])


def encode_detail(imp_line, a1, a2, b1, b2):
    """The 38-field detail line: impression fields, then four payloads, '-' where missing."""
    return join_fields(imp_line, wire(a1), wire(a2), wire(b1), wire(b2))
