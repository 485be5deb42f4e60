"""Column expressions for the JSON list of ads carried by a search line.

The list is parsed once with from_json into array<map<string,string>>.  Maps, not
structs, are used because a struct cannot tell a JSON null from a missing key, and a
null value must survive as the text 'null' while a missing key rejects the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail import layout as L
from adtrail.functions.fields import col_

AD_STRUCT = T.StructType([T.StructField(k, T.StringType()) for k in L.AD_KEYS])


END = '[{"end":"1"}]'
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_array(text: Column | str, element: str) -> Column:
    """The text as an array of `element`, NULL unless all of it is one JSON array.

    Spark's JSON reader ignores what follows a complete value.  The text is therefore read
    as the first of two elements, and must leave the second, a known end mark, in its place.
    """
    read = F.from_json(F.concat(F.lit("["), col_(text), F.lit(f",{END}]")), f"array<array<{element}>>", STRICT)
    end = F.from_json(F.lit(END), f"array<{element}>")
    whole = lambda a: (F.size(a) == 2) & (F.to_json(F.get(a, F.lit(1))) == F.to_json(end))
    return F.get(F.transform(F.array(read), lambda a: F.when(whole(a), F.get(a, F.lit(0)))), F.lit(0))


def parse_ad_list(text: Column | str) -> Column:
    """The list as array<map<string,string>>, NULL unless it is a JSON array of objects or nulls."""
    return parse_array(text, "map<string,string>")


def has_all_ad_keys(ads: Column | str) -> Column:
    """True when every element is an object holding all nine ad keys.  A null element fails."""
    return F.coalesce(
        F.forall(
            col_(ads),
            lambda m: m.isNotNull() & F.size(F.array_except(F.array(*[F.lit(k) for k in L.AD_KEYS]), F.map_keys(m))).__eq__(0),
        ),
        F.lit(False),
    )


def ad_structs(ads: Column | str) -> Column:
    """array<struct<nine ad keys>>: values as text, a JSON null as 'null'."""
    return F.transform(
        col_(ads),
        lambda m: F.struct(*[F.coalesce(m[k], F.lit("null")).alias(k) for k in L.AD_KEYS]),
    )


def ad_list_reason(n_fields: Column | str, ads: Column | str) -> Column:
    """Rejection reason of a line, NULL when it decodes: field_count, bad_json or missing_ad_key."""
    n = col_(n_fields)
    a = col_(ads)
    known = n.isin(L.N_SEARCH, L.N_CLICK_A, L.N_CLICK_B)
    return (
        F.when(~known, F.lit(L.REASON_FIELD_COUNT))
        .when((n == L.N_SEARCH) & a.isNull(), F.lit(L.REASON_BAD_JSON))
        .when((n == L.N_SEARCH) & ~has_all_ad_keys(a), F.lit(L.REASON_MISSING_AD_KEY))
    )


def json_array_size(text: Column | str) -> Column:
    """Number of elements of a JSON array, whatever they hold; 0 when the text is not one."""
    return F.coalesce(F.array_size(parse_array(text, "string")), F.lit(0))
