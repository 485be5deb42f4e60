"""Personal data: plain patterns against their regular expressions, disguises with source offsets. All identifiers are made up."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtrail.llm.personal_data import disguised_spans, emails, find_personal_data, listed, plain_spans, rewrite

CARD = "4539 5787 6362 1486"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1@.- é", max_size=30))
def test_emails_equal_the_pattern(text):
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert emails(text) == [m.span() for m in re.finditer(pattern, text)]


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("é a.b@c.de, 1.2.3.4 and 1.2.3.256", "email:2:10,ip:12:19"),
        (f"pay {CARD}!", "card:4:23"),
        ("pay 4539 5787 6362 1487", ""),
        ("call +1 (456) 555-2186.", "phone:5:22"),
        ("9" * 5000, ""),
    ],
)
def test_plain_identifiers(text, want):
    assert listed(plain_spans(text)) == want


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("write to jane (at) mail [dot] example dot com now", {"email": "jane (at) mail [dot] example dot com"}),
        ("jane at example dot org", {"email": "jane at example dot org"}),
        ("jаnе＠ехаmрlе.соm!", {"email": "jаnе＠ехаmрlе.соm"}),
        ("call plus four four two zero seven nine four six zero nine five eight ok", {"phone": "plus four four two zero seven nine four six zero nine five eight"}),
        ("host 10 dot 0 dot 0 dot 7", {"ip": "10 dot 0 dot 0 dot 7"}),
        ("to jаne@example.com now", {"email": "jаne@example.com"}),  # Cyrillic а
        ("jane dot smith@example.com", {"email": "jane dot smith@example.com"}),
        ("at one nine two dot one six eight dot zero dot one", {"ip": "one nine two dot one six eight dot zero dot one"}),
        ("at 10 dot zero dot 0 [dot] seven", {"ip": "10 dot zero dot 0 [dot] seven"}),
        ("one of 1.2.3.4 and two more", {}),
        ("we met at noon. The dot at the end, one two three.", {}),
        ("look at example.com", {}),
        ("a@b.cd and x@y.zw", {}),
    ],
)
def test_disguises_map_back_to_the_source(text, found):
    spans = disguised_spans(text, plain_spans(text))
    assert {k: text[a:b] for k, v in spans.items() for a, b in v} == found


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a@b.cd", None), (3, "one two " * 20_000 + "a@b.cd", "x"), (3, "a@b.cd", "x"), (3, "a@b.cd", "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert [(r.doc_id, r.n_email) for r in got] == [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1), (3, 1)]
    assert got[0].spans == "" and got[4].spans == "email:0:6"
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_white_space_takes_linear_time():
    start = time.perf_counter()
    assert rewrite("α" + " " * 300_000 + "x")[0].endswith(" x")
    assert time.perf_counter() - start < 5
