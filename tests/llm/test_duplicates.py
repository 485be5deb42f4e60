"""Line deduplication, SimHash groups and components against brute force."""

import random
from functools import partial

import pytest
import xxhash

from adtrail.llm import components
from adtrail.llm.components import connected_components
from adtrail.llm.line_dedup import drop_boilerplate
from adtrail.llm.simhash import covering_masks, fingerprint, linked_fingerprints, near_duplicates, signed

DOCS = "doc_id long, text string, source string, fingerprint int, _n string"


def roots(nodes, edges):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_lines_frequent_on_their_host_go(spark):
    # Made-up pages: "menu" is on most pages of host a, and rare on host b.
    rows = [(i, f"menu\ntext {i}\n\n menu ", "a", 1, "x") for i in range(8)] + [(8, "menu", "a", 1, "x"), (9, None, "a", 1, None), (10, "", "a", 1, None)]
    rows += [(20 + i, f"menu\ntext {i}" if i < 2 else f"only {i}", "b", 1, "x") for i in range(30)] + [(60, "menu\nx", None, 1, "x")] * 4
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, DOCS), ratio=0.3).collect()}
    assert [got[i].text for i in range(8)] == [f"text {i}\n" for i in range(8)]
    assert got[0].lines_dropped == 2
    assert [got[i].text for i in (8, 9, 10, 20, 60)] == ["menu", None, "", "menu\ntext 0", "menu\nx"]
    assert got[8].lines_dropped == 0
    assert drop_boilerplate(spark.createDataFrame([], DOCS)).count() == 0


def test_boilerplate_on_few_pages_goes_from_every_host(spark):
    # Made-up hosts of 200 pages with a footer on 9 to 15% of them, and a small host whose two pages share a line.
    shares = {"a": 18, "b": 20, "c": 25, "d": 30}
    rows = [(i, f"{host} text {i}" + "\nfooter" * (i < n), host, 1, "x") for host, n in shares.items() for i in range(200)]
    rows += [(i, f"small text {i}" + "\nfooter" * (i < 2), "small", 1, "x") for i in range(10)]
    got = drop_boilerplate(spark.createDataFrame(rows, DOCS)).where("text LIKE '%footer%'").collect()
    assert sorted((r.source, r.doc_id) for r in got) == [("small", 0), ("small", 1)]


def test_content_of_near_copies_and_common_sentences_stay(spark):
    # A made-up host of 200 pages: 60 near copies share nine lines and have one of their own, 10 pages share a sentence.
    shared = "\n".join(f"shared {k}" for k in range(9))
    rows = [(i, f"{shared}\nown {i}" if i < 60 else f"text {i}\n\nmore {i}" + "\ncommon sentence" * (i < 70), "a", 1, "x") for i in range(200)]
    got = drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("joined", [components.JOINED, 7])
def test_components_of_chains_and_stars(spark, monkeypatch, joined):
    # few edges at a time, so that trees meet in later rounds
    monkeypatch.setattr(components, "_joined", partial(components._joined, most=joined))
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    assert got == roots({x for e in linked for x in e}, linked)


def test_fingerprint_follows_its_definition():
    for text in ("One two  THREE four\tfive É", "a b", "", " \n", "x"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), 3) == want


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not (m >> a & 1 or m >> b & 1) for m in masks) for a in range(64) for b in range(64))


def test_links_connect_exactly_the_close_values(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values)[:25]:
        for _ in range(6):
            v ^= sum({1 << rng.randrange(64) for _ in range(rng.choice((1, 2, 2, 3)))})
            values.add(v)
    values = {signed(v) for v in values}
    found = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    edges = [tuple(r) for r in found.collect()]
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert all(distance(a, b) <= 2 for a, b in edges)
    assert roots(values, edges) == roots(values, [(a, b) for a in values for b in values if a < b and distance(a, b) <= 2])


def test_near_duplicates_of_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join([*words[:399], "other"]), " ".join(words).upper(), "", None, " \n ", "x" * 100_000, "alone in here now"]
    rows = [(50 - i, t, "s", i, "x") for i, t in enumerate(texts)] + [(None, texts[0], None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {d: fingerprint((t or "").encode(), 3) for d, t, *_ in rows}
    close = [(a, b) for a in prints for b in prints if a and b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = roots([d for d in prints if d], close)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == want
    assert {r.doc_id: r.fingerprint for r in got} == {d: f"{f:016x}" for d, f in prints.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [want[50]]
    assert len(got) == len(rows)
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
