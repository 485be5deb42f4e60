"""Token ids, packing and token codes against the tokenizers library and exact round trips."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtrail.llm.packing import PIECES, pack, packed_documents, plan_slots
from adtrail.llm.subwords import load, tokenizer_path
from adtrail.llm.token_codes import TokenCodes, encode_codes, read_tokens, write_tokens

DOCS = "doc_id long, text string, length string, rank int"
# Made-up texts with unusual white space, letters and markers.
ODD = ["", " ", "a  b", "a \n b", "\n x", "x\n \ny ", "naïve ÉTÉ é", "l'été <|endoftext|> x", "\tx \t y", "DON'T 4a,b", "ΣΑΣ İx", "日本 語", "x " * 3000, None]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t.,'sDtéΣ1 "), st.characters(codec="utf-8")), max_size=40), min_size=1, max_size=5))
def test_ids_equal_whole_text_encoding(name, texts):
    encoder = load(tokenizer_path(name))
    ids, sizes = encoder.encode(pa.array(texts, pa.large_string()), end=7)
    want = [[*e.ids, 7] for e in encoder.full.encode_batch_fast(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_packing_places_every_piece_once_without_gaps(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD * 3)] + [(None, "b c", None, None)] * 2
    got = packed_documents(spark.createDataFrame(rows, DOCS), tokenizer_path("word_bpe_49k.json"), 64).collect()
    full = load(tokenizer_path("word_bpe_49k.json")).full
    want = []
    for doc_id, text, *_ in rows:
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id or -1, k // 64, k, len(ids[k : k + 64]), crc(ids[k : k + 64])) for k in range(0, len(ids), 64)]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    bins = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert bins.get(r.sequence_id, 0) == r.offset
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64
    assert len(bins) <= 1.05 * sum(w[3] for w in want) / 64 + 1


def test_packing_an_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], DOCS), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_many_new_words_are_learned_in_little_memory():
    words = [f"word{i:x}" for i in range(100_000)]
    encoder = load.__wrapped__(tokenizer_path("word_bpe_49k.json"))
    tracemalloc.start()
    ids, sizes = encoder.encode(pa.array([" ".join(words)], pa.large_string()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12e6
    assert ids.tolist() == encoder.full.encode(" ".join(words), add_special_tokens=False).ids and sizes.tolist() == [len(ids)]


def test_packing_sends_no_token_ids_to_python(spark):
    pieces = spark.createDataFrame([(1, 0, 0, 2, 5, [7, 0]), (2, 0, 0, 1, 6, [0])], PIECES + ", ids array<int>")
    packed = pack(pieces, 3)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.ids, r.sequence_id, r.offset) for r in packed.collect()) == [(1, [7, 0], 0, 0), (2, [0], 0, 2)]


def test_packing_keeps_other_columns(spark):
    pieces = spark.createDataFrame([(1, 0, 0, 5, 9, "a", 4), (1, 0, 0, 5, 9, "b", 4)], PIECES + ", before string, offset int")
    assert sorted((r.before, r.sequence_id) for r in pack(pieces, 10).collect()) in ([("a", 0), ("b", 0)],)


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40), max_size=12))
def test_plan_fills_sequences_without_overlap(counts):
    filled, ranks = {}, {n: [] for n in counts}
    for length, rank, count, first, offset in plan_slots(counts, 32):
        ranks[length] += range(rank, rank + count)
        for s in range(first, first + count):
            assert filled.get(s, 0) == offset
            filled[s] = offset + length
    assert {n: len(r) for n, r in ranks.items()} == counts
    assert all(sorted(r) == list(range(len(r))) for r in ranks.values())
    assert max(filled.values(), default=0) <= 32


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 255), st.integers(0, 2**32 - 1)), max_size=1500), st.data())
def test_codes_give_random_access(ids, data):
    codes = TokenCodes(encode_codes(np.array(ids, np.uint32)))
    assert codes.read(0, len(ids)).tolist() == ids
    if ids:
        a = data.draw(st.integers(0, len(ids) - 1))
        b = data.draw(st.integers(a, len(ids)))
        assert codes[a] == ids[a]
        assert codes.read(a, b).tolist() == ids[a:b]


def test_written_tokens_read_back_in_order(spark, tmp_path):
    rows = [(i * 7 % 31, t, "x", i) for i, t in enumerate(ODD * 2)] + [(None, "b c", None, None), (3, "b", "y", 1)]
    write_tokens(spark.createDataFrame(rows, DOCS), str(tmp_path / "t"), tokenizer_path("byte_bpe_50k.json"), 2)
    got = sorted(read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    full = load(tokenizer_path("byte_bpe_50k.json")).full
    want = [(d, crc([*full.encode(t or "", add_special_tokens=False).ids, 2])) for d, t, *_ in rows]
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, r.ids_crc32) for r in got), key=key) == sorted(want, key=key)
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]


def test_writing_an_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], DOCS), str(tmp_path / "t"), tokenizer_path("byte_bpe_50k.json"), 2)
    assert read_tokens(spark, str(tmp_path / "t")).count() == 0
