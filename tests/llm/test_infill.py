"""Fill-in-middle texts against a plain rebuild of each document."""

import hashlib
import re

import pytest

from adtrail.llm import infill
from adtrail.llm.infill import Infill, digests, output_pieces, texts

DOCS = "doc_id long, text string, place string, n int"
# Made-up texts: empty, without line ends, with markers in them, and longer than a piece.
TEXTS = ["", None, "one line", "a\nb\nc", "a\nb\nc\n", "\n\n\n", "has <S> in it\nx", "é\n日本\n" * 20_000, "y" * 100_000 + "\nz", "x\r\ny\x0bz\n"]


def plain_version(doc_id, text, how):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{how.seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in (how.prefix, how.suffix, how.middle)) or h[2] % 100 >= how.rate:
        return "plain", len(lines), None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    psm = how.prefix + prefix + how.suffix + suffix + how.middle + middle
    spm = how.suffix + suffix + how.prefix + prefix + how.middle + middle
    form = "spm" if h[3] % 100 < how.suffix_first else "psm"
    return form, len(lines), len(prefix), len(middle), spm if form == "spm" else psm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("how", [Infill(), Infill("[pre]", "[suf]", "[mid]", rate=60, suffix_first=0, seed=3)])
def test_outputs_and_restored_texts_equal_a_plain_version(spark, how):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", i) for i in range(60)]
    rows += [rows[7], rows[7], (8, "other text\nof one id", None, None)]  # repeated rows, and one id with two texts
    pieces = output_pieces(spark.createDataFrame(rows, DOCS).repartition(5), how)
    want = [(d, *plain_version(d, t or "", how), t or "") for d, t, *_ in rows]
    got = digests(pieces, how).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str((d, n, form, p, m, sha(out), sha(t))) for d, form, n, p, m, out, t in want)
    assert sorted((r.doc_id, r.form, r.text) for r in texts(pieces).collect()) == sorted((w[0], w[1], w[5]) for w in want)


def test_long_documents_are_cut_into_pieces(spark):
    pieces = output_pieces(spark.createDataFrame([(1, "word\n" * 50_000, "", 0)], DOCS))
    sizes = [len(r.piece) for r in pieces.collect()]
    assert len(sizes) >= 8 and max(sizes) <= infill.PIECE + 3


def test_a_null_id_and_no_documents(spark):
    row = digests(output_pieces(spark.createDataFrame([(None, "a\nb", None, None)], DOCS))).first()
    assert (row.doc_id, row.n, row.restored_sha256) == (None, 2, sha("a\nb"))
    assert digests(output_pieces(spark.createDataFrame([], DOCS))).count() == 0
