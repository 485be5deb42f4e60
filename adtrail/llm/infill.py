"""Fill-in-middle training texts: a document's middle moves behind the text around it.

A document is cut into lines, and two places between them part it into prefix, middle and suffix.
Its parts become pieces keyed by the document and their place in the output. Spark brings the pieces
of a document together and sorts them within each partition, so a task assembles the outputs as a
stream and holds one piece at a time, however long a document is. Sorting the same pieces by their
place in the source restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import batches_of, read_table, steps

#: Bytes of a piece at most, without its marker.
PIECE = 1 << 15
#: Pieces that a task reads at a time.
ROWS = 500
PIECES = "doc_id long, text_hash long, place int, piece binary, form string, n long, prefix_chars long, middle_chars long"
#: A document's parts in their order in the source; `summary` closes them.
PREFIX, MIDDLE, SUFFIX, SUMMARY = range(4)
PARTS = "doc_id long, text_hash long, part int, place int, piece binary, form string, n long, prefix_chars long, middle_chars long, output_sha256 string"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


@dataclass(frozen=True)
class Infill:
    """Markers of prefix, suffix and middle, and how often (in percent) documents are rearranged,
    and rearranged ones begin with their suffix ("spm") instead of their prefix ("psm")."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    def markers(self) -> dict[int, bytes]:
        return {PREFIX: self.prefix.encode(), MIDDLE: self.middle.encode(), SUFFIX: self.suffix.encode()}

    def order(self, form: str) -> tuple[int, ...]:
        return {"plain": (PREFIX,), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}[form]

    def parts(self, doc_id: int | None, text: bytes) -> tuple[str, int, dict[int, bytes]]:
        """The form of a document, its number of lines, and its parts; plain text is all prefix."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, chance, kind = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
        bounds = [0, *ends.tolist()] + [len(text)] * (not text.endswith(b"\n") and text != b"")
        n = len(bounds) - 1
        if not text or chance % 100 >= self.rate or any(m in text for m in self.markers().values()):
            return "plain", n, {PREFIX: text}
        a, b = sorted((bounds[first % (n + 1)], bounds[second % (n + 1)]))
        return "spm" if kind % 100 < self.suffix_first else "psm", n, {PREFIX: text[:a], MIDDLE: text[a:b], SUFFIX: text[b:]}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(k, ROWS).columns), strict=True)


def output_pieces(docs: DataFrame, how: Infill = Infill()) -> DataFrame:
    """The output of every document as pieces (UTF-8), each document's together and in order of `place`.

    Takes doc_id and text, whatever other columns there are. The first piece also tells the form, the
    number of lines n, and the code points of prefix and middle (null in plain texts). Null text counts
    as empty, a null doc_id draws the same numbers in every row. A repeated row gives repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        markers = how.markers()
        for batch in steps(batches):
            for doc_id, text, text_hash in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist(), batch["text_hash"].to_pylist(), strict=True):
                form, n, parts = how.parts(doc_id, text)
                chars = (None, None) if form == "plain" else (len(parts[PREFIX].decode()), len(parts[MIDDLE].decode()))
                about, place = (form, n, *chars), 0
                for part in how.order(form):
                    own, marker = parts[part], b"" if form == "plain" else markers[part]
                    for at in range(0, max(len(own), 1), PIECE):
                        yield (doc_id, text_hash, place, marker + own[at : at + PIECE], *about)
                        marker, about, place = b"", (None,) * 4, place + 1

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    pieces = texts.mapInArrow(lambda batches: batches_of(cut(batches), PIECES), PIECES)
    return pieces.repartition("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash", "place")


def documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, bytes | None]]:
    """Sorted output pieces, each once, with None after a document's last, as often as the document was repeated.

    Each comes with the first piece's row, which tells about the document.
    """
    first, copies, last = None, 0, None
    for row in rows:
        if first is None or row[:2] != first[:2]:
            yield from [(first, None)] * copies
            first, copies, last = row, 0, None
        copies += row[2] == 0
        if row[2] != last:
            last = row[2]
            yield first, row[3]
    yield from [(first, None)] * copies


def texts(pieces: DataFrame) -> DataFrame:
    """(doc_id, form, text) of every document, for output_pieces()."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, whole = [], None
        for about, piece in documents(rows_of(batches)):
            if piece is not None:
                held, whole = [*held, piece] if whole is None else [piece], None
            else:
                whole = b"".join(held) if whole is None else whole
                yield about[0], about[4], whole.decode()

    out = "doc_id long, form string, text string"
    return pieces.mapInArrow(lambda batches: batches_of(join(batches), out), out)


def digests(pieces: DataFrame, how: Infill = Infill()) -> DataFrame:
    """SHA-256 of every document's output, and of the text restored from it, for output_pieces()."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Digest outputs as they pass, and hand on their pieces by part, without markers."""
        whole, place, part, parts_of = None, 0, PREFIX, {m: p for p, m in how.markers().items()}
        for about, piece in documents(rows_of(batches)):
            doc, form = about[:2], about[4]
            if piece is None:
                yield (*doc, SUMMARY, 0, None, *about[4:], whole.hexdigest())
                place = 0
                continue
            if place == 0:
                whole, part = hashlib.sha256(), PREFIX
            whole.update(piece)
            marker = next((m for m in parts_of if piece.startswith(m)), b"") if form != "plain" else b""
            part = parts_of.get(marker, part)
            yield (*doc, part, place, piece[len(marker) :], None, None, None, None, None)
            place += 1

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        whole, closed = hashlib.sha256(), False
        for doc_id, _, part, _, piece, form, n, prefix, middle, output in rows_of(batches):
            if part == SUMMARY:
                closed = True
                yield doc_id, n, form, prefix, middle, output, whole.hexdigest()
                continue
            if closed:
                whole, closed = hashlib.sha256(), False
            whole.update(piece)

    parts = pieces.mapInArrow(lambda batches: batches_of(read(batches), PARTS), PARTS)
    parts = parts.sortWithinPartitions("doc_id", "text_hash", "part", "place")  # a document's pieces are in one partition
    return parts.mapInArrow(lambda batches: batches_of(restore(batches), DIGESTS), DIGESTS)


def rearrange_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents of the corpus, rearranged and restored."""
    return digests(output_pieces(read_table(spark, data_dir, "documents")))
