"""Removal of passages that repeat an earlier document, found by doubling the length of windows.

A window of many words can only repeat if the shorter windows in it do. So short windows are counted
first, and those that repeat alone are joined into windows of twice their length, up to the length
asked for. Most of a corpus drops out after the first count, and its text is not read again.

A document's words have places in a block of documents. Blocks send the hashes of their windows to
tasks that each judge a range of hashes, and get the places of repeated ones back. A window that
repeats within its block needs no answer: one hash of it is sent, however many copies there are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import batches_of, materialise, offsets, read_table, steps

WINDOW = 13
#: Words of the first windows that are counted; almost all shorter ones repeat.
FIRST = 4
#: Windows that are judged together, about.
JUDGED = 2_000_000
#: Bytes of text for each word, at least: an upper bound of the corpus' windows.
BYTES_A_WORD = 4

#: What a row tells of a block: windows to be judged, windows found to repeat, windows that go as the found one
#: of their hash does, or (in `hashes`) the ids, text hashes and words of its documents, as rows of a matrix.
ASKED, FOUND, ALIKE, DOCUMENTS = range(4)
WINDOWS = "block long, kind int, places binary, hashes binary"
SENT = "part int, " + WINDOWS + ", owners binary"
REMOVED = "doc_id long, text_hash long, n_words long, n_removed long, removed binary"
#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max
WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def packed(places: np.ndarray) -> bytes:
    """Ascending places, compressed as the gaps between them."""
    gaps = np.diff(places, prepend=0).astype("<u4")
    return len(places).to_bytes(4, "little") + pa.compress(gaps.tobytes(), "zstd", asbytes=True)


def unpacked(places: bytes) -> np.ndarray:
    n = int.from_bytes(places[:4], "little")
    return np.cumsum(np.frombuffer(pa.decompress(places[4:], 4 * n, "zstd", asbytes=True), "<u4"), dtype=np.int64)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def extended(places: np.ndarray, hashes: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows longer by `shift` words, where a window and the one `shift` words later are both given."""
    at = np.searchsorted(places, places + shift)
    at[at == len(places)] = 0
    both = np.flatnonzero(places[at] == places + shift)
    return places[both], mixed(hashes[both], hashes[at[both]])


def word_hashes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of all words, and the number of words of each text; a place stays free between texts."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    codes, text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(offsets(words)))
    if b"" in distinct:  # white space at the start or end of a text
        some = codes != distinct.index(b"")
        codes, text = codes[some], text[some]
    known = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    return np.arange(len(codes)) + text, known[codes], np.bincount(text, minlength=len(texts))


def dealt(block: int, places: np.ndarray, hashes: np.ndarray, parts: int, owners: np.ndarray | None = None) -> Iterator[tuple]:
    """Windows to be judged, by ranges of their hashes; hashes beyond the last place are only told."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        owned = None if owners is None else pa.compress(owners[own].tobytes(), "zstd", asbytes=True)
        yield int(part[own[0]]), block, ASKED, packed(places[own[own < len(places)]]), hashes[own].tobytes(), owned


def ask_repeated(block: int, docs: bytes, places: np.ndarray, hashes: np.ndarray, parts: int) -> Iterator[tuple]:
    """Ask which windows come again in another block; those that repeat within this one are found already."""
    order = np.argsort(hashes)
    new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
    last = np.append(new[1:], True)[: len(order)]
    single = np.empty(len(order), bool)
    single[order] = new & last
    if not single.all():
        yield block % parts, block, FOUND, packed(places[~single]), hashes[~single].tobytes(), None
    yield from dealt(block, places[single], np.concatenate([hashes[single], hashes[order][new & ~last]]), parts)


def judge_repeated(asked: list[dict]) -> Iterator[tuple]:
    """The windows whose hash comes twice; a told hash repeats by itself."""
    windows = [(unpacked(r["places"]), np.frombuffer(r["hashes"], np.uint64)) for r in asked]
    hashes, told = np.concatenate([h for _, h in windows]), np.concatenate([np.arange(len(h)) >= len(p) for p, h in windows])
    order = np.argsort(hashes)
    run = np.cumsum(np.append(False, np.diff(hashes[order]) != 0))
    repeated = np.empty(len(order), bool)
    repeated[order] = (np.bincount(run) + np.bincount(run, told[order]) > 1)[run]
    begin = 0
    for r, (places, own) in zip(asked, windows, strict=True):
        some = repeated[begin : begin + len(places)]
        begin += len(own)
        if some.any():
            yield r["block"], FOUND, packed(places[some]), own[: len(places)][some].tobytes()


def ask_owners(block: int, docs: bytes, places: np.ndarray, hashes: np.ndarray, parts: int) -> Iterator[tuple]:
    """Ask which windows a smaller doc_id of another block has; a smaller one in this block settles it.

    One window is asked for each hash, however many copies there are.
    """
    members, _, own = owners(docs, places)
    ids = members[0][own]
    order = np.lexsort((ids, hashes))
    new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
    least = ids[order][new][np.cumsum(new) - 1]
    later, first = np.empty(len(order), bool), np.empty(len(order), bool)
    later[order], first[order] = ids[order] > least, new
    for kind, some in ((FOUND, later), (ALIKE, ~later & ~first)):
        if some.any():
            yield block % parts, block, kind, packed(places[some]), b"" if kind == FOUND else hashes[some].tobytes(), None
    yield from dealt(block, places[first], hashes[first], parts, ids[first])


def judge_owners(asked: list[dict]) -> Iterator[tuple]:
    """The windows that a smaller doc_id has too."""
    windows = [(unpacked(r["places"]), np.frombuffer(r["hashes"], np.uint64)) for r in asked]
    hashes = np.concatenate([h for _, h in windows])
    ids = np.concatenate([np.frombuffer(pa.decompress(r["owners"], len(r["hashes"]), "zstd", asbytes=True), np.int64) for r in asked])
    order = np.lexsort((ids, hashes))
    new = np.append(True, np.diff(hashes[order]) != 0)
    later = np.empty(len(order), bool)
    later[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
    begin = 0
    for r, (places, own) in zip(asked, windows, strict=True):
        some = later[begin : begin + len(places)]
        begin += len(own)
        if some.any():
            yield r["block"], FOUND, packed(places[some]), own[some].tobytes()


def owners(docs: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's documents (see DOCUMENTS), the place where each begins, and the document of each window."""
    members = np.frombuffer(docs, np.int64).reshape(3, -1)
    begins = np.cumsum(members[2] + 1) - members[2] - 1
    return members, begins, np.searchsorted(begins, places, "right") - 1


def whole_blocks(rows: Iterator[dict]) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """(block, documents, places, hashes) in order of place, for rows sorted by block."""
    for block, group in groupby(rows, lambda r: r["block"]):
        docs, parts = b"", [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for r in group:
            if r["kind"] == DOCUMENTS:
                docs = r["hashes"]
            else:
                parts.append((unpacked(r["places"]), np.frombuffer(r["hashes"], np.uint64)))
        places, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(places)
        yield block, docs, places[order], hashes[order]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def in_arrow(df: DataFrame, run: Callable[[Iterator[dict]], Iterator[tuple]], names: str) -> DataFrame:
    return df.mapInArrow(lambda batches: batches_of(run(rows_of(batches)), names), names)


def repeats(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_hash, n_words, n_removed, removed) of texts (doc_id, text, text_hash): see without_repeats().

    `removed` has a bit for each word, and is null if all stay.
    """
    first = min(FIRST, window)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BYTES_A_WORD // JUDGED

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The windows of `first` words of each block."""
        for k, batch in enumerate(steps(batches)):
            places, hashes, sizes = word_hashes(batch["text"])
            ids = pc.fill_null(batch["doc_id"], NO_ID).to_numpy()
            length = 1
            while length < first:
                shift = min(length, first - length)
                places, hashes = extended(places, hashes, shift)
                length += shift
            yield TaskContext.get().partitionId() << 32 | k, np.stack([ids, batch["text_hash"].to_numpy(), sizes]).tobytes(), places, hashes

    def longer(shift: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
        return lambda batches: ((block, docs, *extended(places, hashes, shift)) for block, docs, places, hashes in whole_blocks(rows_of(batches)))

    length, source, windows = first, texts, begin
    while True:
        ask, judge = (ask_repeated, judge_repeated) if length < window else (ask_owners, judge_owners)

        def send(batches: Iterator[pa.RecordBatch], windows: Callable = windows, ask: Callable = ask) -> Iterator[tuple]:
            for block, docs, *own in windows(batches):
                yield block % parts, block, DOCUMENTS, b"", docs, None
                yield from ask(block, docs, *own, parts)

        def answer(rows: Iterator[dict], judge: Callable = judge) -> Iterator[tuple]:
            for _, group in groupby(rows, lambda r: r["part"]):
                asked = []
                for r in group:
                    if r["kind"] == ASKED:
                        asked.append(r)
                    else:
                        yield r["block"], r["kind"], r["places"], r["hashes"]
                yield from judge(asked) if asked else ()

        sent = source.mapInArrow(lambda batches, own=send: batches_of(own(batches), SENT), SENT)
        found = materialise(in_arrow(sent.repartition("part").sortWithinPartitions("part"), answer, WINDOWS), "repeated-windows")
        if length == window or found.where(F.col("kind") == FOUND).isEmpty():
            break
        shift = min(length, window - length)
        length, source, windows = length + shift, by_block(found), longer(shift)

    def cover(rows: Iterator[dict]) -> Iterator[tuple]:
        """Mark the words of the windows found."""
        for _, group in groupby(rows, lambda r: r["block"]):
            drop, known, alike = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], []
            for r in group:
                if r["kind"] == DOCUMENTS:
                    docs, begins, _ = owners(r["hashes"], drop[0])
                elif r["kind"] == FOUND:
                    drop.append(unpacked(r["places"]))
                    known.append(np.frombuffer(r["hashes"], np.uint64))
                else:
                    alike.append((unpacked(r["places"]), np.frombuffer(r["hashes"], np.uint64)))
            known = np.concatenate(known)
            drop = np.unique(np.concatenate([*drop, *(places[np.isin(hashes, known)] for places, hashes in alike)]))
            edges = np.zeros(int((docs[2] + 1).sum()) + 1, np.int8)
            edges[drop] += 1
            edges[drop + window] -= 1
            covered = np.cumsum(edges, dtype=np.int32) > 0
            for (doc_id, text_hash, words), begin in zip(docs.T.tolist(), begins.tolist(), strict=True):
                bits = covered[begin : begin + words]
                n = int(bits.sum())
                yield None if doc_id == NO_ID else doc_id, text_hash, words, n, np.packbits(bits).tobytes() if n else None

    return materialise(in_arrow(by_block(found), cover, REMOVED).dropDuplicates(["doc_id", "text_hash"]), "repeated-words")


def by_block(windows: DataFrame) -> DataFrame:
    return windows.repartition("block").sortWithinPartitions("block")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer one that no column of `df` has."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the words of passages that a document with a smaller doc_id has too.

    A word goes if it is in a window of `window` consecutive words that also stands in such a document.
    All windows are judged on the texts as given. Words are separated by ASCII white space and compared
    as they are; a removed word takes the white space behind it along. Returns the columns of `docs`
    with the new text, and n_words and n_removed, which replace columns of these names. Documents
    without a doc_id come after all others. Rows of one doc_id do not count against each other. Null text
    stays null and has no words. `docs` must give the same rows each time it is read, as a stored table does.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash.alias("text_hash"))
    own = {c: free_name(docs, c) for c in ("doc_id", "text_hash", "removed")}
    found = repeats(texts, window).withColumnsRenamed(own)
    docs = docs.drop("n_words", "n_removed")
    rows = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found[own["doc_id"]]) & (text_hash == found[own["text_hash"]]), "left")
    rows = rows.drop(own["doc_id"], own["text_hash"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bits = batch.schema.get_field_index("text"), batch[own["removed"]]
            changed = np.flatnonzero(pc.is_valid(bits).to_numpy(zero_copy_only=False))
            if len(changed):
                texts = batch["text"].to_pylist()
                for k in changed.tolist():
                    text = texts[k].encode()
                    gone = np.unpackbits(np.frombuffer(bits[k].as_py(), np.uint8))
                    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
                    texts[k] = (text[: words[0][0]] + b"".join([text[a:b] for (a, b), g in zip(words, gone.tolist(), strict=False) if not g])).decode()
                batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            yield batch.drop_columns([own["removed"]])

    columns = [*docs.columns, "n_words", "n_removed"]
    return rows.select(*columns, own["removed"]).mapInArrow(cut, rows.select(*columns).schema)


def deduplicate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus without passages of 13 words that an earlier one has: counts and a digest of the words kept."""
    docs = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select(F.col("doc_id").cast("long"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
