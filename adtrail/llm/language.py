"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the letters inside words, from the start of a word to its end. All
models share one sorted array of n-gram hashes for each order, with the log probabilities of the
languages that have the n-gram. Spark counts and smooths the n-grams. A task looks each distinct word up once and sums the words of a text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import filter_texts, gather, materialise, offsets, read_table, steps

ORDER = 5
EDGE = "\n"  # start and end of a word
UNKNOWN = "und"
#: Expected number of training documents of each language; one in five of them calibrates.
TRAINING_DOCS = 3000
#: Letters that are looked up at once; each takes some hundred bytes meanwhile.
SCORED_CHARS = 1 << 16
#: Texts are calibrated on their first words too, so that short ones have limits of their own.
FIRST_WORDS = (1, 3, 10, 30, 100, 300, 1000)
#: Accepted texts lie at most SPREAD times as far above their language's median as this quantile does.
QUANTILE, SPREAD = 0.9, 4
#: Nats a letter above the median that are always accepted: texts that mix known languages reach 0.85, those in another one start near 1.2.
MIXED = 0.9
SHARPNESS = (1, 2, 4, 8, 16, 32)


def distinct_words(texts: pa.LargeStringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words reduced to their letters, the number of each word of the texts, and where texts begin."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    coded = words.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(coded.dictionary, r"[^\pL\pM]+", "")
    letters = pc.if_else(pc.match_substring_regex(letters, r"\pL"), letters, "")  # marks alone are no word
    return letters.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), offsets(words)


def ngram_hashes(letters: np.ndarray) -> list[np.ndarray]:
    """For n = 1 ... ORDER, the hash of the n letters that end at every position."""
    rows = [letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)]
    for _ in range(1, ORDER):
        before = np.concatenate([[np.uint64(0)], rows[-1][:-1]])
        rows.append(before * np.uint64(0x100000001B3) + rows[0])
    return rows


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def kneser_ney(grams: DataFrame) -> list[DataFrame]:
    """For n = 1 ... ORDER, (lang, gram, chance, weight) of all n-grams, interpolated.

    `grams` (lang, gram, n) holds n-grams of full order, and shorter ones that begin at a word's start.
    Below full order an n-gram counts by how many different letters come before it, except at a word's
    start. `weight` is what an n-gram leaves to the shorter context when it comes before a letter.
    """
    ends = F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("start")
    whole = F.sum(F.when(F.col("start") == 1, F.col("n"))).alias("n")
    seen = grams.select("lang", "gram", "n", ends).groupBy("lang", F.expr("substring(gram, start)").alias("gram")).agg(whole)
    shorter = F.struct(F.expr("substring(gram, 2)").alias("gram"), F.lit(1).cast("long").alias("n"))
    counts = seen.select("lang", F.explode(F.array(F.struct("gram", "n"), shorter)).alias("own")).select("lang", "own.*")
    counts = counts.where("n IS NOT NULL AND gram <> ''").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = materialise(counts.withColumn("size", F.length("gram")), "letter-counts")

    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    sizes = counts.groupBy("lang", "size").agg(F.sum("n").alias("letters"), F.count("*").alias("kinds"), F.when(once > 0, once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
    sizes = materialise(sizes, "letter-discounts")
    contexts = counts.where("size > 1").groupBy("lang", "size", F.expr("left(gram, size - 1)").alias("gram")).agg(F.sum("n").alias("total"), F.count("*").alias("followers"))
    contexts = contexts.join(F.broadcast(sizes.select("lang", "size", "discount")), ["lang", "size"]).withColumn("weight", F.expr("discount * followers / total"))

    levels = []
    for n in range(1, ORDER + 1):
        own = counts.where(F.col("size") == n)
        if n == 1:
            all_letters = F.broadcast(sizes.where("size = 1").select("lang", "letters", "kinds"))
            own = own.join(all_letters, "lang").withColumn("chance", F.expr("(n + 0.5D) / (letters + 0.5D * (kinds + 1))"))
        else:
            before = levels[-1].select("lang", F.col("gram").alias("context"), "total", "discount", F.col("weight").alias("left_over"))
            after = levels[-1].select("lang", F.col("gram").alias("suffix"), F.col("chance").alias("lower"))
            own = own.withColumn("context", F.expr("left(gram, size - 1)")).withColumn("suffix", F.expr("substring(gram, 2)"))
            own = own.join(before, ["lang", "context"]).join(after, ["lang", "suffix"])
            own = own.withColumn("chance", F.expr("greatest(n - discount, 0) / total + left_over * lower"))
        following = contexts.where(F.col("size") == n + 1).select("lang", "gram", "total", "discount", "weight")
        own = own.select("lang", "gram", "chance").join(following, ["lang", "gram"], "left")
        levels.append(materialise(own, "letter-chances"))
    return [x.select("lang", "gram", "chance", F.coalesce("weight", F.lit(1.0)).alias("weight")) for x in levels]


def unseen_letters(letters: DataFrame) -> dict[str, float]:
    """The probability that the single letters of each language leave to an unseen one."""
    return {r["lang"]: max(r["rest"], 1e-12) for r in letters.groupBy("lang").agg((1 - F.sum("chance")).alias("rest")).collect()}


def hashed(grams: DataFrame, n: int, languages: list[str]) -> pa.Table:
    """(hash, language, chance, weight) of n-grams: the language's number, and natural logs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = ngram_hashes(codes("".join(batch["gram"].to_pylist())))[n - 1][n - 1 :: n]
                number = pc.index_in(batch["lang"], pa.array(languages)).cast(pa.int16())
                logs = [pa.array(np.log(np.maximum(batch[x].to_numpy(), 1e-12)).astype(np.float32)) for x in ("chance", "weight")]
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), number, *logs], ["hash", "language", "chance", "weight"])

    return grams.mapInArrow(run, "hash long, language short, chance float, weight float").toArrow()


@dataclass
class LanguageModel:
    """Sorted n-gram hashes of each order, and where the entries of each begin: one for each language that has it."""

    languages: list[str]
    hashes: list[np.ndarray]
    begins: list[np.ndarray]
    owners: list[np.ndarray]  # the language of each entry
    chances: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: np.ndarray
    limits: list[tuple[np.ndarray, np.ndarray]] | None = None  # of each language: letters, and the largest accepted cross-entropy there
    sharpness: float = 1.0

    @classmethod
    def fit(cls, grams: DataFrame) -> LanguageModel:
        """Learn from n-gram counts (lang, gram, n) as in kneser_ney()."""
        levels = kneser_ney(grams)
        unseen = unseen_letters(levels[0])
        languages, parts = sorted(unseen), []
        for n, level in enumerate(levels, 1):
            table = hashed(level, n, languages)
            found = table["hash"].to_numpy().view(np.uint64)
            order = np.argsort(found)
            keys, begins = np.unique(found[order], return_index=True)
            parts.append((keys, np.append(begins, len(found)), *(table[x].to_numpy()[order] for x in ("language", "chance", "weight"))))
        return cls(languages, *map(list, zip(*parts, strict=True)), np.log([unseen[x] for x in languages]).astype(np.float32))

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word (row) in each language (column), and the words' letters and ends."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sizes = np.where(lengths > 0, lengths + 1, 0)
        ends = np.cumsum(lengths + 1)
        cuts = [0, *(np.flatnonzero(np.diff(ends // SCORED_CHARS)) + 1), len(words)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            letters = codes(EDGE + EDGE.join(words[a:b]) + EDGE)
            edge = letters == ord(EDGE)
            place = np.arange(len(letters))
            # letters since the word's start, with the edge before it; an edge closes the word before it
            start = np.maximum.accumulate(np.where(edge, place, 0))
            depth = place - np.where(edge, np.concatenate([[0], start[:-1]]), start) + 1
            value, weight = np.broadcast_to(self.unseen, (len(letters), len(self.unseen))), 0
            for n, own in enumerate(ngram_hashes(letters)):
                keys = self.hashes[n]
                value = np.where((depth > n)[:, None], value + weight, value)
                at = np.searchsorted(keys, own)
                at[at == len(keys)] = 0
                found = np.flatnonzero((keys[at] == own) & (depth > n)) if len(keys) else np.empty(0, np.int64)
                first = self.begins[n][at[found]]
                many = self.begins[n][at[found] + 1] - first
                entries, row = gather(first, many), np.repeat(found, many)
                value[row, self.owners[n][entries]] = self.chances[n][entries]
                # what stands before the next letter is its context
                weight = np.zeros(value.shape, np.float32)
                inner = row + 1 < len(letters)
                weight[row[inner] + 1, self.owners[n][entries[inner]]] = self.weights[n][entries[inner]]
            scores[a:b] = np.add.reduceat(value[1:], np.concatenate([[0], np.flatnonzero(edge)[1:-1]]))
        scores[sizes == 0] = 0
        return scores, sizes

    def entropies(self, texts: pa.LargeStringArray, first_words: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of every text (row) in each language, and the texts' letters."""
        words, numbers, bounds = distinct_words(texts)
        if first_words:
            sizes = np.diff(bounds)
            numbers = numbers[np.arange(len(numbers)) - np.repeat(bounds[:-1], sizes) < first_words]
            bounds = np.concatenate([[0], np.cumsum(np.minimum(sizes, first_words))])
        scores, sizes = self.word_scores(words)
        filled = np.diff(bounds) > 0
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        if filled.any():
            begins = bounds[:-1][filled]
            for k, own in enumerate(scores.T):  # one language at a time: a score of every word in each would fill the memory
                total[filled, k] = np.add.reduceat(own[numbers], begins, dtype=np.float64)
            letters[filled] = np.add.reduceat(sizes[numbers], begins)
        return -total / np.maximum(letters, 1)[:, None], letters

    def measure(self, texts: pa.LargeStringArray, languages: pa.Array) -> list[np.ndarray]:
        """Of each text, for its first words and for all of it: the letters, and the cross-entropy in its own language.

        The last array has the loss that each of SHARPNESS gives the whole texts' scores.
        """
        own = (np.arange(len(texts)), pc.index_in(languages, pa.array(self.languages)).to_numpy())
        measured = [self.entropies(texts, n) for n in (*FIRST_WORDS, None)]
        found = measured[-1][0]
        losses = [-np.log(np.maximum(softmax(-x * found)[own], 1e-9)) for x in SHARPNESS]
        return [np.stack([n for _, n in measured], axis=1), np.stack([x[own] for x, _ in measured], axis=1), np.stack(losses, axis=1)]

    def calibrate(self, labels: np.ndarray, letters: np.ndarray, found: np.ndarray, losses: np.ndarray) -> None:
        """Set the largest accepted cross-entropies and the sharpness of the scores by what measure() tells of texts
        that the model has not seen; `labels` has the numbers of their languages.

        A few texts with a wrong language among them do not move the limits.
        """
        self.limits = []
        for k in range(len(self.languages)):
            points = []
            for own, sizes in zip(found.T, letters.T, strict=True):
                if (some := (labels == k) & (sizes > 0)).any():
                    middle, high = np.quantile(own[some], [0.5, QUANTILE])
                    few = 0.5 / np.sqrt(some.sum())  # the fewer texts, the less their quantile tells
                    points.append((np.median(sizes[some]), middle + max(SPREAD * (high - middle + few), MIXED)))
            self.limits.append(tuple(np.array(sorted(points) or [(1, np.inf)]).T))
        if len(losses := losses[letters[:, -1] > 0]):
            self.sharpness = SHARPNESS[int(losses.mean(axis=0).argmin())]

    def accepted(self, found: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Whether texts fit their best language about as well as its own texts of that length do."""
        best, limit = found.argmin(axis=1), np.empty(len(found))
        for k, (sizes, limits) in enumerate(self.limits):
            own = best == k
            limit[own] = np.interp(np.log(np.maximum(letters[own], 1)), np.log(sizes), limits)
        return (letters > 0) & (found.min(axis=1) <= limit)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel | None:
    """Fit a model for each value of `lang` on about `training_docs` documents with text of each.

    None if no document has both.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, int(1_000_000 * min(1, training_docs / n)))))
    chosen = rows.where(place < share[F.col("lang")]).select("lang", F.col("text").cast("string"), F.pmod(place, F.lit(5)).alias("part"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for batch in steps(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                words, numbers, _ = distinct_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
                own = found[lang]
                for word, n in zip(words, np.bincount(numbers, minlength=len(words)).tolist(), strict=True):
                    word = EDGE + word + EDGE
                    for end in range(2, len(word) + 1) if len(word) > 2 else ():
                        own[word[max(0, end - ORDER) : end]] += n
        for lang, own in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own)), pa.array(list(own)), pa.array(list(own.values()), pa.int64())], ["lang", "gram", "n"])

    grams = chosen.where("part > 0").mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    some = materialise(grams, "letter-grams")
    if some.isEmpty():
        some = docs.sparkSession.createDataFrame([(k, EDGE + k[:1], 1) for k in sizes], some.schema)
    model = LanguageModel.fit(some)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            numbers = pc.index_in(batch["lang"], pa.array(shared.value.languages))
            lists = [pa.array(list(x.astype(np.float64))) for x in shared.value.measure(batch["text"], batch["lang"])]
            yield pa.RecordBatch.from_arrays([numbers, *lists], ["label", "letters", "found", "losses"])

    held = chosen.where(F.col("part") == 0).where(F.col("lang").isin(model.languages)).select("text", "lang")
    held = held.mapInArrow(measure, "label int, letters array<double>, found array<double>, losses array<double>").toArrow()
    sizes = {"letters": len(FIRST_WORDS) + 1, "found": len(FIRST_WORDS) + 1, "losses": len(SHARPNESS)}
    lists = [held[name].combine_chunks().flatten().to_numpy().reshape(-1, n) for name, n in sizes.items()]
    model.calibrate(held["label"].to_numpy(), *lists)
    shared.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, cross_entropy, accepted) of every document.

    lang_pred has the lowest cross-entropy per letter, score is its calibrated probability, and
    accepted is false where even that language fits far worse than its own texts do. Null text and
    text without a letter are `und`, with score 0, and not accepted; so is every text without a model.
    """
    if model is None:
        unknown = F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("cross_entropy"), F.lit(False).alias("accepted")
        return docs.select(F.col("doc_id").cast("long"), *unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in steps(batches):
            found, letters = own.entropies(batch["text"])
            best, some = found.argmin(axis=1), letters > 0
            row = np.arange(len(best))
            score = np.where(some, softmax(-own.sharpness * found)[row, best], 0.0)
            least = found[row, best]
            columns = [names[np.where(some, best, -1)], score, np.where(some, least, 0.0), own.accepted(found, letters)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    out = "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, out)


def known_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents, all columns, whose language `identify` accepts: none without a model."""
    if model is None:
        return docs.where(F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accepted(batch: pa.RecordBatch) -> np.ndarray:
        return shared.value.accepted(*shared.value.entropies(batch["text"]))

    return filter_texts(docs, accepted)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents of the corpus, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")
