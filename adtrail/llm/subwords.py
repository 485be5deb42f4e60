"""Token ids of many texts by a vocabulary file of the tokenizers library.

Byte-level and word-end BPE cut a text at white space and into runs of letters, digits or signs
before they merge, so such a run gets the same ids wherever it stands. A worker therefore sends each
distinct run to the library's model once and looks the ids of the texts up. Texts whose white space
could make a difference, and all texts of other kinds of vocabulary, are encoded whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from adtrail.llm.tables import offsets

WHITE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
#: White space before a space, or a space at the end: the library may join such a run into one token.
JOINED_SPACE = f"{WHITE_SPACE} | $"
#: Characters that no version of Unicode known here has, which libraries class differently.
UNASSIGNED = r"[^\pL\pM\pN\pP\pS\pZ\pC]"
#: The runs that a byte-level pre-tokenizer cuts a text into.
BYTE_LEVEL_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PROBE = "It's A naïve ÉTest, of 3 words: DON'T (x12) — ok."


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(path: str, plain: bool = False) -> Subwords:
    """One encoder for each worker process and file; a `plain` one reads the strings of special tokens as text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
    return Subwords(path, plain)


def ragged(lists: list[list[int]]) -> pa.LargeListArray:
    """Lists of ids as an Arrow array, which copies whole lists when rows are taken from it."""
    ends = np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
    values = np.fromiter(chain.from_iterable(lists), np.uint32, int(ends[-1]) if len(lists) else 0)
    return pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), values)


def strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


#: Words that a worker keeps with their ids, a few dozen MB, as the next texts hold most of them again.
KNOWN_WORDS = 500_000
#: New words that are tokenised at once; each takes about a thousand bytes meanwhile.
LEARNED_WORDS = 20_000
NOTHING_KNOWN = (pa.array([], pa.large_string()), ragged([]))


class ByteLetters(dict):
    """For str.translate: the characters by which a byte-level model writes the bytes of a character."""

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.level.pre_tokenize_str(chr(code)))
        return self[code]


class Subwords:
    def __init__(self, path: str, plain: bool = False):
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = plain
        self.spaced = bool(self.full.encode(" ", add_special_tokens=False).ids)  # white space is part of a token
        change = self.full.normalizer.normalize_str if self.full.normalizer else str
        self.lowers, self.composes = change("A") == "a", change("é") == "é"
        own = json.loads(self.full.to_str())["pre_tokenizer"] or {}
        split = next((p["pattern"]["Regex"] for p in own.get("pretokenizers", []) if p["type"] == "Split"), None)
        self.runs = regex.compile(BYTE_LEVEL_RUNS if self.spaced else f"{split}| " if split else " ")
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.letters = ByteLetters()
        self.known = NOTHING_KNOWN  # words met so far, and their ids
        self.by_run = bool(self.spaced or split)
        self.by_run = self.encode(pa.array([PROBE], pa.large_string()))[0].tolist() == self.whole_ids([PROBE])[0].as_py()

    def whole_ids(self, texts: list[str]) -> pa.LargeListArray:
        parts = [ragged([e.ids for e in self.full.encode_batch_fast(texts[k : k + 1000], add_special_tokens=False)]) for k in range(0, len(texts), 1000)]
        return pa.concat_arrays(parts or [ragged([])])

    def word_ids(self, words: list[str]) -> pa.LargeListArray:
        """Ids of words without a space in them, each as it stands after a space."""
        text = "".join([" " + w for w in words])
        text = unicodedata.normalize("NFC", text) if self.composes else text
        text = text.replace("Σ", "σ").lower() if self.lowers else text  # the library lower-cases letter by letter
        known: dict[str, int] = {}
        number = known.setdefault
        codes = np.array([number(run, len(known)) for run in self.runs.findall(text)], np.int64)
        begins = np.fromiter((run[0] == " " for run in known), bool, len(known))
        tokenize, letters = self.full.model.tokenize, self.letters
        runs = known if self.spaced else (run.strip(" ") for run in known)
        taken = ragged([[t.id for t in tokenize(run.translate(letters))] for run in runs]).take(pa.array(codes))
        firsts = np.append(np.flatnonzero(begins[codes]), len(codes))
        return pa.LargeListArray.from_arrays(taken.offsets.take(pa.array(firsts)), taken.values)

    def learn(self, words: pa.LargeStringArray) -> None:
        """Add the ids of new words to the known ones, which start anew beyond KNOWN_WORDS."""
        odd = pc.or_(pc.equal(words, ""), pc.match_substring_regex(words, UNASSIGNED if self.spaced else f"{UNASSIGNED}|{WHITE_SPACE}"))
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(words, token))
        plain, other = words.filter(pc.invert(odd)), words.filter(odd)
        ids = [self.word_ids(strings(plain[k : k + LEARNED_WORDS])) for k in range(0, len(plain), LEARNED_WORDS)]
        found = [pa.concat_arrays(ids or [ragged([])]), self.whole_ids([" " * self.spaced + w for w in strings(other)])]
        self.known = tuple(pa.concat_arrays(x) for x in zip(self.known, (plain, found[0]), (other, found[1]), strict=True))

    def places(self, words: pa.LargeStringArray) -> pa.Array:
        """Where distinct words stand among the known ones, once those missing are learned."""
        if len(self.known[0]) > KNOWN_WORDS:
            self.known = NOTHING_KNOWN
        place = pc.index_in(words, self.known[0])
        if place.null_count:
            self.learn(words.filter(pc.is_null(place)))
            place = pc.index_in(words, self.known[0])
        return place

    def word_lists(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Ids of each of the distinct words, none with a space in it, as they stand after a space."""
        place = self.places(words)
        return self.known[1].take(place)

    def encode(self, texts: pa.LargeStringArray, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has; `end` closes every text if given."""
        n = len(texts)
        whole = np.full(n, not self.by_run)
        if self.spaced:
            whole |= pc.match_substring_regex(texts, JOINED_SPACE).to_numpy(zero_copy_only=False)
        else:
            texts = pc.replace_substring(texts, "\n", " ")
        pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        bounds = offsets(pieces)
        flat = pieces.flatten()
        coded = flat.dictionary_encode()
        codes = self.places(coded.dictionary).to_numpy()[coded.indices.to_numpy()].astype(np.int64)
        parts = [self.known[1]]
        if self.spaced:  # the first word of a text has no space before it
            codes[bounds[:-1]] = len(parts[0]) + np.arange(n)
            parts.append(self.whole_ids(strings(flat.take(pa.array(bounds[:-1])))))
        if whole.any():
            codes[bounds[:-1][whole]] = sum(map(len, parts)) + np.arange(whole.sum())
            parts.append(self.whole_ids(strings(texts.filter(pa.array(whole)))))

        taken = pa.concat_arrays(parts).take(pa.array(codes))
        ids = taken.flatten().to_numpy()
        sizes = np.diff(offsets(taken)[bounds])
        if end is None:
            return ids, sizes
        closed = np.full(len(ids) + n, end, np.uint32)
        text = np.ones(len(closed), bool)
        text[np.cumsum(sizes + 1) - 1] = False
        closed[text] = ids
        return closed, sizes + 1
