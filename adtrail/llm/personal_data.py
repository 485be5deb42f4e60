"""Personal data in text, plain or disguised, with the places where it stands.

Plain identifiers follow fixed patterns. For disguised ones, a transducer rewrites the text (letters
of other scripts that look Latin, digits spelled out, "at" and "dot" for their signs) and keeps for
every character the span it came from. The same patterns run over the rewritten text, and what they
find is mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import read_table, steps

Span = tuple[int, int]
KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

#: Cyrillic and Greek letters, and the Latin ones that they look like.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανι", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoavi", strict=True))
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
INVISIBLE = "­​‌‍⁠﻿"

DIGIT_WORD = "(?:" + "|".join(DIGITS) + ")"
BRACKETED = r"(?<!\s)\s*[\[({<]\s*(?:%s)\s*[\])}>]\s*"
AT, DOT = BRACKETED % "at|@", BRACKETED % r"dot|\."
DISGUISE = re.compile(
    rf"(?P<at>{AT}|(?<=\w)\s+at\s+(?=[\w-]+(?:\s+dot\s|{DOT})))"
    rf"|(?P<dot>{DOT}|(?<=\w)\s+dot\s+(?=\w))"
    rf"|\b(?P<plus>plus)\s+(?={DIGIT_WORD}\b|[0-9])"
    rf"|\b(?P<digits>{DIGIT_WORD}(?:[\s-]+{DIGIT_WORD})*)\b"
    rf"|(?P<hidden>[{INVISIBLE}])|(?P<letter>[{re.escape(''.join(LOOKALIKES))}])",
    re.IGNORECASE,
)
#: What stands before or after a single digit word that is part of a number.
BEFORE_DIGIT = re.compile(rf"(?:[0-9][\s-]+|\w\s+dot\s+|\bplus\s+|{DOT})\Z", re.IGNORECASE)
AFTER_DIGIT = re.compile(rf"[\s-]+[0-9]|\s+dot\s+\w|{DOT}", re.IGNORECASE)
NEARBY = 20  # characters looked at before a digit word
#: Texts without any of this hold no disguise. Runs outside Python for a whole batch.
SUSPECT = rf"(?i)[\[({{<]\s*(at|@|dot|\.)\s*[\])}}>]|\sdot\s|\bplus\s|\b{DIGIT_WORD}[\s-]+({DIGIT_WORD}\b|[0-9])|[0-9][\s-]+{DIGIT_WORD}\b|[{INVISIBLE}\x{{370}}-\x{{52f}}\x{{ff01}}-\x{{ff5e}}]"


def luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> list[Span]:
    """Matches of local part, @ and domain; looking from each @ keeps long runs of letters linear."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            last = domain.end()
            found.append((start, last))
        at = text.find("@", at + 1)
    return found


def is_ip(match: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))


def is_card(match: str) -> bool:
    digits = NOT_DIGITS.sub("", match)
    return 13 <= len(digits) <= 19 and luhn(digits)


def is_phone(match: str) -> bool:
    return 9 <= len(NOT_DIGITS.sub("", match)) <= 15


def plain_spans(text: str) -> dict[str, list[Span]]:
    found = {"email": emails(text)}
    for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found[kind] = [m.span() for m in pattern.finditer(text) if valid(m[0])]
    return found


def rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where each of its characters starts and ends in the source."""
    out, starts, ends, last = [], [], [], 0

    def add(new: str, begins, stops) -> None:
        out.append(new)
        starts.extend(begins)
        ends.extend(stops)

    for m in DISGUISE.finditer(text):
        a, b = m.span()
        if m[0].lower() in DIGITS and not (BEFORE_DIGIT.search(text[max(0, a - NEARBY) : a]) or AFTER_DIGIT.match(text, b)):
            continue  # a word like any other
        add(text[last:a], range(last, a), range(last + 1, a + 1))
        last = b
        if m.lastgroup == "digits":
            for word in re.finditer(DIGIT_WORD, m[0], re.IGNORECASE):
                add(DIGITS[word[0].lower()], [a + word.start()], [a + word.end()])
        elif m.lastgroup != "hidden":
            add({"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or LOOKALIKES.get(m[0], m[0]), [a], [b])
    add(text[last:], range(last, len(text)), range(last + 1, len(text) + 1))
    return "".join(out), starts, ends


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans of the source that only the rewritten text shows; none lies within a plain one of its kind."""
    new, starts, ends = rewrite(text)
    found = {}
    for kind, spans in plain_spans(new).items():
        mapped = [(starts[a], ends[b - 1]) for a, b in spans]
        own, k, found[kind] = plain[kind], 0, []
        for a, b in mapped:
            while k < len(own) and own[k][1] <= a:
                k += 1
            if k == len(own) or a < own[k][0] or b > own[k][1]:
                found[kind].append((a, b))
    return found


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every document.

    The counts and the hash cover the plain identifiers; `spans` adds the disguised ones. Spans are
    kind:start:end in code points, by kind and then start, joined by commas. Null text counts as empty.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = []
            for text, suspect in zip(batch["text"].to_pylist(), pc.match_substring_regex(batch["text"], SUSPECT).to_pylist(), strict=True):
                plain = plain_spans(text)
                hidden = disguised_spans(text, plain) if suspect else {}
                digest = hashlib.sha256(listed(plain).encode()).hexdigest()
                rows.append((*(len(plain[k]) for k in KINDS), digest, listed({k: plain[k] + hidden.get(k, []) for k in KINDS})))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    out = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, out)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents of the corpus."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
