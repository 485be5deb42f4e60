"""Language identification on held-out made-up text, and the models' probabilities."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from adtrail.llm.language import EDGE, codes, identify, kneser_ney, known_languages, ngram_hashes, train

GRAMS = "lang string, gram string, n long"
DOCS = "doc_id long, text string, lang string, score string"
SOUNDS = {"aa": ["ba", "do", "ki", "mu", "ra", "te"], "bb": ["sch", "ung", "ein", "ver", "ach", "ze"], "cc": ["eau", "oi", "ment", "tion", "qu", "re"]}


def made_up(rng, lang, words=60):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    learn = [(i, made_up(rng, lang), lang, "x") for i in range(60) for lang in SOUNDS] + [(1, None, "aa", None), (2, "x", None, None), (None, "", "bb", None)]
    model = train(spark.createDataFrame(learn, DOCS))
    new = [(i, made_up(rng, lang, 8), lang, "x") for i in range(30) for lang in SOUNDS]
    odd = [(None, None, None, None), (100, "", None, None), (101, "123 !? \u0301\u0302", None, None), (102, "ж" * 50_000, None, None), (103, "BADO, kimu!", None, None), (103, "BADO, kimu!", None, None)]
    got = identify(spark.createDataFrame(new + odd, DOCS), model).collect()
    assert [r.lang_pred for r in got[: len(new)]] == [lang for _, _, lang, _ in new]
    assert all(r.accepted and 0.5 < r.score <= 1 for r in got[: len(new)])
    assert [(r.lang_pred, r.score, r.accepted) for r in got[len(new) : len(new) + 3]] == [("und", 0.0, False)] * 3
    assert not got[len(new) + 3].accepted
    assert got[-1].lang_pred == "aa" and got[-1] == got[-2]
    assert identify(spark.createDataFrame([], DOCS), model).count() == 0


def test_probabilities_sum_to_one_and_scores_follow_them(spark):
    counts = {}
    for word in ["bado", "bada", "kibado", "do", "dora"]:
        word = EDGE + word + EDGE
        for end in range(2, len(word) + 1):
            gram = word[max(0, end - 5) : end]
            counts[gram] = counts.get(gram, 0) + 1
    levels = [r for level in kneser_ney(spark.createDataFrame([("aa", g, n) for g, n in counts.items()], GRAMS)) for r in level.collect()]
    chance, weight = {r.gram: r.chance for r in levels}, {r.gram: r.weight for r in levels}
    weight[""] = 1 - sum(p for g, p in chance.items() if len(g) == 1)

    def p(context, letter):
        if not context:
            return chance.get(letter, weight[""])
        return chance.get(context + letter) or weight.get(context, 1) * p(context[1:], letter)

    letters = {g for g in chance if len(g) == 1}
    for context in ("", EDGE, EDGE + "ba", "bado"):
        assert abs(sum(p(context, x) for x in letters) + (p(context, "?") if not context else 0) - 1) < 0.02
    assert len(set(ngram_hashes(codes("abcabc"))[2][2:].tolist())) == 3


def test_ngrams_seen_once_are_learned(spark):
    words = "badoki kimura dotera"
    model = train(spark.createDataFrame([(i, words if i == 1 else "mu", "aa", "x") for i in range(10)], DOCS))
    five = set(model.hashes[4].tolist())
    assert {int(ngram_hashes(codes(w[k : k + 5]))[4][4]) for w in words.split() for k in range(len(w) - 4)} <= five


def test_a_few_wrong_labels_do_not_open_the_limits(spark):
    rng = random.Random(6)
    model = train(spark.createDataFrame([(i, made_up(rng, lang), lang, "x") for i in range(60) for lang in ("aa", "bb")], DOCS))
    own = [made_up(rng, "aa", n) for n in (5, 20, 60, 200) for _ in range(50)]
    foreign = [made_up(rng, "cc", n) for n in (20, 60, 200) for _ in range(2)]  # labelled "aa" by mistake
    texts = own + foreign
    model.calibrate(np.zeros(len(texts)), *model.measure(pa.array(texts, pa.large_string()), pa.array(["aa"] * len(texts))))
    new = [made_up(rng, "aa", n) for n in (5, 20, 60, 200) for _ in range(20)] + [made_up(rng, "cc", n) for n in (20, 60, 200) for _ in range(20)]
    got = identify(spark.createDataFrame([(i, x, None, None) for i, x in enumerate(new)], DOCS), model).where("lang_pred = 'aa'").collect()
    assert {r.doc_id for r in got if r.accepted} == set(range(80))


def test_nothing_is_known_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x"), (2, None, "aa", None)], DOCS)
    assert train(docs) is None
    assert [(r.lang_pred, r.score, r.accepted) for r in identify(docs, None).collect()] == [("und", 0.0, False)] * 2
    assert known_languages(docs, None).count() == 0


def test_memory_does_not_follow_the_letters_scored(spark):
    rng = random.Random(8)
    model = train(spark.createDataFrame([(i, made_up(rng, lang), lang, "x") for i in range(60) for lang in SOUNDS], DOCS))
    words = ["".join(rng.choices(SOUNDS["aa"], k=5)) for _ in range(50_000)]
    tracemalloc.start()
    scores, _ = model.word_scores(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    assert np.array_equal(scores[-100:], model.word_scores(words[-100:])[0])
