"""Quality rules against plain Python, on texts that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hazelake.llm import fluency

SCHEMA = "doc_id long, text string, lang string, kept string, surprise string, low double"


def made_up(rng, n):
    parts = ["ka", "lo", "mi", "Ré", "su", "TA", "ne", "日本"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with repeated lines and phrases, symbols, and odd rows."""
    rng = random.Random(4)
    phrase = made_up(rng, 12)
    out = [None, "", " \n\t", "one", "# * $%&|<> x", "x" * 40_000, "a b\na b\n a b\n\n\nA b\na b", "\na\r\na\r\na"]
    out += [made_up(rng, rng.randint(1, 300)) for _ in range(40)]
    out += [f"{made_up(rng, 30)} {phrase} {made_up(rng, rng.randint(0, 20))} {phrase}" for _ in range(10)]
    return [*out, out[-1], (phrase + " ") * 9, " ".join(["a"] * 25)]


def counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(hit),
    )


def test_counts_equal_plain_python(spark, texts):
    rows = [(i, text, "en", "x", None, 1.0) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in fluency.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        own = counts(text)
        assert tuple(found[i])[1:6] == own, text
        assert found[i]["base_failed"] == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (found[i]["base_failed"] and found[i]["kept"])


def smoothed(grams, order=4):
    """Modified Kneser-Ney by its formula: the probability of the last of a run's characters."""
    levels = {order: Counter(grams)}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    cuts = {}
    for n, level in levels.items():
        c = Counter(level.values())
        if c[1] and c[2] and c[3]:
            y = c[1] / (c[1] + 2 * c[2])
            cut = [0, 1 - 2 * y * c[2] / c[1], 2 - 3 * y * c[3] / c[2], 3 - 4 * y * c[4] / c[3]]
            cuts[n] = [0, *(min(max(x, 0.1), k - 0.1) for k, x in enumerate(cut) if k)]
        else:
            cuts[n] = [0, 0.5, 1, 1.5]

    def p(gram):
        if not gram:
            return 1 / 64
        level, cut = levels[len(gram)], cuts[len(gram)]
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        left = sum(cut[min(n, 3)] for n in after) / sum(after)
        n = level[gram]
        return (n - cut[min(n, 3)]) / sum(after) + left * p(gram[1:])

    return p


def test_model_equals_the_formula():
    rng = random.Random(5)
    text = "".join(rng.choices("abcd e", weights=[9, 5, 3, 2, 4, 1], k=400))
    data = np.frombuffer(text.encode(), np.uint8)
    run, _ = fluency.runs(data, np.array([0, 150, 150, len(data)]))
    model = fluency.fit(*np.unique(run.astype(np.int64), return_counts=True))
    split = lambda r: tuple(int(r) >> 6 * k & 63 for k in (3, 2, 1, 0))
    p = smoothed([split(r) for r in run])
    for context in (run[3] >> 6, run[200] >> 6, 0, 7 << 12 | 3):
        runs = (int(context) << 6) + np.arange(64)
        surprise = model.surprise(runs) / 65536
        assert surprise == pytest.approx([-math.log2(p(split(r))) for r in runs], abs=1e-3)
        assert (2.0**-surprise).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("common", [4_000_000, 30, 0])
def test_perplexity_looks_back_over_four_characters(spark, monkeypatch, common):
    monkeypatch.setattr(fluency, "COMMON", common)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc d", weights=[9, 5, 3, 2, 4], k=rng.randint(1, 90))) for _ in range(12)]
    letters = {" ": 1, "a": 2, "b": 3, "c": 4, "d": 5}
    split = [[(0, 0, 0, 0, *(letters[c] for c in text))[i : i + 5] for i in range(len(text))] for text in texts]
    p = smoothed([run for own in split for run in own], order=5)
    found = fluency.judge(spark.createDataFrame([(i, t, "en", "", None, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in found:
        bits = [-math.log2(p(run)) for run in split[row["doc_id"]]]
        assert row["perplexity"] == pytest.approx(2 ** (sum(bits) / len(bits)), rel=1e-3)


def test_noise_and_monotony_are_rejected_in_each_language(spark):
    rng = random.Random(6)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))
    rows = [(i, speak(["an", "be", "co"], 200), "en", None, None, None) for i in range(300)]
    rows += [(i, speak("ghijklmnop", 200), None, None, None, None) for i in range(300, 600)]
    rows += [(i, rows[0][1], "en", None, None, None) for i in range(600, 1500)]  # copies don't set the limits
    rows += [(2000, speak("ghijklmnop", 200), "en", None, None, None), (2001, speak("qrstuvwxyz", 200), None, None, None, None)]
    rows += [(2002, " ".join("a" * k for k in range(100, 140)), "en", None, None, None)]
    found = {r["doc_id"]: r["kept"] for r in fluency.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, kept in found.items() if not kept and i < 2000] == []
    assert not any(found[i] for i in (2000, 2001, 2002))


def test_no_documents(spark):
    assert fluency.judge(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert not fluency.judge(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)).first()["kept"]
    empty = fluency.measure(pa.array(["", None], pa.string()), fluency.fit(np.zeros(0, np.int64), np.zeros(0, np.int64)))
    assert all(v.tolist() == [0, 0] for v in empty.values())
