"""Quality and toxicity: statistics against brute force, models on texts made up for the tests."""

import random

import numpy as np

from docspread.llm import boosting, quality, toxicity


def brute_repeated(words):
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)})


def test_text_statistics_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "ç\n", "\n", "#x ", " ", "B\t", "a b c ", "9%"]) for _ in range(rng.randrange(60)))
        words = [w for w in "".join(" " if c in "\t\v\f\r\n" else c for c in text).split(" ") if w]
        lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
        got = dict(zip(quality.COUNTS, quality.count_text(text)))
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert got["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines))
        assert got["n_repeat_words"] == brute_repeated(words)


def test_boosted_trees_learn_and_keep_their_order():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = ((x[:, 0] + 0.3 * rng.random(2000) < 0.6) & (x[:, 1] > 0.2)).astype(int)
    trees = boosting.fit(x, y, (-1, 0, 1))
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.9
    line = np.linspace(0, 1, 50)
    for point in x[:20]:
        grid = np.tile(point, (50, 1))
        grid[:, 0] = line
        assert (np.diff(trees.probability(grid)) <= 1e-12).all()
        grid = np.tile(point, (50, 1))
        grid[:, 2] = line
        assert (np.diff(trees.probability(grid)) >= -1e-12).all()


def made_up(rng, n, extra=""):
    names = ["river", "stone", "cloud", "paper", "window", "garden", "music", "winter"]
    return " ".join(rng.choice(names) + str(rng.choice("abcdefgh")) for _ in range(n)) + extra + "."


def test_quality_table(spark, documents):
    rng = random.Random(5)
    good = [(i, " ".join(made_up(rng, 12) for _ in range(8))) for i in range(60)]
    bad = [(100 + i, " ".join(w + "###" for w in made_up(rng, 80).split())) for i in range(60)]
    odd = [(900, None), (901, ""), (902, "same words here " * 40), (None, good[0][1])]
    docs = documents(good + bad + odd)
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:40]] + [(i, 0) for i, _ in bad[:40]] + [(None, None)],
                                   "doc_id long, quality int")
    trees = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.quality for r in quality.verdicts(docs, trees).collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in bad)
    assert got[900].base_failed and got[901].n_words == 0 and got[902].base_failed and got[None].kept
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None
    assert quality.verdicts(documents([]), None).count() == 0


def test_toxicity_finds_the_sentence(spark, documents):
    # "grobnik" with any ending stands for an insult; it is made up for this test.
    rng = random.Random(7)
    clean = [(i, " ".join(made_up(rng, 8) for _ in range(rng.randrange(1, 40)))) for i in range(80)]
    toxic = [(100 + i, " ".join([made_up(rng, 8), made_up(rng, 3, f" grobnik{rng.choice('aeiou')}{i}"), made_up(rng, 8)]))
             for i in range(80)]
    docs = documents(clean + toxic + [(900, None), (901, ""), (902, "river " * 5000)])
    labels = spark.createDataFrame([(i, 0) for i, _ in clean[:60]] + [(i, 1) for i, _ in toxic[:60]], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(spark, "text", model).alias("t")).collect()}
    assert all(got[i].score < 0.5 for i, _ in clean) and all(got[i].score >= 0.5 for i, _ in toxic)
    assert all("grobnik" in s.sentence for i, _ in toxic for s in got[i].offending)
    assert got[900].score == got[901].score == 0 and got[902].score < 0.5
