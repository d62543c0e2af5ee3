"""Document ranking, vector codes and token counts against plain versions, on small rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from docspread.llm import ranking, token_counts, vector_codes, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
TEXTS = [None, "", " .,! ", "Alpha beta BETA; gamma", "alpha, beta", "beta alpha", "Élan élan ÉLAN", "42 alpha 42x", "gamma " * 5000,
         "beta alpha"]


def ranked(rows, items, most):
    texts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in rows]
    texts = [(i, c, sum(c.values())) for i, c in texts if c]
    documents, length = len(texts), sum(n for *_, n in texts)
    holding = Counter(t for _, c, _ in texts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(UPPER)))
    out = []
    for item, terms in asked.items():
        found = []
        for i, counts, n in texts:
            m = 50 + 50 * n * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms & counts.keys())
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, *_, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("limits", [{}, {"TILE_DOCS": 2, "TILE_TERMS": 1, "TILE_ITEMS": 1, "PASS_ITEMS": 1}])
def test_ranking_equals_scoring_every_pair(spark, documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "alpha"), *((i, f"word{i % 7} common") for i in range(100, 160))]
    items = [(1, "Alpha gamma"), (2, "common word3 alpha"), (3, ""), (4, None), (None, "élan"), (1, "42"), (5, "nowhere")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    got = ranking.rank_documents(documents(rows), asked, 20).collect()
    assert sorted(map(tuple, got), key=str) == ranked(rows, items, 20)


def test_ranking_of_nothing(spark, documents):
    items = spark.createDataFrame([("a", "alpha")], "item_id string, text string")
    assert ranking.rank_documents(documents([]), items).count() == 0
    assert ranking.rank_documents(documents([(1, "alpha")]), items.limit(0)).count() == 0


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rows = np.random.default_rng(1).integers(-99, 99, (20, 5))
    out = vector_codes.transform(rows)
    assert out.shape == (20, 8) and (out[:, 0] == rows.sum(1)).all()
    assert (((out[:1] - out) ** 2).sum(1) == 8 * ((rows[:1] - rows) ** 2).sum(1)).all()
    basis = vector_codes.transform(np.eye(8, dtype=int))
    assert [(np.diff(c) != 0).sum() for c in basis.T] == list(range(8))


@pytest.mark.parametrize("kind", [np.int64, object])
def test_nearest_entry_equals_trying_all(kind):
    random = np.random.default_rng(2)
    parts, entries = random.integers(-4, 4, (500, 6)).astype(kind), random.integers(-4, 4, (30, 6)).astype(kind)
    entry, distance = vector_codes.nearest(vector_codes.transform(parts), vector_codes.transform(entries))
    every = ((parts[:, None] - entries) ** 2).sum(2)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def coded(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0], r[1]))
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    cut = [np.split(np.array([math.floor(256 * x) for x in r[1]], object), parts) for r in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def near(p, part):
        return min((((part - e) ** 2).sum(), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[near(p, c[p])[1] for c in cut] for p in range(parts)]
        books = [[sum(mine) // len(mine) if (mine := [c[p] for c, f in zip(cut, found[p]) if f == i]) else e
                  for i, e in enumerate(books[p])] for p in range(parts)]
    last = [[near(p, c[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in row) for row in last]
    by_label = Counter()
    for r, e in zip(kept, errors):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for _, i in row), e, by_label[r[2]], digest) for r, row, e in zip(kept, last, errors))


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_codes_equal_exact_clustering(spark, size):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(size=12) * size], int(i % 3) if i % 5 else None) for i in range(200)]
    rows += [(7, rows[7][1], 1), (300, None, 1), (301, [], 1), (302, [math.nan] * 12, 1), (303, [math.inf] * 12, None),
             (304, [None] * 12, 2), (305, [1.0] * 4, 2), (-1, [math.nan] * 12, 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<double>, label int, code string").repartition(5)
    got = vector_codes.compress(vectors, parts=3, entries=9).collect()
    assert sorted(map(tuple, got)) == coded(rows, 3, 9, 2)
    assert vector_codes.compress(vectors.limit(0)).count() == 0


def test_words_get_the_ids_of_the_library(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        known = words.WordIds(file.read())
    known.most = 5
    texts = ["Hello, WORLD!! don't 'S x's. I'LL... ''s", "a<|endoftext|>. <|ENDOFTEXT|> <| |>", "ΑΣ. ΑΣ ας, İx é. ́, H̱. ½! x²... —. «a».",
             "a\x1cb. \x85c　d", "...", "a_b__ 12,5% 3.", "日本語。 x日本。.", "word " * 50 + "Word. word, word"]
    for text in texts * 2:
        assert known.encode(text) == known.pack(known.tokenizer.encode(text, add_special_tokens=False).ids), text


def test_counts_are_remembered(spark, documents, tokenizer_dir, tmp_path, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path, cache = f"{tokenizer_dir}/word_bpe_49k.json", f"file://{tmp_path}/cache"
    library = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "One two", "ONE\n\ttwo ", "<|ENDOFTEXT|>", "<|endoftext|>", "H̱ ẖ", "ẖ ẖ", "word " * 30_000, "One two"]
    rows = [*enumerate(texts), (None, "One two"), (2, "other text"), *((i, "copy") for i in range(50, 90))]

    def check(rows, limit):
        monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", limit)
        got = token_counts.token_counts(documents(rows), path, cache).collect()
        want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
        return spark.read.parquet(cache).count()

    stored = check(rows, 0)
    assert stored == len({" ".join((t or "").split()) if "<|" in (t or "") or not (t or "").isascii() else " ".join((t or "").lower().split())
                          for _, t in rows})
    assert check(rows, 100) == stored
    assert check([*rows, (1000, "something new")], 100) == stored + 1
    assert check([*rows, (1001, "newer still")], 0) == stored + 2
    assert check([], 100) == stored + 2


def test_jobs_over_a_folder_of_tables(spark, documents, tokenizer_dir, tmp_path):
    documents([(1, "alpha " * 3000), (2, "alpha beta"), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, "Beta")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(5, [0.5] * 32, None)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    folder = str(tmp_path)
    assert [tuple(r)[:3] for r in ranking.benchmark_matches(spark, folder).collect()] == [(9, 1, 2)]
    assert {(r.doc_id, r.over_limit) for r in token_counts.document_token_counts(spark, folder).collect()} == {(1, True), (2, False), (3, False)}
    code = vector_codes.embedding_codes(spark, folder).first()
    assert (code.vec_id, code.code, code.error, code.label_error) == (5, "00" * 16, 0, 0)
