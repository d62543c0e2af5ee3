"""Near-duplicate groups and benchmark passages against brute force."""

import hashlib
import random
import re

import xxhash

from docspread.llm import decontamination, simhash


def brute_print(text, n):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    groups = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and groups[b] < groups[a]:
                    groups[a], changed = groups[b], True
    return groups


def test_near_duplicate_groups(spark, documents):
    rng = random.Random(2)
    base = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 5) for _ in range(400)]
    texts = [None, "", "one", "ONE", "one two", " ".join(base), " ".join(base).upper()]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(400)] = "changed"
        texts.append("\n".join(words))
    rows = list(enumerate(texts, 5))
    prints = {i: brute_print(t, 4) for i, t in rows}
    got = simhash.near_duplicate_groups(documents(rows), 4, 4).collect()
    assert {r.doc_id: r.print % 2**64 for r in got} == prints and len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == brute_groups(prints, 4)
    assert simhash.near_duplicate_groups(documents([]), 4, 4).count() == 0


def test_close_pairs_find_all(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for flips in range(1, 8):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = {p - (p >> 63 << 64) for p in prints}
    for distance in (0, 1, 3, 4, 6):
        got = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), distance).collect()
        want = {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= distance}
        assert {tuple(r) for r in got} == want


def brute_contamination(text, items, size):
    def split(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        asked = split(passage)
        for i in range(max(1, len(asked) - size + 1) if asked else 0):
            window = asked[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination(spark, documents, monkeypatch):
    rng = random.Random(9)
    def words(n):
        return " ".join(rng.choice(["a", "b", "é", "C3", "the"]) for _ in range(n))
    items = [(i, words(rng.randrange(1, 9))) for i in range(12)] + [(50, None), (51, "..."), (12, "zzz"), (12, "zzz")]
    rows = [(i, words(rng.randrange(0, 40))) for i in range(80)] + [(100, None), (101, ""), (101, "zzz, ZZZ!"), (None, "zzz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_pass in (20_000, 5):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
        got = decontamination.contamination(documents(rows), benchmark, window=4).collect()
        want = [(i, *brute_contamination(t, items, 4)) for i, t in rows]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    none = decontamination.contamination(documents(rows), benchmark.limit(0)).where("contaminated")
    assert none.count() == 0 and decontamination.contamination(documents([]), benchmark).count() == 0


def test_passes_are_bounded_by_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 50)
    # One long item made up for this test, and a copy of it.
    long = " ".join(f"w{i}" for i in range(409))
    passes = decontamination.write_passes(spark.createDataFrame([(1, long), (1, long)], "item_id long, text string"), 10).collect()
    assert max(len(p.asked) for p in passes) <= 50 and sum(len(p.asked) for p in passes) == 400


def test_proximity(spark, documents, tmp_path):
    rows = [(0, "red x x blue"), (1, "blue x red"), (2, "red x x x x blue"), (3, "red"), (4, "blue")]
    decontamination.write_index(documents(rows), str(tmp_path / "index"))
    got = decontamination.search(spark, str(tmp_path / "index"), [("q", "red blue")], 10, slop=3)
    assert {r.doc_id for r in got.where("size(item_ids) > 0").collect()} == {0, 1}
