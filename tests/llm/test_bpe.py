"""The encoder against the tokenizers library, and exact round trips."""

import array
import hashlib
import random

import pytest

from docspread.llm.bpe import bpe_of, token_digests

tokenizers = pytest.importorskip("tokenizers")

# Made-up texts that stress splitting, special tokens and bytes.
TEXTS = ["", " ", "Hello  world's  end\n\n\tnow", "<|endoftext|>a<|endoftext|>", "<|endoftext", "naïve Ünïcode 漢字 🙂🙂",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 5000, "\x00\x1c\x85  　", "don't WE'LL 12345 ½²", "é ​"]


@pytest.fixture(scope="module")
def pair(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    return bpe_of(open(path, encoding="utf-8").read()), tokenizers.Tokenizer.from_file(path)


def test_matches_library(pair):
    ours, theirs = pair
    rng = random.Random(3)
    random_texts = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x2FFF), rng.randrange(0x10000, 0x1FFFF)]))
                            for _ in range(rng.randrange(60))) for _ in range(400)]
    for text in TEXTS + random_texts:
        want = theirs.encode(text, add_special_tokens=False).ids
        assert list(array.array("I", ours.encode(text))) == want, text
        assert ours.decode(ours.encode(text)) == theirs.decode(want, skip_special_tokens=False) == text


def test_digests_of_a_table(spark, documents, pair, tokenizer_dir):
    rows = list(enumerate([*TEXTS, None, None, "same", "same"]))
    got = {r.doc_id: r for r in token_digests(documents(rows), f"{tokenizer_dir}/byte_bpe_50k.json").collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = array.array("I", pair[1].encode(text or "", add_special_tokens=False).ids)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert token_digests(documents([]), f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
