import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm.bpe import BytePairs, Merges, encode_documents, read_tokenizer

TEXTS = [None, "", " ", "\n\t", "It's 2024, isn't it?", "<|endoftext|>a<|startoftext|> b<|endoftext|", "ΑΣ ΟΔΟΣ. İstanbul ǅ",
         "é ́x a b c\u0085d\x1cz", "日本語テキスト 🙂🙂👩‍👩‍👧", "x" * 3000, "ab" * 700 + " \x00 �", "don 't 've'll 'S", "a  b"]


@pytest.fixture(scope="module")
def tokenizer():
    library = Tokenizer.from_str(read_tokenizer())
    library.no_truncation()
    library.no_padding()
    return library


def test_same_ids_and_texts_as_the_library(spark, tokenizer):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("aeinrst AEN'.,é1\n") for _ in range(rng.randrange(400))) for _ in range(200)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(1, "again", None), (1, "again", None), (None, "no id", None)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), read_tokenizer()).collect()
    assert len(got) == len(rows)
    key = lambda r: (r[0] is None, r[0] or 0, repr(r))
    want = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted([tuple(r) for r in got], key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer()).collect() == []


def test_leftmost_pair_of_the_lowest_rank_goes_first():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "ab", "aa", "aab"])}
    merges = Merges(vocabulary, ["a a", "a b", "aa b"])
    ids, sizes = merges.words(np.array([0, 0, 0, 1, 0, 1, 1]), np.array([4, 3]))
    assert ids.tolist() == [3, 2, 2, 1] and sizes.tolist() == [2, 2]


def test_tokenizers_that_keep_spaces_are_refused():
    with pytest.raises(ValueError):
        BytePairs('{"model": {"vocab": {}, "merges": []}, "added_tokens": []}')


def test_batch_round_trip(tokenizer):
    pairs = BytePairs(read_tokenizer())
    ids = pairs.encode(pa.array(["to be or", None, "not to be"]))
    assert pairs.decode(ids).to_pylist() == ["to</w> be</w> or</w>", "", "not</w> to</w> be</w>"]
