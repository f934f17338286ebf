import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import collocations
from tessera.llm.collocations import PhraseTrie


def plain_collocations(documents, least=10, best=2000):
    """Count all phrases at once, and score and drop them one by one."""
    totals, counts = Counter(), Counter()
    for text, lang in documents:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
            totals[lang] += len(words)
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = Counter()
    for (lang, *words), a in candidates.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                covered[lang, *part] = max(covered[lang, *part], a)
    out = {}
    for (lang, *words), a in candidates.items():
        if 100 * covered[lang, *words] >= 50 * a:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                  for lang, rows in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1))


def documents():
    """Texts made up for the test: chance words with some firm phrases among them."""
    rng = random.Random(2)
    firm = ["New York City", "é è", "a a a", "to be", "x\x01y z", "ab\tcd", "ß ẞ ÀÉ"]
    word = lambda: rng.choice(firm) if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.8)) % 60}"
    out = [("".join(word() + rng.choice([" "] * 9 + ["  ", ". ", ",", "\n", "\r", "-"]) for _ in range(rng.randrange(80))), rng.choice(["en", "fr", None, ""])) for _ in range(300)]
    return out + [(None, "en"), ("", "en"), (" . ", "de"), ("la la " * 3000, "fr"), ("\t", None)] + [("same text here", "en")] * 30


@pytest.mark.parametrize("best", [2000, 20])
def test_against_plain_counting(spark, best):
    rows = documents()
    table = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string").repartition(3)
    got = collocations.collocations(table, best=best)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, best=best)


def test_spilled_runs_add_up(monkeypatch):
    monkeypatch.setattr(collocations, "MOST_PHRASES", 150)
    monkeypatch.setattr(collocations, "MOST_WORDS", 40)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 2000)
    rows = [(t, l or "und") for t, l in documents()]
    batch = pa.RecordBatch.from_arrays([pa.array([t for t, _ in rows]), pa.array([l for _, l in rows])], names=["text", "lang"])
    got = Counter()
    runs = [run for run in collocations._counter(1, None)(iter([batch]))]
    for run in runs:
        for lang, phrase, n in zip(*run.to_pydict().values()):
            got[lang, phrase] += n
    assert len(runs) > 5
    assert sum(n for (_, phrase), n in got.items() if phrase is None) == sum(n for (_, phrase), n in got.items() if phrase is not None)
    assert got["fr", "la"] == 6000


def test_trie_bursts_and_spills():
    rng = random.Random(1)
    trie, want, got = PhraseTrie(table_phrases=20), Counter(), Counter()
    for _ in range(40):
        batch = Counter(b"".join(rng.choice([1, 1, 1, 2, 300, 70_000]).to_bytes(4) if k < 1 else rng.randrange(9).to_bytes(4) for k in range(3)) for _ in range(50))
        want += batch
        trie.add(sorted(batch), [batch[p] for p in sorted(batch)])
        assert trie.begins == sorted(trie.begins) and max(map(len, trie.tables)) <= 20
        for run, counts in trie.spill(150):
            assert run == sorted(run)
            got.update(dict(zip(run, counts)))
    assert len(trie) <= 150 and len(trie.tables) > 5
    for run, counts in trie.spill(0):
        got.update(dict(zip(run, counts)))
    assert got == want and len(trie) == 0


@pytest.mark.parametrize("words, largest", [(1, 5), (2, 3), (3, 2**20), (3, 2**30)])
def test_distinct_columns(words, largest):
    rng = random.Random(words)
    rows = [tuple(rng.choice([0, 1, largest - 1, largest]) for _ in range(words)) for _ in range(300)]
    columns, counts = collocations.distinct_columns(np.array(rows).T)
    assert list(zip(map(tuple, columns.T.tolist()), counts.tolist())) == sorted(Counter(rows).items())


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations.collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).collect() == []
