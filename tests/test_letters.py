from collections import Counter
from itertools import product

import pytest

from tessera.operators import letters as ops
from tessera.plans import letters as jobs

from .helpers import assert_same_rows, duck_rows, tables_dir


def _words(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def _phrases(spark, phrases):
    return spark.createDataFrame(list(enumerate(phrases)), "phrase_id long, phrase string")


def test_signature_golden(spark):
    r = ops.letter_signature(_words(spark, ["Robert", ""])).collect()
    got = {x.word: (x.signature, dict(x.counts)) for x in r}
    assert got["Robert"] == ("beorrt", {"b": 1, "e": 1, "o": 1, "r": 2, "t": 1})
    assert got[""] == ("", {})


def test_subtract_golden(spark):
    got = {r.phrase_id: dict(r.remaining) for r in ops.subtract_signature(_phrases(spark, ["r lard", "one"])).collect()}
    assert got == {0: {"a": 1, "d": 1, "l": 1, "r": 1}, 1: {}}
    from tessera.functions.letters import char_counts, subtract_counts
    df = spark.createDataFrame([("lard", "r")], "x string, y string")
    assert dict(df.select(subtract_counts(char_counts("x"), char_counts("y")).alias("m")).first().m) == \
        {"a": 1, "d": 1, "l": 1}


DICT = ["married", "admirer", "parley", "pearly", "player", "replay", "Rex", "Lin", "Zulu", "nil", "null", "Uzi",
        "rulez", "Linux", "abba", "ab", "a", "b", "ba", "bab"]


def test_anagram_lookup_golden(spark):
    got = sorted(tuple(r) for r in ops.anagram_lookup(_phrases(spark, ["married", "player"]), _words(spark, DICT)).collect())
    assert got == [(0, "admirer"), (0, "married"), (1, "parley"), (1, "pearly"), (1, "player"), (1, "replay")]


def _sig(s):
    return Counter(s.lower().replace(" ", ""))


def _fits(w, p):
    return all(p[c] >= n for c, n in w.items())


def test_spellable_matches_brute_force(spark):
    phrases = ["abba", "Linux rulez", "", "zz"]
    got = sorted(tuple(r) for r in ops.spellable_words(_phrases(spark, phrases), _words(spark, DICT + [""])).collect())
    want = sorted((i, w) for i, p in enumerate(phrases) for w in set(DICT) if w and _fits(_sig(w), _sig(p)))
    assert got == want


def _anagrams_python(phrase, words, max_words):
    target = _sig(phrase)
    words = sorted(set(w for w in words if w))
    out = []
    if not +target:
        return [()]
    def go(rem, seq):
        if not +rem:
            out.append(tuple(seq))
            return
        if len(seq) == max_words:
            return
        for w in words:
            c = _sig(w)
            if _fits(c, rem):
                go(rem - c, seq + [w])
    go(target, [])
    return out


def test_phrase_anagrams_golden(spark):
    d = ["Rex", "Lin", "Zulu", "nil", "null", "Uzi", "rulez", "Linux"]
    got = ops.phrase_anagrams(_phrases(spark, ["Linux rulez", "  "]), _words(spark, d), 3).collect()
    sentences = sorted(tuple(r.sentence) for r in got if r.phrase_id == 0)
    assert len(sentences) == 20
    assert sentences == sorted(_anagrams_python("Linux rulez", d, 3))
    assert [tuple(r.sentence) for r in got if r.phrase_id == 1] == [()]


def test_anagram_counts_match_listing(spark):
    d = ["Rex", "Lin", "Zulu", "nil", "null", "Uzi", "rulez", "Linux", "a", "A", "ab", "b", "", " ", "i n"]
    phrases = ["Linux rulez", "  ", "aabb", "zz", "Linux rulez", "nini"]
    got = sorted(tuple(r) for r in ops.anagram_counts(_phrases(spark, phrases), _words(spark, d + ["ab"])).collect())
    plain = [w.replace(" ", "") for w in d if w.strip()]
    want = sorted((i, n, k) for i, p in enumerate(phrases) for n, k in Counter(map(len, _anagrams_python(p, plain, 9))).items())
    assert got == want
    assert ops.anagram_counts(_phrases(spark, ["ab"]), _words(spark, [])).collect() == []


def test_anagram_counts_on_table_match_python(spark):
    folder = tables_dir("sf0.01")
    words = [r.word for r in spark.read.parquet(f"{folder}/words.parquet").collect()]
    phrases = {r.phrase_id: r.phrase for r in spark.read.parquet(f"{folder}/phrases.parquet").collect()}
    want = sorted((i, n, k) for i, p in phrases.items() for n, k in Counter(map(len, _anagrams_python(p, words, 99))).items())
    assert sorted(tuple(r) for r in jobs.phrase_anagram_counts(spark, folder).collect()) == want


def test_phrase_anagrams_on_table_match_python(spark):
    folder = tables_dir("sf0.01")
    words = [r.word for r in spark.read.parquet(f"{folder}/words.parquet").collect()]
    phrases = {r.phrase_id: r.phrase for r in spark.read.parquet(f"{folder}/phrases.parquet").collect()}
    got = sorted((r.phrase_id, tuple(r.sentence)) for r in jobs.phrase_anagrams(spark, folder).collect())
    want = sorted((i, s) for i, p in phrases.items() for s in _anagrams_python(p, words, 3))
    assert got == want


def test_subtract_on_table_matches_python(spark):
    folder = tables_dir("sf0.01")
    phrases = {r.phrase_id: r.phrase for r in spark.read.parquet(f"{folder}/phrases.parquet").collect()}
    got = {r.phrase_id: dict(r.remaining) for r in jobs.subtract_signature(spark, folder).collect()}
    for i, p in phrases.items():
        first = next((t for t in p.split(" ") if t), "")
        assert got[i] == dict(+(_sig(p) - Counter(first.lower()))), p


def test_spellable_on_table_matches_python(spark):
    folder = tables_dir("sf0.01")
    words = set(r.word for r in spark.read.parquet(f"{folder}/words.parquet").collect())
    phrases = {r.phrase_id: r.phrase for r in spark.read.parquet(f"{folder}/phrases.parquet").collect()}
    got = sorted(tuple(r) for r in jobs.spellable_words(spark, folder).collect())
    want = sorted((i, w) for i, p in phrases.items() for w in words if w and _fits(_sig(w), _sig(p)))
    assert got == want


@pytest.mark.parametrize("name", ["letter_signature", "anagram_lookup", "anagram_groups"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(getattr(jobs, name.upper() + "_SQL"), folder))
