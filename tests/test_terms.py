import tracemalloc
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies as st

from tessera.operators import coding, terms
from tessera.plans import terms as jobs
from tessera.sources.dump import parse_dump_lines

from .helpers import assert_same_rows, duck_rows, tables_dir


def _articles(spark, rows):
    return spark.createDataFrame(rows, "line_no long, title string, text string")


def _mentioning(counts):
    """One article for each mention of a term, which it repeats, and some with none: near misses and an empty text."""
    texts = [f"{term} is not {term}ish {term}" for term, n in counts.items() for _ in range(n)]
    return [(i, "t", text) for i, text in enumerate([*texts, "", "Perl, Ruby. (Go) perl5 xGo"])]


def test_terms_are_ranked_by_articles_then_by_name(spark):
    counts = {"Ruby": 2, "Go": 4, "Lua": 0, "Perl": 2, "Ada": 1}
    got = terms.rank_terms(_articles(spark, _mentioning(counts)), list(counts)).collect()
    assert [(r.term, r.n, r.rank) for r in got] == [("Go", 4, 1), ("Perl", 2, 2), ("Ruby", 2, 3), ("Ada", 1, 4), ("Lua", 0, 5)]


def test_term_doc_count_whole_tokens(spark):
    arts = _articles(spark, [(1, "a", "Java Jakarta"), (2, "b", "Java, JavaScript java")])
    assert terms.term_doc_count(arts, "Java").first().n == 1
    assert terms.term_doc_count(arts, "Java", case_sensitive=False).first().n == 2


def test_index_and_rankings_agree(spark):
    counts = {"Ruby": 1, "Perl": 3, "Lua": 0}
    arts = _articles(spark, _mentioning(counts))
    idx = terms.inverted_index(arts, list(counts)).collect()
    assert sorted((r.term, list(r.docs)) for r in idx) == [("Perl", [1, 2, 3]), ("Ruby", [0])]
    a = terms.rank_terms_from_index(terms.inverted_index(arts, list(counts))).collect()
    b = terms.rank_terms_present(arts, list(counts)).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b] == [("Perl", 3, 1), ("Ruby", 1, 2)]


def test_parse_fails_on_bad_line_unless_dropping(spark):
    lines = spark.createDataFrame([(1, "<page> <title>T</title><text>body</text>  </page>"), (2, "cut off")],
                                  "line_no long, line string")
    parsed = parse_dump_lines(lines, drop_bad=True)
    assert [tuple(r) for r in parsed.articles.collect()] == [(1, "T", "body")]
    assert [r.line_no for r in parsed.rejected.collect()] == [2]
    with pytest.raises(Exception):
        parse_dump_lines(lines).articles.collect()


@pytest.mark.parametrize("text,balanced", [
    ("", True), ("no brackets [at] {all}", True), ("()()", True), ("f(a, g(b)) + (c)", True),
    ("(", False), (")", False), (")x(", False), ("a) b) list", False), ("(one) )two( (three)", False)])
def test_bracket_balance_examples(spark, text, balanced):
    assert terms.bracket_balance(_articles(spark, [(1, "t", text)])).first().balanced is balanced


def _balanced(s):
    d = 0
    for c in s:
        d += (c == "(") - (c == ")")
        if d < 0:
            return False
    return d == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="()a[]", max_size=12), min_size=1, max_size=8))
def test_bracket_balance_matches_brute_force(spark, texts):
    rows = [(i, "t", t) for i, t in enumerate(texts)]
    got = {r.line_no: r.balanced for r in terms.bracket_balance(_articles(spark, rows)).collect()}
    assert got == {i: _balanced(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_depth_runs_on_from_text_to_text(spark, block):
    texts = {2: "a) b)", 3: "((", 5: "", 8: "(x) (", 9: ")))", 11: "(((((", 12: ")", 40: "plain"}
    got = {r.line_no: tuple(r)[1:] for r in terms.running_bracket_depth(_articles(spark, [(k, "t", t) for k, t in texts.items()]), block).collect()}
    depth = lowest = 0
    for line, text in texts.items():
        start = depth
        for c in text:
            depth += (c == "(") - (c == ")")
            lowest = min(lowest, depth)
        assert got[line] == (start, depth, lowest)


def test_char_frequencies_counts_code_points(spark):
    arts = _articles(spark, [(1, "t", "abab"), (2, "t", "a\U0001F680")])
    got = [(r.symbol, r.n, r.rank) for r in terms.char_frequencies(arts).collect()]
    assert sorted(got, key=lambda r: r[2]) == [("\U0001F680", 1, 1), ("b", 2, 2), ("a", 3, 3)]


def test_rare_symbols_get_long_codes():
    assert coding.huffman_code_lengths({"q": 3, "w": 9, "m": 40, "k": 3}) == {"q": 3, "k": 3, "w": 2, "m": 1}
    assert coding.huffman_code_lengths({"z": 9}) == {"z": 1}


@settings(max_examples=30, deadline=None)
@given(st.dictionaries(st.characters(min_codepoint=33, max_codepoint=0x2FF), st.integers(1, 50), min_size=2))
def test_huffman_total_is_optimal_cost(weights):
    lengths = coding.huffman_code_lengths(weights)
    import heapq
    heap = list(weights.values())
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        cost += a + b
        heapq.heappush(heap, a + b)
    assert sum(weights[s] * lengths[s] for s in weights) == cost
    assert sum(2.0 ** -l for l in lengths.values()) == pytest.approx(1.0)


def test_coded_size_matches_python(spark):
    texts = ["abracadabra", "", "a\U0001F680 b"]
    arts = _articles(spark, [(i, "t", t) for i, t in enumerate(texts)])
    lengths = coding.code_length_table(terms.char_counts(arts))
    expect = coding.huffman_code_lengths(Counter("".join(texts)))
    assert lengths == expect
    got = {r.line_no: (r.n_chars, r.bits, r.bits_per_char) for r in coding.coded_size(arts, lengths).collect()}
    for i, t in enumerate(texts):
        bits = sum(expect[c] for c in t)
        assert got[i] == (len(t), bits, bits / len(t) if t else None)


def test_coded_size_of_a_large_alphabet(spark):
    text = "".join(chr(0x4E00 + i) * (1 + i % 5) for i in range(4000))
    arts = _articles(spark, [(0, "t", text)])
    lengths = coding.code_length_table(terms.char_counts(arts))
    assert coding.coded_size(arts, lengths).first().bits == sum(lengths[c] for c in text)


def test_coded_size_counts_uncoded_characters_as_zero(spark):
    arts = _articles(spark, [(0, "t", "ab\nc\u00e9"), (1, "t", "zzz")])
    lengths = {"a": 1, "b": 2, "\n": 3, "\u00e9": 3}
    got = {r.line_no: (r.n_chars, r.bits) for r in coding.coded_size(arts, lengths).collect()}
    assert got == {0: (5, 1 + 2 + 3 + 3), 1: (3, 0)}


@pytest.mark.parametrize("name", ["read_page_dump", "filter_token", "term_doc_count", "rank_languages",
                                  "inverted_index", "rank_terms_present", "rank_terms", "bracket_balance",
                                  "char_frequencies", "running_bracket_depth"])
def test_against_duckdb(spark, name):
    folder = tables_dir("sf0.01")
    sql = getattr(jobs, name.upper() + "_SQL")
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(sql, folder))


def test_rank_from_index_equals_present(spark):
    folder = tables_dir("sf0.01")
    a = {tuple(r) for r in jobs.rank_terms_from_index(spark, folder).collect()}
    b = {tuple(r) for r in jobs.rank_terms_present(spark, folder).collect()}
    c = {tuple(r) for r in jobs.rank_languages(spark, folder).collect() if r.n > 0}
    assert a == b
    assert {(t, n) for t, n, _ in a} == {(t, n) for t, n, _ in c}


def test_coded_size_total_on_table(spark):
    folder = tables_dir("sf0.01")
    arts = jobs.articles(spark, folder)
    counts = {r.symbol: r.n for r in terms.char_counts(arts).collect()}
    lengths = coding.huffman_code_lengths(counts)
    total = sum(r.bits for r in jobs.coded_size(spark, folder).collect())
    assert total == sum(counts[s] * lengths[s] for s in counts)


def test_codes_are_read_from_the_root_down():
    assert coding.huffman_codes({"q": 3, "w": 9, "m": 40}) == {"q": "00", "w": "01", "m": "1"}
    assert coding.huffman_codes({"b": 1, "a": 1}) == {"a": "0", "b": "1"}
    assert coding.huffman_codes({"z": 9}) == {"z": "0"}
    assert coding.huffman_codes({}) == {}


@settings(max_examples=50, deadline=None)
@given(st.text(max_size=60))
def test_coded_text_round_trip(text):
    codes = coding.huffman_codes(Counter(text + "ab"))
    bits = "".join(codes[c] for c in text)
    assert coding.text_decoder(codes)(coding.pack_bits(bits), len(bits)) == text


def test_encoding_holds_the_digits_of_few_texts():
    batch = pa.record_batch({"line_no": list(range(2000)), "text": ["ab" * 5000] * 2000})
    tracemalloc.start()
    try:
        bits = sum(pc.sum(part.column("bits")).as_py() for part in coding.encoded(iter([batch]), {"a": "000001", "b": "11"}))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert bits == 2000 * 5000 * 8
    assert peak < 10_000_000    # all digits at once are 80 MB


def test_encode_articles(spark, caplog):
    folder = tables_dir("sf0.01")
    with caplog.at_level("INFO", "tessera"):
        coded = {r.line_no: (r.bits, bytes(r.code)) for r in jobs.encode_articles(spark, folder).collect()}
    assert "encode_articles" in caplog.text
    texts = {r.line_no: r.text for r in jobs.articles(spark, folder).collect()}
    codes = coding.huffman_codes(Counter("".join(texts.values())))
    assert set(coded) == set(texts)
    for line, text in texts.items():
        bits = "".join(codes[c] for c in text)
        padded = bits + "0" * (-len(bits) % 8)
        assert coded[line] == (len(bits), int("1" + padded, 2).to_bytes(len(padded) // 8 + 1, "big")[1:])


def test_empty_texts_are_coded_as_nothing(spark, tmp_path):
    arts = _articles(spark, [(1, "t", ""), (2, "t", "aaa")])
    got = {r.line_no: (r.bits, bytes(r.code)) for r in jobs.encode_articles_job(arts, str(tmp_path / "c")).result.collect()}
    assert got == {1: (0, b""), 2: (3, b"\x00")}


def test_bad_lines_are_handed_over(spark, tmp_path, caplog):
    lines = spark.createDataFrame([(1, "<page> <title>T</title><text>body</text>  </page>"), (2, "cut off")],
                                  "line_no long, line string")
    folder = str(tmp_path / "bad")
    with caplog.at_level("INFO", "tessera"):
        assert jobs.read_page_dump_job(lines, folder).result.count() == 1
    assert "'bad_lines': 1" in caplog.text
    assert [tuple(r) for r in spark.read.parquet(folder).collect()] == [(2, "cut off")]
