"""Term-ranking jobs over the ``dump_lines`` table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import coding, posting_lists, terms
from ..report import JobResult
from ..sources.dump import parse_dump_lines
from ..storage import scratch_path
from ..tables import read_table

# Terms ranked case-insensitively by the ``rank_terms`` query.
RANKED_TERMS = ("java", "Python", "the", "C++", "Rust")

ARTICLES_SQL = """
articles AS (
  SELECT line_no,
         substring(line, 15, greatest(strpos(line, '</title><text>') - 15, 0)) AS title,
         substring(line, strpos(line, '</title><text>') + 14,
                   greatest(length(line) - strpos(line, '</title><text>') - 29, 0)) AS text
  FROM dump_lines WHERE strpos(line, '</title><text>') > 0)"""

LANGUAGES_SQL = "languages(term) AS (VALUES " + ", ".join(f"('{t}')" for t in terms.LANGUAGES) + ")"

READ_PAGE_DUMP_SQL = f"WITH {ARTICLES_SQL} SELECT line_no, title, text FROM articles"

FILTER_TOKEN_SQL = f"""WITH {ARTICLES_SQL}
SELECT line_no, title, text FROM articles WHERE list_contains(string_split(text, ' '), 'Java')"""

TERM_DOC_COUNT_SQL = f"""WITH {ARTICLES_SQL}
SELECT 'Python' AS term, count(*) FILTER (WHERE list_contains(string_split(text, ' '), 'Python')) AS n
FROM articles"""

RANK_LANGUAGES_SQL = f"""WITH {ARTICLES_SQL}, {LANGUAGES_SQL},
counts AS (SELECT l.term, count(a.line_no) AS n FROM languages l
           LEFT JOIN articles a ON list_contains(string_split(a.text, ' '), l.term) GROUP BY l.term)
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank FROM counts"""

INVERTED_INDEX_SQL = f"""WITH {ARTICLES_SQL}, {LANGUAGES_SQL}
SELECT l.term, list_sort(list(a.line_no)) AS docs FROM languages l
JOIN articles a ON list_contains(string_split(a.text, ' '), l.term) GROUP BY l.term"""

RANK_TERMS_PRESENT_SQL = f"""WITH {ARTICLES_SQL}, {LANGUAGES_SQL},
counts AS (SELECT l.term, count(*) AS n FROM languages l
           JOIN articles a ON list_contains(string_split(a.text, ' '), l.term) GROUP BY l.term)
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank FROM counts"""

RANK_TERMS_SQL = f"""WITH {ARTICLES_SQL},
listed(term) AS (VALUES {", ".join(f"('{t}')" for t in RANKED_TERMS)}),
counts AS (SELECT l.term, count(a.line_no) AS n FROM listed l
           LEFT JOIN articles a ON list_contains(string_split(lower(a.text), ' '), lower(l.term))
           GROUP BY l.term)
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank FROM counts"""

RUNNING_BRACKET_DEPTH_SQL = f"""WITH {ARTICLES_SQL},
marks AS (SELECT line_no, unnest(regexp_extract_all(text, '[()]')) AS b,
                 generate_subscripts(regexp_extract_all(text, '[()]'), 1) AS i FROM articles
          UNION ALL SELECT line_no, NULL, 0 FROM articles),
depth AS (SELECT line_no, i, coalesce(sum(CASE b WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END)
                 OVER (ORDER BY line_no, i ROWS UNBOUNDED PRECEDING), 0) AS d FROM marks),
ends AS (SELECT line_no, arg_min(d, i) AS start_depth, arg_max(d, i) AS end_depth, min(d) AS low FROM depth GROUP BY line_no)
SELECT line_no, CAST(start_depth AS BIGINT) AS start_depth, CAST(end_depth AS BIGINT) AS end_depth,
       CAST(least(0, min(low) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS lowest FROM ends"""

BRACKET_BALANCE_SQL = f"""WITH {ARTICLES_SQL},
marks AS (SELECT line_no, unnest(regexp_extract_all(text, '[()]')) AS b,
                 generate_subscripts(regexp_extract_all(text, '[()]'), 1) AS i FROM articles),
depth AS (SELECT line_no, sum(CASE b WHEN '(' THEN 1 ELSE -1 END)
                 OVER (PARTITION BY line_no ORDER BY i) AS d,
                 row_number() OVER (PARTITION BY line_no ORDER BY i DESC) AS from_end FROM marks),
summary AS (SELECT line_no, min(d) AS low, max(CASE WHEN from_end = 1 THEN d END) AS last
            FROM depth GROUP BY line_no)
SELECT a.line_no, coalesce(s.low >= 0 AND s.last = 0, true) AS balanced
FROM articles a LEFT JOIN summary s USING (line_no)"""

SEARCH_ARTICLES_SQL = f"""WITH {ARTICLES_SQL}, {LANGUAGES_SQL},
found AS (SELECT term, line_no FROM languages JOIN articles ON list_contains(string_split(text, ' '), term))
SELECT [a.term, b.term] AS terms, line_no FROM found a JOIN found b USING (line_no) WHERE a.term < b.term
UNION ALL
SELECT [a.term, b.term, c.term], line_no FROM found a JOIN found b USING (line_no) JOIN found c USING (line_no)
WHERE a.term < b.term AND b.term < c.term"""

CHAR_FREQUENCIES_SQL = f"""WITH {ARTICLES_SQL},
counts AS (SELECT symbol, count(*) AS n
           FROM (SELECT unnest(regexp_extract_all(text, '(?s).')) AS symbol FROM articles) GROUP BY symbol)
SELECT symbol, n, CAST(row_number() OVER (ORDER BY n, symbol) AS INTEGER) AS rank FROM counts"""


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good lines of ``dump_lines`` parsed into articles."""
    return parse_dump_lines(read_table(spark, tables_dir, "dump_lines"), drop_bad=True).articles


def read_page_dump_job(lines: DataFrame, folder: str) -> JobResult:
    """Parse the dump; lines without the title/text marker are written to ``folder`` with their ``line_no``."""
    parsed = parse_dump_lines(lines, drop_bad=True)
    parsed.rejected.write.parquet(folder)
    report = {"bad_lines": lines.sparkSession.read.parquet(folder).count(), "bad_lines_folder": folder}
    return JobResult(parsed.articles, report).log("read_page_dump")


def read_page_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_page_dump_job(read_table(spark, tables_dir, "dump_lines"), scratch_path(spark, "bad-lines")).result


def filter_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.filter_token(articles(spark, tables_dir), "Java")


def term_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.term_doc_count(articles(spark, tables_dir), "Python")


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.inverted_index(articles(spark, tables_dir))


def rank_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.rank_terms(articles(spark, tables_dir), RANKED_TERMS, case_sensitive=False)


def rank_terms_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.rank_terms_from_index(terms.term_mentions(articles(spark, tables_dir)))


def rank_terms_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.rank_terms_present(articles(spark, tables_dir))


def search_articles_job(arts: DataFrame, searches: list[tuple[str, ...]], folder: str) -> DataFrame:
    """Index every word of the articles in ``folder`` and answer the searches from there."""
    posting_lists.write_index(arts, folder)
    return posting_lists.search_all(arts.sparkSession.read.parquet(folder), searches)


def search_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles that mention two or three languages together, for every such set of languages."""
    searches = [s for size in (2, 3) for s in combinations(terms.LANGUAGES, size)]
    return search_articles_job(articles(spark, tables_dir), searches, scratch_path(spark, "article-index"))


def bracket_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.bracket_balance(articles(spark, tables_dir))


def running_bracket_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.running_bracket_depth(articles(spark, tables_dir))


def char_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.char_frequencies(articles(spark, tables_dir))


def coded_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    arts = articles(spark, tables_dir)
    return coding.coded_size(arts, coding.code_length_table(terms.char_counts(arts)))


def encode_articles_job(arts: DataFrame, folder: str) -> JobResult:
    """Fit one prefix code to all texts and write the code table and the coded articles to ``folder``.

    The articles are read back and decoded; the job fails if a text differs.
    Texts are compared by their hashes, so that they are not shuffled.
    """
    spark = arts.sparkSession
    codes = coding.huffman_codes({r["symbol"]: int(r["n"]) for r in terms.char_counts(arts).collect()})
    spark.createDataFrame(list(codes.items()), "symbol string, code string").write.parquet(f"{folder}/codes")
    coding.encode_texts(arts, codes).write.parquet(f"{folder}/articles")
    coded = spark.read.parquet(f"{folder}/articles")

    def hashed(texts: DataFrame) -> DataFrame:
        return texts.select("line_no", F.sha2("text", 256).alias("digest")).groupBy("line_no", "digest").count()

    differing = hashed(arts).join(hashed(coding.decode_texts(coded, codes)), ["line_no", "digest", "count"], "left_anti").count()
    if differing:
        raise ValueError(f"{differing} coded articles do not decode to their text")
    return JobResult(coded, {"symbols": len(codes), "folder": folder}).log("encode_articles")


def encode_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_articles_job(articles(spark, tables_dir), scratch_path(spark, "coded-articles")).result


def rank_languages_job(lines: DataFrame, languages=terms.LANGUAGES, verify: bool = True) -> JobResult:
    """Parse the dump, set bad lines aside, and rank the languages by article count.

    With ``verify`` the naive, index-based and one-pass rankings are computed
    from the same articles and must agree.
    """
    parsed = parse_dump_lines(lines, drop_bad=True)
    report = {"bad_lines": parsed.rejected.count()}
    if not verify:
        return JobResult(terms.rank_terms(parsed.articles, languages), report).log("rank_languages")
    naive = terms.rank_terms_naive(parsed.articles, languages)
    rows = [tuple(r) for r in naive.collect()]
    present = {(t, n) for t, n, _ in rows if n > 0}
    from_index = terms.rank_terms_from_index(terms.term_mentions(parsed.articles, languages))
    one_pass = terms.rank_terms_present(parsed.articles, languages)
    if any({(r["term"], r["n"]) for r in other.collect()} != present for other in (from_index, one_pass)):
        raise AssertionError("term rankings disagree")
    report["rankings_agree"] = True
    return JobResult(lines.sparkSession.createDataFrame(rows, naive.schema), report).log("rank_languages")


def rank_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_languages_job(read_table(spark, tables_dir, "dump_lines")).result
