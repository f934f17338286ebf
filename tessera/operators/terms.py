"""Term ranking over articles ``(line_no, title, text)``.

A term is mentioned by an article when some U+0020-separated token of its text
equals the term (optionally after lower-casing both).  Each article is tokenised
once; the listed terms are intersected with its tokens, so every term counts at
most once per article and all rankings share one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import bracket_fold, code_points, is_balanced, space_tokens
from .ranking import rank_rows

DEPTH_BLOCK = 1 << 14   #: line numbers whose bracket depths are added up in one piece

# The 15 language names ranked by the term-ranking job, in their listed order.
LANGUAGES = ("JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
             "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy")


def _unique(terms) -> list[str]:
    return list(dict.fromkeys(terms))


def _match_keys(terms: list[str], case_sensitive: bool) -> dict[str, list[str]]:
    """Map each comparison key (the term, or its lower case) to the listed terms it stands for."""
    keys: dict[str, list[str]] = {}
    for t in terms:
        keys.setdefault(t if case_sensitive else t.lower(), []).append(t)
    return keys


def mentioned_terms(articles: DataFrame, terms, case_sensitive: bool = True) -> Column:
    """Array of the listed terms the article's text mentions, each once."""
    terms = _unique(terms)
    keys = _match_keys(terms, case_sensitive)
    text = F.col("text") if case_sensitive else F.lower(F.col("text"))
    hits = F.array_intersect(space_tokens(text), F.array(*[F.lit(k) for k in keys]))
    if all(len(v) == 1 and v[0] == k for k, v in keys.items()):
        return hits
    lookup = F.create_map(*[x for k, v in keys.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    return F.flatten(F.transform(hits, lambda k: F.element_at(lookup, k)))


def filter_token(articles: DataFrame, term: str, case_sensitive: bool = True) -> DataFrame:
    """Articles whose text has a token equal to ``term``; rows pass unchanged."""
    if case_sensitive:
        return articles.filter(F.array_contains(space_tokens("text"), F.lit(term)))
    return articles.filter(F.array_contains(space_tokens(F.lower("text")), F.lit(term.lower())))


def term_doc_count(articles: DataFrame, term: str, case_sensitive: bool = True) -> DataFrame:
    """One row ``(term, n)``: the number of articles mentioning ``term``."""
    hit = (F.array_contains(space_tokens("text"), F.lit(term)) if case_sensitive
           else F.array_contains(space_tokens(F.lower("text")), F.lit(term.lower())))
    return articles.agg(F.count_if(hit).alias("n")).select(F.lit(term).alias("term"), "n")


def term_mentions(articles: DataFrame, terms=LANGUAGES, case_sensitive: bool = True) -> DataFrame:
    """Flat inverted index: one row ``(term, line_no)`` per article mentioning a term."""
    return articles.select(F.explode(mentioned_terms(articles, terms, case_sensitive)).alias("term"),
                           "line_no")


def inverted_index(articles: DataFrame, terms=LANGUAGES, case_sensitive: bool = True) -> DataFrame:
    """``(term, docs)``: ascending line numbers of the articles mentioning each term.

    Terms no article mentions have no row.  ``term_mentions`` is the flat form,
    which never gathers a term's articles into one row.
    """
    return (term_mentions(articles, terms, case_sensitive)
            .groupBy("term").agg(F.sort_array(F.collect_list("line_no")).alias("docs")))


def _ranked(counts: DataFrame) -> DataFrame:
    return rank_rows(counts, [F.col("n").desc(), F.col("term")], bounded=True).select(
        "term", "n", F.col("rank").cast("int"))


def rank_terms_present(articles: DataFrame, terms=LANGUAGES, case_sensitive: bool = True) -> DataFrame:
    """One pass: ``(term, n, rank)`` for the terms at least one article mentions."""
    counts = term_mentions(articles, terms, case_sensitive).groupBy("term").agg(F.count("*").alias("n"))
    return _ranked(counts)


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """``(term, n, rank)`` from an index, either ``(term, docs)`` or flat ``(term, line_no)``."""
    if "docs" in index.columns:
        counts = index.select("term", F.size("docs").cast("long").alias("n"))
    else:
        counts = index.groupBy("term").agg(F.count("*").alias("n"))
    return _ranked(counts)


def rank_terms(articles: DataFrame, terms=LANGUAGES, case_sensitive: bool = True) -> DataFrame:
    """Every listed term with its article count, zero counts included, ranked."""
    terms = _unique(terms)
    spark = articles.sparkSession
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    present = term_mentions(articles, terms, case_sensitive).groupBy("term").agg(F.count("*").alias("n"))
    counts = listed.join(F.broadcast(present), "term", "left").select(
        "term", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return _ranked(counts)


def rank_terms_naive(articles: DataFrame, terms=LANGUAGES, case_sensitive: bool = True) -> DataFrame:
    """The ranking as one conditional count per term in a single aggregate, zero counts included."""
    terms = _unique(terms)
    tokens = space_tokens("text" if case_sensitive else F.lower("text"))
    row = articles.select(tokens.alias("_tok")).agg(*[
        F.count_if(F.array_contains("_tok", F.lit(t if case_sensitive else t.lower()))).alias(f"_{i}")
        for i, t in enumerate(terms)])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"_{i}").alias("n")) for i, t in enumerate(terms)])).alias("r"))
    return _ranked(stacked.select("r.term", "r.n"))


def bracket_balance(articles: DataFrame) -> DataFrame:
    """``(line_no, balanced)`` for the round brackets of each article's text."""
    return articles.select("line_no", is_balanced("text").alias("balanced"))


def running_bracket_depth(articles: DataFrame, block: int = DEPTH_BLOCK) -> DataFrame:
    """``(line_no, start_depth, end_depth, lowest)``: follow the round brackets through all texts in order of ``line_no``.

    An article is reduced to the depth that it adds and the lowest one on its way.
    These pairs are added up within blocks of line numbers, and then the blocks,
    so that only one row for each block comes together.
    """
    fold = bracket_fold("text")
    pairs = articles.select("line_no", fold.alias("f"), F.expr(f"line_no div {int(block)}").alias("block")).select(
        "line_no", "block", F.col("f.depth").cast("long").alias("adds"), F.col("f.low").cast("long").alias("low"))
    within = Window.partitionBy("block").orderBy("line_no")
    start = F.coalesce(F.sum("adds").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    run = pairs.withColumn("start", start).withColumn("lowest", F.min(F.col("start") + F.col("low")).over(within.rowsBetween(Window.unboundedPreceding, 0)))

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = run.groupBy("block").agg(F.sum("adds").alias("adds"), F.min("lowest").alias("lowest"))
    blocks = blocks.withColumn("depth", F.coalesce(F.sum("adds").over(before), F.lit(0)))
    blocks = blocks.select("block", "depth", F.coalesce(F.min(F.col("depth") + F.col("lowest")).over(before), F.lit(0)).alias("low_before"))
    start = F.col("depth") + F.col("start")
    return run.join(blocks, "block").select("line_no", start.alias("start_depth"), (start + F.col("adds")).alias("end_depth"),
                                            F.least("low_before", F.col("depth") + F.col("lowest"), F.lit(0)).alias("lowest"))


def char_counts(articles: DataFrame) -> DataFrame:
    """``(symbol, n)``: occurrences of every code point across the article texts."""
    return (articles.select(F.explode(code_points("text")).alias("symbol"))
            .groupBy("symbol").agg(F.count("*").alias("n")))


def char_frequencies(articles: DataFrame) -> DataFrame:
    """``(symbol, n, rank)``, rarest first; the table has one row per distinct code point."""
    return rank_rows(char_counts(articles), [F.col("n"), F.col("symbol")], bounded=True).select(
        "symbol", "n", F.col("rank").cast("int"))
