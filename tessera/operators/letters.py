"""Anagram work over a dictionary table ``word`` and a phrase table ``(phrase_id, phrase)``.

Lookups are equi-joins on the sorted-letter signature.  The words that can be
spelled from a signature are found one distinct character at a time: each step
adds up to as many copies of the character as there are, and keeps only what some
dictionary signature starts with.  So no phrase is paired with words that cannot
fit, and no letters are combined that begin no word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.letters import char_counts, counts_signature, folded, signature, subtract_counts
from ..functions.text import code_points, space_tokens
from ..storage import checkpoint_base, stored


def dictionary(words: DataFrame) -> DataFrame:
    """Distinct non-empty words with their signature: ``(word, signature)``."""
    return (words.select("word").filter(F.length("word") > 0).distinct()
            .withColumn("signature", signature("word")))


def letter_signature(words: DataFrame) -> DataFrame:
    """``(word, signature, counts)`` for every distinct word, the empty word included."""
    distinct = words.select("word").distinct()
    return distinct.select("word", signature("word").alias("signature"),
                           char_counts(signature("word")).alias("counts"))


def phrase_signatures(phrases: DataFrame) -> DataFrame:
    """``(phrase_id, signature)``: the phrase's letters with U+0020 removed."""
    return phrases.select("phrase_id", signature("phrase", drop_spaces=True).alias("signature"))


def anagram_lookup(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(phrase_id, word)`` for dictionary words with the phrase's signature."""
    return phrase_signatures(phrases).join(dictionary(words), "signature").select("phrase_id", "word")


def anagram_groups(words: DataFrame) -> DataFrame:
    """``(signature, words, n)``: dictionary words grouped by signature, sorted."""
    return dictionary(words).groupBy("signature").agg(
        F.sort_array(F.collect_list("word")).alias("words"), F.count("*").alias("n"))


def anagram_group_sizes(words: DataFrame) -> DataFrame:
    """``(size, groups, words)``: how many signatures share each number of words."""
    sizes = dictionary(words).groupBy("signature").agg(F.count("*").alias("size"))
    return sizes.groupBy("size").agg(F.count("*").alias("groups")).withColumn("words", F.col("size") * F.col("groups"))


def subtract_signature(phrases: DataFrame) -> DataFrame:
    """``(phrase_id, remaining)``: phrase letters minus those of its first non-empty word."""
    first = F.element_at(F.filter(space_tokens("phrase"), lambda t: F.length(t) > 0), 1)
    whole = char_counts(folded("phrase", drop_spaces=True))
    taken = F.coalesce(char_counts(F.lower(first)), F.create_map().cast("map<string,int>"))
    return phrases.select("phrase_id", subtract_counts(whole, taken).alias("remaining"))


def _prefixes(dict_sigs: DataFrame) -> DataFrame:
    return dict_sigs.select(F.explode(F.sequence(F.lit(0), F.length("signature"))).alias("n"), "signature").select(
        F.expr("substring(signature, 1, n)").alias("prefix")).distinct()


def spellable_signatures(sigs: DataFrame, dict_sigs: DataFrame) -> DataFrame:
    """``(sig, sub)``: non-empty dictionary signatures that are sub-multisets of each ``sig``."""
    begun = sigs.select("sig").distinct().select(
        "sig", F.array_sort(F.map_entries(char_counts("sig"))).alias("letters"), F.lit("").alias("sub"))
    steps = begun.agg(F.max(F.size("letters"))).first()[0] or 0
    prefixes = _prefixes(dict_sigs).withColumnRenamed("prefix", "sub")
    for i in range(steps):
        letter = F.get("letters", F.lit(i))
        copies = F.sequence(F.lit(0), F.coalesce(letter["value"], F.lit(0)))
        grown = F.transform(copies, lambda n: F.concat("sub", F.repeat(F.coalesce(letter["key"], F.lit("")), n)))
        begun = begun.select("sig", "letters", F.explode(grown).alias("sub")).join(prefixes, "sub", "left_semi")
    known = dict_sigs.select(F.col("signature").alias("sub")).distinct()
    return begun.filter(F.length("sub") > 0).join(known, "sub", "left_semi").select("sig", "sub")


def spellable_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(phrase_id, word)`` for dictionary words spellable from the phrase's letters."""
    d = dictionary(words)
    ps = phrase_signatures(phrases).withColumnRenamed("signature", "sig")
    subs = spellable_signatures(ps, d.select("signature"))
    return (ps.join(subs, "sig").join(d.withColumnRenamed("signature", "sub"), "sub")
            .select("phrase_id", "word"))


def phrase_anagrams(phrases: DataFrame, words: DataFrame, max_words: int = 3) -> DataFrame:
    """``(phrase_id, sentence)``: ordered word sequences (1..max_words, repeats allowed)
    whose letters add up exactly to the phrase's.  An empty phrase gives one empty
    sequence.  Each round completes the open sequences that one more word can end, by
    its signature, and extends all others by one spellable word."""
    d = dictionary(words)
    checkpoint_base(phrases.sparkSession)
    start = phrase_signatures(phrases).select("phrase_id", F.col("signature").alias("rem"),
                                              F.array().cast("array<string>").alias("sentence"))
    result = start.filter(F.col("rem") == "").select("phrase_id", "sentence")
    frontier = start.filter(F.col("rem") != "")
    longer = F.concat("sentence", F.array("word")).alias("sentence")
    for length in range(1, max_words + 1):
        result = result.unionByName(frontier.join(d.withColumnRenamed("signature", "rem"), "rem").select("phrase_id", longer))
        if length == max_words:
            break
        moves = spellable_signatures(frontier.select(F.col("rem").alias("sig")), d.select("signature"))
        moves = moves.filter(F.col("sub") != F.col("sig")).select(
            F.col("sig").alias("rem"), F.col("sub").alias("signature"),
            counts_signature(subtract_counts(char_counts("sig"), char_counts("sub"))).alias("next"))
        frontier = frontier.join(moves, "rem").join(d, "signature").select(
            "phrase_id", F.col("next").alias("rem"), longer).checkpoint()
    return result


def anagram_counts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(phrase_id, words, sentences)``: how many sentences ``phrase_anagrams`` has for each length, without a limit.

    Spaces within dictionary words don't count as letters here.  No sentence is built.  A phrase's letters are an array of counts, and a round takes
    one more word from all arrays that are left.  Equal arrays are then added up, so the
    work grows with the different sets of letters left and not with the sentences.  Every
    word takes a letter, which ends the rounds.  An empty phrase has one sentence of no words.
    """
    known = words.select("word").distinct().groupBy(signature("word", drop_spaces=True).alias("sub")).agg(F.count("*").alias("n"))
    known = known.filter(F.length("sub") > 0)
    ps = stored(phrase_signatures(phrases).withColumnRenamed("signature", "sig"), "phrase-letters")
    sigs = ps.select("sig").distinct()

    def counts(text: str) -> Column:
        letters = F.array_sort(F.array_distinct(code_points("sig")))
        return F.transform(letters, lambda c: F.coalesce(F.try_element_at(char_counts(text), c), F.lit(0)))

    moves = spellable_signatures(sigs, known.withColumnRenamed("sub", "signature")).join(known, "sub")
    moves = stored(moves.select("sig", counts("sub").alias("taken"), "n"), "phrase-words")
    open_ = sigs.filter(F.length("sig") > 0).select("sig", counts("sig").alias("left"), F.lit(1).cast("long").alias("ways"))
    found = sigs.filter(F.length("sig") == 0).select("sig", F.lit(0).alias("words"), F.lit(1).cast("long").alias("sentences"))
    length, done = 0, F.forall("left", lambda n: n == 0)
    while not open_.isEmpty():
        length += 1
        left = F.zip_with("left", "taken", lambda a, b: a - b)
        after = open_.join(moves, "sig").select("sig", left.alias("left"), (F.col("ways") * F.col("n")).alias("ways"))
        after = after.filter(F.forall("left", lambda n: n >= 0)).groupBy("sig", "left").agg(F.sum("ways").alias("ways"))
        after = stored(after, "letters-left")
        found = found.unionByName(after.filter(done).select("sig", F.lit(length).alias("words"), F.col("ways").alias("sentences")))
        open_ = after.filter(~done)
    return ps.join(found, "sig").select("phrase_id", "words", "sentences")
