"""Document fingerprints by consistent weighted sampling.

Every word of a text is weighted by how often it occurs.  For each of ``SAMPLES``
draws a word gets two gamma-distributed numbers and a uniform one from its hash
alone; they round its weight to a step of its own and give it a rank.  The word
of the lowest rank, with its step, is the sample.  Two texts draw the same
sample with a probability equal to their generalised Jaccard similarity, the sum
of the smaller weights over the sum of the larger ones.

Everything here is DataFrame expressions, so all work stays in Spark's engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_rows
from ..storage import checkpoint_base

SAMPLES = 32
_FIELD = 1 << 21  #: values of each uniform number, three of which come from one hash


def draw(word: Column, log_weight: Column, sample: int) -> Column:
    """One draw of one word: its rank in the high half of a long, its hash and step in the low half."""
    uniforms = []
    for part in range(2):
        bits = F.xxhash64(word, F.lit(2 * sample + part))
        uniforms += [(F.shiftrightunsigned(bits, 21 * k).bitwiseAND(F.lit(_FIELD - 1)) + 0.5) / _FIELD for k in range(3)]
    gamma, other_gamma, offset = -F.ln(uniforms[0] * uniforms[1]), -F.ln(uniforms[2] * uniforms[3]), uniforms[4]
    step = F.floor(log_weight / gamma + offset)
    rank = F.ln(other_gamma) - gamma * (step - offset + 1)
    packed = F.shiftleft(((F.greatest(rank, F.lit(-60.0)) + 64) * (1 << 23)).cast("long"), 32)
    return packed.bitwiseOR(F.xxhash64(word, step, F.lit(sample)).bitwiseAND(F.lit((1 << 32) - 1)))


def signatures(texts: DataFrame, keys: list[str], text: str = "text", copies: Column | None = None) -> DataFrame:
    """``signature`` (an array of SAMPLES numbers) of the text under each combination of ``keys``.

    Words are what spaces and line ends separate; a text without any has the
    empty word.  ``copies`` tells how many rows with the same keys and text there are.
    """
    words = F.split(F.translate(text, "\n\r\t", "   "), " ")
    copies = F.lit(1) if copies is None else copies
    counted = (texts.select(*keys, copies.alias("_copies"), F.explode(words).alias("_word"))
               .groupBy(*keys, F.xxhash64("_word").alias("_word"), "_copies").count())
    log_weight = F.ln(F.col("count") / F.col("_copies"))
    weighted = counted.select(*keys, "_word", log_weight.alias("_weight"))
    drawn = weighted.groupBy(*keys).agg(*(F.min(draw(F.col("_word"), F.col("_weight"), i)).alias(f"_{i}") for i in range(SAMPLES)))
    return drawn.select(*keys, F.array(*(F.col(f"_{i}").bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(SAMPLES))).alias("signature"))


def likeness(a: str, b: str) -> Column:
    """Share of draws in which two signatures agree."""
    return sum((F.get(a, F.lit(i)) == F.get(b, F.lit(i))).cast("int") for i in range(SAMPLES)) / SAMPLES


def fingerprint(signature: str) -> Column:
    """A signature as a string, four hexadecimal digits for each draw."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.get(signature, F.lit(i))), 4, "0") for i in range(SAMPLES))))


def edit_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with an edited version and with the next document.

    The edit replaces the last quarter of a text's characters by the first as
    many (or all) of the next document in order of doc_id; the first follows the
    last.  ``documents`` needs ``doc_id`` and ``text``; further columns are
    ignored.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty.  Rows with a null doc_id come first in the
    order; rows with the same doc_id follow each other if their texts differ,
    and are one document that comes back as often as it occurs if they don't.
    An empty table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    versions = rows.groupBy("key").agg(F.max("doc_id").alias("doc_id"), F.max(F.length("text")).alias("n_chars"), F.count("*").alias("copies"))
    checkpoint_base(documents.sparkSession)
    ranked = rank_rows(versions, [F.col("doc_id").asc_nulls_first(), F.col("key")], "rank", rank_type="long")
    last = F.lit(max(ranked.count(), 1))
    before = ranked.select((F.col("rank") % last + 1).alias("rank"), F.col("key").alias("before"), F.floor(F.col("n_chars") / 4).alias("wanted"))
    links = ranked.join(before, "rank").drop("rank")

    # texts are shuffled once, by key; what follows keeps to that partitioning
    placed = rows.select("key", "text").join(links.hint("shuffle_hash"), "key")
    heads = placed.select(F.col("before").alias("key"), F.col("key").alias("next"), F.substring("text", F.lit(1), F.col("wanted").cast("int")).alias("head"))
    heads = heads.groupBy("key").agg(F.first("next").alias("next"), F.first("head").alias("head"))
    kept = (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int")
    edited = placed.join(heads, "key").select(
        "key", "doc_id", "n_chars", "copies", "next", "text", F.concat(F.substring("text", F.lit(1), kept), "head").alias("edited"))

    both = edited.select("key", "copies", F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("t"))
    signed = signatures(both.select("key", "copies", "t.*"), ["key", "version"], copies=F.col("copies"))
    signed = signed.groupBy("key").agg(F.max(F.when(F.col("version") == 0, F.col("signature"))).alias("own"), F.max(F.when(F.col("version") == 1, F.col("signature"))).alias("new"))
    facts = edited.groupBy("key").agg(*(F.first(c).alias(c) for c in ("doc_id", "n_chars", "copies", "next")), F.first(F.sha2("edited", 256)).alias("edited_sha256"))
    done = facts.join(signed, "key").checkpoint()

    following = done.select(F.col("key").alias("next"), F.col("own").alias("following"))
    every = done.join(following, "next").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return every.select("doc_id", F.col("n_chars").cast("long"), "edited_sha256", fingerprint("own").alias("fingerprint"), fingerprint("new").alias("edited_fingerprint"),
                        likeness("own", "new").alias("near_edited"), likeness("own", "following").alias("near_next"))
