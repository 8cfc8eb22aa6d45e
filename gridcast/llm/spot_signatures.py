"""Document fingerprints from the words that follow very common ones.

Running prose is full of small words such as "the" or "und"; menus, tables and other
boilerplate hardly hold any. Each such *anchor* marks a spot, and the chain of content
words after it is the spot's signature. The set of a text's signatures is its
fingerprint. Two fingerprints of very different length cannot be much alike, so near
texts are looked for among sets of similar length only, and a pair is compared only if
the two share one of their rarer signatures. All of it runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.token_blocks import materialised

#: Articles, prepositions and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "the", "of", "to", "in", "is", "was", "at",
    "der", "die", "das", "und", "von", "ist", "mit",
    "le", "la", "les", "du", "des", "est", "et", "en",
    "el", "los", "las", "del", "es", "y", "que",
)
#: Everything between words: white space, signs and control characters of ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signatures(text: Column, chain: int = 2, anchors: tuple[str, ...] = ANCHORS) -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers.

    A signature is an anchor's chain: the next ``chain`` content words, with any
    anchors between them; the last chains of a text may be shorter. The start of a
    text counts as an anchor, so every text with a content word has a signature. Case
    and everything between words are ignored. Null and empty texts have none.
    """
    anchor = f"(?:(?:{'|'.join(anchors)}) )"
    words = F.concat(F.lit(f" {anchors[0]} "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), GAP, " "), F.lit(" "))
    spot = f"(?<= ){anchor}(?= ?{anchor}*+([^ ]+(?: {anchor}*+[^ ]+){{0,{chain - 1}}}) )"
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(words, F.lit(spot), F.lit(1)), lambda s: F.hash(s))))


def fingerprint(signed: Column) -> Column:
    """The signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(signed, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two sets of signatures, from 0 to 1; equal sets are fully alike, empty ones too."""
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(common / (F.size(a) + F.size(b) - common)).cast("double")


def matching_fingerprints(df: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints whose likeness is at least ``threshold``, and whom they belong to.

    Returns ``a`` and ``b`` (the smallest keys with each fingerprint, ``a`` below ``b``),
    ``likeness``, and ``n_a`` and ``n_b`` (rows with each). Rows of equal fingerprints count
    as one, so copies are never paired. Texts without signatures and null keys are left out.

    Fingerprints are dealt by length into parts so wide that a pair that is alike
    enough lies in one part or in two adjacent ones. Of the rarest signatures, a
    fingerprint is listed under as many as it may lack in a match, plus one, so every
    match shares a listed one. A pair found there is dropped by length before the sets
    are compared.
    """
    signed = df.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), signatures(F.col(text)).alias("s")).where(F.size("s") > 0)
    sets = materialised(signed.groupBy("s").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))
    spread = sets.select("id", F.size("s").alias("length"), F.explode("s").alias("sign"))
    common = spread.groupBy("sign").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    rarest = Window.partitionBy("id").orderBy("held", "sign")
    listed = spread.join(common, "sign", "left").withColumn("held", F.coalesce("held", F.lit(1))).withColumn(
        "place", F.row_number().over(rarest)).where(
        (F.col("place") <= F.col("length") - F.ceil(F.col("length") * threshold - 1e-9) + 1) & (F.col("held") > 1))
    part = F.floor(F.log(F.col("length").cast("double")) / -math.log(threshold) + 1e-9)
    listed = materialised(listed.select("sign", "id", "length", part.alias("part")))
    other = listed.select("sign", F.col("id").alias("b"), F.col("length").alias("other"), F.explode(
        F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"))
    pairs = listed.withColumnRenamed("id", "a").join(other, ["sign", "part"]).where(
        (F.col("a") < F.col("b")) & (F.least("length", "other") >= threshold * F.greatest("length", "other") - 1e-9)).select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("s").alias(f"s_{side}"), F.col("n").alias(f"n_{side}")), side)
    return pairs.withColumn("likeness", likeness(F.col("s_a"), F.col("s_b"))).where(F.col("likeness") >= threshold - 1e-12).select(
        "a", "b", "likeness", "n_a", "n_b")
