"""Document fingerprints that add up: a homomorphic multiset hash of a text's paragraphs.

A paragraph here is a piece of text up to the end of a sentence or line, so the
pieces of a text make up all of it. Each piece is hashed into a vector of
``ENTRIES`` entries of +1 or -1 and one 64-bit number; a text's fingerprint is the
sum over its pieces, entries and the number's halves modulo 2**32. It follows that

* equal texts have equal fingerprints, whatever the order of their pieces;
* a piece is inserted or deleted by adding or subtracting its fingerprint,
  without the rest of the text (``combine``);
* the cosine of two vectors estimates the share of common pieces (``likeness``).

Everything is built-in Spark functions: pieces are exploded and summed per row,
partly in the task that made them, so only one small row per text is shuffled.

Defined results: a NULL text is empty, and the empty text has the zero
fingerprint, which is like itself (1) and unlike all others (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRIES = 256
"""A multiple of 64. The likeness of unlike texts strays from 0 by about 1 / sqrt(ENTRIES)."""
_PIECE_ENDS = r"(?<=[.!?\n])(?![.!?\n])"
_PAIR = (1 << 32) | 1
_WRAP = 1 << 32
_LEAST_BLOCKS = 256


def piece_sums(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` and ``print``, the fingerprint of each text as an array of ``ENTRIES`` + 2 numbers. ``keys`` must tell rows apart."""
    piece = F.col("_piece")
    pieces = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), _PIECE_ENDS)).alias("_piece")).select(
        *keys,
        *[F.when(piece != "", F.xxhash64(piece, F.lit(-i))).alias(f"_bits{i}") for i in range(ENTRIES // 64)],
        F.when(piece != "", F.xxhash64(piece, F.lit(1))).alias("_number"),
    )
    # Bits k and k + 32 of a hash are counted in the two halves of one sum.
    half = ENTRIES // 2
    sums = [F.sum(F.shiftright(f"_bits{k // 32}", k % 32).bitwiseAND(F.lit(_PAIR))).alias(f"_s{k}") for k in range(half)]
    ends = [F.sum(F.col("_number").bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned("_number", 32))]
    summed = pieces.groupBy(*keys).agg(
        F.count("_number").alias("_n"), *sums, *[x.alias(f"_e{i}") for i, x in enumerate(ends)]
    )
    ones = [F.coalesce(F.col(f"_s{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0)) for k in range(half)]
    ones += [F.coalesce(F.shiftrightunsigned(f"_s{k}", 32), F.lit(0)) for k in range(half)]
    entries = [F.pmod(2 * x - F.col("_n"), F.lit(_WRAP)) for x in ones]
    numbers = [F.pmod(F.coalesce(F.col(f"_e{i}"), F.lit(0)), F.lit(_WRAP)) for i in range(2)]
    return summed.select(*keys, F.array(*entries, *numbers).alias("print"))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of all pieces of both texts, or with sign -1 of the first without those of the second."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(_WRAP)))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: 1 for equal fingerprints, else the cosine of the vectors where it is positive."""
    def signed(x: Column) -> Column:
        return F.when(x >= _WRAP // 2, x - _WRAP).otherwise(x).cast("double")

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(F.slice(x, 1, ENTRIES), F.slice(y, 1, ENTRIES), lambda p, q: signed(p) * signed(q))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``block, place, doc_id, text, next_text``: each text with that of the next lower doc_id, the last with the first.

    ``block`` and ``place`` tell rows apart. Ids are cut into blocks at estimated quantiles. Each block is ordered on
    its own, with the first row of the following block added at its end, so no task sees all rows. There are two blocks
    for each shuffle partition, which the session sets to suit its data. Rows of equal ids are ordered by a hash of the
    text; a NULL id comes last.
    """
    blocks = max(_LEAST_BLOCKS, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.agg(
        F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], max(10_000, 10 * blocks))
    ).first()[0] or []
    cuts = sorted(set(cuts))
    below = F.size(F.filter(F.array(*[F.lit(x) for x in cuts]).cast("array<long>"), lambda x: x > F.col("doc_id")))
    block = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(below if cuts else F.lit(0))
    rows = rows.select(block.alias("block"), "doc_id", "text", F.xxhash64("text").alias("tie"))
    tops = rows.select("block", "doc_id", "tie").groupBy("block").agg(
        F.min(F.struct((-F.col("doc_id")).alias("down"), "tie")).alias("top")
    )
    # One row per block: the first row of a block also closes the block before it, and the very first the last one.
    around = Window.orderBy("block")
    closes = tops.select(
        F.col("block").alias("own"),
        F.coalesce(F.lag("block").over(around), F.max("block").over(Window.partitionBy())).alias("closed"),
        (-F.col("top.down")).alias("id"),
        F.col("top.tie").alias("top_tie"),
    )
    closing = (
        rows.join(
            F.broadcast(closes),
            (F.col("block") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("top_tie")),
        )
        .dropDuplicates(["own"])
        .select(F.col("closed").alias("block"), "doc_id", "text", "tie", F.lit(1).alias("added"))
    )
    order = Window.partitionBy("block").orderBy("added", F.col("doc_id").desc_nulls_last(), "tie")
    return (
        rows.withColumn("added", F.lit(0)).unionByName(closing)
        .withColumns({"next_text": F.lead("text").over(order), "place": F.row_number().over(order)})
        .where("added = 0")
        .select("block", "place", "doc_id", "text", "next_text")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited form of it and of the next text, with their likeness.

    The edited form replaces the last half of the text by as much of the beginning of the next text (by falling
    doc_id). Returns ``doc_id, n_chars, edited_sha256, print, edited_print, near_edited, near_next``.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)
    )
    keys = ["block", "place", "doc_id", "n_chars", "edited_sha256"]
    rows = (
        with_next_text(docs)
        .withColumn("edited", edited)
        .withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2(F.col("edited").cast("binary"), 256)})
    )
    forms = F.array(*[F.struct(F.lit(i).alias("form"), F.col(c).alias("body")) for i, c in enumerate(("text", "edited", "next_text"))])
    parts = rows.select(*keys, F.inline(forms))
    prints = piece_sums(parts, "body", [*keys, "form"])
    return (
        prints.groupBy(*keys)
        .agg(*[F.max(F.when(F.col("form") == i, F.col("print"))).alias(c) for i, c in enumerate(("print", "edited_print", "next_print"))])
        .select(
            "doc_id", "n_chars", "edited_sha256", "print", "edited_print",
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )
