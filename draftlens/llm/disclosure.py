"""Find personal data, and the terms that give it away, and take both out of texts.

Four kinds of personal data are found by pattern: e-mail addresses, IPv4
addresses, payment card numbers (checked by their Luhn digit) and phone
numbers. Removing them is not enough where other words say the same: a rare
name that stands in the same texts as an address reveals the address.

How much a term reveals is estimated from whole texts. A protected value seen in
a share p of all texts carries -log2(p) bits. A term seen in the same texts
carries their pointwise mutual information, log2(p(value, term) / (p(value) p(term))).
Where this reaches ``disclosure`` of the value's bits, and the texts with both
show the term in at least ``min_contexts`` different contexts, the term discloses
the value. A context is the words around the term where a text first has it, so
copies of one passage are one context. Every occurrence of a disclosing term is
a span, in all texts, as it also gives the value away where that is not named.

Everything is built-in Spark functions. A pattern's matches come from
``regexp_extract_all``; the text between them, from ``split``, gives positions
as running sums.

Defined results: a NULL text is empty. Positions are code points, the end
exclusive. Words inside e-mail addresses are not terms. Rows of equal doc_id and
text have the same spans; with a protected value they count as one text, in a
term's share of the corpus each counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens import workspace

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "term"]
"""Span kinds, in the order in which spans of equal start are listed."""

_NEAR = 8
"""Words on each side of a term that make up its context."""
_TERM = r"(?<!\p{L})\p{L}{3,}+"


def _valid(kind: Column, value: Column) -> Column:
    """Whether a pattern's match is personal data of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
    small = F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    return (
        F.when(kind == 0, True)
        .when(kind == 1, small)
        .when(kind == 2, F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .otherwise(F.length(digits).between(9, 15))
    )


def document_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))


def protected_values(docs: DataFrame) -> DataFrame:
    """``doc_key, kind, start, end, value``: every valid match; ``kind`` is an index into ``KINDS``."""
    text = F.coalesce("text", F.lit(""))
    # A pattern can only match where these characters are; most texts lack them.
    possible = [F.contains(text, F.lit("@")), text.rlike(r"[0-9]\.[0-9]"), text.rlike("[0-9]"), F.contains(text, F.lit("+"))]
    found = []
    for kind, (pattern, may) in enumerate(zip((EMAIL, IP, CARD, PHONE), possible, strict=True)):
        found.append(F.when(may, F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
            F.split(text, pattern, -1).alias("between"),
        )))
    per_kind = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc_key"), F.explode(F.array(*found)).alias("f")).where(
        F.size("f.values") > 0
    )
    each = F.zip_with("f.values", "f.between", lambda value, between: F.struct(
        value.alias("value"), F.length(between).alias("gap")
    ))
    matches = per_kind.select("doc_key", "f.kind", F.posexplode(each).alias("i", "m")).select(
        "doc_key", "kind", "i", "m.*"
    ).dropDuplicates(["doc_key", "kind", "i"])
    so_far = Window.partitionBy("doc_key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)
    placed = matches.withColumn("end", end).where("value is not null")
    return placed.where(_valid(F.col("kind"), F.col("value"))).select(
        "doc_key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value"
    )


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_key, words``: the lower-cased words of each text that may be terms, in order."""
    text = F.coalesce("text", F.lit(""))
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, "@")).otherwise(text)
    words = F.transform(F.regexp_extract_all(outside, F.lit(_TERM), F.lit(0)), lambda w: F.lower(w))
    return docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc_key"), words.alias("words"))


def disclosing_terms(docs: DataFrame, values: DataFrame, disclosure: float, min_contexts: int) -> DataFrame:
    """``term``: the terms that reveal at least a share ``disclosure`` of some protected value's information."""
    entities = values.select("doc_key", F.xxhash64("kind", "value").alias("entity")).distinct()
    with_entity = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") >= min_contexts)
    entities = workspace.materialize(entities.join(with_entity, "entity"), "protected-entities")
    words = words_of(docs)
    around = F.transform("words", lambda w, i: F.struct(
        w.alias("term"), i.alias("place"), F.xxhash64(F.slice("words", F.greatest(i + 1 - _NEAR, F.lit(1)), 2 * _NEAR + 1)).alias("context")
    ))
    seen = (
        words.join(entities.select("doc_key").distinct(), "doc_key", "left_semi").select("doc_key", F.inline(around))
        .groupBy("doc_key", "term").agg(F.min(F.struct("place", "context"))["context"].alias("context"))
    )
    together = seen.join(entities, "doc_key").groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count(F.lit(1)).alias("both"), F.first("with_entity").alias("with_entity")
    ).where(F.col("contexts") >= min_contexts)
    together = workspace.materialize(together, "disclosure-pairs")
    terms = words.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    n = docs.count()
    information = F.log2(n / F.col("with_entity"))
    revealed = F.log2(n * F.col("both") / (F.col("with_entity") * F.col("with_term")))
    return together.join(terms, "term").where((information > 0) & (revealed >= disclosure * information)).select("term").distinct()


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_key, start, end`` of every occurrence of ``terms``."""
    held = words_of(docs).select("doc_key", F.explode(F.array_distinct("words")).alias("term")).join(terms, "term")
    held = workspace.materialize(held.groupBy("doc_key").agg(F.collect_set("term").alias("terms")), "texts-with-terms")
    text = F.coalesce("text", F.lit(""))
    each = F.zip_with(
        F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), F.split(text, _TERM, -1),
        lambda word, between: F.struct(word.alias("word"), F.length(between).alias("gap")),
    )
    keyed = docs.withColumn("doc_key", document_key(F.col("doc_id"), F.col("text")))
    words = keyed.join(held, "doc_key").select("doc_key", "terms", F.posexplode(each).alias("i", "w")).select(
        "doc_key", "i", "w.gap", F.length("w.word").alias("size"), F.array_contains("terms", F.lower("w.word")).alias("hit")
    ).dropDuplicates(["doc_key", "i"])
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(Window.partitionBy("doc_key").orderBy("i"))
    return words.withColumn("end", end).where("hit").select("doc_key", (F.col("end") - F.col("size")).alias("start"), "end")


def find_spans(docs: DataFrame, disclosure: float = 0.8, min_contexts: int = 3) -> DataFrame:
    """``doc_key, kind, start, end`` of all personal data and of the terms that disclose it."""
    values = workspace.materialize(protected_values(docs), "protected-values")
    terms = workspace.materialize(disclosing_terms(docs, values, disclosure, min_contexts), "disclosing-terms")
    spans = values.select("doc_key", "kind", "start", "end").unionByName(
        occurrences(docs, terms).withColumn("kind", F.lit(KINDS.index("term")))
    )
    # A term inside an e-mail address is part of that span.
    earlier = Window.partitionBy("doc_key").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    is_term = F.col("kind") == KINDS.index("term")
    covered = F.coalesce(F.max(F.when(~is_term, F.col("end"))).over(earlier), F.lit(0))
    return spans.withColumn("covered", covered).where(~is_term | (F.col("start") >= F.col("covered"))).drop("covered")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, an array of ``start, kind, end`` in order; empty where there are none."""
    per_doc = spans.groupBy("doc_key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    keyed = docs.withColumn("doc_key", document_key(F.col("doc_id"), F.col("text")))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return keyed.join(per_doc, "doc_key", "left").withColumn("spans", F.coalesce("spans", none)).drop("doc_key")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind, as in ``[email]``, and disclosing terms removed.

    Spans that overlap are replaced once, under the first one's kind.
    """
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))
    names = F.array(*[F.lit("" if k == "term" else f"[{k}]") for k in KINDS])
    done = F.aggregate(spans, state, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"), acc["done"].alias("done")
    )).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(
            acc["done"],
            F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
            F.element_at(names, s["kind"] + 1),
        ).alias("done"),
    )))
    return F.concat(done["done"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(parts, ",")
