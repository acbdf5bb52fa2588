"""Redacting personal data, and the terms that would give it away. Built-in functions only.

Following Sánchez and Batet (2016), a term discloses as much of an entity as their pointwise mutual
information makes up of the entity's information content:

    disclosure = log(p(entity | term) / p(entity)) / -log(p(entity))

Here p(entity) is the share of all term occurrences in the corpus that stand near a mention of the
entity, and p(entity | term) is that share among the occurrences of one term. Disclosure is 0 for a
term that says nothing about the entity, and 1 for a term that is found nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_key, text, texts_with_findings
from tillhouse.llm.personal_data import PII_TYPES, mentions
from tillhouse.llm.spans import (
    slice_fixed_width,
    encode_fixed_width,
    let,
    matches,
    replace,
)
from tillhouse.llm.steps import materialise
from tillhouse.operators.joins import lookup

_TERM = r"[\p{L}\p{M}]+"
_BETWEEN_TERMS = r"[^\p{L}\p{M}]+"
# Revealing terms are looked up for every word of the corpus, which is worth a larger broadcast
# than most joins. A table of them that is bigger than this is joined by a shuffle.
_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class DisclosureLimits:
    """How much a term may reveal.

    From ``generalise`` on, a term is replaced by the kind of thing that it points to, in documents
    that mention the entity. From ``remove`` on it is an identifier in its own right, and is removed
    wherever it occurs. A term is near a mention if it lies within ``reach`` characters.

    Every term near an entity is scored. One seen in fewer than ``min_contexts`` different
    surroundings may be there by chance, so it counts as found elsewhere in those that it lacks.
    Copies of a surrounding count once.
    """

    generalise: float = 0.9
    remove: float = 0.99
    reach: int = 100
    min_contexts: int = 3


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Each ``doc_id`` with its sanitised ``text`` and the ``spans`` that were taken out of it.

    A span has ``start``, ``end`` (in code points of the original) and ``kind``. First come the
    kinds of ``personal_data.KINDS``, which leave ``[email]`` and the like. Then comes the kind
    ``term``, which leaves ``[email-related]`` or nothing. A null text is an empty one.
    """
    terms = materialise(find_revealing_terms(docs, limits))
    used = docs.select(doc_key(), text()).select(
        "doc", F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
    )
    risks = F.collect_set(F.struct("term", "disclosure", "kind", "entity")).alias(
        "risks"
    )
    risky = lookup(used, terms, "term", "inner", broadcast_bytes=_BROADCAST_BYTES)
    rows = texts_with_findings(docs, materialise(risky.groupBy("doc").agg(risks)))
    rows = rows.withColumn("text", F.make_valid_utf8("text"))
    rows = rows.withColumn(
        "edits", let(mentions(F.col("text")), lambda own: _redaction_spans(own, limits))
    )
    return rows.select(
        "doc.doc_id",
        replace(F.col("text"), F.col("edits"), lambda edit, _: edit["filler"]).alias(
            "text"
        ),
        F.transform("edits", lambda edit: edit.dropFields("filler")).alias("spans"),
    )


def find_revealing_terms(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """``term``, ``entity``, ``kind`` and ``disclosure`` of all pairs that exceed a limit.

    Terms are runs of letters outside personal data, in lower case. Surroundings that recur around
    an entity count once, for the entity as well as for their terms.
    """
    pairs = materialise(
        _count_contexts(docs, limits.reach)
        .withColumn("term", F.explode(F.array_distinct("terms")))
        .withColumn(
            "times", F.size("terms") - F.size(F.array_remove("terms", F.col("term")))
        )
        .groupBy("entity", "kind", "term")
        .agg(
            F.count("*").alias("contexts"),
            F.sum("times").alias("together"),
            F.sum(F.col("times") * F.col("copies")).alias("with_copies"),
        )
    )
    all_terms = docs.select(F.explode(_extract_terms(text())).alias("term"))
    vocabulary = materialise(
        all_terms.groupBy("term").agg(F.count("*").alias("occurrences"))
    )
    total = vocabulary.agg(F.sum("occurrences")).first()[0] or 0

    near = pairs.groupBy("entity").agg(F.sum("together").alias("near"))
    counted = lookup(lookup(pairs, near, "entity"), vocabulary, "term", "inner")
    elsewhere = F.greatest(F.col("occurrences") - F.col("with_copies"), F.lit(0))
    lacking = F.greatest(limits.min_contexts - F.col("contexts"), F.lit(0))
    assumed_elsewhere = lacking * (F.col("together") / F.col("contexts"))
    given_term = F.col("together") / (F.col("together") + elsewhere + assumed_elsewhere)
    # Surroundings can overlap, so the share is kept below 1, where the entity would be no secret.
    prior = F.col("near") / (F.greatest("near", F.lit(total)) + 1)
    disclosure = F.log(given_term / prior) / -F.log(prior)
    scored = counted.select(
        "term", "entity", "kind", F.round(disclosure, 9).alias("disclosure")
    )
    return scored.filter(F.col("disclosure") >= min(limits.generalise, limits.remove))


def _extract_terms(original: Column) -> Column:
    """All terms of a text. Of the kinds of personal data, only e-mail addresses have letters."""
    without = F.regexp_replace(original, PII_TYPES["email"].pattern, " ")
    outside = F.when(original.contains("@"), without).otherwise(original)
    return F.regexp_extract_all(F.lower(outside), F.lit(_TERM), 0)


def _count_contexts(docs: DataFrame, reach: int) -> DataFrame:
    """Each different sequence of ``terms`` around an ``entity``, with its number of ``copies``."""
    blanked = replace(
        F.col("text"), F.col("mentions"), lambda _, size: F.repeat(F.lit(" "), size)
    )
    margin = F.lit(" " * (reach + 1))
    return (
        docs.select(F.make_valid_utf8(text()).alias("text"))
        .select("text", F.explode(F.array(mentions(F.col("text")))).alias("mentions"))
        .filter(F.size("mentions") > 0)
        .select(
            encode_fixed_width(F.concat(margin, blanked, margin)).alias("padded"),
            "mentions",
        )
        .select(
            F.inline(
                F.transform(
                    "mentions", lambda mention: _with_context_terms(mention, reach)
                )
            )
        )
        .groupBy("entity", "kind", "terms")
        .agg(F.count("*").alias("copies"))
    )


def _with_context_terms(mention: Column, reach: int) -> Column:
    # One character more is taken on either side; whatever touches it is not wholly within reach.
    around = slice_fixed_width(
        F.col("padded"), mention["start"], mention["end"] + 2 * (reach + 1)
    )
    pieces = F.split(F.lower(around), _BETWEEN_TERMS)
    terms = let(pieces, lambda own: F.slice(own, 2, F.size(own) - 2))
    return mention.withField("terms", terms)


def _redaction_spans(own: Column, limits: DisclosureLimits) -> Column:
    """The spans to take out of a row's ``text``, given its mentions and its ``risks``."""

    def edit(span: Column, kind: Column, filler: Column) -> Column:
        fields = {
            "start": span["start"],
            "end": span["end"],
            "kind": kind,
            "filler": filler,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def identifies(risk: Column) -> Column:
        return risk["disclosure"] >= limits.remove

    def applying(entities: Column) -> Column:
        return F.filter(
            "risks", lambda r: identifies(r) | F.array_contains(entities, r["entity"])
        )

    def term_edits(risks: Column, terms: Column) -> Column:
        def filler(risk: Column) -> Column:
            general = F.concat(F.lit("["), risk["kind"], F.lit("-related]"))
            return F.when(identifies(risk), "").otherwise(general)

        def judged(span: Column) -> Column:
            risk = F.get(
                risks, (F.array_position(terms, F.lower(span["value"])) - 1).cast("int")
            )
            return edit(span, F.lit("term"), let(risk, filler))

        spans = F.transform(matches(F.col("text"), _TERM), judged)
        found = F.filter(spans, lambda span: span["filler"].isNotNull())
        return F.when(F.size(risks) > 0, found).otherwise(F.array())

    # In descending order, the first risk of each term is its gravest.
    gravest_first = F.sort_array(let(own["entity"], applying), asc=False)
    return F.concat(
        F.transform(
            own,
            lambda m: edit(m, m["kind"], F.concat(F.lit("["), m["kind"], F.lit("]"))),
        ),
        let(
            gravest_first, lambda risks: let(risks["term"], partial(term_edits, risks))
        ),
    )
