"""Test PII detection against reference regexes and disclosure scores against worked examples.

All names, addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import math
import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import documents, random_text, read_rows
from tests.support.compare import assert_rows_equal
from tillhouse.llm.queries import personal_data_spans
from tillhouse.llm.sanitising import DisclosureLimits, find_revealing_terms, sanitise


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def base_spans(text: str | None) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in REFERENCE_PII_TYPES.items()
        if text and (pii_type != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_query_matches_brute_force(spark, corpus_dir, built_ins_only):
    expected = []
    for doc_id, text in read_rows(corpus_dir):
        spans = base_spans(text)
        counts = [
            sum(span[2] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_TYPES
        ]
        serialised = ",".join(
            f"{pii_type}:{start}:{end}" for start, end, pii_type in spans
        )
        expected.append(
            (doc_id, *counts, sha256(serialised.encode()).hexdigest(), serialised)
        )
    actual = personal_data_spans(spark, corpus_dir).collect()
    assert_rows_equal(
        [(*row[:6], re.sub(",?term:.*", "", row.spans)) for row in actual], expected
    )


def test_spans_match_brute_force_on_fuzzed_input(spark):
    fragments = ["a@b.c", "_d@e.f", "1.2.3.4", "256", "0007"]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199"]
    fragments += [*"@.+- 09é😀\n\ufeff", "99999999999"]
    rng = Random(10)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(500)
    ]
    actual = sanitise(
        documents(spark, rows), DisclosureLimits(min_contexts=10**9)
    ).collect()
    assert {row.doc_id: row.spans for row in actual} == {
        n: base_spans(text) for n, text in rows
    }


def test_redaction_handles_overlapping_spans_long_tokens_and_many_matches(spark):
    cases = {
        "😀 ann@10.0.0.1\ufeff, or +4111111111111111 or +1 555 0100 199.": (
            "😀 [email]\ufeff, or +[card] or [phone]."
        ),
        "7" * 200_000 + ".1 @": "7" * 200_000 + ".1 @",
        "x@" + "a." * 50_000 + "b": "[email]",
        "é 10.0.0.1 " * 5_000: "é [ip] " * 5_000,
    }
    result_df = sanitise(
        documents(spark, enumerate(cases)), DisclosureLimits(min_contexts=10**9)
    )
    assert_rows_equal(result_df.select("doc_id", "text"), enumerate(cases.values()))


def test_terms_are_generalised_or_removed_by_disclosure_score(spark):
    rng, email = Random(11), "zq@example.org"
    texts = [
        f"{random_text(rng, 1)} the Zorquist of Elmwick {email}" for _ in range(40)
    ]
    texts += [
        "ask ZORQUIST",
        *["copied by cy@example.org"] * 9,
        *["Elmwick is a town"] * 10,
    ]
    texts += [f"the {random_text(rng, 20)} of" for _ in range(200)]
    docs = documents(spark, enumerate(texts))

    prior = 40 * 5 / (40 * 5 + 2 + 9 * 2 + 10 * 4 + 200 * 22 + 1)
    disclosure_scores = dict(
        find_revealing_terms(docs).select("term", "disclosure").collect()
    )
    occurrences = {"zorquist": 41, "elmwick": 50}
    expected = {
        t: math.log(40 / n / prior) / -math.log(prior) for t, n in occurrences.items()
    }
    assert disclosure_scores == pytest.approx(expected)

    actual = sorted(sanitise(docs).collect())
    assert all(
        row.text.endswith(" the  of [email-related] [email]") for row in actual[:40]
    )
    assert (actual[40].text, actual[40].spans) == ("ask ", [(4, 12, "term")])
    assert {row.text for row in actual[41:50]} == {"copied by [email]"}
    assert [(row.text, row.spans) for row in actual[50:]] == [
        (text, []) for text in texts[50:]
    ]


@pytest.mark.parametrize("fillers, revealing", [(30, 1), (50, 3)])
def test_names_with_few_contexts_are_scored_conservatively(spark, fillers, revealing):
    """Two distinct contexts flag a name in either corpus; one suffices only in the larger."""
    texts = ["ask zorquist zq@example.org", "call zorquist zq@example.org"]
    texts += ["ask elmwick ew@example.org", *["call vandrel vd@example.org"] * 50]
    docs = documents(spark, enumerate(texts + ["ask or call " * 1000] * fillers))

    total = 53 * 2 + fillers * 3000 + 1
    context_counts = [("zorquist", 2), ("elmwick", 1), ("vandrel", 1)][:revealing]
    expected = {
        term: 1 - math.log(n / 3) / math.log(2 * n / total)
        for term, n in context_counts
    }
    disclosure_scores = dict(
        find_revealing_terms(docs).select("term", "disclosure").collect()
    )
    assert disclosure_scores == pytest.approx(expected)

    for row, (verb, name, _) in zip(
        sorted(sanitise(docs).collect()), map(str.split, texts)
    ):
        assert (
            row.text
            == f"{verb} {'[email-related]' if name in expected else name} [email]"
        )
