"""All addresses, numbers and names here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from scorelake.llm.privacy import find_personal_data, sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def entities(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    )


def test_detected_entities_match_validated_reference_patterns(spark):
    fragments = [
        *"@.-_+ ()\n😀é1a",
        "a@b.c",
        "10.0.0.255",
        "256",
        "0001",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    rows = collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))
    assert [
        [span[:3] for span in row.spans if span.kind != "term"] for row in rows
    ] == list(map(entities, texts))


def test_flags_terms_that_reach_disclosure_threshold(spark):
    generator, texts = TextGenerator(11), []
    for doc_id in range(300):
        user_id = doc_id % 40
        quasi_identifiers = [
            f"{prefix}{'x' * user_id}"
            for prefix in ("pet", "town", "club")
            if generator.random.random() < 0.8
        ]
        emails = [f"u{user_id}@example.org"] * (generator.random.random() < 0.85)
        texts.append(" ".join([*generator.words(5), *quasi_identifiers, *emails]))
    terms_by_doc = [set(re.findall(r"[^\W_]+", text)) for text in texts]
    doc_freqs = Counter(term for doc_terms in terms_by_doc for term in doc_terms)

    def find_disclosing_terms(text, doc_terms):
        for start, end, _ in entities(text):
            entity_docs = [
                words
                for other_text, words in zip(texts, terms_by_doc, strict=True)
                if text[start:end] in other_text
            ]
            for term in doc_terms - set(re.findall(r"\w+", text[start:end])):
                cooccurrences = sum(term in words for words in entity_docs)
                information_content = math.log(len(texts) / len(entity_docs))
                conditional_prob = (
                    cooccurrences + 0.05 * len(entity_docs) / len(texts)
                ) / (doc_freqs[term] + 0.05)
                if (
                    information_content + math.log(conditional_prob)
                    >= 0.95 * information_content
                ):
                    yield term

    rows = collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))
    flagged_terms = [
        {row.text[span.start : span.end] for span in row.spans if span.kind == "term"}
        for row in rows
    ]
    assert flagged_terms == [
        set(find_disclosing_terms(text, doc_terms))
        for text, doc_terms in zip(texts, terms_by_doc, strict=True)
    ]
    assert 50 < sum(map(bool, flagged_terms)) < 250


def test_masks_entities_and_generalises_or_removes_terms(spark):
    filler = "é" * 2500
    pii_texts = [
        f"{filler} Marzipanweg and Quokka mail Jo@example.org {i}" for i in range(3)
    ]
    clean_texts = [f"{filler} market and mail"] * 30
    overlapping_pii = "call +4222222222222 or 😀 10.1.2.3."
    rows = collect_sorted_by_id(
        sanitise(
            make_documents(spark, [*pii_texts, overlapping_pii, None, *clean_texts])
        )
    )
    assert [row.text for row in rows[2:6]] == [
        f"{filler} mar* and  mail [EMAIL] 2",
        " [PHONE][CARD]  😀 [IP].",
        None,
        clean_texts[0],
    ]


@pytest.mark.parametrize("holders", [1, 2])
def test_redacts_terms_that_only_cooccur_with_a_rare_entity(spark, holders):
    pii_texts = [
        "Quokka of Marzipanweg has mail jo@example.org",
        "Quokka has mail jo@example.org",
    ][:holders]
    clean_texts = ["the market of the town has mail"] * 30
    expected = [" of mar* has mail [EMAIL]", " has mail [EMAIL]"][:holders]
    assert [
        row.text
        for row in collect_sorted_by_id(
            sanitise(make_documents(spark, pii_texts + clean_texts))
        )
    ] == expected + clean_texts


def test_long_runs_do_not_cause_stack_overflow_or_quadratic_runtime(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
    ]
    assert [
        len(row.spans)
        for row in collect_sorted_by_id(
            find_personal_data(make_documents(spark, texts))
        )
    ] == [0, 0, 0, 1]
