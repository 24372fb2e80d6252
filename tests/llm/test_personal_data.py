"""Test rule-based PII detection against reference regexes, and bootstrapped PII extraction.

All addresses, numbers and codes in this file are synthetic.
"""

import hashlib
import random
import re

import pytest

from hourcast.frames import create_local_df
from hourcast.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_candidate_spans,
    find_rule_based_spans,
    split_adjacent_identifiers,
)
from hourcast.llm.personal_data import (
    bootstrap_extraction,
    find_personal_data,
    redact_personal_data,
)
from hourcast.llm.queries import personal_data_spans
from hourcast.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    write_corpus,
)
from tests.support import column, read_rows, to_records, setting

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_terms = [
            digit * 2 if i % 2 else digit for i, digit in enumerate(reversed(digits))
        ]
        return (
            14 <= len(digits) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind in IDENTIFIER_KINDS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


def test_rule_based_spans_are_leftmost_valid_matches():
    fragments = [
        *"@@..--+ ()_aé٣😀",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.",
        "4111111111111111",
        "+1 555 010 ",
        "4242",
    ]
    rng = random.Random(8)
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_rule_based_spans(text) == reference_spans(text), text


@pytest.mark.parametrize("unit", ["a", "7", "7.", "7 ", "a@", "+1", "a.", "(", "@a.b"])
def test_span_detection_does_not_hang_on_long_repetitive_input(unit):
    text = unit * 150_000 + "x 10.0.0.1"
    rule_based_spans = find_rule_based_spans(text)
    assert rule_based_spans[-1] == ("ip", len(text) - 8, len(text))
    assert not list(find_candidate_spans(text, rule_based_spans))


def test_report_lists_all_rule_based_spans(spark, tiny_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "😀 1.2.3.4@ex.org +4111111111111111 +378282246310005",
    ]
    texts += [row["text"] for row in read_rows(tiny_dir, "documents")]
    rows = to_records(
        personal_data_spans(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        ),
        "doc_id",
    )
    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]


SENTENCES = {
    **{f"please ring +1 555 010 00{n:02d}": "please ring <PHONE>" for n in range(12)},
    # Local numbers share a context pattern with the seeds, then provide evidence for a second pattern.
    **{f"please ring 555-01{n:02d}": "please ring <PHONE>" for n in range(6)},
    **{f"Hotline: 555 01{n:02d}": "Hotline: <PHONE>" for n in range(6)},
    "Hotline: 777-0199": "Hotline: <PHONE>",
    "overheard 777-0199": "overheard <PHONE>",
    **{f"staff badge E-{n}00{n}1": "staff badge <BADGE>" for n in range(1, 7)},
    # Insufficient evidence: a common word, a context seen only in duplicates, or a different format after a trusted context.
    **{f"ka 10.0.0.{n}": "ka <IP>" for n in range(8)},
    "ka 20240131": "ka 20240131",
    "gateway 10.9.9.9": "gateway <IP>",
    "gateway 31415926": "gateway 31415926",
    "please ring B52-bells": "please ring B52-bells",
    # Adjacent identifiers are all redacted.
    "paid +1 (555) 010-9999 5555 5555 5555 4444": "paid <PHONE> <CARD>",
    "from 10.1.1.173 4111111111111111": "from <IP> <CARD>",
}


def embed_in_prose(sentences) -> list[str]:
    texts = [
        f"{generate_prose(i, 20)} {sentence} {generate_prose(-i, 20)}"
        for i, sentence in enumerate(sentences)
    ]
    return (
        texts
        + [text for text in texts if "gateway" in text or "overheard" in text] * 9
        + [None, ""]
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, embed_in_prose(SENTENCES))


@pytest.fixture(scope="module")
def extraction(spark, docs):
    seeds = [
        {"kind": "badge", "value": value}
        for value in ("e-10011", "E20021", "E-30031", "E-40041", None)
    ]
    return bootstrap_extraction(
        docs, create_local_df(spark, seeds, {"kind": "string", "value": "string"})
    )


def test_bootstrapping_learns_patterns_from_seeds_and_redacts_unseen_identifiers(
    docs, extraction
):
    learned_patterns = {
        (row.side, row.phrase, row.form, row.kind)
        for row in extraction.patterns.collect()
    }
    assert {
        ("before", "ring", "number", "phone"),
        ("before", "hotline", "number", "phone"),
    } <= learned_patterns
    assert column(
        redact_personal_data(docs, extraction), "text", "doc_id"
    ) == embed_in_prose(SENTENCES.values())


def test_learned_identifiers_are_found_in_all_duplicates_without_broadcast(
    spark, docs, extraction
):
    with setting(spark, MAX_BROADCAST_BYTES, 0), setting(spark, MAX_GROUP_ROWS, 3):
        rows = to_records(find_personal_data(docs, extraction))
    matches = [
        (row["text"], span)
        for row in rows
        if "overheard" in (row["text"] or "")
        for span in row["spans"]
    ]
    assert len(rows) == docs.count() and len(matches) == 10
    for text, span in matches:
        assert (text[span["start"] : span["end"]], span["kind"], span["evident"]) == (
            "777-0199",
            "phone",
            False,
        )
        assert 0.7 <= span["confidence"] < 1


def test_detects_and_redacts_every_card_in_long_sequence(spark):
    card_sequences = [
        ["4111111111111111"] * 7,
        ["4111111111111111"] * 8,
        ["5555 5555 5555 4444", "378282246310005"] * 1500,
    ]
    docs = make_documents_df(
        spark, [f"paid {' '.join(cards)} today" for cards in card_sequences]
    )
    extraction = bootstrap_extraction(docs)
    for cards, row in zip(
        card_sequences,
        to_records(find_personal_data(docs, extraction), "doc_id"),
        strict=True,
    ):
        assert [
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        ] == cards
    expected = [f"paid {'<CARD> ' * len(cards)}today" for cards in card_sequences]
    assert column(redact_personal_data(docs, extraction), "text", "doc_id") == expected


def test_splitting_does_not_hang_with_many_boundaries_and_no_valid_split():
    text = "0 " * 5000 + "1"
    assert split_adjacent_identifiers(text, 0, len(text)) == []
