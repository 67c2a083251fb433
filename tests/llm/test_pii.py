"""Tests for PII pseudonymization. All personal data and credentials here are synthetic."""

import random
import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import read_column_by_id, documents, edge_case_rows
from tests.support import collect_rows
from varloom.llm import jobs
from varloom.llm.feistel import Feistel
from varloom.llm.pii import pseudonymize

PII_VALUES = [
    ("email", "Jane.Doe+7@mail.example.org"),
    ("email", "éêß.34@mail7.example.com"),
    ("phone", "+1 (017) 555-7713"),
    ("phone", "017-555-7713"),
    ("phone", "+44 20 7946 0958"),
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111111"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "219-09-9999"),
    ("ipv4", "192.0.2.14"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("date", "February 29, 1984"),
]


def pseudonymize_texts(spark, texts, key=b"key"):
    rows = collect_rows(pseudonymize(documents(spark, enumerate(texts)), key))
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    pseudonym_by_value = {}
    for (kind, value), row in zip(
        PII_VALUES,
        pseudonymize_texts(
            spark, [f"Née: {value}, then ({value})." for _, value in PII_VALUES]
        ),
    ):
        (pseudonym,) = {row.text[span["start"] : span["end"]] for span in row.pii_spans}
        assert (
            row.text == f"Née: {pseudonym}, then ({pseudonym})."
            and [span["kind"] for span in row.pii_spans] == [kind] * 2
        )
        pseudonym_by_value[value] = pseudonym
    return pseudonym_by_value


@given(st.integers(2, 150), st.binary(min_size=1, max_size=8))
def test_cipher_round_trips_and_successor_permutes_without_fixed_points(size, key):
    cipher = Feistel(key, "tweak", size)
    assert [cipher.decrypt(cipher.encrypt(value)) for value in range(size)] == list(
        range(size)
    )
    successors = [cipher.successor(value) for value in range(size)]
    assert sorted(successors) == list(range(size)) and all(
        new != old for old, new in enumerate(successors)
    )


def test_pseudonyms_differ_from_input_and_preserve_format(pseudonyms):
    def get_format_mask(value):
        return [
            "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
            for c in value
        ]

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and (
            get_format_mask(pseudonym) == get_format_mask(value)
            or value.startswith("February")
        )


def test_pseudonyms_are_valid(pseudonyms):
    card_digits = [int(c) for c in pseudonyms["4111111111111111"]]
    assert (
        sum(card_digits[1::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert max(map(int, pseudonyms["192.0.2.14"].split("."))) < 256
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    date_formats["February 29, 1984"] = "%B %d, %Y"
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (017) 555-7713"]) == "1" + pseudonyms[
        "017-555-7713"
    ].replace("-", "")


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    other_key_rows = pseudonymize_texts(spark, pseudonyms, b"another key")
    assert not {row.text for row in other_key_rows} & set(pseudonyms.values())


def test_replaces_only_secret_value(spark):
    (row,) = pseudonymize_texts(spark, ['api_key = "0123456789abcdef0123"'])
    assert (
        re.fullmatch(r'api_key = "\d{10}[a-f]{6}\d{4}"', row.text)
        and "0123456789" not in row.text
    )


def test_replaces_pii_regardless_of_adjacent_text(spark):
    values = [value for _, value in PII_VALUES] + [
        "BE68 5390 0754 7034",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ]
    contexts = [
        "order 2024",
        "100 EUR",
        "7",
        "1234 5678",
        "ABCD",
        "DE00",
        "2023-02-29",
        "+9",
        "300.1.2.3",
    ]
    cases = [
        (f"{before} {value} {after}", value)
        for before, value, after in product(contexts, values, contexts)
    ]
    rows = pseudonymize_texts(spark, [text for text, _ in cases])
    assert not [row.text for row, (_, value) in zip(rows, cases) if value in row.text]


def test_replaces_all_luhn_valid_card_substrings(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"{rng.randrange(10_000):04}" for _ in range(30)) for _ in range(100)
    ]
    for text, row in zip(texts, pseudonymize_texts(spark, texts)):
        for start in range(0, len(text) - 18, 5):
            card_digits = [int(c) for c in text[start : start + 19] if c != " "]
            is_valid = (
                sum(card_digits[1::2])
                + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
            ) % 10 == 0
            assert not is_valid or text[start : start + 19] not in row.text


def test_replaces_long_and_letters_only_secrets(spark):
    secrets = {
        "token=": "aB3x" * 150,
        "api_key: '": "z9" * 50_000,
        "password: ": "correcthorsebattery",
    }
    *rows, prose_row = pseudonymize_texts(
        spark, [*map("".join, secrets.items()), "the key: understanding"]
    )
    for row, (prefix, secret) in zip(rows, secrets.items()):
        assert row.pii_spans == [
            {"kind": "secret", "start": len(prefix), "end": len(prefix + secret)}
        ]
        assert secret[:12] not in row.text and secret[-12:] not in row.text
    assert not prose_row.pii_spans


def test_date_mapping_is_one_to_one_in_every_format(spark):
    days = [datetime(1950, 1, 1) + timedelta(n) for n in range(8000)]
    date_formats = [
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%m.%d.%Y",
        "%d-%m-%Y",
        "%Y-%m-%d",
        "%d %B %Y",
    ]
    texts = ["; ".join(f"{day:{fmt}}" for day in days) for fmt in date_formats]
    for fmt, row in zip(date_formats, pseudonymize_texts(spark, texts)):
        assert len(
            {datetime.strptime(value, fmt) for value in row.text.split("; ")}
        ) == len(days)


def test_invalid_values_and_edge_case_texts_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "2023-02-29",
        "300.1.2.3",
        "1.2.3.4.5",
        "666-12-3456",
        "DE00370400440532013000",
    ]
    texts = [
        *invalid,
        "version 4.0 @ 3.14159265358979",
        "1" * 100_000,
        "a@" * 50_000,
        *dict(edge_case_rows()).values(),
    ]
    assert [(row.text, row.pii_spans) for row in pseudonymize_texts(spark, texts)] == [
        (text or "", []) for text in texts
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, "a@example.org")] * 2).withColumns(
        {"pii_spans": lit(1), "kind": lit("mine")}
    )
    first, second = collect_rows(pseudonymize(docs, b"key"))
    assert (
        first == second
        and list(first) == docs.columns
        and first.kind == "mine"
        and len(first.pii_spans) == 1
    )
    assert not collect_rows(pseudonymize(docs.limit(0), b"key"))


def test_job_replaces_all_addresses_phone_numbers_and_secrets(spark, corpus):
    pii_pattern = re.compile(
        r"(?i)\d+@\w+\.example\.com|\(\d+\) 555-\d+|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}"
    )
    input_pii = {
        doc_id: pii_pattern.findall(text or "")
        for doc_id, text in read_column_by_id(corpus, "documents", "text").items()
    }
    output_texts = {
        row.doc_id: row.text
        for row in collect_rows(jobs.pseudonymize_documents(spark, corpus, b"key"))
    }
    assert any(input_pii.values())
    assert not [
        value
        for doc_id, values in input_pii.items()
        for value in values
        if value in output_texts[doc_id]
    ]


def test_job_requires_key_and_reads_it_from_session_config(spark, corpus):
    with pytest.raises(ValueError, match=jobs.PSEUDONYM_SECRET):
        jobs.pseudonymize_documents(spark, corpus)
    spark.conf.set(jobs.PSEUDONYM_SECRET, "key")
    try:
        assert jobs.get_pseudonym_key(spark) == b"key"
    finally:
        spark.conf.unset(jobs.PSEUDONYM_SECRET)
