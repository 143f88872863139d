"""Tests for format-preserving pseudonymisation. All numbers, addresses and credentials are synthetic."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from startgate.llm import feistel, queries
from startgate.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    uses_python_worker,
    read_sample_rows,
)

SECRET_KEY = "test key"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "social_security_number": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "ip_address": ["192.0.2.17", "255.100.10.0"],
    "phone": [
        "+1 (555) 555-0142",
        "555-555-0142",
        "(555) 555-0142",
        "+44 20 7946 0958",
        "+4930901820",
    ],
    "email": [
        "jo.doe7@mail.example.com",
        "JO.DOE7@MAIL.EXAMPLE.COM",
        "éçà.9@example.org",
    ],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "February 29, 2024",
        "29 February 2024",
        "1900-01-01",
        "2099-12-31",
    ],
    "secret": [
        'token = "0123456789abcdef0123456789abcdef"',
        "API_KEY: Made-Up_0123456789XYZ",
    ],
}
NON_PII_VALUES = [
    "4111111111111112",
    "1700000000004",
    "x4111111111111111",
    "0.4111111111111111",
    "DE89370400440532013001",
    "000-12-3456",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "version 4.0.",
    "+1 23",
    "a@b",
    "2023-02-29",
    "31.04.2020",
    "February 30, 2020",
    "00/10/2020",
    "1850-01-01",
    "2020-13-01",
    "99.99.2020",
    "commit 0123456789abcdef0123456789abcdef",
    "key: just-a-rather-long-phrase 1",
    "9" * 100_000,
    "a." * 50_000 + "@",
]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value):
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in value
    )


def pseudonymise_texts(spark, texts, key=SECRET_KEY, **options):
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(pseudonymise_text(col("text"), key, **options))
        .collect()
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    outputs = iter(
        pseudonymise_texts(
            spark,
            [
                f"See ({value}), 3 times."
                for values in PII_VALUES.values()
                for value in values
            ],
        )
    )
    return {
        pii_type: [
            re.fullmatch(r"See \((.*)\), 3 times\.", next(outputs))[1] for _ in values
        ]
        for pii_type, values in PII_VALUES.items()
    }


def test_feistel_network_is_keyed_permutation(spark):
    symbols = array(col("id") % 3, floor(col("id") / 3) % 10, floor(col("id") / 30))
    radices = lit([3, 10, 7])
    permuted_a, permuted_b = (
        feistel.permute(symbols, radices, lit(key)) for key in "ab"
    )
    rows = (
        spark.range(210)
        .select(
            symbols,
            permuted_a,
            permuted_b,
            feistel.permute(permuted_a, radices, lit("a"), True),
        )
        .collect()
    )
    plaintext, ciphertext_a, ciphertext_b, decrypted = zip(*rows)
    assert (
        sorted(ciphertext_a) == sorted(ciphertext_b) == sorted(plaintext)
        and decrypted == plaintext
    )
    assert (
        sum(a == b or a == c for a, b, c in zip(ciphertext_a, ciphertext_b, plaintext))
        < 12
    )


def test_changes_every_value_and_preserves_format(pseudonyms):
    for pii_type, values in PII_VALUES.items():
        for value, pseudonym in zip(values, pseudonyms[pii_type]):
            assert pseudonym != value
            assert shape(pseudonym) == shape(value) or "February" in value


def test_pseudonyms_are_valid(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"]))
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(map(ipaddress.ip_address, pseudonyms["ip_address"]))
    assert re.fullmatch(r'token = "[0-9a-f]{32}"', pseudonyms["secret"][0])
    assert pseudonyms["email"][0].endswith("@mail.example.com") and pseudonyms["phone"][
        3
    ].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for pii_type, n_variants, n_digits in (
        ("card", 3, 16),
        ("iban", 2, 20),
        ("phone", 3, 10),
    ):
        assert (
            len(
                {
                    re.sub(r"\D", "", value)[-n_digits:]
                    for value in pseudonyms[pii_type][:n_variants]
                }
            )
            == 1
        )
    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1]
    formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    assert len(set(map(datetime.strptime, pseudonyms["date"], formats))) == 1


def test_long_text_round_trips_only_with_correct_key(spark):
    text = "filler " * 200_000 + " ".join(
        value for values in PII_VALUES.values() for value in values
    )
    (pseudonymised,) = pseudonymise_texts(spark, [text])
    assert not [
        value
        for values in PII_VALUES.values()
        for value in values
        if value in pseudonymised
    ]
    assert pseudonymise_texts(spark, [pseudonymised], inverse=True) == [text]
    assert pseudonymise_texts(spark, [pseudonymised], "another key", inverse=True) != [
        text
    ]


def test_non_pii_values_and_edge_cases_are_unchanged(spark):
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(NON_PII_VALUES + EDGE_CASE_TEXTS),
            (0, NON_PII_VALUES[0]),
            (None, None),
        ],
    )
    result_df = pseudonymise(docs_df, SECRET_KEY)
    assert result_df.collect() == docs_df.collect()
    assert not uses_python_worker(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert pseudonymise(make_documents_df(spark, []), SECRET_KEY, ["card"]).isEmpty()


def test_replaces_only_pii_in_sample_data(spark, medium_data):
    pii_pattern = r'[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|(?<=")\w{40}(?=")|\b\d{16}\b'
    rows_by_id = {
        row.doc_id: row
        for row in queries.pseudonymised_documents(spark, medium_data).collect()
    }
    for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text"):
        values = [
            value
            for value in re.findall(pii_pattern, text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not [value for value in values if value in rows_by_id[doc_id].text]
        assert rows_by_id[doc_id].changed == bool(values) and shape(
            rows_by_id[doc_id].text
        ) == shape(text)
