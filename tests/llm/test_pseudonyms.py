"""Tests that pseudonyms are valid, consistent, one-to-one and reversible. All names and numbers are synthetic."""

import ipaddress
import re
from datetime import date, timedelta
from itertools import product

from pyspark.sql import functions as F

from gridmarket.llm.feistel import FeistelCipher
from gridmarket.llm.pseudonyms import pseudonymize
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, documents, random_text
from tests.support import physical_plan

KEY = "a made-up key"
PII_VALUES = {
    "email": ["ann.lee+7@mail.example.org", "Ann.Lee+7@Mail.Example.ORG"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": [
        "+1 (212) 555-0142",
        "212-555-0142",
        "+12125550142",
        "+1 (012) 155-0142",
        "+44 20 7946 0958",
    ],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1800/01/01", "2199-12-31"],
}
INVALID_PII_TEXT = (
    "4111111111111112, GB83WEST12345698765432, 666-12-3456, 123-00-4567, 112-555-0142, 256.1.1.1, 1.2.3.4.5, "
    "1985-02-29, 31.04.2000, 13/13/2000, version 2.0, 12345, a@b, 41111111111111110000"
)


def get_pseudonyms(spark, values, key=KEY):
    rows = (
        pseudonymize(documents(spark, list(enumerate(values))), key)
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(values, (row.text for row in rows), strict=True))


def shape(text):
    return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", text)))


def bare(text):
    return re.sub(r"\W", "", text).lower()


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    values = [value for group in PII_VALUES.values() for value in group]
    pseudonyms = get_pseudonyms(spark, values)
    other_key_pseudonyms = get_pseudonyms(spark, values, "another")
    assert all(shape(pseudonyms[value]) == shape(value) for value in values)
    assert all(
        len({value, pseudonyms[value], other_key_pseudonyms[value]}) == 3
        for value in values
    )

    emails, ibans, cards, ssns, phones, ip_addresses, dates = (
        [pseudonyms[value] for value in group] for group in PII_VALUES.values()
    )
    assert emails[0] == emails[1].lower() and emails[0].endswith(".org")
    assert bare(ibans[0]) == bare(ibans[1])
    assert (
        int("".join(str(int(char, 36)) for char in ibans[0][4:] + ibans[0][:4])) % 97
        == 1
    )
    assert len({bare(card) for card in cards[:3]}) == 1
    for card in map(bare, cards):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + pos % 2), 10))
                for pos, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in ssns
    )
    assert len({bare(phone)[-10:] for phone in phones[:3]}) == 1 and phones[
        4
    ].startswith("+44 ")
    assert all(ipaddress.ip_address(address) for address in ip_addresses)
    parsed_date = date.fromisoformat(dates[0])
    assert dates[1:3] == [f"{parsed_date:%d.%m.%Y}", f"{parsed_date:%m/%d/%Y}"]


def test_pseudonymize_changes_only_pii_spans_and_is_reversible(spark):
    labelled_values = [
        (kind, value) for kind, values in PII_VALUES.items() for value in values
    ]
    mixed_text = (
        "😀 "
        + ". And ".join(value for _, value in labelled_values)
        + f". {INVALID_PII_TEXT}"
    )
    adjacent_pii = "+1 (212) 555-0142 4111111111111111 192.0.2.17 a.1@b.example.org 4111111111111111"
    many_dates = " ".join(
        str(date(1990, 1, 1) + timedelta(days=n)) for n in range(5000)
    )
    rows = [
        (1, mixed_text),
        (2, INVALID_PII_TEXT),
        (3, adjacent_pii),
        (4, many_dates),
        (5, f"{random_text(5, 200_000)} {'7' * 50_000} 192.0.2.17"),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    result = pseudonymize(docs, KEY)
    rows_by_id = {row.doc_id: row for row in result.collect()}

    assert [
        (span.kind, mixed_text[span.start : span.end]) for span in rows_by_id[1].spans
    ] == labelled_values
    assert [len(rows_by_id[n].spans) for n in range(2, 6)] == [0, 5, 5000, 1]
    assert len(set(rows_by_id[4].text.split())) == 5000
    for doc_id, text in rows:
        span_positions = {
            pos
            for span in rows_by_id[doc_id].spans
            for pos in range(span.start, span.end)
        }
        assert {
            pos
            for pos, (a, b) in enumerate(
                zip(text, rows_by_id[doc_id].text, strict=True)
            )
            if a != b
        } <= span_positions
    assert to_sorted_tuples(
        result.filter(F.size("spans") == 0).select("doc_id", "text")
    ) == to_sorted_tuples([(2, INVALID_PII_TEXT), *EDGE_CASE_ROWS])
    assert to_sorted_tuples(
        pseudonymize(result, KEY, inverse=True).drop("spans")
    ) == to_sorted_tuples(docs.drop("spans"))
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))


def test_feistel_cipher_permutes_entire_domain(spark):
    domain = [
        list(symbols)
        for symbols in product(range(7), range(1), range(10), range(3), range(2))
    ]
    df = spark.createDataFrame(
        [(symbols,) for symbols in domain], "symbols array<long>"
    )
    permuted = FeistelCipher(KEY).permute(
        df.symbols, F.lit([7, 1, 10, 3, 2]), F.lit("")
    )
    outputs = [row[0] for row in df.select(permuted).collect()]
    assert sorted(outputs) == domain
    assert sum(a == b for a, b in zip(domain, outputs, strict=True)) < 8


def test_handles_empty_input(spark):
    assert pseudonymize(documents(spark, []), KEY).collect() == []
