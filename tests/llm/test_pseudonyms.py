"""Format-preserving pseudonyms. All numbers, addresses and secrets are made up for the tests."""

import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    uses_python_udf,
    read_column_by_id,
    with_conflicting_columns,
)
from tillbook.llm.feistel import Feistel
from tillbook.llm.pseudonyms import pseudonymize
from tillbook.llm.queries import (
    SECRET_CONF_KEY,
    get_pseudonym_secret,
    pseudonymized_texts,
)
from tillbook.runtime import create_small_dataframe

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "192.0.2.77": "ip_address",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "29.02.1984": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "Zoé.Doe-7@mail.example.com": "email",
    "zoé.doe-7@MAIL.example.com": "email",
}


def collect_pseudonymized_texts(spark, texts, secret="made up"):
    texts_by_id = collect_by_id(
        pseudonymize(make_docs_df(spark, list(texts)), secret), "text"
    )
    return [texts_by_id[n] for n in range(len(texts_by_id))]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def normalize_text(text):
    return re.sub(r"\W", "", text).lower()


def passes_luhn_check(digits):
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_SAMPLES, collect_pseudonymized_texts(spark, PII_SAMPLES)))


def test_replaces_values_and_preserves_format(pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )


def test_pseudonyms_pass_format_validation(pseudonyms):
    for old, new in pseudonyms.items():
        if PII_SAMPLES[old] == "card":
            assert passes_luhn_check(normalize_text(new)) and new[0] == old[0]
        if PII_SAMPLES[old] == "iban":
            assert (
                int("".join(str(int(c, 36)) for c in normalize_text(new[4:] + new[:4])))
                % 97
                == 1
            )
    assert max(map(int, pseudonyms["192.0.2.77"].split("."))) <= 255


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    lookup = pseudonyms.get
    assert normalize_text(lookup("4111 1111 1111 1111")) == lookup("4111111111111111")
    assert normalize_text(lookup("GB82 WEST 1234 5698 7654 32")) == normalize_text(
        lookup("GB82WEST12345698765432")
    )
    assert normalize_text(lookup("+1 (202) 555-0143")) == "1" + normalize_text(
        lookup("202.555.0143")
    )
    assert (
        lookup("Zoé.Doe-7@mail.example.com").lower()
        == lookup("zoé.doe-7@MAIL.example.com").lower()
    )
    day = date.fromisoformat(lookup("1984-02-29"))
    assert (lookup("02/29/1984"), lookup("29.02.1984")) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_detects_adjacent_and_embedded_pii(spark, pseudonyms):
    texts = [
        separator.join(PII_SAMPLES) + "." for separator in (" ", "!! ", ",", "\n日本")
    ]
    actual = collect_by_id(
        pseudonymize(make_docs_df(spark, texts), "made up"), "text", "pseudonyms"
    )
    for doc_id, separator in enumerate((" ", "!! ", ",")):
        assert actual[doc_id][0] == separator.join(pseudonyms.values()) + "."
    for _, replacements in actual.values():
        assert [replacement["kind"] for replacement in replacements] == list(
            PII_SAMPLES.values()
        )


def test_detects_pii_adjacent_to_other_numbers(spark):
    card = "4111 1111 1111 1111"
    other_card = "5500 0000 0000 0004"
    iban = "BE68 5390 0754 7034"
    alphanumeric_iban = "MT84 MALT 0110 0001 2345 MTLC AST0 01S"
    rows = [
        ["2024", card, "0427"],
        ["5555", card],
        ["7777", "5555", card, "1234"],
        [card, other_card, card],
        [card, "1984-02-29"],
        [card, "2024.ann@example.com"],
        [iban, "2024"],
        [iban, "BANK", "12"],
        [iban, card],
        [alphanumeric_iban, "EUR"],
        ["+44 20 7946 0958", "123-45-6789"],
        ["+44 20 7946 0958", "29.02.1984"],
        ["+44 20 7946 0958", "192.0.2.77"],
    ]
    parts = sorted({part for row in rows for part in row})
    actual = collect_pseudonymized_texts(spark, [*parts, *map(" ".join, rows)])
    output_by_part = dict(zip(parts, actual))
    assert all((output_by_part[part] != part) == (len(part) > 4) for part in parts)
    assert actual[len(parts) :] == [
        " ".join(map(output_by_part.get, row)) for row in rows
    ]


def test_replaces_every_card_digit_group_regardless_of_surrounding_numbers(spark):
    groups = "4929 1234 5678 9015".split()
    assert passes_luhn_check("".join(groups))
    texts = [
        " ".join([str(3000 + 7 * n), *groups, str(9999 - 3 * n)]) for n in range(200)
    ]
    for text in collect_pseudonymized_texts(spark, texts):
        assert not any(old == new for old, new in zip(groups, text.split()[1:]))


def test_detects_card_after_long_list_of_years(spark, pseudonyms):
    years = " ".join(str(1900 + n % 200) for n in range(50_000))
    card = "4111 1111 1111 1111"
    (text,) = collect_pseudonymized_texts(
        spark, [f"{card} 0000 0000 0000 {years} {card}"]
    )
    assert text.startswith(pseudonyms[card]) and text.endswith(
        f"{years} {pseudonyms[card]}"
    )


def test_different_secrets_produce_different_pseudonyms(spark, pseudonyms):
    assert not set(
        collect_pseudonymized_texts(spark, PII_SAMPLES, "also made up")
    ) & set(pseudonyms.values())


def test_warns_when_using_public_default_secret(spark, recwarn):
    session = spark.newSession()
    session.conf.set(SECRET_CONF_KEY, "made up")
    assert get_pseudonym_secret(session) == "made up" and not recwarn
    with pytest.warns(UserWarning, match=SECRET_CONF_KEY):
        get_pseudonym_secret(spark)


def test_invalid_values_and_texts_without_pii_are_unchanged(spark):
    texts = [
        "4111111111111112 GB83WEST12345698765432 666-45-6789 123-00-6789 900-45-6789",
        "256.1.1.1 1.2.3.4.5 1983-02-29 13/13/2020 1899-01-01 v1.2.3.4 0.4111111111111111",
        "Version 2.0, page 12 of 300, @handle, a@b, 12345678901234567890123",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_pseudonymized_texts(spark, texts) == texts


@pytest.mark.parametrize("radices", [(7,), (10, 10), (3, 26, 2), (2, 2, 2, 2, 5)])
def test_feistel_network_is_bijective(spark, radices):
    domain = list(product(*map(range, radices)))
    digits_df = create_small_dataframe(
        spark, [[list(digits)] for digits in domain], "digits array<int>"
    )
    permuted = Feistel.derive("made up", "test").digits(
        F.col("digits"), F.lit(list(radices))
    )
    assert (
        sorted(digits for (digits,) in collect_rows(digits_df.select(permuted)))
        == domain
    )


def test_distinct_values_get_distinct_pseudonyms(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73_049, 37), 73_048)
    ]
    ssns = [f"{area:03d}-01-0001" for area in range(1, 900) if area != 666]
    ip_addresses = [f"10.0.{n}.{255 - n}" for n in range(256)]
    actual = collect_pseudonymized_texts(spark, days + ssns + ip_addresses)
    assert len(set(actual)) == len(actual)
    assert all(
        1900 <= datetime.fromisoformat(day).year <= 2099 for day in actual[: len(days)]
    )
    ssn_pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    assert all(
        re.fullmatch(ssn_pattern, ssn) for ssn in actual[len(days) : -len(ip_addresses)]
    )


def test_replaces_pii_at_end_of_long_text(spark, pseudonyms):
    filler = "word 7 " * 100_000 + "9" * 50_000 + " " + "a" * 50_000 + " "
    assert collect_pseudonymized_texts(spark, [filler + "123-45-6789"]) == [
        filler + pseudonyms["123-45-6789"]
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, pseudonyms
):
    docs = with_conflicting_columns(
        make_docs_df(spark, ["192.0.2.77"] * 3, [1, 1, None])
    )
    result = pseudonymize(docs, "made up")
    assert (
        collect_rows(result, "text", "kept")
        == [(pseudonyms["192.0.2.77"], "extra")] * 3
    )
    assert not uses_python_udf(result)
    assert pseudonymize(make_docs_df(spark, []), "made up").count() == 0


def test_replaces_only_selected_pii_types(spark, pseudonyms):
    result = pseudonymize(
        make_docs_df(spark, ["1984-02-29T10:00 123-45-6789"]), "made up", ["date"]
    )
    assert result.first().text == pseudonyms["1984-02-29"] + "T10:00 123-45-6789"
    with pytest.raises(ValueError):
        pseudonymize(make_docs_df(spark, []), "made up", ["names"])


def test_query_replaces_all_pii_in_corpus(spark, medium_data):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    actual = collect_by_id(
        pseudonymized_texts(spark, medium_data), "text", "n_replaced"
    )
    for doc_id, original_text in read_column_by_id(
        medium_data, "documents", "text"
    ).items():
        text, n_replaced = actual[doc_id]
        values = pii_pattern.findall(original_text)
        non_card_numbers = [
            value
            for value in values
            if value.isdigit() and not passes_luhn_check(value)
        ]
        assert n_replaced == len(values) - len(non_card_numbers)
        assert [value for value in values if value in text] == non_card_numbers
        assert pii_pattern.sub("", text) == pii_pattern.sub("", original_text)
