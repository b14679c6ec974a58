"""Tests for format-preserving pseudonymisation. All numbers, addresses and keys are synthetic."""

import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from groundsill.llm.pseudonyms import feistel_permute, pseudonymise
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

SECRET_KEY = "a key for tests"

# Each entry lists formatting variants of a single value.
PII_VALUES = [
    ("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
    ("card", ["378282246310005", "3782 822463 10005"]),
    ("iban", ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]),
    ("ssn", ["123-45-6789"]),
    ("ip", ["192.0.2.17"]),
    (
        "phone",
        ["+1 (202) 555-0143", "+12025550143", "1-202-555-0143", "+1 202 555 0143"],
    ),
    ("phone", ["(202) 555-0143", "202.555.0143"]),
    ("phone", ["+44 20 7946 0958", "+442079460958"]),
    ("email", ["rené.doe+7@mail7.example.com", "René.DOE+7@mail7.example.com"]),
]
DATE_FORMATS = {
    "2021-03-05": "%Y-%m-%d",
    "2021/03/05": "%Y/%m/%d",
    "05.03.2021": "%d.%m.%Y",
    "5.3.2021": "%d.%m.%Y",
    "03/05/2021": "%m/%d/%Y",
    "March 5, 2021": "%B %d, %Y",
    "5 Mar 2021": "%d %b %Y",
}
NON_PII_TEXT = (
    "4111111111111112, 0.4111111111111111, x4111111111111111, GB83WEST12345698765432, 666-45-6789, 123-00-6789,"
    " 256.1.1.1, 1.2.3.4.5, Version 2.0., 2021-02-30, 1850-01-01, 13/13/2020, +49 123, @home, 12345"
)


def pseudonymise_texts(spark, texts, key=SECRET_KEY, **options):
    return pseudonymise(make_documents_df(spark, texts), key, **options).collect()


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def is_valid(kind, value):
    normalised = re.sub(r"\W", "", value)
    if kind == "card":
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(normalised[::-1])
            )
            % 10
            == 0
        )
    if kind == "iban":
        return (
            int(
                "".join(
                    str(int(character, 36))
                    for character in normalised[4:] + normalised[:4]
                )
            )
            % 97
            == 1
        )
    return kind != "ip" or all(int(octet) <= 255 for octet in value.split("."))


def test_pseudonyms_are_format_preserving_valid_and_consistent_across_variants(spark):
    rows = pseudonymise_texts(
        spark, [f"See {'!! and '.join(variants)}." for _, variants in PII_VALUES]
    )
    for (kind, variants), row in zip(PII_VALUES, rows):
        pseudonyms = [entry.pseudonym for entry in row.pseudonyms]
        assert row.text == f"See {'!! and '.join(pseudonyms)}." and {
            entry.kind for entry in row.pseudonyms
        } == {kind}
        assert list(map(shape, pseudonyms)) == list(map(shape, variants)) and not set(
            pseudonyms
        ) & set(variants)
        assert len(
            {re.sub(r"\W", "", value).lower() for value in pseudonyms}
        ) == 1 and is_valid(kind, pseudonyms[0])
    assert rows[5].pseudonyms[0].pseudonym == f"+1 {rows[6].pseudonyms[0].pseudonym}"
    assert rows[0].text.startswith("See 4") and rows[7].text.startswith("See +44")


def test_dates_are_pseudonymised_consistently_across_formats(spark):
    *rows, timestamp_row, day_first_row = pseudonymise_texts(
        spark, [*DATE_FORMATS, "2021-03-05T10:00:00Z", "25/12/2020 2020-12-25"]
    )
    [new_date] = {
        datetime.strptime(row.text, fmt).date()
        for row, fmt in zip(rows, DATE_FORMATS.values())
    }
    assert (
        new_date != date(2021, 3, 5) and timestamp_row.text == f"{new_date}T10:00:00Z"
    )
    assert datetime.strptime(
        day_first_row.text[:10], "%d/%m/%Y"
    ) == datetime.fromisoformat(day_first_row.text[11:])


def test_feistel_network_is_permutation_without_fixed_points(spark):
    domain = list(product(range(10), range(7), range(12)))
    rows = [(list(zip(values, (10, 7, 12))),) for values in domain]
    df = spark.createDataFrame(rows, "x array<struct<value:int, radix:int>>")
    permuted = df.select(
        *(feistel_permute(col("x"), lit(key)) for key in "ab")
    ).collect()
    assert sorted(tuple(row[0]) for row in permuted) == domain
    assert all(tuple(row[0]) != values for row, values in zip(permuted, domain))
    assert sum(row[0] == row[1] for row in permuted) < 10
    assert (
        sum(row[0][1] == values[1] for row, values in zip(permuted, domain))
        < len(domain) / 5
    )


def test_reverse_restores_texts_only_with_correct_key(spark):
    dates = " ".join(
        str(date(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73_049, 499), 73_048]
    )
    ssns_and_ips = " ".join(
        f"{area:03}-01-9999 {area % 256}.0.10.255" for area in range(655, 675)
    )
    texts = [
        " ".join(variants[0] for _, variants in PII_VALUES),
        dates,
        ssns_and_ips,
        "4111111111111111 4012888888881881",
    ]
    pseudonymised = [row.text for row in pseudonymise_texts(spark, texts)]
    assert all(
        old != new
        for old, new in zip(dates.split(), pseudonymised[1].split(), strict=True)
    )
    assert [
        row.text for row in pseudonymise_texts(spark, pseudonymised, reverse=True)
    ] == texts
    assert not {
        row.text
        for row in pseudonymise_texts(spark, pseudonymised, key="another", reverse=True)
    } & set(texts)


def test_edge_cases_and_invalid_values_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        NON_PII_TEXT,
        NON_PII_TEXT,
        "1" * 100_000,
        "1." * 50_000,
        "a." * 20_000 + "@",
    ]
    df = make_documents_df(spark, texts).withColumns(
        {"pseudonyms": lit(1), "match": lit(2)}
    )
    result_df = pseudonymise(df, SECRET_KEY)
    assert result_df.select("text", "pseudonyms", "match").collect() == [
        (text, [], 2) for text in texts
    ]
    assert result_df.limit(0).count() == 0
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_replaces_every_match_in_long_text(spark):
    parts = [generate_text(100, seed) for seed in range(2_000)]
    [row] = pseudonymise_texts(spark, [" 192.0.2.17 ".join(parts)])
    assert len(
        row.pseudonyms
    ) == 1_999 and row.text == f" {row.pseudonyms[0].pseudonym} ".join(parts)


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymise_texts(spark, [], key="")


def test_detects_grouped_ibans_and_cards_next_to_other_numbers(spark):
    cases = {
        "ES91 2100 0418 4502 0005 1332": "pay {} 100 EUR",
        "BE68 5390 0754 7034": "{} 2024",
        "AT61 1904 3002 3457 3201": "{} 7 times",
        "4111 1111 1111 1111": "since 2024 {} 123",
        "5555-5555-5555-4444": "1999-{}",
    }
    rows = pseudonymise_texts(
        spark, [*cases, *(template.format(value) for value, template in cases.items())]
    )
    for (value, template), standalone, embedded in zip(
        cases.items(), rows, rows[len(cases) :]
    ):
        assert standalone.text != value and embedded.text == template.format(
            standalone.text
        )
