"""Tests for PII detection and pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrail.llm import queries
from snaptrail.llm.person_names import FEMALE, GENDER_BY_NAME, GIVEN_ENDINGS, MALE
from snaptrail.llm.pii import replace_personal_data
from snaptrail.llm.pii_detection import find_mentions, iban_remainder
from snaptrail.llm.surrogates import (
    generate_surrogate,
    build_entity,
    passes_luhn,
    format_surrogate,
)
from tests.llm.corpora import (
    collect_column,
    make_documents_df,
    generate_text,
    read_rows,
)

KEY = b"made-up test key"


def collect_surrogates(spark, texts, key=KEY):
    rows = (
        replace_personal_data(make_documents_df(spark, texts), key)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [row.text[span.start : span.end] for span in row.surrogates] for row in rows
    ]


def to_character_pattern(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def gender(name, script="LATIN"):
    inferred_genders = (
        candidate
        for candidate in (FEMALE, MALE)
        if name.lower().endswith(GIVEN_ENDINGS[script][candidate])
    )
    return GENDER_BY_NAME.get(name.lower()) or next(inferred_genders)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "write to ...Ann.Lee+x@mail.example.org.",
            [("email", "Ann.Lee+x@mail.example.org")],
        ),
        ("éça.12@mail7.example.com###", [("email", "éça.12@mail7.example.com")]),
        (
            "+1 (555) 010-4477 192.0.2.17.",
            [("phone", "(555) 010-4477"), ("ipv4", "192.0.2.17")],
        ),
        (
            "call +44 20 7946 0958 or +15550104477",
            [("phone", "20 7946 0958"), ("phone", "5550104477")],
        ),
        (
            "4111111111111111 4000-0000-0000-0002!!",
            [("card", "4111111111111111"), ("card", "4000-0000-0000-0002")],
        ),
        (
            "ssn 078-05-1120, host 2001:db8::8a2e:7334",
            [("ssn", "078-05-1120"), ("ipv6", "2001:db8::8a2e:7334")],
        ),
        (
            "to DE89 3704 0044 0532 0130 00 today",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            'TOKEN = "00FF00FF00" api_key: abc123def456',
            [("secret", "00FF00FF00"), ("secret", "abc123def456")],
        ),
        (
            "Dr. Quill met Mary Ames",
            [("family_name", "Quill"), ("given_name", "Mary"), ("family_name", "Ames")],
        ),
        (
            "version 1.2.3.4.5, CC BY 4.0, 2024-03-05 12:30:45, 3.14159265358979312, 999.1.1.1",
            [],
        ),
        (
            "Password: required. Mary had a lamb. The General Public License. Anna Anna Anna",
            [],
        ),
    ],
)
def test_find_mentions_returns_expected_kinds_and_spans(text, expected):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ] == expected


FRAGMENTS = "Mr. |Anna |Ольга |Пе|трова|İß|ΟΣ|O'|X|a|é|漢|@|.|com|-|+|1|42|555| |(|)|:|token=|\"|\0".split(
    "|"
)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.integers(0, 12)
)
def test_mentions_are_ordered_non_overlapping_and_replaceable(text, attempt):
    prev_end = 0
    for mention in find_mentions(text):
        assert prev_end <= mention.start < mention.end <= len(text)
        prev_end = mention.end
        mention_text = text[mention.start : mention.end]
        entity = build_entity(mention, mention_text, KEY)
        assert format_surrogate(
            mention.kind,
            mention_text,
            generate_surrogate(entity.tag, entity.form, attempt),
        )


def test_surrogates_preserve_format_script_and_checksum_validity(spark):
    values = [
        "Bob.7@mail.example.org",
        "(555) 010-4477",
        "192.0.2.17",
        "078-05-1120",
        "4111 1111 1111 1111",
    ]
    values += ["4111111111111112", "DE89 3704 0044 0532 0130 00"]
    surrogates = [
        surrogate
        for (surrogate,) in collect_surrogates(
            spark, [*values, "иван@почта.рф", 'token = "0a1b2c3d4e5f"']
        )
    ]
    assert list(map(to_character_pattern, surrogates[:7])) == list(
        map(to_character_pattern, values)
    ) and not set(surrogates) & set(values)
    assert (
        passes_luhn(surrogates[4].replace(" ", ""))
        and not passes_luhn(surrogates[5])
        and iban_remainder(surrogates[6]) == 1
    )
    assert re.fullmatch(r"[Ѐ-ѿ]{4}@[Ѐ-ѿ]{5}\.рф", surrogates[7]) and re.fullmatch(
        "[0-9a-f]{12}", surrogates[8]
    )


def test_entity_gets_same_surrogate_across_formats_and_documents(spark):
    texts = [
        "+1 (555) 010-4477 kim@example.org",
        "555.010.4477 KIM@EXAMPLE.ORG jo@example.org",
    ]
    first, second = collect_surrogates(spark, texts)
    assert (
        re.sub(r"\D", "", first[0]) == re.sub(r"\D", "", second[0])
        and first[1].upper() == second[1]
    )
    assert second[2].partition("@")[2] == first[1].partition("@")[2] != "example.org"


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Ames wed John Ames. Later MARY left, and Ames stayed.",
        "Ольга Петрова и Иван Петров",
    ]
    latin, cyrillic = collect_column(
        replace_personal_data(make_documents_df(spark, texts), KEY), "text"
    )
    latin_pattern = r"(\w+) (\w+) wed (\w+) \2\. Later (\w+) left, and \2 stayed\."
    female_name, family_name, male_name, uppercase_name = re.fullmatch(
        latin_pattern, latin
    ).groups()
    assert (gender(female_name), gender(male_name), female_name.upper()) == (
        FEMALE,
        MALE,
        uppercase_name,
    )
    assert not {female_name, family_name, male_name} & {"Mary", "Ames", "John"}
    female_name, stem, male_name = re.fullmatch(
        r"([А-Я][а-я]+) ([А-Я][а-я]+)ова и ([А-Я][а-я]+) \2ов", cyrillic
    ).groups()
    assert (gender(female_name, "CYRILLIC"), gender(male_name, "CYRILLIC")) == (
        FEMALE,
        MALE,
    ) and stem != "Петр"


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark, either_path):
    values = [f"{digit}@example.org" for digit in range(10)]
    values += [f"10.1.{a}.{b}" for a in range(1, 10) for b in range(1, 10)]
    surrogates = [
        surrogate for (surrogate,) in collect_surrogates(spark, values + values)
    ]
    assert surrogates[: len(values)] == surrogates[len(values) :]
    assert len(set(surrogates)) == len(values) and not set(surrogates) & set(values)


def test_surrogates_depend_on_key_but_not_row_order(spark):
    texts = [f"from 192.0.2.{octet}" for octet in range(40)]
    assert (
        collect_surrogates(spark, texts)
        == collect_surrogates(spark, texts[::-1])[::-1]
        != collect_surrogates(spark, texts, b"another key")
    )
    with pytest.raises(ValueError):
        replace_personal_data(make_documents_df(spark, texts), b"")


def test_handles_pii_free_null_and_very_long_texts(spark):
    texts = [
        None,
        "",
        generate_text(1, 50),
        "a" * 300_000 + " @ 1 " + "9" * 300_000,
        f"{generate_text(2, 100_000)} kim@example.org",
    ]
    actual = collect_column(
        replace_personal_data(make_documents_df(spark, texts), KEY), "text"
    )
    assert (
        actual[:4] == texts[:4]
        and actual[4][:-15] == texts[4][:-15]
        and "kim@" not in actual[4]
    )


def test_no_original_pii_remains_in_sample_corpus(spark, sample_corpus):
    pii_pattern = re.compile(
        r"(?i)\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|[0-9a-f]{40}"
    )
    original_texts = dict(read_rows(sample_corpus, "documents", "doc_id", "text"))
    original_pii = {
        value for text in original_texts.values() for value in pii_pattern.findall(text)
    }
    for row in queries.pseudonymized_documents(spark, sample_corpus).collect():
        assert (
            len(pii_pattern.findall(row.text))
            == len(pii_pattern.findall(original_texts[row.doc_id]))
            == row.n_replaced
        )
        assert original_pii and original_pii.isdisjoint(pii_pattern.findall(row.text))
