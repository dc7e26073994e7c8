"""Surrogates preserve entity type, format, gender and script, and never collide. All PII here is synthetic."""

import ipaddress
import re
import unicodedata
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketbars.llm import queries
from marketbars.llm.person_names import GIVEN_NAMES, learn_given_names, build_name_pools
from marketbars.llm.pii import (
    _DomainPosition,
    replace_personal_data,
    generate_surrogate,
)
from marketbars.llm.pii_entities import detect_entities, iban_remainder, luhn_sum
from marketbars.llm.texts import apply_edits
from tests.llm.support import collect_by_doc_id, make_corpus

POOLS = build_name_pools()


def disguise(text, key=b"made up"):
    return apply_edits(
        text,
        (
            (entity.start, entity.end, generate_surrogate(key, entity, {})[0])
            for entity in detect_entities(text, POOLS)
        ),
    )


def shape(text):
    return [
        (unicodedata.category(c), unicodedata.name(c).split()[0]) if c.isalnum() else c
        for c in text
    ]


def test_detects_each_entity_type_and_preserves_format():
    samples = {
        "email": [
            "J.Doe+1@mail.example.com",
            "перо@пример.рф",
            "山田@example.jp",
            "é.9@example.fr",
        ],
        "phone": [
            "+1 (714) 555-0100",
            "714.555.0100",
            "+49 30 1234567",
            "415 555 0134",
            "020 7946 0958",
        ],
        "card": ["4111 1111 1111 1111", "0595765450607129", "3782-822463-10005"],
        "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
        "ipv4": ["192.0.2.55"],
        "ipv6": ["2001:db8::ff00:42"],
        "ssn": ["123-45-6789"],
        "street_address": [
            "12B Old Quill Road",
            "7, rue de l'Encrier",
            "Federstraße 104",
            "Calle del Tintero, 9",
        ],
    }
    for kind, value in (
        (kind, value) for kind, examples in samples.items() for value in examples
    ):
        assert [entity[:3] for entity in detect_entities(f"at: {value}.", POOLS)] == [
            (4, 4 + len(value), kind)
        ]
        assert disguise(value) != value != disguise(value, b"other") != disguise(value)
        assert shape(disguise(value)) == shape(value)
    assert [luhn_sum(disguise(card)) for card in samples["card"]] == list(
        map(luhn_sum, samples["card"])
    )
    assert [iban_remainder(disguise(account)) for account in samples["iban"]] == [1, 1]
    assert [
        ipaddress.ip_address(disguise(samples[kind][0])).version
        for kind in ("ipv4", "ipv6")
    ] == [4, 6]


def test_detects_email_in_text_without_spaces():
    assert [
        entity[:2] for entity in detect_entities("请联系ann@example.com获取", POOLS)
    ] == [(3, 18)]


def test_long_email_is_fully_replaced():
    email = f"quill.brown.{'x' * 100_000}{'7' * 100}@example.com"
    assert [entity[:2] for entity in detect_entities(email, POOLS)] == [(0, len(email))]
    assert not re.search("quill|brown|x{40}|7{40}", disguise(email)) and len(
        disguise(email)
    ) == len(email)


def test_street_address_surrogate_keeps_street_type_and_has_valid_house_number():
    surrogates = [disguise(f"{number} Mary Quill Street") for number in range(1, 200)]
    assert all(
        re.fullmatch(r"[1-9]\d* \w{4} \w{5} Street", surrogate)
        for surrogate in surrogates
    )
    assert len(set(surrogates)) == len(surrogates) and "Mary Quill" not in "".join(
        surrogates
    )
    first, _, second = disguise(f"Federweg 3{' and' * 100} Federweg 3").partition(
        " and" * 100 + " "
    )
    assert first == second != "Federweg 3" and "weg " in first
    assert (
        detect_entities(
            "In 2008 Quill Street fell by 1.5 Long Road; the Federweg is 3 km, 20 Streets on",
            POOLS,
        )
        == []
    )


def test_ignores_non_pii_numbers_and_capitalized_words():
    text = "On 2024-01-02 at 12:30:45 v1.2.3.4.5, 999.1.1.1, 0.1234567890123456, a::b, MIT License. Anna. Then Ana Ana"
    assert (
        detect_entities(text, POOLS)
        == detect_entities("100 415 555 0134 200, 0.25 020 7946", POOLS)
        == []
    )


def test_mentions_of_same_entity_get_consistent_surrogates():
    text = "+1 (714) 555-0100 / 714-555-0100 / Ann@Example.com / ann@example.com"
    intl_phone, local_phone, mixed_case_email, lowercase_email = disguise(text).split(
        " / "
    )
    assert (
        re.sub(r"\D", "", intl_phone)[1:] == local_phone.replace("-", "")
        and mixed_case_email.lower() == lowercase_email != mixed_case_email
    )
    words = disguise(
        "Mary Quill met Mr Stone ; Mary left , QUILL too , and Stone stayed"
    ).split()
    assert (words[6], words[9], words[13]) == (words[0], words[1].upper(), words[4])
    assert not {"Mary", "Quill", "Stone"} & set(words)
    for name, email in (
        ("John Smith", "john.smith@example.com"),
        ("Иван Петров", "иван.петров@пример.рф"),
    ):
        assert disguise(email).startswith(
            disguise(name).lower().replace(" ", ".") + "@"
        )


def test_detects_unlisted_names_from_context():
    texts = [
        "[Thandiwe] [Mokoena] and [Yusuf] [Demirci] met [Siobhan] [O'Rourke] in Cape Town.",
        "Mrs [Ingeborg] [Haugland] will chair the Finance Committee; [Haugland] joined in May.",
        "From: [Tomasz] [Wieczorek]\nTo: [Nkechi] [Obi]\nSubject: Quarterly Numbers",
        "Dear [Leocadia], the parcel has left New York. Kind regards,\n[Fenwick] [Ashdown]",
        '"Prices will fall," [Hiroto] [Nakashima] said on Monday Morning Live.',
        "Dr. [Anselm] van der [Meulen] examined the patient, [Dolores] [Quintanilla], aged 54.",
        "Written by [Marisol] [Etxeberria]. Photo by [Kwabena] [Asante].",
        "My name is [Jarek] [Lindqvist] and I use Visual Studio.",
        "Please ask [Wanjiru] [Kamau] for the Golden Gate tickets.",
        "[Oluwaseun] [Adeyemi], who runs the bakery, thanked the Red Cross.",
        "Prof. [Ottilie] K. [Brandstetter]-[Voss] teaches Machine Learning.",
        "The witness, [Caspian] [Thorne], 41, left early.",
        "According to [Zsofia] [Halasz], the European Commission replied.",
        "Ms [Brannagh], Palo Alto, and the Chief Executive Officer said no.",
        "The prize went to [Radomir] [Vukovic] last year.",
    ]
    expected, detected = set(), set()
    for i, text in enumerate(texts):
        unannotated = re.sub(r"[][]", "", text)
        expected |= {(i, word) for word in re.findall(r"\[(.*?)]", text)}
        detected |= {
            (i, unannotated[entity.start : entity.end])
            for entity in detect_entities(unannotated, POOLS)
        }
    assert not any(word in POOLS for _, word in expected)
    assert detected <= expected and len(detected) >= 0.9 * len(expected)


def test_given_names_learned_from_titles_preserve_gender_across_documents(spark):
    people = ["Mrs Philippa Brown", "See Philippa Brown.", "Herr Baldur Stein"]
    docs = make_corpus(spark, [*people, "Miss Another Chance", "Another Day. " * 200])
    learned_names = learn_given_names(docs)
    assert {
        pool: names.removeprefix(GIVEN_NAMES[pool])
        for pool, names in learned_names.items()
        if "latin" in pool
    } == {
        "latin female": " Philippa",
        "latin male": " Baldur",
    }
    titled, untitled, male, *_ = (
        text.rstrip(".").split()[1:]
        for text in collect_by_doc_id(replace_personal_data(docs, "k"), "text")
    )
    assert (
        titled == untitled
        and titled[1] != "Brown"
        and titled[0] in GIVEN_NAMES["latin female"].split()
    )
    assert male[0] in GIVEN_NAMES["latin male"].split()


def test_name_surrogates_preserve_gender_and_script():
    people = {
        "latin male": "John Quill",
        "cyrillic female": "Ольга Петрова",
        "greek male": "Νίκος Παπαδάκης",
    }
    for pool, name in people.items():
        given_name, surname = disguise(name).split()
        assert given_name in GIVEN_NAMES[pool].split() and shape(surname) == shape(
            name.split()[1]
        )
        assert given_name not in name and surname not in name
    assert disguise("Ольга Петрова").endswith("ова")


def test_all_values_of_a_format_get_distinct_surrogates():
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    surrogates = list(map(disguise, addresses))
    assert sorted(surrogates) == addresses and not any(
        a == b for a, b in zip(addresses, surrogates)
    )


@given(st.text(st.characters(categories=["L", "N", "M"]), min_size=1))
def test_unicode_email_surrogate_preserves_length(local_part):
    assert len(disguise(f"{local_part}@example.com")) == len(local_part) + 12


def assign_surrogates_sequentially(values, key):
    """Map each value in one domain to the next position, or to the lowest free one if the next holds a real value."""
    positions = [
        _DomainPosition(sha256(key.encode()).digest(), detect_entities(value, POOLS)[0])
        for value in values
    ]
    occupied = {position.seat for position in positions}
    domain_size = positions[0].size
    free = (
        index
        for index in range(domain_size)
        if index not in occupied and (index - 1) % domain_size not in occupied
    )
    offsets = {
        index: next(free) - index if (index + 1) % domain_size in occupied else 1
        for index in sorted(occupied)
    }
    return [position.surrogate(offsets[position.seat]) for position in positions]


@pytest.mark.parametrize("every", [25, 2])
def test_surrogates_are_unique_and_avoid_real_values_when_domain_has_capacity(
    spark, every
):
    originals = [".".join(f"{number:04}") for number in range(0, 10_000, every)]
    texts = [f"{address} and {originals[0]}" for address in originals]
    pairs = [
        text.split(" and ")
        for text in collect_by_doc_id(
            replace_personal_data(make_corpus(spark, texts), "made up"), "text"
        )
    ]
    surrogates = {first for first, _ in pairs}
    assert len(surrogates) == len(originals) and surrogates.isdisjoint(originals)
    assert {second for _, second in pairs} == {pairs[0][0]}
    assert [first for first, _ in pairs] == assign_surrogates_sequentially(
        originals, "made up"
    )


def test_exhausted_domain_keeps_surrogates_unique_and_flags_real_values(spark):
    names = GIVEN_NAMES["greek female"].split()[:6]
    replaced = replace_personal_data(
        make_corpus(spark, [f"{name} Quill" for name in names]), "made up"
    )
    surrogates = [text.split()[0] for text in collect_by_doc_id(replaced, "text")]
    assert len(set(surrogates)) == 6 and not any(
        a == b for a, b in zip(names, surrogates)
    )
    collision_flags = collect_by_doc_id(replaced, "entities[0].real_elsewhere")
    assert (
        collision_flags == [surrogate in names for surrogate in surrogates]
        and collision_flags.count(False) == 2
    )


def test_job_replaces_all_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+|\b\d{16}\b"
    )
    before = collect_by_doc_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    )
    after = collect_by_doc_id(queries.pii_surrogates(spark, data_dir), "text")
    originals, surrogates = (
        {value for text in texts for value in pii_pattern.findall(text)}
        for texts in (before, after)
    )
    assert len(originals) == len(surrogates) > 20 and originals.isdisjoint(surrogates)
    assert [pii_pattern.sub("", text) for text in before] == [
        pii_pattern.sub("", text) for text in after
    ]
