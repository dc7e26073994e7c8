"""Detect personal data (PII) in text and represent each entity as a sequence of replaceable symbols.

Names are detected by `person_names`, and every other mention of their words in the same text is also an entity. Words
in an e-mail address are replaced like names, so the address still matches its owner's name. Street addresses are
detected in English, French, German and Spanish formats, where a house number appears with a street type.
"""

import ipaddress
import re
import string
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

from marketbars.llm.person_names import NAME_WORD, NamePool, find_name_words

# Surname suffixes that indicate gender. Surrogates preserve them.
GENDERED_ENDINGS = "ова ева ина ская ский ов ев ин όπουλος οπούλου άκης άκη ίδης ίδου ová ska ski".split()

# Groups of interchangeable characters: digits, and letters of one script that sound similar enough to keep a word
# pronounceable. Any other letter is replaced with one from the same script and Unicode block.
CHARACTER_GROUPS = (
    string.digits,
    *("aeiou", "àáâãäåèéêëìíîïòóôõöùúûü", "bcdgkpt", "lmnr", "fhsvwz", "jqxy"),
    *("аеиоуыэюя", "бгдкпт", "лмнр", "вжзсфхцчшщ"),
    *("αεηιουω", "άέήίόύώ", "βγδκπτ", "λμνρ", "ζθξσφχψ"),
)

# In scripts written without spaces, an e-mail match must not extend over the surrounding sentence.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_LOCAL_PART_CHAR = rf"(?:[^\W{_UNSPACED_SCRIPTS}]|[.+-])"
_ENTITY_PATTERNS = {
    "email": (
        rf"(?:(?:(?<!{_LOCAL_PART_CHAR})|\G){_LOCAL_PART_CHAR}++|[{_UNSPACED_SCRIPTS}]{{1,4}})"
        r"@(?:[^\W_][\w-]{0,62}+\.){1,126}(?:[A-Za-z]{2,24}|\p{L}{2,24})"
    ),
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ipv6": r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "ipv4": r"(?<!\w|[0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
    "card": (
        r"(?<![\w+]|[0-9][.,])"
        r"(?:[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b"
    ),
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "phone": (
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|(?<![\w+])\+[1-9](?:[ .-]?\(?[0-9]\)?){7,14}(?<!\))\b"
        # Space-separated formats and national formats with a leading zero, unless part of a longer number sequence.
        r"|(?<![\w+]|[0-9][ .,-])(?:[2-9][0-9]{2} [0-9]{3} [0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
        r"|(?:0[1-9][0-9]{1,3}|\(0[1-9][0-9]{0,3}\))[ /-][0-9]{3,4}[ -]?[0-9]{3,4})\b(?![ .,-][0-9])"
    ),
}
_STRUCTURED = regex.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _ENTITY_PATTERNS.items())
)
_CHAR_CLASS_TABLE = bytes(
    ord("!" if char in "@:0123456789" else " " if char.isspace() else "x")
    for char in map(chr, range(256))
)
_MAX_SPACED_LENGTH = 64
# Words in an e-mail local part are replaced separately. If the local part is too long, all of its tokens are.
_MAX_LOCAL_PART_LENGTH = 64
_LOCAL_WORD = regex.compile(r"\p{L}{3,}")
_LOCAL_TOKEN = regex.compile(r"\p{L}{1,40}|\p{N}{1,40}")
# The `own` capture groups hold the identifying parts of an address. The street type is preserved.
_HOUSE_NUMBER = r"(?P<own>[1-9][0-9]{0,4}[A-Za-z]?)"
_STREET = r"(?P<own>\p{Lu}\p{Ll}{1,23})(?:[ -](?P<own>\p{Lu}\p{Ll}{1,23})){0,2}"
_STREET_PARTICLE = r"(?:de la |de l['’]|de los |des |del |du |de )?"
_ADDRESS_PATTERNS = (
    rf"(?<!\b[Ii]n ){_HOUSE_NUMBER} {_STREET} (?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace)",
    rf"{_HOUSE_NUMBER},? (?i:allée|avenue|boulevard|chemin|impasse|quai|rue) {_STREET_PARTICLE}{_STREET}",
    rf"(?P<own>\p{{Lu}}\p{{Ll}}{{1,23}}?)(?:allee|gasse|platz|straße|strasse|str\.|weg|[ -]Straße) {_HOUSE_NUMBER}",
    rf"(?i:avenida|calle|paseo|plaza) {_STREET_PARTICLE}{_STREET},? {_HOUSE_NUMBER}",
)
_ADDRESS = regex.compile(rf"(?<!\w|[0-9][.,])(?:{'|'.join(_ADDRESS_PATTERNS)})\b")
_MAX_ADDRESS_LENGTH = 128
_DIGIT_REGION = re.compile(rf"[1-9](?:[^1-9]{{0,{2 * _MAX_ADDRESS_LENGTH}}}+[1-9])*+")
_OCTETS = [
    tuple(map(str, numbers)) for numbers in (range(10), range(10, 100), range(100, 256))
]
_alphabets: dict[str, Sequence[str]] = {
    char: group for group in CHARACTER_GROUPS for char in group
}


class Entity(NamedTuple):
    """A mention of personal data. Mentions of the same value have equal `symbols`, regardless of case or spacing.

    Each symbol belongs to the alphabet at the same index. `render` formats replacement symbols like this mention.
    It does not change `parts`, which are nested entities with offsets relative to this entity's start.
    """

    start: int
    end: int
    kind: str
    symbols: list[str]
    alphabets: list[Sequence[str]]
    render: Callable[[list[str]], str]
    parts: Sequence["Entity"] = ()


def detect_entities(text: str, pools: Mapping[str, NamePool]) -> list[Entity]:
    """Return the non-overlapping entities in `text`, sorted by start offset."""
    structured = list(_find_structured_entities(text, pools))
    email_words = {
        text[entity.start + part.start : entity.start + part.end].lower()
        for entity in structured
        for part in entity.parts
    }
    return _merge_non_overlapping(
        _merge_non_overlapping(structured, _find_street_addresses(text)),
        _find_names(text, pools, email_words),
    )


def _merge_non_overlapping(
    accepted: list[Entity], candidates: Iterable[Entity]
) -> list[Entity]:
    """Return the `accepted` entities plus the `candidates` that overlap none of them, sorted by start offset."""
    starts = [entity.start for entity in accepted]

    def has_no_overlap(entity: Entity) -> bool:
        idx = bisect_left(starts, entity.end)
        return idx == 0 or accepted[idx - 1].end <= entity.start

    return sorted(
        [*accepted, *filter(has_no_overlap, candidates)],
        key=lambda entity: entity.start,
    )


def _find_structured_entities(
    text: str, pools: Mapping[str, NamePool]
) -> Iterator[Entity]:
    """Yield fixed-format entities. Each starts in a word with a digit, `@` or `:`, so only those words are scanned."""
    char_classes = text.encode("ascii", "replace").translate(_CHAR_CLASS_TABLE) + b" "
    cursor = 0
    while (marker_pos := char_classes.find(b"!", cursor)) >= 0:
        word_start = max(char_classes.rfind(b" ", cursor, marker_pos), cursor)
        cursor = char_classes.find(b" ", marker_pos)
        word_end = cursor
        for match in _STRUCTURED.finditer(
            text, word_start, word_end + _MAX_SPACED_LENGTH
        ):
            if match.start() >= word_end:
                break
            if entity := _parse_entity(match.lastgroup, match[0], match.start(), pools):
                cursor = max(cursor, entity.end)
                yield entity


def _parse_entity(
    kind: str, value: str, start: int, pools: Mapping[str, NamePool]
) -> Entity | None:
    """Parse a matched value into an entity, or return None if it fails validation."""
    digit_positions = [i for i, char in enumerate(value) if char in string.digits]
    match kind:
        case "email":
            local_part = value.partition("@")[0]
            words = (
                _LOCAL_TOKEN
                if len(local_part) > _MAX_LOCAL_PART_LENGTH
                else _LOCAL_WORD
            ).finditer(local_part)
            parts = [_name(word[0], word.start(), pools) for word in words]
            remaining_positions = set(range(value.rindex("."))).difference(
                *(range(part.start, part.end) for part in parts)
            )
            return _build_alphanumeric_entity(
                kind, value, start, sorted(remaining_positions)
            )._replace(parts=parts)
        case "phone":
            # The last nine digits are the same with and without a country code.
            return _build_alphanumeric_entity(
                kind, value, start, digit_positions[1:][-9:]
            )
        case "ssn":
            return _build_alphanumeric_entity(kind, value, start, digit_positions)
        case "card":
            card = _build_alphanumeric_entity(kind, value, start, digit_positions[2:-1])
            return card._replace(
                render=lambda symbols: _with_luhn_sum(
                    card.render(symbols), luhn_sum(value)
                )
            )
        case "iban" if iban_remainder(value) == 1:
            account = _build_alphanumeric_entity(
                kind, value, start, range(4, len(value))
            )
            return account._replace(
                render=lambda symbols: _with_iban_check(account.render(symbols))
            )
        case "ipv4" if _is_ip_address(value):
            octets = value.split(".")
            alphabets = [_OCTETS[len(octet) - 1] for octet in octets]
            return Entity(start, start + len(value), kind, octets, alphabets, ".".join)
        case "ipv6" if digit_positions and _is_ip_address(value):
            address = _build_alphanumeric_entity(kind, value, start, range(len(value)))
            return address._replace(
                alphabets=[
                    string.digits if s.isdigit() else "abcdef" for s in address.symbols
                ]
            )
    return None


def _find_street_addresses(text: str) -> Iterator[Entity]:
    """Yield street addresses that include a house number. Only text near digits is searched."""
    for region in _DIGIT_REGION.finditer(text):
        window = (
            max(region.start() - _MAX_ADDRESS_LENGTH, 0),
            region.end() + _MAX_ADDRESS_LENGTH,
        )
        for match in _ADDRESS.finditer(text, *window):
            positions = [
                i - match.start() for span in match.spans("own") for i in range(*span)
            ]
            address = _build_alphanumeric_entity(
                "street_address", match[0], match.start(), positions
            )
            first_digit_idx = next(
                i for i, symbol in enumerate(address.symbols) if symbol in string.digits
            )
            address.alphabets[first_digit_idx] = string.digits[1:]
            yield address


def _find_names(
    text: str, pools: Mapping[str, NamePool], email_words: set[str]
) -> Iterator[Entity]:
    name_words = find_name_words(text, pools, email_words)
    name_words |= {word.upper() for word in name_words}
    matches = NAME_WORD.finditer(text) if name_words else ()
    return (
        _name(match[0], match.start(), pools)
        for match in matches
        if match[0] in name_words
    )


def _name(word: str, start: int, pools: Mapping[str, NamePool]) -> Entity:
    if (given_name := word.title()) in pools:
        restore_case = (
            str.upper if word.isupper() else str.lower if word.islower() else str
        )
        return Entity(
            start,
            start + len(word),
            "given_name",
            [given_name],
            [pools[given_name]],
            lambda names: restore_case(names[0]),
        )
    suffix_length = max(
        (
            len(suffix)
            for suffix in GENDERED_ENDINGS
            if word[2:].lower().endswith(suffix)
        ),
        default=0,
    )
    return _build_alphanumeric_entity(
        "surname", word, start, range(len(word) - suffix_length)
    )


def _build_alphanumeric_entity(
    kind: str, value: str, start: int, positions: Sequence[int]
) -> Entity:
    """Build an entity from the letters and digits at `positions`. Rendering preserves case and all other characters."""
    positions = [i for i in positions if value[i].isalnum()]
    symbols = [_fold_case(value[i]) for i in positions]

    def render(replacements: list[str]) -> str:
        chars = list(value)
        for i, symbol, replacement in zip(positions, symbols, replacements):
            chars[i] = replacement if chars[i] == symbol else replacement.upper()
        return "".join(chars)

    return Entity(
        start,
        start + len(value),
        kind,
        symbols,
        list(map(_get_alphabet, symbols)),
        render,
    )


def _fold_case(sign: str) -> str:
    """Lowercase a character if the conversion is reversible; otherwise return it unchanged."""
    return (
        sign.lower()
        if len(sign.lower()) == 1 and sign.lower().upper() == sign
        else sign
    )


def _get_alphabet(sign: str) -> Sequence[str]:
    def get_properties(char: str) -> tuple:
        script = unicodedata.name(char, "").partition(" ")[0]
        has_uppercase = char.upper() != char and _fold_case(char.upper()) == char
        return (
            script,
            unicodedata.category(char),
            has_uppercase,
            _fold_case(char) == char,
        )

    if sign not in _alphabets:
        block = map(chr, range(ord(sign) & ~0x7F, (ord(sign) | 0x7F) + 1))
        properties = get_properties(sign)
        group = "".join(
            char
            for char in block
            if char not in _alphabets and get_properties(char) == properties
        )
        _alphabets.update(dict.fromkeys(group, group))
    return _alphabets[sign]


def luhn_sum(number: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 for a valid number."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """The checksum of an international account number, which is 1 if it is valid."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _with_luhn_sum(number: str, checksum: int) -> str:
    return f"{number[:-1]}{(checksum - luhn_sum(number[:-1] + '0')) % 10}"


def _with_iban_check(iban: str) -> str:
    return f"{iban[:2]}{98 - iban_remainder(iban[:2] + '00' + iban[4:]):02}{iban[4:]}"


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
