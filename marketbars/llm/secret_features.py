"""Find candidate secrets in text and extract the features used to separate real secrets from false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

CONTEXT_CHARS = 48

# Published credential formats for some providers.
PROVIDER_FORMATS = {
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{22,}",
    "gitlab_token": r"glpat-[\w-]{20,}",
    "google_api_key": r"AIza[\w-]{35}",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{15,}",
    "stripe_key": r"[rs]k_live_[A-Za-z0-9]{16,}",
    "web_token": r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}",
}

# Keywords that indicate a credential, and keywords that indicate a benign value resembling one.
CREDENTIAL_WORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password pwd secret "
    "token".split()
)
BENIGN_WORDS = frozenset(
    "base64 build cache checksum commit digest dummy etag example fake file fingerprint hash id integrity md name "
    "placeholder public revision sample sha trace type url uuid version".split()
)

# Path components where credentials are usually fake or absent, and those where they are usually real.
BENIGN_PATHS = frozenset(
    "doc docs example examples fixtures lock md mock sample spec sum test tests".split()
)
SENSITIVE_PATHS = frozenset(
    "conf config credentials deploy env ini prod properties settings tfvars yaml yml".split()
)

FEATURES = (
    "length",
    "entropy",
    "digit_share",
    "symbol_share",
    "class_changes",
    "steps_and_repeats",
    "letter_pair_surprise",
    "dictionary_coverage",
    "provider_format",
    "has_prefix",
    "is_hexadecimal",
    "in_address",
    "is_reference",
    "is_assigned",
    "credential_word_nearness",
    "harmless_word_nearness",
    "harmless_name",
    "harmless_word_after",
    "harmless_path",
    "sensitive_path",
)

_FORMAT = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PROVIDER_FORMATS.items()),
    re.ASCII,
)
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[\w\s+/=:,.\\]|-(?!-))*+-----END [A-Z ]{1,40}-----|(?:\s+[A-Za-z0-9+/=]{16,})+)",
    re.ASCII,
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]{3,}+)@")
# Password contexts with no credential keyword. The `-p` flag only counts in a login command.
_LOGIN = re.compile(
    r"""(?:(?:://|-u ["']?|--user ["']?)[^\s:/@]*:|(?: -u|--user|login|mysql|sshpass).* -p ?|(?i:identified by) )"""
    r"""["']?\Z"""
)
_URL_PREFIX = re.compile(r"(?:://|www\.)[^\s?#]*[^\s?#:]\Z")
# Match a value up to its closing delimiter, with no maximum length.
_VALUE = r"""(?:"([^"\n]{6,}+)"|'([^'\n]{6,}+)'|(%s))"""
_ASSIGNED = re.compile(r"[=:]>?[ \t]*+" + _VALUE % r"""[^\s"',;&=]{6,}+={0,2}""")
_SEPARATOR = re.compile("[=:]")
# Lowercase prefixes that introduce a value without an assignment: a flag, a sentence, a call or a tag.
_CREDENTIAL_KEYWORD = re.compile(
    rf"""(?:{'|'.join(sorted(CREDENTIAL_WORDS))})(?: ++(?:is ++)?|\((?=["'])|["'], ?(?=["'])|>)"""
    r"""|identified by |-(?<= -)(?:p ?|(?:u|-user) ["']?[^\s:]++:)""".encode()
)
_KEYWORD_VALUE = re.compile(_VALUE % r"""(?![=:-])(?:[^\s"',;<.]|\.(?=[^\s"'])){6,}+""")
_PREFIXED = re.compile(r"[A-Za-z][A-Za-z0-9]{1,7}[_-][\w-]{20,}", re.ASCII)
_HEXADECIMAL = re.compile(r"(?:0x)?[0-9A-Fa-f-]+")
_ASSIGNMENT_END = re.compile(r"""[=:]>?[ \t]*["']?\Z""")
_TOKEN = re.compile(
    r"eyJ[\w-]+\.[\w-]+\.[\w-]+|[\w+/-]+(?:={1,2}(?![\"']?[\w=]))?", re.ASCII
)
_REFERENCE = re.compile(r"\A(?:\$\{|\$[A-Z_]+\Z|<|\{\{|%\()|\A[\w.]+(?:\(|\[|\(\))\Z")
_WORD = re.compile(r"[Bb]ase64|[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAME = re.compile(r"[\w-]+")
_TOKEN_BYTES = bytes(
    ord("x") if re.match(rb"[\w+/-]", bytes([code])) else ord(" ")
    for code in range(256)
)
_LONG_TOKEN = b"x" * 20


def candidates(text: str) -> list[dict]:
    """Return all candidate secrets sorted by position, each with its `kind`, `start`, `end`, `value` and context.

    The search favours recall, since the model removes false positives. Candidates may overlap.
    """
    kind_by_span = {}
    for start, end, kind in _find_candidate_spans(text):
        kind_by_span.setdefault((start, end), kind)
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "value": text[start:end],
            "before": text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2],
            "after": text[end : end + CONTEXT_CHARS].partition("\n")[0],
        }
        for (start, end), kind in sorted(kind_by_span.items())
    ]


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, str]]:
    yield from ((*match.span(), "private_key") for match in _PRIVATE_KEY.finditer(text))
    yield from (
        (*match.span(1), "url_password") for match in _URL_PASSWORD.finditer(text)
    )
    tokens = list(_find_long_tokens(text))
    for token in tokens:
        yield from (
            (*match.span(), match.lastgroup)
            for match in _FORMAT.finditer(text, *token.span())
        )
    yield from ((*span, "assigned_value") for span in _find_assigned_values(text))
    yield from ((*span, "announced_value") for span in _find_keyword_values(text))
    for token in tokens:
        if any(map(str.isalpha, token[0])) and _is_not_plain_word(token[0]):
            yield *token.span(), "random_token"


def _find_assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of values assigned to a name that contains a credential keyword.

    In a chain such as `auth:token:VALUE`, the values after each separator share an end offset. Only the outermost
    and innermost spans are yielded, which keeps the scan linear.
    """
    unquoted_end, innermost_starts = 0, {}
    for separator in _SEPARATOR.finditer(text) if "=" in text or ":" in text else ():
        pos = separator.start()
        if not CREDENTIAL_WORDS.intersection(
            _split_words(text[max(pos - CONTEXT_CHARS, 0) : pos].rpartition("\n")[2])[
                -2:
            ]
        ):
            continue
        if pos + 6 < unquoted_end:
            innermost_starts[unquoted_end] = pos + 1
        elif match := _ASSIGNED.match(text, pos):
            unquoted_end = max(unquoted_end, match.end(3))
            yield match.span(match.lastindex)
    yield from ((start, end) for end, start in innermost_starts.items())


def _find_keyword_values(text: str) -> Iterator[tuple[int, int]]:
    lowercased = text.encode("ascii", "replace").lower()
    pos = 0
    while keyword_match := _CREDENTIAL_KEYWORD.search(lowercased, pos):
        value_match = _KEYWORD_VALUE.match(text, keyword_match.end())
        if value_match and _is_not_plain_word(value_match[0]):
            yield value_match.span(value_match.lastindex)
        # Rescan the end of the value: a plain word may itself end in a keyword, as in "secret password VALUE".
        pos = max(
            keyword_match.end(), value_match.end() - CONTEXT_CHARS if value_match else 0
        )


def _is_not_plain_word(value: str) -> bool:
    letters = "".join(filter(str.isalpha, value))
    return not (letters[1:].islower() or letters.isupper()) or any(
        map(str.isdigit, value)
    )


def _find_long_tokens(text: str) -> Iterator[re.Match]:
    """Yield runs of 20 or more token characters. Uses substring search, which is many times faster than a regex."""
    mask = text.encode("ascii", "replace").translate(_TOKEN_BYTES)
    end = 0
    while (start := mask.find(_LONG_TOKEN, end)) >= 0:
        token = _TOKEN.match(text, start)
        end = token.end()
        yield token


def compute_bigram_surprisals(dictionary: frozenset[str]) -> dict[str, float]:
    """Compute the surprisal in bits of each letter given the previous one, estimated from the dictionary's words."""
    bigram_counts = Counter(
        word[pos : pos + 2] for word in dictionary for pos in range(len(word) - 1)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    totals = {
        first: sum(bigram_counts[first + second] + 1 for second in letters)
        for first in letters
    }
    return {
        a + b: math.log2(totals[a] / (bigram_counts[a + b] + 1))
        for a in letters
        for b in letters
    }


def extract_features(
    value: str,
    before: str,
    after: str,
    path: str,
    dictionary: frozenset[str],
    surprisals: dict[str, float],
) -> list[float]:
    """Return a candidate's feature vector, in `FEATURES` order."""
    length = max(len(value), 1)
    lowercased = value.lower()
    char_classes = [
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
    ]
    bigram_bits = [
        surprisals[a + b] for a, b in pairwise(lowercased) if a + b in surprisals
    ]
    preceding_words = (
        ["password"] if _LOGIN.search(before) else _split_words(before)[:-5:-1]
    )
    path_words = set(_split_words(path))

    def score_proximity(keywords: frozenset[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            0.0,
        )

    features = {
        "length": len(value),
        "entropy": sum(
            count / length * math.log2(length / count)
            for count in Counter(value).values()
        ),
        "digit_share": char_classes.count(3) / length,
        "symbol_share": char_classes.count(0) / length,
        "class_changes": sum(a != b for a, b in pairwise(char_classes)) / length,
        "steps_and_repeats": sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(value))
        / length,
        "letter_pair_surprise": (
            sum(bigram_bits) / len(bigram_bits) if bigram_bits else math.log2(26)
        ),
        "dictionary_coverage": _count_dictionary_chars(lowercased, dictionary) / length,
        "provider_format": bool(_FORMAT.fullmatch(value) or _PRIVATE_KEY.match(value)),
        "has_prefix": bool(_PREFIXED.fullmatch(value)),
        "is_hexadecimal": bool(_HEXADECIMAL.fullmatch(value)),
        "in_address": bool(_URL_PREFIX.search(before)),
        "is_reference": bool(_REFERENCE.search(value)),
        "is_assigned": bool(_ASSIGNMENT_END.search(before)),
        "credential_word_nearness": score_proximity(CREDENTIAL_WORDS),
        "harmless_word_nearness": score_proximity(BENIGN_WORDS),
        "harmless_name": not BENIGN_WORDS.isdisjoint(
            _split_words("".join(_NAME.findall(before)[-1:]))
        ),
        "harmless_word_after": not BENIGN_WORDS.isdisjoint(_split_words(after)[:3]),
        "harmless_path": not BENIGN_PATHS.isdisjoint(path_words),
        "sensitive_path": not SENSITIVE_PATHS.isdisjoint(path_words),
    }
    return [float(features[name]) for name in FEATURES]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _count_dictionary_chars(lowercased: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by dictionary words of 4 to 14 letters, using greedy left-to-right longest match."""
    covered = 0
    for run in re.findall("[a-z]{4,}", lowercased):
        pos = 0
        while pos < len(run):
            lengths = range(min(14, len(run) - pos), 3, -1)
            length = next(
                (length for length in lengths if run[pos : pos + length] in dictionary),
                0,
            )
            covered, pos = covered + length, pos + max(length, 1)
    return covered
