"""Synthetic labelled findings to bootstrap a secret model until a team has its own reviewed findings.

All values come from a seeded random generator. None is or was a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Variable and config names that hold credentials, and names of benign values that also look random.
_SECRET_NAMES = (
    "token password secret api_key apiKey access_token DB_PASSWORD client_secret auth passwd pwd SECRET_KEY "
    "aws_secret_access_key passphrase credentials"
).split()
_BENIGN_NAMES = (
    "commit checksum sha256 md5 etag request_id trace_id uuid digest integrity revision buildHash cache_key "
    "public_key token_id password_hash key_fingerprint"
).split()
_PATHS = {
    "sensitive": (
        ".env",
        "config/settings.py",
        "deploy/prod.yaml",
        "conf/app.properties",
    ),
    "harmless": (
        "tests/fixtures/login.json",
        "docs/setup.md",
        "examples/client.js",
        "package-lock.json",
    ),
    "plain": ("", "", "", "src/client.py", "forum/thread.html", "lib/util.go"),
}
_ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}='|'",
    "{} = |",
)
_KEYWORD_TEMPLATES = ("tool --{} | --verbose", "the {} is |", "{} |", 'set_{}("|")')


def generate_starter_findings(
    spark: SparkSession, dictionary: frozenset[str], *, rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate findings (`value`, `before`, `after`, `path`, `is_secret`) for credentials and common false positives.

    The false positives are hashes, ids, URL segments, encoded images, long identifiers, placeholders, variable
    references and plain words.
    """
    generator = _FindingGenerator(sorted(dictionary), seed)
    findings = [
        generator.secret() if i % 2 else generator.look_alike() for i in range(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(findings)).coalesce(1)


class _FindingGenerator:
    def __init__(self, dictionary: list[str], seed: int) -> None:
        self.dictionary = dictionary
        self.random = random.Random(seed)

    def secret(self) -> dict:
        path = self.path(sensitive=3, harmless=1)
        match self.random.randrange(11):
            case 0 | 1:
                # A key in a known provider format is a secret regardless of the variable name.
                context = self.one_of(
                    self.unnamed(), self.assignment(_SECRET_NAMES + _BENIGN_NAMES)
                )
                return self.finding(self.provider_key(self.chars), context, path, True)
            case 2:
                context = self.one_of(
                    "Authorization: Bearer |",
                    self.announcement(),
                    f"db://{self.words(1)}:|@host/main",
                )
                return self.finding(self.opaque(), context, path, True)
            case 3 | 4:
                word_password = f"{self.words(1).title()}{self.random.randrange(10, 9999)}{self.one_of('', '!', '#')}"
                password = self.one_of(
                    word_password,
                    self.chars(_BASE62 + "!#%*", self.random.randint(8, 20)),
                )
                context = self.one_of(
                    self.assignment(_SECRET_NAMES),
                    self.announcement(),
                    f"db://{self.words(1)}:|@host",
                )
                return self.finding(password, context, path, True)
            case 5 | 6:
                context = self.one_of(
                    *[self.unnamed()] * 3, self.assignment(_SECRET_NAMES)
                )
                return self.finding(self.unlisted_key(), context, path, True)
            case _:
                return self.finding(
                    self.opaque(), self.assignment(_SECRET_NAMES), path, True
                )

    def look_alike(self) -> dict:
        path = self.path(sensitive=1, harmless=3)
        match self.random.randrange(11):
            case 0 | 1:
                value = self.one_of(*[self.opaque()] * 4, self.unlisted_key())
                return self.finding(value, self.assignment(_BENIGN_NAMES), path, False)
            case 2:
                digest = self.one_of(
                    self.chars(_HEX, self.one_of(32, 40, 64)), self.uuid()
                )
                return self.finding(digest, self.unnamed(), path, False)
            case 3:
                parts = self.words(self.random.randint(3, 6)).split()
                name = self.one_of(
                    "".join(map(str.title, parts)),
                    "_".join(parts),
                    "-".join(parts),
                    "/".join(parts),
                )
                identifier = name + self.one_of(
                    "",
                    str(self.random.randrange(3000)),
                    f"-{self.chars(string.digits, 8)}",
                )
                return self.finding(identifier, self.unnamed(), path, False)
            case 4:
                masked_key = self.provider_key(
                    lambda _, length: self.one_of("X", "0") * length
                )
                return self.finding(
                    masked_key,
                    self.one_of(self.unnamed(), self.assignment(_SECRET_NAMES)),
                    path,
                    False,
                )
            case 5:
                url_example = (
                    f"com/{self.words(1)}/{self.opaque()}",
                    f"https://{self.words(1)}.|",
                )
                image_example = self.chars(
                    _BASE62 + "+/", self.one_of(76, 200, 900)
                ), self.one_of("image/png;base64,|", "|")
                value, context = self.one_of(url_example, image_example)
                return self.finding(
                    value, self.prose().replace("|", context), path, False
                )
            case 6:
                words = self.words(2).split()
                name = self.one_of(
                    words[0] + words[1].title(),
                    "".join(words).title(),
                    self.chars("0123456789.-", 8),
                )
                return self.finding(name, self.announcement(), path, False)
            case _:
                context = self.one_of(
                    *[self.assignment(_SECRET_NAMES)] * 5, "db://user:|@host/main"
                )
                return self.finding(self.placeholder(), context, path, False)

    def finding(self, value: str, context: str, path: str, is_secret: bool) -> dict:
        before, after = context.split("|")
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    def provider_key(self, generate_chars) -> str:
        return self.one_of(
            "AKIA" + generate_chars(_BASE32, 16),
            "ghp_" + generate_chars(_BASE62, 36),
            "glpat-" + generate_chars(_BASE62, 20),
            "AIza" + generate_chars(_BASE62, 35),
            f"xoxb-{generate_chars(string.digits, 12)}-{generate_chars(_BASE62, 24)}",
            "sk_live_" + generate_chars(_BASE62, 24),
            f"eyJ{generate_chars(_BASE62, 17)}.eyJ{generate_chars(_BASE62, 60)}.{generate_chars(_BASE62, 43)}",
            f"-----BEGIN PRIVATE KEY-----\n{generate_chars(_BASE62 + '+/', 256)}\n-----END PRIVATE KEY-----",
        )

    def unlisted_key(self) -> str:
        """Generate a key in an unknown provider format: usually a short prefix followed by a long random string."""
        prefix = self.chars(
            string.ascii_lowercase, self.random.randint(2, 5)
        ) + self.one_of("_", "-", "_live_", "-v1-")
        length = self.one_of(24, 32, 34, 40, 48, 56)
        base62_body = self.chars(_BASE62, length)
        return self.one_of(
            *[prefix + base62_body] * 4, prefix + self.chars(_HEX, length), base62_body
        )

    def opaque(self) -> str:
        length = self.one_of(12, 16, 20, 24, 32, 40, 64, self.one_of(128, 300, 900))
        mixed_alphabet = _BASE62 + self.one_of("", "+/", "-_", ".....")
        simple_alphabet = string.digits + self.one_of("", string.ascii_lowercase)
        alphabet = self.one_of(
            _HEX,
            _HEX,
            _HEX.upper(),
            _BASE62,
            mixed_alphabet,
            mixed_alphabet,
            simple_alphabet,
            simple_alphabet,
        )
        return self.one_of(*[self.chars(alphabet, length)] * 9, self.uuid())

    def placeholder(self) -> str:
        name = self.random.choice(_SECRET_NAMES)
        length = self.random.randint(6, 32)
        return self.one_of(
            f"your_{name.lower()}_here",
            f"YOUR-{name.upper()}",
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"${name.upper()}",
            f"{self.words(1)}.{name.lower()}",
            f"{self.words(1)}.{self.words(1)}{self.one_of('(', '[', '()')}",
            self.one_of("x", "*", "0") * length,
            ("1234567890" + string.ascii_lowercase)[:length],
            self.words(1),
            self.words(self.one_of(3, 10, 100)),
            self.words(2).replace(" ", self.one_of("", "_", "-", " ")),
        )

    def assignment(self, names: list[str]) -> str:
        """Generate an assignment to one of `names`: standalone, within prose, or after an unrelated assignment."""
        line = self.random.choice(_ASSIGNMENT_TEMPLATES).format(
            self.random.choice(names)
        )
        unrelated_name = self.random.choice(_SECRET_NAMES + _BENIGN_NAMES)
        return self.one_of(
            line, self.prose().replace("|", line), f"{unrelated_name}=1 {line}"
        )

    def announcement(self) -> str:
        line = self.random.choice(_KEYWORD_TEMPLATES).format(
            self.random.choice(_SECRET_NAMES)
        )
        return self.one_of(line, self.prose().replace("|", line))

    def unnamed(self) -> str:
        """Generate a neutral context for a value: prose, a function argument, or an assignment to an arbitrary name."""
        return self.one_of(
            self.prose(),
            self.prose(),
            f'{self.words(1)}("|")',
            self.assignment([self.words(1)]),
        )

    def prose(self) -> str:
        return f"{self.words(self.random.randrange(5))} | {self.words(self.random.randrange(5))}"

    def path(self, **weights: int) -> str:
        (category,) = self.random.choices(["plain", *weights], [6, *weights.values()])
        return self.random.choice(_PATHS[category])

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128), version=4))

    def words(self, count: int) -> str:
        return " ".join(self.random.choices(self.dictionary, k=count))

    def chars(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def one_of(self, *options):
        return self.random.choice(options)
