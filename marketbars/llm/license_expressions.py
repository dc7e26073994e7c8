"""Parse and evaluate licence expressions such as `(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND BSD-3-Clause`."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Licence terms, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
)

# Licence families grouped by terms. An SPDX identifier is assigned to a family by longest prefix match.
FAMILIES = {
    "public-domain": ("0bsd", "cc0", "public-domain", "unlicense"),
    "permissive": (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "postgresql",
        "python",
        "zlib",
    ),
    "weak-copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    "restricted": ("busl", "cc-by-nc", "cc-by-nd", "proprietary", "sspl"),
}

# Exceptions that let other code link to a work without inheriting its copyleft.
LINKING_EXCEPTIONS = (
    "autoconf",
    "bison",
    "classpath",
    "font",
    "gcc",
    "libtool",
    "linux-syscall",
    "llvm",
)

_RANKS = {
    family: TERMS.index(terms)
    for terms, families in FAMILIES.items()
    for family in families
}
_FAMILY = re.compile(
    f"({'|'.join(sorted(_RANKS, key=len, reverse=True))})(?:v[0-9]|(?![a-z]))"
)
_TOKEN = re.compile(r"[()]|[^\s()]+")
_IDENTIFIER = re.compile(r"[a-z0-9][a-z0-9.:-]*\+?")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class LicenseGrant(NamedTuple):
    """The least restrictive choice of licences, with the rank of their combined terms in `TERMS`."""

    rank: int
    licenses: tuple[str, ...]


def family_of(identifier: str) -> str | None:
    """Return the family of a lowercase licence identifier, or None if it is unknown."""
    match = _FAMILY.match(identifier)
    return match and match[1]


def to_postfix(expression: str, *, text_may_follow: bool = False) -> list[str]:
    """Convert an expression to lowercase postfix tokens using the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. Raises ValueError if the expression is malformed. With
    `text_may_follow`, a complete expression ends before a word that is neither an operator nor a known licence.
    """
    output, operator_stack, previous = [], [], "("
    for token in _TOKEN.findall(expression.lower()):
        expects_operand = previous == "(" or previous in _PRECEDENCE
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            if (
                text_may_follow
                and not expects_operand
                and "(" not in operator_stack
                and not family_of(token)
            ):
                break
            raise ValueError(f"misplaced {token!r}")
        if (
            (previous, token) in ((")", "with"), ("with", "("))
            or token == "with"
            and operator_stack[-1:] == ["with"]
        ):
            raise ValueError("WITH joins one licence to one exception")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            if not _IDENTIFIER.fullmatch(token):
                raise ValueError(f"{token!r} is no identifier")
            output.append(token)
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError("unopened bracket")
        previous = token
    if previous == "(" or previous in _PRECEDENCE or "(" in operator_stack:
        raise ValueError("incomplete expression")
    return output + operator_stack[::-1]


def evaluate(postfix: Iterable[str]) -> LicenseGrant:
    """Evaluate a postfix licence expression.

    OR selects the less restrictive operand, AND combines both, and a linking exception turns copyleft into weak
    copyleft.
    """
    stack: list[LicenseGrant] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(
                LicenseGrant(
                    _RANKS.get(family_of(token), TERMS.index("unknown")), (token,)
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(min(left, right))
        elif token == "and":
            stack.append(both(left, right))
        else:
            (license_id,), (exception,) = left.licenses, right.licenses
            weakens_copyleft = TERMS[left.rank] == "copyleft" and exception.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(
                LicenseGrant(
                    left.rank - weakens_copyleft, (f"{license_id} with {exception}",)
                )
            )
    return stack.pop()


def both(left: LicenseGrant, right: LicenseGrant) -> LicenseGrant:
    """Combine two grants with AND, taking the stricter rank and the union of their licences."""
    return LicenseGrant(
        max(left.rank, right.rank), tuple(sorted({*left.licenses, *right.licenses}))
    )
