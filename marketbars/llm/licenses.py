"""Detect licence statements in documents and determine each document's reuse terms."""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from marketbars.llm.license_expressions import (
    TERMS,
    both,
    evaluate,
    family_of,
    to_postfix,
)
from marketbars.llm.texts import annotate
from marketbars.llm.words import ALPHANUMERIC_TABLE

# Names of the four most common licences, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional names, and sentences unique to one licence's text.
EXTRA_PHRASES = {
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "business source license": "busl",
    "server side public license": "sspl",
    "boost software license": "bsl",
    "apache licence": "apache",
    "apache 2 0 license": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons by": "cc-by",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
    "alle rechte vorbehalten": "proprietary",
    "tous droits réservés": "proprietary",
    "todos los derechos reservados": "proprietary",
}

# Patterns for the conditions that may follow a CC BY licence name, keyed by resulting label, strictest first.
CONDITIONS = {
    "cc-by-nc": "nc|non ?commercial",
    "cc-by-nd": "nd|no ?deriv[a-z]*(?: works)?",
    "cc-by-sa": "sa|share ?alike",
}

SPDX_TAG = "spdx license identifier"

# Confidence that the licence applies to the document itself, by match kind: an SPDX tag, a phrase that follows
# "under" or "subject to" or is a whole sentence, a bare name, an unparseable tag, and a negated phrase.
CONFIDENCE = {
    "tag": 1.0,
    "notice": 0.9,
    "mention": 0.6,
    "broken_tag": 0.3,
    "denial": 0.0,
}

_SCAN_SCHEMA = (
    "n_words bigint, matches array<struct<word:bigint,phrase:string,label:string,kind:string>>, "
    "terms string, licenses array<string>, score double"
)
_CUE = re.compile(r" (?:under|subject to) (?:\S+ ){0,4}\Z")
_NEGATION = re.compile(
    r" (?:not|never|no longer|neither|nor|(?:is|are|was)n(?: |[^ -~]+)t) (?:(?:a|an|available|be|been|by|covered"
    r"|distributed|licen[cs]ed|of|offered|published|released|subject|terms|the|to|under) ){0,7}\Z"
)
_CONJUNCTION = re.compile(r" (?:or|and) (?:under )?(?:the )?")
# Version numbers and dashes may appear between the conditions.
_CONDITIONS = re.compile(
    rf"(?:(?: [^a-z ]+){{0,3}} (?:{'|'.join(CONDITIONS.values())})(?= ))++"
)
_CHOICE = re.compile(
    r"(?: \S+){0,4} or(?! later| any later| at your option any later)(?: \S+){0,4} "
)
_TAG_VALUE = re.compile(rb"[ \t]*:[ \t]*([\w .:+()\t-]*)")


class _Hit(NamedTuple):
    start: int
    end: int
    word: int
    phrase: str
    label: str | None


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Annotate each document with its licence matches and the resulting terms, without a shuffle.

    A single Aho-Corasick pass over the words of a text (runs of ASCII alphanumeric and non-ASCII characters, with A-Z
    lowercased) finds every phrase and SPDX tag. Valid tags take precedence. Otherwise the phrases are combined into an
    expression, using OR where the text offers a choice and AND elsewhere. A negated phrase grants nothing, and "all
    rights reserved" is overridden only by a notice, not by a bare name.

    Adds `n_words`; `matches`, each with the index of its first `word`, its `phrase`, `label` and `kind`; the least
    restrictive `terms` available and the `licenses` that grant them; and `score`, the highest `CONFIDENCE` of any match.

    Texts without matches, including null or empty ones, get null terms and a score of 0. Rows are scanned
    independently, so empty input gives empty output. Existing columns with the same names as the added ones are
    overwritten.
    """
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *EXTRA_PHRASES, SPDX_TAG]:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return annotate(
        docs, lambda texts: [_scan(text, automaton) for text in texts], _SCAN_SCHEMA
    )


def filter_by_license(
    docs: DataFrame, strictest: str = "permissive", *, keep_unmarked: bool = True
) -> DataFrame:
    """Return the documents whose terms are no more restrictive than `strictest`, with their columns unchanged.

    A document is unmarked if it has no licence evidence, as with a null or empty text; a malformed tag counts as
    evidence. Empty input gives empty output, and other columns pass through regardless of their names.
    """
    is_allowed = col("terms").isin(*TERMS[: TERMS.index(strictest) + 1])
    scanned = scan_licenses(docs.select(struct("*").alias("document"), "text"))
    return scanned.filter(
        coalesce(is_allowed, lit(keep_unmarked) & (col("score") == 0))
    ).select("document.*")


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    normalised = text.translate(ALPHANUMERIC_TABLE)
    line = b" " + normalised + b" "
    while b"  " in line:
        line = line.replace(b"  ", b" ")
    line = line.decode("latin-1")
    hits = list(_find_hits(line, automaton))
    matches, grants = [], []

    tag_ends = (
        match.end()
        for match in re.finditer(
            rb"(?<![^ ])spdx +license +identifier(?![^ ])", normalised
        )
    )
    for hit, end in zip([hit for hit in hits if hit.phrase == SPDX_TAG], tag_ends):
        try:
            postfix = to_postfix(
                _extract_tag_expression(text, end), text_may_follow=True
            )
        except ValueError:
            matches.append((hit.word, SPDX_TAG, None, "broken_tag"))
        else:
            grants.append(evaluate(postfix))
            labels = sorted(set(map(family_of, postfix)) - {None}) or ["unknown"]
            matches += [(hit.word, SPDX_TAG, label, "tag") for label in labels]

    hit_kinds = dict(
        _classify_hits(line, [hit for hit in hits if hit.phrase != SPDX_TAG])
    )
    matches += [
        (hit.word, hit.phrase, hit.label, kind) for hit, kind in hit_kinds.items()
    ]
    if not grants and (expression := _build_phrase_expression(line, hit_kinds)):
        grants.append(evaluate(to_postfix(expression)))

    grant = reduce(both, grants) if grants else None
    return {
        "n_words": line.count(" ") - 1,
        "matches": sorted(matches, key=lambda match: match[0]),
        "terms": TERMS[grant.rank] if grant else None,
        "licenses": grant.licenses if grant else [],
        "score": max((CONFIDENCE[kind] for *_, kind in matches), default=0.0),
    }


def _find_hits(line: str, automaton: ahocorasick.Automaton) -> Iterator[_Hit]:
    """Yield all phrase matches, ordered by start and then length. Each word in `line` must follow a single space."""
    n_spaces, previous_start = 0, 0
    for start, end, phrase in sorted(
        (end - len(phrase.encode()), end, phrase)
        for end, phrase in automaton.iter(line)
    ):
        n_spaces = n_spaces + line.count(" ", previous_start, start)
        previous_start = start
        hit = _Hit(
            start,
            end,
            n_spaces - 1,
            phrase,
            BASE_PHRASES.get(phrase) or EXTRA_PHRASES.get(phrase),
        )
        yield hit
        if hit.label == "cc-by" and (suffix := _CONDITIONS.match(line, end)):
            label = next(
                label
                for label, pattern in CONDITIONS.items()
                if re.search(f" (?:{pattern})", suffix[0])
            )
            full_phrase = (
                line[start : suffix.end()].encode("latin-1").decode(errors="replace")
            )
            yield hit._replace(end=suffix.end(), phrase=full_phrase, label=label)


def _classify_hits(line: str, hits: list[_Hit]) -> Iterator[tuple[_Hit, str]]:
    negation_end = None
    for hit in hits:
        left_context = line[max(hit.start - 80, 0) : hit.start]
        if (
            _NEGATION.search(left_context)
            or negation_end
            and _CONJUNCTION.fullmatch(line, negation_end, hit.start)
        ):
            negation_end = hit.end
            yield hit, "denial"
        elif negation_end and hit.start < negation_end:
            yield hit, "denial"
        else:
            is_sentence = hit.phrase in EXTRA_PHRASES and hit.phrase.count(" ") >= 6
            yield hit, (
                "notice" if is_sentence or _CUE.search(left_context) else "mention"
            )


def _extract_tag_expression(text: bytes, tag_end: int) -> str:
    """Extract the expression after a tag's colon on the same line, stripping trailing dots and comment dashes."""
    match = _TAG_VALUE.match(text, tag_end)
    return match[1].decode().rstrip(" \t.-") if match else ""


def _build_phrase_expression(line: str, hit_kinds: dict[_Hit, str]) -> str:
    longest_hits = {
        hit.start: hit for hit, kind in hit_kinds.items() if kind != "denial"
    }.values()
    grant_hits = [hit for hit in longest_hits if hit.label != "proprietary"]
    if len(grant_hits) < len(longest_hits) and not any(
        hit_kinds[hit] == "notice" for hit in grant_hits
    ):
        return "proprietary"
    tokens = [hit.label for hit in grant_hits[:1]]
    for previous, hit in pairwise(grant_hits):
        tokens += (
            "or" if _CHOICE.fullmatch(line, previous.end, hit.start) else "and"
        ), hit.label
    return " ".join(tokens)
