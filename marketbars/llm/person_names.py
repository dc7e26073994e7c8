"""Detect person names in text and learn given names from a corpus.

A name is a sequence of capitalised words that follows a title or starts with a known given name. A sequence of two or
three capitalised words also counts as a name if it is next to a context cue, appears in a list with another name, or
shares a word with an e-mail address.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Collection, Mapping
from itertools import dropwhile, takewhile

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
)

# Common given names by script and gender. A name is only ever replaced with another from the same group.
GIVEN_NAMES = {
    "latin female": "Aisha Alice Amanda Amy Ana Angela Anna Anne Barbara Camille Carmen Carol Catherine Christine "
    "Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Julie "
    "Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Melissa Michelle Monika Nancy Nicole Olivia Patricia "
    "Priya Rachel Rebecca Sabine Sandra Sarah Sophie Stephanie Susan",
    "latin male": "Ahmed Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward Eric "
    "François George Hans Jacques James Jason Javier John José Joseph Joshua Juan Jürgen Kevin Klaus Luis Matthew "
    "Michael Miguel Mohammed Muhammad Nicolas Omar Paul Peter Pierre Rahul Richard Robert Ryan Stefan Stephen Steven "
    "Thomas Timothy William Wolfgang",
    "cyrillic female": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Олег Павел Сергей",
    "greek female": "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    "greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Titles that precede a name.
FEMALE_TITLES = "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra".split()
MALE_TITLES = "Herr Monsieur Mr Señor Sir Sr".split()
TITLES = frozenset(
    [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof", "Professor", "Rev", "Senator"]
)

# Context cues that often appear immediately before or after a person's name.
CUES_BEFORE = (
    "according to|applicant|ask|asked|attn|author|brother|colleague|contact|daughter|dear|father|friend|hired|husband|"
    "i am|i'm|interviewed|manager|married|meet|meeting with|met|mother|name|name is|neighbou?r|patient|regards|"
    "(?:edited|photo|posted|reported|reviewed|signed|written) by|sincerely|sister|son|(?:speak|spoke|talk) (?:to|with)|"
    "thank|thanks|told|wife"
)
CUES_AFTER = (
    "aged|asked|died|explained|lives|married|met|phoned|recalled|replied|said|says|testified|told|was born|who|"
    "works (?:as|at|for)|writes|wrote"
)

# Capitalised words to exclude from names: sentence starters, and words for places, organisations and job titles.
SENTENCE_STARTERS = frozenset(
    "After An And As Ask At Before But By Contact Dear For From Hello Her Hi His If In Meet My Of On Our Patient "
    "Please So Thank Thanks That The Their Then This To Today We When While With Yesterday Your".split()
)
NON_PERSON_WORDS = frozenset(
    "Agency Airlines Airport All Association Avenue Bank Board Center Centre Chief Church City Club "
    "Colleagues College Commission Committee Company Corp Corporation Council County Court Customer "
    "Department Director Engineer Everyone Executive Foundation Friends Government Group Hospital Hotel House "
    "Inc Institute International Kingdom Licence License Ltd Madam Manager Minister Ministry Museum National "
    "Nations New News North Office Officer Party Police President Press Reader Resources Road School "
    "Secretary Service Services Society South States Station Street Support Team Times Union University World".split()
)

_MAX_NAME_WORDS = 4
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,39}+\b"
NAME_WORD = regex.compile(rf"\b{_NAME}")
_NAME_SEPARATOR = rf"(?:-| (?:\p{{Lu}}\. |(?:al|bin|da|de|del|den|der|di|la|van|von)[ -])*+|(?<=\b(?:{'|'.join(TITLES)}))\. )"
_NAME_SEQUENCE = regex.compile(
    rf"\b{_NAME}(?:{_NAME_SEPARATOR}(?:\p{{Lu}}\. ?)*+{_NAME})++"
)
_AFTER_CUE = re.compile(
    rf"\b(?:(?:{CUES_BEFORE})[:,]?|(?:cc|from|to):)\s+\Z", re.IGNORECASE
)
_BEFORE_CUE = re.compile(rf",? (?:{CUES_AFTER})\b|, [0-9]{{2}},| [<(][\w.+-]+@")
_LIST_SEPARATOR = re.compile(r",? (?:and|or|&|et|und|y) |, ")
_GREETINGS = ("Dear", "Hello", "Hi")
_CUE_WINDOW_CHARS = 24


class NamePool(tuple):
    """A sorted tuple of given names with binary search lookup."""

    def index(self, name: str) -> int:
        return bisect_left(self, name)


def build_name_pools(
    given_names: Mapping[str, str] = GIVEN_NAMES,
) -> dict[str, NamePool]:
    """Map each given name to the pool of names with the same script and gender."""
    pools = [NamePool(sorted(names.split())) for names in given_names.values()]
    pool_by_name = {name: pool for pool in pools for name in pool}
    if len(pool_by_name) < sum(map(len, pools)) or any(len(pool) < 2 for pool in pools):
        raise ValueError(
            "each given name must be listed once, among at least one other"
        )
    return pool_by_name


def learn_given_names(
    docs: DataFrame,
    known_names: Mapping[str, str] = GIVEN_NAMES,
    *,
    min_mentions: int = 1,
    max_names: int = 2_000_000,
) -> dict[str, str]:
    """Return `known_names` plus the given names found between a title, such as Mrs or Herr, and a surname.

    Gender is inferred by majority vote over a name's titles. A name must follow a title at least `min_mentions` times
    and in at least 1% of its occurrences before a capitalised word, which filters out false positives such as the
    headline "Miss Another Chance". Every task holds the list in memory, so finding more than `max_names` names raises
    ValueError.
    """
    titles = "|".join([*FEMALE_TITLES, *MALE_TITLES])
    mention_pattern = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{titles})\.? )?\p{{Lu}}\p{{Ll}}{{1,39}}+(?= \p{{Lu}}\p{{L}})"
    mentions = docs.select(
        explode(regexp_extract_all("text", lit(mention_pattern), 0)).alias("mention")
    )
    title = regexp_extract("mention", r"(\p{L}+)\.? ", 1)
    counts = mentions.groupBy(substring_index("mention", " ", -1).alias("name")).agg(
        count_if(title.isin(FEMALE_TITLES)).alias("female"),
        count_if(title.isin(MALE_TITLES)).alias("male"),
        count("*").alias("places"),
    )
    candidates = counts.filter(
        f"female + male >= greatest({min_mentions:d}, places / 100)"
    )
    learned = (
        candidates.selectExpr("name", "female >= male AS is_female")
        .limit(max_names + 1)
        .toArrow()
        .to_pydict()
    )
    if len(learned["name"]) > max_names:
        raise ValueError(
            f"the corpus has over {max_names} given names; raise max_names or min_mentions"
        )
    names_by_group = {group: [names] for group, names in known_names.items()}
    excluded = {
        *build_name_pools(known_names),
        *TITLES,
        *SENTENCE_STARTERS,
        *NON_PERSON_WORDS,
    }
    for name, is_female in sorted(zip(*learned.values())):
        group = f"{unicodedata.name(name[0], '').partition(' ')[0].lower()} {'female' if is_female else 'male'}"
        if group in names_by_group and name not in excluded:
            names_by_group[group].append(name)
    return {group: " ".join(names) for group, names in names_by_group.items()}


def find_name_words(
    text: str, given_names: Collection[str], email_words: Collection[str] = ()
) -> set[str]:
    """Return the words that are part of a person's name anywhere in `text`. `email_words` must be lowercase."""
    name_words = set()
    list_candidates = []
    list_has_name = False
    last_end = 0
    for match in _NAME_SEQUENCE.finditer(text):
        if not (separator := _LIST_SEPARATOR.fullmatch(text, last_end, match.start())):
            list_candidates, list_has_name = [], False
        last_end = match.end()
        words = NAME_WORD.findall(match[0])
        confirmed = _after_title_or_given_name(words, given_names)
        candidates = list(dropwhile(SENTENCE_STARTERS.__contains__, words))
        if (
            not confirmed
            and candidates
            and all(_may_be_name(word) and not word.isupper() for word in candidates)
        ):
            start = match.start() + match[0].index(candidates[0])
            if len(candidates) == 1 and words[-2] in _GREETINGS:
                confirmed = candidates
            elif 2 <= len(candidates) <= 3:
                list_candidates += candidates
                cue = _AFTER_CUE.search(
                    text, max(start - _CUE_WINDOW_CHARS, 0), start
                ) or _BEFORE_CUE.match(text, last_end)
                confirmed = (
                    candidates
                    if cue or any(word.lower() in email_words for word in candidates)
                    else []
                )
        name_words.update(confirmed)
        # A list needs a conjunction, because a comma alone may introduce a job title or location.
        if (
            (list_has_name := list_has_name or bool(confirmed))
            and separator
            and separator[0] != ", "
        ):
            name_words.update(list_candidates)
            list_candidates = []
    return name_words


def _after_title_or_given_name(
    words: list[str], given_names: Collection[str]
) -> list[str]:
    name_words = []
    for i, word in enumerate(words):
        if word in TITLES or word in given_names:
            following = list(
                takewhile(
                    _may_be_name, words[i + 1 : i + _MAX_NAME_WORDS + (word in TITLES)]
                )
            )
            name_words += (
                following
                if word in TITLES
                else [word, *following] if set(following) - {word} else []
            )
    return name_words


def _may_be_name(word: str) -> bool:
    return (
        word not in TITLES
        and word not in SENTENCE_STARTERS
        and word not in NON_PERSON_WORDS
    )
