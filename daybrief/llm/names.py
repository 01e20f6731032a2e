"""Rule-based detection of person names within a single text.

A name is *explicit* if it is signalled by a title, an introduction, a listed given name or a
matching email address. Any other two consecutive capitalised words, or one with an initial, form a
candidate full name that may be explicit in another text, so it can only be resolved at corpus
level. An initial counts as a mention of the given name that it abbreviates.
"""

import unicodedata
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import regex

# Common given names by script and gender, used both for detection and as replacements.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily "
        "Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria "
        "María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François George "
        "Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew "
        "Michael Miguel Nicolas Oliver Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    ("cyrillic", "female"): (
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей"
    ).split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Titles that precede a name, keyed by implied gender.
TITLES = {
    "female": "Mrs Ms Frau Mme Madame Sra Señora госпожа".split(),
    "male": "Mr Herr Monsieur Sr Señor господин".split(),
    "unknown": "Dr Prof".split(),
}
# Self-introduction phrases. Like titles, they identify names that are not in GIVEN_NAMES.
_INTRODUCTIONS = (
    *("my name is", "mein Name ist", "ich heiße", "je m'appelle", "je m’appelle"),
    *("me llamo", "mi nombre es", "меня зовут"),
)
# Form field labels that also introduce a name.
_NAME_FIELD_LABELS = [
    f"{kind} name:" for kind in "full first given customer patient contact".split()
]
# Trailing display-name words that indicate a role account rather than a person.
_ROLE_ACCOUNT_WORDS = frozenset(
    "support team service services sales office desk group admin bot".split()
)
# Particles between a given name and a family name. They are not replaced.
_PARTICLES = "van von de del den der di da du la le ter bin ibn al".split()
# Gendered family-name suffixes. The suffix is preserved and only the stem is replaced.
_GENDERED_ENDING = regex.compile(
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ая|ий)|[οηαόήά]ς|ο[υύ])$"
)

# Name kinds: listed given names, other given names by gender, and family names.
KINDS = LISTED, FEMALE, MALE, UNKNOWN, FAMILY = tuple(
    f"{kind}_name" for kind in ("given", "female", "male", "unknown", "family")
)
LISTED_NAMES = frozenset(
    name.lower() for names in GIVEN_NAMES.values() for name in names
)

_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_INTRODUCTORY_CUES = [*_INTRODUCTIONS, *_NAME_FIELD_LABELS]
_INTRODUCTORY_CUES += [
    *(phrase[0].upper() + phrase[1:] for phrase in _INTRODUCTORY_CUES),
    *map(str.title, _NAME_FIELD_LABELS),
]
_CUES = [*_GENDER_BY_TITLE, *_INTRODUCTORY_CUES]

_UPPER = r"\p{Lu}\p{M}*+"
_LOWERS = r"\p{Ll}[\p{Ll}\p{M}]*+"
_WORD = regex.compile(
    rf"\b{_UPPER}(?:['’]\p{{Lu}})?"
    rf"(?:{_LOWERS}(?:-?{_UPPER}{_LOWERS})*+|(?:{_UPPER})++(?:-(?:{_UPPER}){{2,}}+)*+)\b"
)
_NAME = rf"(?!\L<cues>\b){_WORD.pattern}"
_SPACE = "[ \N{NO-BREAK SPACE}]"
# At the end of a line, "Dr" is more often a street suffix than a title.
_CUE_SEPARATOR = rf"(?:{_SPACE}|(?<!Dr\.?) ?\r?\n[ \t]{{0,4}})"
_INFIX = rf"(?:\p{{Lu}}\. )?(?:(?:{'|'.join(_PARTICLES)}) ){{0,2}}"
_LISTED_WORD = r"(?:\p{Lu}\p{Ll}{1,15}-)?\L<listed>(?:-\p{Lu}\p{Ll}++)?"
_LISTED_FORMS = {form(name) for name in LISTED_NAMES for form in (str.title, str.upper)}
_EXPLICIT_NAME = regex.compile(
    rf"\b(?:(?P<cue>\L<cues>)\.?(?:{_SPACE}(?P<cue>\L<cues>)\.?(?=\s)){{0,2}}+{_CUE_SEPARATOR}"
    rf"(?:(?P<given>{_NAME}){_SPACE}(?:(?P<middle>{_NAME}){_SPACE}(?={_NAME}))?)?"
    rf"|(?:(?P<given>{_LISTED_WORD}){_SPACE}){{1,3}}){_INFIX}(?P<last>{_NAME})",
    cues=_CUES,
    listed=sorted(
        _LISTED_FORMS | {unicodedata.normalize("NFD", name) for name in _LISTED_FORMS}
    ),
)
_SENDER = regex.compile(
    rf'(?P<given>{_WORD.pattern}) {_INFIX}(?P<last>{_WORD.pattern})"? [<(](?P<mailbox>[\w.+-]++)@'
)
_INITIAL = regex.compile(r"(?<![\w.])(?P<initial>\p{Lu}\.)")
_NAME_WITH_INITIAL = regex.compile(
    rf"{_INITIAL.pattern}{_SPACE}(?P<last>{_WORD.pattern})"
    rf"|(?P<last>{_WORD.pattern}), (?={_INITIAL.pattern})"
)
# A known full name may also span a line break or appear in "Last, First" order.
_NAME_SEPARATOR = regex.compile(
    f"(?:(?P<turned>, )|[ \t\r\n\N{NO-BREAK SPACE}]{{1,8}}{_INFIX})"
)

# Cheap prefilter that matches every text containing an explicit name or a candidate full name.
NAME_PREFILTER = rf"(?:\p{{Lu}}(?:[\pL\pM]+|\.)|(?:{'|'.join(_CUES)})\.?){_NAME_SEPARATOR.pattern}\p{{Lu}}"


class NameWord(NamedTuple):
    """A capitalised word, lower-cased, with its family-name stem and its ``kind`` if explicit."""

    word: str
    stem: str
    kind: str | None
    spans: list[tuple[int, int]]


class NamePair(NamedTuple):
    """Two words of a candidate name; ``shown`` is true if the name is explicit.

    For an initial, ``given`` holds the resolved given name if explicit. Otherwise ``spans`` holds
    the initial's positions.
    """

    first: str
    second: str
    shown: bool
    given: str | None
    spans: list[tuple[int, int]]


def find_names(text: str) -> tuple[list[NameWord], list[NamePair]]:
    """Return the explicit and candidate name words, with all their spans, and the word pairs."""
    kind_by_word, pairs, given_names = {}, {}, {}
    for words, word_kinds in _find_explicit_names(text):
        pairs |= dict.fromkeys(combinations(words, 2), True)
        for later_word in words[1:]:
            given_names.setdefault((f"{words[0][0]}.", later_word), words[0])
        for word, kind in zip(words, word_kinds, strict=True):
            kind_by_word.setdefault(word, LISTED if word in LISTED_NAMES else kind)
    pairs |= dict.fromkeys(given_names, True)

    spans_by_word = {}
    initial_spans = {}
    prev_word = None
    prev_end = 0
    for match in _WORD.finditer(text):
        word = _normalize_word(match[0])
        spans_by_word.setdefault(word, []).append(match.span())
        if separator := prev_word and _NAME_SEPARATOR.fullmatch(
            text, prev_end, match.start()
        ):
            pairs.setdefault(
                (word, prev_word) if separator["turned"] else (prev_word, word), False
            )
        prev_word, prev_end = word, match.end()
    for match in _NAME_WITH_INITIAL.finditer(text) if _INITIAL.search(text) else ():
        pair, start = (
            _normalize_word(match["initial"]),
            _normalize_word(match["last"]),
        ), match.start("initial")
        if pairs.setdefault(pair, False):
            spans_by_word.setdefault(given_names[pair], []).append((start, start + 1))
        else:
            initial_spans.setdefault(pair, []).append((start, start + 1))

    candidate_words = {*kind_by_word, *(word for pair in pairs for word in pair)}
    words = [
        NameWord(word, _GENDERED_ENDING.sub("", word), kind_by_word.get(word), spans)
        for word, spans in spans_by_word.items()
        if word in candidate_words
    ]
    return words, [
        NamePair(*pair, is_explicit, given_names.get(pair), initial_spans.get(pair, []))
        for pair, is_explicit in pairs.items()
    ]


def _find_explicit_names(text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Yield each explicit name's words and kinds. A single word is a family name only after a title."""
    for match in _EXPLICIT_NAME.finditer(text):
        genders = [
            _GENDER_BY_TITLE[cue]
            for cue in match.captures("cue")
            if cue not in _INTRODUCTORY_CUES
        ]
        gender = next((gender for gender in genders if gender != "unknown"), "unknown")
        given = match.captures("given")
        other_names = [*match.captures("middle"), match["last"]]
        kinds = [f"{gender}_name"] * len(given)
        kinds += [FAMILY if given or genders else UNKNOWN] * len(other_names)
        yield [*map(_normalize_word, given + other_names)], kinds
    for match in _SENDER.finditer(text) if "@" in text else ():
        given, last, mailbox = map(
            _normalize_word, match.group("given", "last", "mailbox")
        )
        mailbox_variants = (
            given,
            given + last,
            last + given,
            given[0] + last,
            given[0] + last[0],
        )
        if (
            "".join(filter(str.isalpha, mailbox)) in mailbox_variants
            and last not in _ROLE_ACCOUNT_WORDS
        ):
            yield [given, last], [UNKNOWN, FAMILY]


def _normalize_word(word: str) -> str:
    """Normalise to lower-case NFC, so that case variants and decomposed accents compare equal."""
    return unicodedata.normalize("NFC", word).lower()
