"""Detect personally identifiable information (PII) and secrets in text."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from daybrief.llm.names import NAME_PREFILTER, NamePair, NameWord, find_names

# Street types by position: after the name, compounded with it, or before it. These are not masked.
_STREET_SUFFIXES = r"Street|Avenue|Road|Lane|Boulevard|Terrace|St\.|Ave\.|Rd\.|Blvd\."
_STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|allee"
_STREET_PREFIXES = (
    r"[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida|[Уу]лица|ул\.|[Пп]роспект"
)
_STREET_PARTICLES = "de|del|des|du|la|las|los"
STREET_WORDS = regex.compile(
    rf"((?:\b(?:{_STREET_PREFIXES}|{_STREET_PARTICLES}|д\.)|{_STREET_COMPOUND_SUFFIXES}) )"
)
# Issuer prefixes of the major card networks, and context keywords that indicate a card number.
_CARD_ISSUER = regex.compile("[3456]|2[2-7]")
_CARD_KEYWORD = regex.compile(r"(?i)card\b|karte\b|\b(?:carte|tarjeta|visa|amex)\b")
_KEYWORD_WINDOW_CHARS = 30
_YEAR_SEQUENCE = regex.compile(r"(?:(?:1[0-9]|20)[0-9]{2}\W?){4}")
# Access token prefixes of well-known services.
_TOKEN_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-"
_SECRET_NAME = r"password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_HOUSE_NUMBER = r"\b[0-9]{1,5}[A-Za-z]?\b"
_STREET_NAME = r"\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){0,2}"
_PREFIXED_STREET = (
    rf"\b(?:{_STREET_PREFIXES}) (?:(?:{_STREET_PARTICLES}) ){{0,2}}{_STREET_NAME}"
)

# (kind, prefilter, pattern) entries, most specific first. The prefilter is a cheap check that must
# pass for any text containing the entity. Anything before ``\K`` is context and is not replaced.
_PATTERNS = (
    ("secret", "@", r"://[^\s/:@]*+:\K[^\s/@]++(?=@)"),
    ("email", "@", r"(?<![\w.+-])[.+-]*+\K\w[\w.+-]*+@(?:[\w-]++\.)+(?=\p{L}{2})"),
    (
        "secret",
        f"(?i){_SECRET_NAME}",
        rf"""(?i)(?:{_SECRET_NAME})["']?[ \t]*[=:][ \t]*"""
        r"""(?:(["'])\K[^"'\n]{4,}+(?=\1)|["']?\K(?:(?<==)|(?=\S{0,64}[0-9]))[^\s"']{5,}\w)""",
    ),
    ("secret", _TOKEN_PREFIX, rf"\b(?:{_TOKEN_PREFIX})\K[A-Za-z0-9_-]{{16,}}"),
    (
        "secret",
        "Bearer ",
        r"\bBearer \K(?=\S{0,64}[0-9])[A-Za-z0-9._~+/-]{15,}[A-Za-z0-9]",
    ),
    (
        "secret",
        "PRIVATE KEY-",
        r"-BEGIN [A-Z ]{0,12}PRIVATE KEY-++\s*+\K[A-Za-z0-9+/=\r\n]{16,}",
    ),
    (
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
    ),
    (
        "ipv6",
        rf"{_HEXTET}:{_HEXTET}:",
        rf"(?<![\w:])(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{2,6}}:(?:{_HEXTET}:){{0,4}})"
        rf"{_HEXTET}\b",
    ),
    (
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}\b(?!\.[0-9])",
    ),
    (
        "card",
        "[0-9]{4}",
        r"\b[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
    ),
    ("ssn", "[0-9]-[0-9]{2}-[0-9]", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    (
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?:\([0-9]{3}\)[^\w\n]{0,4}[0-9]{3}[ .-]|\b[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}\b",
    ),
    (
        "phone",
        "[0-9]{3} [0-9]{4}",
        r"(?<![0-9]{2}[ .,])\b[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}\b(?![ .,][0-9])",
    ),
    (
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[17]|[0-9]{2}(?:[0-9](?=[ .(-]))?)[ .-]?\(?\K[0-9](?:\)?[ .-]?[0-9]){6,11}\b",
    ),
    (
        "address",
        _STREET_SUFFIXES,
        rf"{_HOUSE_NUMBER} {_STREET_NAME}(?= (?:{_STREET_SUFFIXES})(?!\w))",
    ),
    (
        "address",
        f"(?:{_STREET_COMPOUND_SUFFIXES}) [0-9]",
        rf"\b\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER}",
    ),
    (
        "address",
        f"(?:{_STREET_PREFIXES}) ",
        rf"{_HOUSE_NUMBER},? {_PREFIXED_STREET}|{_PREFIXED_STREET},? (?:д\. )?{_HOUSE_NUMBER}",
    ),
)
_DETECTORS = [
    (kind, regex.compile(prefilter), regex.compile(pattern))
    for kind, prefilter, pattern in _PATTERNS
]
_ENTITY_PREFILTER = "|".join(f"(?:{prefilter})" for _, prefilter, _ in _PATTERNS)

NUMERIC_KINDS = ("card", "ssn", "phone")


class Mention(NamedTuple):
    """An entity's span in code points, with a canonical ``value`` shared by all its variants."""

    start: int
    end: int
    kind: str
    value: str


class Findings(NamedTuple):
    """A text's pattern-matched entities, sorted by position, and its candidate names.

    Spans do not overlap, except that an initial between two words may be paired with both.
    """

    mentions: Sequence[Mention] = ()
    words: Sequence[NameWord] = ()
    pairs: Sequence[NamePair] = ()


def detect_entities(texts: pa.Array) -> list[Findings]:
    """Detect entities and candidate names in each text. A null text yields empty findings."""
    masks = (
        pc.match_substring_regex(texts, prefilter).to_pylist()
        for prefilter in (_ENTITY_PREFILTER, NAME_PREFILTER)
    )
    return [
        (
            _scan_text(texts[i].as_py(), *prefilter_hits)
            if any(prefilter_hits)
            else Findings()
        )
        for i, prefilter_hits in enumerate(zip(*masks, strict=True))
    ]


def compute_luhn_digit(digits: str) -> str:
    """Return the Luhn check digit for a partial card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _scan_text(text: str, may_have_entities: bool, may_have_names: bool) -> Findings:
    """Find entities and names in one text. If spans overlap, the first detected takes precedence."""
    covered = bytearray(len(text))

    def try_reserve_span(start: int, end: int) -> bool:
        is_free = not any(covered[start:end])
        if is_free:
            covered[start:end] = b"\1" * (end - start)
        return is_free

    candidates = _find_formatted_entities(text) if may_have_entities else ()
    mentions = sorted(
        mention
        for mention in candidates
        if try_reserve_span(mention.start, mention.end)
    )
    words, pairs = find_names(text) if may_have_names else ((), ())
    words = [
        word._replace(spans=[span for span in word.spans if try_reserve_span(*span)])
        for word in words
    ]
    for pair in pairs:
        pair.spans[:] = [
            (start, end) for start, end in pair.spans if not covered[start]
        ]
    return Findings(mentions, words, pairs)


def _find_formatted_entities(text: str) -> Iterator[Mention]:
    for kind, prefilter, pattern in _DETECTORS:
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            if kind != "card" or _is_card_number(match):
                yield Mention(*match.span(), kind, _canonicalize(kind, match[0]))


def _is_card_number(match: regex.Match) -> bool:
    """Return whether a match should be treated as a card number.

    An unseparated run of this many digits is assumed to identify an account. Grouped digits may
    just be a list of numbers, so they also need an issuer prefix, a preceding keyword, or a valid
    Luhn checksum on something other than a sequence of years.
    """
    digits = _canonicalize("card", match[0])
    start = match.start()
    return bool(
        digits == match[0]
        or _CARD_ISSUER.match(digits)
        or _CARD_KEYWORD.search(
            match.string, max(start - _KEYWORD_WINDOW_CHARS, 0), start
        )
        or (
            compute_luhn_digit(digits[:-1]) == digits[-1]
            and not _YEAR_SEQUENCE.fullmatch(match[0])
        )
    )


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind in (*NUMERIC_KINDS, "iban"):
        return "".join(filter(str.isalnum, raw_value))
    return raw_value if kind == "secret" else raw_value.lower()
