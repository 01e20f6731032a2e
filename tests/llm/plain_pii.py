"""Single-node reference for name resolution, surrogate collision handling and text rewriting."""

from collections import Counter, defaultdict
from itertools import count

import pyarrow as pa

from daybrief.llm.entities import Mention, detect_entities
from daybrief.llm.names import FAMILY, FEMALE, LISTED, LISTED_NAMES, MALE, UNKNOWN
from daybrief.llm.surrogates import generate_surrogate, match_mention_format


def mentions(texts: list[str | None]) -> dict[str | None, list[Mention]]:
    detections = detect_entities(pa.array(texts, pa.string()))
    confirmed_pairs = {
        pair[:2] for result in detections for pair in result.pairs if pair.shown
    }
    votes = defaultdict(Counter)
    for word in (word for result in detections for word in result.words if word.kind):
        votes[word.word][word.kind] += 1
    stems = {word.word: word.stem for result in detections for word in result.words}
    given_name_counts = defaultdict(Counter)
    for pair in (pair for result in detections for pair in result.pairs if pair.given):
        given_name_counts[pair[:2]][pair.given] += 1

    mentions_by_text = {}
    for text, result in zip(texts, detections, strict=True):
        text_mentions = list(result.mentions)
        full_name_words = {
            word
            for pair in result.pairs
            if pair[:2] in confirmed_pairs
            for word in pair[:2]
        }
        for word in (
            word for word in result.words if word.kind or word.word in full_name_words
        ):
            kind = get_majority_gender(votes[word.word])
            value = word.stem if kind == FAMILY else word.word
            suffix_len = len(word.word) - len(value)
            text_mentions += (
                Mention(start, end - suffix_len, kind, value)
                for start, end in word.spans
            )
        for pair in (
            pair for pair in result.pairs if pair.spans and pair[:2] in confirmed_pairs
        ):
            given_name = max(
                sorted(given_name_counts[pair[:2]]), key=given_name_counts[pair[:2]].get
            )
            kind = get_majority_gender(votes[given_name])
            value = stems[given_name] if kind == FAMILY else given_name
            text_mentions += (Mention(*span, kind, value) for span in pair.spans)
        mentions_by_text[text] = sorted(text_mentions)
    return mentions_by_text


def get_majority_gender(votes: Counter) -> str:
    if votes[LISTED] or 2 * votes[FAMILY] > votes.total():
        return LISTED if votes[LISTED] else FAMILY
    return (
        UNKNOWN
        if votes[FEMALE] == votes[MALE]
        else max(FEMALE, MALE, key=votes.__getitem__)
    )


def build_surrogates(
    entities: set[tuple[str, str]], key: bytes
) -> dict[tuple[str, str], str]:
    """Map each (value, kind) entity to a collision-free surrogate."""

    def get_namespace(kind: str) -> str:
        return "name" if kind in (FAMILY, FEMALE, MALE, UNKNOWN) else kind

    reserved = {
        (get_namespace(kind), value) for value, kind in entities if kind != LISTED
    }
    reserved |= {("name", name) for name in LISTED_NAMES}
    surrogates = {}
    for attempt in count():
        for value, kind in sorted(entities - set(surrogates)):
            candidate = generate_surrogate(key, kind, value, attempt)
            if (get_namespace(kind), candidate) not in reserved:
                reserved.add((get_namespace(kind), candidate))
                surrogates[value, kind] = candidate
        if len(surrogates) == len(entities):
            return surrogates


def pseudonymise(texts: list[str | None], key: bytes) -> list[str | None]:
    mentions_by_text = mentions(texts)
    surrogates = build_surrogates(
        {(m.value, m.kind) for group in mentions_by_text.values() for m in group}, key
    )

    def replace_mentions(text: str | None) -> str | None:
        replacements = sorted(
            (m[:2], (m.kind, surrogates[m.value, m.kind]))
            for m in mentions_by_text[text]
        )
        for (start, end), replacement in dict(reversed(replacements)).items():
            text = (
                text[:start]
                + match_mention_format(text[start:end], *replacement)
                + text[end:]
            )
        return text

    return [*map(replace_mentions, texts)]
