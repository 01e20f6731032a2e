"""Per-language reference data used by the corpus operators."""

# The most frequent function words of each language, in lower case.
STOP_WORDS = {
    "en": (
        "the of and to a in is that it for was on with as be by at this are from have not or "
        "but you we they"
    ).split(),
    "de": (
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
        "werden aus hat dass sie"
    ).split(),
    "fr": (
        "de la le et les des en un du une que pour est dans qui par au sur pas avec il ne ce "
        "plus sont nous"
    ).split(),
    "es": (
        "de la que el en y los se las del un por con no una su para al es lo como más pero sus "
        "este son"
    ).split(),
}
