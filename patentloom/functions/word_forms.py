"""Expand search terms into their singular, plural and regional spelling variants."""

import re
from dataclasses import dataclass

# American words whose British spellings end in -our and -re, respectively.
_OUR_WORDS = "arbor armor behavior color favor flavor harbor honor humor labor neighbor odor rigor tumor vapor vigor"
_RE_WORDS = "caliber center centimeter fiber kilometer liter luster meter micrometer millimeter miter nanometer titer"

BRITISH_SPELLINGS = {
    **{word: word[:-2] + "our" for word in _OUR_WORDS.split()},
    **{word: word[:-2] + "re" for word in _RE_WORDS.split()},
    "airfoil": "aerofoil",
    "airplane": "aeroplane",
    "aluminum": "aluminium",
    "analog": "analogue",
    "anesthetic": "anaesthetic",
    "catalog": "catalogue",
    "defense": "defence",
    "disk": "disc",
    "estrogen": "oestrogen",
    "gray": "grey",
    "hemoglobin": "haemoglobin",
    "leukemia": "leukaemia",
    "mold": "mould",
    "plow": "plough",
    "program": "programme",
    "sulfate": "sulphate",
    "sulfur": "sulphur",
    "tire": "tyre",
}
_OTHER_SPELLING = {
    **BRITISH_SPELLINGS,
    **{british: american for american, british in BRITISH_SPELLINGS.items()},
}
_IZE_OR_ISE = re.compile(r"(\w{4,}[iy])[sz](e|ed|er|ing|ation)")
# Singular nouns that would otherwise be mistaken for the plural of a shorter word.
_SINGULARS_ENDING_IN_S = frozenset(
    "alias atlas bias canvas chaos cosmos lens news pancreas series species thermos".split()
)


def pluralize(word: str) -> str:
    """Return the regular English plural of a word."""
    if re.search(r"(s|x|z|ch|sh)$", word):
        return word + "es"
    return word[:-1] + "ies" if re.search(r"[^aeiou]y$", word) else word + "s"


def singular_forms(word: str) -> set[str]:
    """Return the candidate singulars of a regular plural. Non-plurals such as apparatus, axis and lens have none."""
    if word.endswith(("us", "is")) or word in _SINGULARS_ENDING_IN_S:
        return set()
    return {
        stem
        for stem in (word[:-1], word[:-2], word[:-3] + "y")
        if len(stem) > 2 and pluralize(stem) == word
    }


def spelling_variants(word: str) -> set[str]:
    """Return the American and British spellings of a word."""
    if match := _IZE_OR_ISE.fullmatch(word):
        return {f"{match[1]}z{match[2]}", f"{match[1]}s{match[2]}"}
    return {word, _OTHER_SPELLING.get(word, word)}


@dataclass(frozen=True)
class WordForms:
    """Options for matching a term's singular/plural forms and American/British spellings.

    ``corrections`` holds (misspelling, replacement) pairs that are applied before the term is expanded.
    """

    plurals: bool = False
    british: bool = False
    corrections: tuple[tuple[str, str], ...] = ()

    def of(self, term: str) -> list[str]:
        """Return all forms of a lowercase term. Numbers and wildcard terms are not expanded."""
        term = dict(self.corrections).get(term, term)
        if not term.isalpha():
            return [term]
        forms = singular_forms(term) if self.plurals else set()
        # Only the -es suffix reliably indicates a plural. Other words ending in -s may have their own plural.
        if not (forms and term.endswith("es")):
            forms.add(term)
        if self.british:
            forms = {spelling for form in forms for spelling in spelling_variants(form)}
        if self.plurals:
            forms |= {pluralize(form) for form in forms}
        return sorted(forms)


EXACT = WordForms()
ALL_FORMS = WordForms(plurals=True, british=True)
