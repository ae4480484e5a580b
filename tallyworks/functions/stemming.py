"""The English Snowball stemmer (Porter, 2001), as used by database full-text search."""

import re

# The algorithm's exceptions: irregular words, and words left unchanged after plural removal.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
UNINFLECTED_WORDS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffix tables for steps 2, 3 and 4, and the letters that must precede three of the suffixes.
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {
    "ogi": tuple("l"),
    "li": tuple("cdeghkmnrt"),
    "ion": tuple("st"),
}

# A "y" that acts as a consonant is marked as "Y" during stemming.
VOWEL = re.compile("[aeiouy]")
CONSONANT_Y = re.compile("(^|[aeiouy])y")
FIRST_SYLLABLE = re.compile("^(gener|commun|arsen)|[aeiouy][^aeiouy]|$")
NEXT_SYLLABLE = re.compile("[aeiouy][^aeiouy]|$")
SHORT_ENDING = re.compile("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$")


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words containing digits are returned unchanged."""
    if len(word) <= 2 or not word.isalpha() or word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS.get(word, word)
    word = CONSONANT_Y.sub(r"\1Y", word)
    r1_start = FIRST_SYLLABLE.search(word).end()
    r2_start = NEXT_SYLLABLE.search(word, r1_start).end()

    word = _strip_plural_suffix(word)
    if word in UNINFLECTED_WORDS:
        return word
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", _strip_tense_suffix(word, r1_start))
    word = _replace_suffix(word, STEP_2_SUFFIXES, r1_start)
    word = _replace_suffix(
        word, STEP_3_SUFFIXES, r2_start if word.endswith("ative") else r1_start
    )
    word = _replace_suffix(word, STEP_4_SUFFIXES, r2_start)

    base = word[:-1]
    has_silent_e = (
        word.endswith("e") and len(base) >= r1_start and not SHORT_ENDING.search(base)
    )
    if has_silent_e or (word.endswith(("e", "ll")) and len(base) >= r2_start):
        word = base
    return word.replace("Y", "y")


def common_prefix(word_stem: str) -> str:
    """Return a prefix shared by all words with this stem; only its last two letters can differ."""
    return word_stem[: max(1, len(word_stem) - 2)]


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_tense_suffix(word: str, r1_start: int) -> str:
    if word.endswith(("eed", "eedly")):
        return _replace_suffix(word, {"eed": "ee", "eedly": "ee"}, r1_start)
    base = re.sub("(ed|ing)(ly)?$", "", word)
    if base == word or not VOWEL.search(base):
        return word
    if re.search(r"([bdfgmnprt])\1$", base):
        return base[:-1]
    is_short = len(base) <= r1_start and SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix if it starts at or after ``region_start``."""
    suffix = max(
        (suffix for suffix in replacements if word.endswith(suffix)),
        key=len,
        default="",
    )
    base = word.removesuffix(suffix)
    if (
        suffix
        and len(base) >= region_start
        and base.endswith(REQUIRED_PRECEDING_LETTERS.get(suffix, ""))
    ):
        return base + replacements[suffix]
    return word
