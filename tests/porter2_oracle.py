"""Plain-Python English Snowball (Porter2) stemmer used only by the tests.

Written from the published rules, one word at a time, with R1 and R2 as
positions in the word.  The library computes the same with column
expressions, so agreement over a corpus vocabulary is a meaningful check.
"""

from __future__ import annotations

import re

# Whole words with a stem of their own, and words that keep their form.
EXCEPTIONS = {"skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl"}
EXCEPTIONS |= {"gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl"}
EXCEPTIONS |= {w: w for w in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")}
# Words that are left alone once step 1a is done.
AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}

STEP_2 = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent", "izer": "ize", "ization": "ize",
    "ational": "ate", "ation": "ate", "ator": "ate", "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful",
    "ousli": "ous", "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble", "ogi": "og",
    "fulli": "ful", "lessli": "less", "li": "",
}
STEP_3 = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic", "ical": "ic", "ful": "", "ness": "",
    "ative": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def _region(word: str, start: int) -> int:
    """Where the text after the first non-vowel that follows a vowel begins."""
    found = re.search("[aeiouy][^aeiouy]", word[start:])
    return start + found.end() if found else len(word)


def _ends_short(word: str) -> bool:
    return bool(re.search("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$", word))


def _longest(word: str, suffixes) -> str | None:
    return max((s for s in suffixes if word.endswith(s)), key=len, default=None)


def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    word = re.sub("([aeiouy])y", r"\1Y", re.sub("^y", "Y", word))
    prefix = re.match("gener|commun|arsen", word)
    p1 = prefix.end() if prefix else _region(word, 0)
    p2 = _region(word, p1)

    found = _longest(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if found == "sses":
        word = word[:-2]
    elif found in ("ied", "ies"):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif found == "s" and re.search("[aeiouy]", word[:-2]):
        word = word[:-1]
    if word in AFTER_1A:
        return word

    found = _longest(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if found in ("eed", "eedly"):
        if len(word) - len(found) >= p1:
            word = word[: -len(found)] + "ee"
    elif found and re.search("[aeiouy]", word[: -len(found)]):
        word = word[: -len(found)]
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif re.search("(bb|dd|ff|gg|mm|nn|pp|rr|tt)$", word):
            word = word[:-1]
        elif p1 >= len(word) and _ends_short(word):
            word += "e"

    word = re.sub("(.[^aeiouy])[yY]$", r"\1i", word) if len(word) > 2 else word

    found = _longest(word, STEP_2)
    if found and len(word) - len(found) >= p1:
        before = word[: -len(found)]
        if (found != "ogi" or before.endswith("l")) and (found != "li" or re.search("[cdeghkmnrt]$", before)):
            word = before + STEP_2[found]

    found = _longest(word, STEP_3)
    if found and len(word) - len(found) >= (p2 if found == "ative" else p1):
        word = word[: -len(found)] + STEP_3[found]

    found = _longest(word, STEP_4)
    if found and len(word) - len(found) >= p2 and (found != "ion" or re.search("[st]ion$", word)):
        word = word[: -len(found)]

    last = len(word) - 1
    if word.endswith("e") and (last >= p2 or (last >= p1 and not _ends_short(word[:-1]))):
        word = word[:-1]
    elif word.endswith("ll") and last >= p2:
        word = word[:-1]
    return word.replace("Y", "y")
