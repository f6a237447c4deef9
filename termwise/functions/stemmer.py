"""English Snowball (Porter2) stemmer, written as Spark column expressions.

The stemmer runs over a DataFrame of distinct tokens, one projection per
step of the algorithm, so the whole dictionary is computed inside the JVM
with whole-stage code generation and no Python workers.

The regions R1 and R2 start at fixed positions of the word.  Each row carries
the word being stemmed and how many letters it has from either position on,
so "suffix S lies in R1" is simply ``word ends with S and r1 >= len(S)``.  The
number is negative once the word has become shorter than that.

Rules per step are chosen by the longest matching suffix; when that suffix
fails its condition the step leaves the word unchanged.

The result of :func:`stem_tokens` should be materialised (written out or
checkpointed) before it is filtered or joined on ``term``: predicate
push-down would otherwise inline every step into the filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that bypass the suffix rules, mapped to their stems: the algorithm's
# exception list, and the inflected forms of the words that keep their form
# after step 1a (inning, outing, canning, herring, earring, proceed, exceed,
# succeed).
SPECIAL_WORDS = {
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
    "inning": "inning",
    "innings": "inning",
    "outing": "outing",
    "outings": "outing",
    "canning": "canning",
    "cannings": "canning",
    "herring": "herring",
    "herrings": "herring",
    "earring": "earring",
    "earrings": "earring",
    "proceed": "proceed",
    "proceeds": "proceed",
    "proceeded": "proceed",
    "proceeding": "proceed",
    "exceed": "exceed",
    "exceeds": "exceed",
    "exceeded": "exceed",
    "exceeding": "exceed",
    "succeed": "succeed",
    "succeeds": "succeed",
    "succeeded": "succeed",
    "succeeding": "succeed",
}

# Vowels of the algorithm; an upper-case Y marks a y that acts as a consonant.
_V = "[aeiouy]"
_NV = "[^aeiouy]"
# First vowel followed by a non-vowel: the region starts right after it.
_REGION_START = rf"^(.*?{_V}{_NV})"
# Short syllable at the end of a word: non-vowel, vowel, non-vowel other
# than w, x and Y; or a two-letter word of a vowel and a non-vowel.
_SHORT_END = rf"{_NV}{_V}[^aeiouywxY]$"
_SHORT_TWO = rf"^{_V}{_NV}$"
# Letters that may precede a removable "li".
_LI_ENDING = "[cdeghkmnrt]"
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

_W, _R1, _R2 = "_w", "_r1", "_r2"

Triple = tuple[Column, Column, Column]


@dataclass(frozen=True)
class _Rule:
    suffix: str
    guard: Callable[[Column, Column, Column], Column] | None = None
    action: Callable[[Column, Column, Column], Triple] | None = None
    flag: bool = False


def _cut(w: Column, k: int) -> Column:
    return w.substr(F.lit(1), F.length(w) - k)


def _remove(k: int) -> Callable[[Column, Column, Column], Triple]:
    def act(w: Column, r1: Column, r2: Column) -> Triple:
        return _cut(w, k), r1 - k, r2 - k

    return act


def _replace(suffix: str, rep: str) -> Callable[[Column, Column, Column], Triple]:
    change = len(rep) - len(suffix)

    def act(w: Column, r1: Column, r2: Column) -> Triple:
        return F.concat(_cut(w, len(suffix)), F.lit(rep)), r1 + change, r2 + change

    return act


def _last_to_e(w: Column, r1: Column, r2: Column) -> Triple:
    return F.concat(_cut(w, 1), F.lit("e")), r1, r2


def _in_r1(suffix: str) -> Callable[[Column, Column, Column], Column]:
    return lambda w, r1, r2: r1 >= len(suffix)


def _in_r2(suffix: str) -> Callable[[Column, Column, Column], Column]:
    return lambda w, r1, r2: r2 >= len(suffix)


def _both(*guards: Callable[[Column, Column, Column], Column]) -> Callable[[Column, Column, Column], Column]:
    def guard(w: Column, r1: Column, r2: Column) -> Column:
        out = guards[0](w, r1, r2)
        for g in guards[1:]:
            out = out & g(w, r1, r2)
        return out

    return guard


def _vowel_before(suffix: str) -> Callable[[Column, Column, Column], Column]:
    """The part of the word before ``suffix`` holds a vowel."""
    return lambda w, r1, r2: w.rlike(f"{_V}.*{suffix}$")


def _rule_step(rules: list[_Rule]) -> list[Column]:
    """One step: the longest matching suffix picks the rule."""
    w, r1, r2 = F.col(_W), F.col(_R1), F.col(_R2)
    old = (w, r1, r2)
    exprs: list[Column | None] = [None, None, None]
    flag: Column | None = None
    for rule in sorted(rules, key=lambda r: -len(r.suffix)):
        hit = w.endswith(rule.suffix)
        new = rule.action(w, r1, r2) if rule.action else old
        for i in range(3):
            branch = new[i] if rule.guard is None else F.when(rule.guard(w, r1, r2), new[i]).otherwise(old[i])
            exprs[i] = F.when(hit, branch) if exprs[i] is None else exprs[i].when(hit, branch)
        fired = F.lit(rule.flag) if rule.guard is None or not rule.flag else rule.guard(w, r1, r2)
        flag = F.when(hit, fired) if flag is None else flag.when(hit, fired)
    cols = [exprs[i].otherwise(old[i]).alias(name) for i, name in enumerate((_W, _R1, _R2))]
    extra = [F.coalesce(flag.otherwise(F.lit(False)), F.lit(False)).alias("_del")] if any(r.flag for r in rules) else []
    return cols + extra


_STEP1A = [
    _Rule("sses", action=_remove(2)),
    _Rule("ied", action=lambda w, r1, r2: _ie(w, r1, r2)),
    _Rule("ies", action=lambda w, r1, r2: _ie(w, r1, r2)),
    _Rule("us"),
    _Rule("ss"),
    _Rule("s", guard=lambda w, r1, r2: w.rlike(f"{_V}.+s$"), action=_remove(1)),
]


def _ie(w: Column, r1: Column, r2: Column) -> Triple:
    """ied/ies: to "i" after more than one letter, else to "ie"."""
    long_stem = F.length(w) > 4
    return (
        F.when(long_stem, _cut(w, 2)).otherwise(_cut(w, 1)),
        F.when(long_stem, r1 - 2).otherwise(r1 - 1),
        F.when(long_stem, r2 - 2).otherwise(r2 - 1),
    )


def _eed(suffix: str) -> _Rule:
    return _Rule(suffix, guard=_in_r1(suffix), action=_replace(suffix, "ee"))


def _ed(suffix: str) -> _Rule:
    return _Rule(suffix, guard=_vowel_before(suffix), action=_remove(len(suffix)), flag=True)


_STEP1B = [_eed("eedly"), _eed("eed"), _ed("ingly"), _ed("edly"), _ed("ing"), _ed("ed")]


def _r1_rule(suffix: str, action, extra=None) -> _Rule:
    guard = _in_r1(suffix) if extra is None else _both(_in_r1(suffix), extra)
    return _Rule(suffix, guard=guard, action=action)


_STEP2 = [
    _r1_rule("tional", _remove(2)),
    _r1_rule("enci", _last_to_e),
    _r1_rule("anci", _last_to_e),
    _r1_rule("abli", _last_to_e),
    _r1_rule("entli", _remove(2)),
    _r1_rule("izer", _replace("izer", "ize")),
    _r1_rule("ization", _replace("ization", "ize")),
    _r1_rule("ational", _replace("ational", "ate")),
    _r1_rule("ation", _replace("ation", "ate")),
    _r1_rule("ator", _replace("ator", "ate")),
    _r1_rule("alism", _replace("alism", "al")),
    _r1_rule("aliti", _replace("aliti", "al")),
    _r1_rule("alli", _replace("alli", "al")),
    _r1_rule("fulness", _remove(4)),
    _r1_rule("ousli", _replace("ousli", "ous")),
    _r1_rule("ousness", _replace("ousness", "ous")),
    _r1_rule("iveness", _replace("iveness", "ive")),
    _r1_rule("iviti", _replace("iviti", "ive")),
    _r1_rule("biliti", _replace("biliti", "ble")),
    _r1_rule("bli", _replace("bli", "ble")),
    _r1_rule("ogi", _remove(1), extra=lambda w, r1, r2: w.endswith("logi")),
    _r1_rule("fulli", _remove(2)),
    _r1_rule("lessli", _remove(2)),
    _r1_rule("li", _remove(2), extra=lambda w, r1, r2: w.rlike(f"{_LI_ENDING}li$")),
]

_STEP3 = [
    _r1_rule("tional", _remove(2)),
    _r1_rule("ational", _replace("ational", "ate")),
    _r1_rule("alize", _remove(3)),
    _r1_rule("icate", _replace("icate", "ic")),
    _r1_rule("iciti", _replace("iciti", "ic")),
    _r1_rule("ical", _replace("ical", "ic")),
    _r1_rule("ful", _remove(3)),
    _r1_rule("ness", _remove(4)),
    _r1_rule("ative", _remove(5), extra=_in_r2("ative")),
]

_STEP4_DELETE = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement",
    "ment", "ent", "ism", "ate", "iti", "ous", "ive", "ize",
)
_STEP4 = [_Rule(s, guard=_in_r2(s), action=_remove(len(s))) for s in _STEP4_DELETE] + [
    _Rule("ion", guard=_both(_in_r2("ion"), lambda w, r1, r2: w.rlike("[st]ion$")), action=_remove(3))
]


def _regions() -> list[list[Column]]:
    """Mark consonant y as Y, then measure R1, then R2 (three projections)."""
    t = F.col("_t")
    marked = F.regexp_replace(F.regexp_replace(t, "^y", "Y"), f"({_V})y", "$1Y")
    w = F.col(_W)
    n = F.length(w)
    m1 = F.length(F.regexp_extract(w, _REGION_START, 1))
    r1 = (
        F.when(w.startswith("gener") | w.startswith("arsen"), n - 5)
        .when(w.startswith("commun"), n - 6)
        .when(m1 > 0, n - m1)
        .otherwise(F.lit(0))
    )
    r1c = F.col(_R1)
    r1_text = w.substr(n - r1c + 1, r1c)
    m2 = F.length(F.regexp_extract(r1_text, _REGION_START, 1))
    r2 = F.when(m2 > 0, r1c - m2).otherwise(F.lit(0))
    return [[marked.alias(_W)], [w, r1.alias(_R1)], [w, r1c, r2.alias(_R2)]]


def _after_1b() -> list[Column]:
    """Tidy the end of a word whose ed/ing ending was just removed."""
    w, r1, r2 = F.col(_W), F.col(_R1), F.col(_R2)
    fired = F.col("_del")
    add_e = F.concat(w, F.lit("e"))
    ends_abz = w.rlike("(at|bl|iz)$")
    ends_double = w.rlike("(" + "|".join(_DOUBLES) + ")$")
    short_word = (r1 <= 0) & (w.rlike(_SHORT_END) | w.rlike(_SHORT_TWO))
    undouble = fired & ~ends_abz & ends_double
    restore = fired & ~undouble & (ends_abz | short_word)
    new_w = F.when(undouble, _cut(w, 1)).when(restore, add_e).otherwise(w)
    change = F.when(undouble, -1).when(restore, 1).otherwise(0)
    return [new_w.alias(_W), (r1 + change).alias(_R1), (r2 + change).alias(_R2)]


def _step1c() -> list[Column]:
    """Final y or Y after a non-vowel (not the first letter) becomes i."""
    w = F.col(_W)
    hit = w.rlike(f".{_NV}[yY]$")
    return [F.when(hit, F.concat(_cut(w, 1), F.lit("i"))).otherwise(w).alias(_W), F.col(_R1), F.col(_R2)]


def _step5() -> list[Column]:
    """Drop a final e or the second l of a final ll, by region."""
    w, r1, r2 = F.col(_W), F.col(_R1), F.col(_R2)
    drop_l = w.endswith("ll") & (r2 >= 1)
    drop_e_r2 = w.endswith("e") & (r2 >= 1)
    drop_e_r1 = (
        w.endswith("e")
        & (r1 >= 1)
        & (F.length(w) >= 4)
        & ~w.rlike(f"{_NV}{_V}[^aeiouywxY]e$")
    )
    new_w = F.when(drop_l | drop_e_r2 | drop_e_r1, _cut(w, 1)).otherwise(w)
    return [new_w.alias(_W)]


def _final_term() -> Column:
    special = F.create_map(*[F.lit(x) for kv in SPECIAL_WORDS.items() for x in kv])
    t = F.col("_t")
    return (
        F.when(F.length(t) <= 2, t)
        .when(F.try_element_at(special, t).isNotNull(), F.try_element_at(special, t))
        .otherwise(F.translate(F.col(_W), "Y", "y"))
    )


# The projections of the algorithm, built once per Spark application: they
# refer to columns only by name, so every stemming job can reuse them, and
# building them costs thousands of calls into the JVM.
_PROGRAMS: dict[str, tuple[list[list[Column]], Column]] = {}


def _program() -> tuple[list[list[Column]], Column]:
    app = SparkContext.getOrCreate().applicationId
    if app not in _PROGRAMS:
        stages = _regions() + [
            _rule_step(_STEP1A),
            _rule_step(_STEP1B),
            _after_1b(),
            _step1c(),
            _rule_step(_STEP2),
            _rule_step(_STEP3),
            _rule_step(_STEP4),
            _step5(),
        ]
        _PROGRAMS.clear()
        _PROGRAMS[app] = (stages, _final_term())
    return _PROGRAMS[app]


def stem_tokens(tokens: DataFrame, token_col: str = "token", term_col: str = "term") -> DataFrame:
    """Add the Porter2 stem of ``token_col`` as ``term_col``.

    ``tokens`` should hold each token once (stem a dictionary, not every
    occurrence).  Tokens are expected lower-case; those of two characters
    or fewer are kept as they are.
    """
    keep = [c for c in tokens.columns if c != "_t"]
    stages, term = _program()
    staged = tokens.select(*keep, F.col(token_col).alias("_t"))
    for exprs in stages:
        staged = staged.select(*keep, "_t", *exprs)
    return staged.select(*keep, term.alias(term_col))
