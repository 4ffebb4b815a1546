"""Thai number words as built-in Spark expressions: spelling correction against
a weighted vocabulary, phrase to integer, and integer to standard spelling.

All three run inside the JVM (regular expressions and higher-order array
functions), so OCR validation needs no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import col_of, let

_ONE_TO_NINE = labels.DIGIT_WORDS[1:]
_PLACES = labels.PLACE_WORDS
_TEN = _PLACES[0][0]
_HUNDRED = _PLACES[1][0]
_MILLION = 1_000_000


def number_vocabulary() -> list[tuple[str, int]]:
    """The weighted vocabulary of number words used to snap misspelt fragments.

    Weight 1000: the digits, ten, twenty, the tens 30-90 and the place words
    up to a million. Weight 900: the hundreds 100-900, the teens 11-19 and the
    final "one".
    """
    heavy = [*labels.DIGIT_WORDS, _TEN, labels.TWENTY_WORD]
    heavy += [d + _TEN for d in _ONE_TO_NINE[2:]]
    heavy += [w for w, _ in _PLACES[1:]] + [labels.MILLION_WORD]
    light = [d + _HUNDRED for d in _ONE_TO_NINE]
    light += [_TEN + labels.FINAL_ONE_WORD] + [_TEN + d for d in _ONE_TO_NINE[1:]]
    light += [labels.FINAL_ONE_WORD]
    return [(w, 1000) for w in heavy] + [(w, 900) for w in light]


def _alternation(words) -> str:
    # Longest first, so the regex takes the longest word at each position.
    return "(?:" + "|".join(sorted(set(words), key=lambda w: (-len(w), w))) + ")"


_VOCAB = number_vocabulary()
_VOCAB_REGEX = _alternation(w for w, _ in _VOCAB)
# Thai consonants, vowels and tone marks (not Thai digits or symbols).
_THAI_LETTER = "[ก-ฺเ-๎]"
_THAI_CHAR = "[฀-๿]"


def strip_word(c: str | Column) -> Column:
    """Leading and trailing parentheses and spaces removed."""
    return F.regexp_replace(col_of(c), r"^[() ]+|[() ]+$", "")


def _snap(fragment: Column, max_edits: int) -> Column:
    vocab = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(wt).alias("weight")) for w, wt in _VOCAB])
    scored = F.transform(
        vocab,
        lambda v: F.struct(
            F.levenshtein(fragment, v["w"], max_edits).alias("d"), (-v["weight"]).alias("nw"), v["w"].alias("w")
        ),
    )
    # levenshtein with a threshold gives -1 beyond it.
    best = F.array_min(F.filter(scored, lambda x: x["d"] >= 0))
    return F.coalesce(best["w"], fragment)


def correct_number_word(c: str | Column, max_edits: int = 2) -> Column:
    """Corrected spelling of a Thai number phrase.

    The phrase is stripped of surrounding parentheses and spaces; text without
    a Thai character is returned as is. Otherwise the literal fixes are
    applied, white space is dropped, and a left-to-right scan takes the
    longest vocabulary word at each position; each leftover fragment holding
    a Thai letter snaps to the vocabulary word at the smallest edit distance
    (at most `max_edits`; ties by higher weight, then smaller word).
    """
    return let(strip_word(c), lambda stripped: F.when(stripped.rlike(_THAI_CHAR), let(_fixed(stripped), lambda t: _scan(t, max_edits))).otherwise(stripped))


def _fixed(stripped: Column) -> Column:
    fixed = stripped
    for old, new in labels.NUMBER_WORD_FIXES:
        fixed = F.replace(fixed, F.lit(old), F.lit(new))
    return F.regexp_replace(fixed, r"(?U)\s+", "")


def _scan(fixed: Column, max_edits: int) -> Column:
    fragments = F.split(fixed, _VOCAB_REGEX, -1)
    matches = F.regexp_extract_all(fixed, F.lit(_VOCAB_REGEX), 0)
    snapped = F.transform(fragments, lambda f: F.when(f.rlike(_THAI_LETTER), _snap(f, max_edits)).otherwise(f))
    return F.array_join(F.flatten(F.zip_with(snapped, matches, lambda a, b: F.array(a, b))), "")


# ---------------------------------------------------------------- words to numbers

_D = "(?:" + "|".join(_ONE_TO_NINE) + ")"
_P = "(?:" + "|".join(w for w, _ in _PLACES) + ")"
_TOKEN = f"({_D})?({_P})|{labels.TWENTY_WORD}|(?:{_D}|{labels.FINAL_ONE_WORD})"
_DIGIT_PLACE = f"^({_D})?({_P})$"


def _map(pairs) -> Column:
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])


def _digit_map() -> Column:
    return _map((w, i + 1) for i, w in enumerate(_ONE_TO_NINE))


def _unit_map() -> Column:
    return _map([*((w, i + 1) for i, w in enumerate(_ONE_TO_NINE)), (labels.FINAL_ONE_WORD, 1)])


def _place_map() -> Column:
    return _map(_PLACES)


def _term(t: Column) -> Column:
    """(place, value) of one term: digit + place, a place alone, twenty, or a final digit."""
    dp = F.regexp_extract(t, _DIGIT_PLACE, 1)
    pp = F.regexp_extract(t, _DIGIT_PLACE, 2)
    place = F.when(t == labels.TWENTY_WORD, F.lit(10)).when(pp != "", F.try_element_at(_place_map(), pp)).otherwise(F.lit(1))
    value = (
        F.when(t == labels.TWENTY_WORD, F.lit(20))
        .when(pp != "", F.coalesce(F.try_element_at(_digit_map(), dp), F.lit(1)) * F.try_element_at(_place_map(), pp))
        .otherwise(F.try_element_at(_unit_map(), t))
    )
    return F.struct(place.cast("bigint").alias("place"), value.cast("bigint").alias("value"))


def _group(g: Column, i: Column) -> Column:
    """(ok, value) of the part of a phrase between million words."""
    tokens = F.regexp_extract_all(g, F.lit(_TOKEN), 0)
    terms = F.transform(tokens, _term)
    covered = F.array_join(tokens, "") == g
    start = F.struct(F.lit(10_000_000).cast("bigint").alias("prev"), F.lit(True).alias("ok"))
    decreasing = F.aggregate(
        terms, start, lambda acc, x: F.struct(x["place"].alias("prev"), (acc["ok"] & (x["place"] < acc["prev"])).alias("ok"))
    )["ok"]
    # The final "one" needs a higher place before it in the phrase.
    lone_final_one = (i == 0) & (F.get(tokens, 0) == labels.FINAL_ONE_WORD)
    first_empty = (i == 0) & (g == "")
    ok = covered & decreasing & ~F.coalesce(lone_final_one, F.lit(False)) & ~first_empty
    value = F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, x: acc + x["value"])
    return F.struct(ok.alias("ok"), value.alias("value"))


def words_to_number(c: str | Column) -> Column:
    """Non-negative integer of a corrected Thai number phrase; NULL when it is not well formed."""
    return let(col_of(c), _phrase_value)


def _phrase_value(s: Column) -> Column:
    groups = F.transform(F.split(s, labels.MILLION_WORD, -1), _group)
    all_ok = F.aggregate(groups, F.lit(True), lambda acc, g: acc & g["ok"])
    total = F.aggregate(
        groups, F.lit(0).cast("bigint"), lambda acc, g: F.try_add(F.try_multiply(acc, F.lit(_MILLION).cast("bigint")), g["value"])
    )
    return (
        F.when(s == labels.DIGIT_WORDS[0], F.lit(0).cast("bigint"))
        .when(s.isNull() | (s == ""), F.lit(None).cast("bigint"))
        .when(all_ok, total)
    )


# ---------------------------------------------------------------- numbers to words


def _digit_at(g: Column, p: int) -> Column:
    return ((g % F.lit(10 ** (p + 1))) - (g % F.lit(10**p))) / F.lit(10**p)


def _spell_group(g: Column, higher_before: Column) -> Column:
    """Spelling of 0 <= g < 1,000,000 ('' for 0); `higher_before` marks a higher place earlier in the number."""
    return let(g, lambda v: _spell_bound_group(v, higher_before))


def _spell_bound_group(g: Column, higher_before: Column) -> Column:
    words = F.array(*[F.lit(w) for w in labels.DIGIT_WORDS])
    parts = []
    for p in range(5, 0, -1):
        d = _digit_at(g, p).cast("int")
        place_word = _PLACES[p - 1][0]
        if p == 1:
            w = (
                F.when(d == 0, F.lit(""))
                .when(d == 1, F.lit(_TEN))
                .when(d == 2, F.lit(labels.TWENTY_WORD))
                .otherwise(F.concat(F.element_at(words, d + 1), F.lit(_TEN)))
            )
        else:
            w = F.when(d == 0, F.lit("")).otherwise(F.concat(F.element_at(words, d + 1), F.lit(place_word)))
        parts.append(w)
    u = (g % F.lit(10)).cast("int")
    unit = (
        F.when(u == 0, F.lit(""))
        .when((u == 1) & (higher_before | (g >= 10)), F.lit(labels.FINAL_ONE_WORD))
        .otherwise(F.element_at(words, u + 1))
    )
    parts.append(unit)
    return F.concat(*parts)


def spell_number(c: str | Column) -> Column:
    """Standard Thai spelling of an integer; negatives are prefixed with the word for minus."""
    return let(col_of(c).cast("bigint"), _spell_bound)


def _spell_bound(n: Column) -> Column:
    m = F.abs(n)
    m6 = F.lit(_MILLION).cast("bigint")
    # Six-digit groups from the zero-padded decimal text, exact for any long.
    padded = F.lpad(m.cast("string"), 24, "0")
    g0, g1, g2, g3 = (F.substring(padded, 6 * k + 1, 6).cast("int") for k in range(4))
    mil = F.lit(labels.MILLION_WORD)
    empty = F.lit("")
    spelled = F.concat(
        _spell_group(g0, F.lit(False)),
        F.when(m >= F.lit(10**18), mil).otherwise(empty),
        _spell_group(g1, m >= F.lit(10**18)),
        F.when(m >= F.lit(10**12), mil).otherwise(empty),
        _spell_group(g2, m >= F.lit(10**12)),
        F.when(m >= m6, mil).otherwise(empty),
        _spell_group(g3, m >= m6),
    )
    return (
        F.when(n.isNull() | (n == F.lit(-(2**63)).cast("bigint")), F.lit(None).cast("string"))
        .when(n == 0, F.lit(labels.DIGIT_WORDS[0]))
        .when(n < 0, F.concat(F.lit(labels.MINUS_WORD), spelled))
        .otherwise(spelled)
    )
