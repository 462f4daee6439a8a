"""Hangul jamo decomposition and verb stem conjugation."""

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vowels and codas (final consonants) in Unicode order; a space represents an open syllable.
VOWELS = "ㅏㅐㅑㅒㅓㅔㅕㅖㅗㅘㅙㅚㅛㅜㅝㅞㅟㅠㅡㅢㅣ"
CODAS = " ㄱㄲㄳㄴㄵㄶㄷㄹㄺㄻㄼㄽㄾㄿㅀㅁㅂㅄㅅㅆㅇㅈㅊㅋㅌㅍㅎ"
OPEN, CLOSED = CODAS[0], CODAS[1:]
SYLLABLES = r"\A[가-힣]++\z"
# Maps a stem's last vowel to its contraction with the ending 아 or 어.
_CONTRACTIONS = {
    "ㅗ": "ㅘ",
    "ㅜ": "ㅝ",
    "ㅣ": "ㅕ",
    "ㅚ": "ㅙ",
    **{v: v for v in "ㅏㅐㅓㅔㅕ"},
}


def last_coda(word: Column | str) -> Column:
    """Return the coda of a Hangul word's last syllable, or ``OPEN`` if it has none."""
    coda_index = F.pmod(F.ascii(F.right(word, F.lit(1))) - ord("가"), len(CODAS))
    return F.lit(CODAS).substr(coda_index + 1, F.lit(1))


def get_stem_forms(stem: str, irregular: bool) -> list[tuple[str, str]]:
    """Return (form, spelling) pairs of a verb or adjective stem for each class of endings.

    ``irregular`` marks a stem ending in ㄷ, ㅂ, ㅅ, ㅎ or 르 that changes before a vowel.
    """
    coda = _get_last_vowel_and_coda(stem)[1]
    eu_form = stem if coda in (OPEN, "ㄹ") else f"{stem}으"
    if irregular:
        open_stem = _replace_last_jamo(stem, coda=OPEN)
        irregular_forms = {
            "ㄷ": f"{_replace_last_jamo(stem, coda='ㄹ')}으",
            "ㅂ": f"{open_stem}우",
            "ㅅ": f"{open_stem}으",
            "ㅎ": open_stem,
        }
        eu_form = irregular_forms.get(coda, eu_form)
    infinitives = _get_infinitives(stem, eu_form, irregular)
    return [
        ("plain", stem),
        ("before ㄴ", _replace_last_jamo(stem, coda=OPEN) if coda == "ㄹ" else stem),
        ("으", eu_form),
        *((jamo, _replace_last_jamo(eu_form, coda=jamo)) for jamo in "ㄴㄹㅂ"),
        *(("어", infinitive) for infinitive in infinitives),
        *(
            ("었", _replace_last_jamo(infinitive, coda="ㅆ"))
            for infinitive in infinitives
        ),
    ]


def _get_infinitives(stem: str, eu_form: str, irregular: bool) -> list[str]:
    vowel, coda = _get_last_vowel_and_coda(stem)
    harmony_vowel = (
        _get_last_vowel_and_coda(stem[:-1])[0]
        if (vowel, coda) == ("ㅡ", OPEN) and len(stem) > 1
        else vowel
    )
    ending_vowel = "ㅏ" if harmony_vowel in "ㅏㅑㅗ" else "ㅓ"
    ending = _replace_last_jamo("아", ending_vowel)
    if stem.endswith("하"):
        return [f"{stem[:-1]}해", f"{stem}여"]
    if irregular and stem[1:].endswith("르"):
        return [
            _replace_last_jamo(stem[:-1], coda="ㄹ")
            + _replace_last_jamo("르", ending_vowel)
        ]
    if irregular and coda == "ㅂ":
        return [
            _replace_last_jamo(
                eu_form, "ㅘ" if len(stem) == 1 and vowel == "ㅗ" else "ㅝ"
            )
        ]
    if irregular and coda == "ㅎ":
        return [_replace_last_jamo(eu_form, "ㅒ" if vowel == "ㅑ" else "ㅐ")]
    if coda != OPEN:
        return [eu_form[: len(stem)] + ending]
    if vowel == "ㅡ":
        return [_replace_last_jamo(stem, ending_vowel)]
    contracted = (
        [_replace_last_jamo(stem, _CONTRACTIONS[vowel])]
        if vowel in _CONTRACTIONS
        else []
    )
    return contracted if vowel in "ㅏㅓㅕ" else [stem + ending, *contracted]


def _get_last_vowel_and_coda(word: str) -> tuple[str, str]:
    onset_vowel_index, coda = divmod(ord(word[-1]) - ord("가"), len(CODAS))
    return VOWELS[onset_vowel_index % len(VOWELS)], CODAS[coda]


def _replace_last_jamo(
    word: str, vowel: str | None = None, coda: str | None = None
) -> str:
    """Replace the vowel or coda of the word's last syllable."""
    old_vowel, old_coda = _get_last_vowel_and_coda(word)
    offset = (VOWELS.index(vowel or old_vowel) - VOWELS.index(old_vowel)) * len(CODAS)
    offset += CODAS.index(coda or old_coda) - CODAS.index(old_coda)
    return word[:-1] + chr(ord(word[-1]) + offset)
