"""The closed word classes of Korean: particles, endings, and the most frequent words."""

from collections.abc import Iterator
from typing import NamedTuple

from topicrec.functions.hangul import CLOSED, CODAS, OPEN, get_stem_forms
from topicrec.operators.text import NOUN

# A light verb is a root plus 하다 or 되다. The root may also be a noun, e.g. 공부 in 공부하다.
VERB = "Verb"
LIGHT_VERB = "LightVerb"
PRONOUN = "Pronoun"
OTHER = "Other"

# Particles and copula forms, keyed by the codas they follow. All may follow the plural marker 들.
_PARTICLES_BY_CODA = {
    CLOSED: "이 은 을 과 과의 과는 이랑 이나 이라는 이라고 이라면 이란 이었다 이었습니다 이었던 이에요",
    OPEN: "가 는 를 와 와의 와는 랑 나 라는 라고 라면 였다 였습니다 였던 예요",
    CLOSED.replace("ㄹ", ""): "으로 으로는 으로도 으로서 으로서의 으로써 으로부터",
    f"{OPEN}ㄹ": "로 로는 로도 로서 로서의 로써 로부터",
    CODAS: """의 에 에는 에도 에서 에서는 에서도 에서의 에게 에게는 에게도 에게서 께 께서 한테 도 만
        만은 만을 만이 만의 까지 까지도 부터 처럼 보다 마다 조차 마저 밖에 이다 이며 이고 이자 이지만
        만으로 만으로도 입니다 일까 인가 인지 적인 적으로 적이다""",
}
# Particles that are also verb endings, and so are not evidence that a stem is a noun.
_AMBIGUOUS_PARTICLES = {
    "",
    "은",
    "는",
    "을",
    "도",
    "나",
    "라는",
    "라고",
    "라면",
    "보다",
}

# Verb endings, keyed by the stem form they follow; "-" denotes an empty ending.
_VERB_ENDINGS = {
    "plain": """다 다고 다는 다면 고 게 지 지만 지요 던 거나 기 기도 기를 기에 도록 고자 겠다 겠습니다
        습니다 는다 는다고 는다는""",
    "before ㄴ": "는 는데 는지 는가",
    "으": "며 면 면서 니 니까 나 려고 려는 므로 세요",
    "ㄴ": "- 다 다고 다는 다면 데",
    "ㄹ": "- 까 수록 지",
    "ㅂ": "니다",
    "어": "- 서 도 요 야 라 진다 졌다 지는 준다 낸다 본다 간다 온다",
    "었": "다 다고 다는 고 던 지만 습니다 을 을까 는데 는지 으며 으나 어요",
}
# Endings that identify an unknown verb, adjective or adverb, keyed by the codas they follow.
_UNAMBIGUOUS_VERB_ENDINGS = {
    CODAS: """던 지만 거나 도록 겠다 겠습니다 는데 는지 며 면서 려고 려는 므로 세요 어서 아서 어요 아요
        어야 아야 워 워서 워요 져 져서 져요 려서 려요 쳐 쳐서 겨 겨서 히 없이 듯이 스러운 스럽게
        어진 아진 워진 려진 라진 낸 낼 픈 쁜 힌 힐 뀐 뀔""",
    CLOSED: "는 는다 습니다 으며 으면 으면서 으나 게 다",
    OPEN: "운",
    "ㅆㅎㄶㅀㄵㄺㄻㄼㅄㅍㅌㅈ": "고 지 어 아",
    "ㅎㄶㅀ": "은 을",
    "ㅆ": _VERB_ENDINGS["었"],
    "ㄴ": "다고 다는 다면",
    "ㄹ": "까 수록",
    "ㅂ": "니다",
}
# After an open syllable, these identify a verb only with a longer stem: 바다 and 무게 are nouns.
_AMBIGUOUS_VERB_ENDINGS = ("다", "게")
# These endings follow a verb's base stem, from which its other forms can be derived.
STEM_EVIDENCE_ENDINGS = ("던", "지만", "거나", "도록", "겠다", "는다", "습니다")
# These particles rarely occur as the last syllable of a noun stem.
_HIGH_CONFIDENCE_PARTICLES = ("은", "는", "을", "를", "에")

_FREQUENT_WORDS = {
    OTHER: """그리고 그러나 그런데 그래서 그러므로 따라서 하지만 게다가 또는 또한 혹은 가장 매우 아주
        너무 정말 바로 다시 함께 모두 더욱 훨씬 무척 항상 자주 가끔 이미 아직 먼저 결국 마침내 드디어
        비로소 갑자기 오히려 언제나 과연 그냥 많이 같이 깊이 높이 빨리 멀리 직접 서로 스스로 조금 거의
        모든 어떤 어느 여러 온갖 무슨 이런 그런 저런 위해 위한 통해 대해 대한 관한 얼마나 반드시
        오랜 아무리 도대체 어쩌면 특히 제일 금방 아마 이제 벌써 오직 단지""",
    PRONOUN: "나 너 저 그 이 우리 저희 당신 그녀 이것 그것 저것 여기 거기 누구 무엇 어디",
    NOUN: "것 수 때 곳 등 중 속 책 글 말 삶 일 집 길 눈 손 몸 꿈 힘 돈 밤 날 빛 물 땅 숲 산 봄 꽃 전 후 뒤 앞 편 권",
    VERB: """하다 되다 있다 없다 않다 아니다 같다 싶다 가다 오다 보다 주다 알다 살다 쓰다 읽다 먹다 받다
        찾다 얻다 믿다 담다 열다 풀다 들다 만들다 만나다 떠나다 느끼다 배우다 다루다 그리다 보이다
        보내다 나오다 나누다 바꾸다 이루다 따르다 기다리다 살아가다 보여주다 크다 작다 좋다 많다 길다
        높다 깊다 끝나다 태어나다 일어나다 나타나다 가지다 남기다 지키다 기쁘다 슬프다 나쁘다 바쁘다 힘들다""",
}
_FREQUENT_IRREGULAR_VERBS = {
    "ㄷ": "듣다 걷다 묻다 깨닫다",
    "ㅂ": "돕다 쉽다 어렵다 새롭다",
    "ㅅ": "짓다 낫다",
    "ㅎ": "그렇다 이렇다 어떻다",
    "르": "다르다 모르다 빠르다 부르다 흐르다 오르다",
}
# Common misspellings of endings, mapped to their standard spelling.
SPELLING_CORRECTIONS = {
    "햇다": "했다",
    "됬다": "됐다",
    "함니다": "합니다",
    "슴니다": "습니다",
    "임니다": "입니다",
}


class Ending(NamedTuple):
    """An ending that can follow a stem with part of speech ``pos`` and a final coda in ``after``.

    If ``shape`` is set, the stem must be that form of a known verb. A ``doubtful`` ending needs a
    stem of at least two syllables unless there is corpus evidence for it. An ending with
    ``marks_noun`` only follows nouns.
    """

    ending: str
    pos: str
    after: str = CODAS
    shape: str | None = None
    doubtful: bool = False
    marks_noun: bool = False


ENDINGS_SCHEMA = "ending string, pos string, after string, shape string, doubtful boolean, marks_noun boolean"
WORDS_SCHEMA = "word string, pos string, conjugation string"


def endings() -> Iterator[Ending]:
    """Yield every ending that can follow a stem."""
    yield Ending("", NOUN)
    yield Ending("들", NOUN, doubtful=True)
    for codas, particles in _PARTICLES_BY_CODA.items():
        for particle in particles.split():
            is_low_confidence = (
                len(particle) == 1
                and particle not in _HIGH_CONFIDENCE_PARTICLES
                or particle[0] in "적인"
            )
            yield Ending(
                particle,
                NOUN,
                codas,
                None,
                is_low_confidence,
                particle not in _AMBIGUOUS_PARTICLES,
            )
            if "ㄹ" in codas:
                yield Ending(f"들{particle}", NOUN, doubtful=True, marks_noun=True)
    for stem_form in _VERB_ENDINGS:
        yield from (
            Ending(ending, VERB, shape=stem_form)
            for ending in _get_verb_endings(stem_form)
        )
    for codas, verb_endings in _UNAMBIGUOUS_VERB_ENDINGS.items():
        yield from (Ending(ending, VERB, codas) for ending in verb_endings.split())
    yield from (
        Ending(ending, VERB, OPEN, doubtful=True) for ending in _AMBIGUOUS_VERB_ENDINGS
    )
    for verb in "하되":
        for stem_form, stem in get_stem_forms(verb, irregular=False):
            for conjugated in (
                stem + ending for ending in _get_verb_endings(stem_form)
            ):
                # Adjectives, whose roots are not nouns, have no present-tense or passive form.
                is_action_verb = verb == "되" or conjugated.startswith(("하는", "한다"))
                yield Ending(
                    conjugated,
                    LIGHT_VERB,
                    doubtful=len(conjugated) == 1,
                    marks_noun=is_action_verb,
                )


def iter_frequent_words() -> Iterator[dict[str, str]]:
    """Yield the small built-in dictionary as ``WORDS_SCHEMA`` rows. Callers can add their own."""
    for pos, words in _FREQUENT_WORDS.items():
        yield from (
            {"word": word, "pos": pos, "conjugation": ""} for word in words.split()
        )
    for conjugation, words in _FREQUENT_IRREGULAR_VERBS.items():
        yield from (
            {"word": word, "pos": VERB, "conjugation": conjugation}
            for word in words.split()
        )


def _get_verb_endings(stem_form: str) -> list[str]:
    return [ending.strip("-") for ending in _VERB_ENDINGS[stem_form].split()]
