"""Extract candidate person names from text and score them by their context.

In cased scripts, a candidate is two consecutive capitalised words, a "Surname, Given" pair, or a
single capitalised word after a title, a greeting or initials. In uncased scripts, a candidate must
be anchored on a title or a common name. Candidates are classified later, based on their
highest-scoring context anywhere in the corpus and on how their words are written across it.
"""

import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import regex

from linkcorpus.llm.pii_patterns import Mention

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, SURNAME)
GIVEN = "given_name"
"""The kind for a given name whose gender cannot be inferred from a single mention."""

EVIDENCE_THRESHOLD = 2.0
"""The score at which a candidate counts as a name. The weights below use the same scale."""

_ANNOUNCED = 6.0
_LISTED = 3.5
_PERSONAL_CUE = 1.5
_INITIAL = 0.5
_IMPERSONAL_CUE, _WHOLE_SENTENCE = -2.0, -0.5

# Common given names in Latin, Cyrillic, Greek and Arabic script.
_GIVEN_NAMES = {
    FEMALE: """
        Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel
        Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria Marie Mary
        María Monika Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Ελένη Μαρία Σοφία
        فاطمة عائشة مريم زينب ليلى سارة خديجة""",
    MALE: """
        Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James
        Javier John Joseph José Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Miguel Mohammed
        Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γιάννης Γιώργος Νίκος
        محمد أحمد محمود خالد يوسف إبراهيم مصطفى حسين عبدالله""",
}
# Common Chinese, Japanese and Korean surnames.
_HAN_SURNAMES = (
    "王李张張刘劉陈陳杨楊黄赵趙吴吳周徐孙孫马朱胡郭何林高罗郑梁谢宋唐韩冯邓曹"
)
_JAPANESE_SURNAMES = (
    "佐藤|鈴木|高橋|田中|伊藤|渡辺|山本|中村|小林|加藤|吉田|山田|佐々木|山口|松本|井上"
)
_KOREAN_SURNAMES = "김이박최정강조윤장임한오서신권"
# Characters that are common in Chinese given names.
_HAN_GIVEN = (
    "伟偉芳娜敏静靜丽麗强磊军洋勇艳杰娟涛明秀英霞平刚华華小建志晓玉兰红梅玲婷浩宇鹏辉"
)
# Titles, keyed by the gender they imply.
_TITLES = {
    FEMALE: "mrs ms miss frau madame mme señora sra госпожа السيدة الآنسة الدكتورة الأستاذة",
    MALE: "mr sir herr herrn monsieur señor sr господин السيد الدكتور الأستاذ",
    GIVEN: "dr prof doctor professor",
}
_HONORIFICS = (
    "先生|女士|小姐|教授|博士|医生|老师|さん|さま|様|氏|君|ちゃん|と申します|씨|님"
)
# Self-introduction phrases and surname particles.
_INTRODUCTION = "(?i:my name is|ich heiße|je m['’]appelle|me llamo|меня зовут|اسمي)"
_PARTICLES = "da|de|del|den|der|di|du|la|van|von"
# Greetings, sign-offs, generic addressees, and labels of form fields that hold person names.
_GREETINGS = (
    "Dear|Hello|Hey|Hi|Thanks|Hallo|Liebe|Lieber|Bonjour|Cher|Chère|Hola|Привет"
)
_FAREWELLS = (
    "[Rr]egards|[Ss]incerely|Best|Cheers|Thanks|Yours|Grüßen?|Cordialement|Saludos"
)
_GENERIC_ADDRESSEES = """all colleague colleagues customer diary editor everybody everyone folks friend
    friends guys madam reader readers team user world"""
_PERSON_FIELDS = "(?i:authors?|customer|employee|name|patient|signed|student)"
# Context cues: words that tend to precede a person name, follow one, or precede a thing or place.
_BEFORE_PERSON = """and ask asked by call called cc contact dear hello hi interviewed married meet
    met regards said says sincerely tell thank thanks told with wrote avec con et mit und y и с"""
_AFTER_PERSON = """agreed and asked called died explained has met replied said says spoke thinks
    told visited who works wrote dijo dit et sagte schrieb und y и сказал сказала"""
_BEFORE_NON_PERSON = (
    "a an at in into near on the this am au das dem der die el en im la le les в на"
)
# Words excluded from names even when capitalised, and words that mark a run as a non-person entity.
_FUNCTION_WORDS = """as but for from he her his how i if is it its my no not of or our she so that
    their then there these they to was we what when where which why yes you your"""
_NON_PERSON_NOUNS = """academy agreement airport association avenue bank bay beach bridge center centre church
    city club college commons company corp corporation council county department foundation group
    hospital hotel inc institute island kingdom lake library licence license ltd mountain museum new
    north ocean office party policy press republic reserved river road san school service
    society software south square states station street system times union university valley"""

_KIND_BY_GIVEN_NAME = {
    name.lower(): kind for kind, names in _GIVEN_NAMES.items() for name in names.split()
}
_KIND_BY_TITLE = {
    title: kind for kind, titles in _TITLES.items() for title in titles.split()
}
_PRECEDING_CUE_WEIGHTS = dict.fromkeys(_BEFORE_PERSON.split(), _PERSONAL_CUE)
_PRECEDING_CUE_WEIGHTS |= dict.fromkeys(_BEFORE_NON_PERSON.split(), _IMPERSONAL_CUE)
_FOLLOWING_CUE_WEIGHTS = dict.fromkeys(_AFTER_PERSON.split(), _PERSONAL_CUE)
_NAME_STOP_WORDS = frozenset(
    [*_PRECEDING_CUE_WEIGHTS, *_KIND_BY_TITLE, *_FUNCTION_WORDS.split()]
)
_NAME_STOP_WORDS |= frozenset(_GREETINGS.lower().split("|"))
_GENERIC_ADDRESSEE_SET = frozenset(_GENERIC_ADDRESSEES.split())
_NON_PERSON_NOUN_SET = frozenset(_NON_PERSON_NOUNS.split())
_MAX_NAME_WORDS = 4

_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,30}+(?:-\p{Lu}\p{L}{1,30}+)?\b"
_ANY_NAME = regex.compile(rf"\b{_CAPITALISED}")
_CAPITALISED_RUN = regex.compile(
    rf"\b(?P<word>{_CAPITALISED})"
    rf"(?: (?:\p{{Lu}}\. ?){{0,3}}(?:(?:{_PARTICLES}) ){{0,2}}(?P<word>{_CAPITALISED}))*+"
)
_TITLE_FORMS = "|".join([*map(str.title, _KIND_BY_TITLE), "господин", "госпожа"])
# These patterns are matched in reverse from the start of a name.
_TITLE_OR_INTRODUCTION = regex.compile(
    rf"(?r)\b(?:(?:(?P<title>{_TITLE_FORMS})\.? ){{1,3}}|{_INTRODUCTION} )"
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{_PARTICLES}) ){{0,2}}"
)
_WORD_BEFORE = regex.compile(r"(?r)\b(\p{L}{1,12}),?\s")
_SENTENCE_END = regex.compile(r"(?r)[.!?]\s")
_LETTER_FORMS = rf"(?:{_GREETINGS}),? |(?:{_FAREWELLS}),\s{{1,4}}"
_SALUTATION = regex.compile(rf"(?r)\b(?:{_LETTER_FORMS})")
# At the start of a sentence, a letter with a full stop is more often a list marker than an initial.
_INITIALS = regex.compile(r"(?r)(?<=[\p{L},:;&] |\()(\p{Lu}\. ){1,3}")
_FIELD = regex.compile(rf"(?r)\b{_PERSON_FIELDS}: (?:[^\n:]{{1,200}}; )?")

_INVERTED_NAME = regex.compile(
    rf"\b({_CAPITALISED}), ({_CAPITALISED})(?! {_CAPITALISED})"
)
_SALUTATION_END = regex.compile(r"[,.:!?\r\n]|\Z")
_WORD_AFTER = regex.compile(r",? (\p{L}{1,12})\b")
# Suffixes of Russian surnames and patronymics, which mark gender and are preserved in the text.
_GENDERED_ENDING = regex.compile(
    r"(?<=..)(?:ова?|ева?|ина?|ский|ская|[ое]вич|[ое]вна)$"
)

_ARABIC_TITLES, _ARABIC_GIVEN = (
    "|".join(regex.findall(r"\p{Arabic}+", " ".join(words)))
    for words in (_KIND_BY_TITLE, _KIND_BY_GIVEN_NAME)
)
_ARABIC_NAME = regex.compile(
    rf"\bو?(?:(?P<title>{_ARABIC_TITLES}|{_INTRODUCTION}) (?P<word>\p{{Arabic}}++)"
    rf"|(?P<word>{_ARABIC_GIVEN})(?= \p{{Arabic}}))"
    r"(?: (?:بن |بنت )?(?!(?:في|من|إلى|على|عن|مع)\b)(?P<word>\p{Arabic}++))?"
)
_CJK_CHAR = r"[\p{Han}\p{Hangul}]"
_CJK_NAME = regex.compile(
    rf"(?P<surname>{_JAPANESE_SURNAMES}|[{_HAN_SURNAMES}]|\b[{_KOREAN_SURNAMES}]"
    rf"|(?<=我叫|名叫|姓名[:：])\p{{Han}}|(?<!\p{{Han}})\p{{Han}}{{2}}(?=\p{{Han}}{{0,2}}さん))"
    r"(?:(?<=\p{Han}{2}) )?"
    rf"(?P<given>(?:(?!{_HONORIFICS}|[的是在和与说說了]){_CJK_CHAR}){{0,2}})"
)
_CJK_BEFORE = regex.compile(
    r"(?r)(?P<announced>我叫|名叫|姓名[:：]|名前は)|[和与]|[^\p{Han}]|^"
)
_CJK_AFTER = regex.compile(
    rf"(?P<announced> ?(?:{_HONORIFICS}))|[和与说說是在]|(?<=\p{{Han}})(?!\p{{Han}})"
)


class Candidate(NamedTuple):
    """A candidate full ``name``, its evidence score in this context, and one mention per word."""

    name: str
    evidence: float
    parts: list[Mention]


def _part(word: str, start: int, kind: str) -> Mention:
    value = word.lower()
    kind = _KIND_BY_GIVEN_NAME.get(word.lower(), kind)
    stem = _GENDERED_ENDING.sub("", value) if kind == SURNAME else value
    return Mention(start, start + len(word) - len(value) + len(stem), kind, stem)


def _make_candidate(evidence: float, parts: list[Mention]) -> Candidate:
    return Candidate(" ".join(part.value for part in parts), evidence, parts)


def _score_context(text: str, start: int, stop: int) -> float:
    """Score how strongly the words around a span suggest that it is a person name."""
    before = _WORD_BEFORE.match(text, 0, start)
    after = _WORD_AFTER.match(text, stop)
    evidence = _PRECEDING_CUE_WEIGHTS.get(
        before and before[1].lower(), 0
    ) + _FOLLOWING_CUE_WEIGHTS.get(after and after[1], 0)
    return evidence + _PERSONAL_CUE * bool(_FIELD.match(text, 0, start))


def _find_single_word_names(text: str, word: str, start: int) -> Iterator[Candidate]:
    """Yield a candidate for a surname after initials, or a given name in a greeting or sign-off."""
    stop = start + len(word)
    if initials := _INITIALS.match(text, 0, start):
        evidence = _INITIAL * len(initials.captures(1)) + _score_context(
            text, initials.start(), stop
        )
        yield _make_candidate(evidence, [_part(word, start, SURNAME)])
    elif _SALUTATION_END.match(text, stop) and _SALUTATION.match(text, 0, start):
        evidence = _PERSONAL_CUE + _LISTED * (word.lower() in _KIND_BY_GIVEN_NAME)
        yield _make_candidate(evidence, [_part(word, start, GIVEN)])


def _score_word_run(text: str, words: list[tuple[str, int]]) -> Iterator[Candidate]:
    """Yield scored candidates for a capitalised run's bigrams, or a single word with a name cue."""
    start = words[0][1]
    stop = words[-1][1] + len(words[-1][0])
    title_or_intro = _TITLE_OR_INTRODUCTION.match(text, 0, start)
    is_non_person = any(word.lower() in _NON_PERSON_NOUN_SET for word, _ in words)
    if not title_or_intro and (len(words) == 1 or is_non_person):
        word = words[0][0]
        if not (
            is_non_person or word.isupper() or word.lower() in _GENERIC_ADDRESSEE_SET
        ):
            yield from _find_single_word_names(text, word, start)
        return
    titles = title_or_intro.captures("title") if title_or_intro else []
    gender = min(
        {_KIND_BY_TITLE.get(title.lower()) for title in titles} & {FEMALE, MALE},
        default=GIVEN,
    )
    first_kind = SURNAME if titles and len(words) == 1 else gender
    parts = [
        _part(*words[0], first_kind),
        *(_part(*word, SURNAME) for word in words[1:]),
    ]

    has_initials = "." in text[start:stop]
    evidence = _ANNOUNCED * bool(title_or_intro) + _PERSONAL_CUE * has_initials
    evidence += _score_context(text, start, stop)
    if text.startswith(".", stop) and _SENTENCE_END.match(text, 0, start):
        evidence += _WHOLE_SENTENCE
    scripts = {unicodedata.name(word[0], "").partition(" ")[0] for word, _ in words}
    is_listed = False
    has_name_shape = len(scripts) == 1 and not text[start:stop].isupper()
    for pair in pairwise(parts) if len(parts) > 1 else [parts]:
        is_listed |= pair[0].value in _KIND_BY_GIVEN_NAME
        if title_or_intro or is_listed or has_name_shape:
            yield _make_candidate(evidence + _LISTED * is_listed, list(pair))


def _find_capitalised_names(text: str) -> Iterator[Candidate]:
    for run in _CAPITALISED_RUN.finditer(text):
        tokens = zip(run.captures("word"), run.starts("word"))
        for is_name, words in groupby(
            tokens, lambda token: token[0].lower() not in _NAME_STOP_WORDS
        ):
            words = list(words)
            if (
                is_name
                and len({word.lower() for word, _ in words})
                == len(words)
                <= _MAX_NAME_WORDS
            ):
                yield from _score_word_run(text, words)


def _find_inverted_names(text: str) -> Iterator[Candidate]:
    """Yield "Surname, Given" candidates.

    Place names share this format, so outside a form field only a listed or known name can reach
    the threshold.
    """
    for match in _INVERTED_NAME.finditer(text):
        surname, given = words = match[1].lower(), match[2].lower()
        if surname == given or any(
            word in _NAME_STOP_WORDS or word in _NON_PERSON_NOUN_SET for word in words
        ):
            continue
        if _FIELD.match(text, 0, match.start()):
            evidence = _PERSONAL_CUE
        else:
            evidence = (
                min(_score_context(text, *match.span()), 0)
                if given in _KIND_BY_GIVEN_NAME
                else _IMPERSONAL_CUE
            )
        parts = [
            _part(match[2], match.start(2), GIVEN),
            _part(match[1], match.start(), SURNAME),
        ]
        yield _make_candidate(evidence, parts)


def _find_arabic_names(text: str) -> Iterator[Candidate]:
    for match in _ARABIC_NAME.finditer(text):
        kinds = (_KIND_BY_TITLE.get(match["title"], GIVEN), SURNAME)
        parts = [*map(_part, match.captures("word"), match.starts("word"), kinds)]
        yield _make_candidate(_ANNOUNCED if match["title"] else _LISTED, parts)


def _east_asian_name_candidates(text: str) -> Iterator[Candidate]:
    """Yield a candidate for each possible length of a CJK name, since no delimiter marks its end."""
    for match in _CJK_NAME.finditer(text):
        surname = _part(match["surname"], match.start(), SURNAME)
        before = _CJK_BEFORE.match(text, 0, surname.start)
        start = match.start("given")
        for stop in range(start, match.end() + 1):
            after = _CJK_AFTER.match(text, stop)
            given = text[start:stop]
            parts = [surname, _part(given, start, GIVEN)] if given else [surname]
            if after and (after["announced"] or before and before["announced"]):
                yield _make_candidate(_ANNOUNCED, parts)
            elif given:
                is_likely = before and after or not given.strip(_HAN_GIVEN)
                yield _make_candidate(
                    _LISTED if is_likely else 2 * _IMPERSONAL_CUE, parts
                )


# Each search is keyed by a cheap prefilter regex that matches any text containing such a name.
NAME_SEARCHES = {
    rf"\p{{Lu}}\pL+ (?:(?:{_PARTICLES}) )*\p{{Lu}}"
    rf"|(?:{_TITLE_FORMS}|{_INTRODUCTION})\.? "
    rf"|(?:{_LETTER_FORMS}|\p{{Lu}}\. )\p{{Lu}}": _find_capitalised_names,
    r"\p{Lu}\pL+, \p{Lu}": _find_inverted_names,
    r"\p{Arabic}": _find_arabic_names,
    r"\p{Han}|\p{Hangul}": _east_asian_name_candidates,
}


def find_name_part_mentions(text: str, kinds: dict[str, str]) -> Iterator[Mention]:
    """Yield all mentions of the name parts in ``kinds``, including standalone first or last names."""
    for match in _ANY_NAME.finditer(text) if kinds else ():
        for mention in (
            _part(match[0], match.start(), kind) for kind in (GIVEN, SURNAME)
        ):
            if mention.value in kinds:
                yield mention._replace(kind=kinds[mention.value])
    uncased = [
        regex.escape(value)
        for value in kinds
        if len(value) > 1 and value == value.upper()
    ]
    for match in regex.finditer("|".join(uncased), text) if uncased else ():
        yield Mention(*match.span(), kinds[match[0]], match[0])
