"""Detect person names in text.

Names are detected from context cues: a title, an introduction phrase, or a known given name before
a capitalized word. Chinese, Japanese and Korean names require a common family name and an
honorific. Once detected, a name is also matched where it appears without a cue in the same text.
"""

import re
from collections.abc import Iterator, Mapping

import regex

FEMALE_NAME, MALE_NAME, GIVEN_NAME, FAMILY_NAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "family_name",
)

# Common given names that are rarely ordinary words, in Latin, Cyrillic and Greek script.
_FEMALE_NAMES = """
    aisha alice ana anna barbara camille carmen claire elena elizabeth emily emma fatima hannah
    isabel jane jennifer jessica julia laura linda lucía margaret maria marie mary maría monika
    nathalie olivia patricia priya sabine sarah sofia sophie susan ursula
    анна екатерина елена ирина мария наталья ольга светлана татьяна
    αικατερίνη ελένη μαρία σοφία
"""
_MALE_NAMES = """
    ahmed andreas antonio bob carlos charles daniel david françois george hans jacques james javier
    john joseph josé juan klaus luis michael miguel mohammed nicolas paul peter pierre rahul richard
    robert stefan thomas william wolfgang
    александр алексей андрей владимир дмитрий иван михаил николай сергей
    γεώργιος δημήτριος ιωάννης νικόλαος
"""
GIVEN_NAMES = dict.fromkeys(_FEMALE_NAMES.split(), FEMALE_NAME) | dict.fromkeys(
    _MALE_NAMES.split(), MALE_NAME
)

# Maps each title to the kind of given name that follows it.
_TITLES = {
    **dict.fromkeys(
        ("Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"), FEMALE_NAME
    ),
    **dict.fromkeys(("Herr", "Monsieur", "Mr", "Señor", "Sir"), MALE_NAME),
    **dict.fromkeys(("Dr", "Prof"), GIVEN_NAME),
}

# Lowercase self-introduction phrases that precede a name.
_INTRODUCTIONS = (
    *("my name is", "mein name ist", "ich heiße", "je m'appelle", "me llamo"),
    *("меня зовут", "με λένε"),
)

# The most common Japanese, Chinese and Korean family names.
_EAST_ASIAN_FAMILY_NAMES = """
    佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤
    王 李 张 張 刘 劉 陈 陳 杨 楊 黄 黃 赵 趙 吴 吳 徐 孙 孫 朱
    김 이 박 최 정 강 조 윤 장 임
"""

# Maps each East Asian honorific suffix to the kind of given name that precedes it.
_HONORIFICS = {
    **dict.fromkeys(("女士", "小姐"), FEMALE_NAME),
    **dict.fromkeys(("先生", "くん"), MALE_NAME),
    **dict.fromkeys(("教授", "さん", "様", "씨"), GIVEN_NAME),
}

_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?\b"
_TITLE_PATTERN = "|".join(_TITLES)
_GIVEN_NAME_PATTERN = "|".join(name.capitalize() for name in GIVEN_NAMES)
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})\.? (?:(?!(?:{_TITLE_PATTERN})\b)(?P<given>{_NAME_PATTERN}) )?|(?P<given>{_GIVEN_NAME_PATTERN}) )"
    rf"(?:(?P<given>{_GIVEN_NAME_PATTERN}) |\p{{Lu}}\. )*(?!(?:{_TITLE_PATTERN})\b)(?P<family>{_NAME_PATTERN})"
)
_INTRODUCTION_PATTERN = f"(?i:{'|'.join(_INTRODUCTIONS)})"
_INTRODUCED_NAME_PATTERN = regex.compile(
    rf"\b{_INTRODUCTION_PATTERN} (?!(?:{_TITLE_PATTERN})\b)(?P<given>{_NAME_PATTERN})(?: (?P<family>{_NAME_PATTERN}))?"
)
_HONORIFIC_PATTERN = "|".join(_HONORIFICS)
_EAST_ASIAN_FAMILY_PATTERN = f"(?P<family>{'|'.join(_EAST_ASIAN_FAMILY_NAMES.split())})"
_EAST_ASIAN_GIVEN_PATTERN = r"(?P<given>\p{Han}{1,2}|\p{Hangul}{2})"
_NAME_WITH_HONORIFIC_PATTERN = regex.compile(
    rf"(?<!\p{{Hangul}}){_EAST_ASIAN_FAMILY_PATTERN}{_EAST_ASIAN_GIVEN_PATTERN}? ?(?P<title>{_HONORIFIC_PATTERN})"
)
_FAMILY_FIRST_PATTERN = regex.compile(
    f"{_EAST_ASIAN_FAMILY_PATTERN}(?={_EAST_ASIAN_GIVEN_PATTERN})"
)
_WORD_PATTERN = re.compile(r"\w+(?:-\w+|['’]\w{3,})?")

# Prefilter that matches every line in which :func:`find_cued_names` can find a name.
NAME_PREFILTER_PATTERN = rf"(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}|{_INTRODUCTION_PATTERN})\.? |{_HONORIFIC_PATTERN}"

# (entity kind, (start, end))
EntitySpan = tuple[str, tuple[int, int]]


def find_cued_names(line: str) -> Iterator[EntitySpan]:
    """Yield names identified by a context cue. ``GIVEN_NAMES`` overrides the inferred kind."""
    for pattern in (
        _PERSON_PATTERN,
        _INTRODUCED_NAME_PATTERN,
        _NAME_WITH_HONORIFIC_PATTERN,
    ):
        for match in pattern.finditer(line):
            title = match.groupdict().get("title")
            given_kind = _TITLES.get(title) or _HONORIFICS.get(title, GIVEN_NAME)
            for group, kind in (("given", given_kind), ("family", FAMILY_NAME)):
                for name, span in zip(match.captures(group), match.spans(group)):
                    yield GIVEN_NAMES.get(name.lower(), kind), span


def find_name_occurrences(
    text: str, kind_by_name: Mapping[str, str]
) -> Iterator[EntitySpan]:
    """Yield every occurrence of the names in ``kind_by_name``, whose keys must be lowercase.

    In caseless scripts, capitalization cannot identify a single character as a name, so a match
    requires a family name immediately followed by a given name.
    """
    for word in _WORD_PATTERN.finditer(text):
        if word[0][0].isupper() and (kind := kind_by_name.get(word[0].lower())):
            yield kind, word.span()
    for match in _FAMILY_FIRST_PATTERN.finditer(text):
        given_name = (
            match["given"] if match["given"] in kind_by_name else match["given"][0]
        )
        if match["family"] in kind_by_name and given_name in kind_by_name:
            yield FAMILY_NAME, match.span()
            yield kind_by_name[given_name], (match.end(), match.end() + len(given_name))
