"""Generate format-preserving surrogates for entities, deterministically from a secret key.

Names keep their script and gender, card and account numbers their checksums, and addresses their
format. Each *attempt* gives another surrogate, and the format is relaxed every few attempts so
that a collision can be resolved even when all values of the exact format are taken.
"""

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from wardhouse.llm.entities import GROUPED_KINDS, iban_remainder
from wardhouse.llm.names import FAMILY_NAME, FEMALE_NAME, MALE_NAME, NAME_KINDS

_ATTEMPTS_PER_FORMAT = 3

# Consonants and vowels used in generated names, by script.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρστφχ", "αειο"),
}

# Suffixes of female and male given names, by script.
_GIVEN_ENDINGS = {
    "LATIN": (("a", "ia", "ina", "ella"), ("o", "an", "us", "ard")),
    "CYRILLIC": (("а", "ия", "ина"), ("ий", "ан", "ор")),
    "GREEK": (("α", "ία", "ίνη"), ("ος", "ης", "ας")),
}

# Gendered family name suffixes, female before male. Surrogates preserve them.
_FAMILY_ENDINGS = (
    *("ová", "ska", "ова", "ева", "ина", "ская", "ου", "η"),
    *("ski", "ов", "ев", "ин", "ский", "ος", "ης", "ας"),
)

# Characters of female, male and family names, for scripts with one character per syllable.
_NAME_CHARACTERS = {
    "CJK": (
        "芳娜敏静娟霞秀玲婷雪琳美",
        "强磊勇杰涛明超平峰浩健太",
        "宋唐曹彭曾田董袁潘杜程魏",
    ),
    "HANGUL": (
        "미숙희은혜경아윤린연나예",
        "준호철훈석태혁우동규재범",
        "오한신권황안송류홍문배백",
    ),
}


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, message: str) -> None:
        seed = hmac.digest(key, message.encode(), "sha256")
        self._blocks = (
            hmac.digest(seed, str(counter).encode(), "sha256") for counter in count()
        )
        self._pool = 0

    def choice(self, options: Sequence):
        if self._pool.bit_length() < 64:
            self._pool = int.from_bytes(next(self._blocks))
        self._pool, index = divmod(self._pool, len(options))
        return options[index]


def invent(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate the surrogate for a mention's ``value``, in the same normalised form."""
    draws = _KeyedRandom(key, f"{kind}\n{attempt}\n{value}")
    relaxation = attempt // _ATTEMPTS_PER_FORMAT
    if kind in NAME_KINDS:
        return _generate_name(draws, kind, value, relaxation)
    if kind == "email":
        address, dot, tld = value.rpartition(".")
        return _generate_same_format(draws, "x" * relaxation + address) + dot + tld
    if kind == "secret":
        is_hex = set(value) <= set(string.hexdigits)
        return _generate_same_format(
            draws, value + "0" * relaxation, letters=6 if is_hex else 26
        )
    if kind == "ip_address":
        return ".".join(
            str(draws.choice(_octet_range(octet, relaxation)))
            for octet in value.split(".")
        )
    if kind == "ipv6_address":
        return ":".join(
            f"{draws.choice(_hextet_range(hextet)):04x}" for hextet in value.split(":")
        )
    return _NUMBER_GENERATORS[kind](draws, value)


def match_original_format(surrogate: str, kind: str, original: str) -> str:
    """Apply the punctuation and capitalisation of the ``original`` mention to the surrogate."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate.lower() if original.islower() else surrogate)
        return "".join(next(chars) if char.isalnum() else char for char in original)
    if kind == "ipv6_address":
        groups = iter(
            re.findall(
                r"[^:0]\w*", surrogate.upper() if original.isupper() else surrogate
            )
        )
        return re.sub(r"[^:0]\w*", lambda _: next(groups), original)
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.title()
    uppercase_indices = {i for i, char in enumerate(original) if char.isupper()}
    chars = (
        char.upper() if i in uppercase_indices else char
        for i, char in enumerate(surrogate)
    )
    return "".join(chars)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a card number with a valid check digit."""
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _replacement_chars(char: str, letters: int) -> Sequence[str]:
    """Return candidate replacements for ``char`` with the same script and case or digit class."""
    if not char.isalnum():
        return char
    if char in string.digits:
        return string.digits
    if _get_script(char) == "LATIN":
        return (string.ascii_uppercase if char.isupper() else string.ascii_lowercase)[
            :letters
        ]
    range_start = ord(char) & ~0x3F
    return [
        candidate
        for candidate in map(chr, range(range_start, range_start + 0x40))
        if (_get_script(candidate), unicodedata.category(candidate))
        == (_get_script(char), unicodedata.category(char))
    ]


def _generate_same_format(draws: _KeyedRandom, value: str, letters: int = 26) -> str:
    return "".join(draws.choice(_replacement_chars(char, letters)) for char in value)


def _generate_name(draws: _KeyedRandom, kind: str, value: str, relaxation: int) -> str:
    script = _get_script(value[0])
    if "-" in value:
        return "-".join(
            _generate_name(draws, kind, part, relaxation) for part in value.split("-")
        )
    if script in _NAME_CHARACTERS:
        female, male, family = _NAME_CHARACTERS[script]
        chars = {FEMALE_NAME: female, MALE_NAME: male, FAMILY_NAME: family}.get(
            kind, female + male
        )
        return "".join(draws.choice(chars) for _ in range(len(value) + relaxation))
    if script not in _CONSONANTS_AND_VOWELS:
        return _generate_same_format(draws, value + value[-1] * relaxation)
    if kind == FAMILY_NAME:
        suffixes = [suffix for suffix in _FAMILY_ENDINGS if value.endswith(suffix)] or [
            ""
        ]
    else:
        female, male = _GIVEN_ENDINGS[script]
        suffixes = {FEMALE_NAME: female, MALE_NAME: male}.get(kind, female + male)
    suffix = draws.choice(suffixes)
    num_syllables = max((len(value) - len(suffix)) // 2, 1) + relaxation
    return (
        "".join(
            draws.choice(_CONSONANTS_AND_VOWELS[script][n % 2])
            for n in range(2 * num_syllables + 1)
        )
        + suffix
    )


def _octet_range(octet: str, relaxation: int) -> range:
    """Return octet values with the same digit count, or all values once the format is relaxed."""
    return (
        range(256)
        if relaxation
        else (range(1, 10), range(10, 100), range(100, 255))[len(octet) - 1]
    )


def _hextet_range(hextet: str) -> range:
    """Return values with the same hex digit count. Zero is preserved, since it may be omitted."""
    num_digits = len(hextet.lstrip("0"))
    return range(16**num_digits // 16, 16**num_digits)


def _generate_mac(draws: _KeyedRandom, value: str) -> str:
    """Generate a MAC address with the same vendor prefix (OUI)."""
    return value[:6] + "".join(draws.choice("0123456789ABCDEF") for _ in value[6:])


def _generate_card_number(draws: _KeyedRandom, value: str) -> str:
    """Generate a card number with the same network and Luhn check result as the original."""
    body = value[0] + _generate_same_format(draws, value[1:-1])
    return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)


def _generate_iban(draws: _KeyedRandom, value: str) -> str:
    country = value[:2]
    account = _generate_same_format(draws, value[4:])
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_phone_or_ssn(draws: _KeyedRandom, value: str) -> str:
    """Generate a number whose first digit is valid for both phone and social security numbers."""
    return draws.choice("2345678") + _generate_same_format(draws, value[1:])


_NUMBER_GENERATORS = {
    "card": _generate_card_number,
    "iban": _generate_iban,
    "phone": _generate_phone_or_ssn,
    "ssn": _generate_phone_or_ssn,
    "mac_address": _generate_mac,
}
