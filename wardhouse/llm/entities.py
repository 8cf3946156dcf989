"""Detect PII and credentials in text.

Structured values are matched by regex, and names by the context cues in :mod:`wardhouse.llm.names`.
"""

from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from wardhouse.llm.arrays import offsets_from_sizes
from wardhouse.llm.names import (
    NAME_PREFILTER_PATTERN,
    NAME_KINDS,
    EntitySpan,
    find_cued_names,
    find_name_occurrences,
)

# Entity kinds whose separators are ignored when comparing values.
GROUPED_KINDS = ("iban", "card", "ssn", "phone", "mac_address")

_MIN_IBAN_LENGTH = 15

# Groups are named by entity kind and exclude text to preserve: a label, prefix or country code.
_STRUCTURED_PII_PATTERN = regex.compile(
    r"""
    (?<![\w.%+-]) (?P<email> [\w.%+-]++ @ [\w-]++ (?:\.[\w-]++)+ )
  | (?i: token | secret | passw(?:or)?d | (?:api|access|secret|private)[_-]?key ) ["']? \ * [:=] \ *
        (?: ["'] (?P<secret> (?=[^\s"']*[^\W_]) [^\s"']{8,}+ )
          | (?P<secret> (?=[\w+/-]*\d) [\w+/-]{8,}+ (?:\.[\w+/-]++)*+ ) )
  | (?<![\w.-]) (?:
        Bearer \  (?P<secret> (?=[\w+/-]*[0-9]) [\w+/-]{16,}+ (?:\.[\w+/-]++)*+ )
      | eyJ (?P<secret> [\w-]{8,}+ \. [\w-]++ \. [\w-]++ ) )
  | (?<!\w) (?:
        (?: AKIA | gh[opsu]_ | [sp]k_(?:live|test)_ | sk- | xox[abp]- )
            (?P<secret> (?=[\w-]{0,64}[\dA-Z]) [\w-]{16,}+ )
      | (?<![0-9]\.) (?P<ip_address> OCTET (?:\. OCTET){3} ) (?!\.[0-9])
      | (?<!\b HEX{2} [:-]) (?P<mac_address> HEX{2} (?: (?: : HEX{2} ){5} | (?: - HEX{2} ){5} ) )
            (?![:-] HEX)
      | (?<!\b HEX{1,4} ::?) (?P<ipv6_address> HEX{4} (?: ::? HEX{1,4} ){2,7} ) (?![:.] HEX)
      | (?P<iban> [A-Z]{2} [0-9]{2} (?:\ ?[A-Z0-9]{4}){2,7} (?:\ ?[A-Z0-9]{1,3})? )
      | (?: \+?1 [\ .-]? )?
            (?P<phone> (?: \([0-9]{3}\) \ ? | [0-9]{3} [\ .-] ) [0-9]{3} [.-] [0-9]{4} )
      | \+ [0-9]{1,3}? (?: [\ .-] | (?=[0-9]{7}|\() )
            (?P<phone> \(? [0-9] (?: \)? [\ .-]? \(? [0-9] ){6,11} )
      | (?<![0-9][.,]) (?P<card>
            [0-9]{13,19} | [0-9]{4} (?:[\ -][0-9]{4}){3} | [0-9]{4} [\ -] [0-9]{6} [\ -] [0-9]{5} )
      | (?P<ssn> [0-9]{3} - [0-9]{2} - [0-9]{4} )
    ) (?!\w)
    """.replace("OCTET", "(?: 25[0-5] | 2[0-4][0-9] | [01]?[0-9]?[0-9] )").replace(
        "HEX", "[0-9A-Fa-f]"
    ),
    regex.VERBOSE,
)

# A fast prefilter that matches every line containing an entity.
_PREFILTER_PATTERN = (
    rf"""[0-9@]|[:=] *["']|AKIA|eyJ|[_-]|:[A-Fa-f]*:|{NAME_PREFILTER_PATTERN}"""
)


class Mention(NamedTuple):
    """A text span with the normalized ``value`` shared by all mentions of the same entity."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return each text's mentions in order. Mentions never overlap or span multiple lines."""
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    text_indices = pc.list_parent_indices(split).to_numpy()
    line_starts = offsets_from_sizes(pc.utf8_length(lines).to_numpy() + 1)
    text_starts = line_starts[split.offsets.to_numpy()]
    for line_idx in pc.indices_nonzero(
        pc.match_substring_regex(lines, _PREFILTER_PATTERN)
    ).to_pylist():
        line, text_idx = lines[line_idx].as_py(), text_indices[line_idx]
        offset = int(line_starts[line_idx] - text_starts[text_idx])
        mentions[text_idx].extend(
            Mention(
                start + offset,
                end + offset,
                kind,
                _normalize_value(kind, line[start:end]),
            )
            for kind, (start, end) in (
                *_find_structured_pii(line),
                *find_cued_names(line),
            )
        )
    return [
        _remove_overlaps(spans + _find_uncued_names(text, spans))
        for text, spans in zip(texts, mentions)
    ]


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in GROUPED_KINDS:
        return "".join(filter(str.isalnum, raw_value)).upper()
    if kind == "ipv6_address":
        return IPv6Address(raw_value).exploded
    return raw_value if kind == "secret" else raw_value.lower()


def _is_valid(kind: str, raw_value: str) -> bool:
    try:
        value = _normalize_value(kind, raw_value)
    except AddressValueError:
        return False
    if kind == "ipv6_address":
        # Addresses with this prefix are reserved and don't identify a specific host.
        return not value.startswith("00")
    return kind != "iban" or (
        len(value) >= _MIN_IBAN_LENGTH and iban_remainder(value) == 1
    )


def _find_structured_pii(line: str) -> Iterator[EntitySpan]:
    position = 0
    while match := _STRUCTURED_PII_PATTERN.search(line, position):
        kind = match.lastgroup
        start, raw_value = match.start(kind), match[kind]
        # The IBAN pattern can also capture trailing uppercase letters and digits, such as "BIC".
        while kind == "iban" and " " in raw_value and not _is_valid(kind, raw_value):
            raw_value = raw_value.rpartition(" ")[0]
        if _is_valid(kind, raw_value):
            position = start + len(raw_value)
            yield kind, (start, position)
        else:
            position = match.start() + 1


def _find_uncued_names(text: pa.Scalar, mentions: list[Mention]) -> list[Mention]:
    name_kinds = {
        mention.value: mention.kind
        for mention in mentions
        if mention.kind in NAME_KINDS
    }
    if not name_kinds:
        return []
    full_text = text.as_py()
    return [
        Mention(start, end, kind, _normalize_value(kind, full_text[start:end]))
        for kind, (start, end) in find_name_occurrences(full_text, name_kinds)
    ]


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
