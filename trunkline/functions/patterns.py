"""Java regular expressions for detecting PII in transcripts.

Quantifiers are possessive or bounded and matches start only at word boundaries, so matching time is
linear in the text length. There is no length limit on names or addresses.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from trunkline.functions.cues import Cues

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
CARD = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"
PHONE = r"(?<![0-9])[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"

# Caseless and unspaced scripts are not treated as word characters, so an embedded Latin name is a separate word.
_CASED = r"\p{Lu}\p{Ll}\p{M}"
_WORD_START = rf"(?<![{_CASED}\p{{N}}\[@_-])"
_WORD_END = rf"(?![{_CASED}\p{{N}}@_]|-[{_CASED}])"
_NOT_AFTER_APOSTROPHE = rf"(?<![{_CASED}]['’])"
_CAPITALISED = rf"\p{{Lu}}[{_CASED}]*+(?:(?:-|['’](?=\p{{Lu}}))[{_CASED}]++)*+"
_PARTICLE = "(?:de la|del|della|des|de|du|van der|van|von|da|dos|di|bin|al)"
_PROPER_NAME = rf"{_CAPITALISED}(?: (?:{_PARTICLE} )?(?!I\b){_CAPITALISED})*+"
_IDEOGRAPH = r"[\p{IsHan}\p{IsKatakana}ー・]"
# Unicode script lookups are slow, so skip code points below U+1100, which are never Han, Katakana or Hangul.
_MAY_BE_EAST_ASIAN = r"(?=[^\x00-\u10FF])"
_HOUSE_NUMBER = r"[0-9]++[a-zA-Z]?"

# A candidate word, redacted if it is a known name. The pattern cannot fail once its first character matches.
WORD = (
    rf"{_WORD_START}(?:{_CAPITALISED}|\p{{Ll}}(?:-?[{_CASED}])*+)[{_CASED}\p{{N}}@_]*+"
)


def build_unambiguous_name_patterns(cues: Cues) -> list[str]:
    """Build patterns for unambiguous personal names. Group 1 captures the preceding cue, if any, and group 2 the name."""
    cjk_name_char = rf"(?!{_build_optional_space_pattern(cues.name_endings)})(?:{_IDEOGRAPH}|\p{{IsHangul}})"
    ideographic_name = rf"{_MAY_BE_EAST_ASIAN}(?<!{_IDEOGRAPH})(?<!{_IDEOGRAPH} ){_IDEOGRAPH}(?: ?{_IDEOGRAPH})*+"
    capitalised_name = rf"(?=\p{{Lu}}){_WORD_START}{_NOT_AFTER_APOSTROPHE}(?<![{_CASED}] ){_PROPER_NAME}"
    return [
        rf"({_WORD_START}(?:{_build_alternation(cues.titles)}|{_build_alternation(cues.short_titles)}\.?) )({_PROPER_NAME})",
        rf"{_build_cue_pattern(cues.introductions, cues)}({_PROPER_NAME}|{_build_uncapitalised_word_pattern(cues)}(?: {_build_uncapitalised_word_pattern(cues)})*+)",
        rf"{_build_cue_pattern(cues.identifications, cues)}({_PROPER_NAME})",
        rf"({_build_optional_space_pattern(cues.joined_introductions)} ?)({cjk_name_char}(?: ?{cjk_name_char})*+|{_PROPER_NAME})",
        rf"()({ideographic_name}|{capitalised_name})(?= ?{_build_optional_space_pattern(cues.joined_sign_offs)})",
    ]


def build_ambiguous_name_patterns(cues: Cues) -> list[str]:
    """Build patterns for names that could also be a company or a place. Group 1 is the prefix and group 2 the name."""
    return [
        rf"{_build_cue_pattern(cues.hints, cues)}({_PROPER_NAME})",
        rf"((?:^|[,.!?] ))({_PROPER_NAME})(?= {_build_alternation(cues.sign_offs)}{_WORD_END})",
    ]


def build_address_pattern(cues: Cues) -> str:
    """Build the pattern for a street address, including the house number if present."""
    street_type, ambiguous_type = (
        f"{_build_alternation(words)}{_WORD_END}"
        for words in (cues.streets_after, cues.doubtful_streets_after)
    )
    capitalised_type = rf"(?=\p{{Lu}})(?:{street_type}|{ambiguous_type})"
    prefix = _build_alternation(cues.streets_before)
    suffix = _build_alternation(cues.street_endings)
    prefixed_street = rf"{prefix} (?:{_PARTICLE} )?{_PROPER_NAME}"
    # A lookbehind over an alternation is tried at every possible length, so guard it with a cheap lookahead.
    compound_suffix = rf"(?:(?= [0-9])(?<={suffix})| (?=\p{{Lu}}){suffix})"
    spaced_patterns = [
        rf"{_HOUSE_NUMBER},? (?:{_CAPITALISED} (?!{capitalised_type}))*+{_CAPITALISED} {capitalised_type}",
        rf"{_HOUSE_NUMBER},? (?:{_build_uncapitalised_word_pattern(cues)} (?!{street_type}))*+{_build_uncapitalised_word_pattern(cues)} {street_type}",
        rf"{_HOUSE_NUMBER},? {prefixed_street}",
        rf"(?={prefix} )(?<!{prefix} ){prefixed_street},? (?:número )?{_HOUSE_NUMBER}{_WORD_END}",
        rf"{_CAPITALISED}(?: (?=\p{{Lu}}){street_type}|{compound_suffix} {_HOUSE_NUMBER}{_WORD_END})",
    ]
    digits = "[0-9０-９]++"
    cjk_suffix = _build_optional_space_pattern(cues.joined_street_endings)
    # In Chinese, an address starts after the word for "at" or "is".
    place_name = r"(?<![\p{IsHan}&&[^在是]])[\p{IsHan}&&[^在是]]++"
    cjk_patterns = [
        rf"{place_name}(?: ?{digits} ?丁目(?: ?{digits} ?(?:番地?|号|-)?)*+|(?<={cjk_suffix}) ?{digits} ?[号號])",
        rf"(?<!\p{{IsHangul}})\p{{IsHangul}}++(?<={cjk_suffix}) {digits}(?:번지|(?![시분일월원년개]))",
    ]
    spaced_address = "|".join(spaced_patterns)
    cjk_address = "|".join(cjk_patterns)
    return f"{_WORD_START}{_NOT_AFTER_APOSTROPHE}(?:{spaced_address})|{_MAY_BE_EAST_ASIAN}(?:{cjk_address})"


def _build_alternation(phrases: Sequence[str]) -> str:
    return f"(?iu:{_build_trie_pattern([list(map(_char_to_pattern, phrase)) for phrase in phrases])})"


def _build_optional_space_pattern(phrases: Sequence[str]) -> str:
    """Build a pattern allowing spaces between characters, which speech recognition may insert in unspaced scripts."""
    return _build_trie_pattern(
        [
            [" ?" * bool(index) + re.escape(char) for index, char in enumerate(phrase)]
            for phrase in phrases
        ]
    )


def _char_to_pattern(sign: str) -> str:
    return "['’]" if sign == "'" else re.escape(sign.lower()[0])


def _build_trie_pattern(phrases: Sequence[Sequence[str]]) -> str:
    """Build an alternation that prefers the longest phrase and tests each shared prefix only once."""
    suffixes_by_prefix = defaultdict(list)
    for prefix, *suffix in filter(None, phrases):
        suffixes_by_prefix[prefix].append(suffix)
    branches = [
        prefix + _build_trie_pattern(suffixes)
        for prefix, suffixes in suffixes_by_prefix.items()
    ] + [""] * (not all(phrases))
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _build_cue_pattern(phrases: Sequence[str], cues: Cues) -> str:
    return rf"((?<![\p{{L}}\p{{N}}]){_build_alternation(phrases)} )(?!{_build_alternation(cues.titles + cues.short_titles)}\.? \[)"


def _build_uncapitalised_word_pattern(cues: Cues) -> str:
    """Build a pattern for a word in lowercase or a caseless script, excluding stop words."""
    letter = r"[\p{Ll}\p{Lo}\p{M}]"
    return rf"(?!{_build_alternation(cues.common_words)}(?!{letter})){letter}(?:['’-]?{letter})*+"
