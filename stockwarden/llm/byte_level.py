"""Token decoding and the pre-tokenization regex for byte-level tokenizers."""

import re
import sys
from functools import cache
from itertools import groupby

from tokenizers import Regex, normalizers

_FIRST_ASTRAL = 0x10000
_SURROGATES = range(0xD800, 0xE000)

# Printable Latin-1 bytes map to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def token_to_bytes(token: str) -> bytes:
    """Decode a token from a vocabulary file into its raw bytes."""
    try:
        return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    except UnicodeEncodeError:
        return token.encode()


@cache
def piece_pattern() -> str:
    """Build the `re` pattern that matches contractions, words, numbers, symbols and whitespace.

    The set of letters varies between Unicode versions, so the character classes are derived from
    the regex engine of the `tokenizers` library.
    """
    letters, numbers, spaces = map(_matching_code_points, (r"\p{L}", r"\p{N}", r"\s"))
    symbols = sorted(
        set(range(sys.maxunicode + 1)).difference(letters, numbers, spaces, _SURROGATES)
    )
    runs = "|".join(map(_build_run_pattern, (letters, symbols, numbers)))
    space = _format_char_ranges(spaces)
    return f"'(?:s|t|re|ve|m|ll|d)| ?(?:{runs})|[{space}]+(?![^{space}])|[{space}]+"


def _matching_code_points(character_class: str) -> list[int]:
    class_filter = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if code not in _SURROGATES
    )
    return list(map(ord, class_filter.normalize_str(all_chars)))


def _build_run_pattern(codes: list[int]) -> str:
    """Build a pattern that matches one or more of `codes`.

    `re` scans astral ranges linearly, so they are guarded by a single range check.
    """
    bmp_ranges = _format_char_ranges([code for code in codes if code < _FIRST_ASTRAL])
    astral_ranges = _format_char_ranges(
        [code for code in codes if code >= _FIRST_ASTRAL]
    )
    return f"(?:[{bmp_ranges}]++|[{chr(_FIRST_ASTRAL)}-{chr(sys.maxunicode)}](?<=[{astral_ranges}]))++"


def _format_char_ranges(codes: list[int]) -> str:
    runs = (
        list(run)
        for _, run in groupby(enumerate(codes), lambda item: item[1] - item[0])
    )
    return "".join(
        f"{re.escape(chr(run[0][1]))}-{re.escape(chr(run[-1][1]))}" for run in runs
    )
