"""High-confidence PII detection using regex patterns and validation rules."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class _Pattern:
    """A rule that accepts leftmost, non-overlapping ``regex`` matches passing ``is_valid``.

    ``sign`` is a prefilter regex: texts that do not match it cannot contain a valid match.
    """

    sign: str
    regex: re.Pattern
    is_valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The optional domain and the lookbehind do not affect results. They avoid rescanning a long token from every offset.
PATTERNS = {
    "email": _Pattern(
        r"@[A-Za-z0-9-]+\.",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": _Pattern(
        r"[0-9]\.[0-9]+\.[0-9]",
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_ipv4_address,
    ),
    "card": _Pattern(
        r"[0-9]([ -]?[0-9]){15}", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number
    ),
    "phone": _Pattern(
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    """Yield (row index, kind, start, end) for each valid match, with offsets in code points."""
    for kind, pattern in PATTERNS.items():
        is_candidate = pc.match_substring_regex(texts, pattern.sign).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(is_candidate).tolist():
            for match in pattern.regex.finditer(texts[row].as_py()):
                if pattern.is_valid(match[0]):
                    yield row, kind, *match.span()
