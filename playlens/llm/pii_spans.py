"""Find strict PII matches and candidate spans in text, and extract span features.

A span is ``(kind, start, end)`` in code points, end-exclusive. All patterns run in linear time.
"""

import ipaddress
import math
from collections import Counter, deque
from collections.abc import Iterator

import regex

Span = tuple[str, int, int]

# Context keywords that often precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "bearer",
    ),
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Keywords indicating that the following number or code is not PII.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "commit",
        "sha",
        "checksum",
        "serial",
    ),
    *("total", "price", "date", "page", "id", "ref", "name", "mode", "size"),
)
# Credential prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "AIza")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP_PATTERN.findall(value))


def _is_dotted_quad(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value.replace("[.]", ".")))
    except ValueError:
        return False


_DIGIT_GROUP_PATTERN = regex.compile(r"[0-9]+")
# Patterns and validators for formats that are PII regardless of context. The lookbehinds only
# skip start positions that cannot match.
_STRICT_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(\.[0-9]++){3}", _is_dotted_quad),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}

_AT_SIGN_PATTERN = regex.compile(r"@|[\[(](?:at|AT)[\])]| (?:at|AT) ")
_LOCAL_PART_PATTERN = regex.compile(r"(?r)[\w.%+-]{1,64} ?")
_DOMAIN_PATTERN = regex.compile(
    r" ?[\w-]{1,63}(?:(?:\.| dot | DOT | ?[\[(]dot[\])] ?)[\w-]{1,63}){1,6}"
)
_NUMBER_SEQUENCE_PATTERN = regex.compile(r"[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
# Anchor on a rare character for speed; the "lead" lookbehind group captures the actual span start.
_CANDIDATE_PATTERNS = [
    (
        "ip",
        regex.compile(r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
    ),
    (
        "ip",
        regex.compile(
            rf":(?<=(?<![\w:])(?<lead>{_HEXTET_PATTERN}):)(?::?:?{_HEXTET_PATTERN}+){{1,7}}"
        ),
    ),
    (
        "iban",
        regex.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?"),
    ),
    ("secret", regex.compile(r"""[:=] ?["']?\K[^\s"',;]{5,}[^\s"',;.)]""")),
    (
        "secret",
        regex.compile(
            r"[0-9](?<=(?<lead>[A-Za-z_-]*)[0-9])[A-Za-z0-9_-]*+(?<=[\w-]{16})"
        ),
    ),
    *(
        ("secret", regex.compile(prefix + r"[A-Za-z0-9_-]{16,}"))
        for prefix in KEY_PREFIXES
    ),
]
# Fast prefilter evaluated by Arrow. A text that does not match has no strict or candidate spans.
PREFILTER_PATTERN = "|".join(
    [
        r"[0-9@:=]|[\[(](at|AT)[\])]| (at|AT) +[^ ]+ ?(\.\S|dot |DOT |[\[(]dot)",
        *KEY_PREFIXES,
    ]
)


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict rule that pass its validator."""
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in _STRICT_RULES.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(pattern, text)
        if validator(match[0])
    ]


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield spans of up to six digit groups whose digit count fits a phone number, card or SSN."""
    for sequence in _NUMBER_SEQUENCE_PATTERN.finditer(text):
        group_spans = deque(maxlen=6)
        for group in _DIGIT_GROUP_PATTERN.finditer(text, *sequence.span()):
            group_spans.appendleft(group.span())
            num_digits = 0
            for start, end in group_spans:
                num_digits += end - start
                if 7 <= num_digits <= 15:
                    yield "phone", start - (
                        text[start - 1 : start] in ("(", "+")
                    ), group.end()
                if 13 <= num_digits <= 19:
                    yield "card", start, group.end()
                if num_digits == 9:
                    yield "ssn", start, group.end()


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    for at_sign in _AT_SIGN_PATTERN.finditer(text):
        if domain := _DOMAIN_PATTERN.match(text, at_sign.end()):
            if local_part := _LOCAL_PART_PATTERN.match(text, 0, at_sign.start()):
                yield "email", local_part.start(), domain.end()
    yield from _find_number_spans(text)
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text):
            yield kind, match.start("lead" if pattern.groupindex else 0), match.end()


def _compile_keyword_pattern(keywords: tuple[str, ...]):
    return regex.compile(r"(?ri)(?<!\p{L})(?:" + "|".join(keywords) + r")(?!\p{L})")


_KEYWORD_PATTERNS = {
    kind: _compile_keyword_pattern(keywords)
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_PATTERN = _compile_keyword_pattern(NON_PII_KEYWORDS)
_DATE_PATTERN = regex.compile(
    r"(19|20)\d\d([-./])[01]?\d\2[0-3]?\d\b|[0-3]?\d([-./])[0-3]?\d\3(19|20)\d\d"
)
_NUMBER_BEFORE_PATTERN = regex.compile(r"(?r)[0-9+][ ()./-]{0,3}")
_NUMBER_AFTER_PATTERN = regex.compile(r"[ ()./:-]{0,3}[0-9]")
_VALIDATORS = {
    "ip": _is_ip_address,
    "card": _is_card,
    "iban": lambda value: iban_remainder(value.replace(" ", "")) == 1,
    "secret": lambda value: value.startswith(KEY_PREFIXES),
    "email": lambda value: " at " not in value or "dot" in value,
    "phone": lambda value: value.count("(") == value.count(")"),
    "ssn": lambda value: value[:3] not in ("000", "666") and value[0] != "9",
}
_CONTEXT_CHARS = 32


def _keyword_distance(pattern, text: str, start: int) -> int:
    match = pattern.search(text, max(start - _CONTEXT_CHARS, 0), start)
    return start - match.end() if match else _CONTEXT_CHARS


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features and context features."""
    kind, start, end = span
    value = text[start:end]
    prev_char = text[start - 1 : start]
    next_char = text[end : end + 1]
    char_counts = Counter(value)
    group_lengths = [len(group) for group in _DIGIT_GROUP_PATTERN.findall(value)] or [0]
    format_features = [
        len(value),
        *(
            sum(group_lengths),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(char_counts[separator] for separator in " .-/:("),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in char_counts.values()),
        *(value[0] == prefix for prefix in "0+"),
        _VALIDATORS[kind](value),
        bool(_DATE_PATTERN.match(value)),
    ]
    context_features = [
        _keyword_distance(_KEYWORD_PATTERNS[kind], text, start),
        _keyword_distance(_NON_PII_KEYWORD_PATTERN, text, start),
        prev_char.isalnum() or prev_char in tuple("./-_+"),
        next_char.isalnum() or next_char in tuple("/-_@"),
        bool(_NUMBER_BEFORE_PATTERN.match(text, 0, start)),
        bool(_NUMBER_AFTER_PATTERN.match(text, end)),
    ]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        *format_features,
        *context_features,
    ]
