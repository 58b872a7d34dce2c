"""High-recall generators of candidate PII spans, and feature extraction for classifying them."""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

PII_KINDS = ("email", "ip", "card", "phone")

# Word prefixes that indicate each kind of PII, followed by prefixes that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("mail", "e-mail", "email", "write", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "login", "address"),
    "card": ("card", "visa", "mastercard", "paid", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobil", "fax", "tél", "móvil"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "build",
    "serial",
    "isbn",
    "ref",
    "total",
    "part",
    "year",
    "time",
)

_CONTEXT_CHARS = 24
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_DATE_OR_TIME = re.compile(
    r"(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d|\d\d?:\d\d:\d\d"
)
_LETTERS = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits have a valid Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in _DIGITS.findall(text)]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Extend each ``@domain`` match to the left, since matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield start, domain.end()


def _make_span_finder(pattern: str, group: int = 0) -> Callable[[str], Iterator[Span]]:
    compiled = re.compile(pattern, re.ASCII | re.IGNORECASE)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds candidate spans in texts that match ``trigger``. Spans that pass ``is_base`` are always redacted."""

    kind: str
    trigger: str
    propose: Callable[[str], Iterator[Span]]
    is_base: Callable[[str], bool] | None = None


_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?| at | @ |@)"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_OBFUSCATED_DOMAIN = rf"[\w-]{{1,63}}+(?:{_OBFUSCATED_DOT}[a-z][\w-]{{1,62}}+){{1,4}}"
_OBFUSCATED_EMAIL = rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT}{_OBFUSCATED_DOMAIN}"

CANDIDATE_GENERATORS = (
    CandidateGenerator("email", "@", _find_email_spans, lambda _: True),
    CandidateGenerator(
        "ip", "[0-9]", _make_span_finder(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"), _is_ip
    ),
    CandidateGenerator(
        "card", "[0-9]", _make_span_finder(r"\d(?:[ -]?\d){11,}+"), _is_card
    ),
    CandidateGenerator(
        "phone", "[0-9]", _make_span_finder(r"\+\d[ ().\d-]+\d"), _is_phone
    ),
    CandidateGenerator(
        "email",
        r"[\[(][aA][tT][\])]| @ | dot |[\[(]dot[\])]",
        _make_span_finder(_OBFUSCATED_EMAIL),
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        _make_span_finder(r"\d(?<!\d\d)\d{0,2}(?:(?:\[\.\]|\.)\d{1,3}){3}"),
    ),
    CandidateGenerator(
        "ip",
        ":[0-9a-fA-F]",
        _make_span_finder(r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        _make_span_finder(
            r"(?<!\d)(?=(\d{4}([ ./_-]?)\d{4}\2\d{4}\2\d{4})(?!\d))", group=1
        ),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        _make_span_finder(r"[(\d](?<![\w(+].)\d{1,5}\)?(?:[ ./-]?\d{2,4}){2,4}(?!\d)"),
    ),
)
_TRIGGER_PATTERNS = {
    generator.trigger: re.compile(generator.trigger)
    for generator in CANDIDATE_GENERATORS
}


def propose(text: str) -> Iterator[tuple[str, int, int, bool, list[float]]]:
    """Yield ``(kind, start, end, is_base, features)`` for each candidate span. Spans may overlap."""
    matched_triggers = {
        trigger
        for trigger, pattern in _TRIGGER_PATTERNS.items()
        if pattern.search(text)
    }
    seen = set()
    for generator_idx, generator in enumerate(CANDIDATE_GENERATORS):
        for start, end in (
            generator.propose(text) if generator.trigger in matched_triggers else ()
        ):
            if (generator.kind, start, end) in seen:
                continue
            seen.add((generator.kind, start, end))
            value = text[start:end]
            features = [
                generator_idx,
                *_format_features(value),
                *_context_features(text, start, end, generator.kind),
            ]
            is_base = generator.is_base is not None and generator.is_base(value)
            yield generator.kind, start, end, is_base, list(map(float, features))


def _format_features(value: str) -> list[float]:
    digit_groups = _DIGITS.findall(value) or [""]
    return [
        len(value),
        sum(map(len, digit_groups)),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digit_groups[0][:1] or -1),
        _is_card(value),
        _is_ip(value),
        _DATE_OR_TIME.match(value) is not None,
        "::" in value,
        *(value.count(char) for char in " .-:(["),
    ]


def _context_features(text: str, start: int, end: int, kind: str) -> list[float]:
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + 2]
    words = _LETTERS.findall(before.lower())
    return [
        any(word.startswith(CONTEXT_KEYWORDS[kind]) for word in words),
        any(word.startswith(NON_PII_KEYWORDS) for word in words),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        _DIGITS.search(before[-2:]) is not None,
        _DIGITS.search(after) is not None,
    ]
