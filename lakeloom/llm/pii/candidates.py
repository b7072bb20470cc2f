"""High-recall generation of candidate PII spans, which may overlap, and the features used to classify them."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.columns import all_of, any_of
from lakeloom.llm.pii.arrays import let, named, prefix_scan

CONTEXT_CHARACTERS = 32
ANY_DIGIT = "0-9"

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "birth_date",
    "address",
    "secret",
)


class CandidateGenerator(NamedTuple):
    """A regex rule that generates candidate spans for one kind of PII.

    ``needs`` is a prefilter: a text is searched only if it contains one of these strings. A generator with a ``check``
    is a base generator: matches that pass are PII regardless of the model's score, and those that fail are dropped.
    """

    name: str
    kind: str
    pattern: str
    needs: tuple[str, ...] = (ANY_DIGIT,)
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    return F.call_function("luhn_check", _extract_digits(value))


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_iban_check(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, moving the first four characters to the end and mapping A-Z to 10-35."""
    compact = F.regexp_replace(value, " ", "")
    char_values = F.transform(
        F.split(F.regexp_replace(compact, "^(....)(.*)", "$2$1"), ""),
        lambda c: F.conv(c, 36, 10),
    )
    remainder = F.aggregate(
        char_values,
        F.lit(0),
        lambda acc, n: F.concat(acc.cast("string"), n).cast("int") % 97,
    )
    return F.when(compact.rlike("^[A-Z]{2}[A-Z0-9]{13,32}$"), remainder == 1).otherwise(
        False
    )


_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "xoxp-",
    "eyJ",
)
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# The base patterns use possessive quantifiers and start only where a leftmost match can begin. They are equivalent
# to the naive patterns, but run in linear time and avoid deep recursion on very long runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
        check=lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ipv4", "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", check=_is_ip
    ),
    CandidateGenerator("digit_run", "card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    CandidateGenerator(
        "international_phone",
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=("+",),
        check=_is_phone,
    ),
    CandidateGenerator(
        "spelled_email",
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs=("[at]", "(at)"),
    ),
    CandidateGenerator(
        "ipv6",
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        needs=(":",),
    ),
    CandidateGenerator(
        "grouped_card",
        "card",
        r"(?<!\w)\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\w)",
    ),
    CandidateGenerator(
        "grouped_phone",
        "phone",
        r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-])\d{3,4}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "iban",
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "social_security", "national_id", r"(?<![\w-])\d{3}([ -]?)\d\d\1\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "date",
        "birth_date",
        r"(?<![\w.])(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\w)",
    ),
    CandidateGenerator(
        "street",
        "address",
        rf"(?<!\w)\d{{1,5}} (?:\p{{Lu}}\p{{L}}{{1,20}} ){{1,3}}(?:{_STREET_SUFFIXES})(?!\w)",
    ),
    CandidateGenerator(
        "assigned_value",
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"',;]{8,}+""",
        needs=("=", ":"),
    ),
    CandidateGenerator(
        "long_token",
        "secret",
        rf"(?<![\w-])(?=[A-Za-z_-]*+\d|{'|'.join(_KEY_PREFIXES)})[\w-]{{20,}}+",
        needs=(ANY_DIGIT, *_KEY_PREFIXES),
    ),
)

# Format features, matched against the span itself.
FORMAT_PATTERNS = {
    "has_digit": r"\d",
    "has_lower_case": "[a-z]",
    "has_capital": "[A-Z]",
    "has_sign": r"[!@#$%^&*+/]",
    "has_space": " ",
    "has_hyphen": "-",
    "has_area_code": r"\(\d+\)",
    "has_country_code": r"^\+",
    "three_three_four": r"^\d{3}[.-]\d{3}[.-]\d{4}$",
    "all_hexadecimal": r"^[\p{XDigit}-]++$",
    "looks_random": r"(?:\d[A-Za-z][A-Za-z0-9]{0,12}?){3}",
    "twenty_characters": "^.{20}",
    "card_issuer": "^[3-6]",
    "key_prefix": f"^(?:{'|'.join(_KEY_PREFIXES)})",
    "full_ipv6": r"::|^(?:\w{1,4}:){7}",
    "issued_area": "^(?!000|666|9)",
    "placeholder": r"(?i)^[$<{\[]|xxxx|\*\*\*\*|your[_-]|example|changeme|redacted",
    "path_or_call": r"^/|://|\w\(",
}
# Context keywords that indicate a span's type, matched against the text just before it.
CUE_PATTERNS = {
    "secret": "password|passwd|pwd|passwort|secret|token|key|apikey|credentials?|bearer|auth",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "bank": "iban|account|bank|konto|compte|cuenta",
    "identity": "ssn|social security|taxpayer|national id",
    "birth": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "reference": "order|invoice|ref|reference|serial|sku|isbn|tracking|ticket|part|item|build|version|request",
    "digest": "commit|sha[0-9]*|md5|hash|checksum|digest|uuid|etag",
}
FEATURE_NAMES = (
    *(generator.name for generator in GENERATORS),
    *FORMAT_PATTERNS,
    *(f"after_{name}_cue" for name in CUE_PATTERNS),
    "passes_luhn",
    "passes_iban_check",
    "after_assignment",
    "inside_path",
    "beside_number",
)


def propose(text: Column) -> Column:
    """Return a text's candidate spans as structs of ``start``, ``end``, ``kind``, ``base`` and ``features``.

    Offsets are zero-based code point positions, with ``end`` exclusive. ``kind`` is an index into ``PII_KINDS``.
    Bit ``i`` of ``features`` corresponds to ``FEATURE_NAMES[i]``.
    """

    def find_matches(has_digit: Column) -> Column:
        matches = []
        for generator_id, generator in enumerate(GENERATORS):
            passes_prefilter = any_of(
                has_digit if substring == ANY_DIGIT else text.contains(substring)
                for substring in generator.needs
            )
            matches.append(
                F.when(
                    passes_prefilter,
                    _extract_matches_and_gaps(text, generator_id, generator.pattern),
                )
            )
        return F.filter(
            F.flatten(
                F.transform(F.array_compact(F.array(*matches)), _compute_match_offsets)
            ),
            _passes_check,
        )

    def build_candidate(match: Column) -> Column:
        kind = F.lit([PII_KINDS.index(generator.kind) for generator in GENERATORS])[
            match.generator
        ]
        is_base = F.lit([generator.check is not None for generator in GENERATORS])[
            match.generator
        ]
        return named(
            start=match.start,
            end=match.end,
            kind=kind,
            base=is_base,
            features=_encode_features(match),
        )

    return F.transform(let(text.rlike(f"[{ANY_DIGIT}]"), find_matches), build_candidate)


def _extract_matches_and_gaps(text: Column, generator_id: int, pattern: str) -> Column:
    """Return one generator's matches and the unmatched text around them, or null if there are no matches."""

    def with_gaps(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            named(
                generator=F.lit(generator_id),
                found=matches,
                gaps=F.split(text, pattern),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def _compute_match_offsets(pieces: Column) -> Column:
    """Compute each match's offsets from the cumulative match and gap lengths, and attach its surrounding context."""

    def build_match(value: Column, i: Column, ends: Column) -> Column:
        return named(
            generator=pieces.generator,
            start=ends[i] - F.length(value),
            end=ends[i],
            value=value,
            before=F.right(pieces.gaps[i], F.lit(CONTEXT_CHARACTERS)),
            after=F.left(pieces.gaps[i + 1], F.lit(CONTEXT_CHARACTERS)),
        )

    segment_lengths = F.transform(
        pieces.found, lambda value, i: F.length(pieces.gaps[i]) + F.length(value)
    )
    return let(
        prefix_scan(segment_lengths, operator.add),
        lambda ends: F.transform(pieces.found, lambda v, i: build_match(v, i, ends)),
    )


def _passes_check(match: Column) -> Column:
    checks = [
        (generator_id, generator.check)
        for generator_id, generator in enumerate(GENERATORS)
        if generator.check
    ]
    return all_of(
        (match.generator != generator_id) | check(match.value)
        for generator_id, check in checks
    )


def _encode_features(match: Column) -> Column:
    value, left_context = match.value, match.before
    flags = [
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS.values()),
        *(
            left_context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
            for keywords in CUE_PATTERNS.values()
        ),
        _passes_luhn(value),
        _passes_iban_check(value),
        left_context.rlike(r"""[=:] ?["']?\z"""),
        left_context.endswith("/") | match.after.startswith("/"),
        left_context.rlike(r"\d[ .,-]\z") | match.after.rlike(r"^[ .,-]\d"),
    ]
    bits = (
        F.shiftleft(flag.cast("long"), bit_index)
        for bit_index, flag in enumerate(flags, start=len(GENERATORS))
    )
    return functools.reduce(operator.add, bits, F.pow(2, match.generator).cast("long"))
