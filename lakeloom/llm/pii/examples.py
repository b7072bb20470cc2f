"""Synthetic PII training examples for use when no annotated data is available. All values are randomly generated."""

from __future__ import annotations

import json
import random
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each of these placeholders in a mask is replaced by one random character from its alphabet.
_MASK_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "`": string.ascii_uppercase + "234567",
}

# Context strings that can immediately precede a value.
NEUTRAL_PREFIXES = ("", "", "see ", "and then ", "is ", "## ")
REFERENCE_PREFIXES = (
    "order ",
    "invoice no. ",
    "ref: ",
    "serial number ",
    "SKU ",
    "tracking id=",
    "ticket ",
    "part ",
    "build ",
)
DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    "md5=",
    "checksum ",
    'hash = "',
    "uuid: ",
    "https://~~~~~.org/~~~/",
)
SETTING_PREFIXES = (
    "name=",
    "Note: ",
    'title = "',
    "mode: ",
    "~~~~~: ",
    "~~~~=",
    "https:",
)
CARD_PREFIXES = ("card number ", "Visa ", "card: ", "paid with card ")
PHONE_PREFIXES = ("call ", "phone: ", "Tel. ", "mobile ", "fax ")
BANK_PREFIXES = ("IBAN ", "account: ", "bank account ")
NATIONAL_ID_PREFIXES = ("SSN ", "ssn: ", "social security number ")
BIRTH_DATE_PREFIXES = ("born on ", "date of birth: ", "DOB ", "geboren am ")
SECRET_PREFIXES = (
    "password=",
    "password: ",
    'token = "',
    "api_key=",
    "secret: ",
    "AUTH_TOKEN='",
    'pwd="',
)


def _with_luhn_digit(value: str, error: int = 0) -> str:
    """Replace the check digit so that the Luhn sum modulo 10 equals ``error``."""
    digits = [
        int(character) for character in reversed(value[:-1]) if character.isdigit()
    ]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return value[:-1] + str((error - total) % 10)


def _with_wrong_luhn_digit(value: str) -> str:
    return _with_luhn_digit(value, error=3)


def _with_iban_digits(value: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in (value[4:] + value[:2] + "00").replace(" ", "")
    )
    return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"


class ExampleFamily(NamedTuple):
    """A group of value masks, with the prefixes after which a generated value is labeled PII or non-PII."""

    masks: tuple[str, ...]
    personal_after: tuple[str, ...] = ()
    harmless_after: tuple[str, ...] = ()
    finish: Callable[[str], str] = str


_CARD_TEMPLATES = (
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
    "37## ###### #####",
    "6###############",
)
_NUMBER_TEMPLATES = ("################", "#### #### #### ####", "####-####-####-####")
_IBAN_TEMPLATES = (
    "DE## #### #### #### #### ##",
    "GB##^^^^##############",
    "FR## #### #### #### #### #### ###",
)
_RANDOM_TOKEN_TEMPLATES = (
    "%" * 18,
    "%" * 32,
    "%" * 40,
    "?" * 24,
    "?" * 40,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)
_API_KEY_TEMPLATES = (
    "AKIA" + "`" * 16,
    "AKIA" + "^" * 16,
    "ghp_" + "?" * 36,
    "sk-" + "?" * 32,
    "xoxb-##########-" + "?" * 24,
)

FAMILIES = (
    ExampleFamily(
        ("~~~~~.##@~~~~#.~~~", "~~~~~ [at] ~~~~~ [dot] ~~~", "~~~.~~~~(at)~~~~~.~~"),
        NEUTRAL_PREFIXES + SETTING_PREFIXES[:2],
    ),
    ExampleFamily(
        ("1##.##.1#.##", "2%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%", "2%%%:%%%::%%%:%%"),
        NEUTRAL_PREFIXES + SETTING_PREFIXES[:2],
    ),
    ExampleFamily(
        ("1#:3#:4#", "#:##:##", "#:#:#:#"),
        harmless_after=NEUTRAL_PREFIXES + SETTING_PREFIXES,
    ),
    ExampleFamily(
        _CARD_TEMPLATES,
        NEUTRAL_PREFIXES + CARD_PREFIXES + ("+# ###-#### ",),
        finish=_with_luhn_digit,
    ),
    ExampleFamily(
        _CARD_TEMPLATES,
        CARD_PREFIXES,
        NEUTRAL_PREFIXES + REFERENCE_PREFIXES,
        _with_wrong_luhn_digit,
    ),
    ExampleFamily(
        _NUMBER_TEMPLATES,
        harmless_after=NEUTRAL_PREFIXES + REFERENCE_PREFIXES + SETTING_PREFIXES,
        finish=_with_wrong_luhn_digit,
    ),
    ExampleFamily(
        ("+# (###) ###-####", "+## ### #### ####", "+# ###-###-####"),
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
    ),
    ExampleFamily(
        ("(###) ###-####", "###-###-####", "###.###.####"),
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
        REFERENCE_PREFIXES,
    ),
    ExampleFamily(
        ("0### #######", "0## #### ####", "0###/### ####", "#### #### ####"),
        PHONE_PREFIXES,
        NEUTRAL_PREFIXES + REFERENCE_PREFIXES,
    ),
    ExampleFamily(
        _IBAN_TEMPLATES,
        NEUTRAL_PREFIXES + BANK_PREFIXES + REFERENCE_PREFIXES[:2],
        finish=_with_iban_digits,
    ),
    ExampleFamily(
        ("^^##^^^^########", "^^################"),
        harmless_after=NEUTRAL_PREFIXES + REFERENCE_PREFIXES,
    ),
    ExampleFamily(
        ("1##-##-####", "4##-##-####", "5##-##-####"),
        NEUTRAL_PREFIXES + NATIONAL_ID_PREFIXES,
        REFERENCE_PREFIXES,
    ),
    ExampleFamily(
        ("#########", "### ## ####", "9##-##-####"),
        NATIONAL_ID_PREFIXES,
        NEUTRAL_PREFIXES + REFERENCE_PREFIXES + SETTING_PREFIXES,
    ),
    ExampleFamily(
        ("19##-0#-1#", "1#.0#.19##", "0#/2#/20##"),
        BIRTH_DATE_PREFIXES,
        NEUTRAL_PREFIXES + REFERENCE_PREFIXES + SETTING_PREFIXES,
    ),
    ExampleFamily(
        ("### ^~~~~~ Street", "## ^~~~ ^~~~~ Avenue", "#### ^~~~~~~ Rd"),
        NEUTRAL_PREFIXES[:5] + SETTING_PREFIXES[:2],
    ),
    ExampleFamily(
        _API_KEY_TEMPLATES, NEUTRAL_PREFIXES + SECRET_PREFIXES + SETTING_PREFIXES[:4]
    ),
    ExampleFamily(
        _RANDOM_TOKEN_TEMPLATES,
        SECRET_PREFIXES + ("Bearer ",),
        NEUTRAL_PREFIXES + DIGEST_PREFIXES + REFERENCE_PREFIXES,
    ),
    ExampleFamily(
        ("^~~~~~##!", "~~~~~~~###", "??????????", "~~~~~~~~~~~"),
        SECRET_PREFIXES,
        SETTING_PREFIXES,
    ),
    ExampleFamily(
        (
            "${^^^^_^^^^^}",
            "xxxxxxxxxx",
            "********",
            "<your_~~~~~>",
            "changeme",
            "get_~~~~~(~~~)",
        ),
        (),
        SECRET_PREFIXES,
    ),
    ExampleFamily(
        (
            "~" * 24,
            "^~~~~~~^~~~~~^~~~~~~~~~",
            "~~~~=~~~~~&~~~=~~~~~~~~",
            "~~~.~~~~~~.~~~~~.~~~~~",
        ),
        (),
        SETTING_PREFIXES,
    ),
    ExampleFamily(
        ("//~~~~~.org/~~~~/##", "~~~~~_~~~~~~_~~~~~~_v#", "~~~~~-~~~~~-~~~~~-20##"),
        (),
        NEUTRAL_PREFIXES + SETTING_PREFIXES,
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, examples_per_family: int = 200, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` with annotated PII ``spans``. Each row has one PII value or one hard negative."""
    rng = random.Random(seed)

    def fill_mask(mask: str) -> str:
        return "".join(
            rng.choice(_MASK_ALPHABETS.get(character, character)) for character in mask
        )

    def generate_filler() -> str:
        return " ".join(
            fill_mask("~" * rng.randint(2, 9)) for _ in range(rng.randint(1, 5))
        )

    examples = []
    for family in FAMILIES:
        cases = [
            case
            for case in ((family.personal_after, True), (family.harmless_after, False))
            if case[0]
        ]
        for _ in range(examples_per_family):
            prefixes, is_pii = rng.choice(cases)
            left_context = f"{generate_filler()} {fill_mask(rng.choice(prefixes))}"
            value = family.finish(fill_mask(rng.choice(family.masks)))
            suffix = (
                left_context[-1]
                if left_context[-1] in "\"'"
                else rng.choice(["", "", ",", ";", fill_mask(" ######")])
            )
            spans = [
                {"start": len(left_context), "end": len(left_context) + len(value)}
            ] * is_pii
            examples.append(
                {
                    "text": f"{left_context}{value}{suffix} {generate_filler()}",
                    "spans": spans,
                }
            )
    schema = "array<struct<text: string, spans: array<struct<start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(examples)), schema))
    )
