"""Synthetic annotated sentences for training the PII detector when no labelled data is available.

All values are generated from a random seed. PII values are mixed with hard negatives, such as order numbers,
versions and checksums, and both appear with and without context keywords.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

_FILLER_WORDS = (
    "the",
    "and",
    "we",
    "note",
    "that",
    "here",
    "de",
    "la",
    "und",
    "der",
    "pour",
    "later",
    "again.",
    "well,",
)
_ALPHABETS = {
    "9": string.digits,
    "x": "0123456789abcdef",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase + string.digits,
    "W": string.ascii_letters,
    "Z": string.ascii_letters + string.digits,
    "B": string.ascii_letters + string.digits + "+/",
}
# Each entry is (kind, value templates, context prefixes), with kind None for hard negatives. In a template, a key of
# ``_ALPHABETS`` is a random character from that alphabet, a trailing L is the Luhn check digit, ?? is the IBAN check
# digits, and text in braces is literal. An empty prefix gives a neutral context.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        (
            "aaaa.aaaaa@aaaaa.{org}",
            "aaaaa {[at]} aaaaa {[dot] com}",
            "aaaa{(at)}aaaaaa{.net}",
            "aaaaa99 {at} aaaaaa {dot org}",
        ),
        ("", "", "mail ", "write to ", "contact: "),
    ),
    (
        "ip",
        (
            "199.99.9.99",
            "{10}.9.99.199",
            "xxxx:xxx:xxxx:xxxx:x:xxxx:xxx:xxxx",
            "{2001:db8::}xxxx:xxx",
        ),
        ("", "", "from IP ", "host ", "client address "),
    ),
    (
        "card",
        (
            "999999999999999L",
            "9999 9999 9999 999L",
            "9999-9999-9999-999L",
            "9999.9999.9999.999L",
        ),
        ("", "", "card number ", "no. 12 ", "2024-05-17 "),
    ),
    (
        "card",
        (
            "9999999999999999",
            "9999 9999 9999 9999",
            "9999-9999-9999-9999",
            "9999 999999 99999",
        ),
        ("card number ", "Visa ", "paid by credit card "),
    ),
    (
        "phone",
        (
            "+9 (999) 999-9999",
            "+99 99 9999 9999",
            "(999) 999-9999",
            "999-999-9999",
            "999.999.9999",
        ),
        ("", "", "call ", "Tel: ", "phone ", "mobile "),
    ),
    (
        "phone",
        (
            "9999999999",
            "999 999 9999",
            "9999 999999",
            "99 99 99 99 99",
            "999-9999",
            "+99 999 9999",
        ),
        ("call ", "Tel: ", "phone ", "fax ", "WhatsApp "),
    ),
    ("ssn", ("999-99-9999",), ("", "SSN ", "social security number ")),
    ("ssn", ("999 99 9999",), ("SSN: ", "social security no. ")),
    (
        "secret",
        (
            "x" * 32,
            "x" * 40,
            "Z" * 24,
            "Z" * 40,
            "{sk_}" + "Z" * 32,
            "B" * 43 + "=",
            "W" * 26,
            "A" * 18,
        ),
        ('token = "', "api_key=", "password: ", "secret ", "Authorization: Bearer "),
    ),
    (
        "secret",
        (
            "{ghp_}" + "Z" * 36,
            "{ASIA}" + "A" * 16,
            "{xoxb-}9999999999-" + "Z" * 24,
            "{sk-}" + "Z" * 20,
        ),
        ("", "", "use ", "export X="),
    ),
    (
        "secret",
        ("aaaaaa99", "Waaaaaaa9#", "ZZZZZZZZZZZZ", "aaaaaaaaaaaaaa"),
        ("password: ", "pwd=", 'secret = "'),
    ),
    (
        "iban",
        ("{DE}??" + "9" * 18, "{ES}??" + " 9999" * 5, "{NL}?? AAAA 9999 9999 99"),
        ("", "IBAN ", "account: "),
    ),
    (
        None,
        ("{RE}99" + "9" * 12, "{XK}99 9999 AAAA 9999"),
        ("", "", "tracking number ", "serial "),
    ),
    (
        None,
        ("{none}", "{required}", "{null}", "********", "{string}", "aaaaa"),
        ("password: ", "key: ", "token = "),
    ),
    (
        None,
        (
            "{getUserAccountName}",
            "aaaaa{HandlerFactory}",
            "/aaa/aaaaa/aaaaaa9/aaaa",
            "aaaaaaaaaaaa9999",
        ),
        ("", "", "see ", "call "),
    ),
    (
        None,
        ("9999999", "9999999999", "999 999 9999"),
        ("he recalls ", "hotel ", "locally ", "microphones: "),
    ),
    (
        None,
        (
            "9999999999999999",
            "9999-9999-9999-9999",
            "999-999-9999",
            "9999999999",
            "999-99-9999",
        ),
        ("order no. ", "invoice ", "tracking number ", "serial ", "part ", "ISBN "),
    ),
    (
        None,
        (
            "9999999999",
            "9999999",
            "99999999",
            "999999999999",
            "9999-99-99",
            "99.99.9999",
            "999 999 999",
            "9999-9999",
            "9.999.999",
            "999-9999",
            "99 99 99 99 99",
            "999 99 9999",
            "9999999999999",
            "9" * 22,
            "9.99999999999999",
            "{0.}9999999999999999",
            "+9 999 999",
            "99:99:99",
            "xx:xx:xx:xx:xx:xx",
            "{999}.999.99.9",
            "9999.99.99.9999",
        ),
        ("", "", "about ", "on ", "total "),
    ),
    (
        None,
        ("9999999999999999", "999999999999999", "9999 9999 9999 9999"),
        ("", "", "no. 12 "),
    ),
    (None, ("9.9.99.9999", "99.9.9999.99"), ("version ", "build ", "release v")),
    (
        None,
        (
            "x" * 32,
            "x" * 40,
            "x" * 64,
            "aaaaaaa-aaaa-aaaaaa-aaaaa-9999",
            "aaaaaaaa_aaaaaaaaa_aaaaa_99",
        ),
        ("", "", "commit ", "sha256 ", "checksum: ", "see /posts/"),
    ),
    (
        None,
        (
            "{look at} aaaaa {dot com}",
            "{was at the dot com}",
            "{them at} aaaaa {dot org}",
        ),
        ("",),
    ),
)


def generate_synthetic_value(template: str, rng: random.Random) -> str:
    segments = template.replace("}", "{").split("{")
    random_segments = (
        "".join(rng.choice(_ALPHABETS.get(char, char)) for char in segment)
        for segment in segments
    )
    value = "".join(
        literal if idx % 2 else generated
        for idx, (literal, generated) in enumerate(zip(segments, random_segments))
    )
    if "??" in template:
        rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
        return value.replace(
            "??",
            f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02d}",
        )
    if not template.endswith("L"):
        return value
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return f"{value[:-1]}{-luhn_sum % 10}"


def _generate_example(rng: random.Random) -> dict:
    kind, templates, prefixes = rng.choice(_EXAMPLE_TEMPLATES)
    prefix = rng.choice(prefixes)
    value = generate_synthetic_value(rng.choice(templates), rng)
    before = (
        "".join(f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(5)))
        + prefix
    )
    after = (
        '"' * prefix.endswith('"')
        + rng.choice(("", ".", ",", "!"))
        + " "
        + " ".join(rng.choices(_FILLER_WORDS, k=3))
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic sentences as (text, spans), of which over half contain one PII value."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(count)])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(examples_json), f"array<struct<{EXAMPLE_SCHEMA}>>"))
    )
