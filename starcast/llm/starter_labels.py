"""Synthetic labelled texts for training the scanners until a team has its own reviewed findings.

Real personal data and secrets cannot be shipped with a library, so every value is randomly
generated in a public format and embedded in filler text, alongside harmless hard negatives.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.llm.personal_data import iban_remainder, passes_luhn

NUM_STARTER_TEXTS = 4_000
_NUM_PARTITIONS = 4
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX_DIGITS = "0123456789abcdef"
_IDENTIFIER_WORDS = (
    "get set user name file data config value request handler default service client index manager read "
    "write cache table string buffer session update content application primary public test main"
).split()


class _SyntheticValue(NamedTuple):
    """A generated value with its leading and trailing context. `kind` is None for a hard negative."""

    kind: str | None
    before: str
    value: str
    after: str = ""


class _RandomTextGenerator(Random):
    """Generates random text fragments."""

    def pick(self, options: str) -> str:
        return self.choice(options.split("|"))

    def run(self, alphabet: str, min_length: int, max_length: int | None = None) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def number(self, templates: str) -> str:
        """Pick a template and replace each `#` with any digit and each `N` with a digit from 2 to 9."""
        digits = {"#": string.digits, "N": string.digits[2:]}
        return "".join(
            self.choice(digits.get(char, char)) for char in self.pick(templates)
        )

    def word(self, max_syllables: int = 4) -> str:
        syllables = (
            self.run("bcdfghlmnprstvwz", 0, 2) + vowel
            for vowel in self.run("aeiou", 1, max_syllables)
        )
        return "".join(syllables) + self.run("dnrst", 0, 1)

    def filler(self) -> str:
        words = [
            self.word() + self.pick("|||||||||,|.|é|.\n|!!|***|###")
            for _ in range(self.choice([0, 2, 5, 6, 7]))
        ]
        return " ".join(
            self.choice([word] * 8 + [word.title(), word.upper()]) for word in words
        )

    def identifier(self) -> str:
        words = [
            self.choice([self.word(), self.choice(_IDENTIFIER_WORDS)])
            for _ in range(self.randint(3, 5))
        ]
        words.insert(
            self.randint(1, len(words)), self.number("v#|##|20##|utf8|x64|id|all|new")
        )
        joined = self.choice(
            [
                *(separator.join(words) for separator in "_-/"),
                words[0] + "".join(map(str.title, words[1:])),
            ]
        )
        return joined.upper() if "_" in joined and self.random() < 0.4 else joined

    def card(self, valid: bool) -> str:
        body = self.number(
            "4##############|5N#############|37############|6011###########|N##############"
        )
        digits = self.choice(
            [
                body + check_digit
                for check_digit in string.digits
                if passes_luhn(body + check_digit) == valid
            ]
        )
        group_bounds = (0, 4, 10, 15) if len(digits) == 15 else (0, 4, 8, 12, 16)
        return self.pick("||| |-|.").join(
            digits[start:end] for start, end in zip(group_bounds, group_bounds[1:])
        )

    def iban(self, valid: bool) -> str:
        country = self.pick("DE|FR|ES|GB|NL|AT")
        body = self.pick("||BANK") + self.run(string.digits, 14, 20)
        check_digits = 98 - iban_remainder(f"{country}00{body}") - (not valid)
        account = f"{country}{check_digits:02}{body}"
        return self.pick("| ").join(
            account[start : start + 4] for start in range(0, len(account), 4)
        )

    def email(self, at: str = "@", dot: str = ".") -> str:
        local_part = self.word(7) + self.choice(
            ["", self.number(".##|##"), f".{self.word()}"]
        )
        domain_labels = [
            self.word() + self.number("|#"),
            "example",
            self.pick("com|org|net"),
        ]
        return local_part + at + dot.join(domain_labels[self.randint(0, 1) :])

    def quad(self, max_octet: int = 255) -> str:
        return ".".join(str(self.randint(0, max_octet)) for _ in range(4))

    def token(self) -> str:
        prefix = self.choice(
            ["", "", self.run(string.ascii_lowercase, 2, 4) + self.pick("_|-|_live_")]
        )
        jwt_body = ".".join(self.run(_ALPHANUMERIC + "-_", 20, 40) for _ in range(3))
        body = self.run(
            self.choice(
                [_ALPHANUMERIC + self.pick("|+/|-_")] * 3 + [_ALPHANUMERIC.lower()]
            ),
            20,
            56,
        )
        return self.choice([prefix + body] * 5 + [f"{body}==", f"eyJ{jwt_body}"])

    def password(self) -> str:
        memorable = (
            self.word().title()
            + self.run("!#$%&*", 1)
            + self.run(string.digits, 2, 4)
            + self.word(2)
        )
        return self.choice(
            [
                memorable,
                self.run(_ALPHANUMERIC + "!#$%&*", 8, 20),
                self.run(_HEX_DIGITS, 12, 30),
            ]
        )


def _generate_personal_value(dice: _RandomTextGenerator) -> _SyntheticValue:
    reference_prefix = dice.pick(
        "|||||||order |invoice no. |serial |tracking |ref |SKU |part no "
    )
    phone_prefix = dice.pick(
        "phone: |Tel. |call |call me on |mobile |fax |Telefon: |téléphone : |teléfono |phone number is "
    )
    birth_date_prefix = dice.pick(
        "born |born on |date of birth: |DOB |geboren am |née le |nacido el "
    )
    national_id_prefix = dice.pick("SSN: |social security number |tax id ")
    date = dice.number(
        "0N/1#/19##|1#.0N.19##|19##-0N-2#|N/N/200#|20##-0N-1#|2#-0N-19##"
    )
    local_phone = dice.number(
        "N##N######|N## N## ####|0## #######|0### ######|0## #### ####|N## ### ###"
    )
    international_phone = dice.number(
        "+1 (###) ###-####|+N# ## #### ####|+N# N## #######|+N##########|+1-N##-###-####"
    )
    amount = dice.number(
        "N ### ### ###|N##.###.###|N######.##|#.#########|19##-20## (##)"
    )
    ipv6 = dice.pick("2001:db8:0:|2001::|fe80::") + ":".join(
        dice.run(_HEX_DIGITS, 1, 4) for _ in range(5)
    )
    obfuscated_separators = dice.pick(" [at] |(at)|[AT]| @ "), dice.pick(
        ".| [dot] |(dot)"
    )
    local_part = dice.word() + dice.choice(
        [dice.number(".##|##"), dice.pick(".|.|_") + dice.word()]
    )
    at_host = (
        dice.pick(" at | at | AT ")
        + dice.choice(["", f"{dice.word()}."])
        + "example."
        + dice.pick("com|org|net")
    )
    email_prefix = dice.pick("email |e-mail: |contact |write to ")
    prose_word = dice.pick(
        "available|hosted|published|shopping|online|look|us|me|more|form|website"
    )
    at_time = " at " + dice.choice(
        [dice.number("1#.N#|N.#0|N.#0pm"), f"{dice.word()}.{dice.word().title()}"]
    )
    factories = [
        lambda: _SyntheticValue(
            "email", dice.pick("|||email: |contact "), dice.email()
        ),
        lambda: _SyntheticValue(
            "email", dice.pick("||write to "), dice.email(*obfuscated_separators)
        ),
        lambda: _SyntheticValue(
            "email", dice.pick("|email "), dice.email(" at ", " dot ")
        ),
        lambda: _SyntheticValue(
            "email", dice.choice(["", "", email_prefix]), local_part + at_host
        ),
        lambda: _SyntheticValue("email", email_prefix, dice.word() + at_host),
        lambda: _SyntheticValue("ip", dice.pick("||||IP |client "), dice.quad()),
        lambda: _SyntheticValue("ip", dice.pick("|host "), ipv6),
        lambda: _SyntheticValue(
            "card", dice.pick("||||card |Visa: "), dice.card(valid=True)
        ),
        lambda: _SyntheticValue(
            "phone", dice.choice(["", "", phone_prefix]), international_phone
        ),
        lambda: _SyntheticValue(
            "phone",
            dice.choice(["", phone_prefix]),
            dice.number("(N##) N##-####|N##-N##-####|N##.N##.####"),
        ),
        lambda: _SyntheticValue(
            "phone",
            phone_prefix,
            dice.choice([local_phone, local_phone, dice.number("0N ## ## ## ##")]),
        ),
        lambda: _SyntheticValue(
            "iban", dice.pick("|IBAN |account "), dice.iban(valid=True)
        ),
        lambda: _SyntheticValue(
            "national_id",
            dice.pick("|SSN "),
            dice.number("1##-N#-N###|4##-#N-##N#|0N#-#N-###N"),
        ),
        lambda: _SyntheticValue(
            "national_id", national_id_prefix, dice.number("2##N#N###|3## N# N###")
        ),
        lambda: _SyntheticValue("birth_date", birth_date_prefix, date),
        lambda: _SyntheticValue(
            None, dice.pick("||on |since |updated "), date + dice.number("|| 1#:N#:0#")
        ),
        lambda: _SyntheticValue(
            None, dice.choice(["", email_prefix]), prose_word + at_host
        ),
        lambda: _SyntheticValue(
            None,
            "",
            dice.choice([dice.word(), dice.word(), dice.number("20##|N#")]) + at_host,
        ),
        lambda: _SyntheticValue(
            None,
            dice.choice(["", email_prefix]),
            dice.choice([dice.word(), local_part, prose_word]) + at_time,
        ),
        lambda: _SyntheticValue(None, reference_prefix, dice.card(valid=False)),
        lambda: _SyntheticValue(None, reference_prefix, dice.iban(valid=False)),
        lambda: _SyntheticValue(
            None,
            reference_prefix,
            dice.choice([local_phone, dice.run(string.digits, 9, 13)]),
        ),
        lambda: _SyntheticValue(
            None,
            dice.pick("version |release |build |section "),
            dice.quad(20) + dice.number("|.#"),
        ),
        lambda: _SyntheticValue(
            None,
            "",
            dice.number("9##.##.#.##|##.3##.##.#|#.#.##.7##|1#:0#:2#|N#:1#:0#"),
        ),
        lambda: _SyntheticValue(
            None, dice.pick("|ISBN "), dice.number("978-#-###-#####-#|#-###-#####-#")
        ),
        lambda: _SyntheticValue(None, dice.pick("|total |$"), amount),
        lambda: _SyntheticValue(
            None,
            "",
            " ".join(
                dice.number("#|##|###|#.#|##.##|19##")
                for _ in range(dice.randint(3, 7))
            ),
        ),
    ]
    return dice.choice(factories)()


def _generate_secret_value(dice: _RandomTextGenerator) -> _SyntheticValue:
    quote = dice.pick("||\"|'")
    assignment = dice.pick('=|=| = |: |": ') + quote
    secret_name = dice.pick(
        "password|passwd|pwd|db_pass|secret|client_secret|token|api_key|apiKey|auth|SECRET_KEY"
    )
    non_secret_name = dice.pick(
        "sort_key|key|keyword|author|token_type|tokenizer|passenger|keyboard|auth_method|passage"
    )
    url_prefix = f"{dice.pick('postgres|https|redis|amqp|ftp|mysql')}://{dice.word()}:"
    url_suffix = f"@{dice.word()}.example.com/"
    placeholder = dice.pick(
        "${%s}|<%s>|{{%s}}|$%s|os.environ[%s]|********|xxxxxxxx|[REDACTED]|required|getpass()|self.%s"
    )
    placeholder = placeholder.replace(
        "%s", dice.pick("PASSWORD|API_KEY|password|your-token|DB_PASS|secret")
    )
    pem_label = f"{dice.pick('|RSA |EC |OPENSSH ')}PRIVATE KEY-----"
    key_lines = "\n".join(
        dice.run(_ALPHANUMERIC + "+/", 64) for _ in range(dice.randint(1, 3))
    )
    phone_or_timestamp = dice.number("+1 (###) ###-####|20##-0N-1#T1#-N#-0#")
    factories = [
        lambda: _SyntheticValue(
            "token",
            dice.pick("|||Bearer |use key |Authorization: Bearer "),
            dice.token(),
        ),
        lambda: _SyntheticValue("token", secret_name + assignment, dice.token(), quote),
        lambda: _SyntheticValue(
            "password", secret_name + assignment, dice.password(), quote
        ),
        lambda: _SyntheticValue("password", url_prefix, dice.password(), url_suffix),
        lambda: dice.choice(
            [
                _SyntheticValue(
                    "access",
                    "",
                    "AKIA" + dice.run(string.ascii_uppercase + string.digits, 16),
                ),
                _SyntheticValue(
                    "hex",
                    dice.choice(["", secret_name + assignment]),
                    dice.run(_HEX_DIGITS, 32, 64),
                    quote,
                ),
                _SyntheticValue(
                    "private_key",
                    "",
                    f"-----BEGIN {pem_label}\n{key_lines}\n-----END {pem_label}",
                ),
            ]
        ),
        lambda: dice.choice(
            [
                _SyntheticValue(None, secret_name + assignment, placeholder, quote),
                _SyntheticValue(None, url_prefix, placeholder, url_suffix),
            ]
        ),
        lambda: _SyntheticValue(
            None,
            non_secret_name + assignment,
            dice.choice([dice.identifier(), dice.word(6), dice.word(6).title()]),
        ),
        lambda: _SyntheticValue(
            None,
            dice.pick("||def |https://example.com/|/usr/"),
            dice.identifier(),
            dice.pick("||()|.htm"),
        ),
        lambda: _SyntheticValue(
            None,
            "",
            dice.choice(
                [dice.identifier(), dice.word(9) + dice.word(9).title(), dice.email()]
            ),
        ),
        lambda: _SyntheticValue(
            None,
            "",
            dice.choice(
                [dice.card(True), dice.run(string.digits, 16, 24), dice.iban(True)]
            ),
        ),
        lambda: _SyntheticValue(
            None,
            "",
            dice.choice(
                [
                    str(uuid.UUID(int=dice.getrandbits(128))),
                    dice.quad(),
                    phone_or_timestamp,
                ]
            ),
        ),
    ]
    return dice.choice(factories)()


def personal_data_labels(
    spark: SparkSession, n_texts: int = NUM_STARTER_TEXTS, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of `text` with the `spans` of the personal data it contains."""
    return _generate_labelled_texts(spark, _generate_personal_value, n_texts, seed)


def secret_labels(
    spark: SparkSession, n_texts: int = NUM_STARTER_TEXTS, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of `text` with the `spans` of the secrets it contains."""
    return _generate_labelled_texts(spark, _generate_secret_value, n_texts, seed)


def _generate_labelled_texts(
    spark: SparkSession,
    generate_value: Callable[[_RandomTextGenerator], _SyntheticValue],
    n_texts: int,
    seed: int,
) -> DataFrame:
    def generate_row(row_id: int) -> tuple[str, list[tuple]]:
        rng = _RandomTextGenerator(f"{seed}:{row_id}")
        text, spans = rng.filler(), []
        for kind, prefix, value, suffix in (
            generate_value(rng) for _ in range(rng.randint(1, 2))
        ):
            text += f" {prefix}" if text else prefix
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + suffix
        return text + rng.pick(" | | |. |, |\n") + rng.filler(), spans

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(generate_row, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_TYPE)}
            )

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return spark.range(0, n_texts, 1, _NUM_PARTITIONS).mapInArrow(
        generate_batches, schema
    )
