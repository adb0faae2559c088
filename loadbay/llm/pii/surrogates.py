"""Generate training data for an unannotated corpus by inserting synthetic PII into its own text.

All values are randomly generated rather than taken from real people. Non-PII numbers and
capitalised phrases are also inserted as unlabelled negatives, so the CRF learns not to tag them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from loadbay.llm.pii import gazetteer
from loadbay.llm.pii.patterns import Span, luhn_sum

# Templates per kind: # is a digit, % a non-zero digit, ^ a capital, and {...} a named placeholder.
FORMATS = {
    "email": """{mailbox}@{word}#.{word}.{tld}; {mailbox}{at}{word}.{tld};
        {mailbox}{at}{word}{dot}{tld}; {mailbox}{at}{word}{dot}{word}{dot}{tld};
        {mailbox} at {word} dot {tld}""",
    "ip": "{byte}.{byte}.{byte}.{byte}; {ipv6}; 2001:{hex}::{hex}; fe80::{hex}:{hex}:{hex}:{hex}",
    "card": "{card}; %###############; %### #### #### ####; %###-####-####-####; 3### ###### #####",
    "phone": """+% (%##) ###-####; +%# %## ### ###; (%##) ###-####; %##-###-####; %##.###.####;
        0%## #######; 0% ## ## ## ##; 0%#/########; 00%# %## ######; %## ### ####""",
    "name": "{given} {name}; {given} {name}; {given} {given} {name}; {given} {name}-{name}",
    "address": """{house} {name} {suffix}; {house} {name} {name} {suffix}; {name}{ending} {house};
        {prefix} {name} {house}; {house} {prefix} {name}""",
    "iban": "^^## #### #### #### #### ##; ^^## ^^^^ #### #### #### ##; ^^######################",
    "ssn": "%##-##-####",
    "secret": "{digest}; {digest}; AKIA{key}; {random}; sk-{random}; ghp_{random}",
    None: """%.#; %.##.#; %; %#; %##; 19##; 20##-0%-1#; 1#/0%/20##; 1#:##; %,###,###; $%#.##;
        %#####; 19##-20##; % % %# %; ^^-^^ %.#; v%.#; ^%#; %#th; %## %##; {name} {name}; {repeat};
        {repeat}; {name} {name} {name}; ^^^ {name} {name} {name}, {word} %; {word}#; ISO %###""",
}
# Text that commonly precedes each kind. A bare surname counts as a name only after a title.
CONTEXT_PREFIXES = {
    "email": "mail ;email: ;contact ;<",
    "ip": "host ;from ;IP: ",
    "card": "card ;Visa ;tarjeta ",
    "phone": "call ;tel. ;phone: ;Telefon ",
    "name": "Dear ;name is ;by ;von ",
    "address": "lives at ;address: ;en ",
    "iban": "IBAN ;account ;IBAN: ",
    "ssn": "SSN ;SSN: ",
    "secret": 'token = ";api_key=;Bearer ;secret: ;password = "',
    None: "version ;page ;in ;under ;No. ",
}

# Placeholders filled by random sampling, as (options, number of draws).
_PLACEHOLDER_CHOICES = {
    "#": (string.digits, 1),
    "%": (string.digits[1:], 1),
    "^": (string.ascii_uppercase, 1),
    "at": (["@", " @ ", "[at]", " [at] ", "(at)", " (at) "], 1),
    "dot": ([" dot ", "[dot]", " [dot] ", "(dot)", " (dot) "], 1),
    "tld": ("com de edu es fr net org".split(), 1),
    "given": (gazetteer.GIVEN_NAMES, 1),
    "suffix": (gazetteer.STREET_SUFFIXES, 1),
    "prefix": (gazetteer.STREET_PREFIXES, 1),
    "ending": (gazetteer.STREET_ENDINGS, 1),
    "digest": (string.hexdigits[:16], 40),
    "key": (string.ascii_uppercase + string.digits, 16),
    "random": (string.ascii_letters + string.digits * 2, 32),
}
_CLOSING_DELIMITERS = {'"': '"', "<": ">"}
_TRAILING_PUNCTUATION = [""] * 8 + [".", ".", ",", ",", "!!", "###", ")"]
_NEUTRAL_PROSE = (
    "This is what we were told, and the rest of it is in the letter. See below."
)
_POSSIBLE_PII = re.compile(r"[0-9@]")
_PLACEHOLDER = re.compile(r"[#%^]|\{\w+\}")

Example = tuple[str, list[Span]]


class SurrogateGenerator:
    """Generates labelled lines from corpus excerpts. Output is deterministic for a given seed."""

    def __init__(self, excerpts: Sequence[str], seed: int = 0):
        self._random = Random(seed)
        words = " ".join([*excerpts, _NEUTRAL_PROSE]).split()
        self._prose = [word for word in words if not _POSSIBLE_PII.search(word)]
        self._words = [
            word for word in self._prose if re.fullmatch("[a-z]{3,14}", word)
        ]

    def lines(self, count: int) -> Iterator[Example]:
        """Yield lines containing one or two synthetic values each, along with their PII spans."""
        kinds = [*FORMATS, "email", "name", None, None, None, None]
        for _ in range(count):
            line, spans = "", []
            for kind in self._random.choices(kinds, k=self._random.choice((1, 1, 2))):
                prefix, value = self._value(kind)
                line = " ".join([*filter(None, [line, self._some_prose()]), prefix])
                spans += [Span(kind, len(line), len(line) + len(value))] if kind else []
                line += (
                    value
                    + _CLOSING_DELIMITERS.get(prefix[-1:], "")
                    + self._random.choice(_TRAILING_PUNCTUATION)
                )
            yield f"{line} {self._some_prose()}", spans

    def _some_prose(self) -> str:
        start = self._random.randrange(len(self._prose))
        return " ".join(self._prose[start : start + self._random.randint(0, 6)])

    def _value(self, kind: str | None) -> tuple[str, str]:
        choice = self._random.choice
        prefix = choice(["", choice(CONTEXT_PREFIXES[kind].split(";"))])
        template = choice(FORMATS[kind].split(";")).strip()
        if kind == "name" and self._random.random() < 0.4:
            prefix = choice(gazetteer.TITLES) + choice([" ", ". "])
            template = choice(["{name}", template])
        return prefix, _PLACEHOLDER.sub(
            lambda match: self._fill(match[0].strip("{}")), template
        )

    def _fill(self, placeholder: str) -> str:
        choice = self._random.choice
        randint = self._random.randint
        match placeholder:
            case "word":
                return choice(self._words)
            case "mailbox":
                words = self._random.choices(self._words, k=randint(1, 2))
                return choice("..._").join(words) + choice(
                    ["", "", str(randint(1, 99))]
                )
            case "name":
                return choice(self._words).title()
            case "repeat":
                return " ".join([self._fill("name")] * randint(2, 6))
            case "byte":
                return str(randint(0, 255))
            case "house":
                return str(randint(1, 10 ** randint(1, 4)))
            case "hex":
                return f"{randint(0, 0xFFFF):x}"
            case "ipv6":
                return ":".join(self._fill("hex") for _ in range(8))
            case "card":
                digits = str(randint(3 * 10**14, 6 * 10**14))
                return digits + str(-luhn_sum(digits + "0") % 10)
        options, count = _PLACEHOLDER_CHOICES[placeholder]
        return "".join(self._random.choices(options, k=count))
