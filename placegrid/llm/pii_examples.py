"""Generate labelled examples for the span model by inserting synthetic PII and hard negatives into corpus text.

In templates, ``#`` stands for a digit, ``?`` for an uppercase letter and ``{name}`` for a named value generator.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence

from placegrid.llm.semi_markov import Entity

FIRST_NAMES = (
    "Ahmed Alice Andrew Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Fatima François George "
    "Hans Isabel James Jane Javier Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Linda Lucía Lukas "
    "Manuel Margaret Maria Marie Mary Matthew Michael Miguel Mohammed Monika Nicolas Olivia Patricia Paul Peter "
    "Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William Wolfgang"
).split()
_SURNAMES = "Brown Doe Dubois García Johnson Jones López Martin Miller Müller Nguyen Patel Schmidt Smith Wang".split()
_MONTHS = "January February March April May June July August September October November December".split()
_STREET_SUFFIXES = (
    "Avenue Boulevard Court Drive Lane Place Road Street Ave Rd St".split()
)
_FILLER_TEXT = "The report was sent to the office, and we will call you when it is ready. Please write at any time."

# Entity kind -> (templates recognisable without context, templates that need a preceding cue, context cues).
_ENTITY_TEMPLATES = {
    "email": (
        (
            "{word} [at] {word}.com",
            "{word}(at){word}.org",
            "{word}.{word} at {word} dot net",
            "{word}@{word}.com",
            "{word}.##@{word}#.{word}.org",
        ),
        (),
        ("email ", "write to ", "Contact: "),
    ),
    "ip": (
        (
            "{byte}.{byte}.{byte}.{byte}",
            "2001:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}",
            "fe80::{hex4}:{hex4}",
        ),
        (),
        ("IP ", "from host "),
    ),
    "card": (("{card}", "{card}", "{spaced_card}"), (), ("card ", "Visa ", "Karte ")),
    "phone": (
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## # ## ## ## ##",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ),
        ("0### #######", "### ### ###", "##########", "###-####", "0## #### ####"),
        ("call ", "Phone: ", "Tel. ", "Telefon ", "téléphone ", "teléfono ", "mobile "),
    ),
    "name": (
        ("{first} {surname}", "{first} ?. {surname}"),
        ("{surname}", "{Word} {surname}"),
        (
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Mr ",
            "Dr. ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Monsieur ",
            "Madame ",
            "Señor ",
            "Señora ",
            "my name is ",
            "Name: ",
        ),
    ),
    "address": (
        (
            "{house} {Word} {street}",
            "{house} {Word} {Word} {street}",
            "{house} {Word} {street}, {Word}, ?? #####",
            "{house} rue {Word}",
            "{house} avenue de {Word}",
            "Calle {Word} {house}",
            "{Word} Straße {house}",
        ),
        ("{Word} {house}, ##### {Word}",),
        ("lives at ", "Address: ", "Adresse: ", "Dirección: "),
    ),
    "birth_date": (
        (),
        ("{date}",),
        (
            "born ",
            "born on ",
            "DOB: ",
            "date of birth: ",
            "geboren am ",
            "née le ",
            "nacido el ",
        ),
    ),
    "iban": (
        (
            "??## #### #### #### #### ##",
            "??## ???? #### #### #### ##",
            "??####################",
        ),
        (),
        ("IBAN ", "account "),
    ),
    "national_id": (
        ("###-##-####",),
        ("?########", "#########", "########?"),
        ("SSN ", "SSN: ", "passport ", "passport number ", "DNI "),
    ),
    "secret": (
        ("AKIA??#???#??#???#??", "ghp_{key}", "sk-{key}"),
        ("{hex}", "{key}", "{Word}##"),
        (
            "token = ",
            "token: ",
            "api_key=",
            "secret = ",
            "password: ",
            "password is ",
            "Bearer ",
        ),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{Word} {Word}",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{Word} {Word} {Word} {Word} {Word}",
    "{Word} ?. {Word}",
    "{Word}. {Word}",
    "{Word}. {Word} {Word}",
    "{Word}: {Word} {Word}",
    "the ??? {Word} {Word} {Word}",
    "the name of {Word}",
    "{Word} {Word}, Version #.#",
    "?? ??-?? #.#",
    "version #",
    "v#.##.#",
    "#.##.#.###.#",
    "{date}",
    "on {date}",
    "published {date}",
    "19##",
    "in 20##",
    "19##-20##",
    "##:##",
    "##:##:##",
    "$#,###.##",
    "##.#%",
    "{house} {word}",
    "{house} {Word}",
    "{house} {Word} {Word}",
    "{Word} {house}",
    "{Word} {street}",
    "page {house}",
    "order #########",
    "##########",
    "### ### ###",
    "ISBN 978-#-###-#####-#",
    "{no_card}",
    "{no_card}",
    "{no_card}",
    "{spaced_no_card}",
    "commit {hex}",
    "{hex}",
    "size = {house}",
    'mode = "{word}"',
    "{Word}##",
    "?########",
    "the token {word}",
    "a secret {word}",
    "https://www.{word}.com/{word}",
    "{word}_{word}",
    "{word}-{word}",
    "at {word} {word}",
)
KINDS = tuple(_ENTITY_TEMPLATES)
_KIND_WEIGHTS = [
    sum(map(len, spec)) + (kind == "name") * len(FIRST_NAMES) // 2
    for kind, spec in _ENTITY_TEMPLATES.items()
]


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` has a valid Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


class _ExampleGenerator:
    def __init__(self, excerpts: Sequence[str], seed: int) -> None:
        self._draw = rng = random.Random(seed)
        # Skip words containing digits or "@": they may be real PII and must not become negative examples.
        passages = (
            re.findall(r"(?<!\S)[^\s0-9@]{1,30}(?!\S)", excerpt)
            for excerpt in [_FILLER_TEXT, *excerpts]
        )
        self._passages = [words for words in passages if words]
        words = [
            word
            for passage in self._passages
            for word in passage
            if word.isalpha() and word.islower()
        ]
        vocabulary = set(words)
        first_names = [
            name for name in FIRST_NAMES if name.lower() not in vocabulary
        ] or FIRST_NAMES
        long_words = [word for word in words if len(word) > 3]
        self._fillers: dict[str, Callable[[], str]] = {
            "#": lambda: rng.choice(string.digits),
            "?": lambda: rng.choice(string.ascii_uppercase),
            "word": lambda: rng.choice(long_words),
            "Word": lambda: rng.choice(long_words).capitalize(),
            "first": lambda: rng.choice(first_names),
            "surname": lambda: rng.choice(
                [rng.choice(_SURNAMES), self._fill("{Word}")]
            ),
            "street": lambda: rng.choice(_STREET_SUFFIXES),
            "month": lambda: rng.choice(_MONTHS),
            "house": lambda: str(int(10 ** rng.uniform(0, 3.7))),
            "byte": lambda: str(rng.randrange(256)),
            "hex4": lambda: f"{rng.getrandbits(16):x}",
            "hex": lambda: rng.randbytes(rng.choice([12, 16, 20, 32])).hex(),
            "key": lambda: "".join(
                rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
            ),
            "date": lambda: self._fill(
                rng.choice(
                    [
                        "19##-0#-1#",
                        "1#/0#/19##",
                        "1#.0#.19##",
                        "# {month} 19##",
                        "{month} 1#, 19##",
                    ]
                )
            ),
            "card": lambda: self._card(True, ""),
            "no_card": lambda: self._card(False, ""),
            "spaced_card": lambda: self._card(True, rng.choice(" -")),
            "spaced_no_card": lambda: self._card(False, rng.choice(" -")),
        }

    def _card(self, valid: bool, separator: str) -> str:
        prefix = f"{self._draw.randrange(10**14, 10**15)}"
        digits = self._draw.choice(
            [
                prefix + digit
                for digit in string.digits
                if passes_luhn(prefix + digit) == valid
            ]
        )
        return separator.join(re.findall("....", digits))

    def _fill(self, template: str) -> str:
        return re.sub(
            r"[#?]|\{(\w+)\}",
            lambda match: self._fillers[match[1] or match[0]](),
            template,
        )

    def _prose(self) -> str:
        words = self._draw.choice(self._passages)
        start = self._draw.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + self._draw.randint(0, 6)]
        )

    def example(self) -> tuple[str, list[Entity]]:
        """Generate a labelled example by inserting two values, each PII or a hard negative, into corpus text."""
        rng = self._draw
        text = self._prose()
        entities = []
        for _ in range(2):
            if rng.random() < 0.5:
                text += self._fill(rng.choice(_HARD_NEGATIVE_TEMPLATES))
            else:
                kind = rng.choices(KINDS, _KIND_WEIGHTS)[0]
                standalone_templates, contextual_templates, cues = _ENTITY_TEMPLATES[
                    kind
                ]
                template = rng.choice(standalone_templates + contextual_templates)
                cue = (
                    rng.choice(cues)
                    if template in contextual_templates or rng.random() < 0.3
                    else ""
                )
                quote = rng.choice(["", '"', "'"]) if kind == "secret" else ""
                start = len(text + cue + quote)
                value = self._fill(template)
                entities.append(Entity(kind, start, start + len(value)))
                text += cue + quote + value + quote
            text += rng.choice([" ", " ", " ", ", ", ". ", ".\n"]) + self._prose()
        return text, entities


def generate_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Entity]]]:
    """Generate ``count`` short ``(text, entities)`` examples, sampling the surrounding context from ``excerpts``."""
    generator = _ExampleGenerator(excerpts, seed)
    return [generator.example() for _ in range(count)]
