"""Weak supervision for the PII model when no annotated data is available.

Synthetic names, addresses, numbers and secrets are inserted into templates and mixed with corpus
sentences, which serve as in-domain negative examples. The values are randomly generated, so the
model has to recognize them by context and word shape.
"""

import random
import re
import string

# Templates whose context identifies the kind of PII.
_INTRODUCTION_TEMPLATES = """\
My name is {person}.
Mr {person} agreed.
Mr. {person} is here.
Mrs {person} called.
Mrs. {person} was there.
Ms {person} will attend.
Ms. {person} knows.
Dr. {person} has it.
Dr {person} replied.
Dear {person},
Kind regards, {person}
Please contact {person} today.
Written by {person}.
Name: {person}
Herr {person} kommt später.
Frau {person} ruft an.
Ich heiße {person}.
Madame {person} est arrivée.
Monsieur {person} signe.
Je m'appelle {person}.
señor {person} llegó.
señora {person} firma.
Me llamo {person}.
They live at {number} {street}.
Send it to {number} {street}.
Address: {number} {street}
Call {phone} after noon.
My number is {phone}.
Phone: {phone}
Tel. {phone}
SSN {id} is on file.
Passport number {id}.
Account number: {id}
IBAN {id}
password: {secret}
api_key = "{secret}"
secret={secret}
Use the token {secret} to sign in.
The key is {secret}.
{word} {secret} {word}
username: {user}
login={user}
Follow @{user} for more.
""".splitlines()
# Ambiguous templates that could refer to a person, place or product.
_MENTION_TEMPLATES = """\
{} was there again.
{} had changed.
{} and the others stayed.
Later {} came up.
Then {} left.
It depends on {}.
Nobody asked about {}.
That is why {} matters.
""".splitlines()
# Hard negatives: templates with capitalized words and numbers that are not PII.
_NON_PII_TEMPLATES = """\
They travelled to {thing} in {year}.
The city of {thing} has {number} bridges.
It is made in {thing} by the {thing} Company.
Released by the United {thing} Board on {year}-11-05.
Licensed under the {thing} Public License, Version 2.0.
Install {thing} version {number}.
See Table {number} on page {number}.
Note: it opened on Monday, March {number}, {year}.
The word "{word}" is rare.
Status: {word}
Order {serial} has shipped.
{word} {serial} {word}
{shout} {shout}! {shout}
""".splitlines()

# PII label for each placeholder. Unlisted placeholders are not PII.
_LABELS = {
    "first": "name",
    "last": "name",
    "street": "address",
    "phone": "phone",
    "id": "id",
    "secret": "secret",
    "user": "user",
}
_STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Drive", "Way")
# In these formats, 9 stands for any digit and A for any uppercase letter.
_VALUE_FORMATS = {
    "phone": (
        "999-999-9999",
        "999 999 9999",
        "09999 999999",
        "999.999.9999",
        "999-9999",
    ),
    "id": ("999-99-9999", "A99999999", "AA99999999999999999999", "9999999999"),
    "number": ("9", "99", "999"),
    "year": ("1999", "2019"),
    "serial": ("999999", "9999999999999", "9999999999999999", "9999 9999 9999 9999"),
    "shout": ("AAA", "AAAAAA"),
}
_FORMAT_ALPHABETS = {"9": string.digits, "A": string.ascii_uppercase}
_SECRET_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
)
_SENTENCE_PATTERN = re.compile(r"[^\s.!?][^.!?\n]{0,200}[.!?]{0,9}")
_SENTENCES_PER_EXAMPLE = 20
# Lowercase some name mentions, or the model would label every lowercase repeat as a username.
_LOWERCASE_FRACTION = 0.25

Span = tuple[str, int, int]


class _SyntheticValues(dict):
    """Generates a synthetic value for each kind on first access and caches it."""

    def __init__(self, rng: random.Random):
        super().__init__()
        self._chance = rng

    def __missing__(self, kind: str) -> str:
        choice = self._chance.choice
        if kind in _VALUE_FORMATS:
            value = "".join(
                choice(_FORMAT_ALPHABETS.get(char, char))
                for char in choice(_VALUE_FORMATS[kind])
            )
        elif kind == "secret":
            value = "".join(
                self._chance.choices(
                    choice(_SECRET_ALPHABETS), k=choice((12, 20, 32, 40))
                )
            )
        elif kind == "street":
            value = f"{self._word().title()} {choice(_STREET_SUFFIXES)}"
        elif kind == "user":
            value = self._word() + choice(("", str(choice(range(100)))))
        else:
            value = self._word() if kind == "word" else self._word().title()
        self[kind] = value
        return value

    def _word(self) -> str:
        choice = self._chance.choice
        return "".join(
            choice("bdfghklmnprstvz") + choice("aeiou")
            for _ in range(choice((2, 3, 4)))
        )


def _fill_template(
    template: str, values: _SyntheticValues
) -> list[tuple[str, str | None]]:
    """Render a template as ``(text, label)`` parts. House numbers are labeled as addresses."""
    parts = []
    for literal, kind, _, _ in string.Formatter().parse(template):
        parts.append((literal, None))
        if kind:
            label = "address" if "{street}" in template else _LABELS.get(kind)
            parts.append((values[kind], label))
    return parts


def _augment_template(template: str, rng: random.Random) -> str:
    """Randomize the name format and surrounding words so the model learns only the context cue."""
    template = rng.choice(("", "{word} ")) + template
    prefix, _, suffix = template.rpartition("}")
    if suffix.endswith(".") and rng.random() < 0.7:
        template = prefix + rng.choice(("}.", "} {word}.", "} {word} {word}."))
    return template.replace("{person}", rng.choice(("{first} {last}", "{last}")))


def make_example(ordinary_text: str, seed: int) -> tuple[str, list[Span]]:
    """Generate a text and its labeled spans, skipping corpus sentences that may hold real PII."""
    rng = random.Random(seed)
    candidates = [
        s
        for s in _SENTENCE_PATTERN.findall(ordinary_text)
        if not re.search(r"[\d@]", s)
    ]
    sampled = rng.sample(candidates, min(len(candidates), _SENTENCES_PER_EXAMPLE))
    sentences = [[(sentence, None)] for sentence in sampled]
    for template in rng.sample(_INTRODUCTION_TEMPLATES, 8) + rng.sample(
        _NON_PII_TEMPLATES, 4
    ):
        values = _SyntheticValues(rng)
        sentences.append(_fill_template(_augment_template(template, rng), values))
        entity_kinds = [
            kind for kind in ("first", "last", "user", "thing") if kind in values
        ]
        for mention in rng.sample(
            _MENTION_TEMPLATES, rng.randrange(4) if entity_kinds else 0
        ):
            placeholders = (
                entity_kinds if rng.random() < 0.3 else [rng.choice(entity_kinds)]
            )
            parts = _fill_template(
                mention.format(" ".join(f"{{{p}}}" for p in placeholders)), values
            )
            if rng.random() < _LOWERCASE_FRACTION:
                parts = [(part.lower(), label) for part, label in parts]
            sentences.append(parts)
    for mention in rng.sample(_MENTION_TEMPLATES, 2):
        sentences.append(
            _fill_template(mention.format("{thing}"), _SyntheticValues(rng))
        )
    rng.shuffle(sentences)

    text, spans = "", []
    for sentence in sentences:
        for part, label in sentence:
            if label:
                spans.append((label, len(text), len(text) + len(part)))
            text += part
        text += rng.choice(" \n")
    return text, spans
