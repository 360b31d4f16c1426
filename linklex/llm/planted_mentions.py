"""Synthetic training data for the PII tagger, requiring no manual annotation.

Fake names, numbers and addresses are injected into corpus passages. The injected spans provide the
positive labels, and the surrounding text provides in-domain negative examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from random import Random
from string import ascii_uppercase, digits

from linklex.llm.mention_graph import CUE_WORDS, FILLER_WORDS, GIVEN_NAMES, STREET_WORDS
from linklex.llm.spans import Span

Example = tuple[str, list[Span]]

# In these formats, # is a placeholder for a digit and @ for an uppercase letter.
_PHONE_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "###.###.####",
    "0## #### ####",
    "###-####",
)
_ACCOUNT_FORMATS = (
    "###-##-####",
    "@########",
    "##########",
    "@@## #### #### #### ####",
    "######",
)
_HOUSE_NUMBER_FORMATS = ("#", "##", "###", "####")
_NON_PII_NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#.#",
    "20##-0#-1#",
    "#" * 6,
    "#" * 16,
    "## ###",
    "@#",
)

# Code point ranges of caseless scripts: Hebrew, Arabic, Han and Hangul.
_CASELESS_LETTER_RANGES = (
    (0x5D0, 0x5EA),
    (0x627, 0x63A),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)

# A sentence boundary is a full stop or newline, unless it follows a cue word, as in "Dr. ".
_BREAK = re.compile(
    rf"(?i)(?P<cue>\b(?:{'|'.join(' '.join(CUE_WORDS.values()).split())})"
    rf"(?:\W+(?:{'|'.join(FILLER_WORDS.split())}))*\W+)|\. |\n"
)

# A sentence fragment and its mention kind, or None if it is not PII.
_Part = tuple[str, str | None]


def inject_synthetic_mentions(passage: str, rng: Random) -> Example:
    """Insert synthetic sentences at sentence boundaries and return the text and mention spans."""
    boundaries = [match.end() for match in _BREAK.finditer(passage) if not match["cue"]]
    original_sentences = [
        passage[start:end] for start, end in pairwise([0, *boundaries, len(passage)])
    ]
    synthetic_sentences = list(_generate_sentences(rng))
    insert_positions = sorted(
        rng.randrange(len(original_sentences)) for _ in synthetic_sentences
    )
    text, spans = "", []
    for position, sentence in enumerate(original_sentences):
        for parts in (
            parts
            for parts, insert_at in zip(synthetic_sentences, insert_positions)
            if insert_at == position
        ):
            for fragment, kind in parts:
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(fragment)))
                text += fragment
            text += rng.choice([". ", ".\n", "\n", ", we hear. ", " again. "])
        text += sentence
    return text, spans


def _generate_sentences(rng: Random) -> Iterator[list[_Part]]:
    """Yield sentences with cued mentions, repeat mentions without cues, and hard negatives."""

    def random_word() -> str:
        syllables = (
            rng.choice("bdfgklmnprstvw") + rng.choice("aeiou") for _ in range(3)
        )
        return "".join(syllables).title()

    def random_caseless_text(n_words: int) -> str:
        char_range = rng.choice(_CASELESS_LETTER_RANGES)
        lengths = rng.choices(range(2, 6), k=n_words)
        return " ".join(
            "".join(chr(rng.randint(*char_range)) for _ in range(n)) for n in lengths
        )

    def random_cue(kind: str) -> str:
        return rng.choice([str.lower, str.title])(rng.choice(CUE_WORDS[kind].split()))

    def random_number(formats: tuple[str, ...]) -> str:
        alphabets = {"#": digits, "@": ascii_uppercase}
        return "".join(rng.choice(alphabets.get(c, c)) for c in rng.choice(formats))

    def build_sentence(fragment: str, kind: str | None) -> list[_Part]:
        filler = rng.choice(["", "Then ", f"{random_word()} {random_word().lower()} "])
        return [(filler, None), (fragment, kind)]

    given_name = rng.choice([rng.choice(GIVEN_NAMES.split()).title(), random_word()])
    surname = random_word()
    full_name = " ".join(
        [given_name, *[random_word()] * (rng.random() < 0.15), surname]
    )
    if given_name.lower() in GIVEN_NAMES.split() and rng.random() < 0.5:
        yield build_sentence(full_name, "name")
    elif rng.random() < 0.5:
        cue_prefix = random_cue("title").title() + rng.choice([" ", ". "])
        yield [
            *build_sentence(cue_prefix, None),
            (rng.choice([full_name, surname]), "name"),
        ]
    else:
        cue_prefix = random_cue("person") + rng.choice([" ", ": ", ",\n", " is "])
        yield [*build_sentence(cue_prefix, None), (full_name, "name")]
    for _ in range(rng.randrange(3)):
        yield build_sentence(
            rng.choice([surname, surname, surname.upper(), surname.lower()]), "name"
        )
    if rng.random() < 0.3:
        name = random_caseless_text(rng.randint(1, 2))
        title = random_cue("title").title() + rng.choice([" ", ". "])
        cue_prefix = rng.choice(
            [title, random_cue("person") + rng.choice([" ", ": ", " is "])]
        )
        yield [*build_sentence(cue_prefix, None), (name, "name")]
        yield build_sentence(name.split()[-1], "name")
        for _ in range(2):
            yield build_sentence(random_caseless_text(rng.randint(1, 5)), None)

    street = f"{random_word()} {rng.choice(STREET_WORDS.split()).title()}"
    address = f"{random_number(_HOUSE_NUMBER_FORMATS)} {street}"
    values = {
        "telephone": random_number(_PHONE_FORMATS),
        "account": random_number(_ACCOUNT_FORMATS),
        "address": address,
    }
    for kind, value in rng.sample(list(values.items()), 2):
        cue_prefix = random_cue(kind) + rng.choice(
            [" ", ": ", " number ", " no. ", " is ", " at "]
        )
        needs_cue = kind != "address" or rng.random() < 0.3
        yield [*build_sentence(cue_prefix * needs_cue, None), (value, kind)]
        if rng.random() < 0.5:
            yield build_sentence(value, kind)

    yield build_sentence(random_number(_NON_PII_NUMBER_FORMATS), None)
    yield build_sentence(
        " ".join(random_word() for _ in range(rng.randint(1, 3))), None
    )
    yield build_sentence(
        f"{random_cue(rng.choice(['person', 'telephone', 'account']))}. {random_word()}",
        None,
    )
    yield build_sentence(
        f"{random_cue(rng.choice(['telephone', 'account', 'address']))} {random_word()}",
        None,
    )
