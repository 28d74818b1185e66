"""Synthetic training data for the PII model, for corpora without annotated spans.

PII values in a variety of formats, and hard negatives that resemble them, are inserted between
words from the corpus. All values are randomly generated.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from curbflow.llm.pii_candidates import CONTEXT_KEYWORDS, KINDS, luhn_sum
from curbflow.llm.spans import Span

# Placeholders: "#" is a digit, "N" a digit from 2 to 9, "O" an octet (0-255), "H" a hexadecimal
# group, "W" a word, "T" a top-level domain, and "Y", "M" and "D" a year, month and day.
_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "Wé.W@W.W.T",
        "W_W@Wü.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W{at}W{dot}T",
        "W at W dot T",
        "W dot W at W dot T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "2001:H:H:H:H:H:H:H",
        "2a0#:H:H::H",
        "fe80::H:H:H:H",
        "2001:H::#",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "6011 #### #### ####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
    ),
    "other": (
        "################",
        "4###############",
        "#### #### #### ####",
        "##########",
        "########",
        "1############",
        "978-#-##-######-#",
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "Y-Y",
        "Y Y Y",
        "###-####",
        "N ### ###",
        "N#.###.###",
        "#####.##",
        "##.######",
        "O O O O O",
        "O.O.O.O.O",
        "N##.O.O.9##",
        "#.#.####.###",
        "##:a#:##:f#:##:c#",
        "W::W",
        "W@W",
        "W @ W.W",
        "W @ ##.##",
    ),
}
# Formats that count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {"phone": ("N#########", "N##-####", "N## ### ###")}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "info")
_SEPARATORS = (" ", " ", " ", " ", ". ", ", ", "\n", "!! ", "; ", "** ")


def generate_synthetic_passages(
    words: Sequence[str], num_passages: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short passages that mix ``words`` with synthetic values, along with their PII spans."""
    rng = Random(seed)
    words = list(words) or [
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(99)
    ]
    for _ in range(num_passages):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([*KINDS, "other", "other", "other"])
            formats = _FORMATS[kind]
            # Skip the filler words half the time so values can be adjacent, as in lists and tables.
            if rng.random() < 0.5:
                text += " ".join(rng.choices(words, k=rng.randint(1, 6))) + " "
            if rng.random() < 0.3:
                text += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
                    [" ", ": ", " no. ", " is "]
                )
                formats += _CONTEXT_DEPENDENT_FORMATS.get(kind, ())
            value = _generate_value(kind, rng.choice(formats), words, rng)
            if kind != "other":
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice(_SEPARATORS)
        yield (text + " ".join(rng.choices(words, k=rng.randint(0, 4)))).rstrip(), spans


def _generate_value(kind: str, template: str, words: Sequence[str], rng: Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "O": lambda: rng.randint(0, 255),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "Y": lambda: rng.randint(1950, 2039),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    while True:
        value = "".join(
            str(generators[char]()) if char in generators else char for char in template
        )
        digits = re.sub("[^0-9]", "", value)
        if len(digits) < 15 or (luhn_sum(digits) % 10 == 0) == (kind == "card"):
            return value
