"""Small tables of documents that the tests build: invented words, copies, edits and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made up for the tests: no address, number or name here belongs to anyone.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two", "one two", "ONE two", "one two three four", "x" * 3000, "ß ü é 　 日本語 words",
    "mail a.b+c@mail.example.com@x.example or @ or a@b.c@d.e.f, .@x.y", "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.255 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4  1 1 12345678901234567890 5500000000000004x", "+1 (555) 010-9999 +12 +1-2 ++44 20 7946 0958 +49.....",
    "Released under the MIT license. Apache License, Version 2.0 (CC-BY-NC) cc by nc cc by nc", "GNU General Public License, version 3 and https://opensource.org/licenses/MIT",
    "\x00 zero \x1c\x1f\x85 controls \x0b tab", "word " * 200, "same line here\nsame line here\nother\n\nsame line here", "### *** $$$ %%% &&& ||| <<< >>> ### *** $$$",
]


def documents(seed: int = 1, n: int = 120, words: int = 120) -> list[tuple]:
    """``n`` random texts, of which many copy, edit or quote earlier ones, then the odd texts."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéghiñ", k=pick.randint(1, 7))) for _ in range(900)]
    passage = pick.choices(vocabulary, k=60)
    out: list[list[str]] = []
    for _ in range(n):
        kind = pick.random()
        if out and kind < 0.15:
            own = list(pick.choice(out))
        elif out and kind < 0.5:
            own = list(pick.choice(out[:8]))
            for _ in range(pick.randint(1, 5)):
                own[pick.randrange(len(own))] = pick.choice(vocabulary)
        else:
            own = pick.choices(vocabulary, k=pick.randint(3, words))
        if kind > 0.85:
            at = pick.randrange(len(own))
            own = own[:at] + passage + own[at:]
        out.append(own)
    texts = [" ".join(w + ("\n" if i % 13 == 12 else "") for i, w in enumerate(own)).capitalize() for own in out] + ODD_TEXTS
    return [(i, t, None if i % 17 == 0 else ("aa", "bb")[i % 2], None if i % 19 == 0 else f"s{i % 7 % 4}", len(t or "")) for i, t in enumerate(texts)]
