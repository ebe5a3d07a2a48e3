"""Invented texts that the tests share, odd ones among them."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Same line\nSame line\n\n  \nother line\nSame line",
    "a b c a b c a b c",
    "ÄÖ straße İstanbul 東京都 🙂🙂 x\u0085y z",
    "#*$%&|<> tab\tand\x0bvertical\x0cfeed\r\nend",
    "'s don't   3½ km² ____ ▁▁ ▁ <|endoftext|> <s> </s> <unk> <0x41>",
    "word " * 3000,
]
COMMON = ["the", "of", "and", "to", "in", "is"]


def prose(seed: int, n_words: int = 120) -> str:
    """Made-up sentences: frequent short words among random longer ones."""
    pick = random.Random(seed)
    word = lambda: pick.choice(COMMON) if pick.random() < 0.35 else "".join(pick.choice("abdeilmnorstu") for _ in range(pick.randint(4, 8)))
    words = [word() for _ in range(n_words)]
    return " ".join(w + "." if k % 11 == 10 else w for k, w in enumerate(words)) + "."
