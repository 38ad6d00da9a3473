"""Small made-up documents for the tests, odd ones among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone Lantern quiet market éclair Straße harbour signal don't 1984 co-op night winter".split()


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(words))


ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "tabs\tand\r\nreturns  and   runs of spaces \n \n end ",
    "non-breaking space, \x1c separators,  wide, \x85next",
    "<|endoftext|> inside<|startoftext|>text <|endoftext|",
    "Σίσυφος ΣΑΣ İstanbul ıſ é ﬁ 中文字符 ٣½ 🙂👩‍👧 ",
    "a" * 5000,
    "the end. " * 4000,
]


def rows() -> list[tuple]:
    """Odd texts, ordinary ones, exact copies, a repeated row and rows without id or host."""
    texts = ODD_TEXTS + [prose(n) for n in range(20)] + [prose(0), prose(0)]
    made = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*made, made[-1], (None, prose(3), None, None, None), (None, None, None, None, None)]
