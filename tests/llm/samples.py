"""Odd texts, made up for the tests, that tokenizers and word splitters must take whole."""

import random

BITS = ["a", "The", "word", "don't", "we'll", "'s", "'", "''", " ", "  ", "   ", "\n", "\t", "\r\n", " ", "　",
        "é", "é", "́", "ß", "ñandú", "Σ", "İ", "漢字", "かな", "🙂", "👩‍👩‍👧", "12", "3.14", "a1b2", "%%%", "***", "...", ",", ";",
        "<|endoftext|>", "<|startoftext|>", "<|", "|>", "<s>", "</s>", "<unk>", "▁", "▁▁", "​", "\x00", "\x7f", "—", "”",
        "xn--", "http://a.example/b?c=d", "ABC", "thth", "tion", "ing", "=====", "~", "'re", "l'été"]


def odd_texts(n: int, seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    texts = ["".join(rng.choice(BITS) for _ in range(rng.randint(1, 40))) for _ in range(n)]
    long = "".join(rng.choice(BITS) for _ in range(60_000))
    return [None, "", " ", "\n", "a", "▁", *texts, long, "x" * 5000, " ".join(alternating_words()), texts[0]]


def alternating_words() -> tuple[str, str]:
    """Two words of 1,024 letters that many hashes can't tell apart: the letter is the parity of the ones in its place's number."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))
