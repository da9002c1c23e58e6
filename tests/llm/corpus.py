"""Small documents, made up for these tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, words string"
LETTERS = {"aa": "etaoin", "bb": "zxkqjv"}


def prose(seed: int, words: int, letters: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def rows() -> list[tuple]:
    """Odd texts, copies, near copies and short texts; two columns have names that jobs use themselves."""
    long = prose(1, 300)
    words = long.split()
    texts = [None, "", " \t\n", "one", "One", "one two three", "ONE two\tthree", "a b c d e", "É 漢字 🙂  x",
             "x" * 30_000, long, long, long.replace(" ", "\n\n", 40), " ".join(words[:150] + ["changed"] + words[151:]),
             " ".join(words[20:]), prose(2, 5_000), prose(3, 40), prose(3, 40) + " more", prose(4, 12)]
    texts += [" ".join(words[:k] + ["w%d" % k] + words[k + 1:]) for k in range(30, 290, 13)]
    return [(i, t, "aa", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), -i, "x") for i, t in enumerate(texts)]
