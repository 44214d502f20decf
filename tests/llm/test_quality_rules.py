"""The quality rules' counts against plain definitions, on made-up texts."""

import random
import re

from atmos.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(text):
    """Each count as its definition reads, one loop for each."""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines, earlier = 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in earlier
            earlier.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated)


def test_counts_equal_their_definitions():
    rnd = random.Random(8)
    pieces = ["a", "b", "é", "東京", "#x", "<b>", "\n", "\n\n", "\t", " ", " ", "\x1c", "%"]
    for _ in range(400):
        text = "".join(rnd.choice(pieces[: rnd.randint(2, 13)]) + rnd.choice(["", " ", " ", "\n"]) for _ in range(rnd.randint(0, 120)))
        assert quality_rules.measure(text)[:5] == plainly(text)


def test_bands_reject_repetition_and_noise():
    rnd = random.Random(9)
    letters = "etaoinshrdlucmfwypvbgkjqxz"
    vocabulary = ["".join(rnd.choices(letters, range(26, 0, -1), k=rnd.randint(2, 9))) for _ in range(3000)]
    noise = "".join(rnd.choice([chr(c) for c in range(33, 127)]) for _ in range(5000))
    assert quality_rules.in_band(" ".join(rnd.choices(vocabulary, k=900)).encode())[1]
    assert not quality_rules.in_band(" ".join(rnd.choices(vocabulary[:40], k=900)).encode())[1]
    assert not quality_rules.in_band(noise.encode())[1]
