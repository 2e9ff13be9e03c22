"""Labelled findings to train and measure the secret scanner on. All values are random, none is a real credential."""

from __future__ import annotations

import random
import string

# Text around a credential ({} is its value) and the alphabet and lengths of such values.
_SECRET_FORMS = [
    ("Authorization: Bearer {}", string.ascii_letters + string.digits + "-_", (32, 64)),
    ("export AWS_SECRET_ACCESS_KEY {} #", string.ascii_letters + string.digits + "+/", (40, 40)),
    ("git remote add origin https://ghp_{}@host", string.ascii_letters + string.digits, (36, 36)),
    ("the private key is {} and", string.ascii_letters + string.digits + "+/", (32, 88)),
    ("login admin pwd {} for the server", string.ascii_letters + string.digits + "_-+", (16, 24)),
    ("stripe sk_live_{} in the config", string.ascii_letters + string.digits, (24, 34)),
    ("credentials {} were sent", string.ascii_letters + string.digits, (20, 40)),
]
# Harmless strings that look alike: numbers, dates, file names, addresses, codes. # is a digit, @ a small letter.
_HARMLESS_FORMS = [
    "order number ####-######-## was", "see IMG_########_######.jpg for", "since ####-##-##T##:##:##Z the",
    "version #.##.#-beta.######## of", "ISBN ###-#-##-######-# in", "at /articles/####/##/@@@@@@-@@@@@-@@@@@@ we",
    "the @@@@@@@@-@@@@@@-#@@@@@@@@ of", "part no. @@-####-####-#### fits", "grant ##-@@@@@@@@-####-## paid for",
    "call ###-####-####-## for", "chapter-##-section-##-page-### of", "www.@@@@@@@@.@@@/####/@@@@@@@ has",
    "the @@@@@@@@@@@@@@@@@@#", "rows ########-######## of",
]
# Long runs without a digit in ordinary text. ~ is a word of several syllables, ^ one with a capital, % one in capitals.
_WORDY_FORMS = [
    "the ~~ of", "a ~-~-~ for", "see www.~.com/~/~ for", "~/~/~ or", "call ^^^ with", "the ~^^ of", "set ~_~_~ to", "%% AND", "%_%_% is",
    "end.^~ was", "at ~.~.org/~-~-~ we", "^-^-^ in", "---------------------- and", "==================== then", "________________________ name",
    "so...................^ said",
]
_SYLLABLES = ["an", "the", "er", "tion", "re", "on", "st", "en", "es", "or", "ti", "al", "un", "de", "la"]


def _prose(rng: random.Random) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(8))


def _wordy(rng: random.Random) -> str:
    """One of the wordy forms, filled in; its run has the 16 characters of a candidate."""
    shape = {"~": str.lower, "^": str.capitalize, "%": str.upper}
    while True:
        form = rng.choice(_WORDY_FORMS)
        middle = "".join(shape[c]("".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))) if c in shape else c for c in form)
        if len(max(middle.split(), key=len)) >= 16:
            return middle


def labelled_findings(count: int, seed: int) -> list[tuple[str, int, int, bool]]:
    """``count`` texts with the bounds of a finding in each and whether it is a secret."""
    rng = random.Random(seed)
    found = []
    while len(found) < count:
        before, after = _prose(rng), _prose(rng)
        secret = rng.random() < 0.5
        if secret:
            form, letters, (least, most) = rng.choice(_SECRET_FORMS)
            if rng.random() < 0.15:  # short values often have no digit
                letters = [c for c in letters if c not in string.digits]
            value = "".join(rng.choices(letters, k=rng.randint(least, most)))
            if rng.random() < 0.3:
                form = "{}"
            middle = form.format(value)
            at = middle.index(value)
        else:
            form = rng.choice(_HARMLESS_FORMS)
            middle = _wordy(rng) if rng.random() < 0.5 else "".join(
                rng.choice(string.digits) if c == "#" else rng.choice(string.ascii_lowercase) if c == "@" else c for c in form)
            value = max(middle.split(), key=len)
            at = middle.index(value)
        start = len(before) + 1 + at
        found.append((f"{before} {middle} {after}", start, start + len(value), secret))
    return found
