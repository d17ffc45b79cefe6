"""Made-up keys of many kinds, and harmless tokens that look a little like them, to train the secret scanner.

Each kind is a function of a random generator that gives a lead, such as the address before a key, and the telling part.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from base64 import b64encode
from collections.abc import Callable

Kind = Callable[[random.Random], tuple[str, str]]

ALNUM = string.ascii_letters + string.digits
SYLLABLES = "ba ce di fo gu la me ni ro su ta ver der ing ment tion er en is al on con pre ster ung keit heit eur mar tel bur ga lo".split()
TOPS = "com org net io de fr example".split()

# Short words and numbers with single separators: addresses, names, dates and ids.
HARMLESS = re.compile(r"(?:[a-z]{3,6}://)?(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,8}|[0-9]{1,6})(?:[/_.=@:-]{1,2}(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,8}|[0-9]{1,6}))*[/_.=:-]*")


def chars(pick: random.Random, alphabet: str, low: int, high: int) -> str:
    return "".join(pick.choices(alphabet, k=pick.randint(low, high)))


def word(pick: random.Random, least: int = 2, most: int = 4) -> str:
    return "".join(pick.choices(SYLLABLES, k=pick.randint(least, most)))


def words(pick: random.Random, separators: str, low: int = 2, high: int = 5) -> str:
    return pick.choice(separators).join(word(pick) for _ in range(pick.randint(low, high)))


def site(pick: random.Random) -> str:
    return f"{pick.choice(['', 'www.', 'api.'])}{word(pick)}.{pick.choice(TOPS)}"


KEYS: list[Kind] = [
    lambda p: ("", f"{word(p, 1, 2)[:4]}{p.choice('_-')}{chars(p, ALNUM, 20, 44)}"),
    lambda p: ("", f"{word(p, 1, 1)}_{p.choice(['live', 'test', 'prod'])}_{chars(p, ALNUM, 16, 40)}"),
    lambda p: ("", chars(p, ALNUM, 20, 64)),
    lambda p: ("", b64encode(p.randbytes(p.randint(15, 48))).decode()),
    lambda p: ("", chars(p, string.ascii_letters, 22, 48)),
    lambda p: ("", chars(p, string.ascii_uppercase + string.digits, 18, 40)),
    lambda p: ("", chars(p, string.ascii_lowercase + string.digits, 20, 40)),
    lambda p: ("", f"eyJ{chars(p, ALNUM, 20, 30)}.eyJ{chars(p, ALNUM + '_-', 30, 60)}.{chars(p, ALNUM + '_-', 20, 43)}"),
    lambda p: (f"https://{site(p)}/{words(p, '/')}/", chars(p, ALNUM, 20, 40)),
    lambda p: (f"https://{site(p)}/{word(p)}/{chars(p, string.ascii_uppercase + string.digits, 8, 11)}/", chars(p, ALNUM, 22, 32)),
    lambda p: ("", f"{chars(p, string.digits, 8, 12)}:{chars(p, ALNUM + '_-', 30, 38)}"),
]

HARMLESS_TOKENS: list[Kind] = [
    lambda p: ("", f"https://{site(p)}/{words(p, '/-_')}"),
    lambda p: ("", f"https://{site(p)}/{words(p, '/')}/{p.randint(1900, 2030)}/{p.randint(1, 12):02}/{words(p, '-', 3, 8)}.html"),
    lambda p: ("", f"{words(p, '._', 1, 2)}{p.choice(['', str(p.randint(1, 9999))])}@{site(p)}"),
    lambda p: ("", str(uuid.UUID(int=p.getrandbits(128)))),
    lambda p: ("", f"{p.randint(1900, 2030)}-{p.randint(1, 12):02}-{p.randint(1, 28):02}T{p.randint(0, 23):02}:{p.randint(0, 59):02}:{p.randint(0, 59):02}"),
    lambda p: ("", p.choice(["", "+"]) + "-".join(chars(p, string.digits, 2, 5) for _ in range(p.randint(3, 5)))),
    lambda p: ("", chars(p, string.digits, 12, 20)),
    lambda p: ("", f"{word(p, 1, 1).upper()}-{p.randint(1900, 2030)}-{p.randint(1, 999999):06}"),
    lambda p: ("", word(p, 5, 9).capitalize()),
    lambda p: ("", word(p, 4, 9).upper()),
    lambda p: ("", words(p, "._-/", 2, 6)),
    lambda p: ("", "".join(word(p).capitalize() for _ in range(p.randint(2, 5)))),
    lambda p: ("", "/" + words(p, "/", 2, 6) + p.choice([".txt", ".py", ".jpg", "/"])),
    lambda p: ("", p.choice("-=_.+") * p.randint(12, 60)),
    lambda p: ("", words(p, "-_.", 2, 4) + p.choice("-_.") + str(p.randint(1, 99999))),
    lambda p: ("", p.choice("abcxyzXYZ019") * p.randint(12, 40)),
    lambda p: ("", "_".join(word(p).upper() for _ in range(p.randint(2, 4)))),
]

# What stands before and after made-up tokens when no texts are given.
SURROUNDINGS = [("", ""), ("see ", " for more"), ("written in ", "."), ("(", ")"), ("key: ", "\n"), ("\n", "\n"), ("the file ", ", which"), ('"', '",')]
