"""Labelled findings to train the secret scanner on, made by rule.

No credential here is real: every value is drawn at random in the form that
such values have, beside harmless values that scanners tend to report.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np


class Finding(NamedTuple):
    path: str
    before: str
    value: str
    after: str
    secret: bool


HEX = "0123456789abcdef"
ALNUM = string.ascii_letters + string.digits
TYPED = ALNUM + "!#$%&*+-?@^_"
UPPER = string.ascii_uppercase + "234567"
FILLER = "the of and in on for with from this that is are was value page der die und les des una para text line".split()
#: Form of the text before the value, alphabet, shortest and longest value, prefix.
SECRETS = [
    ("password=", HEX + string.ascii_lowercase, 10, 24, ""),
    ("password: ", ALNUM, 10, 24, ""),
    ('token = "', HEX, 32, 48, ""),
    ("auth_token=", ALNUM, 24, 44, ""),
    ('api_key = "', ALNUM, 24, 44, ""),
    ("client_secret: ", ALNUM + "+/", 32, 48, ""),
    ("", UPPER, 16, 16, "AKIA"),
    ("", ALNUM, 36, 36, "ghp_"),
    ("", ALNUM, 24, 32, "sk_live_"),
    ("passwd=", HEX, 12, 20, ""),
    ("password=", TYPED, 6, 14, ""),
    ('password = "', TYPED, 6, 20, ""),
    ("password: ", string.ascii_letters, 8, 16, ""),
    ("password ", ALNUM, 8, 16, ""),
    ("api_key = ", string.ascii_lowercase, 10, 24, ""),
    ("", string.ascii_uppercase, 16, 16, "AKIA"),
    ("Authorization: Bearer ", ALNUM + "-_.", 24, 120, ""),
]
HARMLESS = [
    ("commit ", HEX, 40, 40, ""),
    ("sha256: ", HEX, 64, 64, ""),
    ("checksum=", HEX, 32, 40, ""),
    ('commit = "', HEX, 40, 40, ""),
    ('checksum = "', HEX, 32, 64, ""),
    ('"sha256": "', HEX, 64, 64, ""),
    ('digest = "', ALNUM + "+/", 24, 44, ""),
    ('uuid = "', HEX + "-", 36, 36, ""),
    ("card ", string.digits, 15, 16, "4"),
    ("", string.digits, 12, 16, ""),
    ("order ", string.digits + "-", 12, 18, ""),
    ("version ", string.digits + ".", 8, 12, ""),
    ("", string.digits + ".", 11, 15, ""),
    ("uuid ", HEX + "-", 36, 36, ""),
    ("phone: ", string.digits + "-", 10, 14, "+"),
]
WORDY = ["password=", "token: ", "page ", "", "file ", "see ", "id="]
#: Before plain words, which say something about a secret but aren't one.
MENTIONS = ["password ", "password: ", "secret ", "key ", "the token ", "Authorization: ", 'key = "', "api: ", "author: ", "token = "]
PLACEHOLDERS = "None null true false str string required Bearer Basic changed $TOKEN ${PASSWORD} getpass() **** ... - 1 id".split()
PATHS = ["src/app.py", "config/settings.env", "docs/guide.md", "tests/test_login.py", "web", "news.example.org/a", ""]


def labelled_findings(dictionary: list[str], n: int = 6000, seed: int = 11) -> list[Finding]:
    """``n`` findings, half of them secrets; ``dictionary`` gives the words of harmless wordy values."""
    random = np.random.default_rng(seed)

    def pick(items):
        return items[int(random.integers(len(items)))]

    words = dictionary or FILLER
    made = []
    for i in range(n):
        secret = i % 2 == 0
        if not secret and i % 3 == 0:
            before = pick(WORDY)
            value = pick(["-", "_", "", "/"]).join(pick(words) for _ in range(3)) + str(random.integers(1, 99))
        elif not secret and i % 3 == 1:
            before = pick(MENTIONS)
            said = " ".join(pick(words + FILLER) for _ in range(int(random.integers(1, 6)) if '"' in before else 1))
            value = pick([said, said, said.capitalize(), said.title(), said.upper(), pick(PLACEHOLDERS)])
        else:
            before, letters, low, high, prefix = pick(SECRETS if secret else HARMLESS)
            value = prefix + "".join(pick(letters) for _ in range(int(random.integers(low, high + 1))))
        left, right = (" ".join(pick(words + FILLER) for _ in range(4)) for _ in range(2))
        made.append(Finding(pick(PATHS), f"{left} {before}", value, ('"' if '"' in before else "") + f" {right}", secret))
    return made
