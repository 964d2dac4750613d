"""Augment the secret tagger's training data with synthetic credentials and hard negatives.

Real leaks are too rare and too sensitive to train on alone. All values are randomly generated and grant no access.
"""

import random
import string
import uuid

_HEX = string.hexdigits[:16]
_LETTERS_AND_DIGITS = string.ascii_letters + string.digits

# API key prefixes of widely used services.
KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "AIza",
    "hf_",
    "npm_",
)
# Names of credentials and non-secret settings, and assignment templates for both. "@" is the value placeholder.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
    "private_key",
    "credentials",
)
NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "version",
    "id",
    "path",
    "date",
    "size",
    "mode",
    "order",
    "phone",
)
ASSIGNMENT_TEMPLATES = (
    "{}=@",
    "{} = @",
    '{} = "@"',
    "{}='@'",
    "{}: @",
    '"{}": "@",',
    "--{} @",
    "export {}=@",
    "{} is @",
)
# Templates for keys and passwords that appear outside an assignment.
KEY_TEMPLATES = (
    "@",
    "@",
    "@.",
    "@,",
    "(@)",
    '"@"',
    "Authorization: Bearer @",
    "Basic @",
)
PASSWORD_URL_TEMPLATES = (
    "postgres://admin:{}@db.example.com/main",
    "https://deploy:{}@example.org",
    "mysql://root:{}@host",
)


def augment(
    text: str, spans: list[tuple[int, int]], n_lines: int, rng: random.Random
) -> tuple[str, list]:
    """Append lines with a credential or hard negative among words sampled from the text, and add the new spans."""
    words = [
        word for word in text.split() if len(word) < 16 and word.rstrip(".,").isalpha()
    ] or ["text"]
    spans = list(spans)
    for _ in range(n_lines):
        is_secret = rng.random() < 0.5
        prefix, secret, suffix = (
            _random_credential(rng, words)
            if is_secret
            else (_random_hard_negative(rng, words), "", "")
        )
        left_context, right_context = (
            rng.choices(words, k=rng.choice([0, 2, 3])) for _ in range(2)
        )
        text += "\n" + " ".join([*left_context, prefix])
        if secret:
            spans.append((len(text), len(text) + len(secret)))
        text += " ".join([secret + suffix, *right_context])
    return text, spans


def _random_credential(rng: random.Random, words: list[str]) -> tuple[str, str, str]:
    """Generate a secret and its surrounding text as ``(prefix, secret, suffix)``."""
    style = rng.random()
    if style < 0.1:
        prefix, suffix = rng.choice(PASSWORD_URL_TEMPLATES).split("{}")
        return prefix, _random_password(rng, words), suffix
    template = (
        rng.choice(KEY_TEMPLATES)
        if style < 0.5
        else _random_assignment(rng, SECRET_NAMES)
    )
    prefix, suffix = template.split("@")
    return (
        prefix,
        _random_key(rng) if style < 0.75 else _random_password(rng, words),
        suffix,
    )


def _random_assignment(rng: random.Random, names: tuple[str, ...]) -> str:
    name = rng.choice(names)
    return rng.choice(ASSIGNMENT_TEMPLATES).format(
        name.upper() if rng.random() < 0.25 else name
    )


def _random_key(rng: random.Random) -> str:
    url_safe = _LETTERS_AND_DIGITS + "-_"
    return rng.choice(
        [
            rng.choice(KEY_PREFIXES) + _random_string(rng, _LETTERS_AND_DIGITS, 20, 40),
            rng.choice(KEY_PREFIXES) + _random_string(rng, _LETTERS_AND_DIGITS, 20, 40),
            f"xoxb-{_random_string(rng, string.digits, 10, 13)}-{_random_string(rng, _LETTERS_AND_DIGITS, 24, 24)}",
            _random_string(rng, _LETTERS_AND_DIGITS, 20, 48),
            _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
            _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 24, 64),
            "w"
            + _random_string(rng, _LETTERS_AND_DIGITS + "+/", 30, 44)
            + rng.choice(["Y", "Y=", "Q=="]),
            ".".join(
                "eyJ" + _random_string(rng, url_safe, 16, 40) + "0" for _ in range(3)
            ),
        ]
    )


def _random_password(rng: random.Random, words: list[str]) -> str:
    word_based = rng.choice(words).rstrip(".,") + _random_string(
        rng, string.digits, 1, 4
    )
    random_chars = _random_string(rng, rng.choice([_LETTERS_AND_DIGITS, _HEX]), 8, 20)
    combined = word_based + rng.choice("#$!_") + random_chars
    return rng.choice(
        [word_based, word_based.capitalize(), random_chars, random_chars, combined]
    )


def _random_hard_negative(rng: random.Random, words: list[str]) -> str:
    first, second, third = (
        word.rstrip(".,").lower() for word in rng.choices(words, k=3)
    )

    def random_digits(min_length: int, max_length: int) -> str:
        return _random_string(rng, string.digits, min_length, max_length)

    if rng.random() < 0.2:
        return f"{rng.choice(SECRET_NAMES)}{rng.choice([' ', ' is ', '. ', ', '])}{first} {second}"
    value = rng.choice(
        [
            random_digits(1, 19),
            ".".join(random_digits(1, 3) for _ in range(rng.randint(2, 4))),
            f"+{random_digits(1, 2)} ({random_digits(3, 3)}) {random_digits(3, 3)}-{random_digits(4, 4)}",
            f"{random_digits(4, 4)}-{random_digits(2, 2)}-{random_digits(2, 2)}T{random_digits(2, 2)}:{random_digits(2, 2)}Z",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            _random_string(rng, _HEX, 6, 10),
            f"{first}.{random_digits(1, 3)}@{second}{random_digits(0, 1)}.example.com",
            f"https://{first}.example.org/{second}/{random_digits(1, 6)}?{third}={random_digits(1, 3)}",
            first + random_digits(1, 4),
            first + second.capitalize() + third.capitalize(),
            f"{first}_{second}{third}".upper(),
            first + second + third,
        ]
    )
    return (
        _random_assignment(rng, NON_SECRET_NAMES) if rng.random() < 0.4 else "@"
    ).replace("@", value)


def _random_string(
    rng: random.Random, characters: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(characters, k=rng.randint(min_length, max_length)))
