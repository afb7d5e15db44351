"""Generate labelled training examples by injecting synthetic lines into corpus excerpts.

Corpora have no secret labels, and regex matches alone would teach the tagger nothing new. Excerpts
are therefore augmented with credentials in many formats and with hard negatives. Every injected
value comes from a seeded random generator; none is a real credential.
"""

import random
import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from logmill.llm.secrets.patterns import find_pattern_spans

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = string.digits + "abcdef"

# Config keys for secret and non-secret values.
_SECRET_NAMES = """
    password passwd pwd pass passphrase db_password dbPassword secret client_secret secret_key token
    auth_token accessToken api_key apiKey x-api-key access_key private_key key credential
    credentials auth
""".split()
_NON_SECRET_NAMES = """
    name user username host port path url version id request_id date timeout mode level title email
    file class type region color max_length encoding
""".split()
# Service-specific API token prefixes.
_PREFIXES = """
    ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza hf_ npm_ pypi- SG. ya29.
""".split()
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "{name} => '{value}'",
    '{name} := "{value}"',
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "https://example.com/api?{name}={value}&page=2",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example.com:5432/main",
    "https://deploy:{value}@example.org/repo.git",
)
_BARE_TEMPLATES = (
    "{value}",
    "{value}",
    "{value}.",
    "{value},",
    "({value})",
    '"{value}"',
)
_OPERATORS = (*". . . / / - ( () [ ] ) , ) \\n %s".split(), " == ", " ", ", ")
_WORDS = """
    the a is was and of to in for with this required missing invalid expired changed reset None null
    true false default string value getter handler manager factory configuration international
    responsibilities server client local main index data report summer dragon
""".split()


def labelled_examples(
    texts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield ``count`` examples, each with its secret spans as code point offsets.

    Three in four examples are built on an excerpt. Together, the excerpts cover all of ``texts``.
    """
    rng = random.Random(seed)
    excerpts = _split_excerpts(texts, count * 3 // 4)
    for i in range(count):
        base_text = next(excerpts) if texts and i % 4 else _random_sentence(rng)
        insert_pos = base_text.find(" ", rng.randrange(len(base_text) + 1)) + 1
        separator = rng.choice(" \n")
        text, spans = base_text[:insert_pos], []
        for _ in range(rng.randint(1, 4)):
            is_secret = rng.random() < 0.4
            template, name, value = (
                _generate_secret_line(rng)
                if is_secret
                else _generate_non_secret_line(rng)
            )
            prefix, suffix = template.replace("{name}", name).split("{value}")
            if is_secret:
                spans.append((len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + separator
        text += base_text[insert_pos:]
        pattern_spans = [(span.start, span.end) for span in find_pattern_spans(text)]
        non_overlapping = [
            (a, b)
            for a, b in pattern_spans
            if all(b <= start or end <= a for start, end in spans)
        ]
        yield text, non_overlapping + spans


def _split_excerpts(texts: Sequence[str], count: int) -> Iterator[str]:
    """Split the texts on whitespace into ``count`` excerpts with roughly equal word counts."""
    words = re.findall(r"\S+\s*", "\n".join(texts))
    bounds = (i * len(words) // count for i in range(count + 1))
    return ("".join(words[start:stop]) for start, stop in pairwise(bounds))


def _random_string(
    rng: random.Random, alphabet: str, min_len: int, max_len: int | None = None
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len or min_len)))


def _random_sentence(rng: random.Random) -> str:
    return " ".join(rng.choices(_WORDS * 3 + _SECRET_NAMES, k=rng.randint(0, 12)))


def _random_identifier(rng: random.Random) -> str:
    """Generate a random source code identifier."""
    case_fns = rng.choice(
        [*[[str]] * 4, [str.upper], [str.title], [str, str.upper, str.title]]
    )
    parts = (
        rng.choice(case_fns)(word) for word in rng.choices(_WORDS, k=rng.randint(1, 4))
    )
    name = rng.choice(["_", "_", ""]).join(parts) + rng.choice(
        ["", "", "", "", "2", "_64", "__"]
    )
    return rng.choice(["", "", "_", "__"]) + name


def _generate_secret_line(rng: random.Random) -> tuple[str, str, str]:
    """Return ``(template, name, secret)``. Only distinctive formats appear in bare templates."""
    distinctive: list[Callable[[], str]] = [
        lambda: rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: rng.choice(_PREFIXES) + _random_string(rng, _URL_SAFE, 20, 48),
        lambda: f"xoxb-{_random_string(rng, string.digits, 10, 13)}-{_random_string(rng, _ALPHANUMERIC, 24)}",
        lambda: "ASIA" + _random_string(rng, string.ascii_uppercase + "234567", 16),
        lambda: "eyJ"
        + ".".join(_random_string(rng, _URL_SAFE, 20, 44) for _ in range(3)),
        lambda: _random_string(rng, _ALPHANUMERIC + "+/", 38, 64)
        + "=" * rng.randint(0, 2),
        lambda: _random_string(rng, _ALPHANUMERIC, 24, 48),
        lambda: _random_string(rng, _HEX, 32, 64),
    ]
    generic: list[Callable[[], str]] = [
        lambda: _random_string(rng, _ALPHANUMERIC, 8, 24),
        lambda: _random_string(rng, _HEX, 12, 31),
        lambda: _random_string(rng, string.ascii_lowercase + string.digits, 10, 32),
        lambda: rng.choice("!#$%*@").join(
            _random_string(rng, _ALPHANUMERIC, 4, 9) for _ in range(2)
        ),
        lambda: "".join(rng.choices(_WORDS, k=2)).capitalize()
        + _random_string(rng, string.digits, 2, 4),
    ]
    name = rng.choice([str, str, str.upper])(rng.choice(_SECRET_NAMES))
    templates, generators = rng.choices(
        [
            (_ASSIGNMENT_TEMPLATES, distinctive + 2 * generic),
            (_CREDENTIAL_TEMPLATES, distinctive + generic[:3]),
            (_BARE_TEMPLATES, distinctive),
        ],
        weights=[6, 1, 3],
    )[0]
    return rng.choice(templates), name, rng.choice(generators)()


def _generate_non_secret_line(rng: random.Random) -> tuple[str, str, str]:
    def digits(min_len: int, max_len: int | None = None) -> str:
        return _random_string(rng, string.digits, min_len, max_len)

    def words() -> list[str]:
        return rng.choices(_WORDS, k=rng.randint(2, 4))

    generators: list[Callable[[], str]] = [
        lambda: "-".join(
            _random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: ".".join(digits(1, 3) for _ in range(rng.randint(2, 4))),
        lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
        lambda: f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
        lambda: digits(1, 19),
        lambda: _random_string(rng, _HEX, 6, 10),
        lambda: f"{rng.choice(_WORDS)}.{digits(2)}@{rng.choice(_WORDS)}{digits(1)}.example.org",
        lambda: f"https://example.com/{'/'.join(words())}/{digits(1, 6)}.html",
        lambda: f"/{'/'.join(map(str.capitalize, words()))}_v{digits(1)}.txt",
        lambda: rng.choice(_WORDS)
        + "".join(map(str.capitalize, words()))
        + digits(0, 2),
        lambda: rng.choice([str, str.upper])(rng.choice("_-.").join(words())),
        lambda: rng.choice([str, str.upper])("".join(words())),
        lambda: rng.choice(_WORDS) + digits(0, 3),
        lambda: rng.choice(string.punctuation) * rng.choice([2, 3, 4, 9, 40]),
        lambda: _random_string(rng, string.punctuation, 1, 6),
        lambda: _random_identifier(rng),
    ]
    if rng.random() < 0.3:
        names = [_random_identifier(rng) for _ in range(rng.randint(1, 3))]
        code = "".join(name + rng.choice(_OPERATORS) for name in names[1:]) + names[0]
        return (
            rng.choice(3 * _ASSIGNMENT_TEMPLATES[:2] + _BARE_TEMPLATES),
            rng.choice(_WORDS),
            code,
        )
    if rng.random() < 0.15:
        return (
            rng.choice(_ASSIGNMENT_TEMPLATES),
            rng.choice(_SECRET_NAMES),
            rng.choice(_WORDS)[:7],
        )
    return (
        rng.choice(_ASSIGNMENT_TEMPLATES + 2 * _BARE_TEMPLATES),
        rng.choice(_NON_SECRET_NAMES),
        rng.choice(generators)(),
    )
