"""Synthetic training data for the secret classifier, for teams without labelled findings of their own.

All values come from a seeded random generator. None is a real credential.
"""

from functools import lru_cache
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.secret_scan import (
    DICTIONARY,
    SecretForest,
    find_candidates,
    train_forest,
)
from starhouse.operators.frames import create_small_dataframe

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_BASE64 = _ALPHANUMERIC + "+/"
# Published formats of service credentials: prefix, alphabet and length of the random part.
_PROVIDER_TOKEN_FORMATS = [
    ("AKIA", ascii_uppercase + "234567", 16),
    ("ASIA", ascii_uppercase + digits, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("eyJ", _ALPHANUMERIC + "_-", 120),
]
_SECRET_NAMES = "password passwd DB_PASSWORD secret client_secret token api_key accessKey auth".split()
_DIGEST_NAMES = [
    "commit",
    "sha256",
    "md5",
    "checksum",
    "integrity",
    "etag",
    "request_id",
    "uuid",
    "revision",
    "digest",
]
_PLAIN_NAMES = ["name", "title", "host", "module", "date", "note", "class", "path"]
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}"',
]
_NEUTRAL_PATHS = ["", "", "web", "forum/thread", "src/main.py", "notes.txt"]
_SECRET_PATHS = [
    *_NEUTRAL_PATHS,
    ".env",
    "config/production.yml",
    "deploy/credentials",
    "tests/client.py",
]
_OTHER_PATHS = [
    *_NEUTRAL_PATHS,
    "README.md",
    "package-lock.json",
    "docs/setup.md",
    "config/defaults.yml",
]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate about ``count`` rows with the ``finding`` and ``is_secret`` columns that ``train_forest`` expects."""
    generator = _ExampleGenerator(seed)
    examples = create_small_dataframe(
        spark,
        (generator.example() for _ in range(count)),
        "text string, path string, secret string",
    )
    candidates = find_candidates(examples, path_column="path")
    is_secret = (
        "coalesce(startswith(row.secret, finding.candidate), false) AS is_secret"
    )
    return candidates.selectExpr("finding", is_secret)


@lru_cache(maxsize=1)
def train_default_forest(spark: SparkSession) -> SecretForest:
    return train_forest(generate_synthetic_findings(spark))


class _ExampleGenerator(Random):
    def example(self) -> dict[str, str | None]:
        """Generate an example with either a secret or a hard negative embedded in filler text."""
        secret, snippet = (
            self._secret() if self.random() < 0.4 else (None, self._look_alike())
        )
        text = " ".join([*self._prose(), snippet, *self._prose()])
        return {
            "text": text,
            "path": self.choice(_SECRET_PATHS if secret else _OTHER_PATHS),
            "secret": secret,
        }

    def _secret(self) -> tuple[str, str]:
        prefix, alphabet, length = self.choice(_PROVIDER_TOKEN_FORMATS)
        provider_token = prefix + self._string(alphabet, length)
        token = self._token()
        password = self.choice(
            [
                self._string(_ALPHANUMERIC + "!#$%*", self.randint(9, 20)),
                self._chosen_password(),
            ]
        )
        key = f"-----BEGIN PRIVATE KEY-----\n{self._string(_BASE64, self.randint(64, 400))}\n-----END PRIVATE KEY-----"
        options = [
            (provider_token, provider_token),
            (provider_token, self._assigned(_SECRET_NAMES, provider_token)),
            (token, self._assigned(_SECRET_NAMES, token)),
            (token, f"Bearer {token}"),
            (password, self._assigned(_SECRET_NAMES, password)),
            (password, f"postgres://app:{password}@db"),
            (key, key),
        ]
        return self.choices(options, weights=[6, 2, 6, 1, 3, 1, 1])[0]

    def _look_alike(self) -> str:
        words = self.choices(DICTIONARY, k=self.randint(3, 6))
        variants = [
            self.choice("_-/.").join(words),
            "".join(map(str.title, words)),
            "_".join(words).upper(),
        ]
        identifier = self.choice(variants)
        long_word = self.choice([str.lower, str.title, str.upper])(
            self._word(self.randint(8, 16))
        )
        uuid = "-".join(self._string(_HEX, length) for length in (8, 4, 4, 4, 12))
        filler = self.choice("xX0") * self.randint(8, 32)
        placeholder = self.choice([identifier, filler, "your_api_key_here", "changeme"])
        number = self._string(digits, self.randint(10, 24))
        version = f"v{number[:2]}.1.0-rc2"
        return self.choice(
            [
                identifier,
                long_word,
                long_word,
                self.choice(
                    [
                        number,
                        uuid,
                        self._string(_HEX, 40),
                        self.choice("-_/") * self.randint(16, 80),
                    ]
                ),
                f"{self.choice(_DIGEST_NAMES)} {self._token()}",
                self._assigned(_DIGEST_NAMES, self.choice([self._token(), uuid])),
                self._assigned(_SECRET_NAMES, placeholder),
                self._assigned(
                    _PLAIN_NAMES,
                    self.choice([identifier, number, self._word(5), version]),
                ),
            ]
        )

    def _token(self) -> str:
        alphabet = self.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64])
        return self._string(alphabet, self.choice([16, 18, 20, 24, 32, 40, 64]))

    def _chosen_password(self) -> str:
        return f"{self._word(3).title()}{self.randint(10, 9999)}{self.choice('!#$_')}{self._string(_ALPHANUMERIC, 2)}"

    def _assigned(self, names: list[str], value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(names), value)

    def _prose(self) -> list[str]:
        num_words = self.randint(0, 5)
        return [
            self.choice([self._word(self.randint(1, 4)), self.choice(DICTIONARY)])
            for _ in range(num_words)
        ]

    def _word(self, num_syllables: int) -> str:
        """Generate a pronounceable pseudoword."""
        onsets = (
            self._string(ascii_lowercase, self.randint(1, 2))
            for _ in range(num_syllables)
        )
        return "".join(onset + self.choice("aeiou") for onset in onsets)

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
