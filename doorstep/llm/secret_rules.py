"""Regex rules for detecting credentials in text."""

import hashlib
import re
from collections import Counter
from dataclasses import astuple, dataclass
from math import log2


def _entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character."""
    return -sum(
        count / len(value) * log2(count / len(value))
        for count in Counter(value).values()
    )


@dataclass(frozen=True)
class SecretRule:
    """A regex with minimum length and entropy thresholds for the secret captured by ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the leftmost non-overlapping match spans that meet the thresholds. Rejected matches aren't retried."""
        return [
            match.span()
            for match in re.finditer(self.pattern, text, re.ASCII)
            if len(match[self.group]) >= self.min_length
            and _entropy(match[self.group]) >= self.min_entropy
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)
# Documented formats of specific credential types.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}", min_entropy=3.0),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}", min_entropy=3.0),
    SecretRule("google_api_key", r"AIza[\w-]{35}", min_entropy=3.0),
    SecretRule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)@",
        group=1,
        min_length=6,
        min_entropy=2.0,
    ),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1, min_entropy=3.5),
)
RULES = GENERIC_RULES + FORMAT_RULES
