"""Regex rules for detecting secrets in text."""

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose leftmost, non-overlapping matches are secrets of one ``kind``.

    The secret is the named group ``secret``, defaulting to the whole match. A match is dropped if
    its named group ``measured``, defaulting to the secret, is shorter than ``min_length``.
    Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1

    @cached_property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        digest = hashlib.sha256(
            f"{self.min_length} {self.pattern}".encode()
        ).hexdigest()
        return f"{self.kind}@{digest[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        pattern = re.compile(self.pattern, re.ASCII)
        secret_group = pattern.groupindex.get("secret", 0)
        measured_group = pattern.groupindex.get("measured", secret_group)
        return [
            match.span(secret_group)
            for match in pattern.finditer(text)
            if match.end(measured_group) - match.start(measured_group)
            >= self.min_length
        ]


# Assignments to sensitive keywords, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<measured>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published credential formats, which can be detected without a nearby keyword.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:(?P<secret>[^\s/@]+)@", min_length=3),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
