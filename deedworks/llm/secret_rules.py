"""Regex rules for secret detection."""

from dataclasses import dataclass
from hashlib import sha256


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    A match is dropped if its capture group ``value_group`` has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An id derived from the rule definition, so that an edited rule is never treated as already applied."""
        definition = f"{self.value_group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\w+/=]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES
