"""Patterns and validators for credentials: access tokens, private keys, and passwords in config settings and URLs.

Every pattern starts with a rare character or a literal and has bounded backtracking, so it runs in linear time.
"""

import base64
import json
import math
import re
from collections import Counter
from collections.abc import Iterator

MIN_BITS_PER_CHARACTER = 3.0

# Documented token prefixes and lengths for cloud, code hosting, chat and payment providers.
ACCESS_TOKEN_PATTERNS = (
    r"A(?<!\w.)(?:[KS]IA[A-Z0-9]{16}|Iza[A-Za-z0-9_-]{35})(?![\w-])",
    r"gh(?<!\w..)[oprsu]_[A-Za-z0-9]{36,}+",
    r"xox(?<!\w...)[abprs]-[0-9][A-Za-z0-9-]{20,}+",
    r"sk(?<!\w..)_live_[A-Za-z0-9]{24,}+",
)
JWT_PATTERN = r"eyJ(?<![\w-]...)[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+"
# If a truncated key has no END line, match through its last Base64 line.
PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}-----|(?:(?:\s|\\n)*+[A-Za-z0-9+/=]{40,}+)++)"
)

_ACCESS_TOKEN_REGEXES = tuple(map(re.compile, ACCESS_TOKEN_PATTERNS))
_ASSIGNED_SECRET_REGEX = re.compile(
    r"[=:]>?[ \t]{0,8}[\"']?(?:(?:Bearer|Basic) )?([A-Za-z0-9+/_-]{16,}+={0,2})"
)
_URL_PASSWORD_REGEX = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")


def access_tokens(text: str) -> list[tuple[int, int]]:
    return sorted(
        match.span()
        for pattern in _ACCESS_TOKEN_REGEXES
        for match in pattern.finditer(text)
    )


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of long values in ``name = value`` and ``name: value`` assignments, excluding quotes."""
    return (match.span(1) for match in _ASSIGNED_SECRET_REGEX.finditer(text))


def url_passwords(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of passwords in ``scheme://user:password@host`` URLs."""
    return (match.span(1) for match in _URL_PASSWORD_REGEX.finditer(text))


def is_varied(candidate: str) -> bool:
    """Check whether the per-character Shannon entropy is high enough to rule out a placeholder such as ``XXXX``."""
    probabilities = [count / len(candidate) for count in Counter(candidate).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_BITS_PER_CHARACTER


def looks_random(candidate: str) -> bool:
    """Check whether a value has high entropy and more letter-digit transitions than a typical name or path."""
    return (
        is_varied(candidate)
        and len(re.findall("[A-Za-z][0-9]|[0-9][A-Za-z]", candidate)) >= 2
    )


def is_no_placeholder(candidate: str) -> bool:
    return not candidate.startswith(
        ("$", "<", "{", "%(", "***")
    ) and candidate.lower() not in ("pass", "password")


def is_web_token(candidate: str) -> bool:
    """Check whether the first segment decodes to a JSON Web Token (JWT) header with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(candidate.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False
