"""Find a credential in text, however it was encoded on the way."""

from __future__ import annotations

import base64
import re
from html.entities import html5

#: Base64 of a part of a key is looked for from this length on.
MIN_BASE64 = 4


def _character(c: str) -> str:
    """A pattern for a character as itself, escaped, or as a code of URLs, HTML or JSON."""
    forms = [r"\\*" + re.escape(c), "(?i:" + "".join(f"%(?:25)*{b:02x}" for b in c.encode()) + ")", f"&#0*{ord(c)};?", f"(?i:&#x0*{ord(c):x};?)"]
    forms += [re.escape(f"&{name}") for name, text in html5.items() if text == c]
    units = c.encode("utf-16-be")
    forms.append(r"(?i:" + "".join(rf"\\+u{units[i : i + 2].hex()}" for i in range(0, len(units), 2)) + ")")
    if c in " +":  # forms write a space as a plus sign
        forms.append(r"\+|%20")
    if c in "+/":  # base64 for addresses writes these differently
        forms.append("-" if c == "+" else "_")
    return "(?:" + "|".join(forms) + ")"


def _base64_parts(key: bytes) -> list[str]:
    """What base64 of a text has in common wherever the key stands in it."""
    parts = []
    for before in range(3):
        text = base64.b64encode(b"\0" * before + key).decode()
        parts.append(text[-(-8 * before // 6) : (before + len(key)) * 8 // 6])
    return [p for p in parts if len(p) >= MIN_BASE64]


def key_pattern(key: str) -> re.Pattern[str]:
    """A pattern that matches ``key`` in plain text and in the usual encodings:
    URL, HTML, JSON, hexadecimal and base64, each also partly applied."""
    digits = "(?i:" + key.encode().hex() + ")"
    forms = ["".join(map(_character, key)), digits]
    # The characters next to a part hold a few bits of the key.
    forms += ["[A-Za-z0-9+/_-]?" + "".join(map(_character, p)) + "[A-Za-z0-9+/_-]?" for p in _base64_parts(key.encode())]
    return re.compile("|".join(forms))
