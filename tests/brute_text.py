"""Plain-Python word extraction written from the cleaning rules, for checks."""

from __future__ import annotations

import re

ASCII_WS = " \t\n\x0b\x0c\r"
_URL = re.compile(r"www\.[^ \t\n\x0b\x0c\r]+|https?://[^ \t\n\x0b\x0c\r]+|[^ \t\n\x0b\x0c\r]+\.com")
_SYMBOL = re.compile(r"[^ \t\n\x0b\x0c\ra-zA-Z0-9]")
_REPEAT = re.compile(r"([^\n\r])\1{2,}")


def clean(text: str) -> str:
    t = _URL.sub("", text).strip(" ")
    t = _SYMBOL.sub("", t).strip(" ")
    return _REPEAT.sub("", t).strip(" ")


def tokenize(text: str) -> list[str]:
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def content_words(body: str | None, stop_words: set[str]) -> list[str]:
    if body is None:
        return []
    toks = [t for t in tokenize(clean(body)) if t not in stop_words]
    return [t for t in toks if t != "" and not re.fullmatch(r"[ \t\n\x0b\x0c\r0-9]+", t)]
