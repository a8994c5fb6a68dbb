"""A plain-Python scorer written straight from the scoring rules, for checks."""

from __future__ import annotations

import math
import string


def _tokens(text: str) -> list[str]:
    out = []
    for raw in text.split():
        stripped = raw.strip(string.punctuation)
        tok = raw if len(stripped) < 2 else stripped
        if len(tok) >= 2:
            out.append(tok)
    return out


def score(text: str | None, lexicon: dict[str, float], kinds: dict[str, str]) -> float | None:
    if text is None:
        return None
    toks = _tokens(text)
    n_upper = sum(1 for t in toks if t.isupper())
    cap_diff = 0 < n_upper < len(toks)
    vals = []
    for i, t in enumerate(toks):
        low = t.lower()
        if low not in lexicon or low in kinds:
            vals.append(0.0)
            continue
        v = lexicon[low]
        if t.isupper() and cap_diff:
            v += 0.733 if v > 0 else -0.733
        for d, factor in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                break
            y = toks[i - d]
            yl = y.lower()
            if yl in lexicon:
                continue
            kind = kinds.get(yl)
            s = {"booster": 0.293, "dampener": -0.293}.get(kind, 0.0)
            if v < 0:
                s = -s
            if kind in ("booster", "dampener") and y.isupper() and cap_diff:
                s += 0.733 if v > 0 else -0.733
            v = v + s * factor
            if kind == "negator" or "n't" in yl:
                v = v * -0.74
        vals.append(v)
    lowered = [t.lower() for t in toks]
    if "but" in lowered:
        b = lowered.index("but")
        vals = [v * 0.5 if j < b else v * 1.5 if j > b else v for j, v in enumerate(vals)]
    total = sum(vals)
    q = text.count("?")
    emph = min(text.count("!"), 4) * 0.292 + (0.96 if q > 3 else q * 0.18 if q > 1 else 0.0)
    if total > 0:
        total += emph
    elif total < 0:
        total -= emph
    return round(total / math.sqrt(total * total + 15), 4)
