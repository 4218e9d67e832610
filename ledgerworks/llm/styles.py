"""Rules of style sheets that decide whether an ordinary screen shows an element.

Rules are read with the at-rules around them.  Conditions have three values as
in style sheets: 1 holds, 0 does not, and one half is unknown, which stays
unknown when negated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE = re.compile(r"""(?P<skipped>/\*.*?(?:\*/|\Z)|<!--|-->)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?|[^{};"'/<-]++|.""", re.S)
DECLARATION = re.compile(r"\s*(display|(?:content-)?visibility)\s*:\s*([a-z-]+)[^!]*(!\s*important\s*)?", re.I)
GROUP = re.compile(r"([\w-]*)\(([^()]*)\)")
#: Longer conditions count as unknown; nobody writes them, and brackets in brackets take time in the square of their number.
LONGEST_CONDITION = 10_000
COMPARISON = re.compile(r"\s*([<>]=?|=)\s*")
NUMBER = re.compile(r"(-?\d*\.?\d+)\s*(?:/\s*(\d*\.?\d+)|([a-z]*))")

#: An ordinary screen: a desktop browser's window, in pixels and dots a pixel, and what else can be asked about it.
SCREEN = {
    "width": 1280, "height": 720, "device-width": 1280, "device-height": 720, "aspect-ratio": 16 / 9, "device-aspect-ratio": 16 / 9,
    "resolution": 1, "-webkit-device-pixel-ratio": 1, "color": 8, "color-index": 0, "monochrome": 0, "grid": 0,
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "update": "fast",
    "scripting": "enabled", "display-mode": "browser", "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
    "prefers-contrast": "no-preference", "forced-colors": "none", "inverted-colors": "none",
}
UNITS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4, "dppx": 1, "x": 1, "dpi": 1 / 96, "dpcm": 2.54 / 96}


def number(text: str) -> float | None:
    found = NUMBER.fullmatch(text)
    if not found or found[3] and found[3] not in UNITS:
        return None
    return float(found[1]) / (float(found[2]) or 1) if found[2] else float(found[1]) * UNITS[found[3]]


def compared(left: float | None, sign: str, right: float | None) -> float:
    if left is None or right is None:
        return 0.5
    return float("=" in sign and abs(left - right) < 1e-6 or "<" in sign and left < right or ">" in sign and left > right)


def feature(text: str) -> float:
    """Whether the screen has a feature such as ``min-width: 40em``, ``400px <= width`` or ``hover``."""
    name, colon, wanted = (part.strip() for part in text.partition(":"))
    if not colon and len(parts := COMPARISON.split(text.strip())) > 1:
        values = [SCREEN[p] if isinstance(SCREEN.get(p), (int, float)) else number(p) for p in parts[::2]]
        return min(compared(*three) for three in zip(values, parts[1::2], values[1:]))
    bound = re.match(r"(-webkit-)?(min|max)-", name)
    has = SCREEN.get((bound[1] or "") + name[bound.end() :] if bound else name)
    if has is None or bound and not colon:
        return 0.5
    if not colon:
        return float(has not in (0, "none", "no-preference"))
    if isinstance(has, str):
        return float(has == wanted)
    return compared(has, {"min": ">=", "max": "<="}[bound[2]] if bound else "=", number(wanted))


def supported(text: str) -> float:
    """Whether a current browser knows a declaration; those of one maker's old browsers are asked for to find these."""
    return float(not text.strip().startswith(("-ms-", "-moz-")))


def joined(text: str, leaf) -> float:
    """Value of conditions joined by words; those that are known already stand as numbers."""
    text = text.strip()
    if text.startswith("not "):
        return 0.5 if text.startswith("not not ") else 1 - joined(text[4:], leaf)
    for word, chosen in ((" or ", max), (" and ", min)):
        if word in text:
            return chosen(joined(part, leaf) for part in text.split(word))
    return float(text[1:]) if re.fullmatch(r"=[01]\.[05]", text) else leaf(text)


def condition(text: str, inner, outer) -> float:
    """Value of a condition; ``inner`` judges what stands in brackets, ``outer`` single words outside them."""
    if len(text) > LONGEST_CONDITION:
        return 0.5
    text = " ".join(text.lower().split())
    while found := GROUP.search(text):
        value = 0.5 if found[1] and inner is feature else joined(found[2], inner)
        text = f"{text[: found.start()]}={value}{text[found.end() :]}"
    return joined(text, outer)


def on_screen(media: str) -> bool:
    """Whether one of the media queries in a list holds for an ordinary screen; an empty list always does."""

    def kind(text: str) -> float:
        return float(text.removeprefix("only ") in ("all", "screen")) if re.fullmatch(r"(only )?[a-z-]+", text) else 0.5

    return not media.strip() or any(condition(query, feature, kind) == 1 for query in media.split(","))


def applies(rule: str) -> bool:
    """Whether the rules inside an at-rule hold for all elements on an ordinary screen."""
    name, rest = re.match(r"@([\w-]*)(.*)", rule, re.S).groups()
    name = name.lower()
    return name == "layer" or name == "media" and on_screen(rest) or name == "supports" and condition(rest, supported, lambda text: 0.5) == 1


def declared(text: str) -> tuple[str, bool, bool] | None:
    """Property of a declaration that shows or hides, whether it is important, and whether it hides."""
    found = DECLARATION.fullmatch(text)
    if not found:
        return None
    name, value = found[1].lower(), found[2].lower()
    return name, bool(found[3]), value in (("none",) if name == "display" else ("hidden", "collapse"))


def screen_rules(sheet: str) -> Iterator[tuple[str, tuple[str, bool, bool]]]:
    """Selectors and what is declared for them, in order, of the rules that hold for an ordinary screen."""
    around: list[tuple[list[str] | None, bool]] = [(None, True)]  # selectors, none outside rules, and whether they hold
    text = ""
    for piece in PIECE.finditer(sheet + "}"):
        if piece["skipped"]:
            continue
        selectors, holds = around[-1]
        if piece[0] == "{":
            start = text.strip()
            if start.startswith("@"):
                around.append((selectors, holds and applies(start)))
            else:  # a rule in a rule is for elements in elements
                around.append(([s.strip() for s in start.split(",")] if selectors is None else [], holds))
        elif piece[0] == "}" or piece[0] == ";" and (selectors is not None or text.lstrip().startswith("@")):
            if holds and selectors and (what := declared(text)):
                yield from ((s, what) for s in selectors)
            if piece[0] == "}" and len(around) > 1:
                around.pop()
        else:
            text += piece[0]
            continue
        text = ""
