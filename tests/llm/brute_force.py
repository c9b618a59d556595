"""Plain, slow versions of the corpus operators, to compare results with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicate_groups(texts: dict[int, str | None], percent: int = 75) -> dict[int, int]:
    """The smallest id connected with each, by comparing all that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = defaultdict(list)
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(texts):
        common = Counter(j for s in sets[i] for j in holders[s])
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: root(i) for i in texts}


def without_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    """Size, removed runs and what is left of each text."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(hash(d[a : a + length]) for d in data.values() for a in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for a in range(len(d) - length + 1):
            if seen[hash(d[a : a + length])] > 1:
                gone[a : a + length] = b"\1" * length
        runs = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        out[i] = len(d), runs, bytes(b for b, g in zip(d, gone) if not g)
    return out


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
    return sum(doubled) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in BASE_PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], list(BASE_PATTERNS).index(s[0])))


def without_repeated_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    """What is left when all runs with two filled lines that an earlier place has
    are removed; runs of every length are compared."""
    seen, out = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for x, a in enumerate(filled):
            here = set()
            for y in range(x + 1, len(filled)):
                after = filled[y + 1] if y + 1 < len(filled) else len(lines)
                here |= {(start, stop) for start in ({a, 0} if not x else {a}) for stop in (filled[y] + 1, after)}
            runs = {"\n".join(lines[start:stop]): range(start, stop) for start, stop in here}
            gone |= {n for run, places in runs.items() if run in seen for n in places}
            seen |= set(runs)
        out[i] = None if texts[i] is None else "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out
