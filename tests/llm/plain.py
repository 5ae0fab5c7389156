"""Plain versions of the corpus jobs, for comparison on small rows."""

import re
from collections import Counter, defaultdict

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def near_groups(texts: dict[int, str | None], percent: int = 85) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def benchmark_hits(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    words = LETTER_WORDS.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        own = LETTER_WORDS.findall((item_text or "").translate(LOWER))
        for p in range(max(1, len(own) - 9)) if own else ():
            window = own[p : p + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words, lines, earlier = WORDS.findall(text or ""), 0, set()
    for line in (text or "").split("\n"):
        if WORDS.search(line):
            lines += line in earlier
            earlier.add(line)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated)


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    out = {}
    for kind, pattern in PERSONAL.items():
        found = []
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", match[0])]
            doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append(match.span())
        out[kind] = found
    return out
