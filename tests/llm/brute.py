"""Plain Python versions of the corpus operators, for a few small documents."""

import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def shingle_set(text, size):
    w = words(text)
    if len(w) < size:
        return {tuple(w)} if w else set()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}


def components(docs, size, percent):
    """The least id each document is linked with."""
    sets = {i: shingle_set(t, size) for i, t in docs}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    if least[a] > least[b]:
                        least[a], changed = least[b], True
    return least


def overlap(text, items, window=13):
    """Words, hit words and items found."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    w, hit, found = words(text, pattern), set(), set()
    for name, body in items:
        item = words(body, pattern)
        n = min(window, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for j in range(len(w) - n + 1):
                if w[j:j + n] == item[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(name))
    return len(w), len(hit), sorted(found)


def without_repeats(docs, min_words):
    """Each text without the lines of runs that came before."""
    seen, out = {}, {}
    for key, text in docs:
        lines, gone = (text or "").split("\n"), set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(x.split()) for x in lines[a:b + 1]) >= min_words:
                    first = seen.setdefault(tuple(lines[a:b + 1]), (key, a, b))
                    if first[0] != key or a > first[2]:
                        gone.update(range(a, b + 1))
        left = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        if not gone or left.strip():
            out[key] = left if gone else text
    return out
