"""The operators' results stated plainly, one row after the other, for comparison on small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(f"[^{SPACES}]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def exact(rows, largest):
    """doc_id, keep_id, group_size, text_sha256 per row; how many rows stay per group is one."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(UPPER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known) if known else None
        out += [(i, keep, len(ids), sha(text)) for i in ids]
    return Counter(out)


def simhash(text):
    w = words((text or "").translate(UPPER))
    if not w:
        return 0
    grams = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(prints):
    """Smallest reachable id per (id, fingerprint), by comparing all pairs."""
    label = {p: min((i for i, q in prints if q == p and i is not None), default=None) for _, p in prints}
    order = lambda i: (i is None, i)
    group = {p: {p} for p in label}
    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    return Counter((i, f"{p:016x}", min((label[q] for q in group[p]), key=order)) for i, p in prints)


def measures(text):
    w, text = words(text), text or ""
    windows = defaultdict(list)
    for i in range(len(w) - 7):
        windows[tuple(w[i : i + 8])].append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def repeats(rows, window=50):
    """doc_id, words, words removed and digest of the words left."""
    first = {}
    for doc_id, text in rows:
        w = words(text)
        for i in range(len(w) - window + 1):
            if doc_id is not None:
                key = tuple(w[i : i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        w = words(text)
        gone = {
            j for i in range(len(w) - window + 1) if doc_id is not None and first[tuple(w[i : i + window])] < doc_id for j in range(i, i + window)
        }
        out.append((doc_id, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    return Counter(out)


def targets(sizes):
    """Target per source: share by weights 1, 2, 3 in order of the names (null last), limit, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] >= 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in over}
