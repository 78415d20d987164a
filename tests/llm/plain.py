"""The corpus operators' results, worked out plainly for small inputs."""

import re
import zlib
from hashlib import sha256

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ALNUM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(b):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in b)


def words(text, pattern=WORD):
    return pattern.findall((text or "").encode())


def benchmark_hits(docs, items, width=13):
    """{doc_id: (n_words, n_hit, items)}"""
    windows = {}
    for item, text in items:
        w = [lower(x) for x in ALNUM.findall(lower((text or "").encode()))]
        n = min(width, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    widths = {len(k) for k in windows}
    out = []
    for doc, text in docs:
        w, hit, found = ALNUM.findall(lower((text or "").encode())), set(), set()
        for n in widths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def rule_counts(text):
    w = words(text)
    grams = {}
    for i in range(len(w) - 2):
        grams.setdefault(tuple(w[i : i + 3]), []).append(i)
    again = {j for at in grams.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in seen
            seen.add(line)
    chars = sum(len(x.decode()) for x in w)
    return len(w), chars, len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(again), len(w) < 50 or 100 * len(again) > 50 * len(w)


def without_repeats(docs, width=20):
    """[(doc_id, n_words, n_removed, kept words)] for docs with different ids."""
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: d[0]):
        w, gone = words(text), set()
        for i in range(len(w) - width + 1):
            k = tuple(w[i : i + width])
            if k in seen:
                gone |= set(range(i, i + width))
            seen.add(k)
        out.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def shingles(text):
    w = [lower(x) for x in words(text)]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def near_duplicates(docs):
    sets = [(d, shingles(t)) for d, t in docs]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by = {}
    for i, (_, s) in enumerate(sets):
        for x in s:
            by.setdefault(x, []).append(i)
    done = set()
    for at in by.values():
        for i in at:
            for j in at:
                if i < j and (i, j) not in done:
                    done.add((i, j))
                    a, b = sets[i][1], sets[j][1]
                    if 100 * len(a & b) >= 80 * len(a | b):
                        root[find(j)] = find(i)
    least = {}
    for i, (d, _) in enumerate(sets):
        least[find(i)] = min(d, least.get(find(i), d))
    return sorted((d, len(s), least[find(i)]) for i, (d, s) in enumerate(sets))


def url_parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")


def url_verdict(url, rules, default="allow"):
    host, path = url_parts(url)
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, default)))


def turns_digest(turns):
    return sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest()


def crc(data):
    return zlib.crc32(data)


def source_divergence(docs, min_docs=30, top=50):
    """{(lang, source, part): [(item, value)]} by rank for (text, lang, source) rows."""
    term = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, in_docs, groups = {}, {}, set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        found = [lower(t).decode() for t in term.findall((text or "").encode())]
        for t in found:
            counts[lang, source, t] = counts.get((lang, source, t), 0) + 1
        for t in set(found):
            in_docs[lang, t] = in_docs.get((lang, t), 0) + 1
    out = {}
    for lang in {g[0] for g in groups}:
        kept = sorted(t for (x, t), n in in_docs.items() if x == lang and n >= min_docs)
        sources = sorted(s for x, s in groups if x == lang)
        table = {s: [counts.get((lang, s, t), 0) for t in kept] for s in sources}
        whole = [sum(c) for c in zip(*table.values())] if kept else []

        def share(c):
            return [1 + 10**9 * (n + 5) // (sum(c) + 5 * len(kept)) for n in c]

        for s in sources:
            mine = share(table[s])
            pairs = [(o, sum(abs(a - b) for a, b in zip(mine, share(table[o])))) for o in sources if o != s]
            terms = [(t, a - b) for t, a, b, n in zip(kept, mine, share(whole), table[s]) if n and a > b]
            for part, rows, most in (("pair", pairs, None), ("term", terms, top)):
                out[lang, s, part] = sorted(rows, key=lambda r: (-r[1], r[0].encode()))[:most]
    return {k: v for k, v in out.items() if v}


def token_links(docs, bpe_file, piece_file):
    """Rows of counts and a digest for (doc_id, text) rows, from whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(bpe_file), SentencePieceProcessor(model_file=piece_file)
    one.encode_special_tokens = True
    rows, in_docs = [], {}
    for doc, text in docs:
        text = text or ""
        a = one.encode(" " + text, add_special_tokens=False) if text else None
        b = two.encode(text) if text else []
        pieces = [two.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            rows.append((doc, 0, 0, 0, [], ""))
            continue
        sizes = [len(t) for t in a.tokens]  # one printable character for each byte
        ends = [[sum(s[: i + 1]) for i in range(len(s))] for s in (sizes, [len(x) for x in b_bytes])]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        spans = [[(e - n, e, i) for e, n, i in zip(x, s, ids)] for x, s, ids in zip(ends, (sizes, map(len, b_bytes)), (a.ids, b))]
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if lo <= s and e <= hi) for side in spans) for lo, hi in zip([0, *cuts], cuts))
        links = [(i, j) for s, e, i in spans[0] for x, y, j in spans[1] if s < y and x < e]
        for p in set(links):
            in_docs[p] = in_docs.get(p, 0) + 1
        rows.append((doc, len(a.ids), len(b), len(cuts), links, sha256(groups.encode()).hexdigest()))
    most = {}
    for (i, _), n in in_docs.items():
        most[i] = max(n, most.get(i, 0))
    return [(d, x, y, g, len(k), sum(in_docs[p] == most[p[0]] for p in k), sum(in_docs[p] for p in k), h) for d, x, y, g, k, h in rows]
