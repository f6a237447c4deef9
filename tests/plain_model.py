"""Plain-Python model of the index and search, used only by the tests.

It works row by row on lists and dicts, so its agreement with the Spark
jobs on whole tables is an independent check of the distributed plans.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from porter2_oracle import stem

TOKEN = re.compile(rb"[A-Za-z0-9_]+")


def tokens(content: bytes | None) -> list[str]:
    if content is None:
        return []
    return [m.group(0).decode("ascii").lower() for m in TOKEN.finditer(content)]


def stop_set(words) -> set[str]:
    return {w.strip().lower() for w in words if w is not None}


def scan(files, folder: str = "corpus/") -> dict[str, bytes]:
    docs = {}
    for f in files:
        path, name, content = f["path"], f["file_name"], f["content"]
        if path == folder + name and "/" not in name and name.endswith(".txt") and content is not None:
            docs[name] = content
    return docs


class Index:
    def __init__(self, docs: dict[str, bytes], stop: set[str], stemming: bool = True):
        self.terms_of = {}
        cache = {}
        for doc_id, content in docs.items():
            seq = []
            for t in tokens(content):
                if t in stop:
                    continue
                if t not in cache:
                    cache[t] = stem(t) if stemming else t
                seq.append(cache[t])
            self.terms_of[doc_id] = seq
        self.dictionary = cache
        self.N = len(docs)
        self.counts = {d: Counter(seq) for d, seq in self.terms_of.items()}
        self.df = Counter()
        for c in self.counts.values():
            self.df.update(c.keys())
        self.weights = {}
        for d, c in self.counts.items():
            L = len(self.terms_of[d])
            for t, n in c.items():
                self.weights[(d, t)] = n / L * math.log10(1 + self.N / self.df[t])
        self.norm = defaultdict(float)
        for (d, t), w in self.weights.items():
            self.norm[d] += w * w
        self.norm = {d: math.sqrt(v) for d, v in self.norm.items()}
        self.postings = defaultdict(list)
        for (d, t) in self.weights:
            self.postings[t].append(d)
        self.stop = stop
        self.stemming = stemming

    def query_terms(self, text: str | None) -> Counter:
        if text is None:
            return Counter()
        out = Counter()
        for t in tokens(text.encode("utf-8")):
            if t not in self.stop:
                out[stem(t) if self.stemming else t] += 1
        return out

    def rank(self, text, k=5, scoring="overlap", ignore_unknown=False):
        q = self.query_terms(text)
        if ignore_unknown:
            q = Counter({t: n for t, n in q.items() if self.df.get(t, 0) > 0})
        if not q or any(self.df.get(t, 0) == 0 for t in q):
            return []
        cands = {d for t in q for d in self.postings[t]}
        scored = []
        if scoring == "overlap":
            for d in cands:
                shared = [t for t in q if (d, t) in self.weights]
                qd = sum(q[t] * self.weights[(d, t)] for t in shared)
                qq = sum(q[t] ** 2 for t in shared)
                dd = sum(self.weights[(d, t)] ** 2 for t in shared)
                scored.append((round(math.sqrt(qd) / (math.sqrt(qq) * math.sqrt(dd)), 9), d))
            scored.sort()
        else:
            qw = {t: n * math.log10(1 + self.N / self.df[t]) for t, n in q.items()}
            qn = math.sqrt(sum(v * v for v in qw.values()))
            for d in cands:
                dot = sum(qw[t] * self.weights.get((d, t), 0.0) for t in qw)
                scored.append((-round(dot / (qn * self.norm[d]), 9), d))
            scored.sort()
        return [d for _, d in scored[:k]]


def refresh(files, changes):
    """Current file set: ``path -> row dict``."""
    current = {f["path"]: dict(f) for f in files}
    seen = {}
    for e in changes:
        seen[e["change_id"]] = e
    best = {}
    for e in seen.values():
        op = None if e["op"] is None else e["op"].strip(" ").lower()
        if op not in ("put", "delete") or (op == "put" and e["content"] is None):
            continue
        key = (e["changed_at"], e["change_id"])
        if e["path"] not in best or key > best[e["path"]][0]:
            best[e["path"]] = (key, op, e)
    for path, (_, op, e) in best.items():
        if op == "delete":
            current.pop(path, None)
        else:
            current[path] = {
                "path": path,
                "file_name": path.rsplit("/", 1)[-1],
                "size_bytes": len(e["content"]),
                "modified_at": e["changed_at"],
                "content": e["content"],
            }
    return current
