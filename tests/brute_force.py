"""Plain-Python restatements of the jobs' rules, for comparison on small tables."""

from __future__ import annotations

# -- topic messages ------------------------------------------------------------

import datetime as _dt
import json as _json
import math as _math

import numpy as _np
import regex as _regex

from quire.functions.stemmer import search_term


def simple_lower(word):
    """One character for each, unlike str.lower."""
    return "".join({"İ": "i"}.get(c, c.lower()) for c in word)

MSG_STRINGS = ("id", "source", "title", "abstract", "journal", "doi", "pmid", "arxiv_id", "publication_date",
               "language", "processing_status", "collected_at")
MSG_ARRAYS = ("authors", "keywords", "references", "mesh_terms", "arxiv_categories")
SOURCES = ("pubmed", "arxiv", "s2orc", "manual")
STOP = set("a an and are as at be but by for if in into is it no not of on or such that the their then there "
           "these they this to was will with".split())


def decode(value):
    try:
        obj = _json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def reason(obj):
    if obj is None:
        return "corrupt"
    for f in ("id", "source", "title", "collected_at"):
        if obj.get(f) in (None, ""):
            return f"missing_{f}"
    if obj["source"] not in SOURCES:
        return "invalid_source"
    if not obj["title"].strip():
        return "blank_title"
    return None


def bronze(messages):
    """messages: (msg_id, published_at, msg_value) -> {id: row}."""
    best = {}
    for msg_id, published_at, value in messages:
        obj = decode(value)
        if reason(obj) is not None:
            continue
        key = (published_at, msg_id)
        if obj["id"] not in best or key < best[obj["id"]][0]:
            best[obj["id"]] = (key, obj, msg_id)
    out = {}
    for i, (_, o, msg_id) in best.items():
        out[i] = dict(
            id=i, source=o["source"], title=o["title"], abstract=o.get("abstract") or "",
            authors=o.get("authors") or [], keywords=o.get("keywords") or [], mesh_terms=o.get("mesh_terms") or [],
            arxiv_categories=o.get("arxiv_categories") or [], publication_date=o.get("publication_date") or "",
            journal=o.get("journal") or "", doi=o.get("doi") or "", pmid=o.get("pmid"), arxiv_id=o.get("arxiv_id"),
            citations_count=o.get("citations_count") or 0, language=o.get("language") or "en",
            processing_status=o.get("processing_status") or "raw", msg_id=msg_id)
    return out


# -- text analysis ---------------------------------------------------------

def analyse(text):
    toks = [simple_lower(w) for w in _regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")]
    out = {}
    for t in toks:
        if t in STOP:
            continue
        term = search_term(t)
        out[term] = out.get(term, 0) + 1
    return out


def query_terms(q):
    q = _regex.sub(r"\[[^\]]*\]", " ", q)
    toks = _regex.findall(r"[\p{L}\p{M}\p{Nd}]+", q.lower())
    return {search_term(t) for t in toks if t not in STOP and t not in ("and", "or")}


def top(scored, k):
    """scored: {doc: score} -> [(doc, score)] best first, ties by doc."""
    items = [(d, s) for d, s in scored.items() if s > 0]
    items.sort(key=lambda x: (-round(x[1], 9), x[0]))
    return items[:k]


def bm25(docs, queries, k=10):
    """docs: {id: {field: text}}; BM25 per field (title, abstract) summed."""
    res = {}
    stats = {}
    an = {i: {f: analyse(t) for f, t in fs.items()} for i, fs in docs.items()}
    for f in ("title", "abstract"):
        present = [i for i, fs in docs.items() if fs[f] != ""]
        n = len(present)
        avgdl = sum(sum(an[i][f].values()) for i in present) / n if n else 0.0
        df = {}
        for i in present:
            for t in an[i][f]:
                df[t] = df.get(t, 0) + 1
        stats[f] = (n, avgdl, df)
    for q in queries:
        terms = query_terms(q)
        scores = {}
        for i in docs:
            s = 0.0
            for f in ("title", "abstract"):
                n, avgdl, df = stats[f]
                dl = sum(an[i][f].values())
                for t in terms:
                    tf = an[i][f].get(t, 0)
                    if tf and docs[i][f] != "":
                        idf = _math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                        s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
            scores[i] = s
        res[q] = top(scores, k)
    return res


def trigrams(title):
    grams = set()
    for w in _regex.findall(r"[\p{L}\p{Nd}]+", title.lower()):
        p = "  " + w + " "
        grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return grams


# -- vectors -----------------------------------------------------------------

def cosine_topk(ids, vecs, k, exclude_self=True):
    """Exact neighbours among vectors of the same length."""
    out = {}
    for n in {len(v) for v in vecs}:
        sel = [c for c, v in enumerate(vecs) if len(v) == n]
        sub = [ids[c] for c in sel]
        m = _np.asarray([vecs[c] for c in sel], dtype=_np.float64)
        m = m / _np.linalg.norm(m, axis=1, keepdims=True)
        s = m @ m.T
        for r, i in enumerate(sub):
            cand = [(sub[c], s[r, c]) for c in range(len(sub)) if not (exclude_self and c == r)]
            cand.sort(key=lambda x: (-round(x[1], 12), x[0]))
            out[i] = cand[:k]
    return out


def weighted_profile(pairs, vectors):
    """pairs: {(user, article): [ratings]}; vectors: {article: vec} -> {user: (vec, count)}."""
    acc = {}
    for (u, a), ratings in pairs.items():
        if a not in vectors or len(vectors[a]) != 64:
            continue
        w = sum(ratings) / len(ratings) if ratings else 1.0
        num, den, n = acc.get(u, (0.0, 0.0, 0))
        acc[u] = (num + w * _np.asarray(vectors[a], dtype=_np.float64), den + w, n + 1)
    return {u: (num / den, n) for u, (num, den, n) in acc.items()}


def utc(ts):
    return ts.astimezone(_dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
