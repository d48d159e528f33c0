"""Plain-Python versions of the case, entity and search jobs, written
directly from their definitions, to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET

import duckdb
import regex

WORD = regex.compile(r"[\p{L}\p{N}]+(?:['.][\p{L}\p{N}]+)*")
LABELS = ["PERSON", "ORGANIZATION", "LOCATION"]
TYPES = ["person", "organization", "location"]
FIELDS = ["filename", "title", "austlii", "catchphrase", "sentence", "person", "location", "organization"]


def table(root, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def selected(path):
    return "/" not in path and path.endswith(".xml") and not path.startswith(("_", "."))


def parse(xml):
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None
    if root.tag != "case":
        return None

    def text(e):
        return "".join(e.itertext()) if e is not None else ""

    cps = root.find("catchphrases")
    catch = [text(c) for c in cps.findall("catchphrase")] if cps is not None else []
    ss = root.find("sentences")
    sent = [re.sub(r"[\x00-\x1f]", "", text(s)) for s in ss.findall("sentence")] if ss is not None else []
    by_line = [x for x in text(cps).split("\n") if x != ""] if cps is not None else []
    return {
        "title": text(root.find("name")), "austlii": text(root.find("AustLII")),
        "catchphrase": [c for c in catch if c != ""], "sentence": sent, "by_line": by_line,
    }


def loads(root):
    out = []
    for r in table(root, "case_files"):
        if selected(r["path"]):
            out.append(dict(r, filename=r["path"].rsplit("/", 1)[-1], parsed=parse(r["xml"])))
    out.sort(key=lambda r: (r["loaded_at"], r["batch_id"], r["file_id"]))
    return out


def phrases(root):
    best = {}
    for r in table(root, "entity_dictionary"):
        label = (r["label"] or "").strip().upper()
        if label not in LABELS:
            continue
        p = " ".join(t.lower() for t in WORD.findall(r["phrase"]))
        if not p:
            continue
        cur = best.get(p)
        rank = LABELS.index(label)
        best[p] = (min(rank, cur[0]) if cur else rank, (cur[1] if cur else 0) + 1)
    return {p: (LABELS[v[0]], v[1]) for p, v in best.items()}


def tag_sentence(sentence, dic, maxlen):
    toks = WORD.findall(sentence)
    lw = [t.lower() for t in toks]
    matches = [(n, s) for n in range(1, maxlen + 1) for s in range(len(toks) - n + 1) if " ".join(lw[s:s + n]) in dic]
    matches.sort(key=lambda m: (-m[0], m[1]))
    chosen = []
    for n, s in matches:
        if all(s + n <= cs or cs + cn <= s for cn, cs in chosen):
            chosen.append((n, s))
    labels = ["O"] * len(toks)
    for n, s in chosen:
        labels[s:s + n] = [dic[" ".join(lw[s:s + n])][0]] * n
    return list(zip(toks, labels))


def entity_lists(sentences, dic, maxlen):
    out = {t: [] for t in TYPES}
    for s in sentences:
        for tok, lab in tag_sentence(s, dic, maxlen):
            if lab != "O":
                lst = out[TYPES[LABELS.index(lab)]]
                if tok not in lst:
                    lst.append(tok)
    return out


def store(root):
    dic = phrases(root)
    maxlen = max(len(p.split(" ")) for p in dic)
    cur = {}
    for ld in loads(root):
        if ld["parsed"] is not None:
            cur[ld["filename"]] = ld
    rows = {}
    for fn, ld in cur.items():
        p = ld["parsed"]
        ents = entity_lists(p["sentence"], dic, maxlen)
        rows[fn] = dict(filename=fn, title=p["title"], austlii=p["austlii"], catchphrase=p["catchphrase"],
                        sentence=p["sentence"], **ents)
    return rows


def field_items(row, field):
    v = row[field]
    return v if isinstance(v, list) else [v]


def postings(rows):
    post = {}
    for fn, row in rows.items():
        for f in FIELDS:
            pos, started = 0, False
            for item in field_items(row, f):
                toks = WORD.findall(item.lower())
                if toks and started:
                    pos += 100
                for t in toks:
                    post.setdefault((f, t, fn), []).append(pos)
                    pos += 1
                    started = True
    return post


def query_terms(q):
    return WORD.findall(q.lower())


def searched(field, allowed):
    if field is None:
        return allowed
    return [field] if field in allowed else []


def search(root, rows, post, reqs=None):
    reqs = reqs or table(root, "search_requests")
    by_field_term = {}
    for (f, t, fn), ps in post.items():
        by_field_term.setdefault((f, t), {})[fn] = ps
    out = {"terms": set(), "entities": set(), "phrase": set(), "ranked": []}
    n_rows = len(rows)
    dl = {(fn, f): sum(len(ps) for (ff, t, fn2), ps in post.items() if fn2 == fn and ff == f) for fn in rows for f in FIELDS}
    for r in reqs:
        terms = query_terms(r["query"])
        kind, rid = r["kind"], r["request_id"]
        if not terms:
            continue
        if kind in ("any", "all"):
            fields = searched(r["field"], FIELDS)
            for fn in rows:
                have = {t for t in set(terms) if any(fn in by_field_term.get((f, t), {}) for f in fields)}
                if (kind == "any" and have) or (kind == "all" and have == set(terms)):
                    out["terms"].add((rid, fn))
        elif kind == "entity":
            fields = searched(r["field"], ["person", "location", "organization"])
            for fn in rows:
                if any(all(fn in by_field_term.get((f, t), {}) for t in set(terms)) for f in fields):
                    out["entities"].add((rid, fn))
        elif kind == "phrase":
            fields = searched(r["field"], FIELDS)
            for fn in rows:
                for f in fields:
                    starts = set(by_field_term.get((f, terms[0]), {}).get(fn, []))
                    for k, t in enumerate(terms[1:], 1):
                        starts &= {p - k for p in by_field_term.get((f, t), {}).get(fn, [])}
                    if starts:
                        out["phrase"].add((rid, fn))
                        break
        elif kind == "ranked":
            fields = searched(r["field"], FIELDS)
            scores = {}
            for f in fields:
                avgdl = sum(dl[(fn, f)] for fn in rows) / n_rows
                for fn in rows:
                    s = 0.0
                    for t in set(terms):
                        docs = by_field_term.get((f, t), {})
                        if fn in docs:
                            df, tf = len(docs), len(docs[fn])
                            idf = math.log(1 + (n_rows - df + 0.5) / (df + 0.5))
                            s += idf * tf * 2.2 / (tf + 1.2 * (1 - 0.75 + 0.75 * dl[(fn, f)] / avgdl))
                    if s > 0:
                        scores[fn] = max(scores.get(fn, 0.0), s)
            k = r["top_k"] or 0
            ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:max(k, 0)]
            out["ranked"] += [(rid, i + 1, fn, round(s, 6)) for i, (fn, s) in enumerate(ranked)]
    return out


def responses(root):
    out = []
    for r in table(root, "tagger_responses"):
        try:
            j = json.loads(r["response"])
            ok = isinstance(j, dict)
        except ValueError:
            ok = False
        toks = None
        if ok:
            toks = [t for s in (j.get("sentences") or []) for t in (s.get("tokens") or [])]
        out.append(dict(r, valid=ok, tokens=toks))
    return out


def usable(root):
    best = {}
    for r in responses(root):
        if r["valid"]:
            k = (r["tagged_at"], r["response_id"])
            if r["file_id"] not in best or k > best[r["file_id"]][0]:
                best[r["file_id"]] = (k, r)
    return {f: v[1] for f, v in best.items()}


def etype(label):
    if label is None:
        return None
    for lab, ty in zip(LABELS, TYPES):
        if lab in label:
            return ty
    return None


def response_lists(root, distinct=True):
    out = {}
    for fid, r in usable(root).items():
        lists = {t: [] for t in TYPES}
        for t in r["tokens"]:
            ty, tok = etype(t.get("ner")), t.get("originalText")
            if ty and tok is not None and (not distinct or tok not in lists[ty]):
                lists[ty].append(tok)
        out[fid] = lists
    return out
