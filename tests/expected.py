"""Expected results of the named queries, computed row by row in plain Python."""

from __future__ import annotations

import collections
import re

import regex

import brute as B
from affil.functions import http


class Tables:
    def __init__(self, base):
        self.base = base
        self._cache = {}

    def __getattr__(self, name):
        if name.startswith("_") or name == "base":
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = B.load(self.base, name)
        return self._cache[name]

    @property
    def rel(self):
        if "rel" not in self._cache:
            self._cache["rel"] = B.rel_rows(self.work_lines)
        return self._cache["rel"]

    @property
    def names(self):
        if "names" not in self._cache:
            self._cache["names"] = B.display_names(self.org_registry)
        return self._cache["names"]

    @property
    def m(self):
        if "m" not in self._cache:
            self._cache["m"] = B.latest_match(self.matched_lines)
        return self._cache["m"]

    @property
    def agg(self):
        if "agg" not in self._cache:
            self._cache["agg"] = B.existing_aggregated(self.rel, self.names)
        return self._cache["agg"]

    @property
    def outcomes(self):
        if "outcomes" not in self._cache:
            self._cache["outcomes"] = B.attempt_outcomes(self.lookup_attempts, http.TRANSPORT_ERROR,
                                                         http.DECODE_ERROR)
        return self._cache["outcomes"]


def doi_lines(t):
    out = []
    for line in t.work_lines:
        if B.line_reason(line["value"]) is None:
            out.append((line, B.doi_of(B.parse_line(line["value"]))))
    return out


def extract_relationships(t):
    return [(r["doi"], r["author_idx"], r["author_name"], r["affiliation_idx"], r["affiliation"],
             r["affiliation_hash"], r["existing_ror_id"]) for r in t.rel]


def unique_affiliations(t):
    return [(a, B.fp(a)) for a in {r["affiliation"] for r in t.rel}]


def affiliation_fingerprints(t):
    u = unique_affiliations(t)
    c = collections.Counter(h for _, h in u)
    return [(a, h, len(a.encode()), c[h] > 1) for a, h in u]


def line_quarantine(t):
    out = []
    for line in t.work_lines:
        r = B.line_reason(line["value"])
        if r is not None:
            out.append((line["file_path"], line["line_no"], r))
    return out


def source_file_report(t):
    files = collections.defaultdict(lambda: [0, 0, 0, 0])
    for line in t.work_lines:
        f = files[line["file_path"]]
        f[0] += 1
        if B.line_reason(line["value"]) is None:
            f[1] += 1
    for r in t.rel:
        f = files[r["file_path"]]
        f[2] += 1
        f[3] += r["existing_ror_id"] is not None
    return [(k, *v) for k, v in files.items()]


def _elements(t):
    for line in t.work_lines:
        for doi, ai, name, fi, a in B.elements(line["value"]):
            yield line, a


def identifier_scheme_counts(t):
    c = collections.defaultdict(lambda: [0, 0])
    for _line, a in _elements(t):
        aff = B.affiliation_name(a)
        if not isinstance(a, dict) or aff is None or aff == "":
            continue
        s = a.get("affiliationIdentifierScheme")
        s = s if isinstance(s, str) else None
        c[s][0] += 1
        c[s][1] += B.existing_id(a) is not None
    return [(k, *v) for k, v in c.items()]


def affiliation_shape_counts(t):
    c = collections.defaultdict(lambda: [0, 0])
    for _line, a in _elements(t):
        s = B.shape(a)
        c[s][0] += 1
        name = B.affiliation_name(a)
        c[s][1] += name is not None and name != ""
    return [(k, *v) for k, v in c.items()]


def duplicate_deliveries(t):
    g = collections.defaultdict(list)
    for line, doi in doi_lines(t):
        g[line["value"]].append((line, doi))
    out = []
    for v, rows in g.items():
        if len(rows) >= 2:
            out.append((rows[0][1], v, len(rows), min(r[0]["landed_at"] for r in rows),
                        max(r[0]["landed_at"] for r in rows)))
    return out


def top_affiliations(t):
    per = collections.defaultdict(lambda: [0, set(), 0])
    for r in t.rel:
        p = per[r["affiliation"]]
        p[0] += 1
        p[1].add(r["doi"])
        p[2] += r["existing_ror_id"] is not None
    items = [(a, p[0], len(p[1]), p[2]) for a, p in per.items()]
    return B.ranked(items, 100, key=lambda x: (-x[1], x[0].encode()))


def coverage_by_client(t):
    works = collections.defaultdict(set)
    for line in t.work_lines:
        works[line["client_id"]]
    for line, doi in doi_lines(t):
        works[line["client_id"]].add(doi)
    c = collections.defaultdict(lambda: [0, 0, 0])
    for r in t.rel:
        x = c[r["client_id"]]
        x[0] += 1
        x[1] += r["existing_ror_id"] is not None
        x[2] += r["existing_ror_id"] is None and r["affiliation"] in t.m
    out = []
    for client, dois in works.items():
        n, e, mm = c[client]
        out.append((client, len(dois), n, e, mm, (mm / n) if n else None))
    return out


def org_display_names(t):
    return list(t.names.items())


def registry_validation(t):
    recs = {r["dump_seq"]: r for r in t.org_registry}
    top = {}
    for r in recs.values():
        top[r["org_id"]] = max(top.get(r["org_id"], r["dump_seq"]), r["dump_seq"])
    out = []
    for seq, r in recs.items():
        names = r["names"]
        if seq < top[r["org_id"]]:
            p = "superseded"
        elif not names:
            p = "no_names"
        elif not any(n["types"] and "ror_display" in n["types"] for n in names):
            p = "no_display"
        elif not r["org_id"].startswith("https://ror.org/0"):
            p = "bad_id"
        else:
            continue
        out.append((seq, r["org_id"], p))
    return out


def latest_match(t):
    return [(a, B.fp(a), ror, run) for a, (ror, run) in t.m.items()]


def match_changes(t):
    g = collections.defaultdict(list)
    for m in t.matched_lines:
        if m["affiliation"] is not None and m["ror_id"] is not None:
            g[m["affiliation"]].append(((m["run_id"], m["line_no"]), m["ror_id"]))
    out = []
    for a, rows in g.items():
        ids = {r for _, r in rows}
        if len(ids) >= 2:
            rows.sort()
            out.append((a, rows[0][1], rows[-1][1], len(ids), len(rows)))
    return out


def _processed_strings(t):
    s = {m["affiliation"] for m in t.matched_lines
         if m["affiliation"] is not None and m["ror_id"] is not None}
    s |= {f["affiliation"] for f in t.failed_lines if f["affiliation"] is not None}
    return s


def processed_fingerprints(t):
    return [(h,) for h in {B.fp(a) for a in _processed_strings(t)}]


def resume_pending(t):
    done = {B.fp(a) for a in _processed_strings(t)}
    return [(a, h) for a, h in unique_affiliations(t) if h not in done]


def result_conflicts(t):
    mr, fr = {}, {}
    for m in t.matched_lines:
        if m["affiliation"] is not None and m["ror_id"] is not None:
            mr[m["affiliation"]] = max(mr.get(m["affiliation"], m["run_id"]), m["run_id"])
    for f in t.failed_lines:
        if f["affiliation"] is not None:
            fr[f["affiliation"]] = max(fr.get(f["affiliation"], f["run_id"]), f["run_id"])
    return [(a, mr[a], fr[a], "matched" if mr[a] >= fr[a] else "failed") for a in mr if a in fr]


def affiliation_lookup_status(t):
    failed = {f["affiliation"] for f in t.failed_lines if f["affiliation"] is not None}
    c = collections.defaultdict(lambda: [0, 0])
    for r in t.rel:
        c[r["affiliation"]][0] += 1
        c[r["affiliation"]][1] += r["existing_ror_id"] is not None
    out = []
    for a, (n, e) in c.items():
        if a in t.m:
            out.append((a, "matched", t.m[a][0], n, e))
        else:
            out.append((a, "failed" if a in failed else "pending", None, n, e))
    return out


def existing_assignments(t):
    return [(r["doi"], r["author_idx"], r["author_name"], r["affiliation"], r["existing_ror_id"],
             t.names.get(r["existing_ror_id"], "Unknown"))
            for r in t.rel if r["existing_ror_id"] is not None]


def existing_aggregated(t):
    return t.agg


def enriched_flat(t):
    return [(r["doi"], r["author_idx"], r["author_name"], r["affiliation_idx"], r["affiliation"],
             t.m[r["affiliation"]][0])
            for r in t.rel if r["existing_ror_id"] is None and r["affiliation"] in t.m]


def enriched_works(t):
    by = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in t.rel:
        if r["existing_ror_id"] is None and r["affiliation"] in t.m:
            by[r["doi"]][r["author_idx"]].append(r)
    out = []
    for doi, creators in by.items():
        cs = []
        for ai in sorted(creators):
            rows = creators[ai]
            name = min((r["author_name"] for r in rows), key=lambda s: s.encode())
            rows = sorted(rows, key=lambda r: (r["affiliation_idx"], r["file_path"].encode(),
                                               r["line_no"]))
            cs.append((name, [(r["affiliation"], t.m[r["affiliation"]][0], "ROR", "https://ror.org")
                              for r in rows]))
        out.append((doi, cs))
    return out


def user_disagreements(t):
    return B.user_disagreements(t.agg)


def match_disagreements(t):
    return B.match_disagreements(t.agg, t.m, t.names)


def disagreements(t):
    u = [(x[0], x[1], x[2], x[3], None, None, None, None, None) for x in user_disagreements(t)]
    m = [(x[0], x[1], x[2], None, *x[3:]) for x in match_disagreements(t)]
    return u + m


def unknown_existing_ids(t):
    g = collections.defaultdict(lambda: [0, set(), set()])
    for r in t.rel:
        e = r["existing_ror_id"]
        if e is not None and e not in t.names:
            g[e][0] += 1
            g[e][1].add(r["affiliation"])
            g[e][2].add(r["doi"])
    return [(e, v[0], len(v[1]), len(v[2])) for e, v in g.items()]


def agreement_by_organisation(t):
    by_hash = collections.defaultdict(list)
    for aff, (ror, _run) in t.m.items():
        by_hash[B.fp(aff)].append(ror)
    g = collections.defaultdict(lambda: [0, 0])
    for label, h, e, en, c in t.agg:
        for ror in by_hash.get(h, []):
            g[(e, en)][0 if ror == e else 1] += c
    return [(e, en, a, d, a / (a + d)) for (e, en), (a, d) in g.items()]


def org_name_variants(t):
    v = collections.Counter(ror for ror, _ in t.m.values())
    rows = collections.Counter(t.m[r["affiliation"]][0] for r in t.rel
                               if r["existing_ror_id"] is None and r["affiliation"] in t.m)
    return [(ror, t.names.get(ror, "Unknown"), n, rows.get(ror, 0)) for ror, n in v.items()]



_FOLD_SPACE = re.compile("[ \t\n\r\f\u000b\u00a0\u3000]+")


def _fold(text):
    return _FOLD_SPACE.sub(" ", text).strip(" ").lower()


def affiliation_variant_groups(t):
    rows = collections.Counter(r["affiliation"] for r in t.rel)
    groups = collections.defaultdict(list)
    for aff in rows:
        groups[_fold(aff)].append(aff)
    out = []
    for folded, affs in groups.items():
        if len(affs) < 2:
            continue
        ids = [t.m[a][0] for a in affs if a in t.m]
        n_ids = len(set(ids))
        out.append((folded, B.fp(folded), len(affs), sum(rows[a] for a in affs), len(ids),
                    n_ids, min(affs), n_ids >= 2))
    return out


def matches_to_retired_organisations(t):
    latest = {}
    for r in t.org_registry:
        if r["org_id"] not in latest or r["dump_seq"] > latest[r["org_id"]][0]:
            latest[r["org_id"]] = (r["dump_seq"], r["status"])
    retired = {i: st for i, (_seq, st) in latest.items() if st != "active"}
    src = collections.defaultdict(lambda: [set(), 0])
    for r in t.rel:
        if r["existing_ror_id"] is not None:
            x = src[r["existing_ror_id"]]
            x[0].add(r["affiliation"])
            x[1] += 1
    rows_by_aff = collections.Counter(r["affiliation"] for r in t.rel if r["existing_ror_id"] is None)
    mt = collections.defaultdict(lambda: [0, 0])
    for aff, (ror, _run) in t.m.items():
        mt[ror][0] += 1
        mt[ror][1] += rows_by_aff.get(aff, 0)
    out = [(ror, retired[ror], "source", len(affs), n) for ror, (affs, n) in src.items() if ror in retired]
    out += [(ror, retired[ror], "match", k, n) for ror, (k, n) in mt.items() if ror in retired]
    return out

def reconcile_summary(t):
    dis = disagreements(t)
    return [(len(enriched_works(t)), len(existing_assignments(t)),
             sum(1 for d in dis if d[0] == "user"), sum(1 for d in dis if d[0] == "match"))]


def attempt_outcome(t):
    return [(run, aff, kind, *v) for (run, aff, kind), v in t.outcomes.items()]


def chosen_organisation(t):
    seen = {}
    for a in t.lookup_attempts:
        if a["status"] is not None and 200 <= a["status"] <= 299:
            seen[a["attempt_id"]] = B.decode_body(a["body"])
    return [(k, ok, ror) for k, (ok, ror) in seen.items()]


def resolve_single(t):
    return [(a, v[0], v[1], v[2], v[3]) for a, v in B.cascade(t.outcomes, False).items()]


def resolve_with_fallback(t):
    return [(a, v[0], v[1], v[2], v[3]) for a, v in B.cascade(t.outcomes, True).items()]


def lookup_failures(t):
    return [(a, B.fp(a), e) for a, _run, s, _r, e in resolve_with_fallback(t) if s == "failed"]


def lookup_rounds(t):
    return [(a, v[0], v[4], v[1] != "open") for a, v in B.cascade(t.outcomes, True).items()]


def lookup_run_report(t):
    out = []
    for run in t.lookup_runs:
        rows = [(k, v) for k, v in t.outcomes.items() if k[0] == run["run_id"]]
        out.append((run["run_id"], run["finished_at"] is None, len(rows),
                    sum(v[0] for _, v in rows), sum(1 for _, v in rows if v[0] > 1),
                    sum(v[4] for _, v in rows), sum(1 for _, v in rows if v[1] is None),
                    len({k[1] for k, _ in rows})))
    return out


def stopped_run_redo(t):
    runs = t.lookup_runs
    by_run = collections.defaultdict(set)
    for a in t.lookup_attempts:
        by_run[a["run_id"]].add(a["affiliation"])
    out = []
    for r in runs:
        if r["finished_at"] is not None:
            continue
        res = [x["run_id"] for x in runs if x["resumes_run"] == r["run_id"]]
        rb = min(res) if res else None
        for aff in by_run.get(r["run_id"], ()):
            out.append((r["run_id"], aff, rb, rb is not None and aff in by_run.get(rb, ())))
    return out


def request_urls(t):
    base = "http://localhost:9292/v2/organizations?affiliation="
    out = []
    for a, _h in resume_pending(t):
        e = B.url_quote(a)
        out += [(a, "q_single", f'{base}"{e}"&single_search'), (a, "u_single", f"{base}{e}&single_search"),
                (a, "q_multi", f'{base}"{e}"'), (a, "u_multi", f"{base}{e}")]
    return out


def lookup_job(t):
    pending = dict(resume_pending(t))
    out = []
    for a, v in B.cascade(t.outcomes, False).items():
        if a in pending and v[1] in ("matched", "failed"):
            out.append((a, pending[a], v[2], v[3]))
    return out


def match_rate(t):
    n = len(t.matched_lines)
    u = len(unique_affiliations(t))
    return [(n, u, n / u if u else 0.0,
             len({m["ror_id"] for m in t.matched_lines if m["ror_id"] is not None}))]


def top_organisations(t):
    c = collections.Counter(m["ror_id"] for m in t.matched_lines if m["ror_id"] is not None)
    return B.ranked(c.items(), 20, key=lambda x: (-x[1], x[0].encode()))


def error_distribution(t):
    c = collections.Counter(B.error_label(f["error"]) for f in t.failed_lines)
    return B.ranked(c.items(), 10, key=lambda x: (-x[1], x[0].encode()))


def existing_stats(t):
    return [(len({a[1] for a in t.agg}), sum(a[4] for a in t.agg))]


def audit_rates(t):
    hashes = {a[1] for a in t.agg}
    overlap = sum(1 for m in t.matched_lines
                  if m["affiliation"] is not None and B.fp(m["affiliation"]) in hashes)
    d = len(disagreements(t))
    if overlap == 0:
        return [(0, d, 0, 0.0, 0.0)]
    return [(overlap, d, overlap - d, (overlap - d) / overlap, d / overlap)]


def disagreements_by_type(t):
    return list(collections.Counter(d[0] for d in disagreements(t)).items())


def disagreement_patterns(t):
    c = collections.Counter((x[3], x[4], x[6], x[7]) for x in match_disagreements(t))
    items = [(*k, n) for k, n in c.items()]
    return B.ranked(items, 10, key=lambda x: (-x[4], *(s.encode() for s in x[:4])))


def approx_distinct_exact(t):
    g = collections.defaultdict(lambda: [set(), 0])
    for r in t.rel:
        g[r["client_id"]][0].add(r["affiliation"])
        g[r["client_id"]][1] += 1
    return {c: (len(s), n) for c, (s, n) in g.items()}


def heavy_exact(t):
    return collections.Counter(r["affiliation"] for r in t.rel), len(t.rel)


def _updated(value):
    attrs = B.parse_line(value).get("attributes")
    up = attrs.get("updated") if isinstance(attrs, dict) else None
    return int(up[:-1]) if isinstance(up, str) and regex.fullmatch(r"[0-9]+Z", up) else None


def ingest_by_day(t):
    import datetime
    g = collections.defaultdict(lambda: [0, 0, 0])
    for line, _doi in doi_lines(t):
        secs = _updated(line["value"])
        x = g[line["landed_at"].astimezone(datetime.timezone.utc).date()]
        x[0] += 1
        if secs is None:
            x[2] += 1
        elif line["landed_at"].timestamp() - secs > 2 * 86400:
            x[1] += 1
    return [(d, *v) for d, v in g.items()]


def stream_current_relationships(t):
    newest, current = {}, set()
    for line, doi in doi_lines(t):
        place = (line["file_path"], line["line_no"])
        secs = _updated(line["value"])
        version = (-1 if secs is None else secs, line["landed_at"], place[0].encode(), place[1], place)
        if doi == "":
            current.add(place)
        elif doi not in newest or version > newest[doi]:
            newest[doi] = version
    current |= {v[-1] for v in newest.values()}
    return [(r["doi"], r["author_idx"], r["author_name"], r["affiliation_idx"], r["affiliation"],
             r["affiliation_hash"], r["existing_ror_id"]) for r in t.rel if (r["file_path"], r["line_no"]) in current]


def _nested(t, matches):
    """Enriched works under other matches than the tables' current ones."""
    other = Tables(t.base)
    other._cache = {**t._cache, "rel": t.rel, "m": matches}
    return {row[0]: row[1] for row in enriched_works(other)}


def works_to_republish(t):
    lines = [r for r in t.matched_lines if r["affiliation"] is not None and r["ror_id"] is not None]
    last = max((r["run_id"] for r in lines), default=None)
    before = _nested(t, B.latest_match([r for r in lines if r["run_id"] != last]))
    return [(doi, "changed" if doi in before else "new", c) for doi, c in _nested(t, t.m).items()
            if before.get(doi) != c]


def organisation_output(t):
    years = {}
    for line in t.work_lines:
        if B.line_reason(line["value"]) is None:
            attributes = B.parse_line(line["value"]).get("attributes")
            year = attributes.get("publicationYear") if isinstance(attributes, dict) else None
            years[line["file_path"], line["line_no"]] = year if type(year) is int and 0 <= year <= 9999 else None
    groups = collections.defaultdict(dict)
    for r in t.rel:
        given = r["existing_ror_id"]
        org = given if given is not None else t.m.get(r["affiliation"], (None,))[0]
        if org is not None:
            works = groups[org, years[r["file_path"], r["line_no"]]]
            works[r["doi"]] = works.get(r["doi"], False) or given is not None
    return [(org, t.names.get(org, "Unknown"), year, len(works), sum(not g for g in works.values()))
            for (org, year), works in groups.items()]


def registry_name_match(t):
    def split(text):
        return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")]

    latest = {}
    for r in t.org_registry:
        if r["org_id"] not in latest or r["dump_seq"] > latest[r["org_id"]]["dump_seq"]:
            latest[r["org_id"]] = r
    names = {(org, n["value"], tuple(split(n["value"]))) for org, r in latest.items() for n in r["names"] or []}
    by_words = collections.defaultdict(set)
    for org, name, w in names:
        if w:
            by_words[w].add((org, name))
    out = []
    for row in affiliation_lookup_status(t):
        if row[1] == "matched":
            continue
        w = split(row[0])
        fits = [(-(j - i), org.encode(), name.encode()) for i in range(len(w)) for j in range(i + 1, len(w) + 1)
                for org, name in by_words.get(tuple(w[i:j]), ())]
        if fits:
            n, org, name = min(fits)
            out.append((row[0], org.decode(), name.decode(), -n, len({f[1] for f in fits})))
    return out


def stream_new_affiliations(t):
    first = {}
    for r in t.rel:
        a = r["affiliation"]
        if a not in first or r["landed_at"] < first[a]:
            first[a] = r["landed_at"]
    return [(a, B.fp(a), ts) for a, ts in first.items()]


stream_extract_relationships = extract_relationships

EXPECTED = {
    name: fn for name, fn in globals().items()
    if callable(fn) and not name.startswith("_") and name not in (
        "doi_lines", "approx_distinct_exact", "heavy_exact", "Tables")
    and getattr(fn, "__module__", None) == __name__
}
