"""Plain-Python versions of the extraction rules, used as test oracles.

They read whole tables into memory and loop over rows, which is exactly what
the library avoids; here that is the point: an independent, obviously direct
statement of the rules.
"""

from __future__ import annotations

import json

import xxhash


def fp(text: str) -> str:
    return xxhash.xxh3_64_hexdigest(text.encode("utf-8"))


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def strict_json(text: str):
    """Parse like a strict JSON reader: last key wins, no NaN/Infinity, no trailing text."""
    return json.loads(text, object_pairs_hook=dict, parse_constant=_no_constants)


def parse_line(text):
    """Return the JSON value of a line, or raise."""
    return strict_json(text)


def line_reason(text):
    if text.strip() == "" or all(c.isspace() for c in text):
        return "blank"
    try:
        v = parse_line(text)
    except Exception:
        return "malformed"
    if not isinstance(v, dict):
        return "not_object"
    if doi_of(v) is None:
        return "no_doi"
    return None


def doi_of(v):
    if isinstance(v.get("id"), str):
        return v["id"]
    attrs = v.get("attributes")
    if isinstance(attrs, dict) and isinstance(attrs.get("doi"), str):
        return attrs["doi"]
    return None


def elements(text):
    """Yield (doi, author_idx, author_name, affiliation_idx, element) for read elements."""
    try:
        v = parse_line(text)
    except Exception:
        return
    if not isinstance(v, dict):
        return
    doi = doi_of(v)
    if doi is None:
        return
    attrs = v.get("attributes")
    creators = attrs.get("creators") if isinstance(attrs, dict) else None
    if not isinstance(creators, list):
        return
    for ai, c in enumerate(creators):
        if not isinstance(c, dict) or not isinstance(c.get("name"), str):
            continue
        affs = c.get("affiliation")
        if not isinstance(affs, list):
            continue
        for fi, a in enumerate(affs):
            yield doi, ai, c["name"], fi, a


def affiliation_name(a):
    if isinstance(a, str):
        return a
    if isinstance(a, dict) and isinstance(a.get("name"), str):
        return a["name"]
    return None


def existing_id(a):
    if not isinstance(a, dict):
        return None
    scheme = a.get("affiliationIdentifierScheme")
    if not isinstance(scheme, str) or scheme.encode().lower() != b"ror":
        return None
    ident = a.get("affiliationIdentifier")
    return ident if isinstance(ident, str) else None


def relationships(text):
    for doi, ai, name, fi, a in elements(text):
        aff = affiliation_name(a)
        if aff is None or aff == "":
            continue
        yield (doi, ai, name, fi, aff, fp(aff), existing_id(a))


def shape(a):
    if isinstance(a, str):
        return "string"
    if isinstance(a, dict):
        return "object_named" if isinstance(a.get("name"), str) else "object_other"
    if a is None:
        return "null"
    if isinstance(a, bool) or isinstance(a, list):
        return "other"
    return "number"


# ------------------------------------------------------------------ whole-query oracles

import collections
import math
import urllib.parse

import pyarrow.parquet as pq

from affil.functions.http import REASON_PHRASES  # status texts are data, not logic


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def rel_rows(lines):
    out = []
    for line in lines:
        for r in relationships(line["value"]):
            out.append(dict(zip(["doi", "author_idx", "author_name", "affiliation_idx",
                                 "affiliation", "affiliation_hash", "existing_ror_id"], r),
                            file_path=line["file_path"], line_no=line["line_no"],
                            client_id=line["client_id"], landed_at=line["landed_at"]))
    return out


def display_names(reg):
    latest = {}
    for r in reg:
        cur = latest.get(r["org_id"])
        if cur is None or r["dump_seq"] > cur["dump_seq"]:
            latest[r["org_id"]] = r
    out = {}
    for oid, r in latest.items():
        names = r["names"]
        if not names:
            continue
        disp = [n for n in names if n["types"] and "ror_display" in n["types"]]
        out[oid] = (disp[0] if disp else names[0])["value"]
    return out


def latest_match(matched):
    best = {}
    for m in matched:
        if m["affiliation"] is None or m["ror_id"] is None:
            continue
        k = (m["run_id"], m["line_no"])
        cur = best.get(m["affiliation"])
        if cur is None or k > cur[0]:
            best[m["affiliation"]] = (k, m["ror_id"], m["run_id"])
    return {a: (v[1], v[2]) for a, v in best.items()}


def existing_aggregated(rel, names):
    labels = {}
    for r in rel:
        h = r["affiliation_hash"]
        if h not in labels or r["affiliation"].encode() < labels[h].encode():
            labels[h] = r["affiliation"]
    counts = collections.Counter((r["affiliation_hash"], r["existing_ror_id"]) for r in rel
                                 if r["existing_ror_id"] is not None)
    return [(labels[h], h, e, names.get(e, "Unknown"), c) for (h, e), c in counts.items()]


def user_disagreements(agg):
    by = collections.defaultdict(list)
    for a in agg:
        by[a[1]].append(a)
    out = []
    for h, rows in by.items():
        if len(rows) >= 2:
            ids = sorted([(r[2], r[3], r[4]) for r in rows], key=lambda t: t[0].encode())
            out.append(("user", rows[0][0], h, ids))
    return out


def match_disagreements(agg, m, names):
    by_hash = collections.defaultdict(list)
    for aff, (ror, _run) in m.items():
        by_hash[fp(aff)].append(ror)
    out = []
    for label, h, e, en, c in agg:
        for ror in by_hash.get(h, []):
            if ror != e:
                out.append(("match", label, h, e, en, c, ror, names.get(ror, "Unknown")))
    return out


def decode_body(body):
    try:
        v = strict_json(body) if body is not None else None
    except Exception:
        return False, None
    if not isinstance(v, dict) or not isinstance(v.get("items"), list):
        return False, None
    for it in v["items"]:
        if not isinstance(it, dict):
            return False, None
        c = it.get("chosen")
        if c is not None and not isinstance(c, bool):
            return False, None
        o = it.get("organization")
        if o is not None and not (isinstance(o, dict) and isinstance(o.get("id"), str)):
            return False, None
    for it in v["items"]:
        if it.get("chosen") is True:
            o = it.get("organization")
            return True, (o["id"] if o is not None else None)
    return True, None


def attempt_outcomes(attempts, transport_text, decode_text):
    uniq = {a["attempt_id"]: a for a in attempts}
    groups = collections.defaultdict(list)
    for a in uniq.values():
        groups[(a["run_id"], a["affiliation"], a["kind"])].append(a)
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda a: a["attempt_id"])
        term = next((a for a in rows if (a["status"] is not None and a["status"] != 429)
                     or (a["status"] is None and a["attempt"] == 2)), None)
        has2 = any(a["attempt"] == 2 for a in rows)
        wait = 0
        for a in rows:
            if a["status"] == 429:
                wait += a["retry_after"] if a["retry_after"] is not None else 2 ** a["attempt"]
            elif a["status"] is None and a["attempt"] < 2:
                wait += 2 ** a["attempt"]
        outcome = ror = err = None
        if term is not None:
            s = term["status"]
            if s is None:
                outcome, err = "err", transport_text
            elif 200 <= s <= 299:
                ok, chosen = decode_body(term["body"])
                if not ok:
                    outcome, err = "err", decode_text
                elif chosen is not None:
                    outcome, ror = "match", chosen
                else:
                    outcome = "none"
            else:
                outcome, err = "err", f"HTTP {s} {REASON_PHRASES.get(s, '<unknown status code>')}"
        elif has2:
            outcome, err = "err", "Max retries exceeded"
        out[key] = (len(rows), outcome, ror, err, wait)
    return out


def cascade(outcomes, fallback):
    runs = collections.defaultdict(dict)
    for (run, aff, kind), v in outcomes.items():
        runs[aff].setdefault(run, {})[kind] = v
    out = {}
    for aff, by_run in runs.items():
        single_runs = [r for r, k in by_run.items() if "q_single" in k]
        run = max(single_runs) if single_runs else None
        reqs = by_run.get(run, {}) if run is not None else {}

        def get(kind):
            v = reqs.get(kind)
            return None if v is None or v[1] is None else v

        n = 1
        qs = get("q_single")
        if qs is None:
            out[aff] = (run, "open", None, None, n)
            continue
        a = qs
        if qs[1] == "err" and "500" in (qs[3] or ""):
            n += 1
            a = get("u_single")
            if a is None:
                out[aff] = (run, "open", None, None, n)
                continue
        if a[1] == "match":
            out[aff] = (run, "matched", a[2], None, n)
            continue
        if not fallback:
            out[aff] = (run, "failed", None, a[3] if a[1] == "err" else "No match found", n)
            continue
        n += 1
        qm = get("q_multi")
        if qm is None:
            out[aff] = (run, "open", None, None, n)
            continue
        final = qm
        if qm[1] == "err":
            n += 1
            final = get("u_multi")
            if final is None:
                out[aff] = (run, "open", None, None, n)
                continue
        if final[1] == "match":
            out[aff] = (run, "matched", final[2], None, n)
        elif final[1] == "none":
            out[aff] = (run, "failed", None, "No match found", n)
        else:
            out[aff] = (run, "failed", None, final[3], n)
    return out


def error_label(e):
    if e is None or e == "":
        return "unknown"
    return e[:100] + "..." if len(e) > 100 else e


def ranked(counter_items, k, key):
    top = sorted(counter_items, key=key)[:k]
    return [(i + 1, *t) for i, t in enumerate(top)]


def url_quote(s):
    return urllib.parse.quote(s, safe="")


def isclose(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))
