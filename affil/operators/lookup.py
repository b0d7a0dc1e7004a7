"""Lookup stage as set operations over the attempt log of the matching service.

Every HTTP attempt is a row (run_id, affiliation, kind, attempt, status,
retry_after, body).  A request is (run_id, affiliation, kind); its attempts
are reduced to one outcome with the retry rules, and the outcomes of the four
request kinds of one run are combined by the resolution cascade.

Retry rules: a 2xx or any other non-429 status ends the request, so does a
transport error (no status) at the third attempt; the first such attempt in
log order decides.  2xx: the body gives 'match' (a chosen organisation),
'none', or 'err' when it cannot be decoded.  Other statuses give 'err' with
'HTTP <code> <reason>'.  Three rate-limited attempts give 'err' 'Max retries
exceeded'; anything else is unfinished (null outcome).  Waiting time: the
Retry-After seconds of a 429 (2^attempt when missing) plus 2^attempt after a
transport error at attempts 0 and 1.

Cascade: a = u_single when q_single failed with '500' in its error text,
else q_single (502/503 therefore never try u_single).  A match in a is the
answer.  Single mode: a's error, or 'No match found'.  Fallback mode: the
quoted multi search; if it errs, the unquoted multi search as it is.  A
needed request that is absent or unfinished leaves the string open.

Skew: one affiliation string can own a large share of the log (popular
strings are requested again and again).  Response bodies are decoded where they
are read and never shuffled; the narrow rows of one string are spread by run and
kind, and only its per-request rows (bounded by runs times kinds) are then
clustered by affiliation for the cascade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affil.functions import http

OUTCOME_COLUMNS = ["run_id", "affiliation", "kind", "attempts", "outcome", "ror_id",
                   "error", "wait_seconds"]


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """Drop logged copies: rows with one attempt_id are copies of one attempt."""
    return attempts.dropDuplicates(["attempt_id"])


def attempt_outcomes(attempts: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per request with attempts, outcome, ror_id, error and wait_seconds.

    ``attempt_id`` orders attempts in log order.  ``dedupe=False`` is for logs
    without logged copies (a live run's own log).
    """
    status, attempt = F.col("status"), F.col("attempt")
    terminal = (status.isNotNull() & (status != 429)) | (status.isNull() & (attempt == 2))
    backoff = F.pow(F.lit(2), attempt).cast("bigint")
    wait = (F.when(status == 429, F.coalesce(F.col("retry_after").cast("bigint"), backoff))
            .when(status.isNull() & (attempt < 2), backoff)
            .otherwise(F.lit(0)))
    key = ["run_id", "affiliation", "kind"]
    # Bodies are decoded where they are read.  One exchange by request then serves both groupings: the
    # one that drops copies and the one that picks the deciding attempt.
    read = http.with_decoded_body(attempts.select(*key, "attempt_id", "attempt", "status", "retry_after", F.when(
        status.between(200, 299), F.col("body")).alias("_body")), "_body", "_decoded", "_chosen").drop("_body").repartition(*key)
    if dedupe:
        read = read.dropDuplicates([*key, "attempt_id"])
    per_request = read.groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(attempt == 2).alias("_reached_last"),
        F.sum(wait).cast("bigint").alias("wait_seconds"),
        F.min_by(F.struct("status", "_decoded", "_chosen"), F.when(terminal, F.col("attempt_id"))).alias("_t"))
    t = F.col("_t")
    success, decoded = t["status"].between(200, 299), F.coalesce(t["_decoded"], F.lit(False))
    decided = t.isNotNull()
    outcome = (F.when(decided & success & decoded & t["_chosen"].isNotNull(), "match")
               .when(decided & success & decoded, "none")
               .when(decided, "err")
               .when(F.col("_reached_last"), "err"))
    error = (F.when(decided & success & ~decoded, http.DECODE_ERROR)
             .when(decided & t["status"].isNull(), http.TRANSPORT_ERROR)
             .when(decided & ~success, http.status_error(t["status"]))
             .when(~decided & F.col("_reached_last"), http.MAX_RETRIES))
    return per_request.select(
        "run_id", "affiliation", "kind", "attempts", outcome.alias("outcome"),
        F.when(outcome == "match", t["_chosen"]).alias("ror_id"),
        error.alias("error"), "wait_seconds")


def chosen_organisations(attempts: DataFrame) -> DataFrame:
    """(attempt_id, decoded, ror_id) for every distinct successful attempt.

    Bodies are decoded where they are read and copies dropped on the decoded
    columns, so the shuffle carries ids, not response bodies (a logged copy
    is decoded twice; copies are rare).
    """
    ok = attempts.where(F.col("status").between(200, 299))
    decoded = http.with_decoded_body(ok.select("attempt_id", "body"), "body").select(
        "attempt_id", "decoded", "ror_id")
    return unique_attempts(decoded)


def _request(kind: str) -> Column:
    r = F.struct("outcome", "ror_id", "error")
    return F.first(F.when(F.col("kind") == kind, r), ignorenulls=True).alias(kind)


def cascade_inputs(outcomes: DataFrame) -> DataFrame:
    """Per affiliation with any request: the run used (latest run with a q_single
    request, null when there is none) and the four request outcomes of that run
    (null struct when absent).  Both groupings share one partitioning by
    affiliation."""
    per_run = (outcomes.repartition("affiliation").groupBy("affiliation", "run_id")
               .agg(*[_request(k) for k in http.KINDS],
                    F.max(F.col("kind") == "q_single").alias("_has_single")))
    picked = (per_run.groupBy("affiliation")
              .agg(F.max_by(F.struct("run_id", *http.KINDS),
                            F.when(F.col("_has_single"), F.col("run_id"))).alias("_p")))
    return picked.select("affiliation", F.col("_p.run_id").alias("run_id"),
                         *[F.col(f"_p.{k}").alias(k) for k in http.KINDS])


def _open(r: Column) -> Column:
    return r.isNull() | r["outcome"].isNull()


def _is(r: Column, outcome: str) -> Column:
    return F.coalesce(r["outcome"] == outcome, F.lit(False))


def cascade(fallback: bool) -> tuple[Column, Column, Column]:
    """(status, ror_id, error) columns over the output of ``cascade_inputs``."""
    qs, us, qm, um = (F.col(k) for k in http.KINDS)
    retry_unquoted = _is(qs, "err") & F.coalesce(qs["error"].contains("500"), F.lit(False))
    a = F.when(retry_unquoted, us).otherwise(qs)
    a_open = _open(qs) | (retry_unquoted & _open(us))
    if not fallback:
        status = (F.when(a_open, "open").when(_is(a, "match"), "matched").otherwise("failed"))
        ror_id = F.when(~a_open & _is(a, "match"), a["ror_id"])
        error = F.when(~a_open & _is(a, "err"), a["error"]).when(
            ~a_open & _is(a, "none"), http.NO_MATCH)
        return status, ror_id, error
    to_multi = ~a_open & ~_is(a, "match")
    to_unquoted = to_multi & ~_open(qm) & _is(qm, "err")
    is_open = a_open | (to_multi & _open(qm)) | (to_unquoted & _open(um))
    final = (F.when(~to_multi, a).when(~to_unquoted, qm).otherwise(um))
    status = F.when(is_open, "open").when(_is(final, "match"), "matched").otherwise("failed")
    ror_id = F.when(~is_open & _is(final, "match"), final["ror_id"])
    error = (F.when(~is_open & _is(final, "err"), final["error"])
             .when(~is_open & _is(final, "none"), http.NO_MATCH))
    return status, ror_id, error


def resolve(outcomes: DataFrame, fallback: bool) -> DataFrame:
    """(affiliation, run_id, status, ror_id, error) for every affiliation."""
    status, ror_id, error = cascade(fallback)
    return cascade_inputs(outcomes).select(
        "affiliation", "run_id", status.alias("status"), ror_id.alias("ror_id"),
        error.alias("error"))


def rounds(outcomes: DataFrame) -> DataFrame:
    """Requests the fallback cascade needed per affiliation (absent ones included), and
    whether it is decided."""
    qs, us, qm = F.col("q_single"), F.col("u_single"), F.col("q_multi")
    retry_unquoted = _is(qs, "err") & F.coalesce(qs["error"].contains("500"), F.lit(False))
    a = F.when(retry_unquoted, us).otherwise(qs)
    a_open = _open(qs) | (retry_unquoted & _open(us))
    single_rounds = F.when(~_open(qs) & retry_unquoted, 2).otherwise(1)
    to_multi = ~a_open & ~_is(a, "match")
    to_unquoted = to_multi & ~_open(qm) & _is(qm, "err")
    requests = single_rounds + F.when(to_multi, 1).otherwise(0) + F.when(to_unquoted, 1).otherwise(0)
    status, _, _ = cascade(True)
    return cascade_inputs(outcomes).select(
        "affiliation", "run_id", requests.cast("int").alias("requests"),
        (status != "open").alias("decided"))


def next_request(fallback: bool) -> Column:
    """Kind of the next request the cascade needs (null when decided or waiting
    on an unfinished request), over the output of ``cascade_inputs``; a string
    with no request at all needs q_single."""
    qs, us, qm, um = (F.col(k) for k in http.KINDS)
    retry_unquoted = _is(qs, "err") & F.coalesce(qs["error"].contains("500"), F.lit(False))
    a = F.when(retry_unquoted, us).otherwise(qs)
    nxt = (F.when(qs.isNull(), "q_single")
           .when(retry_unquoted & us.isNull(), "u_single"))
    if fallback:
        nxt = (nxt.when(~_open(a) & ~_is(a, "match") & qm.isNull(), "q_multi")
               .when(_is(qm, "err") & um.isNull(), "u_multi"))
    return nxt
