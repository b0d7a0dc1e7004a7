"""Live requests to the organisation matching service.

``fetch_attempts`` sends each request (with the retry policy) from inside
Spark tasks and returns one row per HTTP attempt, in the same shape as the
stored attempt log, so live results go through exactly the same outcome and
cascade operators as logged ones.  ``fetch(request, attempt)`` is the transport:
it returns (status, retry_after_seconds, body) or raises on a transport error.
``http_get`` is the usual one.  Requests are dealt to so many tasks of ``threads``
threads that no more than ``concurrency`` are open at once.

Retry policy per request, at most three attempts: a 2xx or any status other
than 429 ends it; 429 waits Retry-After seconds (2^attempt when absent) and
tries again; a transport error waits 2^attempt seconds and tries again,
and ends the request at the third attempt.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from queue import Empty, SimpleQueue
from typing import Callable, Iterator, Optional

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

MAX_ATTEMPTS = 3

ATTEMPT_ROW = StructType([
    StructField("run_id", IntegerType()),
    StructField("affiliation", StringType()),
    StructField("kind", StringType()),
    StructField("attempt", IntegerType()),
    StructField("status", IntegerType()),
    StructField("retry_after", IntegerType()),
    StructField("body", StringType()),
])

Fetch = Callable[[object, int], tuple]


def http_get(timeout: float = 30.0, opener: Callable = urllib.request.urlopen) -> Fetch:
    """A transport that gets ``request.url`` and gives up after ``timeout`` seconds without an answer."""
    def fetch(request, attempt):
        try:
            with opener(request.url, timeout=timeout) as answer:
                return answer.status, None, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            wait = (error.headers or {}).get("Retry-After", "")
            # The header may also hold a date; the usual waiting time is used then.
            return error.code, int(wait) if wait.isascii() and wait.isdigit() else None, None
    return fetch


def send_with_retries(request, fetch: Fetch, sleep: Callable[[float], None]) -> list[tuple]:
    """All attempts of one request as (attempt, status, retry_after, body)."""
    out = []
    for attempt in range(MAX_ATTEMPTS):
        try:
            status, retry_after, body = fetch(request, attempt)
        except Exception:
            out.append((attempt, None, None, None))
            if attempt < MAX_ATTEMPTS - 1:
                sleep(2 ** attempt)
                continue
            break
        out.append((attempt, status, retry_after, body))
        if status == 429:
            sleep(retry_after if retry_after is not None else 2 ** attempt)
            continue
        break
    return out


# Requests that wait in a task for a free thread or for their answers to be passed on, at most.
WAITING_ROWS = 1000


def _sender(fetch: Fetch, threads: int, sleep: Callable[[float], None]):
    """Sends the requests of one task, ``threads`` at a time: as soon as one is answered, its thread sends the next."""
    def frame(answered: list) -> pd.DataFrame:
        rows = [(r.run_id, r.affiliation, r.kind, *attempt) for r, attempts in answered for attempt in attempts]
        return pd.DataFrame(rows, columns=[f.name for f in ATTEMPT_ROW.fields]).astype(
            {"status": "Int32", "retry_after": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, answers = SimpleQueue(), SimpleQueue()

        def send() -> None:
            for request in iter(waiting.get, None):
                try:
                    answers.put((request, send_with_retries(request, fetch, sleep)))
                except BaseException as error:
                    answers.put(error)

        def next_answer() -> tuple:
            answer = answers.get()
            if isinstance(answer, BaseException):
                raise answer
            return answer

        answered, sent = [], 0
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for _ in range(threads):
                pool.submit(send)
            try:
                for batch in batches:
                    for request in batch.itertuples(index=False):
                        if sent == WAITING_ROWS:
                            answered.append(next_answer())
                            sent -= 1
                        waiting.put(request)
                        sent += 1
                        if len(answered) >= WAITING_ROWS:
                            yield frame(answered)
                            answered.clear()
                answered += [next_answer() for _ in range(sent)]
            finally:
                # After a failure, requests that no thread has taken yet are not sent.
                while not waiting.empty():
                    try:
                        waiting.get_nowait()
                    except Empty:
                        break
                for _ in range(threads):
                    waiting.put(None)
        yield frame(answered)
    return run


def fetch_attempts(requests: DataFrame, fetch: Fetch, concurrency: int = 50, threads: int = 10,
                   sleep: Optional[Callable[[float], None]] = None) -> DataFrame:
    """Send every request of (run_id, affiliation, kind, url, ...); one row per attempt.

    The result must be written once and read back before any second use:
    Spark may run a task again, which would send its requests again.
    """
    threads = max(1, min(threads, concurrency))
    return requests.repartition(concurrency // threads, "affiliation").mapInPandas(
        _sender(fetch, threads, sleep or time.sleep), ATTEMPT_ROW)
