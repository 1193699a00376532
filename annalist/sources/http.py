"""Live fetching: requests spread over executors, responses recorded once.

Each partition of the request table fetches its requests with an injected
transport, retrying a failed attempt up to three times with waits of 1 s and
2 s, and emits one row per attempt.  The output has the shape of the recorded
response tables (``json_pages`` and ``sdmx_docs``), is written once to the
landing zone and read back, so later actions never fetch again and the replay
operators of :mod:`annalist.sources.transport` compute the outcome.  The number
of partitions caps concurrent requests against the API.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.schemas import JSON_PAGES, SDMX_DOCS
from annalist.operators.sizing import sequential_ids
from annalist.session import run_folder
from annalist.sources.transport import MAX_ATTEMPTS, RETRY_WAITS

# A transport takes a URL and returns (HTTP status, body); status is None when
# no response arrived.
Transport = Callable[[str], tuple]

# Characters of responses held before they are handed on.
FLUSH_CHARS = 8_000_000


def urllib_transport(timeout: float = 30.0) -> Transport:
    """A transport over the standard library's HTTP client."""
    def fetch(url: str):
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError):
            return None, None
    return fetch


def _page_url(url: str, page: int) -> str:
    return re.sub(r"([?&]page=)\d+", rf"\g<1>{page}", url)


def _json_array(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def _pages_of(doc) -> int:
    try:
        return int(float(doc[0].get("pages") or 0)) if isinstance(doc[0], dict) else 0
    except (TypeError, ValueError):
        return 0


def _fetch_pages(transport: Transport, sleep, waits, max_attempts):
    def frame(rows):
        return pd.DataFrame(rows, columns=[f.name for f in JSON_PAGES.fields]).astype(
            {"page_id": "int64", "request_seq": "int64", "page": "int32", "attempt": "int32",
             "http_status": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, held = [], 0
            for request_seq, url in zip(pdf["request_seq"], pdf["url"]):
                page = 1
                while True:
                    page_url, doc = _page_url(url, page), None
                    for attempt in range(1, max_attempts + 1):
                        status, body = transport(page_url)
                        rows.append((request_seq * 1_000_000 + page * 1000 + attempt, request_seq,
                                     page_url, page, attempt, status,
                                     datetime.now(timezone.utc), body))
                        held += len(body or "")
                        doc = _json_array(body) if status == 200 else None
                        if doc is not None:
                            break
                        if attempt < max_attempts:
                            sleep(waits[min(attempt, len(waits)) - 1])
                    if held >= FLUSH_CHARS:
                        yield frame(rows)
                        rows, held = [], 0
                    if doc is None or len(doc) < 2 or page >= _pages_of(doc):
                        break
                    page += 1
            yield frame(rows)
    return run


def fetch_json_pages(spark: SparkSession, requests: DataFrame, landing: str,
                     transport: Transport | None = None, partitions: int | None = None,
                     sleep=time.sleep, waits=RETRY_WAITS,
                     max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch every page of every request (``request_seq``, ``url`` of page 1).

    Returns the recorded attempts, shaped like ``json_pages``, read back from
    a new run folder below ``landing``.
    """
    transport = transport or urllib_transport()
    reqs = requests.select("request_seq", "url")
    if partitions:
        reqs = reqs.repartition(partitions)
    pages = reqs.mapInPandas(_fetch_pages(transport, sleep, waits, max_attempts), JSON_PAGES)
    folder = run_folder(landing)
    pages.write.parquet(folder)
    return spark.read.schema(JSON_PAGES).parquet(folder)


def _fetch_documents(transport: Transport, sleep, waits, max_attempts):
    def frame(rows):
        return pd.DataFrame(rows, columns=[f.name for f in SDMX_DOCS.fields]).astype(
            {"doc_id": "int64", "http_status": "int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, held = [], 0
            for seq, id_bank, url in zip(pdf["_seq"], pdf["id_bank"], pdf["url"]):
                for attempt in range(1, max_attempts + 1):
                    status, body = transport(url)
                    rows.append((seq * max_attempts + attempt, id_bank, url, datetime.now(timezone.utc),
                                 -1 if status is None else status, body))
                    held += len(body or "")
                    if status == 200:
                        break
                    if attempt < max_attempts:
                        sleep(waits[min(attempt, len(waits)) - 1])
                if held >= FLUSH_CHARS:
                    yield frame(rows)
                    rows, held = [], 0
            yield frame(rows)
    return run


def _last_document(spark: SparkSession, landing: str) -> int:
    """The highest document id stored below ``landing``; 0 before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0
    return spark.read.schema(SDMX_DOCS).parquet(landing).agg(F.max("doc_id")).first()[0] or 0


def fetch_documents(spark: SparkSession, requests: DataFrame, landing: str,
                    transport: Transport | None = None, partitions: int | None = None,
                    sleep=time.sleep, waits=RETRY_WAITS,
                    max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch one document per series request (``id_bank``, ``url``).

    Returns the recorded attempts, shaped like ``sdmx_docs`` (status -1 when no
    response arrived), read back from a new run folder below ``landing``.
    Document ids go on from the highest one stored there, so later documents have
    higher ids; runs into the same ``landing`` must follow each other.
    """
    transport = transport or urllib_transport()
    last = _last_document(spark, landing)
    reqs = (sequential_ids(requests.select("id_bank", "url"), ["id_bank", "url"], "_nth")
            .select("id_bank", "url", (F.col("_nth").cast("long") + F.lit(last // max_attempts)).alias("_seq"))
            .repartition(partitions or spark.sparkContext.defaultParallelism))
    docs = reqs.mapInPandas(_fetch_documents(transport, sleep, waits, max_attempts), SDMX_DOCS)
    folder = run_folder(landing)
    docs.write.parquet(folder)
    return spark.read.schema(SDMX_DOCS).parquet(folder)
