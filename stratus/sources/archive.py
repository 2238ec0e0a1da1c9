"""Fetching history from the weather archive, as a distributed job over a request table.

A transport answers requests. Two kinds exist:

* a table of recorded answers (:class:`RecordedArchive`): each request is answered by the
  recorded answers for its city, which makes fetching a join and replays past runs exactly;
* a per-request callable (:class:`HttpArchive` for the live service, :class:`FileArchive`
  for documents kept in a folder): requests are spread over ``partitions`` tasks and each
  task sends its requests one by one, without retry. The partition count is the number of
  requests in flight at once; a task retry repeats its requests.

Every answer becomes one row: status (NULL when no answer came), body and error text.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.config import LANDING_SUFFIX
from stratus.schemas import RESPONSE_SCHEMA

ANSWER_DDL = "status int, error string, payload string, fetched_at timestamp_ntz"


def request_columns(run_id: int) -> list[Column]:
    """The columns of an answer row that come from its request."""
    return [
        F.xxhash64(F.lit(run_id), "city_code", "start_date", "end_date").alias("response_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("city_code"),
        F.concat("city_code", F.lit(LANDING_SUFFIX)).alias("file_name"),
        F.col("start_date"),
        F.col("end_date"),
    ]


class RecordedArchive:
    """Answers recorded earlier (one row per answer, :data:`RESPONSE_SCHEMA`)."""

    def __init__(self, answers: DataFrame):
        self.answers = answers

    def fetch(self, requests: DataFrame, run_id: int) -> DataFrame:
        """The recorded answers of the requested cities, and a row without status for each
        request whose city has none."""
        columns = [F.col(f.name).cast(f.dataType) for f in RESPONSE_SCHEMA.fields]
        found = self.answers.join(requests, "city_code", "left_semi")
        missed = requests.join(self.answers, "city_code", "left_anti").select(
            *request_columns(run_id), F.lit(None).alias("status"), F.lit("no recorded answer").alias("error"),
            F.lit(None).alias("payload"), F.lit(None).alias("fetched_at"),
        )
        return found.select(*columns).unionByName(missed.select(*columns))


class PerRequestArchive:
    """A transport answering one request at a time inside a task. Subclasses implement
    :meth:`answer`, returning ``(status, body, error)`` for one request (a dict of the
    request columns); an exception counts as no answer, with its text as the error."""

    def answer(self, request: dict) -> tuple[int | None, str | None, str | None]:
        raise NotImplementedError

    def fetch(self, requests: DataFrame, run_id: int, partitions: int = 8) -> DataFrame:
        transport = self

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for req in batch.to_dict("records"):
                    try:
                        status, payload, error = transport.answer(req)
                    except Exception as exc:
                        status, payload, error = None, None, f"{type(exc).__name__}: {exc}"
                    out.append({"status": status, "error": error, "payload": payload,
                                "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))})
                answers = pd.DataFrame(out, columns=["status", "error", "payload", "fetched_at"])
                answers["status"] = answers["status"].astype("Int32")
                yield pd.concat([batch.reset_index(drop=True), answers], axis=1)

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields)
        answered = requests.repartition(partitions).mapInPandas(send, f"{fields}, {ANSWER_DDL}")
        return answered.select(*request_columns(run_id), "status", "error", "payload", "fetched_at")


class HttpArchive(PerRequestArchive):
    """The live archive service: one GET per request, ``timeout`` seconds, no retry."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def answer(self, request: dict) -> tuple[int | None, str | None, str | None]:
        query = urllib.parse.urlencode({
            "latitude": request["latitude"], "longitude": request["longitude"],
            "start_date": str(request["start_date"]), "end_date": str(request["end_date"]),
            "hourly": request["hourly"], "timezone": request["timezone"],
        })
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), str(exc)


class FileArchive(PerRequestArchive):
    """Documents kept as ``<folder>/<city_code>.json``; a request gets its city's document
    with the hourly arrays cut to the requested days. A city without a file is a 404."""

    def __init__(self, folder: str):
        self.folder = folder

    def answer(self, request: dict) -> tuple[int | None, str | None, str | None]:
        path = os.path.join(self.folder, f"{request['city_code']}.json")
        if not os.path.exists(path):
            return 404, None, "not found"
        with open(path, encoding="utf-8") as fh:
            doc = json.load(fh)
        start, end = str(request["start_date"]), str(request["end_date"])
        hourly = doc.get("hourly", {})
        keep = [i for i, t in enumerate(hourly.get("time", [])) if start <= str(t)[:10] <= end]
        doc["hourly"] = {k: [v[i] for i in keep] for k, v in hourly.items()}
        return 200, json.dumps(doc), None


def fetch_history(requests: DataFrame, transport, run_id: int, partitions: int = 8) -> DataFrame:
    """Send every request through ``transport``; one answer row per request (recorded
    answers: every recorded answer of the requested cities)."""
    if isinstance(transport, RecordedArchive):
        return transport.fetch(requests, run_id)
    return transport.fetch(requests, run_id, partitions)
