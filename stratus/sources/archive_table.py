"""The weather archive as a table: one row per request, its readings typed, its failure beside them.

``WeatherArchive`` makes the service a Spark data source::

    spark.dataSource.register(WeatherArchive)
    answers = spark.read.format("weather_archive").options(**request_options(requests, url=...)).load()
    archive_readings(answers, first_day, last_day)

Requests are sent when the rows are read, each once, unless Spark repeats a task. Nothing is landed or stored.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stratus.config import DOCUMENT_MEASURES, LANDING_SUFFIX
from stratus.functions import parse_document_time
from stratus.operators.documents import with_validation
from stratus.schemas import RESPONSE_SCHEMA
from stratus.sources.archive import FileArchive, HttpArchive, PerRequestArchive

REQUEST = ["city_code", "start_date", "end_date"]


def overlapping(requests: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The requests that hold any day from ``first_day`` to ``last_day``."""
    return requests.where((F.col("start_date") <= F.lit(last_day)) & (F.col("end_date") >= F.lit(first_day)))


def recorded_answers(answers: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The latest recorded answer to each distinct request that the days need."""
    needed = overlapping(answers, first_day, last_day)
    # Found without the payloads, which then stay where they are.
    latest = needed.groupBy(*REQUEST).agg(F.max(F.struct("run_id", "response_id")).alias("_l"))
    return needed.join(latest.select(F.col("_l.response_id").alias("response_id")), "response_id", "left_semi")


def archive_readings(answers: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each answer's status and either its ``failure`` or its ``readings`` from ``first_day`` to ``last_day``, in document order.

    A valid document without an hour on these days has an empty array; a failure has NULL.
    """
    checked = with_validation(answers)
    hours = F.filter(
        F.arrays_zip(*[F.col(f"_doc.hourly.{f}").alias(f) for f in ["time", *DOCUMENT_MEASURES]]),
        lambda h: F.left(h["time"], F.lit(10)).between(str(first_day), str(last_day)),
    )
    typed = F.transform(hours, lambda h: F.struct(
        parse_document_time(h["time"]).alias("timestamp"), *[h[source].alias(name) for source, name in DOCUMENT_MEASURES.items()]
    ))
    return checked.select(*REQUEST, "status", F.col("reason").alias("failure"), F.when(F.col("reason").isNull(), typed).alias("readings"))


def request_options(requests: DataFrame, **source: str) -> dict[str, str]:
    """Options that have ``WeatherArchive`` send ``requests``: one short line each, held by the driver.

    ``source`` is the ``url`` of the service or a ``folder`` of kept documents that every task can open, and ``partitions``, how
    many requests may be under way at once (8 if not given).
    """
    return {"requests": "\n".join(r[0] for r in requests.distinct().select(F.to_json(F.struct("*"))).collect()), **source}


class RequestGroup(InputPartition):
    def __init__(self, requests: list[dict]):
        self.requests = requests


class WeatherArchive(DataSource):
    """Data source ``weather_archive``: an answer row for each request, whatever became of it."""

    @classmethod
    def name(cls) -> str:
        return "weather_archive"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(dict(self.options))


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.requests = [json.loads(line) for line in options.get("requests", "").splitlines()]
        self.groups = int(options.get("partitions", 8))
        if not ("url" in options or "folder" in options):
            raise ValueError("name the url of the archive or a folder of kept documents")
        self.transport: PerRequestArchive = HttpArchive(options["url"]) if "url" in options else FileArchive(options["folder"])

    def partitions(self) -> list[RequestGroup]:
        return [RequestGroup(group) for i in range(self.groups) if (group := self.requests[i :: self.groups])] or [RequestGroup([])]

    def read(self, partition: RequestGroup) -> Iterator[tuple]:
        for number, request in enumerate(partition.requests):
            try:
                status, payload, error = self.transport.answer(request)
            except Exception as exc:  # whatever stops one request is its answer, and the others go on
                status, payload, error = None, None, f"{type(exc).__name__}: {exc}"
            city, first, last = (request[c] for c in REQUEST)
            yield (number, 0, city, city + LANDING_SUFFIX, dt.date.fromisoformat(first), dt.date.fromisoformat(last), status, error, payload,
                   dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
