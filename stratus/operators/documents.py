"""Validation and flattening of archive documents.

A document is parsed twice: once strictly, into a variant that tells text that is not JSON, absent
fields, unequal arrays and bad times apart, and once with the measures as numbers, which
gives the rows. Neither leaves the JVM. A document that fails any check is rejected whole with the
first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.config import DOCUMENT_MEASURES
from stratus.functions import city_code_from_file, is_document_time, is_landing_file, parse_document_time
from stratus.schemas import DOCUMENT_TYPED_DDL, HOURLY_FIELDS

# Rejection reasons, in the order the checks run.
REASONS = ["not_ok_status", "not_json", "missing_field", "unequal_length", "bad_time", "bad_measure"]

_NUMBERS_ONLY = {"allowNonNumericNumbers": "false"}
_END = "end of document"


def _strict(payload: Column) -> Column:
    """The payload as field ``document`` of a variant, NULL unless it is JSON by the letter.

    The parser stops after the first value, so a field after the payload tells whether all of it was read.
    """
    return F.try_parse_json(F.concat(F.lit('{"document":'), payload, F.lit(f',"{_END}":true}}')))


def _field(parsed: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(parsed, f"$.document{path}", kind)


def _keys(parsed: Column) -> Column:
    """How many fields the one object in a strictly parsed payload has; NULL if it is anything else."""
    whole = F.try_variant_get(parsed, "$", "map<string,variant>")
    return F.transform(F.array(whole), lambda m: F.when(
        (F.size(m) == 2) & m[_END].isNotNull(), F.size(F.try_variant_get(m["document"], "$", "map<string,variant>"))
    ))[0]


def is_json_object_with_keys(payload: str | Column) -> Column:
    """True when the text is exactly one JSON object, none of its fields named twice, holding at least one."""
    return F.coalesce(_keys(_strict(F.col(payload) if isinstance(payload, str) else payload)) > 0, F.lit(False))


def is_ok_answer(status: str = "status", payload: str = "payload") -> Column:
    """An answer worth landing: HTTP 200 and a non-empty JSON object."""
    return F.coalesce(F.col(status) == 200, F.lit(False)) & is_json_object_with_keys(payload)


def parse_documents(responses: DataFrame, payload: str = "payload") -> DataFrame:
    """Add what the strict parse of each payload tells, as ``_found``, and its typed parse as ``_doc``."""
    strict = responses.withColumn("_strict", _strict(F.col(payload))).withColumn(
        "_doc", F.from_json(F.col(payload), DOCUMENT_TYPED_DDL, _NUMBERS_ONLY)
    )
    parsed = F.col("_strict")
    found = F.struct(
        _keys(parsed).alias("keys"),
        _field(parsed, ".hourly.time", "array<string>").alias("time"),
        F.array(*[F.size(_field(parsed, f".hourly.{f}", "array<variant>")) for f in HOURLY_FIELDS]).alias("sizes"),
    )
    return strict.withColumn("_found", found).drop("_strict")


def _reason(status: str) -> Column:
    found, typed = F.col("_found"), F.col("_doc")
    sizes = found.getField("sizes")
    missing = typed.getField("latitude").isNull() | typed.getField("longitude").isNull() | F.exists(sizes, lambda n: n.isNull())
    bad_measure = F.lit(False)
    for field in HOURLY_FIELDS[1:]:
        bad_measure = bad_measure | F.col("_doc.hourly").getField(field).isNull()
    return (
        F.when(~F.coalesce(F.col(status) == 200, F.lit(False)), F.lit("not_ok_status"))
        .when(found.getField("keys").isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(F.array_min(sizes) != F.array_max(sizes), F.lit("unequal_length"))
        .when(~F.coalesce(F.forall(found.getField("time"), is_document_time), F.lit(False)), F.lit("bad_time"))
        .when(bad_measure, F.lit("bad_measure"))
    )


def with_validation(responses: DataFrame, status: str = "status", payload: str = "payload") -> DataFrame:
    """Parse each answer and add ``reason``: NULL for a valid document, else the first failing
    check of :data:`REASONS`. The parses stay on the frame for :func:`flatten_documents`."""
    parsed = parse_documents(responses, payload)
    # The reason is produced by a one-element generator: filters on it are not pushed below
    # it, so the parses are computed once per row instead of once per reference.
    return parsed.select("*", F.explode(F.array(_reason(status))).alias("reason"))


def validate_documents(responses: DataFrame) -> DataFrame:
    """Every answer that cannot become hourly rows, with the reason it is rejected."""
    checked = with_validation(responses)
    return checked.where(F.col("reason").isNotNull()).select("response_id", "run_id", "city_code", "reason")


def flatten_documents(valid: DataFrame, city_code: Column, carry: list[str]) -> DataFrame:
    """One row per array position of each valid document: the five arrays zipped by position,
    the document's coordinates repeated on each row, and ``pos`` the 0-based position.

    ``valid`` must come from :func:`with_validation` with ``reason`` NULL; ``carry`` names
    columns of the answer to keep on each row (such as ``response_id`` and ``run_id``).
    """
    hourly = F.col("_doc.hourly")
    arrays = valid.select(
        city_code.alias("city_code"),
        F.col("_doc.latitude").alias("latitude"),
        F.col("_doc.longitude").alias("longitude"),
        *[F.col(c) for c in carry],
        hourly.getField("time").alias("time"),
        *[hourly.getField(src).alias(dst) for src, dst in DOCUMENT_MEASURES.items()],
    )
    zipped = arrays.select(
        "city_code", "latitude", "longitude", *carry,
        F.posexplode(F.arrays_zip("time", *DOCUMENT_MEASURES.values())).alias("pos", "_r"),
    )
    return zipped.select(
        "city_code",
        parse_document_time(F.col("_r.time")).alias("timestamp"),
        "latitude",
        "longitude",
        *[F.col(f"_r.{m}").alias(m) for m in DOCUMENT_MEASURES.values()],
        *carry,
        F.col("pos").cast("int").alias("pos"),
    )


def documents_within(responses: DataFrame, ranges: DataFrame) -> DataFrame:
    """The answers that may hold an hour of their city's days, ``_from`` to ``_to`` in ``ranges``.

    Only the times are read, which takes much less than validation. Every valid document with such an hour is kept; those kept are not validated.
    """
    times = F.from_json("payload", "hourly struct<time array<string>>", _NUMBERS_ONLY).getField("hourly").getField("time")
    dated = responses.withColumn("_times", times)
    days = ranges.select(F.col("city_code").alias("_city"), F.col("_from").cast("string").alias("_first"), F.col("_to").cast("string").alias("_last"))
    overlap = (F.array_max("_times") >= F.col("_first")) & (F.left(F.array_min("_times"), F.lit(10)) <= F.col("_last"))
    # One row for each city is sent to the tasks, so that payloads are not shuffled.
    return dated.join(F.broadcast(days), (F.col("city_code") == F.col("_city")) & overlap, "left_semi").drop("_times")


def landed_documents(responses: DataFrame) -> DataFrame:
    """The answers that reach the landing layer: HTTP 200 under a ``*_raw.json`` name."""
    return responses.where(F.coalesce(F.col("status") == 200, F.lit(False)) & is_landing_file("file_name"))


def rows_from_landing(responses: DataFrame, city_from: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """Validate landed answers and flatten the valid ones.

    Returns ``(rows, rejected)``: hourly rows with ``response_id``, ``run_id`` and ``pos``,
    and the rejected answers with their reason. ``city_from`` is ``file_name`` (the code is
    derived from the landing name) or ``city_code`` (the requested city).
    """
    checked = with_validation(responses)
    code = city_code_from_file("file_name") if city_from == "file_name" else F.col("city_code")
    rows = flatten_documents(checked.where(F.col("reason").isNull()), code, ["response_id", "run_id"])
    rejected = checked.where(F.col("reason").isNotNull()).drop("_doc", "_found")
    return rows, rejected
