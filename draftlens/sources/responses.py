"""Fetched API responses, one row per request attempt.

``api_responses`` holds the ladder, summoner and match-id stages;
``match_responses`` holds match payloads (stage ``match``). A body is either a
payload or an error object ``{"status": {"message", "status_code"}}``.

A row *fails* when its body is not JSON, is an object with a top-level
``status``, or, for the ``match_ids`` stage, is any object where an array of
ids was expected. Bodies are parsed once into ``VARIANT``; the checks below
read that value without a schema, since a body's shape depends on its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.json import has_top_level, is_object, json_int, with_parsed_json

RESPONSE_COLUMNS = ["stage", "request_key", "attempt", "fetched_at", "body"]


def all_responses(api: DataFrame, matches: DataFrame) -> DataFrame:
    """Both response tables as one, match payloads tagged with stage ``match``."""
    return api.select(*RESPONSE_COLUMNS).unionByName(
        matches.select(F.lit("match").alias("stage"), "request_key", "attempt", "fetched_at", "body")
    )


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed body), ``ok`` and ``status_code`` (failures only)."""
    parsed = with_parsed_json(responses, "body")
    obj = is_object(F.col("v"))
    failed = (
        F.col("v").isNull()
        | (obj & has_top_level(F.col("v"), "status"))
        | ((F.col("stage") == "match_ids") & obj)
    )
    return parsed.withColumn("ok", ~failed).withColumn(
        "status_code", F.when(failed, json_int(F.col("v"), "$.status.status_code", "int"))
    )


def split_error_responses(responses: DataFrame) -> DataFrame:
    """Rows per ``(stage, status_code)``; successes and code-less failures share the NULL code."""
    return classify(responses).groupBy("stage", "status_code").agg(F.count(F.lit(1)).alias("rows"))


def retry_backlog(responses: DataFrame) -> DataFrame:
    """Requests that never succeeded: attempts, the latest error's code and time.

    One grouped aggregate: the latest row is found with ``max_by`` over
    ``(attempt, fetched_at)``, which merges partially per task.
    """
    c = classify(responses)
    per_key = c.groupBy("stage", "request_key").agg(
        F.count_if("ok").alias("_ok"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status_code", F.struct("attempt", "fetched_at")).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_key.where(F.col("_ok") == 0).select(
        "stage", "request_key", "attempts", "last_status", "last_fetched_at"
    )
