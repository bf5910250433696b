"""Read recorded responses from the remote services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, max_by, when

from meterloom.sources.documents import with_parsed_records

HTTP_OK = 200


def read_responses(service_responses: DataFrame, resource: str) -> DataFrame:
    """Return the responses for a resource, each with parsed ``records`` or a ``failure`` reason.

    A response is valid if its status is 200 and its body is a complete JSON array of objects.
    """
    status = col("status")
    responses_df = service_responses.filter(col("resource") == resource)
    failure_reason = (
        when(status.isNull(), "timed out")
        .when(status != HTTP_OK, concat(lit("status "), status))
        .when(isnull("records"), "not a complete JSON array of objects")
    )
    parsed_df = with_parsed_records(responses_df, when(status == HTTP_OK, col("body")))
    return parsed_df.withColumn("failure", failure_reason).drop("body")


def find_failed_login_users(service_responses: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest recorded login failed."""
    logins = service_responses.filter("resource = 'login'")
    latest_logins = logins.groupBy("entity_id").agg(
        max_by("status", "response_id").alias("status")
    )
    return latest_logins.filter(~col("status").eqNullSafe(HTTP_OK)).selectExpr(
        "entity_id AS user_id"
    )
