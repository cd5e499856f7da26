"""The platform's API routes, and helpers for building outbox request rows."""

from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import alias_columns
from stewardry.functions.json_text import compact_json

# API route templates. Single braces reference a column. Double braces leave a placeholder in the
# path, which the sender fills with the server-assigned id of the object created in step 1.
BULK_DELETE = "/api/v1/surveys/{survey_id}/responses/bulk-delete"
DELETE_INVITATION = "/api/v1/surveys/{parent_id}/invitations/{object_id}"
DELETE_REPORT = "/api/v1/reports/{object_id}"
DELETE_SURVEY = "/api/v1/surveys/{object_id}"
DELETE_STYLE = "/api/v1/style-templates/{object_id}"
CONTACT_ROLES = "/api/v1/contacts/{contact_id}/roles"
GROUPS = "/api/v1/contact-groups"
GROUP_MEMBERS = GROUPS + "/{{id}}/members"
INVITATIONS = "/api/v1/surveys/{survey_id}/invitations"
INVITATION_MESSAGE = INVITATIONS + "/{{id}}/message"
INVITATION_RECIPIENTS = INVITATIONS + "/{{id}}/panels/batch?skip_invalid_results=false"
INVITATION_SCHEDULE = INVITATIONS + "/{{id}}/schedules"

# Path of the survey editor in the web UI.
SURVEY_EDITOR = "/admin/surveys/{survey_id}"


class RequestPlan(NamedTuple):
    """A job's planned requests, and a predicate matching the earlier requests they supersede."""

    requests: DataFrame
    supersedes: Column


def targets_resources(*resources: str) -> Column:
    """Return whether a request targets one of ``resources``."""
    return F.col("resource").isin(*resources)


def build_path(route: str) -> Column:
    """Render the ``route`` template with each row's column values."""
    parts = []
    for literal_text, col_name, _, _ in Formatter().parse(route):
        parts.append(F.lit(literal_text))
        if col_name:
            parts.append(F.col(col_name).cast("string"))
    return F.concat(*parts)


def edit_url(base_url: str) -> Column:
    """Build the survey editor URL from ``base_url`` and each row's ``survey_id``."""
    return F.concat(F.lit(base_url.rstrip("/")), build_path(SURVEY_EDITOR))


def build_request(
    resource: str,
    entity_key: Column,
    method: Column | str,
    path: Column,
    body: Column | None = None,
    *,
    step: Column | int = 1,
    body_folder: str | None = None,
    body_digest: str | None = None,
    once_per_entity: bool = False,
) -> list[Column]:
    """Build the columns of an outbox row. The sender delivers rows in ascending ``step`` order.

    For a body that may be too large for one row, ``body_folder`` gives its location and
    ``body_digest`` its content hash. ``request_id`` hashes the whole request. ``once_per_entity``
    excludes the body from it, for calls that must not be repeated even if a rerun changes the body.
    """
    request_cols = alias_columns(
        resource=F.lit(resource),
        entity_key=entity_key.cast("string"),
        step=F.lit(step),
        method=F.lit(method),
        path=path,
    )
    body_col, folder_col, digest_col = alias_columns(
        body=F.lit(body).cast("string"),
        body_folder=F.lit(body_folder).cast("string"),
        body_digest=F.lit(body_digest).cast("string"),
    )
    hash_input = F.struct(
        request_cols if once_per_entity else [*request_cols, body_col, digest_col]
    )
    return [
        F.sha2(compact_json(hash_input), 256).alias("request_id"),
        *request_cols,
        body_col,
        folder_col,
    ]
