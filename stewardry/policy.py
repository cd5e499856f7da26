"""Platform role sets and default job settings.

Each job accepts the relevant settings as keyword arguments. All timestamps are UTC.
"""

from datetime import datetime

# Administrator roles and regular participant roles.
ADMIN_ROLES = (
    "System Administrator",
    "Contact Administrator",
    "Survey Administrator",
    "Report Administrator",
    "Survey Editor",
)
RESPONDENT_ROLES = ("Respondent", "Report Viewer")

# A role rebuild never grants System Administrator.
GRANTED_ADMIN_ROLES = tuple(
    role for role in ADMIN_ROLES if role != "System Administrator"
)
REBUILD_ROLES = (*GRANTED_ADMIN_ROLES, *RESPONDENT_ROLES)
ROLES_AFTER_DEMOTION = ("Respondent",)

# Accounts whose roles are never modified by any job.
PROTECTED_NAMES = ("admin",)

# Default run timestamp. It is fixed so that library calls are reproducible; the CLI
# passes the current time instead.
RUN_TIME = datetime(2024, 6, 1)

# Retention cutoffs: data dated strictly before these is considered old.
RESPONSE_CUTOFF = datetime(2023, 1, 1)
LISTED_RESPONSE_CUTOFF = datetime(2023, 6, 24)
CONTENT_CUTOFF = datetime(2023, 6, 24)

# Activity and logins dated strictly after these cutoffs are considered recent.
ACTIVITY_CUTOFF = datetime(2024, 1, 1)
LOGIN_CUTOFF = datetime(2023, 12, 16)
ADMIN_LOGIN_CUTOFF = datetime(2024, 5, 23)

GROUP_ROLE = "Contact Administrator"
GROUP_NAME = "AllContactAdmins"

PURGE_GRACE_DAYS = 30
LINK_LIFETIME_HOURS = 168
BATCH_SIZE = 100
EXPORT_LANGUAGE = "en-US"
SERVER = "http://127.0.0.1"
