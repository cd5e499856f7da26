"""Generate random dirty tables in which only IDs are reliable. Names and addresses are synthetic.

Values are sampled from small pools to force collisions and edge cases: nulls in any optional
column, duplicate rows, timestamps that tie or fall on a cutoff, and skewed key columns in which
one value accounts for a third of the rows.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from stewardry import policy
from tests.support import ROLE_IDS, at


def _split_values(values: str) -> list[str]:
    return values.split("|")


EDGE_CASE_NAMES = _split_values(
    r"admin|Admin |CORP\admin||  |CORP\|LAB\ |\eve| lead|o'neil|"
    rf'say "hi", ok|50%|a/b|Émile|éMILE |CORP\Жд|{"x" * 300}|😀|￮|A\😀'
)
NAMES = EDGE_CASE_NAMES + [
    f"{prefix}{stem}{number}{suffix}"
    for number in range(24)
    for prefix, stem, suffix in [
        ("", "user", ""),
        ("", "USER", " "),
        ("CORP\\", "user", ""),
        ("LAB\\EU\\", "User", ""),
    ]
    if prefix or number % 4
]
ADDRESSES = _split_values(
    'desk@example.org| Desk@Example.org || |broken|quo"te\\@example.org|tab\t@x.org|'
    "ü😀@example.org|￮@example.org|😀@example.org"
) + [f"user{number}@example.org" for number in range(400)]
# The default cutoffs, a day and a week after one of them, and both daylight saving transitions.
BOUNDARY_TIMESTAMPS = [
    at(timestamp)
    for timestamp in _split_values(
        "2023-01-01|2023-06-24|2024-01-01|2023-12-16|2024-05-23|2024-05-02|2024-05-15T03:00|"
        "2024-01-02|2024-01-08|2023-03-12T02:30|2023-11-05T01:30|2021-01-01"
    )
]
TEXT_PIECES = _split_values(
    'a@x.org|A@X.org|b.c+d@Mail.Example.COM|x@y.z|@@Name|one@a.org2@b.org|😀|é|\n|\t| | | |"|\\|.|'
    "Confidential|CONFIDENTIALconfidential|(draft)|internal use only|internal  use only|"
    f"CONFİDENTIAL|{'q' * 3000}"
)
USER_AGENTS = _split_values(
    "Fox/1 (Linux; x64)|fox/1 (linux; x64)|Fox/2 ( Phone 3 ) MOBILE|Fox/3 (; a) (b)|Fox/4 (open|"
    "no brackets|Fox/5 ((twice) mobile|| "
)
QUESTIONS = _split_values("userAgent|useragent|userAgent |screen|comment|")
KINDS = _split_values(
    "survey|survey|invitation|invitation|report|style|style|group|folder|folder|panel|"
    "content_folder|content_item|response_template|appearance_preset|Survey"
)
LINK_KINDS = _split_values(
    "group_member|invitation_recipient|access_entry|user_panel|custom_field"
)
ROLE_SPELLINGS = [*ROLE_IDS, "survey EDITOR ", "respondent", "Unknown"]
# Deliberately corrupted response bodies.
BAD_BODIES = _split_values(
    '| |<html>|null|7|{"items":null}|{"items":{}}|{"error":1}|[]|{"items":[]}'
)


class _RandomData(Random):
    def maybe(self, value, null_rate=0.12):
        return None if self.random() < null_rate else value

    def pick(self, pool, null_rate=0.12):
        """Sample a nullable value, forcing a third of non-null samples to the pool's first value."""
        return self.maybe(
            pool[0] if self.random() < 1 / 3 else self.choice(pool), null_rate
        )

    def flag(self):
        return self.choice([None, False, False, True])

    def time(self, null_rate=0.12) -> datetime | None:
        if self.random() < 0.5:
            return self.maybe(
                self.choice(BOUNDARY_TIMESTAMPS)
                + timedelta(microseconds=self.choice([-1, 0, 0, 1])),
                null_rate,
            )
        return self.maybe(
            policy.RUN_TIME - timedelta(seconds=int(self.random() ** 3 * 1.3e8)),
            null_rate,
        )

    def text(self) -> str:
        return "".join(self.choices(TEXT_PIECES, k=self.randrange(8)))

    def date_text(self) -> str | None:
        if self.random() < 0.2:
            return self.choice(
                [None, "", "never", "2020", "2020-01-01", "2022-13-45T00:00:00"]
            )
        timestamp = self.time(0).replace(tzinfo=timezone.utc)
        zone = timezone(timedelta(minutes=self.choice([0, 0, 120, -330])))
        text = timestamp.astimezone(zone).isoformat(
            timespec=self.choice(["seconds", "milliseconds"])
        )
        return text.replace("+00:00", self.choice(["", "Z"]))

    def with_repeats(self, rows: list) -> list:
        """Return the rows shuffled, with a tenth duplicated and one row repeated many times."""
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 5)
        )
        return self.sample(rows, len(rows))


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table except ``app_roles``."""
    rng = _RandomData(seed)
    kind_by_id = {object_id: rng.choice(KINDS) for object_id in range(1, 300)}
    ids_by_kind = {
        kind: [key for key in kind_by_id if kind_by_id[key] == kind] + [999, 1]
        for kind in KINDS
    }
    response_ids = [*range(1, 700), -5, 2**40, 2**62]
    stored_ids = response_ids[:650] + response_ids[-3:]
    return {
        "credentials": rng.with_repeats([_make_credential(rng) for _ in range(170)]),
        "identity_roles": rng.with_repeats(
            [(rng.pick(NAMES), rng.pick([6, *range(1, 11)])) for _ in range(250)]
        ),
        "login_activity": rng.with_repeats(
            [(rng.pick(NAMES), rng.time()) for _ in range(500)]
        ),
        "content_objects": [
            _make_content(rng, *entry, ids_by_kind) for entry in kind_by_id.items()
        ],
        "identity_links": rng.with_repeats(
            [_make_link(rng, ids_by_kind) for _ in range(900)]
        ),
        "responses": [
            (
                key,
                rng.pick(ids_by_kind["survey"]),
                rng.pick(NAMES),
                rng.time(),
                rng.time(),
                rng.flag(),
                rng.time(),
            )
            for key in stored_ids
        ],
        "response_answers": [
            _make_answer(rng, key, response_ids) for key in range(1500)
        ],
        "device_captures": rng.with_repeats(
            [
                (
                    key,
                    rng.pick(response_ids),
                    rng.pick(QUESTIONS),
                    rng.pick(USER_AGENTS),
                    rng.time(0),
                )
                for key in range(900)
            ]
        ),
        "survey_exports": [
            _make_export(rng, key, ids_by_kind["survey"])
            for key in rng.sample(range(300), 300)
        ],
        "campaigns": [_make_campaign(rng, key) for key in range(30)],
        "api_replies": rng.with_repeats(
            [
                _make_reply(rng, key, ids_by_kind["survey"], response_ids)
                for key in range(900)
            ]
        ),
    }


def _make_credential(rng: _RandomData) -> tuple:
    phone = rng.pick(["", "user3", *map(str, range(300))])
    status = rng.pick(["Active", "Locked"])
    email = rng.maybe(rng.choice(ADDRESSES), 0.3)
    creator = rng.maybe(rng.choice(NAMES))
    return (
        rng.pick(NAMES),
        email,
        phone,
        status,
        rng.flag(),
        creator,
        rng.time(),
        rng.pick(NAMES, 0.7),
    )


def _make_content(
    rng: _RandomData, object_id: int, kind: str, ids_by_kind: dict[str, list[int]]
) -> dict:
    return {
        "object_id": object_id,
        "kind": kind,
        "name": rng.pick(
            ROLE_SPELLINGS
            if kind == "group"
            else ["Blue", "Default", "DEFAULT", "Default "]
        ),
        "parent_id": rng.pick(
            ids_by_kind["folder" if kind in ("survey", "folder") else "survey"]
        ),
        "created_by": rng.pick(NAMES),
        "created_date": rng.time(),
        "modified_by": rng.pick(NAMES),
        "modified_date": rng.time(),
        "last_sent": rng.time(),
        "report_type": rng.pick(["Dashboard", "dashboard", "Dashboard"]),
        "style_id": rng.pick(ids_by_kind["style"]),
        "in_use": rng.pick([True, False]),
        "is_editable": rng.pick([True, True, False]),
        "deleted": rng.flag(),
        "deleted_date": rng.time(),
    }


def _make_link(rng: _RandomData, ids_by_kind: dict[str, list[int]]) -> tuple:
    kind = rng.choice(LINK_KINDS)
    target_kind = {"group_member": "group", "invitation_recipient": "invitation"}.get(
        kind
    )
    object_id = rng.pick(
        ids_by_kind[target_kind or rng.choice(["survey", "report", "group"])]
    )
    return (
        kind,
        object_id,
        rng.pick(NAMES),
        rng.pick(["view", "edit", "manage", "Edit"]),
    )


def _make_answer(rng: _RandomData, answer_id: int, response_ids: list[int]) -> tuple:
    answer = rng.pick([rng.text(), *USER_AGENTS])
    return (
        answer_id,
        rng.pick(response_ids),
        rng.pick([1, 2]),
        rng.pick(QUESTIONS),
        answer,
        rng.flag(),
    )


def _make_export(rng: _RandomData, export_id: int, survey_ids: list[int]) -> tuple:
    document = {rng.text(): [rng.text(), {"depth": [rng.text(), 1.5, None]}]}
    content = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    content = rng.pick(
        [
            content,
            content,
            content.replace("@", "\\u0040", 1),
            content[:-9],
            f" {content}\r\n",
            content + "]",
            "",
        ]
    )
    return (
        export_id,
        rng.pick(survey_ids, 0),
        rng.pick(["en-US", "en-US", "en-us", "de-DE"], 0),
        rng.time(0),
        content,
    )


def _make_campaign(rng: _RandomData, campaign_key: int) -> tuple:
    message = {
        field: rng.maybe(rng.text())
        for field in ("from_email", "from_name", "subject", "body")
    }
    recipients = [
        rng.pick(ADDRESSES[:30]) for _ in range(rng.choice([0, 1, 7, 100, 101, 250]))
    ]
    return (
        campaign_key,
        rng.pick([7, 8]),
        rng.maybe(rng.text()),
        rng.pick(NAMES),
        rng.flag(),
        rng.flag(),
        rng.pick([0, 24]),
        rng.pick([5, 2**40]),
        rng.pick([9]),
        rng.maybe(message),
        rng.maybe(recipients),
    )


def _make_reply(
    rng: _RandomData, reply_id: int, survey_ids: list[int], response_ids: list[int]
) -> dict:
    item_factories = {
        "surveys": lambda: {
            "id": rng.pick(survey_ids[:25]),
            "created_date": rng.date_text(),
        },
        "dashboards": lambda: {
            "id": rng.pick(range(50)),
            "modified_date": rng.date_text(),
        },
        "unused_styles": lambda: {
            "id": rng.pick(range(50)),
            "name": rng.pick(["Blue", "default", " Default"]),
            "created_date": rng.date_text(),
            "is_editable": rng.pick([True, False]),
        },
        "invitations": lambda: {
            "id": rng.pick(range(50)),
            "last_sent": rng.date_text(),
        },
        "responses": lambda: {
            "id": rng.pick(response_ids[600:]),
            "survey_id": 1,
            "last_edit": rng.date_text(),
        },
        "contacts": lambda: {
            "id": rng.pick(NAMES),
            "email": rng.pick(ADDRESSES),
            "is_email_verified": rng.flag(),
            "unknown": {"items": [1]},
        },
        "survey_list": lambda: {
            "id": rng.pick([*survey_ids, 5000]),
            "list_item_type": rng.pick(["Survey", "SURVEY", "Folder"]),
        },
        "contact_roles": lambda: rng.choice(ROLE_SPELLINGS),
        "recipient_results": lambda: {
            "email": rng.pick(ADDRESSES[:40]),
            "status": rng.pick(["Valid", "valid", "Invalid"]),
        },
    }
    resource = rng.choice(
        [
            *item_factories,
            "responses",
            "contact_roles",
            "bulk_delete",
            "role_update",
            "group_member",
        ]
    )
    body = None
    if resource in item_factories:
        items = [
            rng.maybe(item_factories[resource](), 0.05) for _ in range(rng.randrange(6))
        ]
        is_array = resource in ("contact_roles", "recipient_results")
        body = json.dumps(
            items if is_array else {"items": items}, indent=rng.choice([None, 1])
        )
        if rng.random() < 0.25:
            body = rng.pick([body[:-1], body + " x", body * 2, *BAD_BODIES])
    is_survey_scoped = resource in ("responses", "invitations", "bulk_delete")
    is_contact_scoped = resource in ("contact_roles", "role_update", "group_member")
    return {
        "reply_id": reply_id,
        "resource": resource,
        "listing_id": rng.pick(range(30)),
        "page_num": rng.pick([1, 1, 2, 2, 3, 0, -1, 2**31 - 1]),
        "survey_id": rng.pick(survey_ids) if is_survey_scoped else None,
        "campaign_key": (
            rng.pick(range(35)) if resource == "recipient_results" else None
        ),
        "contact_id": rng.pick(NAMES) if is_contact_scoped else None,
        "http_status": rng.pick([200] * 12 + [204, 299, 300, 500], 0.04),
        "received_at": rng.time(0),
        "body": body,
    }
