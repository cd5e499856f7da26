"""Test column expressions against Python equivalents. All email addresses are synthetic."""

import json
import re
import time

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stewardry.functions import dates, json_text, names, text
from tests.support import at, settings

# Each example is a batch of strings, because every example triggers a Spark job.
batch_settings = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def text_batch_strategy(*tokens):
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)
        ]
    )


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(
        list(enumerate(texts)), "place int, text string"
    ).coalesce(1)
    return [
        row[1]
        for row in sorted(df.select("place", expression(F.col("text"))).collect())
    ]


def test_name_key_normalizes_only_case_and_trailing_spaces(spark):
    raw_names = ["Ann  ", " ann", "ann\t", "ÉMILE", "CORP\\Жд ", "", "   "]
    keys = ["ann", " ann", "ann\t", "émile", "corp\\жд", "", ""]
    assert evaluate(spark, names.name_key, raw_names) == keys
    assert names.to_name_keys([*raw_names, None]) == sorted(set(keys))


def test_to_name_keys_rejects_bare_string():
    with pytest.raises(TypeError):
        names.to_name_keys("admin")


def test_strip_domain_splits_on_last_backslash(spark):
    raw_names = ["CORP\\ann", "A\\B\\Bob ", "CORP\\", "\\eve", "50%", None]
    assert evaluate(spark, names.strip_domain, raw_names) == [
        "ann",
        "Bob ",
        "",
        "eve",
        "50%",
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_utc_ignores_session_time_zone(spark, zone):
    cases = {
        "2023-03-12T02:30:00": at("2023-03-12T02:30"),
        "2023-03-12T02:30:00.123Z": at("2023-03-12T02:30:00.123"),
        "2023-06-24T02:00:00+02:00": at("2023-06-24"),
        "2023-06-23T18:30:00.000001-0530": at("2023-06-24T00:00:00.000001"),
    }
    invalid_inputs = [
        "2020",
        "2020-01-01",
        "2022-13-45T00:00:00",
        "2023-01-01T00:00:00\n",
        "now",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate(spark, dates.parse_utc, [*cases, *invalid_inputs])
    assert parsed == [*cases.values(), *[None] * len(invalid_inputs)]


def test_api_timestamps_are_utc_with_milliseconds():
    assert (
        dates.format_api_timestamp(at("2024-06-01T03:02:03.456789+02:00"))
        == "2024-06-01T01:02:03.456Z"
    )


@batch_settings
@given(
    text_batch_strategy(
        "a", "Zz", "1", ".", "-", "_", "@", "@x", ".org", " ", "\\n", "é", "😀"
    )
)
@example(
    [
        "a@x.org, a@x.org.",
        "x@y.z and @@FirstName",
        "Hi\\nbob@x.org",
        "a@b.cc1@d.ee_f@g.hh",
    ]
)
def test_optimized_email_extraction_matches_plain_regex(spark, texts):
    expected = [re.findall(text.EMAIL_PATTERN, value) for value in texts]
    assert evaluate(spark, text.matches, texts) == expected


def test_email_extraction_runs_in_linear_time_on_long_tokens(spark):
    token = "a1.-" * 250_000
    texts = [
        f"{token} me@x.org",
        f"{token}@",
        f"@{token}",
        f"a@{token} me@x.org",
        "a@" * 200_000,
    ]
    start = time.perf_counter()
    assert evaluate(spark, text.matches, texts) == [
        ["me@x.org"],
        [],
        [],
        ["me@x.org"],
        [],
    ]
    assert time.perf_counter() - start < 30


def test_phrases_are_literal_and_ignore_only_ascii_case(spark):
    def count_segments(column):
        return F.size(text.split_on_pattern(column, text.phrase_pattern("é(k.\\E")))

    assert evaluate(
        spark, count_segments, ["é(K.\\e", "É(k.\\E", "é(kx\\E", "é(\u212a.\\E"]
    ) == [2, 1, 1, 1]


def _try_parse_json(candidate):
    """Return the parsed value wrapped in a list, or an empty list for malformed JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(candidate, parse_constant=reject_constant)]
    except ValueError:
        return []


def _generate_corrupt_json(rng):
    """Apply up to two random insertions, deletions or replacements to a valid JSON document."""
    valid_documents = [
        '{"items":[{"id":1,"name":"a\\n"},null,"b",[2]],"more":{"items":3}}',
        '[{"a":[]},"x",1.5]',
        "[]",
        '{"items":[]}',
    ]
    tokens = [
        "",
        "",
        "",
        " ",
        "\n",
        ",",
        "]",
        "}",
        "[",
        "{",
        '"',
        "'",
        "\\",
        ":",
        "1",
        "NaN",
        ",1]",
        '{"items":[]}',
    ]
    document = rng.choice(valid_documents)
    for _ in range(rng.randrange(3)):
        offset = rng.choice([0, len(document), rng.randrange(len(document) + 1)])
        document = (
            document[:offset]
            + rng.choice(tokens)
            + document[offset + rng.randrange(3) :]
        )
    return document


@batch_settings
@given(
    st.randoms(use_true_random=True).map(
        lambda rng: [_generate_corrupt_json(rng) for _ in range(3000)]
    )
)
@example(
    [
        "",
        " ",
        "null",
        "1 2",
        "{'items':[]}",
        "[01]",
        '["\t"]',
        '{"items":[],"items":[1]}',
        "\ufeff[]",
    ]
)
def test_json_parsing_matches_strict_reference_parser(spark, texts):
    def summarize_json(column):
        entries = [json_text.array_entries(column), json_text.page_entries(column)]
        return F.struct(json_text.is_well_formed(column), *map(F.array_size, entries))

    for candidate, actual in zip(texts, evaluate(spark, summarize_json, texts)):
        parsed = _try_parse_json(candidate)
        value = parsed[0] if parsed else None
        items = value.get("items") if isinstance(value, dict) else None
        sizes = [
            len(entries) if isinstance(entries, list) else None
            for entries in (value, items)
        ]
        assert tuple(actual) == (bool(parsed), *sizes), candidate


def test_decoded_strings_extracts_keys_and_values_of_any_depth_and_length(spark):
    long_text = '\\"\n' * 50_000
    document = json.dumps({'k"ey': [{"deep": "é😀"}, 1, None, long_text]}).replace(
        "deep", "a\\u0040b"
    )
    assert evaluate(spark, json_text.decoded_strings, [document]) == [
        ['k"ey', "a@b", "é😀", long_text]
    ]
