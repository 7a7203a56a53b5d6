import contextlib
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, delivery
from waybill.functions import json_text
from waybill.functions.measures import straight_km, two_decimals, with_measures
from waybill.functions.parsing import normal_status, parse_as
from waybill.functions.times import from_whole_seconds, to_whole_seconds
from waybill.schemas import DATE, DELIVERIES, DOUBLE, INT, TIME


@pytest.fixture
def apply(frame):
    """Return a helper that maps each input value to the result of a column expression."""

    def evaluate(expression, values, data_type="string"):
        df = frame(f"value {data_type}", *([value] for value in values))
        return dict(df.select("value", expression(F.col("value"))).collect())

    return evaluate


@pytest.fixture
def measure(spark):
    """Return a helper that maps each value of a delivery field to a derived column's value."""

    def evaluate(derived_column, field, values):
        deliveries = [delivery("a", **{field: value}) for value in values]
        df = spark.createDataFrame(deliveries, DELIVERIES.schema)
        return dict(with_measures(df).select(field, derived_column).collect())

    return evaluate


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            TIME,
            {
                "2026-02-01T08:00:00": at(0),
                "2026-02-01 08:00:00Z": at(0),
                "2026-02-01T08:00:00.6": at(0.01),
                "2026-02-01T10:30:00+02:30": at(0),
                "2026-01-31T23:00:00-09:00": at(0),
                "2026-02-01T07:30:00-00:30": at(0),
            },
            [
                "n/a",
                "31/02/2026 10:15",
                "2026-02-30T08:00:00",
                "2026-02-01T25:00:00",
                "10:15",
            ],
        ),
        (
            DATE,
            {"2024-02-29": dt.date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-1-1", "today"],
        ),
        (INT, {"2": 2, "+2": 2, "-1": -1}, ["two", "1.5", "99999999999", "2\n"]),
        (DOUBLE, {"12.5": 12.5, "-3": -3.0}, ["12,5", "7 km", "7d", "Infinity"]),
    ],
    ids=["time", "date", "int", "double"],
)
def test_unparseable_text_becomes_null(apply, kind, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert apply(lambda text: parse_as(text, kind), expected) == expected


def test_status_is_trimmed_of_spaces_but_not_tabs(apply):
    expected = {" delivered ": "DELIVERED", "\tfailed": "\tFAILED", None: None}
    assert apply(normal_status, expected) == expected


def test_is_late_when_delay_exceeds_fifteen_minutes_at_second_precision(measure):
    expected = {
        at(75): False,
        at(75.016): False,
        at(75.017): True,
        at(55): False,
        None: False,
    }
    assert measure("is_late", "actual_delivery_time", expected) == expected


def test_distance_bucket_boundaries(measure):
    expected = {
        -1.0: "0-10km",
        9.99: "0-10km",
        10.0: "10-25km",
        25.0: "25-50km",
        50.0: "50km+",
    }
    expected[None] = "50km+"
    assert measure("distance_bucket", "distance_km", expected) == expected


def test_delivery_week_uses_iso_week_numbers(measure):
    expected = {
        at(0, dt.date(2025, 12, 29)): 1,
        at(0, dt.date(2027, 1, 1)): 53,
        None: None,
    }
    assert measure("delivery_week", "scheduled_pickup_time", expected) == expected


def test_pre_epoch_timestamps_are_floored_to_seconds(apply):
    timestamp = dt.datetime(1969, 12, 31, 23, 59, 59)
    expected = {timestamp.replace(microsecond=900_000): timestamp}
    floored = apply(
        lambda time: from_whole_seconds(to_whole_seconds(time)),
        expected,
        "timestamp_ntz",
    )
    assert floored == expected


def test_rounds_half_away_from_zero_despite_floating_point_error(apply):
    expected = {1.005: 1.01, -1.005: -1.01, 12.344999999999997: 12.35, 12.3449: 12.34}
    assert apply(two_decimals, expected, "double") == expected


def test_great_circle_distances(frame):
    schema = (
        "a_latitude double, a_longitude double, b_latitude double, b_longitude double"
    )
    df = frame(
        schema, [0, 179.5, 0, -179.5], [90, 0, -90, 0], [5, 5, 5, 5], [None, 0, 0, 0]
    )
    distances = [
        row[0] for row in df.select(F.round(straight_km("a", "b"), 1)).collect()
    ]
    assert distances == [111.2, 20015.1, 0.0, None]


def test_parse_object_accepts_only_a_single_well_formed_object(apply):
    # Synthetic malformed documents.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 1}',
        '{"n": 1},{"n": 1}',
        '[{"n": 1}]',
    ]
    malformed += ['{"n": 1}],"closed":true}', '{"n": 1}],"x":[', '{"n": "a"},0]']
    malformed += ["{'n': 1}", '{"n": 1, "m": NaN}', '{"n": 1,}', "", None]
    expected = {' {\n"n": 1, "other": [{}]}\n': 1} | dict.fromkeys(malformed)
    assert (
        apply(lambda text: json_text.parse_object(text, "n int")["n"], expected)
        == expected
    )


@pytest.fixture(scope="module")
def mutated_documents():
    """Map synthetic JSON strings, half mutated at one position, to the object Python parses or None."""

    def try_parse_object(text):
        with contextlib.suppress(ValueError):
            return document if isinstance(document := json.loads(text), dict) else None

    rng, texts = random.Random(0), set()
    values = [
        {},
        {},
        {"n": [1, {}]},
        {"list": "]}"},
        [],
        [{}],
        None,
        7,
        0.5,
        "",
        'a"b',
        True,
    ]
    for _ in range(5_000):
        elements = rng.choices(values[: rng.choice([4, 12])], k=rng.randrange(4))
        fields = [
            ("list", elements),
            ("n", rng.choice([3, 3, *values])),
            ("x", rng.choice(values)),
        ]
        text = json.dumps(dict(rng.sample(fields, 3)))
        offset = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "", *'{}[],:"\\ 0x\n'])
        texts |= {text, text[:offset] + replacement + text[offset + rng.randrange(2) :]}
    return {text: try_parse_object(text) for text in texts}


def test_parse_object_with_array_length_matches_strict_parser(apply, mutated_documents):
    def get_expected_fields(document):
        if document is not None:
            number = document.get("n")
            elements = document.get("list")
            length = len(elements) if isinstance(elements, list) else None
            return (number if type(number) is int else None, length)

    actual = apply(
        lambda text: json_text.parse_object_with_array_length(text, "n int", "list"),
        mutated_documents,
    )
    assert [
        text
        for text in actual
        if actual[text] != get_expected_fields(mutated_documents[text])
    ] == []


def test_parse_array_matches_strict_parser(apply, mutated_documents):
    def get_element_keys(elements):
        if isinstance(elements, list):
            return [
                set(element) if isinstance(element, dict) else None
                for element in elements
            ]

    actual = apply(
        lambda t: json_text.parse_array(t, "list", "map<string,string>"),
        mutated_documents,
    )
    expected = {
        text: get_element_keys((document or {}).get("list"))
        for text, document in mutated_documents.items()
    }
    assert [
        text for text in actual if get_element_keys(actual[text]) != expected[text]
    ] == []


def test_parse_array_preserves_positions_of_non_object_elements(apply):
    mixed = '{"list": [{"id": "a"}, 7, null, "{\\"id\\": \\"text\\"}", {"id": 5}]}'
    expected = {
        mixed: ["a", None, None, None, "5"],
        '{"list": []}': [],
        '{"list": {}}': None,
    }
    ids = apply(
        lambda text: json_text.parse_array(text, "list", "struct<id string>")["id"],
        expected,
    )
    assert ids == expected


def test_canonical_json_ignores_key_order_and_formatting_but_not_nulls(apply):
    body = '{"list": [{"a": "é", "b": 1}, { "b":1, "a":"\\u00e9" }, {"a": "é", "b": 1, "c": null}]}'
    first, second, third = apply(
        lambda t: json_text.canonicalize_elements(t, "list"), [body]
    )[body]
    assert first == second != third
