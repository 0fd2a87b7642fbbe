"""Tests for parsing, routing and type coercion. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopwire.functions.times import utc
from shopwire.model import ACTIVITY, EVENT_TYPES, INVENTORY, ORDERS, SPECS
from shopwire.operators.messages import screen_messages, serialize_events
from shopwire.operators.repair import repair_payloads
from shopwire.operators.validation import (
    extract_accepted_events,
    explode_invalid_fields,
    judge_messages,
)
from shopwire.sources.datasets import read_backlog
from shopwire.sources.messages import BROKER_CLOCK
from tests import plain_rules
from tests.builders import DEFAULT_TIMESTAMP, make_event, make_messages_df, make_payload
from tests.comparing import collect_records

TYPE_MISMATCH = "unfit"

REJECTION_CASES = {
    b"\xff{": "invalid_utf8",
    b'{"a":"\xed\xa0\x80"}': "invalid_utf8",
    b'{"a":"\xc0\xaf"}': "invalid_utf8",
    b"": "invalid_json",
    b" \n": "invalid_json",
    b'{"event_type":"order"': "invalid_json",
    b"{'event_type':'order'}": "invalid_json",
    b"\xef\xbb\xbf{}": "invalid_json",
    b'{"event_type":"order"} x': "invalid_json",
    b'{"a":1}{"b":2}': "invalid_json",
    b'{"a":1},{"b":2}': "invalid_json",
    b'{"a":1}] x': "invalid_json",
    b'{"a":1}} x': "invalid_json",
    b'{"a":1},"b":2': "invalid_json",
    b'{"a":1,}': "invalid_json",
    b'{"a":NaN}': "invalid_json",
    b'{"a":01}': "invalid_json",
    b'{"a":01e5}': "invalid_json",
    b"{1e5:2}": "invalid_json",
    b'{"a":' + b"[" * 2000 + b"1,]" + b"]" * 1999 + b"}": "invalid_json",
    b'{"a":' + b"[" * 2000 + b"'b'" + b"]" * 2000 + b"}": "invalid_json",
    b'{"a":' + b"[" * 2000: "invalid_json",
    b'["' + b"k" * 60_000 + b'":1]': "invalid_json",
    b"1e5": "not_an_object",
    b'{"event_type":"order","order_id":1e5}': "type_mismatch",
    b'{"a":"line\nbreak"}': "invalid_json",
    b"{}\x00": "invalid_json",
    b"{} // note": "invalid_json",
    b"null": "not_an_object",
    b"42": "not_an_object",
    b'"{}"': "not_an_object",
    b'[{"event_type":"order"}]': "not_an_object",
    b"{}": "unrouted",
    b'{"event_type":null}': "unrouted",
    b'{"event_type":["order"]}': "unrouted",
    b'{"event_type":"Order"}': "unrouted",
    b'{"Event_Type":"order"}': "unrouted",
    b'{"event_type":"order","event_type":"x"}': "unrouted",
    b'{"event_type":"order","order_id":7}': "type_mismatch",
    b'{"event_type":"order","items":[null]}': "type_mismatch",
    b'{"event_type":"user_activity","metadata":"{}"}': "type_mismatch",
    b'{"event_type":"order","Order_ID":"o1"}': "missing_required",
    b'{"event_type":"inventory","inventory_id":null}': "missing_required",
    b'{"event_type":"order","order_id":"o1","order_id":null}': "missing_required",
    b'{"event_type":"x","event_type":"order","order_id":""}': None,
    b' \r\n{"event_type":"user_activity"}\t': None,
    b'{"event_type":"user_activity","ingestion_time":5,"User_ID":7}': None,
    b'{"event_type":"inventory","inventory_id":"i","quantity_change":101,"reason":"lost"}': None,
}

COERCION_CASES = {
    (INVENTORY, "quantity_change"): {
        "5.0": 5,
        '"7"': 7,
        '"-5.00"': -5,
        "1e3": 1000,
        '"0e-999999999"': 0,
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "5." + "0" * 60: 5,
        **dict.fromkeys(
            ["1e-400", "1.00000000000000000001e0", "5." + "0" * 60 + "1"], TYPE_MISMATCH
        ),
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
        "null": None,
        **dict.fromkeys(
            ["5.5", "true", str(2**63), '""', '" 7"', '"+7"', '"07"', "[7]"],
            TYPE_MISMATCH,
        ),
        **dict.fromkeys(
            ["5.00000000000000000001", '"1e-999999999"', "1e999999999"], TYPE_MISMATCH
        ),
    },
    (ORDERS, "total_amount"): {
        "8": 8.0,
        '"19.99"': 19.99,
        "0.1234567890123456789": 0.1234567890123456789,
        "-1E-2": -0.01,
        **dict.fromkeys(
            ['"NaN"', '"Infinity"', "1e999", '"12,50"', '"1d"', "false"], TYPE_MISMATCH
        ),
    },
    (ACTIVITY, "timestamp"): {
        '"2025-02-24"': utc("2025-02-24"),
        '"2025-02-24 23:30:00"': utc("2025-02-24 23:30"),
        '"2025-02-24T23:30:00-05:00"': utc("2025-02-25 04:30"),
        '"2025-02-24T00:00:00.9999999999Z"': utc("2025-02-24 00:00:00.999999"),
        '"1582-10-10"': utc("1582-10-10"),
        **dict.fromkeys(
            ['"2025"', '"2025-02-30"', '"2025-02-24T10:00"', '"now"', "1"],
            TYPE_MISMATCH,
        ),
        **dict.fromkeys(
            ['"2025-02-24T24:00:00"', '"2025-02-24Z"', r'"2025-02-24\n"'], TYPE_MISMATCH
        ),
    },
}

_ITEM = {
    "product_id": "p",
    "product_name": 'é "\N{SNOWMAN}"',
    "quantity": -20,
    "price": 0.5,
}
REGULAR_PAYLOADS = [
    make_payload(
        ORDERS,
        order_id="o",
        order_date=DEFAULT_TIMESTAMP,
        items=[_ITEM] * 2,
        total_amount=-1,
        tag=True,
    ),
    make_payload(INVENTORY, inventory_id="", quantity_change=10**18 - 1, reason=None),
    '{"event_type":"user_activity","user_id":"ü\N{WRAPPED PRESENT}",'
    '"timestamp":"2025-04-30T23:59:59.999999Z","metadata":{"session_id":"s","platform":null},'
    '"User_ID":1,"ingestion_time":"x"}',
]


def collect_validation_results(
    messages_df,
) -> list[tuple[bytes, str | None, dict | None]]:
    classified_df = judge_messages(messages_df, BROKER_CLOCK).orderBy("message_id")
    return [
        (row["value"], row["reason"], None if row["reason"] else row[row["event_type"]])
        for row in collect_records(
            classified_df.select("value", "reason", "event_type", *EVENT_TYPES)
        )
    ]


def assert_matches_reference_validation(messages_df) -> None:
    for value, reason, fields in collect_validation_results(messages_df):
        assert (reason, fields) == plain_rules.validate_payload(value), value


def test_assigns_first_matching_rejection_reason(spark):
    assert {
        value: reason
        for value, reason, _ in collect_validation_results(
            make_messages_df(spark, *REJECTION_CASES)
        )
    } == REJECTION_CASES


@pytest.mark.parametrize(
    ("spec", "field"), COERCION_CASES, ids=[field for _, field in COERCION_CASES]
)
def test_type_coercion_is_strict(spark, spec, field):
    cases = COERCION_CASES[spec, field]
    prefix = make_payload(spec, **{spec.id_column: "id"}).rstrip("}")
    results = collect_validation_results(
        make_messages_df(spark, *(f'{prefix},"{field}":{text}}}' for text in cases))
    )
    assert (
        dict(
            zip(
                cases,
                (TYPE_MISMATCH if reason else row[field] for _, reason, row in results),
            )
        )
        == cases
    )


def test_order_extraction_overwrites_ingestion_time_and_drops_unknown_keys(spark):
    payload = make_payload(
        ORDERS, order_id="o1", ingestion_time="1999-01-01", coupon_code="X"
    )
    rows = collect_records(
        extract_accepted_events(
            make_messages_df(spark, payload, payload), ORDERS, BROKER_CLOCK
        )
    )
    assert (
        rows
        == [
            make_event(
                ORDERS, order_id="o1", items=[], ingestion_time=DEFAULT_TIMESTAMP
            )
        ]
        * 2
    )


def test_reports_only_outermost_invalid_field(spark):
    payloads = [
        make_payload(ORDERS, items={"price": "x"}, shipping_address=[{"city": 1}]),
        make_payload(
            ORDERS,
            order_id=1,
            items=[{"price": "x"}, 3, {"price": [], "quantity": None}],
        ),
    ]
    invalid_fields_df = explode_invalid_fields(
        screen_messages(make_messages_df(spark, *payloads))
    )
    assert sorted(
        invalid_fields_df.select("message_id", "problem", "field").collect()
    ) == [
        (0, "missing_required", "order_id"),
        (0, "type_mismatch", "items"),
        (0, "type_mismatch", "shipping_address"),
        (1, "type_mismatch", "items"),
        (1, "type_mismatch", "items.price"),
        (1, "type_mismatch", "order_id"),
    ]


def _generate_byte_mutations(payload: bytes) -> set[bytes]:
    """Return payload variants with a single byte deleted, replaced or inserted at each position."""
    replacements = [
        b"",
        b" ",
        b'"',
        b",",
        b"-",
        b"0",
        b"3",
        b"9",
        b"\\",
        b"\n",
        b"\xc3",
        b"]",
        b"}",
    ]
    return {
        payload[:position] + replacement + payload[position + skip :]
        for position in range(len(payload) + 1)
        for replacement in replacements
        for skip in (0, 1)
    }


def test_canonical_fast_path_matches_reference_on_byte_mutations(spark):
    assert (
        screen_messages(make_messages_df(spark, *REGULAR_PAYLOADS))
        .filter("NOT is_regular")
        .isEmpty()
    )
    mutated_payloads = {
        variant
        for payload in REGULAR_PAYLOADS
        for variant in _generate_byte_mutations(payload.encode())
    }
    assert_matches_reference_validation(make_messages_df(spark, *mutated_payloads))


def test_canonical_fast_path_handles_long_arrays_and_many_escapes(spark):
    messages_df = make_messages_df(
        spark,
        make_payload(ORDERS, order_id="o", items=[_ITEM] * 8000),
        make_payload(ACTIVITY, user_agent='a"\n' * 150_000),
    )
    assert screen_messages(messages_df).filter("NOT is_regular").isEmpty()
    assert_matches_reference_validation(messages_df)


def test_canonical_fast_path_validates_calendar_dates(spark):
    days = [
        f"{y}-{m:02d}-{d:02d}"
        for y in (1900, 2024)
        for m in range(14)
        for d in range(33)
    ]
    payloads = (
        make_payload(ACTIVITY, timestamp=f"{day}T23:59:59.5-14:59") for day in days
    )
    assert_matches_reference_validation(make_messages_df(spark, *payloads))


@pytest.mark.parametrize("key", ["event_type", "user_id", "note", "ingestion_time"])
def test_duplicate_json_key_is_archived_once(spark, key):
    base_payload = make_payload(ACTIVITY, **{"user_id": "ann", key: "first"})
    payload = base_payload.removesuffix("}") + f', "{key}": "user_activity"}}'
    body = serialize_events(make_messages_df(spark, payload), BROKER_CLOCK).first().body
    assert body.count(f'"{key}"') == 1 and "first" not in body


def test_extreme_payloads_do_not_fail_the_job(spark):
    nested_payload = (
        '{"event_type":"user_activity","a":' + "[" * 100_000 + "]" * 100_000 + "}"
    )
    long_string_payload = make_payload(ACTIVITY, user_agent="x" * 3_000_000)
    long_array_payload = make_payload(
        ORDERS, order_id="o", items=[{"quantity": n} for n in range(5000)]
    )
    (_, rejection_reason, _), (_, _, activity), (_, _, order) = (
        collect_validation_results(
            make_messages_df(
                spark, nested_payload, long_string_payload, long_array_payload
            )
        )
    )
    assert rejection_reason is None
    assert len(activity["user_agent"]) == 3_000_000
    assert [item["quantity"] for item in order["items"]] == list(range(5000))


@pytest.mark.parametrize("folder", ["large_shop_data", "awkward_data"])
def test_full_backlog_matches_reference_validation(spark, request, folder):
    assert_matches_reference_validation(
        read_backlog(spark, request.getfixturevalue(folder))
    )


_KEYS = sorted({name for spec in SPECS for name in spec.schema.names} - {"event_type"})
_KEYS += ["price", "quantity", "city", "platform", "Status"]
_SCALARS = st.sampled_from(
    [text for cases in COERCION_CASES.values() for text in cases]
)


def _json_objects(
    values: st.SearchStrategy[str], leading_members: tuple[str, ...] = ()
) -> st.SearchStrategy[str]:
    members = st.lists(
        st.builds('"{}":{}'.format, st.sampled_from(_KEYS), values), max_size=3
    )
    return members.map(lambda parts: "{" + ",".join([*leading_members, *parts]) + "}")


@st.composite
def _payloads(draw) -> bytes:
    leaves = _SCALARS | st.text(max_size=3).map(json.dumps)
    values = leaves | _json_objects(leaves) | _json_objects(leaves).map("[{}]".format)
    spec = draw(st.sampled_from(SPECS))
    leading_members = (f'"event_type":"{spec.event_type}"', f'"{spec.id_column}":"id"')
    payload = draw(_json_objects(values, leading_members)).encode()
    position = draw(st.integers(0, len(payload)))
    mutated_payload = (
        payload[:position]
        + draw(st.sampled_from([b"", b" ", b"]", b'"', b"\x80"]))
        + payload[position + 1 :]
    )
    return draw(st.sampled_from([payload, payload, payload, mutated_payload]))


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_payloads(), min_size=80, max_size=80))
def test_random_payloads_match_reference_validation(spark, payloads):
    assert_matches_reference_validation(make_messages_df(spark, *payloads))


def test_repairs_apply_in_sequence_and_leave_other_errors_unchanged(spark):
    bom = "\N{BYTE ORDER MARK}"
    metadata_json = '{"platform":"web"}'
    repairable_payload = bom + json.dumps(
        {"event_type": " User_Activity ", "metadata": metadata_json}
    )
    unrepairable_cases = {
        bom + bom + make_payload(ACTIVITY): "invalid_json",
        r'{"event_type":"\torder"}': "unrouted",
        '{"event_type":"\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}NVENTORY"}': "unrouted",
        '{"event_type":"ORDER"}': "missing_required",
        make_payload(ACTIVITY, metadata='{"platform":"web"} x'): "type_mismatch",
        make_payload(ACTIVITY, metadata="[]"): "type_mismatch",
        b"\xef\xbb\xbf\xff": "invalid_utf8",
    }
    (_, _, repaired_event), *rejected_results = collect_validation_results(
        repair_payloads(
            make_messages_df(spark, repairable_payload, *unrepairable_cases)
        )
    )
    assert repaired_event["metadata"] == {"session_id": None, "platform": "web"}
    assert [reason for _, reason, _ in rejected_results] == list(
        unrepairable_cases.values()
    )
