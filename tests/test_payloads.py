"""Test that API response parsing exactly matches a strict JSON parser."""

import json
import re

from pyspark.sql.functions import struct, transform

from roomtide.sources.payloads import json_id, json_string, with_items

ITEMS = [
    {"region_id": 12, "url": 'a\\"\u00e9', "more": {"region_id": [1.5e3, None]}},
    '{"region_id": 13}',
    {"region_id": "014", "url": True},
]
BODY = json.dumps(
    {"count": -2, "result": ITEMS, "next": {"result": [{"region_id": 15}]}}
)


def parse_strict_json(body: str) -> list | None:
    try:
        response = json.loads(body)
    except ValueError:
        return None
    if not isinstance(response, dict) or not isinstance(response.get("result"), list):
        return None
    items = [item if isinstance(item, dict) else {} for item in response["result"]]
    return [
        (
            region_id(item.get("region_id")),
            item["url"] if type(item.get("url")) is str else None,
        )
        for item in items
    ]


def region_id(value) -> int | None:
    is_integer = re.fullmatch(r'-?[0-9]+|"[0-9]+"', json.dumps(value))
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def test_matches_strict_parser_for_corruption_at_every_offset(spark):
    # Deliberately corrupt input: the body is truncated, or has one character deleted, inserted or replaced.
    bodies = {BODY[:offset] for offset in range(len(BODY) + 1)} | {
        BODY[:offset] + inserted + BODY[offset + num_deleted :]
        for offset in range(len(BODY) + 1)
        for inserted in ("", *'{}[]",:0 x\\\n')
        for num_deleted in (0, 1)
    }
    edge_case_ids = (
        "12.0",
        "1e2",
        "-0",
        2**63 - 1,
        2**63,
        -(2**63),
        f'"{2**63}"',
        '" 1"',
        '"1\\n"',
        10**50,
    )
    bodies |= {BODY.replace("12", str(value)) for value in edge_case_ids} | {
        BODY * 2,
        f"{BODY},{BODY}",
        f"{BODY}]}}",
    }
    rows = [
        (payload_id, "regions", None, body) for payload_id, body in enumerate(bodies)
    ]
    payloads_df = spark.createDataFrame(
        rows, "payload_id int, endpoint string, fetched_at timestamp_ntz, body string"
    )
    values = transform(
        "items",
        lambda item: struct(json_id(item["region_id"]), json_string(item["url"])),
    )
    actual = dict(
        with_items(payloads_df, "regions", "region_id", "url")
        .select("payload_id", values)
        .collect()
    )
    mismatches = [
        (body, actual[payload_id])
        for payload_id, *_, body in rows
        if actual[payload_id] != parse_strict_json(body)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} bodies were misread, among them {mismatches[:4]}"
