"""Ingest value rules on random records, against Python's own JSON reading.

The records are made up for the test: allowed and unknown fields holding strings, numbers,
booleans, nulls and nested values, some fields missing, the volume share under either name.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import ts
from marketsnap.plans.ingest import feed_rows
from marketsnap.schemas import MARKET_FIELDS, PAYLOAD_SCHEMA

RUN = ts("2025-03-01 12:00:00.500")

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet="abcXYZ 019.-_/é", max_size=8),
)
nested = st.one_of(st.lists(st.integers(-5, 5), max_size=3),
                   st.dictionaries(st.sampled_from(["k", "v"]), st.integers(-5, 5), max_size=2))
values = st.one_of(scalars, nested)
fields = st.sampled_from(MARKET_FIELDS + ["percentExchangeVolume", "extra", "Baseid"])
records = st.lists(st.dictionaries(fields, values, max_size=6), min_size=1, max_size=4)


def expected_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    return json.dumps(value, separators=(",", ":"))


def expected_row(rec):
    row = []
    for f in MARKET_FIELDS:
        value = rec.get(f)
        if f == "volumePercent" and value is None:
            value = rec.get("percentExchangeVolume")
        row.append(expected_text(value))
    return row


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=records)
def test_market_records_become_text(spark, batch):
    bodies = [(1, "assets", "u1", 200, RUN, RUN, json.dumps({"data": [{"id": "a"}]})),
              (2, "markets", "u2", 200, RUN, RUN, json.dumps({"data": batch}))]
    got = feed_rows(spark.createDataFrame(bodies, PAYLOAD_SCHEMA), "markets").collect()
    assert len(got) == len(batch)
    # one response, so records come back in their order within the body
    for rec, row in zip(batch, got):
        for field, want in zip(MARKET_FIELDS, expected_row(rec)):
            have = row[field]
            if isinstance(want, float):
                assert have is not None and abs(float(have) - want) <= 1e-12 * max(1.0, abs(want))
            else:
                assert have == want
