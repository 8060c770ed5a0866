from datetime import datetime, timedelta

import pytest

from feedkeeper.operators.silences import silences
from feedkeeper.sources import schemas


@pytest.mark.parametrize("gap", [timedelta(seconds=1), timedelta(minutes=7), timedelta(hours=24)])
def test_same_silences_as_event_by_event(spark, gap):
    start = datetime(1969, 12, 31, 23, 50)
    times = {"a": [0, 3, 420, 421, 840, 841, 90_000, 176_400, 262_801], "b": [5], "c": [262_801, 262_800]}
    docs = [(f"{f}{s}", 2, f, "", f"{start + timedelta(seconds=s):%Y-%m-%dT%H:%M:%SZ}") for f, of in times.items() for s in of]
    docs += [("a3", 1, "a", "", "2024-01-01T00:00:00Z"), ("x", 1, "a", "", "junk"), ("y", 1, None, "", "2024-01-01T00:00:00Z"), docs[0]]
    expected, latest = set(), max(map(max, times.values()))
    for file, of in times.items():
        of = sorted(of)
        for one, after in zip(of, [*of[1:], None]):
            if (latest if after is None else after) - one > gap.total_seconds():
                expected.add((file, start + timedelta(seconds=one), after and start + timedelta(seconds=after)))
    assert {tuple(r) for r in silences(spark.createDataFrame(docs, schemas.DOCS), gap).collect()} == expected
