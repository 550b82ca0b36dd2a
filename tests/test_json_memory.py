"""Parsing many JSON arrays holds only a few of them as Python objects."""

import tracemalloc

import pyarrow as pa

from eventlane.functions.json_arrays import _parse_json_arrays


def test_parsed_texts_are_not_held_all_at_once():
    texts = pa.array(['[{"temp":"19.5"},{"hum":40.10},{"co2":"7"}]'] * 10_000 + [None, "[", "[1,{}]"])
    tracemalloc.start()
    parsed = _parse_json_arrays.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000
    assert len(parsed) == len(texts)
    assert parsed[0].as_py()["elements"][1] == [{"key": "hum", "value": "40.10"}]
    assert [p["valid"] for p in parsed[10_000:].to_pylist()] == [False, False, True]
    assert parsed[-1].as_py()["elements"] == [None, []]
