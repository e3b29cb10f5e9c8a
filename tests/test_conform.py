"""Image checks, the initial load and mirror creation."""

import tempfile

from rowmirror.operators.conform import check_images

SCHEMA = [
    ("t", "apply_id", "int", 1, True, "apply_id"),
    ("t", "name", "string", 2, False, "name"),
    ("t", "flag", "boolean", 3, False, "flag"),
    ("t", "amount", "double", 4, False, "amount"),
    ("t", "data_update_time", "string", 5, False, "data_update_time"),
]


def test_reject_reasons_in_order(spark):
    schema = spark.createDataFrame(SCHEMA, "target string, name string, type string, position int, is_key boolean, comment string")
    # made-up images, one per failing check plus two that pass
    images = [
        ({"apply_id": "1", "Name": "a", "NAME": "b"}, "case_collision"),
        ({"apply_id": "1", "extra": "x"}, "unknown_column"),
        ({"name": "no key"}, "null_key"),
        ({"apply_id": None, "name": "null key"}, "null_key"),
        ({"apply_id": "4294967295"}, "bad_value"),
        ({"apply_id": "2", "flag": "yes"}, "bad_value"),
        ({"apply_id": "3", "amount": "12.5x"}, "bad_value"),
        ({"APPLY_ID": "5", "Flag": "true", "amount": "1e3", "name": None}, None),
        ({"apply_id": "-2147483648"}, None),
    ]
    events = spark.createDataFrame(
        [("t", "c", m, None, want) for m, want in images],
        "target string, op string, after map<string,string>, before map<string,string>, want string",
    )
    got = check_images(events, schema).select("want", "reason").collect()
    assert [(r["want"], r["reason"]) for r in got] == [(w, w) for _, w in images]
