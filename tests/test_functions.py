"""Example-based and property-based tests for column expressions. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, isnotnull, lit, regexp_count

from peerscope.functions import json_values, paths, times
from peerscope.functions.health import register_health_functions
from peerscope.functions.json_values import Json
from tests.brute_force import formats
from tests.helpers import create_isolated_session, collect_tuples
from tests.odd_tables import NEW_YEAR_NS, NEW_YEAR_US

hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate(spark, texts, *functions) -> list:
    """Apply column functions to each input string. With multiple functions, each result is a tuple."""
    df = spark.range(1).select(
        explode(lit(list(texts)).cast("array<string>")).alias("text")
    )
    results = collect_tuples(
        df.select(
            *(
                function(col("text")).alias(str(index))
                for index, function in enumerate(functions)
            )
        )
    )
    return results if len(functions) > 1 else [row[0] for row in results]


def reading(body):
    return lambda text: json_values.read(text, body)


def test_canonical_path_normalizes_formatting(spark):
    cases = {
        "/": None,
        "m:": None,
        "a": "a",
        "/m:a//b/": "a/b",
        "m:/a/n:b": "a/n:b",
        "a[q=][p=::/0]/b": "a[p=::/0][q=]/b",
        "a[k-2=x][k=y=z]": "a[k=y=z][k-2=x]",
        "a[c=1][b=2][a=3]/b[y=//][x=/]": "a[a=3][b=2][c=1]/b[x=/][y=//]",
        "a[k=m:v]/b": "a[k=m:v]/b",
    }
    assert evaluate(spark, cases, paths.canonical) == list(cases.values())


_keys = st.dictionaries(
    st.sampled_from(["name", "neighbor-address", "n", "é"]),
    st.text("a/:=", max_size=3),
    max_size=3,
)
_path_element_strategy = st.builds(
    lambda name, keys: name
    + "".join(f"[{key}={value}]" for key, value in keys.items()),
    st.sampled_from(["neighbor", "interface", "m:neighbor", "subinterface", "x"]),
    _keys,
)
_path = st.builds(
    lambda prefix, parts: prefix + "/".join(parts),
    st.sampled_from(["", "/", "o:", "//o:"]),
    st.lists(_path_element_strategy | st.just(""), max_size=4),
)


@hypothesis_settings
@given(st.lists(_path, min_size=60, max_size=60))
def test_path_functions_match_reference_parser(spark, texts):
    def compute_expected(text: str) -> tuple:
        origin, elements = formats.parse_path(text)
        leaf = elements[-1][0] if elements else None
        return (
            origin,
            formats.format_canonical_path(elements) or None,
            leaf,
            formats.extract_neighbor(elements),
        )

    functions = (
        paths.origin,
        paths.canonical,
        paths.leaf,
        lambda path: paths.extract_entity(path, paths.NEIGHBOR),
    )
    assert evaluate(spark, texts, *functions) == list(map(compute_expected, texts))


def test_subtrees_match_whole_elements_and_specified_keys(spark):
    cases = {
        "a/b[j=2][k=1.5]/c": True,
        "a[x=y]/b[k=1.5]": True,
        "a/b[k=1x5]": False,
        "a/bc[k=1.5]": False,
        "a": False,
    }
    assert evaluate(
        spark, cases, lambda path: paths.in_subtrees(path, ["/m:a/b[k=1.5]/"])
    ) == list(cases.values())


def test_parse_accepts_only_a_single_strict_json_value(spark):
    valid = ["0", " null\r\n", '{"a": [1, {"b": "]"}]}', '""']
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        "{} x",
        "{}{}",
        "{'a': 1}",
        "NaN",
        "01",
        "[1,]",
        '"\n"',
        "\ufeff{}",
    ]
    parsed = evaluate(
        spark, valid + invalid, lambda text: isnotnull(json_values.parse(text))
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


def test_integers_truncate_toward_zero_and_are_null_on_overflow(spark):
    cases = {
        "-12.75": -12,
        "1e3": 1000,
        '"-007"': -7,
        '"1.0"': None,
        '" 1"': None,
        "true": None,
        "[1]": None,
        str(2**63): None,
    }
    assert evaluate(spark, cases, reading(Json.integer)) == list(cases.values())


def test_json_members_preserve_original_formatting(spark):
    members = ["1.50", "-0", "1E+3", "1" * 50, '[ 1 ,{"b" : "\\u00fc]", "a":2} ]']
    texts = [
        f'{{"x": {{"v": "decoy"}}, "y": "\\"v\\": 1,", "v" : {member} , "z": 0}}'
        for member in members
    ]
    assert (
        evaluate(spark, texts, reading(lambda document: document["v"].text()))
        == members
    )


def test_large_and_deeply_nested_documents_are_not_truncated(spark):
    wide = json.dumps(
        {
            **{f"m{index}": ['"' * 20, {}] for index in range(20_000)},
            "v": [0.5] * 50_000,
        }
    )
    deep = "[" * 300 + "]" * 300
    results = evaluate(
        spark, [wide, f'{{"v":{deep}}}'], reading(lambda document: document["v"].text())
    )
    assert results == [json.dumps([0.5] * 50_000), deep]


@pytest.mark.parametrize("depth", [25, 96, 300, 990, 1200])
def test_nesting_depth_does_not_affect_value_or_siblings(spark, depth):
    deep = '{"b": 1.50, "a" :[' * (depth // 2) + '"é]\\"", 1e3' + " ]}" * (depth // 2)
    texts = [f'{{"deep": [{deep}, {deep}], "v": [ {{"n": 1.50}} ], "n": 7.0}}']
    accessors = (
        lambda document: document["v"].text(),
        lambda document: document["n"].text(),
        lambda document: document["v"].map(lambda entry: entry["n"].text()),
        lambda document: document["deep"].map(Json.written),
        lambda document: regexp_count(
            json_values.printed(document["deep"].variant()), lit('"b"')
        ),
    )
    results = evaluate(spark, texts, *map(reading, accessors))
    assert results == [
        ('[ {"n": 1.50} ]', "7.0", ["1.50"], [deep, deep], depth // 2 * 2)
    ]


def test_syntax_error_at_any_depth_makes_json_invalid(spark):
    def make_nested_json(depth: int, fragment: str) -> str:
        return "[" * depth + fragment + "[" * (1600 - depth) + "]" * 1600

    malformed = [
        make_nested_json(depth, fragment)
        for depth in (1, 199, 200, 1100)
        for fragment in (",", "1", "[", "]]", "{")
    ]
    texts = [
        make_nested_json(700, "1,"),
        *malformed,
        make_nested_json(1, "") + "[]",
        "]" * 1600 + "[" * 1600,
    ]
    parsed = evaluate(spark, texts, lambda text: isnotnull(json_values.parse(text)))
    assert parsed == [True] + [False] * (len(texts) - 1)


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    non_utc_spark = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}
    )
    texts = [
        "2025-01-01 00:00:00",
        "2025-01-01T05:30:00+05:30",
        "2025-01-01T00:00:00.0000009Z",
    ]
    results = evaluate(
        non_utc_spark,
        texts,
        times.iso_time,
        lambda text: times.format_iso_seconds(times.iso_time(text)),
    )
    assert results == [(NEW_YEAR_US, "2025-01-01T00:00:00Z")] * 3


def test_epoch_unit_is_inferred_from_magnitude_and_type(spark):
    texts = [
        "1735689600",
        '"1735689600"',
        str(NEW_YEAR_NS),
        "1700000000000",
        f'"{NEW_YEAR_NS}"',
        "-1",
    ]
    results = evaluate(
        spark,
        texts,
        reading(
            lambda value: times.parse_message_time(value.text(), ~value.is_string())
        ),
    )
    assert results == [NEW_YEAR_US, NEW_YEAR_US, NEW_YEAR_US, 1_700_000_000, None, None]


def test_epoch_unit_can_be_set_explicitly(spark):
    texts = ["1735689600123", "2025-01-01 00:00:00", "9" * 21]
    results = evaluate(
        spark, texts, lambda text: times.parse_message_time(text, lit(True), "ms")
    )
    assert results == [NEW_YEAR_US + 123_000, NEW_YEAR_US, None]


def test_epoch_ns_preserves_nanosecond_precision():
    timestamps = (
        "2025-01-01T01:00:00.000000001+01:00",
        "2025-01-01 00:00:00.000000001",
        str(NEW_YEAR_NS + 1),
        NEW_YEAR_NS + 1,
    )
    assert set(map(times.epoch_ns, timestamps)) == {NEW_YEAR_NS + 1}
    with pytest.raises(ValueError, match="ISO time"):
        times.epoch_ns("yesterday")


def test_health_functions_can_be_called_from_sql(spark):
    register_health_functions(spark)
    statement = """
        SELECT total_in_packets(doc:interfaces), neighbor_down(doc:bgp_neighbors),
               make_detail(doc:ts, doc:router, doc:interfaces, doc:bgp_neighbors)
        FROM (SELECT try_parse_json(:payload) AS doc)"""
    snapshot = {
        "interfaces": [{"in_packets": 2**63 - 1}, {"in_packets": "5"}],
        "bgp_neighbors": [{"state": " established "}],
    }

    [(total, is_down, detail)] = collect_tuples(
        spark.sql(statement, {"payload": json.dumps(snapshot)})
    )
    assert (total, is_down, json.loads(detail)) == (
        2**63 + 4,
        False,
        {"ts": None, "router": None, **snapshot},
    )
    assert collect_tuples(
        spark.sql(statement, {"payload": '{"bgp_neighbors": [null]}'})
    )[0][:2] == (0, True)
