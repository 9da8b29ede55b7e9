import json
import random

from pyspark.sql import functions as F

from feedlens.llm import phrase_fingerprints as pf
from feedlens.llm import tool_calls as tc

from .made_up import ODD, documents, sentence


def test_phrases_are_those_of_a_dictionary_parse():
    assert pf.phrases("abababa") == {"a", "b", "ab", "aba"}
    assert pf.phrases("") == set()


def test_likeness_is_near_the_share_of_common_phrases():
    rng, off = random.Random(1), []
    for _ in range(60):
        a = sentence(rng, n=200)
        b = a[:rng.randrange(len(a))] + sentence(rng, n=100)
        one, other = pf.phrases(a), pf.phrases(b)
        off.append(abs(pf.shared_phrases(pf.signature(a), pf.signature(b)) - len(one & other) / len(one | other)))
    assert sum(off) / len(off) < 0.06


def test_fingerprint_columns(spark):
    found = documents(spark, [*ODD, "same", "same"]).withColumn("f", pf.fingerprint(F.col("text")))
    rows = found.withColumn("own", pf.likeness(F.col("f"), F.col("f"))).orderBy("doc_id").collect()
    assert rows[0].f == rows[1].f == "" and rows[-1].f == rows[-2].f and {r.own for r in rows} == {1.0}


def test_calls_are_linked_ordered_and_checked(spark):
    """Tools, calls and results are made up."""
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 9}},
              "additionalProperties": False}
    calls = [(1, 5, "c", "find", '{"q":"é","n":3}', "b"), (1, 1, "b", "find", '{"n":"x","z":1}', "a"), (1, 9, "a", "find", '{"q":1}', None),
             (1, 2, "loop", "find", '{"q":"x","n":10}', "loop"), (1, 3, "lost", "none", "{", "missing"), (2, 0, "a", "find", None, None),
             (None, None, None, None, None, None), (2, 0, "a", "find", None, None)]
    results = [(1, 12, "a", "y"), (1, 11, "a", "z"), (1, 6, "c", "r"), (None, None, None, "r"), (1, 8, "gone", "r")]
    made = (spark.createDataFrame(calls, "conv_id bigint, turn bigint, call_id string, name string, arguments string, after string"),
            spark.createDataFrame(results, "conv_id bigint, turn bigint, call_id string, result string"),
            spark.createDataFrame([("find", json.dumps(schema))], "name string, schema string"))
    found = tc.linked_calls(made[0], *made).collect()
    by = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(calls) + 2 and [r.errors for r in found].count(["no call"]) == 2
    assert by[1, "gone"].turn == 8 and by[1, "gone"].message == '{"id":"gone","result":"r"}'
    assert [by[1, c].depth for c in ("a", "b", "c", "loop", "lost")] == [0, 1, 2, None, 0]
    assert by[1, "c"].errors == [] and by[1, "c"].message == '{"arguments":{"n":3,"q":"é"},"id":"c","name":"find","result":"r"}'
    assert by[1, "b"].errors == ["$.q: missing", "$.n: not of type integer", "$.z: unknown", "no result"]
    assert by[1, "a"].errors == ["$.q: not of type string"] and json.loads(by[1, "a"].message)["result"] == ["z", "y"]
    assert by[1, "lost"].errors == ["unknown tool", "no result"] or by[1, "lost"].errors == ["arguments are not JSON", "no result"]
    assert tc.linked_calls(made[0].limit(0), made[0], made[1].limit(0), made[2]).count() == 0


def test_long_chain_of_calls(spark):
    calls = spark.createDataFrame([(1, f"c{i}", f"c{i - 1}" if i else None) for i in range(100)], "conv_id bigint, call_id string, after string")
    assert {r.call_id: r.depth for r in tc.call_depths(calls, calls).collect()} == {f"c{i}": i for i in range(100)}


def test_calls_that_need_several_others(spark):
    needs = {"a": "", "b": "a", "c": "b", "d": "a", "e": "cd", "f": "ea", "g": "fh", "h": "ag", "i": "ha", "j": "x"}
    calls = spark.createDataFrame([(1, c) for c in needs], "conv_id bigint, call_id string")
    edges = spark.createDataFrame([(1, c, a) for c, before in needs.items() for a in before], "conv_id bigint, call_id string, after string")
    assert {r.call_id: r.depth for r in tc.call_depths(calls, edges).collect()} == {
        "a": 0, "b": 1, "c": 2, "d": 1, "e": 3, "f": 4, "g": None, "h": None, "i": None, "j": 0}


def test_odd_arguments_and_schemas_are_reported():
    """Arguments and schemas are made up."""
    def errors(arguments, schema):
        return tc.checked(arguments, schema if schema is None else json.dumps(schema))[1]

    either = {"properties": {"q": {"type": ["string", "null"]}}}
    assert errors('{"q":null}', either) == errors('{"q":"x"}', either) == []
    assert errors('{"q":1}', either) == ["$.q: not of type string or null"]
    assert errors('{"q":true}', {"properties": {"q": {"type": ["integer", "boolean"]}}}) == []
    assert errors("1", {"type": "money"}) == ["$: the schema has an unknown type money"]
    for broken in ([1], "x", 5, {"properties": 3}, {"required": 1}, {"minimum": "a"}, {"type": [{}]}):
        assert errors('{"a":1}' if broken != {"minimum": "a"} else "2", broken) == ["the tool's schema is broken"]
    assert tc.checked("{}", "{")[1] == ["the tool's schema is broken"]
    assert errors('{"q":"\\ud83d"}', {}) == ["arguments hold half a character"]
    assert tc.canonical(json.loads('{"q":"\\ud83d \\ud83d\\ude00"}')) == '{"q":"\\ud83d \U0001F600"}'
    assert errors("[" * 100_000, {}) == ["arguments are not JSON"]


def test_results_without_ids_stay_separate(spark):
    """Calls and results are made up."""
    calls = spark.createDataFrame([(1, 1, "a", "find", '{"q":"\\ud83d"}', None)],
                                  "conv_id bigint, turn bigint, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, None, "x"), (1, 2, None, "x"), (None, 3, "a", "y"), (1, 4, "a", "z")],
                                    "conv_id bigint, turn bigint, call_id string, result string")
    found = tc.linked_calls(calls, calls, results, spark.createDataFrame([("find", "{}")], "name string, schema string")).collect()
    assert sorted(r.message for r in found) == ['{"arguments":{"q":"\\ud83d"},"id":"a","name":"find","result":"z"}', '{"id":"a","result":"y"}',
                                                *['{"id":null,"result":"x"}'] * 2]
