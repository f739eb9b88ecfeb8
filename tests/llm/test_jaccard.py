"""The Jaccard join against brute force, on rows built here."""

import random

import pytest

from cyclewise.llm.jaccard import jaccard_components, keep_one_of_each, parts, shared_parts

SCHEMA = "doc_id long, text string, node string, keys int"


def brute(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = [x.lower() for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    top = {i: i for i in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {(i, len(sets[i]), find(i)) for i in ids}


def made_up_rows():
    """Invented word sequences: a dense group of near copies, chains, exact copies, short and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for base in range(6):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([12, 40, 150, 400]))]
        for copy in range(25):
            edited = list(text)
            for _ in range(copy % 6):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append(" ".join(edited))
            text = edited if base % 2 else text  # half of the groups drift like a chain
    rows += [rows[0]] * 5 + [rows[3].upper(), None, "", " \n\t ", "one", "ONE", "one two", "two one", "same " * 300, "same " * 50]
    return [(7 * k + 3, text, "x", 1) for k, text in enumerate(rows)]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
def test_components_equal_brute_force(spark, size, percent):
    rows = made_up_rows()
    got = jaccard_components(spark.createDataFrame(rows, SCHEMA).repartition(5), size, percent).collect()
    assert {tuple(r) for r in got} == brute(rows, size, percent) and len(got) == len(rows)


def test_one_document_of_each_component_stays(spark):
    rows = [(1, "a b c d e f", "x", 1), (2, "A b c\nd e f", "y", 2), (3, None, None, None), (4, "", "z", 3)]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node", "keys"] and {r.doc_id for r in kept.collect()} == {1, 3, 4}


def test_empty_table_and_repeated_rows(spark):
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(5, "a b c d e f", "x", 1)] * 2, SCHEMA)
    assert [tuple(r) for r in jaccard_components(twice).collect()] == [(5, 2, 5)] * 2


def test_parts_travel_once(spark):
    rows = [(1, "a b c d e f g", "x", 1), (2, "A b c d e f g", "y", 2), (3, "a b c d e f h", "z", 3), (4, "p q r s t u v", "z", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    keys = parts(docs, 3, 60)
    assert keys.count() == keys.distinct().count()
    shared = shared_parts(docs.repartition(3), 3, 60)
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    members = keys.groupBy("key").agg({"node": "count"}).where("`count(node)` > 1").select("key")
    assert {tuple(r) for r in shared.collect()} == {tuple(r) for r in keys.join(members, "key").collect()} != set()
