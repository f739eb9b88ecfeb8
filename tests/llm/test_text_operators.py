"""Text operators against brute force, exact round trips and held-out rows, on small invented texts."""

import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.llm import lines, neighbours, packing, personal, pieces, quality, toolcalls, toxicity, urls

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, source string, n_lines string"

#: Made up: white space of all kinds, repeated lines and windows, very long words, several scripts.
ODD = [
    None, "", " ", "\n\n", "a", "  lead and trail  ", "tab\tand\x0bmore\x0c\r\n x", "x" * 50_000, "é è ▁ ▁▁ ü\n▁ñ", "a  b   c \n  d\n\n\n e ",
    "one two three four five six one two three four five", "same " * 700, "A line that is long enough to be shared by many texts.\nrest",
    "  a LINE that is long enough to be shared by many texts.\t\nother\nA line that is long enough to be shared by many texts.",
    "# * $ % & | < > !", "日本語 の テキスト 𝒳", "a b c　 d", "<|endoftext|> <s> </s>", "word " * 9, "word\x00null", "gap" + " " * 200_000 + "gap",
]


@pytest.fixture(scope="module")
def docs(spark):
    shared = [f"A line that is long enough to be shared by many texts.\nown line {k}" for k in range(6)]
    texts = ODD + shared + [ODD[10]] * 2
    rows = [(3 * k + 1, t, None if k % 5 == 0 else f"s{k % 3}", "old") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_shared_lines_leave_all_but_their_last_holder(docs):
    want, holders = {}, defaultdict(set)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(WHITE).translate(lower)

    texts = texts_of(docs)
    for i, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    for i, text in texts.items():
        split = text.split("\n")
        kept = [x for x in split if len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        want[i] = ("\n".join(kept), len(split), len(split) - len(kept))
    got = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs).collect()}
    assert got == want and sum(x[2] for x in want.values()) > 5


def test_piece_ids_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = texts_of(docs)
    for r in pieces.encode_and_decode(docs, path).collect():
        ids = model.encode(texts[r.doc_id])
        assert list(r.ids) == ids and r.decoded == model.decode(ids)


def test_quality_counts_equal_brute_force(docs):
    texts = texts_of(docs)
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        filled = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text[:60]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and not (r.base_failed and r.kept)


def test_accepted_documents_are_those_judged_good(spark):
    base = quality.MOSTLY_REPEATED
    texts = [t for t in ODD if t is None or len(t) < 2000] + ["# $ & " * 20, "plain words stand here in one short line of text today"]
    docs = spark.createDataFrame([(k, t, "s", "old") for k, t in enumerate(texts)], SCHEMA)
    want = {r.doc_id for r in quality.judge(docs, base=base).where("kept").collect()}
    kept = quality.accepted(docs, base=base)
    assert {r.doc_id for r in kept.collect()} == want and want and kept.columns == docs.columns


def test_packed_pieces_restore_every_document(docs):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = tokenizers.Tokenizer.from_file(path)
    model.encode_special_tokens = True
    texts, size = texts_of(docs), 256
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, size=size).collect():
        found[r.doc_id].append((r.start, bytes(r.tokens), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(model.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(x[1] for x in sorted(found[i])) == ids and {4 * x[2] for x in found[i]} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size and end & (end - 1) == 0
    assert sum(sum(n for _, n in p) == size for p in sequences.values()) >= len(sequences) - 8


def test_windows_keep_the_target_proportions(spark):
    rows = [(k, "word " * 60, "big" if k % 4 else "small", "") for k in range(400)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = Counter()
    for r in packing.pack(spark.createDataFrame(rows, SCHEMA), path, size=1024).collect():
        tokens[r.sequence_id // 4, r.source] += r.length
    for window in range(max(w for w, _ in tokens)):
        assert abs(tokens[window, "small"] / 4096 - 0.25) < 0.03


@pytest.mark.parametrize("shares", [None, {"big": 1.0, "small": 1.0}])
def test_late_blocks_keep_the_target_proportions(spark, monkeypatch, shares):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 1 << 13)
    rng = random.Random(5)
    rows = [(k, "word " * rng.randint(5, 120), ("big", "big", "small", None)[k % 4], "") for k in range(4000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens, of_source = Counter(), Counter()
    for r in packing.pack(spark.createDataFrame(rows, SCHEMA), path, size=1024, shares=shares).collect():
        tokens[r.sequence_id // 4, r.source] += r.length
        of_source[r.source] += r.length
    total, small = sum(of_source.values()), of_source["small"]
    assert total > 25 * packing.BLOCK_TOKENS
    for window in range(total // 4096):
        got = [tokens[window, s] / 4096 for s in ("big", "small", None)]
        want = [of_source[s] / total for s in ("big", "small", None)]
        if shares:  # the small source runs out first, and the one without a share comes last
            ends = [2 * small, small + of_source["big"]]
            if any(abs(4096 * window + 2048 - end) < 4096 for end in ends):
                continue
            want = [0.5, 0.5, 0] if 4096 * window < ends[0] else [1, 0, 0] if 4096 * window < ends[1] else [0, 0, 1]
        assert max(abs(g - w) for g, w in zip(got, want)) < 0.06, window


def luhn(number):
    digits = [int(x) for x in number if x.isdigit()][::-1]
    return sum(x if k % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for k, x in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up for the test.
    card, phone, address, day = "4201974295263078", "+1 (603) 555-4275", "83.64.220.33", "2024-02-29"
    rows = [
        (1, f"pay {card}, call {phone}.", None, None), (2, f"{card} from {address} on {day}", None, None),
        (3, "not a card 4201974295263079, nor a day 2023-02-30", None, None), (4, None, None, None), (5, "", None, None),
        (6, "write to ann.lee@mail3.example.com", None, None), (7, "a" * 200_000 + " 1.2.3", None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.text for r in personal.pseudonymize(df, "key").collect()}
    first, second = re.findall(r"\d{16}", got[1] + " " + got[2])
    assert first == second != card and luhn(first)
    assert re.fullmatch(r"pay \d{16}, call \+1 \(603\) \d{3}-\d{4}\.", got[1]) and phone not in got[1]
    assert address not in got[2] and re.search(r" from (\d{1,3}\.){3}\d{1,3} on \d{4}-\d\d-\d\d$", got[2]) and day not in got[2]
    assert [got[k] for k in (3, 4, 5, 7)] == [r[1] for r in rows if r[0] in (3, 4, 5, 7)]
    assert "ann.lee" not in got[6] and got[6].endswith("@mail3.example.com")


def test_cards_beside_other_numbers_are_replaced(spark):
    # All card numbers here are made up for the test.
    texts = [
        "{4111 1111 1111 1111} 12/27", "{4111 1111 1111 1111} 123", "7 {4111111111111111}", "2024 {4111 1111 1111 1111}, 5",
        "12 345 {4111-1111-1111-1111} 99 {4201974295263078} 1", "{2024-02-29} {4111 1111 1111 1111} {2024-03-01}", "1 2 3 " * 20_000 + "end",
    ]
    df = spark.createDataFrame([(k, re.sub("[{}]", "", t), None, None) for k, t in enumerate(texts)], SCHEMA)
    for r in personal.pseudonymize(df, "key").collect():
        secrets = re.findall("{(.*?)}", texts[r.doc_id])
        plain = [re.escape(x) for x in re.split("{.*?}", texts[r.doc_id])]
        new = re.fullmatch(plain[0] + "".join(f"(.{{{len(a)}}}){b}" for a, b in zip(secrets, plain[1:])), r.text).groups()
        assert r.n_replaced == len(secrets) and all(a != b and len(a) == len(b) for a, b in zip(new, secrets))
        assert all(luhn(x) for x in new if len(x) > 10)


def test_other_forms_of_phones_and_dates_are_replaced(spark):
    # All numbers and dates here are made up for the test.
    texts = ["call +44 20 7946 0958.", "call 603 555 4275 now", "born 12/03/1984, 25/12/1984", "born 4 March 1984", "on 12.03.1984.", "1984-03-12 and 03/12/1984"]
    clean = ["version 1.2.2024", "rows 100 200 3000 40", "4 Marching bands 1984", "99/99/1984", "ratio 12/03", "+12 points"]
    df = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts + clean)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_replaced) for r in personal.pseudonymize(df, "key").collect()}
    shape = [re.sub("(January|February|March|April|May|June|July|August|September|October|November|December)", "M", re.sub(r"\d", "9", t)).replace("99 M", "9 M") for t, _ in (got[k] for k in range(len(texts)))]
    assert shape == [re.sub("March", "M", re.sub(r"\d", "9", t)) for t in texts]
    assert [got[k][1] for k in range(len(texts))] == [1, 1, 2, 1, 1, 2] and all(got[k][0] != t for k, t in enumerate(texts))
    assert [got[len(texts) + k] for k in range(len(clean))] == [(t, 0) for t in clean]
    one, other = got[5][0].split(" and ")
    assert f"{one[5:7]}/{one[8:]}/{one[:4]}" == other  # the same day in two forms
    assert personal.pseudonymize(df, "other key").where("doc_id = 0").first().text != got[0][0]


def test_pseudonyms_never_merge_values(spark):
    numbers = spark.range(0, 20_000).select("id", F.format_string("555-%03d-%04d", F.col("id") % 2, F.floor(F.col("id") / 2)).alias("text"))
    changed = personal.pseudonymize(numbers, "key")
    assert changed.select("text").distinct().count() == 20_000


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    plain, bad = [f"word{k}" for k in range(300)], ["zorgish", "zorglike", "blarg", "blargful"]  # invented insults
    rows = []
    for k in range(900):
        sentences = [" ".join(rng.choices(plain, k=12)) for _ in range(rng.randint(1, 8))]
        if k % 6 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(bad)
        rows.append((k, ". ".join(sentences) + ".", int(k % 6 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df.where("doc_id % 5 > 0"))
    scored = {r.doc_id: r for r in toxicity.score(df.unionByName(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], df.schema)), model).collect()}
    held = [k for k in range(900) if k % 5 == 0]
    right = sum((scored[k].score >= 0.5) == (k % 6 == 0) for k in held)
    assert right >= 0.95 * len(held) and scored[-1].score == scored[-2].score == 0
    assert all(any(b in s.text for b in bad) for k in held for s in scored[k].offending)
    assert toxicity.score(df, toxicity.train(df, df.limit(0))).where("score > 0.001").isEmpty()

    # A clean text of a million characters stays clean, and one offending sentence in it is still found.
    clean = " ".join(" ".join(rng.choices(plain, k=12)) + "." for _ in range(13_000))
    long = spark.createDataFrame([(1, clean, 0), (2, clean + " blarg you zorgish one.", 1), (3, clean, 0)], df.schema)
    got = {r.doc_id: r.score for r in toxicity.score(long, model).collect()}
    assert len(clean) > 1_000_000 and got[1] == got[3] < 0.5 < got[2]
    assert toxicity.score(df.limit(0), model).isEmpty()


def test_weak_evidence_does_not_add_up_with_length():
    for n in (1, 10, 1000, 1_000_000):
        assert toxicity.document_scores(np.full(n, 0.01), np.array([0, n]))[0] < 0.4
    few = np.array([0.9, 0.5, 0.001])
    assert toxicity.document_scores(few, np.array([0, 2, 2, 3])).tolist() == pytest.approx([0.95, 0, 0.001], rel=0.01)


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 24))
    vectors[100:400] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(3000, None), (3100, [0.0] * 24), (3200, [float("nan")] * 24), (3300, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort([np.arange(3000), distance])[:10]
        hits += len({v for v, _ in got[q]} & set(best.tolist()))
        assert all(abs(distance[v] - s) < 1e-9 for v, s in got[q]) and len(got[q]) == 10
    assert set(got) == set(range(0, 3000, 100)) and hits >= 0.95 * 300
    few = neighbours.nearest(df.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2, 3} and neighbours.nearest(df.limit(0), F.lit(True)).isEmpty()


def test_urls_by_rule_and_by_links(spark):
    def page(i, url, *to):
        return (i, url, "".join(f'<a href="http://{h}/x">' for h in to))

    rows = [
        page(1, "http://A.good.org/x?q", "friend.net"), page(2, "https://good.org/bad/1#f"), page(3, "http://friend.net", "a.good.org"),
        page(4, "http://spam.net/a", "good.org", "good.org"), page(5, None), page(6, "no scheme/x"), page(7, "http://notgood.org/bad/"), page(8, "http://alone.net/"),
    ]
    rules = (urls.Rule("allow", "good.org/"), urls.Rule("block", "good.org/bad/"))
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("a.good.org", "/x", "good.org/", "allow") and got[2] == ("good.org", "/bad/1", "good.org/bad/", "block")
    assert got[3] == ("friend.net", "", None, "allow") and got[4] == ("spam.net", "/a", None, "block")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7][2] is None and got[8][3] == "allow"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up tool calls.
    def call(i, name, arguments):
        return f'{{"name": "{name}", "id": "{i}", "arguments": {arguments}}}'

    texts = [
        ("tool_call", call("b", "open", '{"page": 2, "document": "$a"}')), ("tool_call", call("a", "search", '{"query": "x"}')),
        ("tool", '{"tool_call_id": "a", "content": {"z": 1, "b": [2]}}'), ("tool", '{"tool_call_id": "b", "content": "t"}'),
        ("tool_call", call("c", "open", '{"document": "$d", "page": 1}')), ("tool_call", call("d", "open", '{"document": "$c", "page": 1}')),
        ("tool_call", call("e", "search", '{"query": 5}')), ("tool_call", call("f", "search", "{}")), ("tool_call", "{broken"), ("user", "hi"),
        ("tool_call", call("a", "search", '{"query": "again"}')), ("tool_call", call("g", "search", '{"query": "$nobody"}')), ("tool_call", None),
    ]
    df = spark.createDataFrame([(1, k, role, text) for k, (role, text) in enumerate(texts)], "conv_id long, turn long, role string, text string")
    tools = {"search": {"query": "string"}, "open": {"document": "string", "page": "integer"}}
    got = {r.turn: r for r in toolcalls.link_tool_calls(df, tools).collect()}
    assert {k: r.problem for k, r in got.items()} == {
        0: None, 1: None, 4: "cycle", 5: "cycle", 6: "wrong type", 7: "missing argument", 8: "not JSON", 10: "repeated id", 11: "missing call", 12: "not JSON",
    }
    assert got[1].step == 0 and got[0].step == 1 and got[0].result_turn == 3
    assert got[1].record == '{"arguments":{"query":"x"},"id":"a","name":"search","result":{"b":[2],"z":1}}'


def test_every_message_keeps_its_whole_text(spark):
    # Made-up chat turns and tool calls.
    long = 'a "quoted" word, ' * 300 + 'and "$a'
    texts = [
        ("system", "be brief"), ("user", long), ("tool_call", json.dumps({"name": "search", "id": "b", "arguments": {"query": long}})),
        ("tool", json.dumps({"tool_call_id": "b", "content": long})), ("assistant", None), ("tool", '{"tool_call_id": "x", "content": 1}'),
        ("tool_call", "{broken"), ("tool", "broken}"), (None, "who?"),
    ]
    df = spark.createDataFrame([(1, k, role, text) for k, (role, text) in enumerate(texts)], "conv_id long, turn long, role string, text string")
    got = {r.turn: r for r in toolcalls.format_conversations(df, {"search": {"query": "string"}}).collect()}
    assert [got[k].role for k in range(len(texts))] == [role for role, _ in texts]
    for k in (0, 1, 4, 6, 7, 8):
        assert json.loads(got[k].record) == {"content": texts[k][1], "role": texts[k][0]}
    assert json.loads(got[2].record) == {"arguments": {"query": long}, "id": "b", "name": "search", "result": long}
    assert json.loads(got[3].record) == json.loads(texts[3][1]) and got[2].result_turn == 3
    assert {k: r.problem for k, r in got.items() if r.problem} == {5: "no call", 6: "not JSON", 7: "not JSON"}


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for df in (lines.drop_shared_lines(none), quality.judge(none), personal.pseudonymize(none, "k"), packing.pack(none, tokenizer)):
        assert df.isEmpty()


def test_repeated_messages_give_one_row_each(spark):
    # Made-up chat turns and tool calls.
    call = json.dumps({"name": "search", "id": "a", "arguments": {"query": "x"}})
    used = json.dumps({"name": "search", "id": "b", "arguments": {"query": "$a"}})
    result = json.dumps({"tool_call_id": "a", "content": 1})
    rows = [(1, 0, "user", "hi"), (1, 1, "tool_call", call), (1, 2, "tool", result), (1, 3, "tool_call", used), (2, 1, "tool_call", call)] * 3
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tools = {"search": {"query": "string"}}
    got = toolcalls.format_conversations(df, tools).collect()
    assert Counter((r.conv_id, r.turn) for r in got) == Counter(r[:2] for r in rows)
    assert {(r.conv_id, r.turn, r.step, r.problem) for r in got if r.role == "tool_call"} == {(1, 1, 0, None), (1, 3, 1, "no result"), (2, 1, 0, "no result")}
    assert toolcalls.format_conversations(df.limit(0), tools).isEmpty()


def test_conversations_with_odd_rows_keep_every_message(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "conversations.parquet")
    if os.path.exists(path):
        messages = spark.read.parquet(path)
        assert toolcalls.format_conversations(messages, {}).count() == messages.count()
