"""Streaming BPE, tokenizer alignment and periodic runs against brute force, on texts invented here."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from cyclewise.llm import alignment, bpe, periods

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, tokens string, runs int"

#: Made up: long runs of one character, several scripts, special tokens written out, markers, line ends.
ODD = [
    None, "", " ", "\n\n", "a", "x" * 30_000, "gap" + " " * 20_000 + "gap", "<|endoftext|> and <|endoftext|>", "don't we'll 's's",
    "Ã" * 900, " ÃÂ" * 400, "日本語 の テキスト 𝒳 " * 30, "é è ▁ ▁▁ ü\n▁ñ", "a\x00b", "  lead\t\ttab \r\n end ", "0123456789" * 90, "word " * 9,
]


def made_up_texts():
    rng = random.Random(9)
    letters = "".join(rng.choice("etaoinshrdlu") for _ in range(5000))
    mixed = "".join(chr(rng.choice([97, 98, 32, 10, 39, 0x301, 0x661, 0x3000, 0x85, 0x2028, 0x1F600])) for _ in range(3000))
    return [*ODD, letters, mixed, ODD[9], ODD[9]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * k + 1, t, "x", 1) for k, t in enumerate(made_up_texts())], SCHEMA).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_byte_ids_equal_the_library(docs):
    library, texts = tokenizers.Tokenizer.from_file(BYTE_FILE), texts_of(docs)
    rows = bpe.encode_and_decode(docs, BYTE_FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_special_tokens_can_be_ordinary_text():
    library = tokenizers.Tokenizer.from_file(BYTE_FILE)
    library.encode_special_tokens = True
    codec = bpe.Codec(BYTE_FILE, specials=False)
    assert np.frombuffer(b"".join(codec.encode(ODD[7])), "<u4").tolist() == library.encode(ODD[7], add_special_tokens=False).ids


def test_lookahead_decides_the_first_token():
    codec, rng = bpe.Codec(BYTE_FILE), random.Random(2)
    assert bpe.sufficient_lookahead([("b", "c"), ("a", "b")]) == 3 and bpe.sufficient_lookahead([("a", "b"), ("b", "c")]) == 2
    for _ in range(300):
        start = bytes(rng.choice(b"etaoinshr") for _ in range(codec.lookahead))
        ends = [bytes(rng.choice(b"etaoinshr") for _ in range(rng.randrange(20))) for _ in range(3)]
        assert len({codec.merge(start + end)[0] for end in ends}) == 1


def test_any_ids_decode_like_the_library():
    library, codec, rng = tokenizers.Tokenizer.from_file(BYTE_FILE), bpe.Codec(BYTE_FILE), random.Random(4)
    for _ in range(200):
        ids = [rng.randrange(50257) for _ in range(30)]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def token_bytes(library, model):
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}

    def piece(k):
        return bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()

    return lambda k: bytes(byte[c] for c in library.id_to_token(k)), piece


def brute_alignment(text, library, model):
    """Token counts, groups as text, and links of one text."""
    none = (0, 0, 0, 0, "", Counter())
    if not text:
        return none
    of_a, of_b = token_bytes(library, model)
    a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    if not b"".join(map(of_a, a)) == b"".join(map(of_b, b)) == b" " + text.encode():
        return none
    a_ends, b_ends = (np.cumsum([len(f(k)) for k in ids]).tolist() for f, ids in ((of_a, a), (of_b, b)))
    groups, links, begun = [], Counter(), 0
    for end in sorted(set(a_ends) & set(b_ends)):
        left = [k for k, e in zip(a, a_ends) if begun < e <= end]
        right = [k for k, e in zip(b, b_ends) if begun < e <= end]
        groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        links.update((x, y) for x in left for y in right)
        begun = end
    return len(a), len(b), len(groups), links.total(), ";".join(groups), links


@pytest.mark.parametrize("hot", [1 << 20, 8])
def test_alignment_equals_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(alignment, "HOT_PAIRS", hot)
    library, model = tokenizers.Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    library.encode_special_tokens = True
    texts = [t if t is None else t[:400] for t in made_up_texts()] + ["the cat sat on the mat", "The mat, the cat!"] * 3
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    want = [brute_alignment(t, library, model) for t in texts]
    count = Counter(pair for w in want for pair in w[5])
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    got = alignment.with_support(alignment.align(df, BYTE_FILE, PIECE_FILE)).collect()
    assert len(got) == len(texts) and any(w[4] for w in want)
    for r in got:
        w = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == w[:5]
        assert r.n_best == sum(n for pair, n in w[5].items() if count[pair] == highest[pair[0]])
        assert r.count_sum == sum(n * count[pair] for pair, n in w[5].items())


def brute_runs(words, repeats, shortest):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("repeats,shortest", [(4, 6), (2, 2)])
def test_runs_equal_brute_force(spark, repeats, shortest):
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "a a a a a a", "A a A a A a A a", "x\ty\n\n x y x y x y  ", "same " * 20_000]
    for _ in range(600):
        n, letters = rng.choice([5, 12, 40, 130]), "abcdefghijklmnopqrst"[: rng.choice([1, 2, 3, 20])]
        words = [rng.choice(letters) for _ in range(n)]
        a = rng.randrange(n)
        p = rng.randint(1, 1 + (n - a) // repeats)
        texts.append(" ".join(words[:a] + [words[a + (i - a) % p] for i in range(a, n)] + rng.choices(letters, k=rng.choice([0, 9]))))
    texts += texts[-3:]
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = periods.collapse_runs(df, repeats, shortest).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        want = brute_runs(words, repeats, shortest) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert bpe.encode_and_decode(none, BYTE_FILE).isEmpty() and periods.collapse_runs(none).isEmpty()
    assert alignment.with_support(alignment.align(none, BYTE_FILE, PIECE_FILE)).isEmpty()
