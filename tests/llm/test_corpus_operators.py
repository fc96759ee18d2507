"""Corpus operators against plain Python on small rows made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cadenza.llm import bpe, exact_dedup, imatch, jaccard_join, line_dedup, mixing, quality, token_orc, transcripts, url_rules
from cadenza.llm.common import tokenizer_file
from cadenza.llm.components import connected_components

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, source string, n_lines long"


def made_up_texts(seed=3):
    """Invented documents: copies, near copies, shared lines and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 12, 60, 150]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 5])):
            near = list(base)
            near[rng.randrange(len(near))] = "edit%d" % rng.randrange(999)
            texts.append(" ".join(near).upper() if rng.random() < 0.3 else "  ".join(near))
    shared = [t + "\nShared Line \n" for t in texts[:12]]
    odd = [None, "", " ", "\n\n", "one", "x  y \n\t z", "don't  STOP  me 123!!", "word " * 20000, "\U0001f600 é́", texts[0], texts[0]]
    return texts + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["b", "a", None, "c"][i % 4], 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (7, 7), (200, 200), (101, 103), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == dict.fromkeys(range(61), 0) | dict.fromkeys([100, 101, 103], 100) | {200: 200}
    assert connected_components(spark, spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize(("words", "share", "block"), [(5, (80, 100), 1024), (4, (85, 100), 1), (2, (60, 100), 2)])
def test_jaccard_components(spark, docs, texts, words, share, block):
    sets = {}
    for i, text in texts.items():
        own = [w for w in re.split(f"[{SPACES}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = jaccard_join.jaccard_components(spark, docs, words=words, share=share, block=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(found) == len(texts) and len(set(root.values())) < len(root) - 5


def test_one_common_word_links_small_sets(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "x y"), (3, "y z"), (4, "v w"), (5, "w")], "doc_id long, text string")
    found = jaccard_join.jaccard_components(spark, docs, words=1, share=(50, 100)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_exact_copies(spark, docs, texts):
    groups = defaultdict(list)
    plain = {i: re.sub(f"[{SPACES}]+", " ", t) for i, t in texts.items()}
    for i, t in plain.items():
        groups[t].append(i)
    found = exact_dedup.mark_copies(spark, docs, bucket_bytes=500).collect()
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    assert {tuple(r) for r in found} == want and len(found) == len(texts)


def test_directory_splits_only_overfull_buckets():
    buckets = exact_dedup.grow_directory({0: 10, 1: 10, 2: 1, 12: 5}, 4, 12)
    assert buckets == [(4, 0), (4, 1), (3, 1), (2, 1), (1, 1)]


def test_colliding_hashes_are_told_apart():
    import pandas as pd

    rows = pd.DataFrame({"entry": [1, 2, 3], "hash": [5, 5, 5], "text": ["a", "b", "a"], "first_id": [9, 4, 7], "copies": [1, 2, 3]})
    assert exact_dedup.resolve_bucket(rows).values.tolist() == [[1, 7, 4], [2, 4, 2], [3, 7, 4]]


@pytest.mark.parametrize("bits", [1 << 12, 1 << 20])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, docs, texts, bits, keep_first):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    seen = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            seen[key(line)].add(i)
    out = line_dedup.drop_repeated_lines(spark, docs, min_docs=4, min_chars=2, keep_first=keep_first, filter_bits=bits)
    assert out.columns == ["doc_id", "text", "source", "n_lines", "_n_lines", "n_dropped"]
    dropped = 0
    for r in out.collect():
        lines, kept, held = texts[r["doc_id"]].split("\n"), [], set()
        for line in lines:
            k = key(line)
            bad = len(k) >= 2 and len(seen[k]) >= 4
            if not bad or (keep_first and min(seen[k]) == r["doc_id"] and k not in held):
                kept.append(line)
            held.add(k)
        assert (r["text"], r["_n_lines"], r["n_dropped"], r["n_lines"]) == ("\n".join(kept), len(lines), len(lines) - len(kept), 7)
        dropped += r["n_dropped"]
    assert dropped > 5


def test_bpe_equals_tiktoken_and_round_trips(spark, docs, texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.read_ranks(path)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = bpe.encode_texts(spark, docs, path)
    for r in bpe.decode_tokens(spark, encoded, path).collect():
        text = texts[r["doc_id"]]
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text and r["n_tokens"] == len(r["token_ids"]) // 4


def test_piece_cache_keeps_working_when_full():
    cache = bpe.PieceCache(lambda texts: [t.encode() + b"|" for t in texts], limit=1)
    assert [cache(["a b c"]), cache(["a c d", "a  d", "x\n \ny z"])] == [[b"a| b| c|"], [b"a| c| d|", b"a| | d|", b"x\n \ny z|"]]


def test_white_space_at_the_end_is_encoded_whole():
    cache = bpe.PieceCache(lambda texts: [t.encode() + b"|" for t in texts])
    assert cache(["a b  ", "a\n ", "a b "]) == [b"a b  |", b"a\n |", b"a| b| |"]


def test_token_files(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    token_orc.write_tokens(spark, docs, str(tmp_path / "ids"), path, 2)
    tokens = token_orc.read_tokens(spark, str(tmp_path / "ids"))
    at = 0
    for r in tokens.orderBy("doc_id").collect():
        ids = [*plain.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), ids)
        at += len(ids)
    plan = tokens.where("doc_id = 5")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5)" in plan


def test_fingerprints(spark, docs, texts):
    lexicon = imatch.build_lexicon(spark, docs, F.col("text"), band=(0.0, 0.9))
    rows = docs.select("doc_id", imatch.terms(F.col("text")).alias("t"))
    prints = imatch.fingerprints(rows, "doc_id", ["t"], lexicon)
    found = {r["doc_id"]: r["t"] for r in docs.select("doc_id").join(prints, "doc_id", "left").collect()}
    by_text = defaultdict(set)
    for i, t in texts.items():
        by_text[t].add(str(found[i]))
    assert all(len(x) == 1 for x in by_text.values()) and found[min(texts)] is not None
    a, b, none = "array(1L, null, 3L)", "array(1L, 2L, null)", "cast(null as array<bigint>)"
    like = [imatch.likeness(F.expr(x), F.expr(y)) for x, y in ((a, a), (a, b), (none, none), (a, none))]
    assert list(spark.range(1).select(*[c.alias(f"c{i}") for i, c in enumerate(like)]).first()) == [1.0, pytest.approx(1 / 3), 1.0, 0.0]


def test_short_texts_have_fingerprints_of_their_own(spark):
    """Every made-up word is in two texts of two words."""
    docs = spark.createDataFrame([(i, f"word{i} Word{(i + 1) % 40}") for i in range(40)], "doc_id long, text string")
    lexicon = imatch.build_lexicon(spark, docs, F.col("text"))
    rows = docs.select("doc_id", "text", imatch.terms(F.col("text")).alias("t"))
    prints = imatch.fingerprints(rows, "doc_id", ["t"], lexicon, ["text"])
    found = prints.select("text", imatch.fingerprint_text(F.col("t")).alias("t")).collect()
    assert lexicon.count() == len(found) == len({r["t"] for r in found}) == 40


def test_url_aliases(spark):
    """The pages and links are made up for this test."""
    rules = [url_rules.Rule("allow", "good.test", "/"), url_rules.Rule("block", "bad.test", "/x"), url_rules.Rule("block", "good.test", "/no/")]
    canonical = '<html><link href="https://bad.test/x/1" rel="canonical"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url=//good.test/ok">'
    pages = [
        (1, "http://A.Good.test/no/1?q", None, "h"),
        (2, "http://bad.test/x/1", None, "h"),
        (3, "http://mirror.test/a", canonical, "h"),
        (4, "https://www.mirror.test/a/#top", "", "h"),
        (5, "http://other.test/b", refresh, "h"),
        (6, "http://other.test/b.html", canonical, "h"),
        (7, None, canonical, "h"),
        (8, "no scheme", canonical, None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    judged = url_rules.judge_urls(spark, table, url_rules.declared_links(table), rules)
    found = {r["page_id"]: (r["_host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found[1] == ("a.good.test", "/no/1", "good.test/no/", "block")
    assert found[2] == ("bad.test", "/x/1", "bad.test/x", "block")
    # 5 and 6 are one page: it leads to an allowed and to a blocked one, and so do its aliases 3 and 4.
    assert [found[i][2:] for i in (3, 4, 5, 6)] == [(None, "allow")] * 4
    assert found[7] == found[8] == ("", "", None, "allow")
    only = table.where("page_id <= 4")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(spark, only, url_rules.declared_links(only), rules).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "block"}


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, None, 5, 40, 100]), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string")
    mixed = mixing.mix_sources(spark, docs, "size", "source").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(spark, docs.repartition(7), "size", "source").collect()))
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert r["taken"] == r["repeats"] * r["size"] and 0 <= r["repeats"] <= 3
        taken[r["pattern"][0]] += r["taken"]
        target[r["pattern"][0]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target) and len(target) == 4


def test_overlapping_sources_are_rerouted():
    flow = mixing.route_flow({("a",): 10, ("a", "b"): 10, ("b",): 1}, {"a": 12, "b": 11}, 3)
    assert flow[("a",)]["a"] >= 10 and sum(flow[("a", "b")].values()) + flow[("b",)]["b"] + flow[("a",)]["a"] == 23
    assert mixing.share_targets([10, 100], [5, 1], 110, 3) == [30.0, 80.0]


def test_quality_on_held_out_documents(spark):
    """Good texts are made-up sentences, bad ones the same words with symbols."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words if good else [w + "##" for w in words]), "en", int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality long")
    model = quality.fit_quality(spark, docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scored = quality.score_quality(spark, docs, model).where("doc_id >= 200").collect()
    assert np.mean([r["keep"] == bool(r["quality"]) for r in scored]) > 0.97
    nothing = quality.fit_quality(spark, docs, docs.where("false"))
    assert quality.score_quality(spark, docs.limit(3), nothing).select("score").distinct().first()["score"] == 1.0


def test_roles_of_held_out_transcripts(spark):
    """The transcripts are made up; a fifth of the turns have no marker."""
    rng = random.Random(5)

    def transcript():
        names, lines = rng.choice([("User: ", "Assistant: "), ("Q: ", "A: "), ("[human] ", "[ai] ")]), []
        for t in range(rng.randint(2, 6)):
            mark = "" if t and rng.random() < 0.2 else names[t % 2]
            said = ["is it so?"] if t % 2 == 0 else ["it is " * 30, "and more " * 30]
            lines += [(mark * (n == 0) + s, ("user", "assistant")[t % 2], n == 0) for n, s in enumerate(said)]
        return lines

    made = [(i, transcript()) for i in range(200)]
    table = spark.createDataFrame(made, "conv_id long, lines array<struct<text:string,role:string,first:boolean>>")
    model = transcripts.fit_roles(table.where("conv_id < 100"))
    plain = table.select("conv_id", F.array_join(F.transform("lines", lambda x: x["text"]), "\n").alias("text"))
    truth = {i: [r for _, r, first in lines if first] for i, lines in made}
    found = {r["conv_id"]: [t["role"] for t in r["turns"]] for r in transcripts.parse_transcripts(spark, plain, model).collect()}
    assert np.mean([found[i] == truth[i] for i in range(100, 200)]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, " "), (2, "hello")], "conv_id long, text string")
    assert [len(r["turns"]) for r in transcripts.parse_transcripts(spark, odd, model).collect()] == [0, 0, 1]


def test_empty_tables(spark, empty, tmp_path):
    assert jaccard_join.jaccard_components(spark, empty).count() == 0
    assert exact_dedup.mark_copies(spark, empty).count() == 0
    assert line_dedup.drop_repeated_lines(spark, empty, filter_bits=1 << 12).count() == 0
    assert bpe.encode_texts(spark, empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert mixing.mix_sources(spark, empty, "n_lines", "source").count() == 0
    assert imatch.build_lexicon(spark, empty, F.col("text")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality long")
    assert quality.score_quality(spark, empty, quality.fit_quality(spark, empty, labels)).count() == 0
    token_orc.write_tokens(spark, empty, str(tmp_path / "none"), tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_orc.read_tokens(spark, str(tmp_path / "none")).count() == 0
