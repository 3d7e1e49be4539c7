import hashlib
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import (bin_slack, byte_bpe, components, discriminant, hilbert_shards, line_cleaning, linked_secrets,
                         output_codes, overlap_tokens, shingle_join, trie_owners)

BYTE_BPE = "byte_bpe_50k.json"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Word", "word", "a  b\t c", "é" * 700, "ab" * 900, "<|endoftext|>",
             " x <|endoftext|>  y\n", "I'll 'S 12 ³½", "中文字 😀", "the same text", "The same Text"]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents with nulls, repeated rows and ids, and clashing names."""
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)] + [(3, "the same text", "x", 0), (None, "word", None, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, group_id int")


def test_byte_bpe_equals_the_library(odd):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    rows = odd.select("text", byte_bpe.encode_text(F.col("text"), BYTE_BPE).alias("ids")).select(
        "text", "ids", byte_bpe.decode_ids(F.col("ids"), BYTE_BPE).alias("back")).collect()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == library.decode(want, skip_special_tokens=False)


def test_long_words_take_the_same_merges():
    codec = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    random = np.random.default_rng(1)
    for _ in range(40):
        word = bytes(random.choice(list(b"aeinrst"), 200).tolist())
        assert codec.parts(word) == codec._long_parts(word)


def test_chunked_counts_equal_whole_counts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    small = overlap_tokens.ChunkedCounter(path, chunk=60, overlap=6)
    texts = [t or "" for t in ODD_TEXTS] + ["lorem ipsum  dolor\nsit " * 60, "a" * 500, " " * 400, "中é" * 200 + " x"]
    assert small.counts(texts) == [len(small.model.encode(t)) for t in texts]


def test_long_runs_after_a_first_line():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    runs = ["=" * 5000, "-" * 5003, "_" * 4999, "a" * 5001, "acgt" * 1250, "中" * 3000]
    texts = [first + run + last for run in runs for first in ("x\n", "é\n", "one line\n\n") for last in ("", "\nend")]
    for chunk, overlap in ((60, 6), (1000, 100)):
        counter = overlap_tokens.ChunkedCounter(path, chunk, overlap)
        assert counter.counts(texts) == [len(counter.model.encode(t)) for t in texts]


def test_bins_reach_the_best_sum():
    random = np.random.default_rng(2)
    for _ in range(60):
        counts = {int(n): int(random.integers(1, 4)) for n in random.integers(1, 40, 5)}
        found = bin_slack.best_combination(counts, 40)
        first = max(counts)
        assert first in found and all(k <= counts[n] for n, k in found.items())
        sums = {sum(n * k for n, k in zip(counts, ks)) for ks in itertools.product(*(range(c + 1) for c in counts.values()))
                if ks[list(counts).index(first)]}
        assert sum(n * k for n, k in found.items()) == max(s for s in sums if s <= 40)


def test_packing_places_every_token_once(odd):
    rows = bin_slack.pack(bin_slack.token_pieces(odd, BYTE_BPE, capacity=64), capacity=64).collect()
    assert sum(r.start == 0 for r in rows) == odd.count()
    by_sequence = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 64
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert bin_slack.pack(bin_slack.token_pieces(odd.limit(0), BYTE_BPE)).count() == 0


def test_trie_finds_what_was_inserted():
    trie, keys = trie_owners.PatriciaTrie(), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcabc"]
    for k in keys * 2:
        trie.terminal(k).owner = k
    assert sorted(trie.owners()) == sorted(keys)


def test_equal_texts(odd):
    rows = trie_owners.duplicate_groups(odd).collect()
    assert len(rows) == odd.count() and sum(r.kept for r in rows) == len({(t or "").lower() for t in ODD_TEXTS})
    same = [r for r in rows if r.text_sha256 == hashlib.sha256(b"the same text").hexdigest()]
    assert {(r.keep_id, r.group_size) for r in same} == {(15, 3)} and [r.doc_id for r in same if r.kept] == [15]
    assert trie_owners.drop_duplicates(odd).columns == odd.columns
    assert trie_owners.duplicate_groups(odd.limit(0)).count() == 0


def test_languages_and_codes(spark, odd):
    words = {"one": "alpha beta gamma delta", "two": "ququ wuwu zuzu kuku", "six": "ist und nicht der"}
    rows = [(f"{w} {w}", k) for k, v in words.items() for w in v.split()]
    model = output_codes.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(v)[0] for v in words.values()] == list(words)
    found = [r.f for r in odd.select(output_codes.identify(F.col("text"), model).alias("f")).collect()]
    assert found[0].lang == found[1].lang == found[3].lang == "und" and found[0].score == 0
    for n in (2, 4, 9):
        code = output_codes.codewords(n)
        assert len({tuple(c) for c in code}) == n
    nothing = output_codes.fit(odd.limit(0).withColumn("lang", F.lit("x")))
    assert odd.select(output_codes.identify(F.col("text"), nothing)["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_quality_scores(spark):
    # Made-up texts: prose against a repeated word.
    rows = [(" ".join(f"w{(i * 7 + k) % 50}" for k in range(60)) + ".", 1) for i in range(20)]
    rows += [("spam " * (40 + i), 0) for i in range(20)]
    df = spark.createDataFrame(rows, "text string, label int").withColumn(
        "features", discriminant.document_statistics(F.col("text")))
    model = discriminant.fit(df)
    out = df.select("label", discriminant.quality_score(F.col("features"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.label == 1) for r in out)
    assert discriminant.fit(df.limit(0)).scores(np.zeros((1, 13)))[0] == 0.5
    assert discriminant.fit(df.filter("label = 1")).scores(np.zeros((1, 13)))[0] == 1


def test_linked_secrets(spark):
    # Made-up credentials.
    key, weak = "AKIA" + "ABCDEFGH23456789", "aB3" * 9
    texts = [f"id {key} then {weak} end", f"only {weak} here", f"{key}\n\n{weak}", f"see https://host/x {weak}",
             "password = 'abcdefghijkl' token:short secret=token:abcdefghijklmno", f"é {'0af' * 6}", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", linked_secrets.span_list(linked_secrets.secret_spans(F.col("text"))).alias("s"),
                     linked_secrets.masked(F.col("text")).alias("m")).orderBy("i").collect()
    assert rows[0].s == f"access:3:23,linked:29:{29 + len(weak)}"
    assert rows[0].m == "id [SECRET] then [SECRET] end"
    assert [r.s for r in rows[1:4]] == ["", "access:0:20", f"linked:19:{19 + len(weak)}"]
    assert rows[4].s == "assign:0:24" and rows[5].s == "hex:2:20" and rows[6].s == rows[7].s == ""
    assert rows[6].m is None and rows[1].m == texts[1]


def test_masks_leave_no_part_of_a_secret(spark):
    # Made-up credentials.
    weak, sign, run = "aB3" * 9, "x1-Y2_z3-" * 4, "0af" * 6
    cases = {
        f"https://host/x token=eyJh.{weak}.{sign} end": "https://host/x token=[SECRET] end",
        f"https://host/x Zz9{run}{weak} end": "https://host/x [SECRET] end",
        f"https://host/x {weak}{' ' * 300}\n\n{weak}, {weak}": f"https://host/x [SECRET]{' ' * 300}\n\n[SECRET], [SECRET]",
        "secret=token:abcdefghijklmno é password = 'abcdefghijkl'": "secret=token:[SECRET] é password = '[SECRET]'",
        f"é {run} " * 1500: "é [SECRET] " * 1500,
        "no secret": "no secret", "": "", None: None}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, text string")
    found = df.select("i", linked_secrets.masked(F.col("text")).alias("m")).orderBy("i").collect()
    assert [r.m for r in found] == list(cases.values())


def test_line_rules_and_counts(spark):
    prose = "A plain sentence that says something. "
    texts = [prose * 3 + "\nHome | News | Sport | Contact", "Home | News | Sport | Contact | More\nHi.", "", "a b c a b c d"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", line_cleaning.cleaned(F.col("text")).alias("c"),
                     line_cleaning.document_counts(F.col("text")).alias("n")).orderBy("i").collect()
    assert [r.c.kept for r in rows] == [True, False, True, True] and rows[0].c.text == prose * 3
    assert rows[3].n.n_repeat_words == 6 and rows[3].n.n_words == 7 and rows[2].n.n_words == 0


def test_long_texts_have_no_false_repeats(spark):
    # The hashes of "n7701787 x y" and "n10983070 x y" differ in their last 17 bits only.
    words = [f"w{i}" for i in range(70_000)]
    text = " ".join(["n7701787 x y", *words, "n10983070 x y"])
    df = spark.createDataFrame([(0, text), (1, f"{text} w5 w6 w7")], "i int, text string")
    rows = df.select("i", line_cleaning.document_counts(F.col("text")).alias("n")).orderBy("i").collect()
    assert [r.n.n_repeat_words for r in rows] == [0, 6]


def test_one_run_of_marks_is_no_shouting(spark):
    lines = ["###### Heading", "Stop!!!!!! he said", "win!! now!! here!!", "** a ** b ** c"]
    text = spark.createDataFrame([("\n".join(lines),)], "text string")
    assert text.select(line_cleaning.clean_lines(F.col("text"))).first()[0] == lines[:2]


def test_hilbert_neighbours_and_even_shards(spark):
    cells = spark.range(512).select("id", *(F.expr(f"cast((id div {8 ** k}) % 8 as int)").alias(f"c{k}") for k in range(3)))
    placed = cells.withColumn("at", hilbert_shards.hilbert_index([F.col(f"c{k}") for k in range(3)], bits=3))
    path = [tuple(r)[1:4] for r in sorted(placed.collect(), key=lambda r: r["at"])]
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))
    rows = hilbert_shards.curve_shards(placed, "at", ["id"], 7).collect()
    for s in range(7):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots))) and len(slots) in (73, 74)
    assert hilbert_shards.curve_shards(placed.limit(0), "at", ["id"], 7).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 20)] + [(40, 30), (30, 35), (7, 7)]
    found = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {40: 30, 35: 30}


def test_similar_groups_equal_brute_force(spark):
    random = np.random.default_rng(5)
    base = [f"w{k}" for k in random.integers(0, 400, 60)]
    texts = [None, "", "few words", "FEW  words"]
    for i in range(30):  # made-up near copies of one text, each with its own changes
        words = list(base)
        for at in random.integers(0, 60, i % 4):
            words[at] = f"x{i}-{at}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(rows).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}
    stay = shingle_join.drop_similar(rows.withColumn("left", F.lit(1)))
    assert {r.doc_id for r in stay.collect()} == set(least) and stay.columns == ["doc_id", "text", "left"]
    assert shingle_join.similar_groups(rows.limit(0)).count() == 0


def test_lines_that_many_documents_share(spark):
    # Made up for the test: a footer under 25 different texts, 60 copies of one text, and texts without lines.
    texts = [f"opening {i}\nHome and contact\nclosing {i}" for i in range(25)]
    copied = "first line\nsecond line\nthird line"
    docs = spark.createDataFrame([(t,) for t in [*texts, *[copied] * 60, None, "", "\n \n", "x" * 300]], "text string")
    shared = line_cleaning.shared_lines(docs)
    assert shared == [docs.select(F.xxhash64(F.lit("Home and contact"))).first()[0]]
    rows = docs.filter("text IS NOT NULL").select("text", line_cleaning.cleaned(F.col("text"), shared).alias("c")).collect()
    for r in rows:
        assert r.c.text == r.text.replace("\nHome and contact", "")
        assert r.c.kept == (2 * len(r.c.text) >= len(r.text))
    assert line_cleaning.shared_lines(docs.limit(0)) == []
