"""The corpus operators against brute force, round trips and held-out rows, with odd rows."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leavewise.llm import jobs
from leavewise.llm.common import fold, likely_in, read
from leavewise.llm.language import identify_languages, learn_languages
from leavewise.llm.maxscore import search_postings, top_products
from leavewise.llm.mixing import mix
from leavewise.llm.neighbours import nearest, search_lengths
from leavewise.llm.packing import best_fit, pack
from leavewise.llm.quality_rules import learn_rules, with_statistics
from leavewise.llm.sharding import cut_points, shard_by_size, smallest_capacity
from leavewise.llm.shingle_join import divide_skip, link_documents, one_per_group, shingle_sets, shingles
from leavewise.llm.token_files import EliasFano, WordEncoder, default_tokenizer, read_token_table, write_token_table
from leavewise.llm.url_filter import judge_urls

# Made-up rows: null, empty and repeated ones, ties, and columns that clash with
# names used inside the operators.
ODD = [
    (1, "the cat sat on the mat today", "en", "a"),
    (1, "the cat sat on the mat today", "en", "a"),
    (2, "The CAT sat on the mat today", "en", "b"),
    (3, None, "en", None),
    (4, "", None, "b"),
    (5, " \n ", "fr", "b"),
    (None, "le chat est sur la table", "fr", "a"),
    (6, "le chat est sur la table", "fr", "a"),
    (7, "12 34 !!", "en", "a"),
    (8, "word " * 30_000, "en", "a"),
    (9, "été", "fr", "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    clashing = ("shard", "words", "rate", "component", "score", "bin", "length", "n", "size", "_text")
    return spark.createDataFrame(ODD, SCHEMA).withColumns({c: F.lit("x") for c in clashing}).cache()


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_capacity_is_the_smallest_and_cuts_respect_it():
    draw = random.Random(1)
    for _ in range(60):
        sizes, shards = [draw.randint(0, 9) for _ in range(draw.randint(1, 8))], draw.randint(1, 4)
        cuts = [c for n in range(shards) for c in combinations(range(1, len(sizes)), n)]
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
        assert smallest_capacity(sizes, shards) == best
        own = cut_points(sizes, shards)
        assert len(own) == shards - 1 and own == sorted(own)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *own], [*own, len(sizes)])) == best


def test_shards_keep_copies_together_and_number_rows(odd):
    rows = shard_by_size(odd, 3).collect()
    assert sorted(r["size"] for r in rows) == sorted(8 + len((t or "").encode()) for _, t, _, _ in ODD)
    assert {r["text_crc32"] for r in rows} == {crc32(t.encode()) if t is not None else None for _, t, _, _ in ODD}
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert len({(r["text_crc32"], r["shard"]) for r in rows}) == len({r["text_crc32"] for r in rows})
    assert shard_by_size(odd.limit(0), 3).count() == 0


def test_url_verdicts_match_a_plain_search(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = [
        "http://a.example.com/en/1?x=http://b.net/es/", "https://WWW.Example.com/en/", "http://example.com/EN/", "http://com", "http://com/",
        "ftp://xcom/", "http://a.net/es/#top", "http://notexample.com/en/", "no address", "", None, "http://a.net?q=/es/", "://example.com/en/x", "http://a.com/\n/en",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + urls[:2])], "page_id long, url string").withColumn("rule", F.lit(1))
    listed = spark.createDataFrame([*rules.items(), (None, "block")], "rule string, verdict string")
    for r in judge_urls(pages, listed).collect():
        _, found, rest = ((urls + urls[:2])[r["page_id"]] or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [u for u in rules if f".{host}".endswith("." + u.split("/")[0]) and path.startswith(u[u.index("/") :])]
        best = max(fitting, key=len, default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best, rules.get(best, "allow"))
    assert judge_urls(pages, listed.limit(0)).where("verdict = 'allow'").count() == len(urls) + 2


def test_rates_bring_domains_to_their_weights(spark, small, odd):
    weights = {"en": 0.4, "fr": 0.2, "de": 0.2, "es": 0.2}
    docs = read(spark, small, "documents")
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rated = mix(docs, labelled, weights)
    parts = rated.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posteriors")[k]) for k in weights), F.min("rate")).first()
    assert parts[-1] >= 0
    for part, weight in zip(parts, weights.values()):
        assert part / sum(parts[:-1]) == pytest.approx(weight, abs=0.01)
    rows = mix(odd, labelled, weights, least=1.0).collect()
    assert len(rows) == len(ODD) and all(r["copies"] >= 1 for r in rows)
    assert all(r["rate"] == 1 for r in rows if r["n_tokens"] == 0)
    assert mix(odd.limit(0), labelled, weights).count() == 0


def test_quality_rules_hold_out(spark, small, odd):
    docs, labels = read(spark, small, "documents"), read(spark, small, "labels")
    scored = jobs.document_quality(spark, small).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 0 and right >= 0.85
    model = learn_rules(docs, labels, "quality")
    scores = [r[0] for r in with_statistics(odd).select(model.probability()).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert learn_rules(docs, labels.limit(0), "quality").weights == {}
    # A filter on the score must not repeat the statistics for every rule.
    kept = with_statistics(docs).where(model.probability() >= 0.3)
    assert kept._jdf.queryExecution().optimizedPlan().toString().lower().count("array_distinct") == 1


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b))
    return len(a) > 0 and 100 * common >= 85 * (len(a) + len(b) - common)


def groups_of(n: int, links) -> list[int]:
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_divide_skip_finds_all_groups():
    draw = np.random.default_rng(2)
    base = [np.unique(draw.integers(0, 4_000, 60)) for _ in range(4)]
    sets = [np.unique(np.append(draw.choice(b, len(b) - draw.integers(0, 9), replace=False), draw.integers(0, 4_000, 4))) for b in base for _ in range(12)]
    linked = [(i, j) for i, j in combinations(range(len(sets)), 2) if similar(sets[i], sets[j])]
    assert linked and groups_of(len(sets), divide_skip(sets)) == groups_of(len(sets), linked)


def test_linked_documents_match_brute_force(spark, odd):
    draw = random.Random(4)
    texts = []
    for size in (5, 20, 60, 260, 310, 900):
        first = [str(draw.randint(0, 10_000)) for _ in range(size)]
        for changes in range(6):
            words = list(first)
            for _ in range(changes * size // 90 + (changes > 3)):
                words[draw.randrange(size)] = "new"
            texts.append(" ".join(words[: size - changes // 2]))
    found = link_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    sets = [shingles(t) for t in texts]
    assert [r["n_shingles"] for r in found] == [len({tuple(t.split()[i : i + 4]) for i in range(max(1, len(t.split()) - 3))}) for t in texts]
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2) if similar(sets[i], sets[j])]
    assert [r["component_id"] for r in found] == groups_of(len(texts), pairs)

    rows = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in link_documents(odd).collect()}
    assert rows >= {(1, 4, 1), (2, 4, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (None, 3, 6), (6, 3, 6), (7, 1, 7), (8, 1, 8), (9, 1, 9)}
    kept = one_per_group(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert link_documents(odd.limit(0)).count() == 0


def test_corpus_keeps_one_of_near_copies_with_an_added_passage(spark):
    # Made-up texts: 2 adds a passage to 1, 3 adds too much; the two without an id are near copies too.
    words = [f"w{i}" for i in range(400)]
    texts = [(1, words[:100]), (2, words[:120]), (3, words[:160]), (None, words[200:300]), (None, words[200:320])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1, 3]


def test_texts_are_shuffled_once_to_keep_one_of_a_group(spark, odd, capsys):
    one_per_group(odd.select("doc_id", "text")).explain("formatted")
    # The formatted plan lists the input of every exchange.
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^]]*)\]", capsys.readouterr().out.split("Initial Plan")[0])
    assert sum(bool(re.search(r"\btext#", columns)) for columns in moved) == 1


def test_rows_that_a_join_needs_are_never_left_out(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    keys = rows.where("id IS NULL OR id % 100 = 0")
    left = likely_in(rows, keys, ["id"])
    assert left.columns == rows.columns and left.join(keys, left["id"].eqNullSafe(keys["id"]), "left_semi").count() == 200
    assert left.count() < 300 and likely_in(rows, keys.limit(0), ["id"]).count() == 0


def test_words_longer_than_a_slice_and_long_texts():
    assert len(shingles("x" * 3_000_000 + " a b c")) == 1
    words = [str(i) for i in range(400_000)]
    assert len(shingles(" ".join(words))) == len(words) - 3


def test_texts_hashed_together_have_their_own_words_and_shingles(spark, odd):
    texts = [None, "", " ", "one", "One\ttwo ", "\n a b c d", "a b c d", "x" * ((1 << 20) + 5), "é ü\u00a0ß a b c d e"] * 5
    together = list(shingle_sets(texts))
    assert [n for n, _ in together] == [len((t or "").encode().split()) for t in texts]
    assert all((found == shingles(t)).all() and len(found) == len(shingles(t)) for t, (_, found) in zip(texts, together, strict=True))
    counted = link_documents(odd).select("text_key", "n_words").distinct().collect()
    plain = odd.select(F.xxhash64("text").alias("text_key"), F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")).alias("n")).distinct().collect()
    assert sorted(map(tuple, counted)) == sorted(map(tuple, plain))


def test_languages_hold_out(spark, small, odd):
    docs = read(spark, small, "documents")
    judged = jobs.document_languages(spark, small).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    rows = identify_languages(odd, model).collect()
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) and 0 <= r["score"] <= 1 for r in rows)
    assert identify_languages(odd, learn_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def odd_vectors(spark, n: int = 400):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.standard_normal(16).astype("float32")]) for i in range(n)]
    return rows, spark.createDataFrame(
        [*rows, rows[3], (None, [1.0]), (n, None), (n + 20, [1.0, None]), (n + 40, [float("nan")]), (n + 60, [float("inf")])], "vec_id long, embedding array<float>"
    )


def test_top_products_are_exact(spark):
    rows, table = odd_vectors(spark)
    whole = np.floor(256 * np.array([v for _, v in rows]))
    want = set()
    for q in range(0, 400, 50):
        scores = [(-int(whole[q] @ whole[i]), i) for i in range(400) if i != q]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)}
    assert {tuple(r) for r in top_products(table).collect()} == want
    tied = search_postings(np.ones((1, 2)), np.array([9]), np.ones((5_000, 2)), np.arange(5_000), 5)
    assert tied[0][0].tolist() == [0, 1, 2, 3, 4]
    assert top_products(table.limit(0)).count() == 0


def test_neighbours_reach_the_recall_and_exact_scores(spark):
    rows, table = odd_vectors(spark)
    vectors = np.array([v for _, v in rows])
    found = nearest(table).collect()
    hits = 0
    for q in range(0, 400, 20):
        own = [r for r in found if r["query_id"] == q]
        assert len(own) == 20 and all(r["score"] == pytest.approx(vectors[q] @ vectors[r["vec_id"]], abs=1e-12) for r in own)
        others = sorted((i for i in range(400) if i != q), key=lambda i: -(vectors[q] @ vectors[i]))
        hits += len({r["vec_id"] for r in own} & set(others[:20]))
    assert hits >= 0.9 * len(found)
    assert nearest(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5, 100.0])
def test_neighbours_are_found_among_vectors_of_unequal_lengths(spread):
    random = np.random.default_rng(7)
    vectors = random.standard_normal((6_000, 32)) * np.exp(spread * random.standard_normal((6_000, 1)).clip(-3, 3))
    ids = np.arange(len(vectors))
    asked = ids[::100]
    found = search_lengths(vectors[asked], asked, vectors, ids, 20)
    hits = 0
    for q, (places, scores) in zip(asked, found):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        assert len(places) == 20 and q not in places and np.allclose(scores, products[places])
        hits += len(set(places) & set(np.argsort(-products, kind="stable")[:20]))
    assert hits >= 0.9 * 20 * len(asked)


def test_elias_fano_selects_every_value():
    draw = np.random.default_rng(6)
    for values in ([], [0], [7] * 200, np.cumsum(draw.integers(0, 5_000, 1_000)), [1, 2, 1 << 31]):
        coded = EliasFano.encode(np.array(values, np.int64))
        assert [coded.select(i) for i in range(coded.size)] == list(values) == coded.decode().tolist()
    assert len(coded.samples) < 8


def test_token_table_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    # Made-up texts; the names in upper case alone are ordinary text.
    names = ["a <|endoftext|> <|STARTOFTEXT|> Ünï's don't", "b <|ENDOFTEXT|> c", "<|StartOfText|>"]
    special = spark.createDataFrame([(i, name, "en", "a") for i, name in enumerate(names, 10)], SCHEMA)
    docs = odd.select(*special.columns).union(special)
    write_token_table(docs, str(tmp_path / "tokens"), default_tokenizer(), partitions=3)
    found = read_token_table(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in found:
        ids = np.array(tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_word_encoder_forgets_words_beyond_its_limit():
    texts = [f"the cat {chr(97 + i % 26)}{chr(97 + i // 26)}x sat".encode() for i in range(400)]
    whole, small = WordEncoder(default_tokenizer()), WordEncoder(default_tokenizer(), most_words=50)
    for i in range(0, len(texts), 20):
        some = texts[i : i + 20]
        assert [a.tolist() for a in small.encode(some)] == [a.tolist() for a in whole.encode(some)]
        assert len(small.places) <= 50 + 23
    assert len(whole.places) == 403


def test_best_fit_takes_the_tightest_compatible_bin():
    assert best_fit([(6, 1, 0), (5, 2, 0), (4, 1, 0), (4, 2, 0)], 10) == [(0, 0), (1, 0), (1, 5), (0, 6)]
    assert best_fit([(3, 1, 1), (3, 2, 1), (3, 4, 2)], 10) == [(0, 0), (1, 0), (0, 3)]


def test_packing_keeps_conflicts_apart_and_all_units(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice([0, 5, 30, 99, 100, 250]), draw.choice("aaabcdef"), draw.randint(0, 40)) for i in range(300)]
    rows += [(None, 10, None, None), (300, None, "a", None), rows[5]]
    packed = pack(spark.createDataFrame(rows, "doc_id long, n long, source string, twin int"), "n", copies="twin", capacity=100).toPandas()
    assert packed["piece_length"].sum() == sum(r[1] or 0 for r in rows)
    about = {r[0]: r for r in rows}
    for _, own in packed.dropna(subset=["bin"]).groupby("bin"):
        assert own["piece_length"].sum() <= 100
        ends = own.sort_values("offset")
        assert (ends["offset"] == ends["piece_length"].cumsum() - ends["piece_length"]).all()
        for column in (2, 3):
            values = [about[d][column] for d in own["doc_id"].dropna().astype(int)]
            assert len(values) == len(set(values))
    empty = spark.createDataFrame([], "doc_id long, n long, source string")
    assert pack(empty, "n").count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    # Made-up texts in groups of three: the first, one in capitals with a word changed, one with a passage added.
    rows = []
    for group in range(4):
        words = [f"g{group}w{i}" for i in range(100)]
        texts = (words, [w.upper() for w in words[:-1]] + ["new"], [*words, *(f"added{i}" for i in range(15))])
        rows += [(3 * group + i, " ".join(t), f"source {3 * group + i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (99, None, "a"), rows[0]], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = jobs.packed_documents(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"]) == sorted([*range(12), 99, 0])
    for _, own in packed.dropna(subset=["bin"]).groupby("bin"):
        assert (own["doc_id"] // 3).is_unique
