"""Each operator on small made-up rows: against brute force, an exact round trip or held-out accuracy."""

import hashlib
import io
import itertools
import os
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threatcast.llm import (byte_bpe, components, decontamination, language_model, neighbours, passages, shared, sharding,
                            shingle_join, toxicity, url_filter, warc_package, words)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"
RNG = np.random.default_rng(11)
VOCABULARY = np.array(["".join(RNG.choice(list("abcdefgé"), 6)) for _ in range(3000)])


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def shingles(text):
    found = split_words(text)
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, min(1, len(found))))}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = [prose(int(n)) for n in RNG.integers(3, 400, 40)]
    near = [" ".join(w if RNG.random() > 0.01 else "changed" for w in t.split()) for t in base[:20]]
    passage = prose(70)
    shared = [f"{prose(40)} {passage} {prose(90)}" for _ in range(6)]
    odd = [None, "", " \n", "one", "ONE", "four words are few", "x" * 20_000, base[0], base[0], prose(9000)]
    return [*enumerate(base + near + shared + odd), (None, base[1]), (3, base[3]), (None, None)]


def test_shingle_hashes_stand_for_shingles(texts):
    values = [t for _, t in texts]
    sets = dict(words.shingle_sets(pa.array(values)))
    known = {}
    for i, text in enumerate(values):
        assert len(sets[i]) == len(shingles(text))
        known |= {s: None for s in shingles(text)}
    assert len(np.unique(np.concatenate([*sets.values()]))) == len(known)


def test_shingle_join_equals_all_pairs(spark, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    expected = sorted((str(i), len(s), str(least[g])) for (i, _), s, g in zip(texts, sets, group))
    found = shingle_join.similar_groups(frame(spark, texts)).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in found) == expected


def test_similar_sets_share_a_signature_without_their_spare_ones():
    for size in (1, 3, 4, 9, 30, 120, 700):
        for lost in range(0, size // 4 + 1, max(1, size // 12)):
            one = RNG.integers(1 << 63, size=size, dtype=np.uint64)
            two = one[lost:]
            if not two.size or 100 * two.size < 75 * size:
                continue
            a, b = (np.concatenate([v[spare:] for v, spare in shingle_join.signatures(np.sort(x))]) for x in (one, two))
            assert np.intersect1d(a, b).size


def test_signatures_move_in_few_bytes(spark, monkeypatch):
    """Four bytes for each signature and, beside them, a set's own hash once in every bucket."""
    texts, taken = [prose(300) for _ in range(50)], []
    docs = frame(spark, enumerate(texts)).select("doc_id", "text")
    real = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, f, schema: taken.append(f) or real(df, f, schema))
    shingle_join._meetings(docs, 4)
    sent = list(taken[0]([pa.record_batch([pa.array(range(50)), pa.array(texts)], names=["id", "text"])]))
    found = sum(len(v) for _, s in words.shingle_sets(pa.array(texts)) for v, _ in shingle_join.signatures(s))
    size = lambda column: sum(len(v.as_py()) for b in sent for v in b.column(column))
    assert size("signatures") == 4 * found and size("prints") <= 8 * 4 * 50


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    labels = {r["node"]: r["label"] for r in found}
    assert len({labels[i] for i in range(31)}) == 1 and len({labels[i] for i in range(100, 120)}) == 1
    assert labels[0] != labels[100]


def test_passages_are_found_and_cut_once(spark, texts):
    docs = frame(spark, texts)
    found = passages.find_repeats(docs).collect()
    shared = [i for i, t in texts[60:66]]
    assert {(r["doc_id"], r["source"]) for r in found} >= {(i, shared[0]) for i in shared[1:]}
    for r in found:
        assert r["end_word"] - r["first_word"] >= 50 and r["source"] < r["doc_id"]
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeats(docs).where("doc_id is not null").collect()}
    passage = " ".join(texts[60][1].split()[40:110])
    assert [i for i in shared if passage in left[i]] == [shared[0]]
    assert left[39] == texts[39][1]


def test_passages_are_found_behind_earlier_holders_of_their_parts(spark):
    rows, expected = [], set()
    for i in range(20):
        passage = prose(60).split()
        halves = [" ".join(half) for half in (passage[:30], passage[30:]) for _ in range(5)]
        rows += [(100 * i + n, f"{prose(40)} {half} {prose(40)}") for n, half in enumerate(halves)]
        rows += [(100 * i + n, f"{prose(40)} {' '.join(passage)} {prose(40)}") for n in (50, 51)]
        expected.add((100 * i + 51, 100 * i + 50))
    found = passages.find_repeats(frame(spark, rows)).collect()
    assert {(r["doc_id"], r["source"]) for r in found} == expected
    assert all(r["first_word"] <= 42 and r["end_word"] >= 98 for r in found)


def test_compact_windows_cover_every_run():
    for _ in range(50):
        ends = np.concatenate([[0], np.cumsum(RNG.integers(1, 50, 4))])
        hashes, least, expected = RNG.integers(1 << 63, size=ends[-1], dtype=np.uint64), int(RNG.integers(2, 12)), {}
        for a, b in zip(ends, ends[1:]):
            for s in range(a, b - least + 1):
                at = s + int(np.argmin(hashes[s:s + least]))
                low, high = expected.get(at, (s, s))
                expected[at] = min(low, s), max(high, s + least - 1)
        assert {int(c): (int(a), int(b)) for c, a, b in zip(*passages.compact_windows(hashes, ends, least))} == expected


def test_every_passage_around_a_minimum_shares_a_finer_value():
    least, size = 46, 11
    for _ in range(60):
        passage = RNG.integers(1 << 63, size=least, dtype=np.uint64)
        at, found = int(RNG.integers(least)), []
        for before, after in ((40, 70), (0, 0), (90, 3)):
            text = np.concatenate([RNG.integers(1 << 63, size=before, dtype=np.uint64), passage, RNG.integers(1 << 63, size=after, dtype=np.uint64)])
            smallest = passages.running_minima(text, size)
            values = passages.stretch_values(np.array([7], np.uint64), smallest, np.array([before + at]), np.array([0]), np.array([text.size]), size)
            found.append({int(v) for _, finer in values for v in finer})
        assert set.intersection(*found)


def test_filters_of_any_size_hold_their_ids(spark):
    ids = RNG.integers(-(1 << 62), 1 << 62, 3000)
    frame_of = spark.createDataFrame([(int(i),) for i in ids] + [(None,)], "id bigint")
    for size in (1 << 16, shared.filter_size(3000), shared.filter_size(5_000_000)):
        bits = shared.id_filter(F.col("id"), frame_of, size).value
        assert bits.size * 8 == size and shared.may_hold(bits, ids).all()
        assert shared.may_hold(bits, RNG.integers(-(1 << 62), 1 << 62, 3000)).mean() < 0.02
    assert shared.filter_size(1 << 60) == shared.MOST_BITS


def test_leaks_equal_exact_containment(spark, texts):
    items = [(i, " ".join(t.split()[5:5 + n])) for i, (t, n) in enumerate(zip([t for _, t in texts[:12]], itertools.cycle((6, 20, 60))))]
    items += [(50, None), (51, ""), (52, "one"), (53, prose(30)), (None, texts[0][1])]
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    expected = {(d, i) for d, t in texts if d is not None for i, q in items if i is not None and shingles(q)
                and len(shingles(q) & shingles(t)) >= 0.75 * len(shingles(q))}
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and expected


def test_toxic_words_are_learnt(spark):
    insults = ["vilebrute", "dumbfool", "rottenpig"]  # made up for the test
    rows, marks = [], []
    for i in range(600):
        toxic = int(i % 5 == 0)
        rows.append((i, prose(60) + (" " + " ".join(RNG.choice(insults, 3)) if toxic else "")))
        marks.append((i, toxic))
    rows += [(None, None), (900, ""), (901, prose(3000))]
    labels = spark.createDataFrame([*marks, (None, 1), (5, None)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_documents(frame(spark, rows), labels).collect()}
    held = [i for i, _ in marks if found[i]["held_out"]]
    assert np.mean([found[i]["predicted"] == (i % 5 == 0) for i in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == len(rows)
    unlabelled = toxicity.score_documents(frame(spark, rows[:3]), labels.limit(0)).collect()
    assert {r["predicted"] for r in unlabelled} == {0}


def test_terms_that_are_toxic_only_together_are_learnt():
    kinds = [["sometribe", "somepest"], ["sometribe"], ["somepest"], []]  # made up for the test

    def sample(n):
        return pa.array([" ".join([prose(40), *kinds[i % 4]]) for i in range(n)]), (np.arange(n) % 4 % 3 == 0).astype(float)

    # Each term alone is in as many toxic texts as others; only both together, or neither, mark a text.
    known, labels = sample(4000)
    others, expected = sample(400)
    scores = toxicity.probabilities(toxicity.train(toxicity.term_sets(known), labels), others)
    assert np.mean((scores >= 0.5) == expected) > 0.95


def test_nearest_vectors_recall(spark):
    vectors = RNG.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (None, rows[0][1]), (2001, rows[50][1])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    lengths = np.linalg.norm(vectors, axis=1)
    hits = []
    for q in range(0, 1500, 50):
        cosine = vectors @ vectors[q] / lengths / lengths[q]
        best = {i if i != q else 2001 for i in np.argsort(-cosine)[:5]} if q == 50 else set(np.argsort(-cosine)[1:6])
        mine = {r["vec_id"] for r in found if r["query_id"] == q}
        hits.append(len(best & mine) / 5)
    assert np.mean(hits) >= 0.9 and {r["query_id"] for r in found} == set(range(0, 1500, 50))
    few = neighbours.nearest(spark.createDataFrame(rows[:3], "vec_id bigint, embedding array<double>"))
    assert few.count() == 2


def test_copies_of_a_vector_hide_no_neighbour(spark):
    vectors = RNG.normal(size=(3000, 16))
    vectors[RNG.permutation(3000)[:1000]] = vectors[0]
    near = vectors[0] + RNG.normal(size=(6, 16)) * 0.05
    vectors[[50, 51, 52, 53, 54, 55]] = near
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").orderBy(F.desc("vec_id"))).collect()
    mine = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        mine.setdefault(r["query_id"], []).append(r["vec_id"])
    copies = np.flatnonzero((vectors == vectors[0]).all(axis=1))
    assert sum(c % 50 == 0 for c in copies) > 5
    for query in copies[copies % 50 == 0]:
        assert mine[query] == [c for c in copies[:6] if c != query][:5]
    cosine = vectors @ vectors[50] / np.linalg.norm(vectors, axis=1)
    order = [i for i in np.lexsort((np.arange(3000), -cosine.round(12))) if i != 50]
    assert mine[50] == order[:5]


def test_model_counts_and_scores(spark, texts):
    docs = frame(spark, texts)
    found = language_model.score_documents(docs, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))).collect()
    counts = {}
    for i, t in texts:
        if i is None or i % 7 != 2:
            for w in [*split_words(t), None]:
                counts[w] = counts.get(w, 0) + 1
    tokens = sum(counts.values())
    expected = sorted(round(sum(np.log10((counts.get(w, 0) + 1) / (tokens + len(counts) + 1)) for w in [*split_words(t), None]), 4) for _, t in texts)
    assert np.allclose(sorted(r["base_score"] for r in found), expected, atol=1e-3)
    assert {r["train_tokens"] for r in found} == {tokens}
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert all(r["score"] <= 0 for r in found)
    known = [sum(w in counts for w in [*split_words(t), None]) for _, t in texts]
    assert sorted((r["n_tokens"], r["n_known"]) for r in found) == sorted((len(split_words(t)) + 1, n) for (_, t), n in zip(texts, known))


def test_filter_parts_give_the_scores_of_a_whole_filter(spark, texts):
    docs = frame(spark, texts)
    whole, parts = (sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in
                    language_model.score_documents(docs, F.lit(False), part_bits=bits).collect()) for bits in (1 << 30, 40_000))
    assert whole == parts


def test_chances_add_up(spark):
    words = RNG.zipf(1.3, 20_000) % 5000
    texts = [(i, " ".join(f"w{w}" for w in words[i::100])) for i in range(100)]
    single = [(1000 + i, f"w{w}") for i, w in enumerate(np.unique(words))]
    rows = language_model.score_documents(frame(spark, texts + single), F.col("doc_id") >= 1000)
    counted = language_model.count_grams(frame(spark, texts).select("text"), 6)
    number, total = language_model.level_totals(counted)
    means, off = total / np.maximum(number, 1), number[0, 1] / number[0].sum()
    found = np.stack([np.repeat(np.arange(41), number[0].astype(int)), np.zeros(int(number[0].sum()), int)], 1)
    own = language_model.chances(found, np.arange(len(found)), means, total[0].sum(), 0, (off, off * len(found)))
    assert abs(own.sum() + off * len(found) / total[0].sum() - 1) < 0.001
    assert rows.where("held_out and n_known = n_tokens").count() == len(single)


def test_shards_hold_every_row_once(spark, texts):
    found = sharding.shard_report(frame(spark, texts), 5).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in texts)
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in found)


def test_rules_and_models_judge_urls(spark):
    urls = ["http://a.com/x", "HTTP://EXAMPLE.com/en/1", "https://www.example.com/en/", "https://x.net/es/9?q", "http://b.com", None,
            "no scheme", "http://badexample.com/en/", "x://h#/en/", "http://z.org/" + "a" * 5000]
    rows = {r["page_id"]: r for r in url_filter.filter_urls(
        spark.createDataFrame([*enumerate(urls)], "page_id int, url string")).collect()}
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, "com/", None, None]
    assert [rows[i]["rule"] for i in range(len(urls))] == rules
    assert [rows[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (rows[5]["host"], rows[5]["path"], rows[8]["host"], rows[8]["path"]) == ("", "", "h", "")
    trained = [(i, f"http://{'good' if i % 2 else 'bad'}{i}.{'com' if i % 2 else 'net'}/{'fine' if i % 2 else 'es/junk'}") for i in range(200)]
    judged = url_filter.filter_urls(spark.createDataFrame([*trained, (900, "http://good7.org/fine"), (901, "http://bad8.org/es/junk")], "page_id int, url string"))
    assert {r["page_id"]: r["verdict"] for r in judged.where("page_id >= 900").collect()} == {900: "allow", 901: "block"}


def test_archives_come_back_whole(spark):
    pages = [(1, "http://a/é\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 3000), (None, "u", "lone")]
    found = warc_package.archive_round_trip(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    rows = {r["page_id"]: r for r in found}
    assert len(found) == 6 and [rows[i]["refers_to"] for i in (1, 2, 3, 4)] == [2, None, 4, None]
    assert [rows[i]["payload_bytes"] for i in (1, 3, 5)] == [4, 0, 6000]
    assert rows[1]["record_type"] == "revisit" and rows[2]["record_type"] == "response"


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("archive/a", b"0123456789abcdef")
        package.writestr("packed", b"1" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("indexes/b", b"xyz" * 9)
    members = warc_package.zip_members(file)
    assert set(members) == {"archive/a", "indexes/b"}
    start, size = members["archive/a"]
    assert file.getvalue()[start:start + size] == b"0123456789abcdef"


def test_tokens_equal_the_rank_library(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = [*enumerate(t for _, t in texts), (900, "  a\u3000b\x85 <|endoftext|> 🤷🏽‍♀️ it's ١٢½ \n\n x")]
    coded = byte_bpe.encode(frame(spark, rows), path, offsets=True)
    for row in byte_bpe.decode(coded, path).collect():
        text = row["text"] or ""
        assert row["token_ids"] == plain.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
        covered = set(itertools.chain.from_iterable(range(a, b) for a, b in zip(row["token_starts"], row["token_ends"])))
        assert covered == set(range(len(text)))
    table = byte_bpe.token_bytes(byte_bpe.tokenizer_json(byte_bpe.read_ranks(path)))
    ids = plain.encode_ordinary(rows[-1][1])
    assert "".join(byte_bpe.decode_pieces(ids, table)) == rows[-1][1]
    assert hashlib.sha256(b"".join(table[i] for i in ids)).digest() == hashlib.sha256(rows[-1][1].encode()).digest()


@pytest.mark.parametrize("run", [
    shingle_join.similar_groups, passages.find_repeats, sharding.shard_report,
    lambda d: language_model.score_documents(d, F.lit(False)),
    lambda d: decontamination.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: neighbours.nearest(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
    lambda d: url_filter.filter_urls(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))),
    lambda d: warc_package.archive_round_trip(d.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(frame(spark, [])).count() == 0
