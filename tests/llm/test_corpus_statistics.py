"""Source audit, token counts and lexical search on small made-up rows, against plain Python or the tokeniser's own library."""

import collections
import math
import os
import re

import numpy as np
import pytest

from threatcast.llm import lexical_search, source_divergence, token_counts

RNG = np.random.default_rng(5)
SYLLABLES = np.array("the of ra ti on é ß ko MI lu 漢 Zu per".split())
LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(pattern, text):
    return re.findall(pattern, (text or "").translate({i: i + 32 for i in range(65, 91)}))


def made_up_text(words):
    return " ".join("".join(RNG.choice(SYLLABLES, RNG.integers(1, 3))) + RNG.choice(["", ".", "7", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Id, text, language and source; with copies, odd texts, nulls, a long text and a source without terms."""
    texts = [made_up_text(int(n)) for n in RNG.integers(1, 80, 150)]
    texts += [texts[0]] * 12 + [None, "", "123 !", "\x00\x01", "é", made_up_text(9000)]
    places = [(["en", "de", None][i % 3], ["a", "b", "ü", None][i % 4]) for i in range(len(texts))]
    return [(i, t, *p) for i, (t, p) in enumerate(zip(texts, places))] + [(999, "1", "en", "silent"), (1000, "rare words", "xx", "a"), (1001, None, "xx", "b")]


def documents(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    schema = "doc_id bigint, text string, lang string, source string, term string, id int, item string, value double"
    return spark.createDataFrame([(*r, "x", 0, None, 0.5) for r in rows], schema)


def expected_divergence(rows, least):
    counts, texts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        found = terms(LETTERS, text)
        counts[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    share = lambda column: [1 + 10**9 * (n + 2) // (sum(column) + 2 * len(column)) for n in column]
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= least]
        columns = {s: [counts[lang, s][t] for t in kept] for own, s in counts if own == lang}
        shares, common = {s: share(c) for s, c in columns.items()}, share([sum(c) for c in zip(*columns.values())])
        for source, own in shares.items():
            pairs = [(-sum(map(apart, own, shares[o])), o.encode()) for o in columns if o != source]
            best = [(-apart(p, q), t.encode()) for t, p, q, n in zip(kept, own, common, columns[source]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:10])):
                yield from ((lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("cells", [source_divergence.CELLS, 12])
def test_source_audit_equals_plain_counting(spark, rows, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    monkeypatch.setattr(source_divergence, "BUCKET_BYTES", 10_000)
    found = source_divergence.audit_sources(documents(spark, rows), least_texts=5)
    found = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert sorted(found) == sorted(expected_divergence(rows, 5))
    assert ("xx", "a", "pair", "b", 0, 1) in found and any(r[1] == "silent" for r in found)
    assert source_divergence.audit_sources(documents(spark, [])).count() == 0


def test_shares_stay_exact_where_products_overflow():
    counts = np.array([0, 1, 10**14, 3 * 10**12 + 7])
    total = int(counts.sum())
    assert source_divergence.shares(counts, total, 4).tolist() == [1 + 10**9 * (n + 2) // (total + 8) for n in counts.tolist()]


def test_token_counts_equal_the_library(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFINITION)
    odd = ["a" * n for n in range(1, 20)] + [" " * 900, "ab" * 3000, "it's  two\n\n ", "<|endoftext|>x <|endoftext|><|endoftext|>", "new letter \U000323B0!", "\U0001F600é"]
    table = rows + [(2000 + i, t, "en", "a") for i, t in enumerate(odd)] + [(None, "null id", "en", "a"), (3, "same id", "en", "a")]
    found = token_counts.count_tokens(documents(spark, table), path, limit=60)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in table]
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((*e, e[2] > 60) for e in expected), key=key)
    assert token_counts.count_tokens(documents(spark, []), path).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ranks(rows, items, best=10):
    counts = {i: collections.Counter(terms(LETTERS_AND_DIGITS, text)) for i, text, *_ in rows}
    documents, total = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    held = collections.Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = collections.Counter()
        for term in set(terms(LETTERS_AND_DIGITS, text)):
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
            for i, c in counts.items():
                if c[term]:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * documents // total)))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:best]
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked))


@pytest.mark.parametrize("item_terms", [lexical_search.ITEM_TERMS, 200])
def test_lexical_search_equals_plain_scoring(spark, rows, monkeypatch, item_terms):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", item_terms)
    texts = [r[1] for r in rows]
    items = [(i, made_up_text(12)) for i in range(40)] + [(50, texts[0]), (51, None), (52, ""), (53, "absent words"), (54, "é 7")]
    found = lexical_search.rank_documents(documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_ranks(rows, items))


def test_lexical_search_handles_odd_keys_and_empty_tables(spark, rows):
    items = spark.createDataFrame([(1, "the of"), (1, "ra"), (None, "ti")], "item_id bigint, text string")
    found = lexical_search.rank_documents(documents(spark, [*rows, (None, "the of ra", "en", "a")]), items)
    assert {r["item_id"] for r in found.collect()} == {1, None}
    assert found.where("doc_id is null").count() == 0
    assert lexical_search.rank_documents(documents(spark, []), items).count() == 0
    assert lexical_search.rank_documents(documents(spark, rows), items.limit(0)).count() == 0


def test_search_leaves_out_batches_that_cannot_reach_the_floors(monkeypatch):
    """Eight groups of documents with terms of their own; an item that has its ten best in one opens no other."""
    size, group = lexical_search.FAN ** 2, 8
    terms = np.repeat(np.arange(group), size)
    opened, real = [], np.argsort
    monkeypatch.setattr(lexical_search.np, "argsort", lambda *a, **k: opened.append(1) or real(*a, **k))
    best = {}
    lexical_search.search(lexical_search.plant([np.array([0, 1])]), np.full(group, 100), np.ones(1, np.int64), np.arange(size * group),
                          np.arange(size * group), terms, np.where(terms == 0, 9, 1), best)
    assert [i for _, i in best[0]] == list(range(10)) and len(opened) == 1
