"""Jobs that compare texts with each other, against brute force over small tables."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from acoflow.llm import benchmark_overlap, language_id, repeated_passages, simhash_dups, size_shards
from acoflow.llm.components import connected_components
from acoflow.llm.fm_index import FMIndex
from tests.llm.helpers import ODD, by_id, documents, prose


def components(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(-40, 0)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1100, 1200)) for _ in range(120)]
    found = {x.node: x.root for x in connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()}
    links.remove((7, 7))
    assert found == components({n for link in links for n in link}, links)


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
    return sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64))


def test_near_duplicates_match_all_pairs(spark):
    texts = [*ODD, *ODD]
    for seed in range(6):
        words = prose(seed, 400).split()
        for i in range(12):
            texts.append(" ".join(w if j != 31 * i else "changed" for j, w in enumerate(words)))
    prints = {i: plain_simhash(x) for i, x in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    docs = documents(spark, texts)
    found = by_id(simhash_dups.near_duplicates(docs))
    assert {i: x.print & (1 << 64) - 1 for i, x in found.items()} == prints
    want = components(prints, links)
    assert {i: x.component_id for i, x in found.items()} == want
    kept = simhash_dups.keep_first(docs)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == set(want.values())


def test_repeated_rows_and_ids_keep_one_of_each_group(spark):
    a, b, c = (prose(300 + i, 80, 4000) for i in range(3))
    rows = [(1, a), (2, b), (2, b), (2, a), (3, c), (None, c), (None, b), (4, None), (None, "")]
    lone = prose(304, 80, 4000)
    docs = spark.createDataFrame(rows + [(None, lone), (None, lone)], "doc_id long, text string")
    kept = simhash_dups.keep_first(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (4, None), (None, lone)], key=str)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dups, "CHUNK", 7)
    rng = random.Random(1)
    prints = list({rng.getrandbits(12) << 50 for _ in range(300)})
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    found = simhash_dups.close_pairs(spark.createDataFrame(signed, "print long"), 1).collect()
    links = [(a, b) for (a,), (b,) in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 1]
    assert components([x for x, in signed], found) == components([x for x, in signed], links)
    assert len(found) < 10 * len(prints)


def plain_rest(texts):
    seen, rest = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at:at + 20]), (i, at)) != (i, at):
                gone.update(range(at, at + 20))
        rest[i] = (len(words), [w for j, w in enumerate(words) if j not in gone])
    return rest


@pytest.mark.parametrize("many", [repeated_passages.MANY, 3])
def test_repeated_passages_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    rng, shared = random.Random(2), [prose(90 + i, 60) for i in range(3)]
    texts = [*ODD, shared[0] + " " + shared[0]]
    for i in range(40):
        parts = [prose(i, rng.randint(0, 60)), rng.choice(shared), prose(i % 5, rng.randint(5, 80))]
        words = " ".join(parts).split()
        texts.append(" ".join(words[rng.randint(0, 30):]))
    docs = documents(spark, texts)
    found, want = by_id(repeated_passages.without_repeats(docs)), plain_rest(texts)
    assert list(found[0].asDict()) == docs.columns
    for i, text in enumerate(texts):
        n, kept = want[i]
        assert found[i].text == (text if len(kept) == n else b" ".join(kept).decode())


def test_phrase_in_every_document_reaches_no_index_twice(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MANY", 3)
    search = repeated_passages.new_windows

    def checked(shard):
        assert not shard.words.duplicated().any()
        return search(shard)
    monkeypatch.setattr(repeated_passages, "new_windows", checked)
    texts = [f"{prose(400 + i, 30, 4000)} {prose(7, 25)} {prose(500 + i, 30, 4000)}" for i in range(60)]
    found, want = by_id(repeated_passages.without_repeats(documents(spark, texts))), plain_rest(texts)
    assert all(found[i].text.encode().split() == kept for i, (_, kept) in want.items())


def test_rows_without_an_id_take_no_words_from_others(spark):
    text, other = prose(600, 50), prose(601, 50)
    rows = [(None, text), (None, text), (1, text), (2, other), (3, other)]
    kept = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*rows[:4], (3, "")], key=str)


def test_index_finds_every_occurrence():
    text = np.append(np.random.default_rng(0).integers(0, 5, 3000), 5)
    starts = np.arange(0, 2990, 7)
    index = FMIndex(text, 6, 6)
    for start, low, high in zip(starts, *index.search(text, starts, 6)):
        places = [i for i in range(2995) if (text[i:i + 6] == text[start:start + 6]).all()]
        assert high - low == len(places)
        assert len(places) == 1 or sorted(index.positions[low:high]) == places


def test_benchmark_items_inside_long_documents(spark):
    items = [(i, prose(200 + i, n, 4000)) for i, n in enumerate((5, 12, 30, 45, 150))] + [(9, None), (10, "too short"), (11, "")]
    texts = list(ODD)
    for _, item in items[:5]:
        texts += [f"{prose(len(texts), 9000)} {item.upper()} {prose(1, 77)}", " ".join(item.split()[len(item.split()) // 2:])]
    docs, table = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    clean = benchmark_overlap.without_benchmark(docs, table)
    assert clean.columns == docs.columns
    assert {x.doc_id for x in docs.collect()} - {x.doc_id for x in clean.collect()} == set(range(len(ODD), len(texts), 2))
    assert benchmark_overlap.without_benchmark(docs, table.limit(0)).count() == len(texts)


def test_shards_fit_and_split_only_where_needed(spark):
    texts = [*ODD, *("x" * (i % 50) for i in range(2000)), "y" * 9000]
    docs = documents(spark, texts)
    rows = size_shards.assign_shards(docs.union(docs.limit(3)), 4000).collect()
    sizes = defaultdict(int)
    for x in rows:
        sizes[x.shard] += x.n_bytes
    assert len(rows) == len(texts) + 3
    for x in rows:
        assert x.shard_bytes == sizes[x.shard] and x.over_limit == (sizes[x.shard] > 4000)
        assert not x.over_limit or x.n_bytes > 4000 or x.shard_docs == 1
        parent = x.shard[:-1]
        assert sum(n for shard, n in sizes.items() if shard.startswith(parent)) > 4000
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_language_of_held_out_texts(spark):
    letters = {"de": "schtzungenlich", "nl": "ijkaatoenvdeerl", "fr": "eauouxtionlesre", "es": "ciónosladoquear"}
    rng = random.Random(4)
    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(sorted(letters) * 40)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 30)
    guesses = [(lang, model.predict(text(lang))) for lang in letters for _ in range(25)]
    assert sum(lang == guess for lang, (guess, _) in guesses) >= 95
    assert all(0 <= score <= 1 for _, (_, score) in guesses)
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)


def test_language_without_labels(spark):
    docs = documents(spark, ["some words"]).selectExpr("doc_id", "text", "cast(null as string) lang")
    assert language_id.fit(docs).predict("some words") == ("und", 0.0)


def test_empty_tables(spark):
    docs = documents(spark, ODD).limit(0)
    assert simhash_dups.near_duplicates(docs).count() == 0
    assert repeated_passages.without_repeats(docs).count() == 0
    assert size_shards.assign_shards(docs).count() == 0


def test_texts_that_share_an_id_keep_their_own_words(spark):
    long, short, copied = prose(700, 90), prose(701, 25), prose(702, 60)
    rows = [(1, copied), (2, copied), (2, long), (3, copied), (3, short), (3, short), (4, long)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, marks string")
    kept = repeated_passages.without_repeats(docs)
    assert kept.columns == docs.columns
    want = [(1, copied), (2, ""), (2, long), (3, ""), (3, short), (3, short), (4, "")]
    assert sorted(map(tuple, kept.drop("marks").collect())) == sorted(want)


def test_items_of_one_to_four_words(spark):
    items = ["solitary", "two Words", "the quick brown", "the quick brown fox", "brown", "", None]
    texts = ["The QUICK brown fox", "quick the brown words two", "two\twords solitary-", "a solitary", "two", None, *(prose(i, 50) for i in range(3))]

    def words(text):
        return (text or "").lower().split()

    def contains(text, item):
        return item and any(text[i:i + len(item)] == item for i in range(len(text)))
    want = {(i, j) for i, t in enumerate(texts) for j, x in enumerate(items) if contains(words(t), words(x))}
    index = benchmark_overlap.ItemIndex(list(enumerate(items)))
    found = [(i, hit["item_id"], hit["n_shared"], hit["containment"]) for i, t in enumerate(texts) for hit in index.search((t or "").encode())]
    assert {x[:2] for x in found} == want and {x[2:] for x in found} == {(1, 1.0)}
