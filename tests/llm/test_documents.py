"""Operators on documents against brute force, on small rows built here. All texts are made up."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from presswork.llm import exact_dedup, mixing, near_dedup, quality
from presswork.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_documents
from presswork.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from presswork.llm.mixing import apportion, mix_sources, mixed_documents
from presswork.llm.near_dedup import drop_near_duplicates, near_duplicates
from presswork.llm.quality import drop_low_quality, score_quality, train_quality
from presswork.llm.token_files import read_tokens, write_tokens
from presswork.llm.vocabularies import tokenizer_file
from presswork.llm.word_tokens import WordTokenizer, count_tokens
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, hash string"
ODD_TEXTS = [None, "", " \n\t ", "One", "one", "ÉTÉ one", "été one", "a b c d e f", "A b c d e f",
             "\x1c \x1dab\x1e", "don't 'LL <|endoftext|> x", "🤖🤖 OK\t\t x²", "x" * 3000, " " * 50 + "a", "é İ ΣΑΣ"]


def frame(spark, texts, source=lambda i: f"s{i % 4}"):
    """Documents with columns that clash with the names of results."""
    return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), "x", "y", "z") for i, t in enumerate(texts)],
                                 SCHEMA)


def words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark):
    texts = ODD_TEXTS * 2 + ["hot"] * 300
    rows = {r.doc_id: r for r in exact_duplicates(frame(spark, texts), "largest").collect()}
    sizes = Counter(map(lower, texts))
    last = {lower(t): i for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert (rows[i].keep_id, rows[i].group_size) == (last[lower(t)], sizes[lower(t)])
        assert rows[i].kept == (last[lower(t)] == i)
        assert rows[i].text_sha256 == hashlib.sha256(lower(t).encode()).hexdigest()
    kept = drop_exact_duplicates(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns and kept.count() == len(sizes)


def test_exact_duplicates_match_reference_sql(spark, sf001):
    sql = Path(exact_dedup.__file__).with_name("document_copies.sql").read_text()
    assert_same(exact_dedup.document_copies(spark, sf001), sql, sf001)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for size in (12, 60, 400):
        for _ in range(6):
            original = words(rng, size)
            for share in (0, .01, .03, .05, .1):
                texts.append(" ".join(w if rng.random() >= share else "new" + str(rng.random()) for w in original))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(frame(spark, texts), shingle_words=2).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert drop_near_duplicates(frame(spark, texts)).columns == frame(spark, texts).columns


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Copies that drift away from one text, so that some are linked only through others, in blocks of ten."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 10)
    rng = random.Random(12)
    texts, sets = [], []
    for _ in range(3):
        now = words(rng, 120)
        for _ in range(100):
            now = [w if rng.random() >= .008 else f"new{rng.random()}" for w in now]
            texts.append(" ".join(now))
            sets.append(set(zip(now, now[1:])))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    order = rng.sample(range(len(texts)), len(texts))
    least = {g: min(order[i] for i in range(len(texts)) if group[i] == g) for g in set(group)}
    docs = spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=2).collect()}
    assert found == {order[i]: least[group[i]] for i in range(len(texts))}


def test_blocks_grow_with_the_group(spark):
    groups = spark.range(20_000).selectExpr("0L AS hub", "id AS doc_id", "100L AS n_shingles")
    assert near_dedup._in_blocks(groups).count() == 20_000 + 19
    connected = groups.selectExpr("doc_id AS node", "IF(doc_id < 19990, 0L, doc_id) AS component")
    assert near_dedup._between_blocks(groups, connected).count() == 19_990 + 10 * 21


def test_near_duplicates_at_a_lower_similarity(spark):
    texts = []
    for i in range(40):
        both = [f"w{i}x{k}" for k in range(60)]
        texts += [" ".join([*both, *(f"{side}{i}x{k}" for k in range(25))]) for side in "ab"]
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts), 1, percent=50).collect()}
    assert found == {i: i - i % 2 for i in range(80)}


def test_highest_quotients_win(spark):
    rng = random.Random(5)
    for seats in (1, 7, 100):
        votes = [rng.randrange(1, 10_000) for _ in range(9)]
        quotients = sorted(((-v / (2 * s + 1), i) for i, v in enumerate(votes) for s in range(seats)))[:seats]
        want = Counter(i for _, i in quotients)
        parties = spark.createDataFrame(list(enumerate(votes)), "id long, votes long")
        got = {r.id: r.quota for r in apportion(parties, "votes", F.lit(seats), [], ["id"]).collect()}
        assert got == {i: want[i] for i in range(9)}


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(600)] + [None, "", " "]
    docs = frame(spark, texts, lambda i: None if i % 50 == 0 else "big" if i % 3 else f"s{i % 5}")
    rows = mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    assert len(rows) == len(texts) and sorted(rows) == sorted(mix_sources(docs).collect())
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 64 for s in size)
    open_weights = {s: i % 3 + 1 for i, s in enumerate([*sorted(s for s in size if s), None]) if target[s] < 3 * size[s] - 1}
    assert len({round(target[s] / w, 6) for s, w in open_weights.items()}) == 1
    assert mixed_documents(docs).columns == docs.columns


def test_very_small_sources_get_their_share(spark):
    """Thirty sources of three words each beside one of 9,000."""
    docs = frame(spark, ["one two three"] * 30 + ["w " * 300] * 30, lambda i: f"tiny{i:02}" if i < 30 else "zz")
    rows = [r for r in mix_sources(docs).collect() if r.doc_id < 30]
    assert all(r.target == 9 and abs(r.taken - 9) <= 1 for r in rows)
    assert mixed_documents(docs).where("source like 'tiny%'").select("source").distinct().count() == 30


def test_whole_documents_meet_targets_beside_a_larger_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 10)
    rng = random.Random(6)
    texts = [" ".join(words(rng, 100 if i < 200 else rng.randrange(1, 20))) for i in range(2200)]
    docs = frame(spark, texts, lambda i: "books" if i < 200 else "posts")
    target = {r.source: r.target for r in mix_sources(docs, weights=(1, 5)).join(docs, "doc_id")
              .select("source", "target").distinct().collect()}
    kept = Counter()
    for r in mixed_documents(docs, weights=(1, 5)).collect():
        kept[r.source] += len(r.text.split())
    assert abs(kept["books"] - target["books"]) <= 50 + 32 and abs(kept["posts"] - target["posts"]) <= 10 + 32


def test_byte_bpe_matches_tiktoken(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "".join(rng.choices("abcdefgh ", k=3000)), "".join(rng.choices("ab", k=2000))]
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ByteBpe(ranks).rank, special_tokens={})
    for r in encode_documents(frame(spark, texts), ranks).collect():
        want = library.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want and r.n_tokens == len(want)
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_word_tokens_match_library(spark, tmp_path):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = WordTokenizer(vocabulary).library
    want = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    counts = {r.doc_id: r for r in count_tokens(frame(spark, ODD_TEXTS), vocabulary, limit=3).collect()}
    assert [counts[i].n_tokens for i in range(len(want))] == list(map(len, want))
    assert all(r.over_limit == (r.n_tokens > 3) for r in counts.values())
    path = str(tmp_path / "tokens")
    write_tokens(frame(spark, ODD_TEXTS), path, vocabulary, end_id=2)
    start = 0
    for r, ids in zip(read_tokens(spark, path).orderBy("doc_id").collect(), want, strict=True):
        assert r.ids == ids + [2] and r.start == start
        start += len(r.ids)


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(4)
    texts = [(" ".join(words(rng, rng.randrange(20, 200))) if i % 5 else " | ".join(words(rng, 60))) for i in range(1500)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 1500, 2)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    assert len(model.passed_on) == 3
    rows = score_quality(docs, model).collect()
    assert np.mean([r.kept == bool(r.doc_id % 5) for r in rows if r.doc_id % 2]) > 0.99
    assert drop_low_quality(docs, labels).columns == docs.columns
    assert all(r.kept for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect())


def test_quality_classifier_reads_words(spark):
    """Good and bad texts look alike but for the words that occur in them."""
    rng = random.Random(9)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(1500) * 2 + i % 2:x}" for _ in range(rng.randrange(20, 120)))
             for i in range(1600)]
    docs = frame(spark, texts, lambda i: "one")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1600) if i % 3], "doc_id long, quality int")
    rows = [r for r in score_quality(docs, train_quality(docs, labels)).collect() if r.doc_id % 3 == 0]
    assert np.mean([r.kept == bool(r.doc_id % 2) for r in rows]) > 0.9


def test_quality_sample_is_bounded_with_labels_of_other_documents(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "co_train", lambda text, grams, metadata, labels: seen.extend(labels))
    labels = spark.createDataFrame([(i, i // 2 % 2) for i in range(0, 20_000, 2)], "doc_id long, quality int")
    train_quality(frame(spark, ["some text"] * 2000), labels, sample_documents=200)
    assert 140 < sum(y >= 0 for y in seen) < 260 and 140 < sum(y < 0 for y in seen) < 260


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_duplicates(none), near_duplicates(none), mix_sources(none), mixed_documents(none),
                   count_tokens(none, tokenizer_file("word_bpe_49k.json")), drop_low_quality(none, labels),
                   encode_documents(none, tokenizer_file("byte_bpe_50k.tiktoken"))):
        assert result.count() == 0
