"""Operations on documents against brute-force versions, on small tables built here.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from seasonflow.llm import bpe, language_model, mixing, personal_data, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, pattern string"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def rows() -> list[tuple]:
    """Plain, copied, nearly copied, empty, null, long and odd texts; clashing column names."""
    random.seed(4)
    words = ["sun", "moon", "River", "stone", "leaf", "wind", "café", "naïve", "and", "the"]
    texts = [" ".join(random.choices(words, k=random.randrange(1, 400))) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " end", texts[1] + " End now", None, None, "", " \t\n", "x" * 50_000, "a  b \n c\x0bd"]
    return [(i, t, random.choice(["en", "fr", None]), random.choice(["a", "b", "B", None]), None, "s", "r", "p")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_groups_match_brute_force(docs):
    import xxhash

    def fingerprint(text):
        words = (text or "").encode().translate(LOWER).split()
        runs = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {r[0]: fingerprint(r[1]) for r in rows()}
    group = {i: i for i in want}
    for _ in want:  # labels travel one link per round
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 4) for i in want}
    found = simhash.fingerprint_groups(simhash.fingerprints(docs), block_rows=8).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == want
    assert {r.doc_id: r.component_id for r in found} == group
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_bk_forest_finds_all_groups():
    import numpy as np

    random.seed(2)
    values = {random.getrandbits(64) for _ in range(200)}
    for seed in list(values)[:60]:
        for _ in range(8):
            seed ^= sum(1 << b for b in random.sample(range(64), random.randrange(1, 6)))
            values.add(seed)
    values = np.array(sorted(values), dtype=np.uint64)
    labels = simhash.BKForest(np.zeros(len(values), np.int64), values).groups(4, visits=5000)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    want = np.arange(len(values))
    while not np.array_equal(want, nxt := np.where(near, want[None, :], len(want)).min(axis=1)):
        want = nxt
    assert np.array_equal(labels, want)


def test_mix_meets_quotas_and_repeats_itself(docs, spark):
    sized = docs.selectExpr("doc_id", "array(source) AS sources", "text").withColumn("size", mixing.text_size(docs["text"]))
    sized = sized.drop("text")
    runs = []
    for _ in range(2):
        selection, sources = mixing.plan_mix(sized)
        runs.append({r.doc_id: (r.sources[0], r["size"], r.copies) for r in mixing.copies_per_document(sized, selection).collect()})
    assert runs[0] == runs[1]
    taken = Counter()
    for source, size, copies in runs[0].values():
        assert 0 <= copies <= 2
        taken[source] += size * copies
    largest = max(size for _, size, _ in runs[0].values())
    quotas = {r.source: r for r in sources.collect()}
    assert all(abs(taken[s] - q.target) <= largest / 2 + 1 for s, q in quotas.items())
    assert sum(q.target for q in quotas.values()) == pytest.approx(1.5 * sum(q.source_size for q in quotas.values()))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_overlapping_sources_share_words_before_any_repeat():
    patterns = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    assert mixing.route(patterns, {"a": 100.0, "b": 110.0}, 2) == [100, 100, 10]
    assert sum(mixing.route(patterns, {"a": 200.0, "b": 200.0}, 2)) == 400
    assert mixing.share_budget({"x": 10, "y": 100}, {"x": 3.0, "y": 1.0}, 100, 2) == {"x": 20.0, "y": 80.0}


def test_bpe_matches_a_public_encoder(docs):
    import tiktoken

    ranks = bpe.read_ranks(bpe.rank_file())
    public = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in rows()}
    encoded = bpe.encode_texts(docs, ranks)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: public.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode_ids(encoded, ranks).collect()} == texts
    random.seed(8)
    encoder = bpe.BytePairEncoder(ranks)
    for alphabet in ("ab", "theing", "abcdefXYZ", "aaaaaaab"):
        text = "".join(random.choices(alphabet, k=4000))
        assert encoder.encode([text.encode()])[0].tolist() == public.encode_ordinary(text)


def test_personal_data_spans(spark):
    texts = [
        "write a.b@c.de_f@g.hi or x@y, ip 1.2.3.4.5.6.7.8 and 999.1.1.1", "é😀 4111 1111 1111 1111 and +49-30-1234567.",
        "call (613) 555-4005 now", None, "", "a" * 30_000, "x@" * 500, "4111 1111 1111 1112",
    ]
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(personal_data.KINDS[c.kind], c.start, c.end) for c in r.found if c.strict]
             for r in table.select("doc_id", personal_data.candidates(table["text"]).alias("found")).collect()}
    for i, text in enumerate(texts):
        want = [(kind, m.start(), m.end()) for kind, p in plain for m in re.finditer(p, text or "")
                if kind == "email" or all(int(part) < 256 for part in m[0].split("."))]
        assert [s for s in found[i] if s[0] in ("email", "ip")] == sorted(want, key=lambda s: s[1])
    assert found[1] == [("card", 3, 22), ("phone", 27, 41)]
    assert found[7] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[1] == "é😀 [CARD] and [PHONE]." and masked[3] is None and masked[5] == texts[5]


def test_language_model_counts_and_beats_word_frequencies(docs):
    held = docs.selectExpr("doc_id", "text", "crc32(cast(doc_id AS string)) % 10 = 0 AS held_out")
    tokens = {r[0]: [*(r[1] or "").encode().translate(LOWER).split(), None] for r in rows()}
    counts = Counter()
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            counts.update(own)
    total, known = sum(counts.values()), len(counts)
    found = language_model.score_texts(held).collect()
    assert len(found) == len(tokens)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (known + 1))) for t in own))
        assert r.score < 0


def test_language_model_beats_word_frequencies_on_held_out_documents(spark):
    scored = language_model.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out").collect()
    tokens = sum(r.n_tokens for r in scored)
    assert sum(r.score for r in scored) / tokens > sum(r.base_score for r in scored) / tokens + 0.1


def test_words_after_rare_words_have_a_context(spark):
    """Made-up texts: rare words ending in -ka are followed by "one", those in -lo by "two"."""
    random.seed(9)
    texts = [f"{random.choice('bcdfg')}{i}ka one {random.choice('bcdfg')}{i}lo two" for i in range(3000)]
    asked = ["xka one", "xka two", "xlo one", "xlo two"]
    table = spark.createDataFrame(
        [(i, t, False) for i, t in enumerate(texts)] + [(-i, t, True) for i, t in enumerate(asked, 1)], "doc_id long, text string, held_out boolean"
    )
    found = {r.doc_id: r.score for r in language_model.score_texts(table).where("held_out").collect()}
    base = found[-1] - found[-2], found[-3] - found[-4]
    assert base[0] > base[1] + 3


@pytest.mark.parametrize("customers, weight", [(2, 0.3), (5, 0.3), (7, 2.0)])
def test_seating_follows_the_model(customers, weight):
    """Numbers of tables after many sweeps, against the weights of all ways to seat the customers."""
    discount, ways = 0.8, Counter({(1,): weight})
    for _ in range(customers - 1):
        grown = Counter()
        for tables, w in ways.items():
            grown[(*tables, 1)] += w * weight
            for i, n in enumerate(tables):
                grown[(*tables[:i], n + 1, *tables[i + 1:])] += w * (n - discount)
        ways = grown
    exact = Counter()
    for tables, w in ways.items():
        exact[len(tables)] += w / sum(ways.values())
    words, generator = np.full(40_000, float(customers)), np.random.default_rng(4)
    seats = language_model.Seating(words, np.full(len(words), weight), discount)
    for _ in range(60):
        seats.reseat(words, np.full(len(words), weight), generator)
    for n, share in exact.items():
        assert np.mean(seats.tables == n) == pytest.approx(share, abs=0.012)


def test_near_copies_with_repeated_ids(spark):
    """Made-up rows: one row three times, and two texts under one id of which one is a copy."""
    random.seed(3)
    a, b, c = (" ".join(f"w{random.randrange(900)}" for _ in range(80)) for _ in range(3))
    rows = [(1, a), (1, a), (1, a), (2, b), (3, b), (3, c)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, a), (2, b), (3, c)]


def test_frequent_words_do_not_depend_on_the_chunks(spark):
    """A made-up word just frequent enough overall, but in one of two texts too rare to stand out."""
    random.seed(5)
    texts = [[f"w{random.randrange(300)}" for _ in range(3999)] for _ in range(5)]
    texts[0][:9], texts[1][0] = ["seldom"] * 9, "seldom"
    table = spark.createDataFrame([(i, False, " ".join(t).encode()) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text binary")
    found = []
    for size in (4_000, 1_000_000):
        chunks = table.coalesce(1).mapInArrow(lambda batches, n=size: language_model._chunks(batches, n), language_model.CHUNK_SCHEMA)
        found.append(set(language_model.frequent_words(chunks, 20_000).tolist()))
    assert found[0] == found[1] and language_model.word_hashes(b"seldom")[0] in found[0]


def test_language_model_does_not_depend_on_the_number_of_buckets(spark):
    """Made-up texts with one very frequent word, which makes its bucket unlike the others."""
    random.seed(8)
    words, weights = ["the", *(f"w{i}" for i in range(400))], [60, *(100 / (i + 5) for i in range(400))]
    table = spark.createDataFrame(
        [(i, " ".join(random.choices(words, weights, k=100)), i % 10 == 0) for i in range(300)], "doc_id long, text string, held_out boolean"
    ).coalesce(1)
    one, many = ({r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(table, n).collect()} for n in (1_000_000, 1_500))
    assert len(one) == len(many) == 300
    assert abs(sum(one.values()) - sum(many.values())) / 300 < 0.001


def test_quality_separates_junk_in_held_out_documents(spark):
    random.seed(6)
    words = ["river", "stone", "wind", "garden", "little", "morning", "under", "bridge", "walks", "slowly"]
    good = [" ".join(random.choices(words, k=random.randrange(5, 200))) + "." for _ in range(400)]
    junk = [" ".join(random.choices(["$$%", "QXZ!!", "|", "##9"], k=80)) for _ in range(40)]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    judged = quality.judge(table, *quality.train(table, table.where("doc_id < 300").select("doc_id"))).collect()
    assert sum(r.keep for r in judged if 300 <= r.doc_id < 400) >= 98
    assert not any(r.keep for r in judged if r.doc_id >= 400)


def test_quality_gives_a_rare_language_its_own_threshold(spark):
    """Made-up texts: 150 in a rare language among 3000 others, many more than the model counts."""
    random.seed(7)
    words = {"en": ["river", "stone", "wind", "garden", "little"], "xx": ["zqxu", "wvyk", "jjqo", "kxzw", "qqvy"]}
    langs = ["en"] * 3000 + ["xx"] * 150
    table = spark.createDataFrame(
        [(i, " ".join(random.choices(words[lang], k=60)), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string"
    )
    model, limits = quality.train(table, table.select("doc_id"), max_docs=200)
    assert set(limits) == {"en", "xx", None}
    kept = quality.judge(table, model, limits).where("keep").groupBy("lang").count().collect()
    assert all(n >= 0.98 * langs.count(lang) for lang, n in kept) and len(kept) == 2


def test_empty_tables(nothing, spark):
    assert simhash.keep_one_per_group(nothing).count() == 0
    assert mixing.mixed_documents(nothing).count() == 0
    assert personal_data.mask_personal_data(nothing).count() == 0
    assert bpe.round_trip(nothing).count() == 0
    assert language_model.score_texts(nothing.selectExpr("doc_id", "text", "true AS held_out")).count() == 0
    assert quality.judge(nothing, *quality.train(nothing, nothing)).count() == 0


def test_digests_of_the_test_documents(spark):
    """The round-trip digests of a whole table equal those of its texts."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = bpe.documents_round_trip(spark, folder).collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
