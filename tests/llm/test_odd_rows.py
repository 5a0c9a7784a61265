"""Every operation and pipeline stage on odd tables: nulls in all columns, repeated rows, empty and
very long texts, no rows at all, and extra columns named like the ones that the code adds.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seasonflow.llm import bpe, chat, language_model, mixing, neighbours, personal_data, quality, simhash, url_rules, vector_groups

NAMED_ALIKE = [
    "fingerprint", "component_id", "shard", "block", "low", "high", "node", "perplexity", "worst_passage", "threshold", "keep",
    "candidates", "members", "pattern", "size_class", "bucket", "size", "sources", "copies", "repeats", "limit", "ids", "row",
    "_row", "_candidates",
]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in NAMED_ALIKE)


def odd_documents() -> list[tuple]:
    random.seed(9)
    words = ["river", "stone", "wind", "garden", "little", "morning", "under", "bridge", "walks", "slowly"]
    texts = [" ".join(random.choices(words, k=random.randrange(30, 120))) + "." for _ in range(120)]
    rows = [(i, t, "en", random.choice("ab"), len(t)) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (200, texts[5], "en", "a", 1), (None, texts[6], None, None, None), (None, None, None, None, None)]
    rows += [(201, None, "en", "a", None), (202, "", "en", "a", 0), (203, " \t\n", None, "b", 3)]
    rows += [(204, " ".join(random.choices(words, k=60_000)), "en", "b", None), (205, "write to ann@example.com now " + texts[7], "en", "a", 9)]
    return [(*r, *NAMED_ALIKE) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCUMENTS).repartition(4)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """A folder whose labels trust the ordinary documents."""
    labels = [(i, 1, 0) for i in range(120)] + [(None, 1, 0), (3, None, None), (204, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/odd-labels/labels.parquet")
    return f"{scratch}/odd-labels"


def kept(df) -> Counter:
    return Counter(r.doc_id for r in df.collect())


def test_pipeline_stages_keep_columns_and_clean_rows(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality", "near_copies", "personal_data", "mixing", "encoding"]
    every = Counter(r[0] for r in odd_documents())

    fluent = stages["quality"](spark, docs, folder)
    assert fluent.columns == docs.columns
    ids = kept(fluent)
    assert all(ids[i] == every[i] for i in [*range(120), 200, 204])
    assert ids[None] == 1 and not ids.keys() & {201, 202, 203}  # null and blank texts go

    single = stages["near_copies"](spark, docs, folder)
    assert single.columns == docs.columns
    ids = kept(single)
    assert 200 not in ids and ids[5] == 1 and ids[None] == 2  # rows without an id stay
    assert ids[201] == 1 and 202 not in ids and 203 not in ids  # texts without words are copies of each other

    masked = stages["personal_data"](spark, docs, folder)
    assert masked.columns == docs.columns and kept(masked) == every
    assert masked.where("doc_id = 205").first().text.startswith("write to [EMAIL] now ")

    mixed = stages["mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns
    assert all(n <= 2 * every[i] for i, n in kept(mixed).items())
    assert {r.row for r in mixed.select("row").distinct().collect()} == {"row"}  # the extra columns keep their values

    encoded = stages["encoding"](spark, docs, folder)
    assert kept(encoded) == every


def test_pipeline_stages_on_no_rows(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_document_operations_on_odd_rows(docs):
    every = Counter(r[0] for r in odd_documents())
    groups = simhash.fingerprint_groups(simhash.fingerprints(docs))
    assert kept(groups) == every
    assert {r.component_id for r in groups.where("doc_id IN (5, 200)").collect()} == {5}
    assert kept(bpe.encode_texts(docs, bpe.read_ranks(bpe.rank_file()))) == every
    assert kept(language_model.score_texts(docs.withColumn("held_out", F.lit(None).cast("boolean")))) == every
    assert kept(docs.select("doc_id", personal_data.candidates(F.col("text")))) == every
    judged = quality.judge(docs, *quality.train(docs, docs.where("doc_id < 120")))
    assert kept(judged) == every and judged.where("text IS NULL AND keep").count() == 0


def test_mix_keeps_extra_columns(docs):
    sized = docs.withColumn("sources", F.array("source")).withColumn("size", mixing.text_size(F.col("text")))
    selection, sources = mixing.plan_mix(sized)
    mixed = mixing.copies_per_document(sized, selection)
    assert mixed.columns == [c for c in sized.columns if c != "copies"] + ["copies"]
    assert {tuple(r) for r in mixed.select("bucket", "members", "pattern").distinct().collect()} == {("bucket", "members", "pattern")}
    assert {r.source for r in sources.collect()} == {"a", "b", None}


def test_urls_with_named_alike_columns(spark):
    table = spark.createDataFrame(
        [(1, "http://a.com/x", "h", "p", "r", "v"), (1, "http://a.com/x", "h", "p", "r", "v"), (None, None, None, None, None, None)],
        "page_id long, url string, host string, path string, rule string, verdict string",
    )
    found = url_rules.judge_urls(table, url_rules.PAGE_RULES)
    assert found.columns == table.columns
    assert Counter((r.host, r.path, r.rule) for r in found.collect()) == {("a.com", "/x", "com/"): 2, ("", "", None): 1}
    assert url_rules.judge_urls(table.limit(0), url_rules.PAGE_RULES).count() == 0


def test_vectors_with_nulls_and_repeated_rows(spark):
    random.seed(1)
    near = [random.gauss(0, 1) for _ in range(8)]
    rows = [(i, 1, [random.gauss(0, 1) for _ in range(8)], "x", "y") for i in range(40)]
    rows += [(50, 1, near, "x", "y"), (51, 1, near, "x", "y"), (51, 1, near, "x", "y"), (None, 1, near, "x", "y"),
             (52, None, near, "x", "y"), (53, 1, None, None, None), (54, 1, [], None, None), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "id long, group int, vector array<float>, pivots string, size string")
    found = vector_groups.vector_links(table)
    assert Counter(r.id for r in found.collect()) == Counter(r[0] for r in rows)
    assert {(r.id, r.component_id) for r in found.where("id IN (50, 51, 52, 53, 54)").collect()} == {
        (50, 50), (51, 50), (52, 52), (53, 53), (54, 54)}
    ranked = neighbours.nearest(table, F.col("id") == 50, count=3).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3]
    assert [r.vec_id for r in ranked] == [51, 51, 52]


def test_chats_with_nulls_and_repeated_turns(spark):
    turns = [(1, 0, "user", "hi", "a"), (1, 0, "user", "hi", "a"), (1, None, "assistant", None, "a"), (None, 0, None, "x", None),
             (2, 0, "assistant", "y" * 300_000, "b"), (None, None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, message string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_chats(chat.turns_as_events(table))).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {1: 3, None: 2, 2: 1}
    assert found[2].loss_chars == 300_000
    assert chat.read_back(chat.format_chats(chat.turns_as_events(table.limit(0)))).count() == 0
