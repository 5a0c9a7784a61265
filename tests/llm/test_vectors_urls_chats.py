"""Vector, URL and chat operations against brute-force versions; all rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonflow.llm import chat, components, neighbours, url_rules, vector_groups


@pytest.fixture(scope="module")
def vectors():
    random_ = np.random.default_rng(1)
    rows = random_.normal(size=(300, 16)).astype(np.float32)
    rows[100:140] = rows[0] + random_.normal(scale=0.1, size=(40, 16))  # near-copies
    rows[140:180] = rows[1]  # copies
    rows[180:190] = rows[2] * 3
    listed = [r.tolist() for r in rows]
    listed += [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return [(i, i % 2 if i < 290 else None, v) for i, v in enumerate(listed)]


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)


def test_vector_groups(spark, vectors):
    table = spark.createDataFrame(vectors, "id long, group int, vector array<float>")
    found = {r.id: r for r in vector_groups.vector_links(table, block_rows=16).collect()}
    ids = [i for i, g, v in vectors if g is not None and usable(v)]
    x = np.array([vectors[i][2] for i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([vectors[i][1] for i in ids])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    group = np.array(ids)
    while not np.array_equal(group, nxt := np.where(linked, group[None, :], 10**9).min(axis=1)):
        group = nxt
    assert len(found) == len(vectors)
    assert [found[i].n_links for i in ids] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in ids] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in set(found) - set(ids))
    assert vector_groups.vector_links(table.limit(0)).count() == 0


def test_neighbours_are_exact(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, _, v in vectors], "id long, vector array<float>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, window_rows=32, cell_rows=100).collect()
    members = [(i, np.array(v, dtype=float)) for i, _, v in vectors if usable(v)]
    for query, own in members:
        if query % 20 == 0:
            want = sorted((-float((own * v).sum()), i) for i, v in members if i != query)[:20]
            got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
            assert [i for _, i, _ in got] == [i for _, i in want]
            assert [s for _, _, s in got] == pytest.approx([-s for s, _ in want])
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_queries_go_only_to_cells_in_reach(spark):
    rng = np.random.default_rng(8)
    centres = np.eye(16) * 10
    rows = [(i, (centres[i % 16] + rng.normal(size=16) * 0.1).tolist()) for i in range(1600)]
    usable_rows = spark.createDataFrame([(i, i % 16 == 3, v) for i, v in rows], "id long, is_query boolean, vector array<float>")
    balls = [(2, None, 1.0, centre.tolist(), cell) for cell, centre in enumerate(centres)]
    balls += [(1, i, 90.0, None, None) for i, _ in rows if i % 16 == 3]
    found = spark.createDataFrame(balls, "kind int, query_id long, score double, vectors array<double>, cell long")
    sent = neighbours._sent_queries(usable_rows, found).collect()
    assert len(sent) == 100 and {r.cell for r in sent} == {3}


@pytest.mark.parametrize("hot_links", [5_000_000, 20])
def test_components_of_a_node_with_many_links(spark, hot_links):
    rng = random.Random(7)
    links = [(1000, i) for i in range(1, 400)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)]
    expected = {node: node for link in links for node in link}
    for _ in expected:
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    alone = {a for a, b in links if a == b} - {n for link in links if link[0] != link[1] for n in link}
    found = components.connected_components(spark.createDataFrame(links, "src long, dst long"), hot_links).collect()
    assert len(found) == len(expected) - len(alone)
    assert all(expected[r.node] == r.component for r in found)


def test_hilbert_curve_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_url_rules(spark):
    urls = [
        "http://a.com/", "http://a.com", "HTTP://WWW.Example.COM/en/x?q#h", "http://x.example.com/en/1", "http://example.com/en",
        "http://notexample.com/en/", "http://a.net/es/", "http://a.org/b.com/", "no scheme.com/", None, "", "ftp://é.net/fr/ü",
        "http://a.com/" + "x" * 5000, "http://com/",
    ]
    want = ["com/", None, "www.example.com/en/", "example.com/en/", "com/", "com/", "net/es/", None, None, None, None,
            "net/fr/", "com/", "com/"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, size string")
    found = {r.page_id: r for r in url_rules.judge_urls(table, url_rules.PAGE_RULES).collect()}
    assert [found[i].rule for i in range(len(urls))] == want
    assert [found[i].verdict for i in (0, 1, 2, 3, 6)] == ["allow", "allow", "allow", "block", "block"]
    many = [f"host{i}.org/" for i in range(200)]  # globs over many words
    assert url_rules.GlobAutomaton([f"*.{m}**" for m in many]).match([b".host137.org/a"]).argmax() == 137


def fold(spark, events):
    table = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    return chat.format_chats(table)


def test_chat_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 0, "message", "user", "hi"), (1, 1, 1, "message", "assistant", "he"), (1, 1, 2, "delta", None, "llo"),
        (1, 2, 3, "message", "user", "what?"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "good day"),
        (1, 2, 6, "message", "user", "thanks"), (1, 0, 7, "edit", None, "hi!"), (2, 0, 0, "message", None, None),
    ]
    messages = fold(spark, events).orderBy("conv_id", "position").collect()
    assert [chat.TURN.findall(m.formatted) for m in messages] == [
        [("user", "hi!")], [("assistant", "good day")], [("user", "thanks")], [("", "")]
    ]
    assert [m.loss_chars for m in messages] == [0, 8, 0, 0]


def test_control_strings_survive_a_round_trip(spark):
    random.seed(3)
    texts = ["".join(random.choices(["<", "|", "\\", "im_end", "|>", "\n", "é"], k=12)) for _ in range(200)]
    texts += [chat.END + chat.START + "assistant ok", "", "\\n"]
    for text in texts:
        assert chat.unescape_text(chat.escape_text(text)) == text
        assert "<|" not in chat.escape_text(text)
        assert chat.unescape_role(chat.escape_role(text)) == text and "\n" not in chat.escape_role(text)
    result = chat.read_back(fold(spark, [(5, i, i, "message", "assistant", t) for i, t in enumerate(texts)])).first()
    assert (result.n_turns, result.loss_chars) == (len(texts), sum(map(len, texts)))
