"""Page rendering, chat repair and neighbour search. All pages and chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from roadledger.llm import chat_format, nearest_neighbours
from roadledger.llm.page_text import page_text, with_page_text

PAGE = """<!DOCTYPE html><html><head><title>no</title><script>var t="</p>";</script></head><body>
<h1>Head  <b>line</b></h1><p>One<p>Two &amp; three<br>four <span hidden>x</span><span style="display:none">y</span>
<ul><li>a<li>b<ol><li>b1<li>b2</ol></li></ul>after<table><tr><th>Name<th>Qty<tr><td>Apple<td>3</table>
<pre>  code
    more</pre><div>x<div>y</div>z</div><![odd]>end"""

SHOWN = """Head line

One

Two & three
four

- a
- b
  1. b1
  2. b2

after

Name   Qty
Apple  3

  code
    more

x
y
z
end"""


def test_page_layout(spark):
    assert page_text(PAGE) == SHOWN
    assert [page_text(t) for t in (None, "", "plain", "</td></table><td>q<li>r")] == [None, "", "plain", "q\n- r"]
    assert page_text("<div>" * 50_000 + "x") == "x"
    pages = spark.createDataFrame([(PAGE, "kept"), (None, None)], "html string, text string")
    assert [tuple(r)[1:] for r in with_page_text(pages).collect()] == [("kept", SHOWN), (None, None)]


def test_what_counts_as_visible():
    assert page_text("<svg><title>no</title><text>drawn</text></svg><p>E = <math><mi>m</mi><annotation>no</annotation></math> c") == "drawn\n\nE = m c"
    assert page_text('<p style="visibility:hidden">no <b style="visibility: visible">yes</b> no</p>Press <button>OK</button> now') == "yes\n\nPress OK now"
    assert page_text('<div style="display:none">no <b style="visibility:visible">no</b></div>yes') == "yes"
    wide, widest = "w" * 60, "w" * 300
    cells = "<tr><td>{}<td>b<tr><td>a<td>c"
    assert page_text("<table>" + cells.format(wide)) == f"{wide}  b\na{' ' * 61}c"
    assert page_text("<table>" + cells.format(widest)) == f"{widest}\n   b\na  c"


def _least_cost(roles):
    """Cheapest repair by search over (turns used, last role)."""
    queue, seen = [(0, 0, "")], set()
    while queue:
        cost, used, last = heapq.heappop(queue)
        if (used, last) in seen:
            continue
        seen.add((used, last))
        if used == len(roles) and last in ("", "assistant"):
            return cost
        for role in chat_format.FOLLOWS[last]:
            heapq.heappush(queue, (cost + chat_format.INSERT, used, role))
        if used < len(roles):
            name = {r: 0 if r == roles[used] else chat_format.RELABEL if roles[used] else chat_format.NAME for r in chat_format.STATES}
            for role in chat_format.FOLLOWS[last]:
                heapq.heappush(queue, (cost + name[role], used + 1, role))
            if last:
                heapq.heappush(queue, (cost + chat_format.MERGE + name[last], used + 1, last))


def test_repairs_are_legal_and_cheapest():
    rng = random.Random(5)
    for _ in range(500):
        roles = [rng.choice(["system", "user", "assistant", None]) for _ in range(rng.randint(1, 7))]
        cost, turns = chat_format.repaired(roles, ["x"] * len(roles))
        assert cost == _least_cost(roles)
        last = ""
        for role, _ in turns:
            assert role in chat_format.FOLLOWS[last]
            last = role
        assert last == "assistant"


def test_large_conversation_in_parts(spark):
    rng = random.Random(6)
    roles = ["system", "user", "assistant", "User ", None, "tool"]
    rows = [(c, i % 50, rng.choice(roles), rng.choice(["a", "b", None])) for c in (1, None, 2) for i in range(90)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parted = {r.conv_id: r for r in chat_format.format_conversations(turns, large=20).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    whole = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert parted.keys() == whole.keys() and len(whole) == 3
    for conversation, row in parted.items():
        assert row.cost == whole[conversation].cost
        assert row.text == chat_format.render([(t.role, t.text) for t in row.turns])
        last = ""
        for turn in row.turns:
            assert turn.role in chat_format.FOLLOWS[last]
            last = turn.role


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16))
    vectors[:300] = vectors[0]  # a vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(rows[5][0], rows[5][1]), (9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (None, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5]
        hits += len({v for v, _ in got[query]} & set(best.tolist()))
        assert np.allclose([s for _, s in got[query]], [unit[query] @ unit[v] for v, _ in got[query]])
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert [v for v, _ in got[0]] == [1, 2, 3, 4, 5]


def test_neighbours_are_found_from_a_poor_start(spark, monkeypatch):
    """With small first lists, as seen from a large table, introductions and search go on until they find nothing new."""
    # Two tables, since a single one would leave the lists apart from one another.
    for name, value in {"TABLES": 2, "CHUNK": 3, "NEIGHBOURS": 8, "BEAM": 10}.items():
        monkeypatch.setattr(nearest_neighbours, name, value)
    vectors = np.random.default_rng(2).standard_normal((3000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {(q, int(v)) for q in range(0, 3000, 50) for v in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(got & best) >= 0.9 * len(best)
