from collections import defaultdict

from quarry.operators import graph
from quarry.operators.graph import friend_pairs, friend_suggestions, pagerank
from quarry.plans import graphs
from quarry.session import checkpointed
from quarry.sources.records import friend_edges
from tests.conftest import rows, sort_rows, write_tables


def _brute_pagerank(links, nodes, rounds=None, tol=0.001, max_iter=50, d=0.85):
    n = len(nodes)
    out = defaultdict(list)
    for s, t in links:
        out[s].append(t)
    rank = {v: 1.0 for v in nodes}
    for k in range(max_iter if rounds is None else rounds):
        inc = defaultdict(float)
        for s, ts in out.items():
            for t in ts:
                inc[t] += rank[s] / len(ts)
        new = {v: (1 - d) / n + d * inc[v] for v in nodes}
        delta = sum(abs(new[v] - rank[v]) for v in nodes) / n
        rank = new
        if rounds is None and delta < tol:
            break
    return rank


def test_one_round_fixture(spark):
    links = [("A", "B"), ("A", "D"), ("B", "C"), ("C", "A"), ("C", "B"), ("D", "B"), ("D", "C")]
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r.node: round(r.rank, 6) for r in pagerank(edges, max_iter=1).collect()}
    assert got == {"A": 0.4625, "B": 1.3125, "C": 1.3125, "D": 0.4625}


def test_hub_links_spread_over_tasks_without_changing_ranks(spark):
    links = [("hub", f"p{i}") for i in range(60)] + [(f"p{i}", "hub") for i in range(60)] + [("p1", "p2"), ("p9", None)]
    edges = spark.createDataFrame(links, "src string, dst string")
    plain, spread = ({r.node: round(r.rank, 9) for r in pagerank(edges, max_iter=3, links_per_task=n).collect()} for n in (1000, 7))
    assert plain == spread and len(plain) == 61


def test_rounds_move_numbers_instead_of_page_names(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(graph, "checkpointed", lambda df: kept.append(df.schema) or df.checkpoint())
    edges = spark.createDataFrame([("a" * 500, "b"), ("b", "a" * 500), ("c", None)], "src string, dst string")
    assert {r.node for r in pagerank(edges, max_iter=2).collect()} == {"a" * 500, "b", "c"}
    assert kept and not any(f.dataType.typeName() == "string" for schema in kept for f in schema)


def test_link_edges_and_pagerank_match_brute_force(spark, odd_dir):
    import pyarrow.parquet as pq

    lines = [r["line"] for r in pq.read_table(odd_dir + "/page_links.parquet").to_pylist()]
    links, pages = [], []
    for l in lines:
        p = l.split("\t")
        ts = [t for t in p[1:] if t != ""]
        pages.append((p[0], ts))
        links += [(p[0], t) for t in ts]
    want_edges = sort_rows([(s, t) for s, ts in pages for t in (ts or [None])])
    assert rows(graphs.link_edges(spark, odd_dir)) == want_edges
    nodes = {s for s, _ in pages} | {t for _, t in links}
    want = _brute_pagerank(links, nodes)
    got = {r.node: r.rank for r in graphs.pagerank(spark, odd_dir).collect()}
    assert set(got) == nodes
    assert max(abs(got[v] - want[v]) for v in nodes) < 1e-9
    top = graphs.pagerank_top_pages(spark, odd_dir).orderBy("rnk").collect()
    best = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [r.node for r in top] == [v for v, _ in best]


def test_mutual_friends_fixture(spark):
    lines = spark.createDataFrame([("a b c",), ("b a d",), ("c a d",), ("d b c",)], "line string")
    mutual = friend_pairs(friend_edges(lines))
    assert rows(mutual) == [("c", "b", 2), ("d", "a", 2)]
    sugg = rows(friend_suggestions(mutual))
    assert sugg == [("a", "d", 2, 1), ("b", "c", 2, 1), ("c", "b", 2, 1), ("d", "a", 2, 1)]


def test_mutual_friends_brute_force(spark, odd_dir):
    import pyarrow.parquet as pq

    lists = defaultdict(set)
    for r in pq.read_table(odd_dir + "/friend_lists.parquet").to_pylist():
        p = [x for x in r["line"].split(" ") if x != ""]
        if p:
            lists[p[0]] |= set(p[1:]) - {p[0]}
    linked = {(max(o, f), min(o, f)) for o, fs in lists.items() for f in fs}
    cnt = defaultdict(int)
    for fs in lists.values():
        for a in fs:
            for b in fs:
                if a > b and (a, b) not in linked:
                    cnt[(a, b)] += 1
    got = {(r.a, r.b): r.mutual for r in graphs.mutual_friends(spark, odd_dir).collect()}
    assert got == dict(cnt)
    sugg = graphs.recommend_friends(spark, odd_dir).collect()
    assert len(sugg) == 2 * len(cnt)
    per = defaultdict(list)
    for r in sugg:
        per[r.person].append((r.rnk, -r.mutual, r.candidate))
    for items in per.values():
        items.sort()
        assert [k for k, _, _ in items] == list(range(1, len(items) + 1))
        assert [(m, c) for _, m, c in items] == sorted((m, c) for _, m, c in items)


def plain_steps(lines, start):
    """Breadth-first search over dictionaries."""
    friends = {}
    for line in lines:
        names = [n for n in line.split(" ") if n]
        for n in names:
            friends.setdefault(n, set())
        for n in names[1:]:
            friends[names[0]].add(n)
            friends[n].add(names[0])
    steps, ring = {start: 0} if start in friends else {}, [start] if start in friends else []
    while ring:
        ring = [f for n in ring for f in friends[n] if f not in steps and not steps.update({f: steps[n] + 1})]
    return sort_rows((n, steps.get(n)) for n in friends)


def test_degrees_of_separation(spark, tmp_path):
    chain = [f"c{i}  c{i + 1}" for i in range(25)] + ["vip00 c0 c0 vip00", "hub " + " ".join(f"h{i}" for i in range(40)), "c3 hub"]
    apart = ["x y z", "y x ", "", "   ", "alone", "self self"]
    for lines, start in ((chain + apart, "vip00"), (chain, "nobody"), ([], "vip00"), (["a b", "vip00"], "vip00")):
        d = write_tables(spark, str(tmp_path), friend_lists=([("/f", l) for l in lines], "path string, line string"))
        assert rows(graphs.degrees_of_separation(spark, d, start)) == plain_steps(lines, start)


def test_pagerank_writes_few_rounds_and_keeps_nothing_in_memory(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "checkpointed", lambda df: written.append(df.columns) or checkpointed(df))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = cached()
    ranks = {r.node: r["rank"] for r in graph.pagerank(edges, tol=0.0, max_iter=12).collect()}
    assert written.count(["node", "rank"]) == 4  # the first ranks, rounds 5 and 10, and the last
    assert cached() <= before
    every = {r.node: r["rank"] for r in graph.pagerank(edges, tol=0.0, max_iter=12, checkpoint_every=1).collect()}
    assert ranks.keys() == every.keys() and all(abs(ranks[n] - every[n]) < 1e-12 for n in every)
