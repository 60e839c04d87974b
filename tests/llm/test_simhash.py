from collections import defaultdict

import pytest
import xxhash

from encore.llm.components import connected_components
from encore.llm.simhash import near_duplicate_report, near_links, segment_plan, simhash
from tests.llm.rows import document_rows, document_table


def groups_of(links, nodes):
    """Smallest reachable node of each node, by plain search."""
    beside = defaultdict(set)
    for a, b in links:
        beside[a].add(b)
        beside[b].add(a)
    found = {}
    for node in sorted(nodes):
        todo = [node]
        while todo:
            if (one := todo.pop()) not in found:
                found[one] = node
                todo += beside[one]
    return found


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rows = document_rows()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups_of(links, prints)
    got = near_duplicate_report(document_table(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == expected[r.doc_id] for r in got)


@pytest.mark.parametrize("segments", [2, 3, 4, 5])
def test_no_close_pair_is_missed(spark, segments, monkeypatch):
    # A chain and a dense cloud around one fingerprint, cut into many small blocks.
    monkeypatch.setattr("encore.llm.simhash._BLOCK", 8)
    base = 0x0123456789ABCDEF
    prints = {base ^ (1 << i) ^ (1 << j) for i in range(0, 64, 5) for j in range(0, 64, 7)}
    prints |= {(base * k * 2654435761) % 2**64 for k in range(2, 60)}
    prints = dict(enumerate(sorted(prints)))
    signed = [(p - (p >> 63 << 64), n) for n, p in prints.items()]
    links = near_links(spark.createDataFrame(signed, "fingerprint long, node long"), 4, segments)
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert groups_of([(r.a, r.b) for r in links.collect()], prints) == groups_of(close, prints)


def test_segment_plan_and_empty_input(spark):
    assert segment_plan(3, 4) == [(0, 21, 1), (21, 21, 1), (42, 22, 0)]
    assert simhash(None) == simhash(" \n") == 0
    assert near_duplicate_report(document_table(spark, [])).count() == 0
    assert near_duplicate_report(document_table(spark, [(None, "a b"), (2, "a b")])).count() == 2


def test_components_of_chain_star_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 180)] + [(7, 7), (200, 150)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == groups_of(links, nodes) and len(got) == len(nodes)
