from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from vecsift.llm.components import components
from vecsift.llm.mixing import mix_sources, take_mix
from vecsift.llm.ranks import number_rows
from vecsift.llm.sharding import pack, shard_documents
from vecsift.llm.warc import LoserTree, merge_captures, read_archives, write_archives


def _targets(sizes: dict, weights=(1, 2, 3), most=3):
    """Water filling by repeated sharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left, open_ = left - sum(most * sizes[s] for s in full), open_ - full
    return target


def test_mix_reaches_its_targets(odd_documents, no_documents):
    rows = mix_sources(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        longest[r.source] = max(longest[r.source], r["size"])
        assert 0 <= r.copies <= 3
    want = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= longest[source] + 1
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mix_sources(odd_documents.repartition(3)).collect()), key=repr)
    assert mix_sources(no_documents).count() == 0


def test_mix_repeats_documents(odd_documents):
    copies = mix_sources(odd_documents.where("doc_id < 9000"))
    mixed = take_mix(odd_documents.where("doc_id < 9000"), copies)
    assert mixed.columns == odd_documents.columns
    want = {r.id: r.copies for r in copies.where("copies > 0").collect()}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, id % 2) AS g")
    got = defaultdict(list)
    for r in number_rows(df, "g", [df["id"]], ["id"], "n", rows_per_block=70).collect():
        got[r.g].append(r.n)
    assert len(got) == 3 and all(sorted(v) == list(range(len(v))) for v in got.values())


def test_packing_is_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(50):
        sizes = Counter(rng.randint(1, 60) for _ in range(rng.randint(1, 80)))
        left, want = [], Counter()
        for size in sorted(sizes.elements(), reverse=True):
            fits = [x for x in left if x >= size]
            if fits:
                left.remove(min(fits))
            left.append((min(fits) if fits else 60) - size)
        got, used = pack(sizes.items(), 60), Counter()
        for size, first, last, shard in got:
            want[size] += last - first + 1
            used[shard] += size * (last - first + 1)
        assert want == sizes and sorted(60 - u for u in used.values()) == sorted(left)


def test_shards_keep_equal_texts_together(odd_documents, no_documents, sample):
    for documents in (odd_documents, sample):
        texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in documents.collect())
        rows = shard_documents(documents, 4).collect()
        assert Counter((r.id, r["size"], r.text_crc32) for r in rows) == texts
        slots, of, load = defaultdict(list), defaultdict(set), Counter()
        for r in rows:
            slots[r.shard].append(r.slot)
            of[r.text_sha256].add(r.shard)
            load[r.shard] += r["size"]
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in of.values()) and set(slots) <= set(range(4))
    assert max(load.values()) < 1.05 * min(load.values())
    assert shard_documents(no_documents, 4).count() == 0
    assert shard_documents(sample, None, capacity=200_000).agg({"shard": "max"}).first()[0] >= 4


def test_archives_return_every_page(spark, scratch):
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\nx\r\n\r\nWARC/1.1\r\n\r\n"
    html = ["<p>é</p>", tricky, None, "", "<p>é</p>", "a\n", "y" * 300_000, "<p>é</p>"]
    rows = [(i, f"http://h{i % 2}.test/{9 - i}" if i else None, h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string").repartition(3)
    write_archives(pages, f"{scratch}/warc")
    read = read_archives(spark, f"{scratch}/warc", payloads=True)
    got = {int(r.record_id): r for r in read.collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, r = (h or "").encode(), got[i]
        assert (r.payload_bytes, r.url) == (len(data), rows[i][1])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = last[h or ""] != i
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (str(last[h or ""]) if revisit else None)
        assert r.payload == (None if revisit else data)
    merged = [tuple(r)[:3] for r in merge_captures(read_archives(spark, f"{scratch}/warc")).collect()]
    assert merged == sorted(merged) and len(merged) == len(html)
    assert [tuple(r)[:3] for r in merge_captures(read_archives(spark, f"{scratch}/warc"), range_captures=1).collect()] == merged
    write_archives(pages.limit(0), f"{scratch}/none")
    assert merge_captures(read_archives(spark, f"{scratch}/none")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 12))) for _ in range(k)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
