import random

import pyarrow as pa

from shoplens.llm.decontaminate import Items, benchmark_leaks, drop_contaminated, item_blocks


def plain_tiling(text, item, least=5):
    """Marks the longest common unmarked run again and again, by trying all."""
    a, b = text.lower().split(), item.lower().split()
    used_a, used_b = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while (i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k]
                       and i + k not in used_a and j + k not in used_b):
                    k += 1
                best = max(best, (k, -j, -i))
        if best[0] < least:
            return len(used_b) / len(b)
        used_b.update(range(-best[1], -best[1] + best[0]))
        used_a.update(range(-best[2], -best[2] + best[0]))


def test_coverage_equals_plain_tiling():
    rng = random.Random(4)
    for _ in range(60):
        item = rng.choices("abc", k=30)
        parts = [item[:12], item[12:20], item[20:]]
        rng.shuffle(parts)
        text = rng.choices("abcd", k=10) + sum(parts, []) + rng.choices("abc", k=15)
        got = Items([(1, " ".join(item))]).leaks(pa.array([" ".join(text)]), 0.01)
        assert abs(got[0][0][1] - plain_tiling(" ".join(text), " ".join(item))) < 0.01


def test_reordered_passages_are_found_and_clean_documents_kept(spark, save):
    item = [f"w{i}" for i in range(40)]
    texts = [" ".join(["some", "text", *item[20:], "between", *item[:20], "end"]),
             " ".join(item[:25]), None, "", "one two", " ".join(item).upper() + " x" * 100_000]
    folder = save(documents=([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, item_id int"),
                  benchmark=([(7, " ".join(item)), (8, None), (None, "short item")], "item_id long, text string"))
    rows = benchmark_leaks(spark, folder).collect()
    assert sorted((r.doc_id, r.item_id, r.tiles) for r in rows) == [(0, 7, 2), (5, 7, 1)]
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}
    blocks = list(item_blocks(benchmark, block_bytes=16))
    assert sorted(str(i) for block in blocks for i, _ in block) == ["7", "None"]


def test_empty_tables(spark, save):
    folder = save(documents=([], "doc_id long, text string"), benchmark=([], "item_id long, text string"))
    assert benchmark_leaks(spark, folder).count() == 0


def test_short_items_count_as_whole_lines():
    items = Items([(1, "Forty Two"), (2, "the red fox runs"), (3, "x"), (4, "forty two"), (5, " ")])
    texts = ["forty two", "Q: how many?\n\n  forty TWO \nnext", "it was forty two", "forty\ntwo x", "the red\tfox runs\r\nx",
             None, "x y\nx", "", "forty two\nforty two"]
    found = [sorted(i for i, coverage, tiles in leaks) for leaks in items.leaks(pa.array(texts), 0.8)]
    assert found == [[1, 4], [1, 4], [], [], [2, 3], [], [3], [], [1, 4]]
