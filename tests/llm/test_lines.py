import random

from shoplens.llm.lines import documents_without_repeated_lines, drop_repeated_lines


def plain(docs, least):
    """Tries every run of any length against every earlier place."""
    lines = {i: [x for x in (t or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")] for i, t in docs}
    out, size = {i: set() for i in lines}, 1
    while size <= max(map(len, lines.values())):
        seen = set()
        for i in sorted(lines):
            for k in range(len(lines[i]) - size + 1):
                run = tuple(lines[i][k:k + size])
                if run in seen and sum(len(x.split()) for x in run) >= least:
                    out[i].update(range(k, k + size))
                seen.add(run)
        size += 1
    return {i: [x for k, x in enumerate(lines[i]) if k not in out[i]] for i in lines}


def test_against_trying_all_runs(spark):
    rng = random.Random(2)
    pool = ["a", "b b", "c c c", "d d d d d d d d d d d", "", " "]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 14)))) for i in range(50)]
    docs += [(100 + i, docs[i][1]) for i in range(0, 50, 7)] + [(200, None)]
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 6).collect()
    left = {r.doc_id: [x for x in (r.text or "").split("\n") if x.strip()] for r in got}
    assert left == plain(docs, 6)


def test_rest_of_the_text_columns_and_repeated_rows_stay(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [(1, f"a\n\n{long}\nshort", "x"), (2, f"short\r\n{long}\n\n b", "y"), (2, f"short\r\n{long}\n\n b", "y"),
            (None, long, None), (3, long, "z"), (4, "", None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string"))
    assert got.columns == ["doc_id", "text", "line"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [rows[0], (2, "short\r\n\n b", "y"), (2, "short\r\n\n b", "y"), rows[3], (3, "", "z"), rows[5]], key=str)


def test_runs_of_three_lines_count_in_full(spark):
    run = "a b\nc d\ne f"
    docs = spark.createDataFrame([(1, run), (2, f"x\n{run}\ny"), (3, "c d\ne f")], "doc_id long, text string")
    got = drop_repeated_lines(docs, 6).collect()
    assert sorted(map(tuple, got)) == [(1, run), (2, "x\ny"), (3, "c d\ne f")]


def test_short_lines_stay_only_in_their_first_place(spark, save):
    rows = [(1, "Read more\nfirst"), (2, "second\nRead more"), (3, "Read more\n\nthird\nRead more")]
    got = documents_without_repeated_lines(spark, save(documents=(rows, "doc_id long, text string"))).collect()
    assert sorted(map(tuple, got)) == [(1, "Read more\nfirst", 2), (2, "second", 1), (3, "\nthird", 1)]


def test_no_documents(spark, save):
    folder = save(documents=([], "doc_id long, text string"))
    assert documents_without_repeated_lines(spark, folder).count() == 0
