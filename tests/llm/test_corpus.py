"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, names, numbers and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillflow.llm import arrow, decontamination, language, lines, mixing, near_duplicates, neighbours, personal_data, quality, repeated_text, tool_calls

SCHEMA = "doc_id long, text string, lang string, source string, score double, node string, computed_from int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _corpus() -> dict[int, str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéñ") for _ in range(draw.randrange(2, 9))) for _ in range(300)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one", 5: "!!! ...", 6: "ab" * 3000}
    for i in range(10, 70):
        texts[i] = "\n".join(" ".join(draw.choice(words) for _ in range(draw.randrange(3, 25))) for _ in range(draw.randrange(1, 6)))
    for i in range(70, 110):  # copies, near copies and shared passages
        base = texts[draw.randrange(10, 70)] or ""
        parts = base.split(" ")
        for _ in range(draw.randrange(3)):
            parts[draw.randrange(len(parts))] = draw.choice(words)
        texts[i] = " ".join(parts) if i % 3 else base[: len(base) // 2] + " " + draw.choice(words)
    return texts


TEXTS = _corpus()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, 1.0, "n", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = {}
    for i, t in TEXTS.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_long_postings_are_compared_in_blocks(docs, monkeypatch):
    expected = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 2)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == expected


def test_repeated_text_equals_marking_every_string(docs, empty):
    seen, expected = set(), {}
    for i, t in sorted(TEXTS.items()):
        data, new = (t or "").encode(), set()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if data[k:k + 50] in seen:
                gone[k:k + 50] = b"\1" * 50
            new.add(data[k:k + 50])
        seen |= new
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = repeated_text.remove_repeated(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_text.remove_repeated(empty).count() == 0


def _edits(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_equal_all_pairs(spark, docs, empty):
    draw = random.Random(2)
    texts = {i: "\n".join("".join(draw.choice("ab") for _ in range(draw.randrange(18, 24))) for _ in range(4)) for i in range(40)}
    for i in range(40, 60):
        line = list(texts[draw.randrange(40)].split("\n")[0])
        line[draw.randrange(len(line))] = draw.choice(["", "x", "yz"])
        texts[i] = "".join(line) + "\nshort"
    places = [(i, k, line.encode()) for i, t in texts.items() for k, line in enumerate(t.split("\n"))]
    expected: dict[int, list[int]] = {}
    for n, (i, k, line) in enumerate(places):
        if any(line == other or min(len(line), len(other)) >= 20 and _edits(line, other) <= 2 for _, _, other in places[:n]):
            expected.setdefault(i, []).append(k)
    table = spark.createDataFrame([(i, t, "keep") for i, t in texts.items()], "doc_id long, text string, repeated string")
    assert {r.node: r.repeated for r in lines.repeated_lines(table).collect()} == expected
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(table).collect()}
    whole = {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in expected.get(i, ())) for i, t in texts.items()}
    assert left == {i: t for i, t in whole.items() if t}
    assert lines.drop_repeated_lines(docs).columns == docs.columns
    assert lines.drop_repeated_lines(empty).count() == 0


def test_short_lines_repeat_only_if_equal(spark):
    texts = {1: "Contents\n\nPage 1\nthe river rose slowly that spring", 2: "Contents\n\nPage 2\n \t\nPage 2", 3: "Contents\n\nPage 1\nthe river rose slowly that spring", 4: "é\né"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.node: r.repeated for r in lines.repeated_lines(table).collect()} == {2: [0, 4], 3: [0, 2, 3], 4: [1]}
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(table).collect()} == {1: texts[1], 2: "\nPage 2\n \t", 4: "é"}


def test_base_patterns_equal_plain_search():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice("0123456789 .-+()@@ab_é") for _ in range(draw.randrange(60)))
        expected = sorted((kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text))
        assert sorted(a[:3] for a in personal_data.attempts(text) if a[2] - a[1] >= 7 or a[0] == "email") == [e for e in expected if e[2] - e[1] >= 7 or e[0] == "email"]


def test_personal_data_in_odd_texts(spark, empty):
    texts = [None, "", "write to a.b@mail.example.org or +1 (555) 010-9999", "4111 1111 1111 1111 from 10.0.0.1, not 999.1.1.1"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 1), (0, 1, 1, 0)]
    assert found[2].spans == "email:9:29,phone:33:50" and found[2].base_sha256 == hashlib.sha256(found[2].spans.encode()).hexdigest()
    assert personal_data.find_personal_data(empty).count() == 0


def test_rare_kinds_of_personal_data_are_found(spark):
    # The token, the numbers and the addresses are made up for the test.
    few = ["token = q7Rk2mZp9Xw4Lt8Vb3Nc6Hd1", "order 12 4111111111111111 7"]
    many = [f"write to user{i}@mail.example.org about order 1234 5678 {i:04}" for i in range(400)]
    for texts in (few, few + many):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).filter("doc_id < 2").collect()}
        assert found[0] == "secret:8:32"
        assert texts != few or found[1] == "card:9:25"


def test_every_labelled_span_counts(spark):
    vector = F.array(*[(F.col("id") % 3).cast("double")] * 17)
    found = spark.range(50_000).select(F.col("id").alias("draw"), F.lit("card").alias("kind"), (F.col("id") % 2).cast("int").alias("label"), vector.alias("features"))
    known = personal_data.examples(found.union(found.limit(9).withColumn("label", F.lit(None).cast("int"))))
    assert known.groupBy("label").agg(F.sum("uses")).orderBy("label").collect() == [(0, 25_000), (1, 25_000)]
    assert known.count() == 12


def test_language_is_learned_and_odd_texts_are_unknown(spark, docs, empty):
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(30)), name, "s", 0.0, "n", 1)
            for i in range(200) for letters, name in [("abcdefg" if i % 2 else "uvwxyzß", "aa" if i % 2 else "zz")]]
    table = spark.createDataFrame(rows, SCHEMA)
    held = language.identify(table.filter("doc_id % 4 < 2"), language.fit(table.filter("doc_id % 4 >= 2")))
    assert held.filter("lang = lang_pred").count() == 100
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(table)).collect()}
    assert {i for i, name in odd.items() if name == "und"} == {0, 1, 2, 5}
    assert {r.lang_pred for r in language.identify(docs, language.fit(empty)).collect()} == {"und"}


def test_texts_stay_if_no_language_is_named(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unnamed, "").collect()} == set(TEXTS) - {0, 1, 2, 5}


def test_quality_rules_separate_held_out_rows(spark, docs):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choice(["Then", "the", "river", "rose,", "slowly"]) + ("&&&" if i % 3 == 0 else "") for _ in range(40)), int(i % 3 > 0)) for i in range(300)]
    table = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    scored = table.filter("doc_id % 5 = 0").withColumn("score", quality.score(*quality.fit(table.filter("doc_id % 5 > 0"))))
    assert scored.filter((F.col("score") >= 0.3) != (F.col("label") == 1)).count() == 0
    assert quality.with_statistics(docs).filter("doc_id < 3 and words = 0").count() == 3


def test_rearranged_benchmark_passages_leak(spark, docs, empty):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    w = item.split()
    texts = {0: None, 1: "", 2: "start " + item.upper() + " end", 3: " ".join(w[6:] + ["and"] + w[:6]), 4: " ".join(w[:5]), 5: "nothing of the kind stands in here"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "two words"), (None, item)], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_leaks(table, benchmark).collect())) == [(2, 7, 12, 1.0), (3, 7, 12, 1.0)]
    assert {r.doc_id for r in decontamination.drop_leaks(table, benchmark).collect()} == {0, 1, 4, 5}
    assert decontamination.find_leaks(empty, benchmark).count() == 0 and decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def _words_tiled(text: list[str], item: list[str]) -> int:
    left, right = set(), set()
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and a + n not in left and b + n not in right:
                    n += 1
                best = max(best, (n, -a, -b))
        if best[0] < 5:
            return len(right)
        left.update(range(-best[1], best[0] - best[1]))
        right.update(range(-best[2], best[0] - best[2]))


def test_tiles_equal_marking_the_longest_match_each_time(monkeypatch):
    draw = random.Random(9)
    texts = [" ".join(draw.choice("aab" if i % 2 else "abcd") for _ in range(draw.randrange(60))) for i in range(40)]
    items = [(i, " ".join(draw.choice("aab" if i % 2 else "abcd") for _ in range(draw.randrange(5, 30)))) for i in range(20)]
    expected = {(i, j): n for i, t in enumerate(texts) for j, item in items if (n := _words_tiled(t.split(), item.split())) >= 0.5 * len(item.split())}
    for pairs in (decontamination.PAIRS, 7):
        monkeypatch.setattr(decontamination, "PAIRS", pairs)
        found = decontamination.leaks_in(pa.array(texts), decontamination.seeds_of(items), 0.5)
        assert {(i, j): n for i, j, n, _ in found} == expected


def test_one_repeated_word_is_tiled_at_once():
    seeds = decontamination.seeds_of([(1, "no " * 300), (2, "no " * 6 + "yes " * 6)])
    assert list(decontamination.leaks_in(pa.array(["no " * 40_000]), seeds, 0.5)) == [(0, 0, 300, 1.0), (0, 1, 6, 0.5)]


def test_tool_calls_are_linked_ordered_and_canonical(spark):
    tools = spark.createDataFrame([("add", json.dumps({"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}))], "tool string, schema string")
    calls = spark.createDataFrame([(1, "a", 1, "add", '{"y": "é", "x": 1}', None), (1, "b", 3, "add", '{"x": "1"}', ["a", "zz"]), (1, "c", 2, "add", '{"x": 2}', ["b", "a"]),
                                   (1, "d", 4, "add", '{"x": 2}', ["e"]), (1, "e", 4, "sub", "{", ["d"]), (None, "f", 1, "add", "{}", None)],
                                  "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 2, "two"), (1, "a", 2, "two"), (1, "q", 9, None)], "conv_id long, call_id string, turn int, content string")
    found = {r.call_id: r for r in tool_calls.link(calls, results, tools).collect()}
    assert {k: (r.level, r.status) for k, r in found.items()} == {
        "a": (0, "ok"), "b": (1, "bad_arguments"), "c": (2, "no_result"), "d": (-1, "circular"), "e": (-1, "bad_json"), "q": (0, "no_call")}
    assert found["a"].message == '{"arguments":{"x":1,"y":"é"},"id":"a","result":"two","tool":"add"}'


def test_mix_meets_targets_and_routes_shared_documents(spark, docs, empty):
    found = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in found} == {i: len(WORD.findall(t or "")) for i, t in TEXTS.items()}
    most = max(r.size for r in found)
    for source in {tuple(r.sources) for r in found}:
        rows = [r for r in found if tuple(r.sources) == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= most
    assert all(r.taken <= 3 * r.size for r in found)
    assert mixing.targets({"a": 10, "b": 100}, {"a": 5, "b": 1}, 110) == {"a": 30.0, "b": 80.0}
    # The first pattern serves both sources; its words go where the other has none.
    assert mixing.route([100, 100], [[0, 1], [1]], [100, 100]) == [100, 100]
    assert mixing.mix(empty).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = random.Random(8)
    vectors = {i: [draw.gauss(0, 1) for _ in range(8)] for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 330)}
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] + [1.0] * 7), (1300, [None] + [1.0] * 7), (1400, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=5).collect()
    expected = []
    for q in (0, 100, 200, 300):
        near = sorted((sum((a - b) ** 2 for a, b in zip(vectors[q], v, strict=True)) ** 0.5, i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == expected
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_one_far_vector_hides_no_neighbour(spark):
    draw = random.Random(1)
    vectors = [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(1, 400)]
    alone = sorted(map(tuple, neighbours.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()))
    with_far = spark.createDataFrame([*vectors, (1001, [1e200, 0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, neighbours.nearest(with_far, F.col("vec_id") % 100 == 0).collect())) == alone


def test_a_sample_is_drawn_from_any_number_of_rows(spark):
    rows = spark.range(200_000)
    assert arrow.drawn(rows, 300_000, 200_000, "id").count() == 200_000
    assert 1500 < arrow.drawn(rows, 2000, 200_000, "id").count() < 2500
    # As if the rows were part of a table of 10^13: fifty of them stand for 2 * 10^9 drawn ones.
    assert 20 < arrow.drawn(spark.range(250_000), 2 * 10**9, 10**13, "id").count() < 90


def test_buckets_follow_the_size_of_the_texts(spark):
    rows = spark.range(1)
    assert arrow.buckets_for(rows, 0) == 8 and arrow.buckets_for(rows, 30 << 30) == 240
    assert arrow.buckets_for(rows, 1 << 40) == 8192


def test_repeated_parts_are_the_same_in_many_buckets(docs, monkeypatch):
    expected = [sorted(map(str, f(docs).collect())) for f in (lines.repeated_lines, repeated_text.remove_repeated)]
    monkeypatch.setattr(arrow, "BUCKET_BYTES", 2000)
    assert [sorted(map(str, f(docs).collect())) for f in (lines.repeated_lines, repeated_text.remove_repeated)] == expected


def test_personal_data_does_not_depend_on_partitions(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    one, other = (sorted(map(tuple, personal_data.find_personal_data(docs.repartition(n, "text")).collect())) for n in (3, 11))
    assert one == other


def test_arguments_without_a_text_form_are_bad_json(spark):
    # Calls made up for the test: a number beyond a double, half a character, a tool without a schema.
    calls = [("a", "1", 1, "f", '{"x":1e999}', []), ("a", "2", 2, "f", '{"x":"\\ud800"}', []), ("a", "3", 3, "f", '{"x":1}', [])]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([("a", "3", 4, "done")], "conv_id string, call_id string, turn int, content string")
    out = tool_calls.link(calls, results, spark.createDataFrame([("f", None)], "tool string, schema string"))
    assert {r.call_id: r.status for r in out.collect()} == {"1": "bad_json", "2": "bad_json", "3": "ok"}


def test_the_pipeline_keeps_new_texts_and_their_columns(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(400)]
    texts = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(60)]
    leak = " ".join(draw.choice(words) for _ in range(20))
    rows = [(i, t, "en", "s", len(t or ""), i / 7, -1) for i, t in enumerate([*texts, texts[3], leak, None, "", "123 !"])]
    ddl = "doc_id long, text string, lang string, source string, n_chars long, score double, taken int"
    spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) <= set(range(60)) and len(out) >= 55  # no copy, leak or text without letters
    assert all(r.text == texts[i] and r.score == i / 7 and r.taken >= 60 for i, r in out.items())
