"""Operators that compare documents, lines or file versions with each other."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botsift.llm import cells, lines, near_documents
from botsift.llm.components import components


def groups_of(links):
    """Each node's smallest reachable node, by following links one at a time."""
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {x: top(x) for x in root}


def test_components(spark, tmp_path):
    random.seed(1)
    links = [(random.randint(0, 99), random.randint(0, 99)) for _ in range(60)] + [(i, i + 1) for i in range(200, 240)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "a")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in groups_of(links).items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("tile", [20_000, 7])
def test_all_rows_of_a_cell_meet(spark, tmp_path, tile):
    rows = spark.range(90).select((F.col("id") % 3 % 2).alias("cell"), "id")

    def pairs(values, runs):
        found = [(a, b) for i, a in enumerate(values[0]) for j, b in enumerate(values[0]) if a < b and runs[i] == runs[j]]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    found = {tuple(r) for r in cells.compare_in_cells(rows, ["cell"], pairs, "a long, b long", str(tmp_path), tile).collect()}
    assert found == {(a, b) for b in range(90) for a in range(b) if a % 3 % 2 == b % 3 % 2}


def test_near_documents_equal_brute_force(spark, tmp_path):
    random.seed(2)
    words = [f"w{n}" for n in range(300)]
    base = [" ".join(random.choices(words, k=60)) for _ in range(40)]
    near = [f"{random.choice(base)} {random.choice(words)}" for _ in range(120)]
    texts = base + near + base[:5] + [None, "", "  ", "One", "one"]
    docs = spark.createDataFrame([(n + 10, t, "x") for n, t in enumerate(texts)] + [(10, base[0], "x"), (None, base[1], "x")], "doc_id long, text string, print string")
    found = near_documents.near_duplicates(docs, str(tmp_path / "a")).collect()
    assert len(found) == len(texts) + 2
    prints = {n + 10: near_documents.fingerprint(t) for n, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a <= b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups_of(links)
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == want
    kept = near_documents.one_of_each(docs, str(tmp_path / "b"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect() if r.doc_id) == sorted(set(want.values()) - {want[11]})
    assert near_documents.near_duplicates(docs.limit(0), str(tmp_path / "c")).count() == 0


def test_segment_distance_is_a_lower_bound():
    random.seed(3)
    a, b = (np.array([random.getrandbits(64) for _ in range(500)], np.uint64) for _ in range(2))
    for x, y in ((a, b), (a, a ^ np.uint64(0b1001))):
        apart = np.bitwise_count(near_documents.segment_counts(x) ^ near_documents.segment_counts(y))
        counts = [[(int(v) >> i & 3).bit_count() for i in range(0, 64, 2)] for v in (*x, *y)]
        assert apart.tolist() == [sum(abs(p - q) for p, q in zip(u, v)) for u, v in zip(counts[:500], counts[500:])]
        assert (apart <= np.bitwise_count(x ^ y)).all()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(text, edits):
    letters = list(text)
    for _ in range(edits):
        at = random.randrange(len(letters))
        letters[at:at + random.randint(0, 1)] = random.choices("abcé", k=random.randint(0, 1))
    return "".join(letters)


def test_edit_distance_equals_the_full_table():
    random.seed(4)
    for _ in range(3000):
        a = "".join(random.choices("abc", k=random.randint(1, 12)))
        b, most = edited(a, random.randint(0, 1)) + random.choice(["", "a"]), random.randint(0, 4)
        assert lines.edit_distance(a, b, most) == min(distance(a, b), most + 1)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_lines_share_a_key(edits):
    random.seed(5)
    both = [x for _ in range(500) for a in ["".join(random.choices("abcdé fgh", k=random.randint(16, 40)))] for x in (a, edited(a, edits))]
    parity, keys = lines.lookup_keys(both, edits)
    for i in range(0, len(both), 2):
        assert set(keys[:, i]) & set(keys[:, i + 1]) - {0}
        assert int(parity[i] ^ parity[i + 1]).bit_count() <= 2 * edits


def test_lines_near_a_band_share_a_key():
    random.seed(6)
    for size in (*range(94, 106), *range(144, 156), 400):
        for _ in range(20):
            a = "".join(random.choices("abcdé fgh", k=size))
            b = edited(a, min(3, size // 50))
            most = int(lines.allowed_edits(min(len(a), len(b))))
            if distance(a, b) <= most:
                keys = lines.banded_keys([a, b])[1]
                assert {k & 7 for k in map(int, set(keys[0]) & set(keys[1]))} >= {most}


def test_longer_lines_may_have_more_edits(spark, tmp_path):
    random.seed(7)
    long, middle, short = ("".join(random.choices("abcdefgh ijklm", k=n)) for n in (335, 101, 60))
    rows = [(1, long), (2, f"{long[:90]}XYZ{long[93:]}"), (3, f"{long[:200]}WXYZ{long[204:]}"), (4, middle), (5, f"X{middle[1:-1]}Y"), (6, f"X{middle[2:-1]}Y"),
            (7, short), (8, f"X{short[1:-1]}Y")]
    found = lines.deduplicated(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), "repeats")
    assert {r.doc_id for r in found.collect() if r.text} == {1, 3, 4, 6, 7, 8}  # 6 matches 5 alone, which goes


def test_repeated_lines_go(spark, tmp_path):
    a, b, c = "A first line that is long enough", "A second line that is long enough", "The third one is also long enough"
    rows = [
        (3, f"{a}\n{b}\nshort\nshort"), (1, f"{a}\n \n{c}"), (2, f"{b[:-1]}\n{a}!\n{a}"), (4, None), (5, ""), (6, f"{c}\r"),
        (1, f"{a}\n \n{c}"), (None, b),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, repeats string")
    found = lines.deduplicated(docs, str(tmp_path / "a"), "repeats")
    assert found.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in found.collect() if r.text is not None) == [
        (0, b), (1, f"{a}\n \n{c}"), (1, f"{a}\n \n{c}"), (2, ""), (3, "short\nshort"), (5, ""), (6, "")]
    assert found.where("doc_id = 3").first().repeats[0].first_id == 1
    assert found.count() == len(rows)
    assert lines.deduplicated(docs.limit(0), str(tmp_path / "b"), "repeats").count() == 0


def test_lines_with_other_digits_stay(spark, tmp_path):
    """Made-up lines of a timetable, each one edit from many others."""
    rows = [(i, f"Flight {i:04d} left on time today") for i in range(1000)]
    found = lines.deduplicated(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), "repeats")
    assert found.where("text = ''").count() == 0


def test_lines_go_only_for_lines_that_stay(spark, tmp_path):
    """In chains and groups of near lines, compared with every earlier line by the full table of edits."""
    draw = random.Random(8)
    random.seed(9)
    texts = ["".join(draw.choices("abcdefgh ijklm", k=draw.choice([30, 60, 110, 170]))) for _ in range(12)]
    for _ in range(150):
        texts.append(edited(draw.choice(texts), draw.choice([0, 1, 1, 2, 3])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in lines.deduplicated(docs, str(tmp_path), "repeats").collect()}
    stays = {i for i, row in found.items() if row.text}

    def matching(i):
        return {j for j in stays if j < i and distance(texts[i], texts[j]) <= lines.allowed_edits(min(len(texts[i]), len(texts[j])))}

    for i, row in found.items():
        if i not in stays:
            assert row.repeats[0].first_id in matching(i)
    # A line may escape if the one it was compared with went itself.
    assert sum(bool(matching(i)) for i in stays) <= len(texts) // 20
    assert len(stays) < len(texts) - 50


def test_too_many_edits_are_refused(spark):
    with pytest.raises(ValueError):
        lines.key_table(spark.createDataFrame([], "text string"), 8)


def test_copies_go_with_their_short_lines(spark, tmp_path):
    a, b = "A first line that is long enough", "A second line that is long enough"
    rows = [(1, f"Title\n{a}\n\nEnd."), (2, f"Title\n{a}\n\nEnd."), (3, f"{a}\nNew."), (4, f"End.\n{b}"), (5, "New.\nTitle"), (6, " \n"), (7, None),
            (8, f"{b}\n\u00a0"), (None, "Other"), (9, "Other"), (1, f"Title\n{a}\n\nEnd.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lines.deduplicated(docs, str(tmp_path / "a"), "repeats", keep_copies=False).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[0], (3, "New."), rows[3], rows[5], rows[6], rows[8]], key=str)
    assert lines.deduplicated(docs, str(tmp_path / "b"), "repeats").count() == len(rows)
