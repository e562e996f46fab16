import random

import numpy as np

from tripstar.llm.decontamination import align, find_leaks


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        new = [n]
        for m, y in enumerate(b, 1):
            new.append(min(row[m] + 1, new[-1] + 1, row[m - 1] + (x != y)))
        row = new
    return row[-1]


def test_alignment_finds_the_closest_stretch():
    rng = random.Random(5)
    for _ in range(100):
        item = "".join(rng.choices("abc", k=rng.randint(1, 7)))
        region = "".join(rng.choices("abc", k=rng.randint(1, 10)))
        edits, start, end = align(*(np.frombuffer(x.encode("utf-32-le"), "<u4") for x in (item, region)))
        every = [edit_distance(item, region[s:e]) for s in range(len(region) + 1) for e in range(s, len(region) + 1)]
        assert edits == min(every) == edit_distance(item, region[start:end])


def test_leaks_are_found_with_small_changes(spark, documents):
    rng = random.Random(7)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghiklmnoprstuéy", k=rng.randint(2, 9))) for _ in range(n))

    items = [(n, text(30)) for n in range(40)] + [(90, None), (91, "tiny"), (0, None)]
    benchmark = spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    rows, expected = [(1000, None), (1001, ""), (1002, text(5000))], set()
    for n in range(30):
        item = items[n][1]
        if n % 3 == 1:
            item = item.upper().replace(" ", "\n")
        if n % 3 == 2:
            for _ in range(int(0.08 * len(item))):
                at = rng.randrange(len(item))
                item = item[:at] + rng.choice(["", "x", item[at] + "y"]) + item[at + 1 :]
        before = text(rng.choice([0, 3, 200]))
        rows.append((n, f"{before}{item}{text(rng.choice([0, 50]))}"))
        expected.add((n, n))
    for blocks in (4_000_000, 4_000):
        out = find_leaks(documents(rows), benchmark, block_chars=blocks).collect()
        assert {(r.doc_id, r.item_id) for r in out} == expected
        for r in out:
            if r.doc_id % 3 == 0:
                assert dict(rows)[r.doc_id][r.start : r.end] == items[r.item_id][1] and r.edits == 0


def least_edits(item, text):
    """Edits between ``item`` and the stretch of ``text`` closest to it, by definition."""
    row = [0] * (len(text) + 1)
    for n, x in enumerate(item, 1):
        new = [n]
        for m, y in enumerate(text, 1):
            new.append(min(row[m] + 1, new[-1] + 1, row[m - 1] + (x != y)))
        row = new
    return min(row)


def test_findings_match_a_full_comparison_for_items_of_any_length(spark, documents):
    rng = random.Random(11)
    letters = "abcdefghiklmnoprstu "

    def text(n):
        return "".join(rng.choices(letters, k=n))

    def edited(item, edits):
        # Evenly spread edits spoil the most q-grams.
        for n in reversed(range(edits)):
            at = (2 * n + 1) * len(item) // (2 * edits)
            item = item[:at] + rng.choice(["", "#", item[at] + "#"]) + item[at + 1 :]
        return item

    items = [(n, text(size)) for n, size in enumerate([10, 13, 24, 25, 26, 37, 38, 50, 75, 99, 100, 125, 150, 199, 200, 250, 300])]
    rows = []
    for n, item in items:
        permitted = int(0.08 * len(item))
        for more in (0, 1, 3):
            rows.append((10 * n + more, text(15) + edited(item, permitted + more) + text(rng.choice([0, 15]))))
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(documents(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    expected = {}
    for doc_id, own in rows:
        for n, item in items:
            edits = least_edits(item, own)
            if edits <= int(0.08 * len(item)):
                expected[doc_id, n] = edits
    assert found == expected
    assert {(10 * n, n) for n, _ in items} <= set(found)


def test_an_item_of_over_a_million_characters_is_found(spark, documents):
    item = "".join(random.Random(3).choices("abcdefghiklmnoprstu ", k=1_100_000))
    benchmark = spark.createDataFrame([(1, item), (2, "a short item")], "item_id bigint, text string")
    out = find_leaks(documents([(5, f"before {item} after"), (6, "here is a short item")]), benchmark)
    assert sorted(map(tuple, out.collect())) == [(5, 1, 7, 1_100_007, 0), (6, 2, 8, 20, 0)]


def test_nothing_to_look_for(spark, documents):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(documents([(1, "some text that is long enough")]), empty).collect() == []
    assert find_leaks(documents([]), empty).collect() == []
