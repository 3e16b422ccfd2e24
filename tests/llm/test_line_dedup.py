import random

import pytest

from periodshift.llm import line_dedup
from periodshift.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines_dropped string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_force(rows):
    seen, result = [], {}
    for doc, text in sorted(rows):
        if text is None:
            result[doc] = None
            continue
        kept = []
        for line in text.split("\n"):
            if line.strip(" "):
                if not any(line == old or one_edit(line, old) for old in seen):
                    kept.append(line)
                seen.append(line)
            else:
                kept.append(line)
        result[doc] = "\n".join(kept)
    return result


def clean(spark, rows, near_chars=0):
    frame = spark.createDataFrame([(i, t, "old") for i, t in rows], SCHEMA)
    return {r.doc_id: r.text for r in drop_repeated_lines(frame, near_chars=near_chars).collect()}


def test_small_cases(spark):
    # Made-up lines.
    rows = [(3, "alpha beta\n\nunique line"), (1, "alpha beta"), (2, "alphabeta\nalpha bexa\nalpha beta!!"),
            (4, None), (5, ""), (6, "x\ny\nlong " + "word " * 5000), (7, "long " + "word " * 5000)]
    assert clean(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("paired", [32, 2])
def test_random_lines_equal_brute_force(spark, monkeypatch, paired):
    # With few lines allowed under a segment, the way for crowded segments is used.
    monkeypatch.setattr(line_dedup, "PAIRED_LINES", paired)
    draw = random.Random(paired)
    rows = [(i, "\n".join("".join(draw.choice("abé") for _ in range(draw.randint(0, 7)))
                          for _ in range(draw.randint(1, 4)))) for i in range(60)]
    assert clean(spark, rows) == brute_force(rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_allowed_edits_grow_with_the_line(spark):
    # Made-up lines with spread edits, around the number allowed.
    draw = random.Random(5)
    lines = []
    for size in (74, 75, 76, 99, 100, 130, 260, 410):
        base = [draw.choice("abcdefghé ") for _ in range(size)]
        lines.append("".join(base))
        for count in range(1, size // 25 + 2):
            changed = list(base)
            for i in range(count):
                at = (2 * i + 1) * size // (2 * count)
                changed[at] = draw.choice(["", "X", changed[at] + "Y"])
            lines.append("".join(changed))
    draw.shuffle(lines)
    kept = [b for i, b in enumerate(lines) if not any(
        edits(a, b) <= max(1, min(len(a), len(b)) // 25 - 1) for a in lines[:i])]
    assert 8 <= len(kept) < len(lines) - 8
    found = clean(spark, list(enumerate(lines)), near_chars=20)
    assert [found[i] for i in range(len(lines)) if found[i]] == kept


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "Total: 12\nThe total of the year is 12."), (2, "Total: 13\nThe total of the year is 13."),
            (3, "Total: 12\nThe total of the year is 1.")]
    assert clean(spark, rows, near_chars=20) == {1: rows[0][1], 2: "Total: 13", 3: ""}


def test_repeated_and_null_ids_keep_their_own_lines(spark):
    rows = [(1, "first line\nsecond line"), (5, "first line\nthird line"), (5, "fourth line\nfifth line"),
            (5, "fourth line\nfifth line"), (None, "sixth line"), (7, "sixth line\nseventh line")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.n_lines_dropped) for r in drop_repeated_lines(frame).collect())
    assert found == [(0, "sixth line", 0), (1, "first line\nsecond line", 0), (5, "fourth line\nfifth line", 0),
                     (5, "fourth line\nfifth line", 0), (5, "third line", 1), (7, "seventh line", 1)]


def test_copies_of_a_row_keep_their_long_lines(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text.replace("word2", "wort2", 3))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(frame).collect()) == ["", text, text]


def test_empty_table(spark):
    assert clean(spark, []) == {}
