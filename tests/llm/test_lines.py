"""Line deduplication against a comparison of every pair of lines."""

from __future__ import annotations

import random
import re

from courtflow.llm import lines


def expected(docs: list[tuple[int, str]]) -> dict[int, list[int]]:
    seen, out = [], {}
    for doc_id, text in sorted(docs):
        out[doc_id] = []
        for at, line in enumerate((text or "").split("\n")):
            words = {w for w in re.split(r"[\x20\x09-\x0D]+", line.lower()) if w}
            if not words:
                continue
            if any(10 * len(words & other) >= 8 * len(words | other) for other in seen):
                out[doc_id].append(at)
            seen.append(words)
    return out


def test_removes_exactly_the_later_matches(spark):
    # Texts made up for the test: few words, so that many lines nearly match.
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [[draw.choice(vocabulary) for _ in range(draw.randint(3, 30))] for _ in range(25)]

    def line() -> str:
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        return draw.choice([" ", "  ", "\t"]).join(words)

    docs = [(i, "\n".join(line() for _ in range(draw.randint(1, 6)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, docs[3][1]), (103, "Only four words here\n\nEnd"),
             (104, "only  four words here\n \nend\nOnly these four words here"), (105, "no no no no no no\nNo")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r for r in lines.dedupe_lines(table).collect()}
    want = expected(docs)
    assert {i: r.removed for i, r in found.items()} == want
    assert sum(map(len, want.values())) > 50
    for doc_id, text in docs:
        kept = None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in want[doc_id])
        assert found[doc_id].text == kept


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string, removed_by string"
    assert lines.dedupe_lines(spark.createDataFrame([], schema)).count() == 0
    same = "a line of at least five words"
    rows = lines.dedupe_lines(spark.createDataFrame([(None, same, "x"), (None, same, "y")], schema)).collect()
    assert [r.text for r in rows] == [same, same]
