"""Targets against repeated sharing, and the words taken against the targets."""

from collections import Counter

from pyspark.sql import functions as F

from tickdepth.llm.mixing import with_copies


def shared_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    capped: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[name] for name in capped)
        level = rest / (sum(weight[name] for name in names if name not in capped) or 1)
        over = {name for name in names if name not in capped and level * weight[name] > most * sizes[name]}
        if not over:
            return {name: most * sizes[name] if name in capped else level * weight[name] for name in names}
        capped |= over


def test_targets_are_met(make_docs):
    plan = {"big": 900, "Upper": 40, "ärger": 60, None: 50, "small": 30}
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 23)), name) for name, n in plan.items() for i in range(n)]
    rows = [(number, text, source) for number, (_, text, source) in enumerate(rows)] + [(9_999, "", "blank")]
    docs = make_docs(rows)
    got = with_copies(docs).select("doc_id", "source", "mix.*").collect()
    assert sorted(row.doc_id for row in got) == sorted(key for key, _, _ in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for row in got:
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        targets[row.source] = row.target
        assert 0 <= row.copies <= 2 and (row.size or not row.copies)
    expected = shared_by_hand(sizes)
    assert all(abs(targets[name] - expected[name]) < 1e-6 for name in expected)
    assert all(abs(taken[name] - targets[name]) <= 23 for name in expected)
    again = with_copies(docs.repartition(5)).select("doc_id", "mix.copies").collect()
    assert {row.doc_id: row.copies for row in got} == dict(map(tuple, again))


def test_odd_documents(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    result = with_copies(docs)
    assert result.columns == [*docs.columns, "mix"] and result.count() == docs.count()
    assert result.where("text is null").select(F.max("mix.copies")).first()[0] == 0
    assert with_copies(docs.limit(0)).count() == 0
