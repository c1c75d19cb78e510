import pytest

from epiframe.llm.mixing import add_copies, mix_documents, source_rates


def filled(sizes, weights, total, cap):
    """Water level by repeated sharing out, source by source."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while total > 1e-9 and open_:
        level = total / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= cap * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        for s in full:
            target[s] = cap * sizes[s]
            total -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [[90, 5, 5, 40], [1, 1, 1, 1], [1000, 1, 1, 1], [3, 0, 9, 200]])
def test_targets_fill_up_to_the_cap(spark, sizes):
    names = ["B", "a", "é", None]
    docs = spark.createDataFrame([(k, "w " * n, s) for k, (n, s) in enumerate(zip(sizes, names))], "doc_id long, text string, source string")
    got = {r.source: r for r in add_copies(docs, source_rates(docs)).collect()}
    want = filled(dict(zip(names, sizes)), dict(zip(names, (3, 1, 2, 3))), 1.5 * sum(sizes), 2)
    for name, size in zip(names, sizes):
        assert got[name].source_size == size
        assert got[name].target == pytest.approx(want[name])
        assert got[name].copies <= 2


def test_mix_comes_near_its_targets_and_repeats(documents):
    docs = documents([f"word{k} " * 20 for k in range(3000)])
    rates = {r.source: r for r in add_copies(docs.drop("target"), source_rates(docs)).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    first, again = (sorted(r.doc_id for r in m.collect()) for m in (mixed, mix_documents(docs.repartition(5))))
    assert first == again
    taken = {r["source"]: 20 * r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, row in rates.items():
        assert taken[source] == pytest.approx(row.target, rel=0.1)


def test_odd_rows_and_empty_table(documents, odd_texts):
    docs = documents(odd_texts)
    assert {r.doc_id for r in mix_documents(docs).collect()} <= {r.doc_id for r in docs.collect()}
    assert mix_documents(docs.limit(0)).collect() == []
