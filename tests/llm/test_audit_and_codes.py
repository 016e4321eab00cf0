"""The filter audit and vector codes against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest

from assayer.llm import filter_audit, vector_codes
from llm.conftest import table


def failed_filters(texts: dict[int, str | None], i: int) -> set[str]:
    text = texts[i] or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": any((texts[j] or "") == text for j in texts if j < i)}
    return {name for name, fail in fails.items() if fail}


def brute_force_audit(texts, sources, labels) -> dict[tuple, tuple]:
    out = {}
    fails = {i: failed_filters(texts, i) for i in texts}
    for part in {sources.get(i) or "" for i in texts}:
        docs, shares = [i for i in texts if (sources.get(i) or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(docs)
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                redundant = [i for i in docs if i not in left and name in fails[i]]
                left = [i for i in left if i not in removed]
                shares[name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), len(redundant), sum(fails[i] == {name} for i in docs),
                                                   sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_audit_of_all_orders(spark, odd_texts):
    draw = random.Random(3)
    texts = dict(odd_texts)
    texts |= {i: " ".join(f"{draw.choice('abcdefgh')}{draw.randint(0, draw.choice([20, 900]))}" for _ in range(draw.choice([150, 250]))) + draw.choice(["", " &", " X" * 60])
              for i in range(30, 60)}
    texts |= {i: texts[30 + i % 7] for i in range(60, 90)}
    sources = {i: [None, "", "a", "b"][i % 4] for i in texts}
    labels = {i: (i % 2, int(i % 3 == 0)) for i in texts if i % 5}
    labelled = spark.createDataFrame([(i, *x, "source") for i, x in labels.items()] + [(77, None, None, None), (None, 1, 1, None)],
                                     "doc_id long, quality int, toxic int, source string")
    found = filter_audit.audit(table(spark, texts, sources).repartition(3), labelled)
    got = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert got == brute_force_audit(texts, sources, labels)
    assert len(got) == 3 * math.factorial(5) * 5


def test_audit_of_no_documents(spark, no_docs):
    assert filter_audit.audit(no_docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def nearest(part: np.ndarray, book: np.ndarray) -> tuple[int, int]:
    distances = [int(((part - entry) ** 2).sum()) for entry in book]
    return distances.index(min(distances)), min(distances)


@pytest.mark.parametrize("spread", [3, 100_000])
def test_equal_average_search_finds_the_nearest_entry(spread):
    """Small components give many ties, which go to the lower number."""
    draw = np.random.default_rng(spread)
    parts, book = draw.integers(-spread, spread, (400, 4)), draw.integers(-spread, spread, (16, 4))
    book[7] = book[2]
    number, distance = vector_codes.nearest_entries(parts, book)
    assert list(zip(number.tolist(), distance.tolist())) == [nearest(part, book) for part in parts]


def brute_force_codes(rows: list[tuple], parts: int, rounds: int = 6) -> tuple[dict, str]:
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = {i: np.array(v).reshape(parts, -1) for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:16]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            near = {i: nearest(cut[i][p], books[p])[0] for i in cut}
            for entry in range(len(books[p])):
                own = [cut[i][p] for i in cut if near[i] == entry]
                if own:
                    books[p][entry] = sum(own) // len(own)
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    errors = {i: sum(d for _, d in x) for i, x in found.items()}
    totals = {}
    for i, _, label in kept:
        totals[label] = totals.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for n, _ in found[i]), errors[i], totals[label]) for i, _, label in kept}, digest


def test_vector_codes(spark, tmp_path):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=16).astype(np.float32)], [None, 1, 2, 2, 2][i % 5]) for i in range(5, 300)]
    rows += [(1, None, 1), (2, [None] * 16, 1), (3, [float("nan")] * 16, 1), (4, [float("inf")] + [0.0] * 15, None), (400, [0.0] * 16, 1), (401, rows[9][1], 2)]
    frame = spark.createDataFrame([(*row, "g", "c") for row in rows], "vec_id long, embedding array<float>, label int, group string, code string")
    frame.repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.coded_vectors(spark, str(tmp_path)).collect()
    want, digest = brute_force_codes(rows, 8)
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in found} == want
    assert {r["codebooks_sha256"] for r in found} == {digest}


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    found, books = vector_codes.compressed(spark.createDataFrame([(1, [0.5] * 8, None), (1, [0.5] * 8, None), (2, [1.0], 3)], schema))
    assert [tuple(row) for row in found.collect()] == [(1, "00" * 8, 0, 0)] * 2 and books.shape == (8, 2, 1)
    assert vector_codes.compressed(spark.createDataFrame([], schema))[0].count() == 0
