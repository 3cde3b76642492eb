import random
from collections import Counter

import numpy as np
import pytest

from lakeloom.llm.components import connected_components
from lakeloom.llm.repeated_passages import remove_repeats
from lakeloom.llm.run_index import RunIndex
from lakeloom.llm.shingle_join import chance, join_similar, meetings, shortest_prefix
from lakeloom.llm.vector_links import link_vectors


def reachable(nodes, links):
    """Smallest node that each one reaches, by repeated relaxation."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chain_star_and_loop(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(50, k) for k in range(51, 80)] + [(5, 5), (2, 1), (1, 2), (None, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == reachable({n for pair in real for n in pair}, real)


def test_run_index_against_counting():
    rng = random.Random(4)
    for _ in range(300):
        strings = []
        for _ in range(rng.randint(1, 6)):
            text = bytes(rng.choice(b"ab\x00") for _ in range(rng.randint(1, 40)))
            strings.append(text + rng.choice(strings)[2:] if strings and rng.random() < 0.5 else text)
        length = rng.randint(1, 9)
        seen = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        index = RunIndex([np.frombuffer(s, dtype=np.uint8) for s in strings])
        wanted = [[i for i in range(len(s) - length + 1) if seen[s[i : i + length]] > 1] for s in strings]
        assert [found.tolist() for found in index.repeated(length)] == wanted


def words(rng, count):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(count))


@pytest.mark.parametrize("max_variants", [2000, 1])
def test_repeats_against_counting(spark, max_variants):
    rng, length = random.Random(6), 60
    passage = words(rng, 40)
    texts = [words(rng, 30) + passage[rng.randint(0, 9) :] + words(rng, 9) for _ in range(12)]
    texts += [texts[0], texts[1][:150], "na " * 90, passage, None, "", "short", words(rng, 60)]
    rows = [(k, text, 0) for k, text in enumerate(texts)] + [(19, texts[19], 0), (None, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    raw = [(text or "").encode() for _, text, _ in rows]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for row in remove_repeats(docs, length, max_variants).where("doc_id is not null").collect():
        text = raw[row["doc_id"]]
        gone = {i + k for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for k in range(length)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(gone))
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)
        assert row["kept_text"] == kept.decode("utf-8", "ignore")
    assert remove_repeats(docs.limit(0), length).count() == 0


@pytest.mark.parametrize("groups, changed", [(6, (0, 0, 1, 2, 5)), (1, (0, 1, 2, 3) * 80)])
def test_similar_documents_against_all_pairs(spark, groups, changed):
    rng = random.Random(7)
    texts = [None, "", " \n", "one two", "one two", words(rng, 3)]
    for _ in range(groups):
        base = words(rng, 80).split()
        for changes in changed:
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(80)] = words(rng, 1)
            texts.append(" ".join(copy))
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in join_similar(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()}
    sets = [set(zip(*(w[k:] for k in range(5)))) or ({tuple(w)} if w else set()) for w in ((t or "").split() for t in texts)]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    least, degree = reachable(range(len(texts)), links), Counter(n for pair in links for n in pair)
    assert {k: (r["class_id"], r["n_links"]) for k, r in found.items()} == {k: (least[k], degree[k]) for k in least}
    assert {k for k, r in found.items() if r["kept"]} == set(least.values())


def test_prefix_shortens_with_similarity():
    assert shortest_prefix(0.95, 0.999) > shortest_prefix(0.8, 0.999) > shortest_prefix(0.5, 0.999) >= 1
    assert chance(0.8, shortest_prefix(0.8, 0.999)) >= 0.999 > chance(0.8, shortest_prefix(0.8, 0.999) + 1)


def test_long_chain_is_not_compared_from_end_to_end(spark):
    # a made-up forest in which each set shares a branch with the next one only
    count = 400
    rows = [(k % 2, f"{k:016}".encode(), f"{m:04}".encode()) for k in range(count - 1) for m in (k, k + 1)]
    forest = spark.createDataFrame(rows, "tree int, branch binary, key binary")
    members = forest.select("key").distinct().selectExpr("key", "binary('0000') as candidate", f"{count}L as size")
    met = {int(r["key"]): r for r in meetings(forest, members, 8, block=4).collect()}
    assert len(met) == count and sum(len(r["others"]) for r in met.values()) <= 3 * count
    assert all(met[k + 1]["block"] in met[k]["others"] and met[k]["block"] in met[k + 1]["others"] for k in range(count - 1))


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[k % 12] + rng.normal(scale=0.12, size=8)).tolist() for k in range(90)]
    vectors += [vectors[4], vectors[4], None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [0.0] * 7]
    rows = [(k, v) for k, v in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows_per_cell=5).collect()
    unit = np.array(vectors[:92])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a in range(92) for b in range(a) if unit[a] @ unit[b] >= 0.9]
    least, degree = reachable(range(len(rows)), links), Counter(n for pair in links for n in pair)
    assert {r["vec_id"]: (r["component_id"], r["n_links"], r["kept"]) for r in found} == {
        k: (least[k], degree[k], least[k] == k) for k in least
    }


def test_rows_without_id_keep_their_links(spark):
    rng = random.Random(12)
    text = words(rng, 300)
    rows = [(4, text), (None, text + " one"), (None, text + " two"), (5, words(rng, 50)), (5, words(rng, 300))]
    rows.append((5, rows[4][1] + " more"))  # different texts that share an id
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_links"]) for r in found) == [
        ("4", 2), ("5", 0), ("5", 1), ("5", 1), ("None", 2), ("None", 2)]
