import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm.common import stored
from lakeloom.llm.exact_copies import LONGEST, chunk_digest, chunks, find_copies, normalised
from lakeloom.llm.source_divergence import SOURCE_DIVERGENCE_SQL, audit_sources
from lakeloom.llm.spelling_variants import count_words, group_variants, near_words


# -- equal texts ---------------------------------------------------------------
def _random_text(size, seed):
    return np.random.default_rng(seed).integers(97, 123, size, dtype=np.uint8).tobytes().decode()


LONG = _random_text(300_000, 1)
# texts made up for the test, with ids that are missing or repeated
ROWS = [
    (5, "one  two\n"), (3, "one\ttwo "), (4, "one two"), (7, None), (6, ""), (None, "one two "), (None, "x"), (None, "x"),
    (9, LONG), (8, LONG), (2, LONG[:-1] + "!"), (1, " "), (1, "\n"), (11, "one two "), (12, "ab" * 100_000),
]


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        first = ids.index(keep)
        found += [(i, keep, len(ids), k == first, hashlib.sha256(text.encode()).hexdigest()) for k, i in enumerate(ids)]
    return sorted(found, key=str)


def test_equal_texts_share_a_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("key", F.lit("other")).repartition(3)
    assert sorted(map(tuple, find_copies(docs).collect()), key=str) == _expected(ROWS)
    assert find_copies(docs.limit(0)).count() == 0


def test_digests_that_clash_are_replaced(spark):
    def weak(content, salt):
        return chunk_digest(content, salt)[: 1 if salt < 2 else 16].ljust(16)

    rows = [(k, str(k // 2)) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, find_copies(docs, digest=weak).collect()), key=str) == _expected(rows)


def test_chunks_follow_the_content():
    for text in (LONG, "a" * 200_000, "", "short", LONG * 4):
        found = list(chunks(normalised(text)))
        assert b"".join(found) == text.encode() and all(len(chunk) <= LONGEST for chunk in found)
    moved = set(chunks(("new start " + LONG).encode())) & set(chunks(LONG.encode()))
    assert len(moved) > 50


# -- divergence of sources -----------------------------------------------------
def _same(found, docs):
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    return sorted(map(tuple, found.collect())) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_divergence_equals_the_reference_query(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert _same(audit_sources(docs), docs)


def test_divergence_of_groups_without_terms(spark):
    # made-up texts: language b has too few documents to keep a term
    rows = [("Äpfel pie é" if k % 3 else "pie x", "a", f"s{k % 4}") for k in range(120)]
    rows += [(None, "a", None), ("", None, "t"), ("words", None, "u"), ("pie", "b", "s"), ("tart", "b", "r")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumns(
        {"n": F.lit(1), "term": F.lit("y")}
    )
    found = audit_sources(docs)
    assert _same(found, docs.select("text", "lang", "source"))
    assert found.where("lang = 'b'").select("source", "item", "value").count() == 2
    assert audit_sources(docs.limit(0)).count() == 0


# -- spelling variants ---------------------------------------------------------
def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    uses = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in uses.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    found = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(found)


def test_variants_equal_all_pairs(spark):
    # made-up words over few letters, so that many lie a letter apart and forms make chains
    random = np.random.default_rng(7)
    stems = ["".join(random.choice(list("abÉé"), random.integers(5, 9))) for _ in range(150)]
    texts = [None, "", "Éàüöß÷ " * 6, "bananaābanana-bananas " * 30]
    texts += [f"{stem} " * int(5 ** random.integers(0, 5)) for stem in stems]
    texts += ["colours " * 900, "colors " * 5, "Colour " * 90, "colou1 colur " * 9, "colaur " * 8]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    expected = _variants(texts)
    assert any(root != form and form for _, form, root, *_ in expected)
    assert sorted(map(tuple, group_variants(docs).collect())) == expected
    assert group_variants(docs.limit(0)).count() == 0


def test_vocabulary_is_not_broadcast(spark):
    # texts made up for the test; their tables are far below the broadcast threshold
    docs = spark.createDataFrame([("planet planed planets " * 5,)], "text string")
    words = stored(count_words(docs), "test-words")
    for df in (near_words(words), group_variants(docs)):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
