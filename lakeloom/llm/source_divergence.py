"""Audits how far the word use of each source departs from other sources and from its language.

Terms are ranked by count cells: all terms of a group with the same count in the
group and in the language have the same divergence, so it is worked out once per
cell.  Cells of equal value are merged and ranked by how many terms come before
them; only terms of the cells that reach the top are looked up and put in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import read_table, stored
from lakeloom.llm.words import Tally, blank_outside, word_lists

#: Bytes of a term in UTF-8: ASCII letters and everything beyond ASCII.
_TABLE = blank_outside(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
SCALE, SMOOTHING = 1_000_000_000, 5
#: Values that one comparison of sources holds: sources x terms.
BLOCK_VALUES = 1 << 22

#: The same result for DuckDB, over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
used AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM used SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (coalesce(s.total, 0) + 5 * l.v) AS p,
         1 + 1000000000::HUGEINT * (k.n + 5) // (l.total + 5 * l.v) AS q
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
  LEFT JOIN counts c USING (lang, source, term) LEFT JOIN sizes s USING (lang, source)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank FROM pairs
UNION ALL
SELECT lang, source, 'term', term, (p - q)::BIGINT,
       (row_number() OVER (PARTITION BY lang, source ORDER BY p - q DESC, term))::INT AS rank
FROM shares WHERE n > 0 AND p > q QUALIFY rank <= 50
"""


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, in whole parts of SCALE; decimals keep every digit."""
    above = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(38,0)")
    return F.call_function("div", above, below) + 1


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language, source and term: occurrences ``n`` and documents ``docs``.

    Every group of language and source also has a row with a NULL term.
    """

    def count(batches):
        uses, docs_with = Tally(), Tally()

        def rows():
            used, held = uses.drain(), docs_with.drain()
            for (lang, source), terms in used.items():
                names = [None, *(term.decode(errors="replace") for term in terms)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(names), pa.string()),
                        pa.array([source] * len(names), pa.string()),
                        pa.array(names, pa.string()),
                        pa.array([0, *terms.values()], pa.int64()),
                        pa.array([0, *(held[lang, source][term] for term in terms)], pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

        for batch in batches:
            texts, langs, sources = batch.columns
            for text, lang, source in zip(texts, langs.to_pylist(), sources.to_pylist()):
                counter = uses.of((lang, source))
                distinct = set()
                for terms in word_lists((text.as_py() or "").encode(), _TABLE):
                    counter.update(terms)
                    distinct.update(terms)
                docs_with.of((lang, source)).update(distinct)
                if uses.full():
                    yield from rows()
        yield from rows()

    named = docs.select(
        F.coalesce(text_col, F.lit("")), F.coalesce(F.col(lang_col).cast("string"), F.lit("")),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")),
    ).toDF("text", "lang", "source")
    counted = named.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def audit_sources(
    docs: DataFrame,
    min_docs: int = 30,
    top: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Rank, for each group of language and source, other sources and its own typical terms by divergence.

    Terms are runs of ASCII letters (in lower case) and characters beyond ASCII.
    A language keeps those that ``min_docs`` or more of its documents hold.  The
    share of a term is smoothed and rounded down to whole parts of a thousand
    million.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``:

    * part ``pair``: every other source of the language, with the differences of
      the shares summed over all kept terms
    * part ``term``: the ``top`` terms that the group uses more than its language

    NULL texts, languages and sources count as empty strings.  A language without
    kept terms has pairs of value 0.  Repeated rows count again; other columns are
    ignored.  An empty table gives an empty one.
    """
    counts = stored(count_terms(docs, text_col, lang_col, source_col), "term-counts")
    used = counts.where("term is not null")
    of_lang = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = stored(
        used.drop("docs").join(of_lang.where(F.col("docs") >= min_docs).drop("docs"), ["lang", "term"]), "kept-terms"
    )
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = stored(
        counts.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left")
        .join(terms, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]),
        "groups",
    )
    return _ranked_pairs(kept, groups).unionByName(_ranked_terms(kept, groups, top))


def _rank(part: str, found: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )


def _ranked_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    cells = kept.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("terms_in_cell"))
    own, all_of_lang = _share(F.col("n"), F.col("total"), F.col("terms")), _share(
        F.col("lang_n"), F.col("lang_total"), F.col("terms")
    )
    valued = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "n", "lang_n", "terms_in_cell", (own - all_of_lang).cast("long").alias("value")
    )
    valued = stored(valued.where("value > 0"), "cells")
    # a value holds a term or more, so none beyond the first ``top`` values can count
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    values = valued.groupBy("lang", "source", "value").agg(F.sum("terms_in_cell").alias("held"))
    values = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("held").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = values.withColumn("before", before).where(F.col("before") < top).select("lang", "source", "value")
    cells = valued.join(reached, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value")
    found = kept.join(cells, ["lang", "source", "n", "lang_n"])
    return _rank("term", found.withColumnRenamed("term", "item")).where(F.col("rank") <= top)


def _differences(block: pa.Table) -> pa.Table:
    """Differences between all pairs of a language's sources, summed over the terms of one block."""
    term = block["term"].combine_chunks()
    base = np.asarray(term.is_null())
    share = block["share"].to_numpy()
    names = block["source"].to_numpy(zero_copy_only=False)
    sources, at = np.unique(names.astype(object), return_inverse=True)
    absent = np.zeros(len(sources), dtype=np.int64)
    absent[at[base]] = share[base]
    held = term.filter(pa.array(~base)).dictionary_encode()
    values = np.repeat(absent[:, None], len(held.dictionary), axis=1)
    values[at[~base], held.indices.to_numpy()] = share[~base]
    first, second, sums = [], [], []
    for k in range(len(sources) - 1):
        first.append(np.full(len(sources) - 1 - k, k))
        second.append(np.arange(k + 1, len(sources)))
        sums.append(np.abs(values[k + 1 :] - values[k]).sum(axis=1))
    joined = [np.concatenate(part) if part else np.empty(0, dtype=np.int64) for part in (first, second, sums)]
    return pa.table({
        "lang": pa.array([block["lang"][0].as_py()] * len(joined[0]), pa.string()),
        "a": pa.array(sources[joined[0]], pa.string()),
        "b": pa.array(sources[joined[1]], pa.string()),
        "value": pa.array(joined[2], pa.int64()),
    })


def _ranked_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    # terms are dealt into blocks that hold about BLOCK_VALUES shares of all sources together
    in_lang = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    blocks = in_lang.select(
        "lang", F.greatest(F.ceil(F.col("sources") * F.col("terms") / BLOCK_VALUES), F.lit(1)).cast("int").alias("blocks")
    )
    sized = groups.join(blocks, "lang")
    share = F.when(F.col("terms") > 0, _share(F.col("n"), F.col("total"), F.col("terms"))).otherwise(0).cast("long")
    absent = sized.select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(None).cast("string").alias("term"), F.lit(0).alias("n"), "total", "terms",
    )
    present = kept.select("lang", "source", "term", "n").join(sized, ["lang", "source"]).select(
        "lang", "source", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "n", "total", "terms"
    )
    shares = absent.unionByName(present).select("lang", "source", "block", "term", share.alias("share"))
    summed = shares.groupBy("lang", "block").applyInArrow(_differences, "lang string, a string, b string, value long")
    pairs = stored(summed.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source-pairs")
    both = pairs.toDF("lang", "source", "item", "value").unionByName(pairs.toDF("lang", "item", "source", "value"))
    return _rank("pair", both)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
