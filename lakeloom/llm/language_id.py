"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each character its code if it is a letter, else that of a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint32)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of all runs of one to three characters; empty if the text has no letter.

    Letters count in lower case; everything else counts as a blank.
    """
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)]
    if not np.any(codes != 32):
        return np.empty(0, dtype=np.uint32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    parts, sums = [], np.zeros(len(codes), dtype=np.uint32)
    for n, factor in enumerate(_FACTORS):
        sums = sums[: len(codes) - n] + codes[n:] * factor
        parts.append((sums ^ (sums >> np.uint32(15))) * factor >> np.uint32(17))
    return np.concatenate(parts)


@dataclass
class LanguageModel:
    """``weights`` holds log probabilities, one row per n-gram bucket and one column per language."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        names, scores = [], []
        for text in texts:
            found = ngram_buckets(text)
            if not len(found) or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = np.bincount(found, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            score = counts[used] @ self.weights[used] + self.priors
            best = int(score.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(score - score[best]).sum()))
        return names, scores


def fit_languages(
    docs: DataFrame,
    max_per_language: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn every language from about ``max_per_language`` of its documents.

    The model takes 256 KB per language, on the driver and on every executor.
    Documents are chosen by a hash of id and length; a language with fewer is learnt from all of them.

    Rows without text or language are left out.  Without any usable row the
    model knows no language and answers ``und``.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    # one row per language, so the table is small whatever the input
    sizes = usable.groupBy(F.col(lang_col).alias("_lang")).agg(F.count("*").alias("_docs"))
    choice = F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(1 << 30)) / (1 << 30)
    sample = usable.select(F.col(lang_col).alias("_lang"), choice.alias("_choice"), F.col(text_col).alias("_text")).join(
        F.broadcast(sizes), "_lang"
    )

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"]
            )

    counted = (
        sample.where(F.col("_choice") * F.col("_docs") < max_per_language)
        .select("_lang", "_text")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("found"))  # no more entries than buckets
        .orderBy("lang")
        .toArrow()
    )
    languages = counted["lang"].to_pylist()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for column, found in enumerate(counted["found"]):
        counts[found.values.field("bucket").to_numpy(), column] += found.values.field("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.zeros(len(languages)))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of every text.

    Returns the id column, the columns named in ``keep``, ``lang_pred`` and
    ``score`` (0 to 1).  A text that is NULL or has no letter is ``und`` with
    score 0.  Repeated rows are predicted each; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [id_col, *keep]

    def predict(batches):
        for batch in batches:
            names, scores = shared.value.predict(batch.column(len(columns)).to_pylist())
            arrays = [batch.column(k) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"]
            )

    kinds = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in columns)
    return docs.select(*columns, text_col).mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    )
    return predict_languages(docs, fit_languages(docs.where(~F.col("held_out"))), keep=("held_out",))
