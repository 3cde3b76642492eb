"""Quality classifier by co-training of a text view and a page view.

One classifier sees only the text, the other only what is known about the page
(source, language, declared length).  In each round both score a pool of
unlabelled documents, and what one is sure about becomes a training row of the
other.  Both are then calibrated on labelled rows kept aside, and every
document is scored by the two calibrated views together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.boosting import TreeEnsemble, fit_trees
from lakeloom.llm.common import read_table
from lakeloom.llm.quality_rules import labelled_sample
from lakeloom.llm.text_statistics import measure_text

PAGE_COLUMNS = ("source", "lang", "n_chars")
_SLOTS = 16


def text_view(texts: list[str | None]) -> np.ndarray:
    return np.array([measure_text(text or "")[1] for text in texts], dtype=np.float64)


def page_view(sources: list, langs: list, lengths: list) -> np.ndarray:
    """Hashed source and language as indicators, and the declared length; a missing value is its own kind."""
    rows = np.zeros((len(sources), 2 * _SLOTS + 1))
    for row, source, lang, length in zip(rows, sources, langs, lengths):
        row[zlib.crc32(repr(source).encode()) % _SLOTS] = 1
        row[_SLOTS + zlib.crc32(repr(lang).encode()) % _SLOTS] = 1
        row[-1] = -1 if length is None else np.log1p(max(float(length), 0))
    return rows


def _log_odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    return np.log(chance / (1 - chance))


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log odds into calibrated ones (logistic regression by Newton steps)."""
    design = np.stack([scores, np.ones_like(scores)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        found = found + np.linalg.solve(curve, design.T @ (labels - chance) - 1e-2 * (found - [1.0, 0.0]))
    return float(max(found[0], 0.0)), float(found[1])


@dataclass
class QualityModel:
    """The two views' trees, their calibrations, and the log odds of a good document."""

    text: TreeEnsemble
    page: TreeEnsemble
    text_fit: tuple[float, float]
    page_fit: tuple[float, float]
    prior: float

    def scores(self, texts: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a good document by the text, by the page, and by both.

        The views add up as independent evidence: their log odds are summed and
        the prior, which both hold, is taken off once.
        """
        text = self.text_fit[0] * _log_odds(self.text.probability(texts)) + self.text_fit[1]
        page = self.page_fit[0] * _log_odds(self.page.probability(pages)) + self.page_fit[1]
        return tuple(1 / (1 + np.exp(-np.clip(s, -30, 30))) for s in (text, page, text + page - self.prior))


def co_train(
    texts: np.ndarray,
    pages: np.ndarray,
    labels: np.ndarray,
    pool_texts: np.ndarray,
    pool_pages: np.ndarray,
    rounds: int = 3,
    sure: float = 0.98,
) -> QualityModel:
    """Fit both views on the labelled rows and on what the other view is ``sure`` about in the pool.

    Every fourth labelled row is kept aside for the calibration.
    """
    aside = np.arange(len(labels)) % 4 == 3
    if len(set(labels[aside])) < 2 or len(set(labels[~aside])) < 2:
        aside[:] = True  # too few rows to keep some aside
        train = aside
    else:
        train = ~aside
    views = [(texts, pool_texts), (pages, pool_pages)]
    taught: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, dtype=np.int64), np.empty(0))] * 2
    models: list[TreeEnsemble] = []
    fits: list[tuple[float, float]] = []
    for step in range(rounds + 1):
        models, fits = [], []
        for (rows, pool), (picked, guesses) in zip(views, taught):
            model = fit_trees(
                np.concatenate([rows[train], pool[picked]]),
                np.concatenate([labels[train], guesses]),
                np.zeros(rows.shape[1]),
                trees=40,
            )
            models.append(model)
            fits.append(_calibrate(_log_odds(model.probability(rows[aside])), labels[aside]))
        if step == rounds or not len(pool_texts):
            break
        lessons = []
        for (_, pool), model, (slope, offset) in zip(views, models, fits):
            chance = 1 / (1 + np.exp(-(slope * _log_odds(model.probability(pool)) + offset)))
            picked = np.flatnonzero((chance >= sure) | (chance <= 1 - sure))
            lessons.append((picked, (chance[picked] > 0.5).astype(float)))
        taught = lessons[::-1]
    return QualityModel(models[0], models[1], fits[0], fits[1], float(_log_odds(np.array([labels.mean()]))[0]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    pool_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel | None:
    """Co-train on at most ``max_rows`` labelled and ``pool_rows`` unlabelled documents, chosen by a hash of the id.

    None if the labels do not hold both classes.
    """
    marked = labelled_sample(labels, label_col, max_rows, id_col)
    free = docs.select(id_col).join(labels.select(id_col), id_col, "left_anti").where(F.col(id_col).isNotNull())
    pool = free.orderBy(F.xxhash64(F.lit(11), id_col)).limit(pool_rows)
    chosen = marked.unionByName(pool.withColumn("label", F.lit(None).cast("double")))
    needed = docs.select(id_col, text_col, *PAGE_COLUMNS)  # any other column may be called label, too
    rows = _views(needed.join(F.broadcast(chosen), id_col), [id_col, "label"], text_col).orderBy(id_col).toPandas()
    known = rows["label"].notna().to_numpy()
    if rows["label"].nunique() < 2:
        return None
    texts, pages = (np.array(rows[c].tolist()) for c in ("text_view", "page_view"))
    return co_train(texts[known], pages[known], rows["label"].to_numpy()[known], texts[~known], pages[~known])


def _views(docs: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    def measure(batches):
        for batch in batches:
            texts, *page = (batch.column(k).to_pylist() for k in range(len(keep), batch.num_columns))
            views = [pa.array(list(view), pa.list_(pa.float64())) for view in (text_view(texts), page_view(*page))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(keep))), *views], [*keep, "text_view", "page_view"]
            )

    kinds = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(*keep, text_col, *PAGE_COLUMNS).mapInArrow(
        measure, f"{kinds}, text_view array<double>, page_view array<double>"
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document.

    Returns the id column, ``text_score``, ``page_score``, the combined
    ``score`` (each the probability of a good document) and ``kept`` (a
    combined score of ``min_score`` or more).

    A NULL text is scored like an empty one and missing page values as their
    own kind.  Without a model scores are NULL and everything is kept.
    Repeated rows are scored each; an empty table gives an empty one.
    """

    def score(batches):
        for batch in batches:
            texts, *page = (batch.column(k).to_pylist() for k in range(1, batch.num_columns))
            if model is None:
                found = [pa.nulls(len(texts), pa.float64())] * 3
                kept = pa.array([True] * len(texts), pa.bool_())
            elif texts:
                values = model.scores(text_view(texts), page_view(*page))
                found, kept = [pa.array(v) for v in values], pa.array(values[2] >= min_score)
            else:
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *found, kept], [id_col, "text_score", "page_score", "score", "kept"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, text_score double, page_score double, score double, kept boolean"
    return docs.select(id_col, text_col, *PAGE_COLUMNS).mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
