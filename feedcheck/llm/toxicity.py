"""Toxicity scores of documents from class-conditional Kneser-Ney models.

A toxic and an ordinary model read every word letter by letter; the difference of their log-likelihoods per word,
calibrated by a logistic curve, is the score. Expressions with inflected or glued-on parts share their letters, and
those seldom seen fall back to counts that both classes share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from feedcheck.llm.letter_models import DIGITS, LETTERS, LetterModels, Spelling, count_sequences, fit_logistic, folding
from feedcheck.llm.words import slices

SPELLING = Spelling(*folding([*LETTERS, DIGITS, ".,;:!?", "'-"], fold_case=True), order=5)
MAX_LABELLED = 40_000  # labelled documents used for fitting, chosen by hash
PRIOR_WORDS = 20.0  # a text's score is drawn towards neutral as if it had this many neutral words more
WORD_FLOOR = -3.0  # least log-odds of a word: copies of ordinary texts would otherwise dominate the calibration
TOXIC_FROM = 0.7


def _odds(letters: LetterModels, texts: pa.Array) -> np.ndarray:
    return np.clip(letters.text_odds(texts, PRIOR_WORDS, floor=WORD_FLOOR), -1, 1)


class ToxicityModel(NamedTuple):
    letters: LetterModels
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * _odds(self.letters, texts) - self.intercept))


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from documents (doc_id, text) joined to labels (doc_id, toxic 0/1).

    At most `max_labelled` labels are used, those with the smallest hash of doc_id. A quarter of them is held back
    for calibration. Rows with null ids or labels are left out; documents labelled twice differently count for both.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_labelled
    held_back = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    letters = LetterModels(count_sequences(rows.where(~held_back), SPELLING), SPELLING)

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"x": _odds(letters, batch.column("text")), "y": batch.column("label")})

    seen = rows.where(held_back).select("text", F.col("label").cast("long")).mapInArrow(odds, "x double, y long").toArrow()
    return ToxicityModel(letters, *fit_logistic(seen["x"].to_numpy(), seen["y"].to_numpy()))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of `documents` plus toxicity (0 to 1) and is_toxic; a null text scores as an empty one.

    Columns of those names are replaced.
    """
    kept = documents.drop("toxicity", "is_toxic")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = model.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(found >= TOXIC_FROM)], [*batch.schema.names, "toxicity", "is_toxic"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("is_toxic", T.BooleanType())]))
