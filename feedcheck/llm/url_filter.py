"""Allowing and blocking page urls: host and path rules first, letter models for everything else.

Two smoothed variable-order Markov models learn how accepted and rejected urls are spelled, from urls that rules
decide. A url without a rule is blocked if the calibrated difference of its log-likelihoods per character says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from feedcheck.llm.letter_models import DIGITS, LETTERS, LetterModels, Spelling, count_sequences, fit_logistic, folding

SPELLING = Spelling(*folding([*LETTERS, DIGITS, "/", ".", ":", "?", "=&", "-_", "#%"], fold_case=True), order=5)
MAX_LABELLED = 50_000  # decided urls used for fitting, chosen by hash


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # fits the host itself and its subdomains
    path: str  # fits paths that start with it


class UrlModel(NamedTuple):
    letters: LetterModels
    slope: float
    intercept: float


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; both empty for null or a url without `://`."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, rest, 1), LETTERS.upper(), LETTERS)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, rest, 2), F.lit(""))


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """All columns of `pages` plus host, path, rule (like `example.com/en/`) and its verdict; the longest rule wins.

    Where none fits, rule and verdict are null. Columns of those names are replaced.
    """
    host, path = split_url(F.col("url"))
    out = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):  # later ones go first
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return out.withColumn("rule", rule).withColumn("verdict", verdict)


def fit(decided: DataFrame, max_labelled: int = MAX_LABELLED) -> UrlModel:
    """Learn from urls with a verdict, from the `max_labelled` with the smallest hash; a quarter calibrates."""
    labelled = decided.where("url is not null and verdict is not null").select(F.col("url").alias("text"), (F.col("verdict") == "block").cast("long").alias("label"))
    labelled = labelled.distinct().orderBy(F.xxhash64("text"), "text", "label").limit(max_labelled).checkpoint()
    held_back = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0
    letters = LetterModels(count_sequences(labelled.where(~held_back), SPELLING), SPELLING)

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": letters.text_odds(batch.column("text"), per_letter=True), "y": batch.column("label")})

    seen = labelled.where(held_back).mapInArrow(odds, "x double, y long").toArrow()
    return UrlModel(letters, *fit_logistic(seen["x"].to_numpy(), seen["y"].to_numpy()))


def judge_urls(ruled: DataFrame, model: UrlModel) -> DataFrame:
    """The result of apply_rules with `verdict` filled by the model and `block_probability` for every url.

    A null or empty url has neutral odds, so that the calibration alone decides. An existing block_probability is replaced.
    """
    kept = ruled.drop("block_probability")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.letters.text_odds(batch.column("url"), per_letter=True)
            found = 1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "block_probability"])

    scored = kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("block_probability", T.DoubleType())]))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")))
