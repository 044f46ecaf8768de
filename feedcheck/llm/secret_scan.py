"""Finding secrets in documents: known formats, and strings that read like random characters.

Three patterns find assigned values, access keys and long hexadecimal strings. What they miss is judged by two letter
models, one of random strings and one of ordinary identifiers: a token counts as a secret if its log-likelihood
ratio per character speaks for random strings more clearly than that of nearly all ordinary tokens. Known secrets often
share one alphabet, so the models also learn from drawn strings over all alphabets that keys are written in.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from feedcheck.llm.letter_models import DIGITS, LETTERS, LetterModels, Spelling, count_sequences, folding

#: Kind, pattern, group whose length counts, and its least length. Shorter matches are dropped.
FORMATS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),  # a shorter run never matches, so its letters need no second look
]
TOKEN = re.compile("[A-Za-z0-9+/_=-]{20,}")  # shorter ones are never judged by their letters
SPELLING = Spelling(*folding([*LETTERS, *LETTERS.upper(), "01234", "56789", "+/=", "-_", "."], fold_case=False), order=3)
MAX_STRINGS = 30_000  # strings of each label to learn from, about, chosen by hash
TYPICAL = 0.999  # share of ordinary tokens that the threshold lies above, unless it would miss more than
MISSED = 0.02  # this share of random strings

#: Characters that keys are written in.
ALPHABETS = {
    "hex": DIGITS + "abcdef",
    "upper-case hex": DIGITS + "ABCDEF",
    "base32": LETTERS.upper() + "234567",
    "base36": DIGITS + LETTERS,
    "base62": DIGITS + LETTERS + LETTERS.upper(),
    "base64": DIGITS + LETTERS + LETTERS.upper() + "+/",
    "base64url": DIGITS + LETTERS + LETTERS.upper() + "-_",
}
#: Parts of ordinary identifiers, paths and compounds, in English, German, French and Spanish.
NAME_PARTS = """
account action address after airport amount application array average backup balance before billing binary block branch
browser buffer building button cache calendar category channel character city client cluster code collection column
comment common company component config connection content context control copy count country create currency current
customer data database default delete delivery department description detail device directory document download driver
editor element email engine entry error event example export factory feature field file filter folder format function
general global group handler header history home identifier image import index information input installation instance
interface international invoice item journal key label language layout length level library license limit line link list
local location manager manual map market master member memory menu message method model module month name network news
number object office open operation option order output overview owner package page parameter parent part password path
payment person picture place platform player policy position power previous price print process product profile program
project property provider public quality query question range record reference region registration release report request
resource response result review right role route sample schedule schema school science search section security select
sequence server service session setting shipping simple size source space special standard start state static status
storage store stream string structure style subject summary support system table target task team template test text theme
thread time title token total track training transaction transfer travel type union update upload user value vendor version
video view virtual visitor warehouse water week widget window word work world writer year zone
ajax com css edu gov html http https index info jpg js json net org pdf php png src static svg wiki wikipedia www xml
abteilung anmeldung arbeit ausgabe bearbeitung bedingung bericht bestellung betrieb beziehung einstellung entwicklung ergebnis
fahrzeug gesellschaft gesundheit haushalt jahres kranken kunden leistung lieferung mitglieder zuverlässig nachricht rechnung
schaft schule sicherheit sprache steuer straße übersicht verkehrs versicherung verwaltung vorschlag wirtschaft wissenschaft zeitung
abonnement adresse affichage annuaire bibliothèque chemin commande compte connaissance demande développement enregistrement
entreprise environnement établissement fichier gouvernement heureux journaux livraison logiciel mouvement nouveau ouvrage
paiement quelque recherche renseignement réseau société travail utilisateur voyageur
actualización administración ayuntamiento búsqueda ciudad conocimiento contraseña cuenta desarrollo dirección empresa enseñanza
fecha funcionamiento gobierno herramienta investigación llegada mensaje nombre pedido pregunta respuesta seguridad trabajo usuario
""".split()

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class SecretModel(NamedTuple):
    letters: LetterModels
    threshold: float


def format_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, place of the kind in FORMATS, end and value of each match, sorted."""
    return sorted((m.start(), i, m.end(), m[group]) for i, (_, pattern, group, least) in enumerate(FORMATS) for m in pattern.finditer(text) if len(m[group]) >= least)


def random_strings(alphabet: str, n: int, seed: int) -> list[str]:
    """`n` strings of 20 to 64 characters, the same for the same arguments."""
    rng = random.Random(f"{alphabet} {seed}")
    return ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(n)]


def ordinary_names(n: int, seed: int = 0) -> list[str]:
    """`n` identifiers and paths in the usual ways of writing, numbers, and rulers of one repeated character."""
    rng, out = random.Random(seed), [c * k for c in "=-_/+" for k in range(20, 100)]
    for i in range(n):
        parts = rng.choices(NAME_PARTS, k=rng.randint(3, 7))
        titles = "".join(x.title() for x in parts)
        dated = "/".join([*parts[:-1], f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", parts[-1]])
        out.append(["_".join(parts), "_".join(parts).upper(), "-".join(parts), "/".join(parts), "".join(parts), titles, titles[0].lower() + titles[1:], dated, "".join(rng.choices(DIGITS, k=rng.randint(12, 40)))][i % 9])
    return out


def stored_samples() -> pa.Table:
    """Labelled strings (text, label) that hold for any corpus: random ones over each alphabet 1, ordinary names 0."""
    marked, ordinary = [x for a in ALPHABETS.values() for x in random_strings(a, 1_000, seed=0)], ordinary_names(4_000)
    return pa.table({"text": marked + ordinary, "label": pa.array([1] * len(marked) + [0] * len(ordinary), pa.int64())})


def labelled_samples(documents: DataFrame, max_strings: int = MAX_STRINGS) -> DataFrame:
    """Strings (text, label) from all documents: values in a known secret format 1, other tokens and long words 0.

    Tokens long enough to be judged are no ordinary samples: a secret among them would be learned as ordinary. Of each
    label about `max_strings` distinct strings stay, chosen by hash.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, int] = {}
            for text in batch.column("text").to_pylist():
                spans = format_spans(text or "")
                seen.update((value, 1) for *_, value in spans)
                for m in re.finditer("[A-Za-z0-9+/_=.-]{12,}", text or ""):
                    if not TOKEN.search(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in spans):
                        seen.setdefault(m[0], 0)
            yield pa.RecordBatch.from_pydict({"text": pa.array(list(seen), pa.string()), "label": pa.array(list(seen.values()), pa.int64())})

    strings = documents.select("text").mapInArrow(draw, "text string, label long").groupBy("text").agg(F.max("label").alias("label")).checkpoint()
    share = {label: max_strings / n for label, n in strings.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return strings.where(place < F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0)))


def fit(samples: DataFrame) -> SecretModel:
    """Letter models from labelled strings (text, label) and the stored ones; a quarter only serves the threshold."""
    samples = samples.select("text", "label").unionByName(samples.sparkSession.createDataFrame(stored_samples()))
    held_back = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    letters = LetterModels(count_sequences(samples.where(~held_back), SPELLING), SPELLING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": letters.text_odds(batch.column("text"), per_letter=True)})

    ordinary = samples.where(held_back & (F.col("label") == 0)).select("text").mapInArrow(score, "x double").agg(F.percentile_approx("x", TYPICAL)).first()[0]
    # known secrets can be plain words, so only drawn strings tell what may be missed
    drawn = letters.text_odds(pa.array([x for a in ALPHABETS.values() for x in random_strings(a, 500, seed=1)]), per_letter=True)
    secret = float(np.quantile(drawn, MISSED))
    return SecretModel(letters, min(secret, (secret + ordinary) / 2))


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """All columns of `documents` plus `secrets`: an array of (kind, start, end), in code points, end exclusive.

    Spans are sorted by start. Those of the model have the kind `random` and never overlap the others. A null text
    has none. An existing column `secrets` is replaced.
    """
    kept = documents.drop("secrets")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, tokens = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                spans = [(a, k, b) for a, k, b, _ in format_spans(text or "")]
                found.append(spans)
                tokens += [(i, m.start(), m.end(), m[0]) for m in TOKEN.finditer(text or "") if not any(a < m.end() and m.start() < b for a, _, b in spans)]
            if tokens:
                odds = model.letters.text_odds(pa.array([t[3] for t in tokens]), per_letter=True)
                for (i, a, b, _), x in zip(tokens, odds):
                    if x > model.threshold:
                        found[i].append((a, len(FORMATS), b))
            kinds = [*(f[0] for f in FORMATS), "random"]
            spans = pa.array([[{"kind": kinds[k], "start": a, "end": b} for a, k, b in sorted(x)] for x in found], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "secrets"])

    return kept.mapInArrow(scan, T.StructType([*kept.schema.fields, T.StructField("secrets", SPANS)]))


def redact(text: F.Column, secrets: F.Column, mark: str = "[secret]") -> F.Column:
    """The text with each secret replaced by `mark`; overlapping spans become one mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(done: F.Column, span: F.Column) -> F.Column:
        fresh = span["start"] >= done["at"]
        part = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.when(fresh, part).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))).otherwise(text)
