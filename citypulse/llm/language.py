"""Language identification with high-dimensional random vectors.

Every letter has a random vector of +1 and -1.  A trigram's vector is the product of its
letters' vectors, the first rotated twice and the second once, so that order counts.  A
text's profile is the sum of its trigrams' vectors, a language's prototype the sum over
its training texts, and the language whose prototype has the largest cosine with a text's
profile is the answer.

Case and everything but letters are ignored: each run of other characters counts as one
space, and a text has a space at both ends.  A null text or one without letters gets
`und` and score 0, and so does every text if there is nothing to learn from.

Prototypes come from at most TEXTS_PER_LANGUAGE texts of each language, chosen by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.shipping import send_package
from citypulse.llm.storage import table

DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 5000
LETTER_KINDS = 1 << 13  # letters whose code points agree in these low bits share a vector
GROUP_CHARS = 1 << 20
CODES_AT_ONCE = 4096
UNKNOWN = "und"

# Whether each code point is a letter; the last entry stands for all beyond.
LETTERS = np.array([chr(p).isalpha() for p in range(0x323B0)] + [False])

_letters: dict[int, np.ndarray] = {}


def letter_vectors(dimensions: int) -> np.ndarray:
    if dimensions not in _letters:
        random = np.random.Generator(np.random.PCG64(dimensions))
        _letters[dimensions] = random.integers(0, 2, (LETTER_KINDS, dimensions), np.int8) * 2 - 1
    return _letters[dimensions]


def trigram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """One row of +1 and -1 for each trigram code."""
    letters = letter_vectors(dimensions)
    a, b, c = (letters[(codes >> shift) % LETTER_KINDS] for shift in (26, 13, 0))
    return np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the text's trigrams, in order, with repeats; empty without a letter."""
    text = (text or "").lower()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = LETTERS[np.minimum(points, len(LETTERS) - 1)]
    if not letter.any():
        return np.zeros(0, np.int64)
    points = np.where(letter, points, 32).astype(np.int64)
    points = np.concatenate([[32], points[letter | np.concatenate([[False], letter[:-1]])], [32]])
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])] % LETTER_KINDS
    return (points[:-2] << 26) | (points[1:-1] << 13) | points[2:]


def profiles(texts: list[str | None], dimensions: int) -> np.ndarray:
    """One profile for each text; texts share the vectors of the trigrams that they share."""
    found = [trigrams(x) for x in texts]
    codes, index = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in found])
    out = np.zeros((len(texts), dimensions), np.float32)
    for low in range(0, len(codes), CODES_AT_ONCE):
        part = trigram_vectors(codes[low:low + CODES_AT_ONCE], dimensions).astype(np.float32)
        mine = (index >= low) & (index < low + len(part))
        counts = np.bincount(row[mine] * len(part) + index[mine] - low, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), len(part)).astype(np.float32) @ part
    return out


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts with about GROUP_CHARS characters, at most 256 texts each."""
    low, size = 0, 0
    for i, x in enumerate(texts):
        if i > low and (size + len(x or "") > GROUP_CHARS or i - low == 256):
            yield low, i
            low, size = i, 0
        size += len(x or "")
    if texts:
        yield low, len(texts)


def fit_prototypes(rows: DataFrame, dimensions: int = DIMENSIONS,
                   per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes, of length 1, from rows (doc_id, text, lang)."""
    send_package(rows.sparkSession)
    rows = rows.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).toLocalIterator()}
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, int(min(1.0, per_language / n) * 0xFFFFFFFF)).otherwise(share)
    chosen = rows.filter(F.crc32(F.concat(F.lit("fit"), F.col("doc_id").cast("string"))) <= share)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for low, high in text_groups(texts):
                vectors = profiles(texts[low:high], dimensions)
                for lang in set(langs[low:high]):
                    total[lang] = total.get(lang, 0) + vectors[langs[low:high] == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(total), "part": [v.tolist() for v in total.values()]},
            schema=pa.schema([("lang", pa.string()), ("part", pa.list_(pa.float64()))]))

    parts = chosen.select("text", "lang").mapInArrow(sums, "lang string, part array<double>")
    sums_by_place = (parts.select("lang", F.posexplode("part").alias("place", "value"))
                     .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    table_ = sums_by_place.orderBy("lang", "place").toArrow()
    langs = sorted(set(table_["lang"].to_pylist()))
    vectors = table_["value"].to_numpy().reshape(len(langs), dimensions) if langs else np.zeros((0, dimensions))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return langs, (vectors / np.maximum(length, 1e-9)).astype(np.float32)


def identify(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score, the cosine (0 if negative), for every row of docs."""
    send_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = [], []
            for low, high in text_groups(texts):
                vectors = profiles(texts[low:high], prototypes.shape[1])
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ prototypes.T / np.maximum(length, 1e-9)[:, None]
                known = (length > 0) & bool(langs)
                best = cosine.argmax(axis=1) if langs else np.zeros(high - low, int)
                names += [langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                scores += [float(np.clip(row[b], 0, 1)) if k else 0.0
                           for row, b, k in zip(cosine, best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, chosen by doc_id, is held out of the fit."""
    docs = table(spark, data_dir, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, *fit_prototypes(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
