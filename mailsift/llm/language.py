"""Language of texts, and of the spans in texts that mix languages.

Words are runs of letters.  The script of a word, found by character ranges,
leaves the languages that use it; their character trigrams score the word.
Viterbi's algorithm then labels all words of a text at once, with a penalty
for each switch, so that single odd words don't break a span.

A null text, or one without a letter, has no spans and the language ``und``;
so has every text if no labelled text taught a language.  Labelled texts with
a null language teach nothing, and repeated ones teach once.  Texts are read
whole, and an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrow import add_columns
from mailsift.llm.storage import stored

#: First characters of scripts; each range reaches to the next one.  Those without letters count as other.
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"))
SCRIPTS = tuple(dict.fromkeys(s for _, s in SCRIPT_STARTS))

BUCKETS = 1 << 16
#: What a change of language costs, in natural log likelihood.
SWITCH = 20.0


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each character: whether it is a letter, and its single lower-case form."""
    known = [chr(i) for i in range(0x110000)]
    lower = [c.lower() for c in known]
    return np.array([c.isalpha() for c in known]), np.array([ord(b if len(b) == 1 else a) for a, b in zip(known, lower)], np.uint32)


@dataclass
class Letters:
    """The letters of some texts laid end to end, with the words they form."""

    offsets: np.ndarray  # where each text begins; one more at the end
    at: np.ndarray  # places of letters
    trigrams: np.ndarray  # bucket of the trigram around each letter
    first: np.ndarray  # of each word, the number of its first letter
    script: np.ndarray  # of each word


def letters_of(texts: list[str]) -> Letters:
    is_letter, lower = _characters()
    codes = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[1], np.cumsum([len(t) + 1 for t in texts]) + 1]).astype(np.int64)
    letter = is_letter[codes]
    plain = np.where(letter, lower[codes], 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = plain[at - 1] * np.uint32(0x9E3779B1) + plain[at] * np.uint32(0x85EBCA77) + plain[at + 1] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    kinds = np.array([SCRIPTS.index(n) for _, n in SCRIPT_STARTS])
    script = kinds[np.searchsorted(starts, codes[at[first]], "right") - 1]
    return Letters(offsets, at, (mixed >> np.uint32(16)).astype(np.int64), first, script)


@dataclass
class LanguageModel:
    languages: tuple[str, ...]
    trigrams: np.ndarray  # log likelihood by bucket and language
    scripts: np.ndarray  # by script and language, 0 where it is in use and a large negative number elsewhere


def training_texts(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` distinct texts of each language in ``labelled`` (text, lang): those with the smallest hashes."""
    known = labelled.where("text is not null and lang is not null").select(
        "text", F.col("lang").cast("string").alias("lang"), F.shiftrightunsigned(F.xxhash64("text"), 1).alias("_hash"))
    hashes = stored(known.select("lang", "_hash").distinct(), "text-hashes")
    sizes = hashes.groupBy("lang").agg(F.count(F.lit(1)).alias("_texts"))
    # Hashes are spread evenly, so the smallest ones lie below this limit and few others do.
    limit = (per_language + 10 * per_language ** 0.5 + 100) / F.col("_texts") * 2.0 ** 63
    last = hashes.join(F.broadcast(sizes), "lang").where(F.col("_hash") <= limit).groupBy("lang").agg(
        F.array_max(F.slice(F.array_sort(F.collect_list("_hash")), 1, per_language)).alias("_last"))
    return known.join(F.broadcast(last), "lang").where("_hash <= _last").select("text", "lang").distinct()


def learn(labelled: DataFrame, per_language: int = 5_000) -> LanguageModel:
    """Count the trigrams and scripts of ``labelled`` (text, lang) texts.

    Each language is learned from up to ``per_language`` distinct texts, so
    that rare languages are known however many texts the others have.
    """
    drawn = training_texts(labelled, per_language)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = letters_of([text])
                total = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                np.add.at(total, own.trigrams, 1)
                total[BUCKETS:] += np.bincount(own.script, minlength=len(SCRIPTS))
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                              names=["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for r in drawn.repartition(8).mapInArrow(count, "lang string, counts binary").collect():
        totals[r["lang"]] = totals.get(r["lang"], 0) + np.frombuffer(r["counts"], np.int64)
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPTS), 0)))
    counts = np.stack([totals[name] for name in languages], 1).astype(np.float64)
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts >= 0.01 * scripts.sum(0)
    used |= ~used.any(1, keepdims=True)  # a script that no language uses rules none out
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), np.where(used, 0, -100).astype(np.float32))


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The label of each word that maximises the sum of scores less ``switch`` for each change."""
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), 0)
    if (gain - np.minimum.accumulate(gain)).max() <= switch / 2:
        return np.full(len(scores), best)  # no stretch gains enough elsewhere to pay for the way there
    total, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(total)), key=total.__getitem__)
        limit = total[top] - switch
        back.append([k if t >= limit else top for k, t in enumerate(total)])
        total = [max(t, limit) + s for t, s in zip(total, row)]
    path = [max(range(len(total)), key=total.__getitem__)]
    for came in reversed(back):
        path.append(came[path[-1]])
    return np.array(path[::-1])


def label_texts(model: LanguageModel, texts: list[str], switch: float = SWITCH) -> list[tuple[str, float, list[dict]]]:
    """Language, its share of the letters, and spans of each text."""
    own = letters_of(texts)
    found: list[tuple[str, float, list[dict]]] = [("und", 0.0, [])] * len(texts)
    if not len(own.at) or not model.languages:
        return found
    scores = np.add.reduceat(model.trigrams[own.trigrams], own.first).astype(np.float64) + model.scripts[own.script]
    sizes = np.diff(np.append(own.first, len(own.at)))
    starts = own.at[own.first]
    bounds = np.searchsorted(starts, own.offsets)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a == b:
            continue
        path = best_path(scores[a:b], switch)
        letters = np.bincount(path, sizes[a:b], len(model.languages))
        cut = np.flatnonzero(np.diff(path, prepend=-1))
        ends = np.append(cut[1:], len(path)) - 1
        spans = [{"start": int(starts[a + s] - own.offsets[i]), "end": int(starts[a + e] + sizes[a + e] - own.offsets[i]),
                  "lang": model.languages[path[s]]} for s, e in zip(cut, ends)]
        found[i] = (model.languages[int(letters.argmax())], float(letters.max() / letters.sum()), spans)
    return found


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (its share of the letters) and lang_spans to ``docs`` (text)."""

    def rows(texts: pa.Array) -> list[tuple]:
        out, chunk, size = [], [], 0
        for text in texts:
            chunk.append(text.as_py() or "")
            size += len(chunk[-1])
            if size > 500_000:
                out += label_texts(model, chunk)
                chunk, size = [], 0
        return out + label_texts(model, chunk)

    return add_columns(docs, "text", "lang_pred string, score double, lang_spans array<struct<start:long,end:long,lang:string>>",
                       lambda: rows)
