"""Language identification with a byte convolutional network trained on the corpus's own labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from countvault.llm.convnet import ConvNet

UNDETERMINED = "und"


class LanguageModel:
    """Predicts a language from whole texts, window by window."""

    def __init__(self, languages: list[str], net: ConvNet, window: int):
        self.languages, self.net, self.window = languages, net, window

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the evidence, 0 to 1.

        Every window of a text counts by the bytes it holds. A text that is null
        or has no letter is `und` with score 0, as is every text if no language
        was learned.
        """
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        chosen = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        for part in _bounded(chosen, texts, 16 << 20):
            raw = [_bytes(texts[i]) for i in part]
            counts = np.array([-(-len(r) // self.window) for r in raw])
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            windows = byte_windows(raw, self.window)
            weights = np.minimum(self.window, np.repeat([len(r) for r in raw], counts)
                                 - self.window * (np.arange(len(windows)) - np.repeat(starts, counts)))
            share = np.add.reduceat(self.net.predict(windows) * weights[:, None], starts)
            share /= share.sum(axis=1, keepdims=True)
            for i, best, row in zip(part, share.argmax(axis=1), share):
                names[i], scores[i] = self.languages[best], min(1.0, float(row[best]))
        return names, scores


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def byte_windows(raw: list[bytes], window: int) -> np.ndarray:
    """Consecutive windows over each byte string; the last one is padded with zeros."""
    padded = b"".join(r + bytes(-len(r) % window) for r in raw)
    return np.frombuffer(padded, np.uint8).reshape(-1, window)


def _bounded(chosen: list[int], texts: list[str | None], most: int) -> Iterator[list[int]]:
    part, size = [], 0
    for i in chosen:
        part.append(i)
        size += len(texts[i])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_windows: int = 12_000,
                         window: int = 256) -> LanguageModel:
    """Learns the languages named in `lang`.

    The model is fitted on at most `max_windows` windows of `window` characters,
    equally many per language, each from a random place of a random row. Only
    these windows reach the driver. Rows with a null label or text are passed
    over; with no labelled row at all the model answers `und` to everything.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND length(text) > 0")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], ConvNet(1), window)
    each = max(1, max_windows // len(languages))
    rate = F.lit(0.0)
    for name in languages:
        rate = F.when(F.col("lang") == name, F.lit(min(1.0, 1.2 * each / counts[name]))).otherwise(rate)
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - window // 2, F.lit(1))).cast("int") + 1
    sample = (rows.where(F.rand(7) < rate)
              .select("lang", F.substring("text", place, F.lit(window)).alias("text")).limit(2 * max_windows).collect())
    taken, windows, labels = dict.fromkeys(languages, 0), [], []
    for r in sorted(sample, key=lambda r: (r.lang, r.text[::-1])):
        if taken[r.lang] < each:
            taken[r.lang] += 1
            windows.append(_bytes(r.text)[:window].ljust(window, b"\0"))
            labels.append(languages.index(r.lang))
    x, y = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, window), np.array(labels)
    return LanguageModel(languages, ConvNet(len(languages), filters=8).fit(x, y, epochs=max(4, 40_000 // len(x))), window)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct (lang string, score double) for each text; never null."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = model.predict(batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)
