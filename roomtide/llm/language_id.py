"""Identify languages with error-correcting output codes.

Each language has a codeword, and one logistic classifier over byte n-grams predicts each bit (Dietterich and Bakiri,
JAIR 1995). A text is assigned the language whose codeword has the lowest loss, with each bit weighted by its accuracy
on that language (Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from roomtide.llm.arrays import runs, sliding_integers
from roomtide.llm.frames import column, save, valid_utf8_text, with_computed_columns

UNDETERMINED = "und"

# The model is sent to every task. These limits keep its weights below 17 MB for any number of languages.
_CODE_BITS = 63
_FEATURE_BITS = 16

_LETTER = r"\p{L}"
# Bitmasks and odd hash multipliers for n-grams of one to four bytes.
_GRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GRAM_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_DECODE_BATCH_SIZE = 1024
_EPOCHS = 2
_LEARNING_RATE = 0.7
_SNIPPET_WORDS = (1, 2, 4, 10)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    `codewords` (+1 or -1) and `reliability` have one row per language. `weights` has one row per hashed n-gram.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        indices, values = _ngram_vector(text)
        return values @ self.weights.take(indices, axis=0)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword's index, probability and loss gap to the runner-up for each row of margins."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        pos_weights = bit_weights * (self.codewords > 0)
        neg_weights = bit_weights * (self.codewords < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        excess_losses = np.sort(losses, axis=1) - losses.min(axis=1, keepdims=True)
        loss_gap = excess_losses[:, 1:].min(axis=1, initial=np.inf)
        # Two codewords differ in about half of their bits, so twice the loss difference approximates the log-odds.
        return (
            losses.argmin(axis=1),
            1 / np.exp(-2 * excess_losses).sum(axis=1),
            loss_gap,
        )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix: an exhaustive code for up to five languages, otherwise rows of a Hadamard matrix.

    Beyond 64 languages the code length is capped, using the dual BCH codes that contain the Hadamard code.
    """
    language_ids = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = np.arange(1, 2 ** max(num_languages - 1, 0)) >> language_ids
    else:
        columns = (
            np.arange(1, 2 ** (num_languages - 1).bit_length())
            if num_languages <= _CODE_BITS + 1
            else _bch_columns()
        )
        bits = np.bitwise_count(language_ids & columns)
    return np.where(bits & 1, 1, -1)


def _bch_columns() -> np.ndarray:
    """Pack the 6-bit values of x, x^3, x^5 and x^7 into one integer for each non-zero x in GF(64)."""
    powers = [1]
    while len(powers) < _CODE_BITS:
        powers.append(powers[-1] << 1 ^ (0b1000011 if powers[-1] >> 5 else 0))
    exponents = np.arange(_CODE_BITS)
    return sum(
        np.take(powers, degree * exponents % _CODE_BITS) << 6 * i
        for i, degree in enumerate((1, 3, 5, 7))
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_training_rows: int = 2000,
) -> LanguageModel:
    """Fit a model on a class-balanced, hash-based sample of at most `max_training_rows` untruncated texts.

    Rows with no letters or a null or `und` label are skipped, and the sample is deduplicated. The bit classifiers are
    trained in parallel, one per task. Only the text and label columns affect the model, and empty input produces a
    model with no languages. Any number of labels is supported, but if there are more than half of `max_training_rows`,
    the rarest are dropped.
    """
    examples_df = labelled_df.select(
        column(text).cast("string").alias("text"),
        column(language).cast("string").alias("lang"),
    )
    sample_df = save(
        _balanced_sample(
            examples_df.filter(col("lang") != UNDETERMINED), max_training_rows
        )
    )
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    codewords = make_codewords(len(languages))
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    reliability = np.ones(codewords.shape)

    def fit_bit(group: pa.Table) -> pa.Table:
        bit = group["bit"][0].as_py()
        examples = sorted(
            zip(
                group["text"].to_pylist(),
                map(languages.index, group["lang"].to_pylist()),
            )
        )
        coefficients, accuracy = _fit_bit_classifier(examples, codewords[:, bit])
        return pa.table(
            {"bit": [bit], "weights": [coefficients.tobytes()], "accuracy": [accuracy]}
        )

    if num_bits := codewords.shape[1]:
        per_bit_df = sample_df.withColumn(
            "bit", explode(lit(list(range(num_bits))))
        ).repartitionById(num_bits, "bit")
        fitted_df = per_bit_df.groupBy("bit").applyInArrow(
            fit_bit, "bit long, weights binary, accuracy array<double>"
        )
        for row in fitted_df.collect():
            weights[:, row.bit], reliability[:, row.bit] = (
                np.frombuffer(row.weights, np.float32),
                row.accuracy,
            )
    return LanguageModel(languages, codewords, reliability, weights)


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `ambiguous` and `rejected` columns, computed from the full text.

    A text is ambiguous if the gap in mean per-bit loss between its two best codewords is below `min_lead`. Ties go to
    the language that sorts first. A text that is null or has no letters is labelled `und` with score 0. Both cases are
    flagged as rejected. A model with no languages predicts `und` for every text, but only rejects those with no letters.

    No shuffle is performed. Duplicate rows are preserved, empty input produces empty output, and existing columns pass
    through unless an output column overwrites them.
    """

    def identify_batch(texts: pa.Array) -> list:
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        loss_gap = np.full(len(texts), np.inf)
        for rows in map(
            list,
            batched(
                np.flatnonzero(has_letter) if model.languages else (),
                _DECODE_BATCH_SIZE,
            ),
        ):
            margins = np.array(
                [model.margins(texts[row].as_py()) for row in rows], float
            )
            language_ids, score[rows], loss_gap[rows] = model.decode(margins)
            predicted[rows] = np.array(model.languages, object)[language_ids]
        ambiguous = loss_gap < min_lead
        return [
            pa.array(predicted, pa.string()),
            score.round(6),
            ambiguous,
            ambiguous | ~has_letter,
        ]

    output_schema = (
        "lang_pred string, score double, ambiguous boolean, rejected boolean"
    )
    return with_computed_columns(
        docs_df, valid_utf8_text(text), identify_batch, output_schema
    )


def _balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` distinct rows, balanced across languages.

    Each text's rank within its language is estimated by scaling its hash by the language's distinct text count, which
    avoids a per-language sort.
    """
    df = df.filter(col("text").rlike(_LETTER))
    df = df.withColumn("draw", pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52))
    stats_df = df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")
    )
    top_langs_df = save(
        stats_df.orderBy(desc("texts"), "lang").limit((max_rows + 1) // 2)
    )
    quota = _per_language_quota(
        [count for (count,) in top_langs_df.select("texts").collect()], max_rows
    )
    ranked_df = df.join(broadcast(top_langs_df), "lang").selectExpr(
        "(draw - least) * texts AS rank", "lang", "text"
    )
    sample_df = ranked_df.filter(col("rank") <= quota).distinct()
    return (
        sample_df.orderBy("rank", "lang", "text")
        .limit(max_rows)
        .select("lang", valid_utf8_text("text").alias("text"))
    )


def _per_language_quota(sizes: list[int], row_budget: int) -> float:
    """Return the per-language row quota, redistributing the unused quota of small languages (max-min fairness)."""
    for num_allocated, size in enumerate(sorted(sizes)):
        if size >= (quota := row_budget / (len(sizes) - num_allocated)):
            return quota
        row_budget -= size
    return max(sizes, default=0)


def _ngram_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector as hashed n-gram indices and the square roots of their relative frequencies."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    windows = sliding_integers(
        np.frombuffer(b" ".join([b"", *words, b""]), np.uint8), 4
    ).copy()
    hashes = np.sort(
        ((windows & _GRAM_MASKS) * _GRAM_MULTIPLIERS) >> (32 - _FEATURE_BITS), axis=None
    )
    starts, counts = runs(hashes)
    return hashes[starts].astype(np.intp), np.sqrt(
        counts / len(hashes), dtype=np.float32
    )


def _fit_bit_classifier(
    labelled_texts: list[tuple[str, int]], signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with AdaGrad and return its weights and per-language accuracy.

    Accuracy is measured by progressive validation: each example is scored just before its weight update.
    """
    rng = random.Random(0)
    examples = [
        (*_ngram_vector(part), language)
        for text, language in labelled_texts
        for part in _augment_with_snippets(text, rng)
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    sum_sq_grads = np.full(1 << _FEATURE_BITS, 1e-3, np.float32)
    num_correct = np.ones(len(signs))
    num_seen = np.full(len(signs), 2.0)
    for _ in range(_EPOCHS):
        rng.shuffle(examples)
        for indices, values, language in examples:
            margin = signs[language] * float(values @ weights[indices])
            num_correct[language] += margin > 0
            num_seen[language] += 1
            gradient = values * np.float32(
                signs[language] * np.exp(-np.logaddexp(0, margin))
            )
            sum_sq_grads[indices] += gradient**2
            weights[indices] += (
                _LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[indices])
            )
    return weights, num_correct / num_seen


def _augment_with_snippets(text: str, rng: random.Random) -> Iterator[str]:
    """Yield the text and random short snippets, since training on full texts generalizes poorly to short inputs."""
    yield text
    words = text.split()
    for length in _SNIPPET_WORDS:
        if length < len(words):
            start = rng.randrange(len(words) - length + 1)
            yield " ".join(words[start : start + length])
