"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton over a sample of its labelled text. A document is
parsed greedily into the longest phrases that occur in that sample. Encoding a phrase costs the
logarithm of the sample's length in bits, which makes samples of different sizes comparable. The
predicted language is the one that encodes the document in the fewest bits.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.arrays import apply_in_slices, run_sums
from wearcast.llm.frames import WorkerSingleton, sanitize_text
from wearcast.llm.suffix_automaton import SuffixAutomaton, normalize_letters, to_lanes
from wearcast.operators.lookups import stage_lookup

UNDETERMINED = "und"
MAX_EXAMPLES = 256
SAMPLE_BYTES = 1 << 15
# A text that no language compresses below its raw size belongs to none of the known languages.
MAX_BITS_PER_BYTE = 8

_PASSAGE_BYTES = 128
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding the text sample used to build each language's automaton."""

    samples: dict[str, bytes]

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Predict a whole text's language as ``lang_pred``, ``score`` and ``bits_per_byte``.

        The score, from 0 to 1, is the predicted language's normalised likelihood times the fraction
        of bytes that continue a phrase. It is low if languages tie or if none of them resembles the
        text. Ties are broken by language name. A text that is null or has no letters gets ``und``
        with score 0, as does every text if the model has no languages.
        """
        automata = WorkerSingleton(spark, _build_automata, self.samples)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield apply_in_slices(
                    partial(_identify_languages, *automata.get()), texts
                )

        return identify_language(F.when(_has_letter(text), sanitize_text(text)))

    def select(
        self,
        documents: DataFrame,
        languages: list[str] | None = None,
        min_score: float = 0.0,
    ) -> DataFrame:
        """Filter documents to ``languages`` (default: any known language), keeping all columns."""
        prediction = self.identify(documents.sparkSession, "text")
        return documents.filter(
            prediction["lang_pred"].isin(
                list(self.samples) if languages is None else languages
            )
            & (prediction["bits_per_byte"] <= MAX_BITS_PER_BYTE)
            & (prediction["score"] >= min_score)
        )


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a language identifier using only the ``text`` and ``lang`` columns.

    For each language, at most ``max_examples`` distinct texts are selected by hash, and at most
    ``sample_bytes`` of passages are sampled evenly from them. An automaton uses about 250 bytes of
    memory on each worker per byte of its sample. Rows with no letters, and rows whose language is
    null or ``und``, are excluded. Duplicates count once, and the result is independent of row order
    and partitioning.
    """
    examples = (
        labelled.filter((F.col("lang") != UNDETERMINED) & _has_letter("text"))
        .select(F.col("lang").cast("string"), sanitize_text("text").alias("text"))
        .withColumn("draw", F.xxhash64("text"))
    )
    # The minimum hash per bucket is an aggregate, so no language is shuffled whole to one task.
    buckets = examples.groupBy(
        "lang", F.pmod("draw", F.lit(max_examples)).alias("slot")
    )
    min_hashes = stage_lookup(
        buckets.agg(F.min("draw").alias("draw")), ["lang", "draw"]
    )

    def build_sample(texts: pa.Table) -> pa.Table:
        sample = _sample_passages(texts.sort_by("slot")["text"], sample_bytes)
        return pa.table({"lang": texts["lang"][:1], "sample": [sample]})

    samples = (
        min_hashes.attach(examples, "inner")
        .distinct()
        .groupBy("lang")
        .applyInArrow(build_sample, "lang string, sample binary")
    )
    return LanguageModel(
        {lang: bytes(sample) for lang, sample in sorted(samples.collect())}
    )


def _has_letter(text: Column | str) -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def _sample_passages(texts: pa.ChunkedArray, n_bytes: int) -> bytes:
    """Sample random passages round-robin across the texts, so that no long text dominates."""
    rng = random.Random(0)
    max_passages = n_bytes // _PASSAGE_BYTES + 1
    passages = []
    for text in texts:
        letters = normalize_letters(pa.array([text]))[0].tobytes()
        starts = range(0, len(letters), _PASSAGE_BYTES)
        sampled_starts = rng.sample(starts, min(len(starts), max_passages))
        passages.append(
            [letters[start : start + _PASSAGE_BYTES] for start in sampled_starts]
        )
    return b"".join(chain.from_iterable(zip_longest(*passages, fillvalue=b"")))[
        :n_bytes
    ]


def _build_automata(samples: dict[str, bytes]) -> tuple[list, list, np.ndarray]:
    # A phrase is encoded as an offset into the sample or as one of 256 literal bytes.
    phrase_bits = np.log2([len(sample) + 256 for sample in samples.values()])
    return (
        list(samples),
        [SuffixAutomaton(sample) for sample in samples.values()],
        phrase_bits,
    )


def _identify_languages(
    names: list[str],
    automata: list[SuffixAutomaton],
    phrase_bits: np.ndarray,
    texts: pa.Array,
) -> dict:
    is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(names)
    predictions = np.full(len(texts), len(names))
    scores, entropies = np.zeros((2, len(texts)))
    if is_scorable.any():
        data, offsets = normalize_letters(texts.drop_null())
        lanes, lane_offsets = to_lanes(data, offsets)
        n_phrases = np.array(
            [run_sums(sa.count_phrases(lanes), lane_offsets) for sa in automata]
        )
        bits = n_phrases * phrase_bits[:, None]
        best = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        n_bytes = np.diff(offsets)
        similarity = 1 - n_phrases[best, np.arange(len(best))] / n_bytes
        predictions[is_scorable] = best
        scores[is_scorable] = similarity / np.exp2(min_bits - bits).sum(axis=0)
        entropies[is_scorable] = min_bits / n_bytes
    return {
        "lang_pred": pa.array([*names, UNDETERMINED]).take(predictions),
        "score": scores,
        "bits_per_byte": pa.array(entropies, mask=~is_scorable),
    }
