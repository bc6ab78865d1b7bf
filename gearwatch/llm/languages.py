"""Language identification with support for mixed-language texts.

A word's script determines its candidate languages, which are scored by naive Bayes over the whole
word and its character n-grams. Viterbi decoding, with a penalty for every language switch, then
segments the text into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.kernels.arrays import to_list_array
from gearwatch.llm.ragged import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from gearwatch.llm.scripts import (
    SCRIPT_RANGES,
    WordBatch,
    build_script_table,
    split_words_by_script,
)
from gearwatch.llm.texts import (
    get_bytes_and_offsets,
    quoted_col,
    apply_text_kernel,
    iter_chunk_slices,
    sanitize_text,
    hash_words,
)
from gearwatch.operators.relational import join_staged_lookup
from gearwatch.staging import stage

UNDETERMINED = "und"

_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_MIN_SCRIPT_FRACTION = 0.01
_LANGUAGES_PER_BATCH = 64
_SMOOTHING = 0.01
# Cap one word's evidence against a candidate, so that a name or typo cannot start a new span.
_MAX_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1000.0
_SCORES_PER_CHUNK = 2**24
_SEGMENT_WORDS = 128
# Bounds the decoding cost: a word is recomputed at most once per segment of its text.
_MAX_SEGMENTS = 128

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse naive Bayes weights: eight bytes per observed feature, at most 1 MiB per language.

    The entries starting at ``offsets[feature]`` list the languages that have the feature
    (``holders``) and their log-probability ``gains`` over those that do not.
    ``writes[language, script]`` is true if the language is a candidate for the script.
    """

    languages: list[str]
    offsets: np.ndarray
    holders: np.ndarray
    gains: np.ndarray
    writes: np.ndarray

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the gains of distinct ``features`` as a dense matrix with one row per language."""
        sizes = np.diff(self.offsets)[features]
        entries = concat_ranges(self.offsets[features], sizes)
        weights = np.zeros((len(self.languages), len(features)), np.float32)
        weights[self.holders[entries], sizes_to_segment_ids(sizes)] = self.gains[
            entries
        ]
        return weights


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int | None = 20_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have a language label. Any number of languages is supported.

    Languages with more than ``documents_per_language`` rows are downsampled by text hash to about
    that many whole documents; ``None`` disables sampling. Languages whose texts contain no letters
    are omitted. Duplicate rows are all counted, and an empty input gives a model with no languages.
    """
    labelled = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).where("lang IS NOT NULL AND text != ''")
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    if documents_per_language is not None:
        sample_rate = F.greatest(
            documents_per_language / F.count("*"), F.min(sample_key)
        ).alias("share")
        lang_stats = stage(
            labelled.groupBy("lang").agg(sample_rate, F.count("*").alias("n"))
        )
        labelled = join_staged_lookup(labelled, lang_stats, ["lang"], counted="n")
        labelled = labelled.where(sample_key <= F.col("share"))

    totals = _count_features(labelled.select("lang", "text")).toArrow()
    totals = totals.sort_by([("feature", "ascending"), ("lang", "ascending")])
    labels = totals["lang"].unique().sort()
    lang_ids = pc.index_in(totals["lang"], labels).to_numpy()
    features, counts = (column.to_numpy() for column in totals.columns[1:])
    # Normalize word and n-gram counts together, and script counts separately.
    is_script = features >= _NUM_FEATURES
    freqs = (
        counts / np.bincount(2 * lang_ids + is_script, counts)[2 * lang_ids + is_script]
    )
    uses_script = np.zeros((len(labels), len(SCRIPT_RANGES)), bool)
    is_common_script = is_script & (freqs >= _MIN_SCRIPT_FRACTION)
    uses_script[
        lang_ids[is_common_script], features[is_common_script] - _NUM_FEATURES
    ] = True

    lang_ids, features, freqs = (
        values[~is_script] for values in (lang_ids, features, freqs)
    )
    background_freqs = (
        np.bincount(features, freqs, _NUM_FEATURES) + 1 / _NUM_FEATURES
    ) / (len(labels) + 1)
    gains = np.log1p(
        (1 - _SMOOTHING) * freqs / (_SMOOTHING * background_freqs[features])
    )
    offsets = sizes_to_offsets(np.bincount(features, minlength=_NUM_FEATURES))
    return LanguageModel(
        labels.to_pylist(), offsets, lang_ids, gains.astype(np.float32), uses_script
    )


def detect_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a struct of the text's ``lang``, a ``score`` from 0 to 1, and its ``spans``.

    Each span has a language, a ``start`` and an exclusive ``end`` in code points. ``lang`` is the
    language whose spans contain the most letters, with ties going to the first in code point order.
    The score is those letters' fraction of the text's visible characters, times the probability of
    that language for those words. It is therefore low for mixed-language text, for text made of
    digits and symbols, and for scripts that no language in the model uses.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Texts are never truncated. Rows are processed independently, so duplicate rows, empty
    tables and extra columns need no special handling.
    """
    script_table = build_script_table()

    def detect_batch(texts: pa.Array) -> pa.Array:
        words = split_words_by_script(texts, script_table)
        if not model.languages or not len(words.starts):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _RESULT_TYPE)
        scores = _score_words(words, model)
        return _build_results(
            words, scores, viterbi_decode(scores, words.offsets, switch_penalty), model
        )

    return apply_text_kernel(
        detect_batch,
        _RESULT_TYPE,
        text,
        _SCORES_PER_CHUNK // max(len(model.languages), 6),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score`` in a known language.

    If the model has no languages, all rows are kept.
    """
    return (
        docs.where(detect_language(text_col, model).score >= min_score)
        if model.languages
        else docs
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language index on the Viterbi path through its text.

    ``scores`` has one row per language. Texts are split into segments that are decoded in lockstep,
    one word per step, each from an initial estimate. A pass continues into the adjacent segment and
    updates it until convergence, so the result equals that of a single pass over the whole text.
    """
    sizes = np.diff(offsets)
    n_segments = np.minimum(-(-sizes // _SEGMENT_WORDS), _MAX_SEGMENTS)
    text_ids = sizes_to_segment_ids(n_segments)
    starts = (
        offsets[text_ids]
        + concat_ranges(0, n_segments) * sizes[text_ids] // n_segments[text_ids]
    )
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True

    path_scores = np.full_like(scores, np.nan)
    pos = starts
    path_scores[:, pos] = scores[:, pos]
    while len(pos := pos[~is_boundary[pos + 1]] + 1):
        previous = path_scores.take(pos - 1, axis=1)
        updated = scores.take(pos, axis=1) + np.maximum(
            previous - previous.max(axis=0), -penalty
        )
        changed = (updated != path_scores.take(pos, axis=1)).any(axis=0)
        path_scores[:, pos], pos = updated, pos[changed]

    best_lang = path_scores.argmax(axis=0)
    keeps_lang = path_scores >= path_scores.max(axis=0) - penalty
    path = np.full_like(best_lang, -1)
    pos = np.append(starts, len(best_lang))[1:] - 1
    path[pos] = best_lang[pos]
    while len(pos := pos[~is_boundary[pos]] - 1):
        next_lang = path[pos + 1]
        updated = np.where(keeps_lang[next_lang, pos], next_lang, best_lang[pos])
        changed = updated != path[pos]
        path[pos], pos = updated, pos[changed]
    return path


def _extract_features(
    words: pa.Array,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return hashed word features, per-letter 1-, 2- and 3-gram features, and word offsets."""

    def hash_to_feature(values: np.ndarray) -> np.ndarray:
        return (splitmix64(values) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)

    data, offsets = get_bytes_and_offsets(words)
    letters = data.view(np.uint32).astype(np.uint64)
    offsets = offsets // 4
    previous = np.roll(letters, 1)
    following = np.roll(letters, -1)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = ord(" ")
    bigrams = previous << np.uint64(21) | letters
    ngrams = [letters, bigrams, following << np.uint64(42) | bigrams]
    return (
        hash_to_feature(hash_words(words)),
        [hash_to_feature(ngram) for ngram in ngrams],
        offsets,
    )


def _count_features(labelled: DataFrame) -> DataFrame:
    """Count occurrences by language and feature, treating scripts as additional features."""
    script_table = build_script_table()
    n_features = _NUM_FEATURES + len(SCRIPT_RANGES)

    def count_chunk(texts: pa.Array) -> np.ndarray:
        words = split_words_by_script(texts, script_table)
        word_features, ngrams, offsets = _extract_features(words.spellings.dictionary)
        word_counts = np.bincount(words.spellings.indices.to_numpy())
        letter_counts = np.repeat(word_counts, np.diff(offsets))
        counts = np.bincount(word_features, word_counts, n_features)
        counts += sum(np.bincount(ngram, letter_counts, n_features) for ngram in ngrams)
        counts[_NUM_FEATURES:] = np.bincount(
            words.scripts, minlength=len(SCRIPT_RANGES)
        )
        return counts.astype(np.int64)

    def flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            features = np.flatnonzero(counts)
            columns = [pa.repeat(lang, len(features)), features, counts[features]]
            yield pa.record_batch(columns, ["lang", "feature", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals[lang] += sum(
                    count_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)
                )
                if len(totals) >= _LANGUAGES_PER_BATCH:
                    yield from flush_counts(totals)
        yield from flush_counts(totals)

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, feature long, n long"
    )
    return partial_counts.groupBy("lang", "feature").sum("n")


def _score_words(words: WordBatch, model: LanguageModel) -> np.ndarray:
    """Return the log-likelihood per language and word, relative to the word's best language."""
    word_features, ngrams, offsets = _extract_features(words.spellings.dictionary)
    is_present = np.zeros(_NUM_FEATURES, bool)
    is_present[np.concatenate([word_features, *ngrams])] = True
    weights = model.weights(np.flatnonzero(is_present))
    column_idx = is_present.cumsum() - 1
    letter_scores = sum(
        weights.take(column_idx[ngram], axis=1) for ngram in ngrams
    ) / len(ngrams)
    scores = weights.take(column_idx[word_features], axis=1) + np.add.reduceat(
        letter_scores, offsets[:-1], axis=1
    )

    word_ids = words.spellings.indices.to_numpy()
    scripts = np.empty(len(word_features), np.int8)
    scripts[word_ids] = words.scripts
    is_candidate = (model.writes | ~model.writes.any(axis=0))[:, scripts]
    max_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
    relative_scores = np.where(
        is_candidate, np.maximum(scores - max_scores, -_MAX_EVIDENCE), _EXCLUDED_SCORE
    )
    return relative_scores.take(word_ids, axis=1)


def _build_results(
    words: WordBatch, scores: np.ndarray, path: np.ndarray, model: LanguageModel
) -> pa.Array:
    sizes = np.diff(words.offsets)
    n_languages = len(model.languages)
    text_ids = sizes_to_segment_ids(sizes)
    n_texts = len(sizes)
    known_script_lengths = words.lengths * model.writes.any(axis=0)[words.scripts]
    letter_counts = np.bincount(
        text_ids * n_languages + path, known_script_lengths, n_texts * n_languages
    ).reshape(n_texts, -1)
    top_lang = letter_counts.argmax(axis=1)
    is_top_lang = path == top_lang[text_ids]
    log_likelihoods = np.array(
        [np.bincount(text_ids, row * is_top_lang, n_texts) for row in scores]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    coverage = letter_counts.max(axis=1) / np.maximum(words.visible, 1)
    score = coverage * odds[top_lang, np.arange(n_texts)] / odds.sum(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    run_offsets = find_run_offsets(text_ids, path)
    first_word = run_offsets[:-1]
    last_word = run_offsets[1:] - 1
    ends = words.starts[last_word] + words.lengths[last_word]
    fields = [words.starts[first_word], ends, labels.take(path[first_word])]
    spans = pa.StructArray.from_arrays(fields, type=_SPAN_TYPE)
    lang = labels.take(np.where(sizes > 0, top_lang, n_languages))
    per_text_spans = to_list_array(
        spans, np.bincount(text_ids[first_word], minlength=n_texts)
    )
    return pa.StructArray.from_arrays([lang, score, per_text_spans], type=_RESULT_TYPE)
