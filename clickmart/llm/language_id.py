"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modeled by a suffix automaton built from labelled reference text. A text is parsed
greedily into the longest phrases that occur in the reference. Its cross entropy is estimated as
phrase count * bits per phrase / text length, and the language with the lowest estimate is
predicted. Case is ignored, and each run of non-letters is collapsed to one space.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.arrays import Ragged, softmax
from clickmart.llm.automata import SuffixAutomaton
from clickmart.llm.frames import document_key, drop_rows_by_key, sample_texts
from clickmart.llm.text import (
    SPACE,
    Columns,
    letters,
    map_texts,
    normalize_utf8,
    text_blocks,
)
from clickmart.sources.scratch import Scratch

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, phrase_bytes double"
)
_BLOCK_BYTES = 4 << 20
_PASSAGE_PATTERN = r"(?s)\S.{0,254}(?:\s|\z)|\S{1,255}"
_SAMPLE_BYTES = 64 << 20
# Bits to encode a phrase's length, in addition to its offset in the reference. Without this cost, a
# very short reference would have the lowest cross entropy for any text.
_LENGTH_BITS = 8
# Softmax temperature: a gap of this many bits changes the odds of two languages by a factor of e.
_BITS_PER_LOG_ODDS = 12

LanguageAutomata = dict[str, SuffixAutomaton]


def train_language_identifier(
    docs: DataFrame, sample_documents: int = 500, sample_passages: int = 256
) -> LanguageAutomata:
    """Build a suffix automaton for each non-null `lang` whose texts contain at least one letter.

    Each is built from a bounded sample: at most `sample_passages` distinct passages of up to 256
    characters, sampled by hash from anywhere in at most `sample_documents` distinct texts.
    """
    with Scratch(docs.sparkSession) as scratch:
        passages_df = scratch.save(
            sample_texts(docs, sample_documents, _SAMPLE_BYTES, by="lang")
            .withColumn(
                "text",
                F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)),
            )
            .where(F.col("text").rlike(r"\p{L}"))
        )
        sampled_rows = sample_texts(
            passages_df, sample_passages, _SAMPLE_BYTES, by="group"
        ).collect()
    references = defaultdict(list)
    for lang, text in sorted((passage.group, passage.text) for passage in sampled_rows):
        references[lang].append(text)
    return {
        lang: SuffixAutomaton.of(
            normalize_texts(pa.array([" ".join(texts)]))[0][:-1].tobytes()
        )
        for lang, texts in references.items()
    }


def identify_languages(
    docs: DataFrame, automata_by_lang: LanguageAutomata
) -> DataFrame:
    """Predict the language `lang_pred` for each input row of `doc_id` and `text`.

    `score` (0 to 1) is the confidence relative to the other trained languages. `bits_per_byte` and
    the mean phrase length `phrase_bytes` measure the absolute fit of the predicted language. Ties
    are broken by language name. The result is `und` with score 0 if the text is null or has no
    letters, or if no language was trained. Texts are never truncated, duplicate rows get identical
    results, other columns are ignored, and an empty input returns no rows.
    """
    return _predict_languages(docs.select("doc_id", "text"), automata_by_lang)


def filter_by_language(
    docs: DataFrame,
    automata_by_lang: LanguageAutomata,
    allowed_langs: list[str] | None = None,
    min_phrase_bytes: float = 2.0,
) -> DataFrame:
    """Keep documents in `allowed_langs` (default: any trained language), preserving all columns.

    Texts without letters are dropped, as are texts whose mean phrase length in the best-matching
    language is below `min_phrase_bytes`, such as random letters or an unknown script.
    """
    predictions_df = _predict_languages(
        docs.select(document_key().alias("key"), "text"), automata_by_lang
    )
    is_allowed = F.col("lang_pred").isin(
        list(automata_by_lang) if allowed_langs is None else allowed_langs
    )
    rejected_df = predictions_df.where(
        ~is_allowed | (F.col("phrase_bytes") < min_phrase_bytes)
    )
    return drop_rows_by_key(docs, document_key(), rejected_df)


def normalize_texts(texts: pa.Array) -> Ragged:
    """Return each text as case-folded words, each followed by a space, plus a final zero byte."""
    chunks = []
    for block in text_blocks(texts):
        normalized = normalize_utf8(texts[block], letters)
        is_letter = normalized.values != SPACE
        chunks.append(normalized.where(is_letter | np.roll(is_letter, 1)))
    words = Ragged.concatenate(chunks)
    terminated = np.insert(words.values, words.offsets[1:], 0)
    return Ragged(terminated, words.offsets + np.arange(len(words) + 1))


def _predict_languages(df: DataFrame, automata_by_lang: LanguageAutomata) -> DataFrame:
    lang_codes = np.array([*automata_by_lang, UNDETERMINED])
    automata = list(automata_by_lang.values()) or [SuffixAutomaton.of(b"")]
    bits_per_phrase = (
        np.log2([automaton.reference_bytes + 1 for automaton in automata])
        + _LENGTH_BITS
    )

    def predict_batch(texts: pa.Array) -> Columns:
        normalized = normalize_texts(texts)
        sizes = normalized.lengths - 1
        phrase_counts = np.column_stack(
            [automaton.count_phrases(normalized) for automaton in automata]
        )
        bits = phrase_counts * bits_per_phrase
        best_idx = bits.argmin(axis=1)
        has_prediction = (sizes > 0) & (len(lang_codes) > 1)
        return {
            "lang_pred": lang_codes[np.where(has_prediction, best_idx, -1)].tolist(),
            "score": softmax(-bits / _BITS_PER_LOG_ODDS).max(axis=1) * has_prediction,
            "bits_per_byte": bits.min(axis=1) / sizes.clip(1),
            "phrase_bytes": sizes
            / phrase_counts[np.arange(len(best_idx)), best_idx].clip(1),
        }

    return map_texts(df, predict_batch, _RESULT_SCHEMA, _BLOCK_BYTES)
