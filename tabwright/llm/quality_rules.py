"""Quality filtering with count-based rules and each text's distance to the language profiles of the corpus."""

import json
import math
import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted
from tabwright.functions.hashing import bucket, explode_buckets
from tabwright.llm import arrays
from tabwright.llm.corpus import Corpus, sanitise_text
from tabwright.llm.words import (
    TokenizedTexts,
    hash_strings,
    factorize_rows,
    split_words,
)
from tabwright.operators.lookup import lookup_join
from tabwright.runtime import staged

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20

COUNTED_SYMBOLS = b"#*$%&|<>"
PROSE_PUNCTUATION = ".,;:?'\"()-"
WORD_TRIM_CHARS = string.punctuation + "¡¿«»‘’‚“”„…"

# The histogram excludes digits: a few long numbers do not indicate low quality, and many affect the other fractions.
CHARACTER_CLASSES = LETTER, CAPITAL, SPACE, PUNCTUATION, SYMBOL = range(5)
DIGIT, COUNTED_SYMBOL = 5, 6

# Character class fractions are quantised into this many bins, over which the median is computed exactly.
N_FRACTION_BINS = 1_001

# In any script, prose consists mostly of lowercase or caseless letters.
MIN_PROSE_LETTER_FRACTION = 2 / 3

PROFILES_SCHEMA = "language string, n_words long, is_general boolean, profile string"
QUALITY_RESULT_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, nearest_language: string, character_distance: double, word_distance: double>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Jensen-Shannon distance limits (0 to 1) are relaxed for the sampling noise of short texts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.16
    max_word_distance: float = 0.35
    n_common_words: int = 24
    # Maximum number of profiles to broadcast; the rest are matched to texts in a shuffle. Does not affect results.
    max_languages: int = 256
    # A profile built from fewer distinct texts applies only to texts with the same language tag.
    min_distinct_texts: int = 20


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions of character classes and common words. The last word bin covers all other words."""

    language: str
    characters: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray

    def to_json(self) -> str:
        return json.dumps(
            [
                self.language,
                self.characters.tolist(),
                self.common_words,
                self.word_shares.tolist(),
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> "LanguageProfile":
        language, characters, common_words, word_shares = json.loads(text)
        return cls(language, np.array(characters), common_words, np.array(word_shares))


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: DataFrame | list[LanguageProfile] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics and filter result. Profiles are learned from ``docs`` unless provided.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words in a repeated trigram) are counts. ``base_failed`` flags texts with too few words or too
    many repeated ones. Other texts are ``kept`` if ``character_distance`` and ``word_distance`` to their
    ``nearest_language`` are within the limits. Each text is compared with its own tag's profile and all general ones,
    so a wrong or null ``lang`` is harmless as long as some tag has ``min_distinct_texts`` in the text's language.

    Texts under ``min_words``, including null and empty ones, are too short for histograms and have null distances.
    A text with no applicable profile also has null distances, and is kept if its character mix resembles prose.
    """
    profiles = build_profile_table(docs, rules) if profiles is None else profiles
    return _evaluate_documents(docs, ["doc_id", "text"], profiles, rules).select(
        "row.doc_id", "verdict.*"
    )


def remove_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``. They are not shuffled if all profiles can be broadcast."""
    return (
        _evaluate_documents(docs, docs.columns, build_profile_table(docs, rules), rules)
        .filter("verdict.kept")
        .select("row.*")
    )


def learn_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Return the ``max_languages`` largest general profiles for inspection. Evaluate with ``build_profile_table``."""
    return _collect_largest_profiles(build_profile_table(docs, rules), rules)


def build_profile_table(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a JSON ``profile`` per ``lang`` value, including null, from all texts that pass the count-based rules.

    Character fractions are medians over documents, so low-quality outliers do not skew the profile. A tag whose
    medians are implausible for a language is mostly low-quality text and gets no profile. A profile built from at
    least ``min_distinct_texts`` is marked ``is_general`` and applies to texts with any tag.
    """
    keys = ["word", "bin", "text_hash"]

    def count_partition(batches):
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                parts = [
                    _tally(texts[rows], rules)
                    for rows in arrays.text_slices(texts, SLICE_BYTES)
                ]
                totals = (
                    pa.concat_tables(parts)
                    .group_by(keys, use_threads=False)
                    .aggregate([("n", "sum")])
                )
                with_language = totals.append_column(
                    "language", pa.repeat(language, len(totals))
                )
                yield from with_language.select(
                    ["language", *keys, "n_sum"]
                ).to_batches()
            # The worker outlives this job and would otherwise retain the memory allocated for the word tables.
            pa.default_memory_pool().release_unused()

    def build_profile(stats: pa.Table) -> pa.Table:
        language = stats["language"][0].as_py()
        total = pc.sum(stats["n_words"]).as_py()
        words = stats.filter(stats["word"].is_valid()).sort_by("word").to_pydict()
        char_fractions = _median_fractions(stats.filter(stats["bin"].is_valid()))
        word_shares = np.array([*words["n"], total - sum(words["n"])]) / total
        profile = LanguageProfile(language, char_fractions, words["word"], word_shares)
        is_general = pc.sum(stats["n_texts"]).as_py() >= rules.min_distinct_texts
        row = {
            "language": language,
            "n_words": total,
            "is_general": is_general,
            "profile": profile.to_json(),
        }
        return pa.Table.from_pylist([row]).filter(
            [_is_plausible(char_fractions, corpus_medians, rules)]
        )

    rows = docs.select(_language_column(docs), sanitise_text().alias("text"))
    partial_counts = rows.mapInArrow(
        count_partition,
        "language string, word string, bin int, text_hash long, n_sum long",
    )
    counts = staged(
        partial_counts.groupBy("language", *keys).agg(F.sum("n_sum").alias("n"))
    )

    histograms = counts.filter("bin IS NOT NULL")
    corpus_medians = _median_fractions(
        histograms.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    )
    n_words = F.sum(F.when(F.col("word").isNotNull(), F.col("n")))
    sizes = counts.groupBy("language").agg(
        n_words.alias("n_words"), F.count("text_hash").alias("n_texts")
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("n"), "word")
    )
    top_words = (
        counts.filter("word != ''")
        .withColumn("place", rank)
        .filter(F.col("place") <= rules.n_common_words)
    )
    stats = (
        top_words.drop("place")
        .unionByName(histograms)
        .unionByName(sizes, allowMissingColumns=True)
    )
    return staged(
        stats.groupBy("language").applyInArrow(build_profile, PROFILES_SCHEMA)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance from each row of counts to ``reference``: the square root of the divergence in bits."""
    observed = _normalise_rows(counts)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.maximum(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
        )
    )


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _median_fractions(bins: pa.Table) -> np.ndarray:
    """Compute each character class's median fraction from the number of texts ``n`` in each ``bin``."""
    histogram = np.zeros((len(CHARACTER_CLASSES), N_FRACTION_BINS))
    histogram.flat[bins["bin"].to_numpy()] = bins["n"].to_numpy()
    cumulative = histogram.cumsum(axis=1)
    medians = (cumulative >= cumulative[:, -1:] / 2).argmax(axis=1) + 1e-9
    return medians / medians.sum()


def _is_plausible(
    char_fractions: np.ndarray, corpus_medians: np.ndarray, rules: QualityRules
) -> bool:
    """Check whether character fractions are close to the corpus medians, or could be prose in another script."""
    is_typical = (
        jensen_shannon_distance(char_fractions[None], corpus_medians)
        <= rules.max_character_distance
    )
    return (is_typical | _is_prose(char_fractions[None], rules)).item()


def _is_prose(char_fractions: np.ndarray, rules: QualityRules) -> np.ndarray:
    """Flag rows with mostly letters and few symbols. Spaces, capitals and punctuation vary too much by script."""
    symbols = np.column_stack(
        [char_fractions[:, SYMBOL], 1 - char_fractions[:, SYMBOL]]
    )
    has_few_symbols = (
        jensen_shannon_distance(symbols, np.array([0.0, 1.0]))
        <= rules.max_character_distance
    )
    return has_few_symbols & (char_fractions[:, LETTER] >= MIN_PROSE_LETTER_FRACTION)


def _language_column(docs: DataFrame) -> Column:
    return (sanitise_text("lang") if "lang" in docs.columns else F.lit("")).alias(
        "language"
    )


def _collect_largest_profiles(
    profiles: DataFrame, rules: QualityRules
) -> list[LanguageProfile]:
    rows = (
        profiles.filter("is_general")
        .orderBy(F.desc("n_words"), "language")
        .take(rules.max_languages)
    )
    return [LanguageProfile.from_json(row.profile) for row in sorted(rows)]


def _evaluate_documents(
    docs: DataFrame,
    columns: list[str],
    profiles: DataFrame | list[LanguageProfile],
    rules: QualityRules,
) -> DataFrame:
    """Return each document's ``columns`` as the struct ``row``, and its quality result as ``verdict``."""
    rows = docs.select(
        F.struct(*map(quoted, columns)).alias("row"), _language_column(docs)
    )
    text = sanitise_text("row.text")
    if not isinstance(profiles, DataFrame):
        return rows.select("row", _quality_result_column(text, profiles, [], rules))

    spread_by = [f"row.{name}" for name in ("doc_id", "text") if name in columns]
    profile_cols = []
    top_profiles = _collect_largest_profiles(profiles, rules)
    n_general, n_total = profiles.agg(F.count_if("is_general"), F.count("*")).first()
    if n_general > len(top_profiles):
        remaining = profiles.filter(
            F.col("is_general")
            & ~F.col("language").isin([p.language for p in top_profiles])
        )
        nearest = _find_nearest_profiles(
            rows.select(text.alias("text")), remaining, rules
        )
        rows = lookup_join(
            rows.withColumn("digest", F.sha2(text, 256)),
            nearest,
            ["digest"],
            spread_by=spread_by,
        )
        profile_cols.append("nearest")
    if n_total > n_general:
        tag_profiles = profiles.filter("NOT is_general").select(
            "language", F.col("profile").alias("own")
        )
        rows = lookup_join(rows, tag_profiles, ["language"], spread_by=spread_by)
        profile_cols.append("own")
    return rows.select(
        "row", _quality_result_column(text, top_profiles, profile_cols, rules)
    )


def _find_nearest_profiles(
    texts: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return each distinct text's ``digest`` and ``nearest`` profile. ``profiles`` is replicated to every block."""

    def find_nearest(block: pa.Table, profile_table: pa.Table) -> pa.Table:
        if len(block) == 0:
            return pa.schema(
                {"digest": pa.string(), "nearest": pa.string()}
            ).empty_table()
        candidates = [
            LanguageProfile.from_json(profile)
            for profile in profile_table["profile"].to_pylist()
        ]
        block_texts = block["text"].combine_chunks()
        parts = [
            _evaluate_batch(block_texts[rows], candidates, rules)
            for rows in arrays.text_slices(block_texts, SLICE_BYTES)
        ]
        indices = pc.index_in(
            pa.concat_batches(parts)["nearest_language"],
            profile_table["language"].combine_chunks(),
        )
        return pa.table(
            {
                "digest": block["digest"],
                "nearest": profile_table["profile"].take(indices),
            }
        )

    n_rows, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_blocks = Corpus(texts, n_rows, n_bytes or 0).n_blocks(BLOCK_BYTES)
    blocks = texts.distinct().withColumns(
        {"digest": F.sha2("text", 256), "block": bucket(["text"], n_blocks)}
    )
    replicated_profiles = profiles.select(
        "language", "profile", explode_buckets(n_blocks).alias("block")
    )
    cogrouped = blocks.groupBy("block").cogroup(replicated_profiles.groupBy("block"))
    return cogrouped.applyInArrow(find_nearest, "digest string, nearest string")


def _quality_result_column(
    text: Column,
    profiles: list[LanguageProfile],
    profile_cols: list[str],
    rules: QualityRules,
) -> Column:
    def evaluate(texts, *columns):
        slices = arrays.text_slices(texts, SLICE_BYTES)
        parts = [
            _evaluate_batch(
                texts[rows], profiles, rules, [column[rows] for column in columns]
            )
            for rows in slices
        ]
        return pa.concat_batches(parts).to_struct_array()

    return F.arrow_udf(evaluate, QUALITY_RESULT_SCHEMA)(text, *profile_cols).alias(
        "verdict"
    )


def _evaluate_batch(
    texts: pa.Array,
    profiles: list[LanguageProfile],
    rules: QualityRules,
    profile_cols: Sequence[pa.Array] = (),
) -> pa.RecordBatch:
    """Evaluate each text against all ``profiles`` and against its row's profiles in ``profile_cols``."""
    words, (char_counts, n_symbols) = split_words(texts), _count_characters(texts)
    n_repeats = _count_repeat_words(words)
    normalised = _normalise_words(words.vocabulary)

    candidates = [(profile, slice(None)) for profile in profiles]
    for encoded in map(pc.dictionary_encode, profile_cols):
        codes = encoded.indices.fill_null(-1).to_numpy()
        for code, profile in enumerate(encoded.dictionary.to_pylist()):
            candidates.append(
                (LanguageProfile.from_json(profile), np.flatnonzero(codes == code))
            )

    # Only words that appear in a profile are counted individually.
    common_words = sorted(
        {word for profile, _ in candidates for word in profile.common_words}
    )
    word_to_id = {word: i for i, word in enumerate(common_words)}
    word_ids = (
        pc.index_in(normalised, pa.array(common_words, normalised.type))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    n_common = arrays.slice_sums(word_ids >= 0, words.offsets)
    word_ids = word_ids[word_ids >= 0]
    starts = arrays.lengths_to_offsets(n_common)[:-1]
    row_indices = np.arange(len(texts))

    best_ratio = np.full(len(texts), np.inf)
    nearest = np.full(len(texts), None)
    distances = np.zeros((2, len(texts)))
    for profile, selection in sorted(
        candidates, key=lambda candidate: candidate[0].language
    ):
        rows = row_indices[selection]
        n_bins = len(profile.word_shares)
        bins = np.full(len(common_words), n_bins - 1)
        bins[[word_to_id[word] for word in profile.common_words]] = np.arange(
            n_bins - 1
        )
        flat_indices = (
            arrays.parent_indices(n_common[rows]) * n_bins
            + bins[word_ids[arrays.concat_ranges(starts[rows], n_common[rows])]]
        )
        word_counts = np.bincount(flat_indices, minlength=len(rows) * n_bins).reshape(
            -1, n_bins
        )
        word_counts[:, -1] += words.counts[rows] - word_counts.sum(axis=1)
        char_distance, char_ratio = _compare_distributions(
            char_counts[rows], profile.characters, rules.max_character_distance
        )
        word_distance, word_ratio = _compare_distributions(
            word_counts, profile.word_shares, rules.max_word_distance
        )
        ratio = np.maximum(char_ratio, word_ratio)
        is_closer = ratio < best_ratio[rows]
        best_ratio[rows[is_closer]], nearest[rows[is_closer]] = (
            ratio[is_closer],
            profile.language,
        )
        distances[:, rows[is_closer]] = (
            char_distance[is_closer],
            word_distance[is_closer],
        )

    failed = _fails_count_rules(words, n_repeats, rules)
    is_unscored = (words.counts < rules.min_words) | np.isinf(best_ratio)
    return pa.record_batch(
        {
            "n_words": words.counts,
            "word_chars": arrays.slice_sums(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
            ),
            "n_symbols": n_symbols,
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeats,
            "base_failed": failed,
            "kept": ~failed
            & np.where(
                is_unscored,
                _is_prose(_normalise_rows(char_counts), rules),
                best_ratio <= 1,
            ),
            "nearest_language": pa.array(nearest, pa.string(), mask=is_unscored),
            "character_distance": pa.array(distances[0], mask=is_unscored),
            "word_distance": pa.array(distances[1], mask=is_unscored),
        }
    )


def _compare_distributions(
    counts: np.ndarray, reference: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jensen-Shannon distance and its ratio to ``limit``, which is relaxed for expected sampling noise."""
    distance = jensen_shannon_distance(counts, reference)
    noise = (len(reference) - 1) / (8 * math.log(2) * np.maximum(counts.sum(axis=1), 1))
    return distance, distance / np.sqrt(limit**2 + noise)


def _tally(texts: pa.Array, rules: QualityRules) -> pa.Table:
    """Compute word counts, character fraction histograms and hashes for the texts that pass the count-based rules."""
    words = split_words(texts)
    passed = ~_fails_count_rules(words, _count_repeat_words(words), rules)
    word_counts = np.bincount(
        words.codes[np.repeat(passed, words.counts)], minlength=len(words.vocabulary)
    )
    char_counts = _count_characters(texts)[0][passed]
    quantised = np.rint((N_FRACTION_BINS - 1) * _normalise_rows(char_counts)).astype(
        np.int32
    )
    bins, n_documents = np.unique(
        quantised + N_FRACTION_BINS * np.array(CHARACTER_CLASSES, np.int32),
        return_counts=True,
    )
    word_rows = pa.table(
        {"word": _normalise_words(words.vocabulary).cast(pa.string()), "n": word_counts}
    ).filter(word_counts > 0)
    # The hashes only determine whether ``min_distinct_texts`` is reached, so that many per slice is enough.
    hashes = np.unique(hash_strings(texts)[passed]).view(np.int64)[
        : rules.min_distinct_texts
    ]
    hash_rows = pa.table({"text_hash": hashes, "n": np.ones_like(hashes)})
    return pa.concat_tables(
        [word_rows, pa.table({"bin": bins, "n": n_documents}), hash_rows],
        promote_options="default",
    )


def _fails_count_rules(
    words: TokenizedTexts, n_repeats: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (words.counts < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * words.counts
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), WORD_TRIM_CHARS)


def _count_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character counts per class, and its count of ``COUNTED_SYMBOLS``."""
    code_points = np.frombuffer(
        arrays.flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    n_bins = COUNTED_SYMBOL + 1
    bins = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])),
    ]
    bins[alphabet] = [_classify_character(chr(code_point)) for code_point in alphabet]
    bins[list(COUNTED_SYMBOLS)] = COUNTED_SYMBOL
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_bins, pc.utf8_length(texts).to_numpy())
        + bins[code_points]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
        -1, n_bins
    )
    counts[:, SYMBOL] += counts[:, COUNTED_SYMBOL]
    return counts[:, CHARACTER_CLASSES], counts[:, COUNTED_SYMBOL]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else LETTER
    if character in PROSE_PUNCTUATION or (
        category[0] == "P" and not character.isascii()
    ):
        return PUNCTUATION
    return SPACE if character.isspace() else DIGIT if category[0] == "N" else SYMBOL


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row = split.value_parent_indices().to_numpy()[has_word]
    line_codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    _, first_indices = np.unique(factorize_rows([row, line_codes]), return_index=True)
    return np.bincount(row, minlength=len(texts)) - np.bincount(
        row[first_indices], minlength=len(texts)
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    n_trigrams = np.maximum(words.counts - 2, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_trigrams)
    trigrams = factorize_rows(
        [
            arrays.parent_indices(n_trigrams),
            *(words.codes[starts + i] for i in range(3)),
        ]
    )
    order = np.argsort(trigrams)
    _, run_lengths = arrays.find_runs(trigrams[order])
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[
        starts[order[np.repeat(run_lengths > 1, run_lengths)]][:, None] + np.arange(3)
    ] = True
    return arrays.slice_sums(is_repeat, words.offsets)
