"""Detect credentials in text using a few fixed patterns, plus two character-level Markov models for all other keys.

One model describes randomly generated strings and the other ordinary identifiers. A long run of key characters is
flagged as a secret if it is far more likely under the random model.
"""

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, lit, regexp_extract_all, xxhash64

from platewise.llm.tables import hash_fraction, add_package_to_workers
from platewise.llm.texts import (
    sizes_to_offsets,
    map_text_chunks,
    concat_ranges,
    runs,
    to_utf8_buffers,
)
from platewise.placement import create_local_df

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
KINDS = ("assign", "access", "hex", "random")
# Maps each fixed kind to a regex whose only capture group is the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
KEY_CHARACTERS = "".join(CHARACTER_CLASSES)
# Alphabets for generated keys: hex and base36 in both cases, base32, letters, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_uppercase + "234567",
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
# Words common in identifiers, in case the corpus contains little code.
CODE_WORDS = """
    abstract account add amd64 application array async auth backup base64 buffer build cache callback check class client
    config connection context controller count create current data database default delete display download element
    error event exception execute export factory field file filter find format function get group handler header http
    id image index input instance interface item job json key length library list load local log manager map max message
    method model module name network next node number object option output package parse path process project property
    proxy public query queue read remove request response result schema search server service session set sha256 size
    source sql start status stream string sync system table test text timeout type update url user utf8 v2 validate
    value version view window with worker write x86 xml zone
""".split()

# Interpolation weight of the character-class estimate in each transition probability.
CLASS_WEIGHT = 0.2
_START = len(KEY_CHARACTERS)
_SYMBOLS = np.array(
    [KEY_CHARACTERS.find(chr(byte)) % (_START + 1) for byte in range(256)], np.uint8
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects fixed-pattern secrets and random-looking runs of key characters (kind `random`).

    A `random` run has at least `min_length` characters, including a letter. Its log-likelihood ratio, in nats, is at
    least `min_evidence` in total and `min_density` per character. It is skipped if fixed patterns fully cover it.

    Texts are scanned in full; null and empty texts have no secrets. Rows are processed independently, so duplicates
    are preserved and empty input returns no rows. Only `text` is read; other columns pass through unless they clash
    with the output column.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_evidence: float = 12.0
    min_density: float = 0.4

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Add a `secrets` column of end-exclusive code point spans, sorted by start and then in `KINDS` order.

        An assignment's span covers only its value. With `whole_matches` it starts at the keyword instead.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._spans(texts, whole_matches), _SPANS_ARROW_TYPE)

        add_package_to_workers(docs.sparkSession)
        return docs.withColumn("secrets", map_text_chunks(scan_batch, SPANS_SCHEMA))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret in `text` with `mask`. Overlapping secrets share one mask, and null texts stay null."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            row_spans = self._spans(texts)
            redacted = [
                _redact_spans(texts[row].as_py(), spans, mask)
                for row, spans in enumerate(row_spans)
                if spans
            ]
            return pc.replace_with_mask(
                texts,
                pa.array(map(bool, row_spans), pa.bool_()),
                pa.array(redacted, texts.type),
            )

        add_package_to_workers(docs.sparkSession)
        return docs.withColumn("text", map_text_chunks(redact_batch, "string"))

    def _spans(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        row_spans = [[] for _ in range(len(texts))]
        group = 0 if whole_matches else 1
        for kind, (pattern, min_length) in PATTERNS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
                row_spans[row] += [
                    (kind, *match.span(group))
                    for match in matches
                    if len(match[1]) >= min_length
                ]
        data, offsets = to_utf8_buffers(texts)
        starts, ends = self._random_runs(data, offsets)
        run_offsets = np.searchsorted(starts, offsets)
        for row in np.flatnonzero(np.diff(run_offsets)):
            row_runs = slice(run_offsets[row], run_offsets[row + 1])
            char_offsets = offsets[row] + np.flatnonzero(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            covered = np.zeros(len(char_offsets), bool)
            for _, start, end in row_spans[row]:
                covered[start:end] = True
            spans = zip(
                char_offsets.searchsorted(starts[row_runs]).tolist(),
                char_offsets.searchsorted(ends[row_runs]).tolist(),
            )
            row_spans[row] += [
                ("random", start, end)
                for start, end in spans
                if not covered[start:end].all()
            ]
        return [
            sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for spans in row_spans
        ]

    def _random_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges of runs that are far more likely under the random model than the identifier model."""
        symbols = _SYMBOLS.take(data)
        starts, ends = runs(symbols != _START, offsets)
        is_long = ends - starts >= self.min_length
        starts, sizes = starts[is_long], (ends - starts)[is_long]
        run_offsets = sizes_to_offsets(sizes)[:-1]
        current = symbols[concat_ranges(starts, sizes)]
        previous = np.roll(current, 1)
        previous[run_offsets] = _START
        evidence = np.add.reduceat(self.log_ratios[previous, current], run_offsets)
        has_letter = np.logical_or.reduceat(
            current < len(string.ascii_letters), run_offsets
        )
        is_random = has_letter & (
            evidence >= np.maximum(self.min_evidence, self.min_density * sizes)
        )
        return starts[is_random], (starts + sizes)[is_random]


def fit_secret_scanner(samples: DataFrame) -> SecretScanner:
    """Train both first-order Markov models on a DataFrame with `value` and `is_random` columns.

    Transitions are counted in Spark, and the number of distinct transitions is bounded. Nulls and characters outside
    `KEY_CHARACTERS` are skipped. With no samples the models are identical, so only the fixed patterns match.
    """
    bigrams = regexp_extract_all(
        concat(lit(" "), "value"), lit("(?=([ A-Za-z0-9+/_-][A-Za-z0-9+/_-]))")
    )
    transitions = samples.where("is_random IS NOT NULL").select(
        "is_random", explode(bigrams).alias("pair")
    )
    counts = np.zeros((2, _START + 1, _START))
    for is_random, (prev_char, next_char), count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), _SYMBOLS[ord(prev_char)], _SYMBOLS[ord(next_char)]] = (
            count
        )
    return SecretScanner(
        np.log(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        )
    )


def generate_labelled_samples(
    docs: DataFrame, per_label: int = 10_000, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training data: `per_label` random keys and as many identifiers in common naming styles.

    Use this when no labelled data is available. Identifiers are built from `CODE_WORDS` and up to `per_label` words
    from about `sample_size` documents, so that long words in the corpus's languages are not flagged as secrets.
    """
    sampled_docs = docs.where(
        hash_fraction("text") < sample_size / max(docs.count(), 1)
    )
    word_matches = regexp_extract_all(
        "text", lit("(?<![A-Za-z0-9+/])([A-Z]?[a-z]{2,30})(?![A-Za-z0-9+/])")
    )
    distinct_words = sampled_docs.select(explode(word_matches).alias("word")).distinct()
    words = [
        row.word.lower()
        for row in distinct_words.orderBy(xxhash64("word")).limit(per_label).collect()
    ]
    rng, rows = random.Random(seed), []
    for _ in range(per_label):
        rows.append(
            (
                "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48))),
                True,
            )
        )
        rows.append(
            (
                _generate_identifier(
                    rng, rng.choice([words or CODE_WORDS, CODE_WORDS])
                ),
                False,
            )
        )
    return create_local_df(docs.sparkSession, rows, "value string, is_random boolean")


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    """Generate an identifier in a common naming style, or occasionally a placeholder such as xxxxxxxx."""
    if rng.random() < 0.06:
        return rng.choice(KEY_CHARACTERS) * 16
    parts = rng.choices(words, k=rng.randint(2, 4))
    if rng.random() < 0.2:
        parts.insert(
            rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 8)))
        )
    convert_case = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    return rng.choice(["", "", "_", "_", "-", "/"]).join(map(convert_case, parts))


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return character transition probabilities, smoothed by interpolating with character-class estimates."""
    sizes = np.array([len(characters) for characters in CHARACTER_CLASSES])
    offsets = sizes_to_offsets(sizes)
    class_counts = (
        np.add.reduceat(np.add.reduceat(counts, offsets, axis=0), offsets[:-1], axis=1)
        + 1
    )
    class_probs = (
        (class_counts / class_counts.sum(axis=1, keepdims=True) / sizes)
        .repeat([*sizes, 1], axis=0)
        .repeat(sizes, axis=1)
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return CLASS_WEIGHT * class_probs + (1 - CLASS_WEIGHT) * char_probs


def _redact_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    unmasked_parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])
