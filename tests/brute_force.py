"""Naive row-at-a-time reference implementations used to verify the Spark operators."""

import json
import math
import string
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone
from statistics import fmean

import numpy as np

from platewise.functions.labels import LABELS

# Exclude the four control characters that Python treats as whitespace but Unicode does not.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")


def is_word_char(text: str, index: int) -> bool:
    return 0 <= index < len(text) and unicodedata.category(text[index])[0] in "LMN"


def tokenize(text: str | None) -> list[str]:
    text, tokens, start = (text or "").lower(), [], 0
    while start < len(text):
        end = start + 1
        while is_word_char(text, start) and end < len(text):
            if not (
                is_word_char(text, end)
                or (text[end] in "-'/." and is_word_char(text, end + 1))
            ):
                break
            end += 1
        token, start = text[start:end], end
        clitic = next(
            (
                suffix
                for suffix in CLITICS
                if token.endswith(suffix) and token != suffix
            ),
            None,
        )
        if clitic:
            tokens += [token.removesuffix(clitic), clitic]
        elif token not in WHITE_SPACE:
            tokens.append(token)
    return tokens


def terms(text: str | None, stop_words: set[str], lemmas: dict[str, str]) -> Counter:
    words = [
        lemmas.get(token, token)
        for token in tokenize(text)
        if token.isalpha() and token not in stop_words
    ]
    words = [word for word in words if len(word) > 1]
    return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def fit_idf(documents: list[Counter], max_terms: int = 500) -> dict[str, float]:
    term_counts, doc_freqs = Counter(), Counter()
    for document in documents:
        term_counts.update(document)
        doc_freqs.update(document.keys())
    vocabulary = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
        :max_terms
    ]
    return {
        term: math.log((1 + len(documents)) / (1 + doc_freqs[term])) + 1
        for term in sorted(vocabulary)
    }


def tfidf(documents: list[Counter], idf: dict[str, float]) -> np.ndarray:
    matrix = np.array(
        [
            [document[term] * weight for term, weight in idf.items()]
            for document in documents
        ]
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def valence_words(
    text: str | None, lexicon: dict[str, float], roles: dict[str, str]
) -> list[tuple]:
    pieces = "".join(" " if c in WHITE_SPACE else c for c in text or "").split(" ")
    tokens = [
        p if len(p.strip(string.punctuation)) < 2 else p.strip(string.punctuation)
        for p in pieces
        if len(p) > 1
    ]
    words = [token.lower() for token in tokens]
    is_mixed_case = not all(token.isupper() for token in tokens)
    caps_boosts = [0.733 * (token.isupper() and is_mixed_case) for token in tokens]
    contrast_index = next(
        (i for i, word in enumerate(words) if roles.get(word) == "contrast"), None
    )
    role_boosts = {"booster": 0.293, "dampener": -0.293}

    scored_words = []
    for i, word in enumerate(words):
        if word not in lexicon or roles.get(word) in role_boosts:
            continue
        valence = lexicon[word] + math.copysign(caps_boosts[i], lexicon[word])
        for prev_index, scale in ((i - 1, 1), (i - 2, 0.95), (i - 3, 0.9)):
            if prev_index < 0 or words[prev_index] in lexicon:
                continue
            role = roles.get(words[prev_index])
            if role in role_boosts:
                valence += (
                    (-1 if valence < 0 else 1)
                    * (role_boosts[role] + caps_boosts[prev_index])
                    * scale
                )
            if role == "negator" or "n't" in words[prev_index]:
                valence *= -0.74
        if contrast_index not in (None, i):
            valence *= 0.5 if i < contrast_index else 1.5
        scored_words.append((i + 1, word, valence))
    return scored_words


def valence_score(
    text: str | None, lexicon: dict[str, float], roles: dict[str, str]
) -> float:
    total = round(
        sum(valence for _, _, valence in valence_words(text, lexicon, roles)), 9
    )
    if total == 0:
        return 0.0
    questions = text.count("?")
    emphasis = 0.292 * min(text.count("!"), 4) + (
        0.96 if questions > 3 else 0.18 * questions * (questions > 1)
    )
    total += math.copysign(emphasis, total)
    return round(total / math.sqrt(total * total + 15), 4)


def extract_polarity_phrases(
    text: str | None, sense_rows: list[tuple], roles: dict[str, str]
) -> list[tuple]:
    senses = defaultdict(list)
    for word, _, *values in sense_rows:
        senses[word].append(values)
    lexicon = {
        word: [fmean(column) for column in zip(*rows)] for word, rows in senses.items()
    }

    tokens, runs = tokenize(text), []
    for i, token in enumerate(tokens):
        if (
            token in lexicon
            and runs
            and runs[-1][-1] == i - 1
            and lexicon[tokens[i - 1]][3] > 0
        ):
            runs[-1].append(i)
        elif token in lexicon:
            runs.append([i])

    phrases = []
    for run, next_run in zip(runs, [*runs[1:], [len(tokens)]]):
        prev_token = next(
            (tokens[i] for i in reversed(range(run[0])) if len(tokens[i]) > 1), None
        )
        negated = roles.get(prev_token) == "negator"
        intensity = lexicon[tokens[run[-2]]][2] if len(run) > 1 else 1
        intensity = 1 / intensity if negated and len(run) == 2 else intensity
        polarity, subjectivity = np.clip(
            np.array(lexicon[tokens[run[-1]]][:2]) * intensity, -1, 1
        )
        polarity = np.clip(
            polarity * 1.25 ** tokens[run[-1] : next_run[0]].count("!"), -1, 1
        )
        phrase = " ".join(tokens[i] for i in run)
        phrases.append(
            (
                run[0] + 1,
                phrase,
                negated,
                polarity * (-0.5 if negated else 1),
                subjectivity,
            )
        )
    return phrases


def contains_term(text: str | None, term: str, whole_word: bool = False) -> bool:
    text = (text or "").lower()
    if not whole_word or term not in text:
        return term in text
    starts = [i for i in range(len(text)) if text.startswith(term, i)]
    return any(
        not is_word_char(text, i - 1) and not is_word_char(text, i + len(term))
        for i in starts
    )


def normalize_keywords(keyword_rows: list[tuple]) -> dict[str, set[str]]:
    return {
        food: {(term or "").strip(WHITE_SPACE) for term in keywords} - {""}
        for food, _, keywords in keyword_rows
    }


def parse_feed_payload(payload: str | None) -> tuple:
    """Parse and validate a JSON payload, returning (status, restaurant, rating, review, posted_at)."""
    null_fields = (None,) * 4
    try:
        record = json.loads(payload or "")
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", *null_fields
    restaurant, rating, review, raw_posted_at = map(
        record.get, ("restaurant", "rating", "review", "posted_at")
    )
    if not (restaurant or "").strip(WHITE_SPACE):
        return "bad_restaurant", *null_fields
    if rating is not None and str(rating) not in set("12345"):
        return "bad_rating", *null_fields
    try:
        posted_at = (
            None
            if raw_posted_at is None
            else datetime.strptime(raw_posted_at, "%Y-%m-%dT%H:%M:%SZ")
        )
    except ValueError:
        return "bad_time", *null_fields
    return (
        "ok",
        restaurant,
        rating and int(rating),
        review,
        posted_at and posted_at.replace(tzinfo=timezone.utc),
    )


def get_valid_feed_records(feed_rows: list[tuple]) -> list[tuple[datetime, tuple]]:
    """Return (received_at, review row) for each distinct valid feed row, using the line ID as the review ID."""
    parsed = [
        (line_id, received_at, parse_feed_payload(payload))
        for line_id, received_at, payload in set(feed_rows)
    ]
    return [
        (received_at, (line_id, *record[1:]))
        for line_id, received_at, record in parsed
        if record[0] == "ok"
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


class ReferenceClassifier:
    """L2-regularized multinomial logistic regression, fitted to convergence with Newton-CG."""

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        c: float = 1.0,
        row_weights: np.ndarray | None = None,
    ):
        design = np.column_stack([x, np.ones(len(x))])
        one_hot = np.eye(len(LABELS))[y]
        cost = c * (np.ones(len(x)) if row_weights is None else row_weights)[:, None]
        l2_mask = np.append(np.ones(x.shape[1]), 0)[:, None]
        self.weights = np.zeros((design.shape[1], len(LABELS)))
        for _ in range(50):
            p = self.probabilities(x)
            residual = -(design.T @ (cost * (p - one_hot)) + l2_mask * self.weights)
            if np.abs(residual).max() < 1e-6:
                return
            direction = residual
            tolerance = 1e-4 * (residual**2).sum()
            while (squared_norm := (residual**2).sum()) > tolerance:
                dlogits = design @ direction
                hess_vec = (
                    design.T
                    @ (cost * p * (dlogits - (p * dlogits).sum(1, keepdims=True)))
                    + l2_mask * direction
                )
                step = squared_norm / (direction * hess_vec).sum()
                self.weights = self.weights + step * direction
                residual = residual - step * hess_vec
                direction = residual + (residual**2).sum() / squared_norm * direction
        raise AssertionError("the exact fit did not converge")

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(x @ self.weights[:-1] + self.weights[-1])
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.probabilities(x).argmax(axis=1)
