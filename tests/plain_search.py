"""Pure-Python reference implementations of text analysis and ranking, used to verify search results."""

import unicodedata
from collections import Counter
from math import log

import regex

from titlebridge.functions.text import ASCII_FOLDINGS, STOP_WORDS


def title_idf(df: int, documents: int) -> float:
    return log(documents / (df + 1)) + 1


def combined_idf(df: int, documents: int) -> float:
    return log(1 + (documents - df + 0.5) / (df + 0.5))


def fold_token(token: str) -> str:
    def fold_char(char: str) -> str:
        base = unicodedata.normalize("NFD", char)[0]
        return (
            base
            if base.isascii() and base.isalpha()
            else ASCII_FOLDINGS.get(char, char)
        )

    return "".join(map(fold_char, token))


def title_terms(text: str | None) -> list[str]:
    tokens = map(
        str.lower, regex.findall(r"[\p{L}\p{N}_]+(?:\.[\p{L}\p{N}_]+)*", text or "")
    )
    return [
        fold_token(token)
        for token in tokens
        if len(token) > 1 and token not in STOP_WORDS
    ]


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, or just their length difference if it exceeds 3."""
    if abs(len(source) - len(target)) > 3:
        return abs(len(source) - len(target))
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


class ReferenceIndex:
    """In-memory BM25 index over a mapping of document keys to term lists."""

    def __init__(self, documents: dict, idf=title_idf):
        self.documents, self._idf = documents, idf
        self.df = Counter(term for terms in documents.values() for term in set(terms))
        self._mean_terms = sum(map(len, documents.values())) / max(len(documents), 1)

    def _share(self, term: str, doc_terms: list[str]) -> float:
        tf = doc_terms.count(term)
        length_norm = 1.2 * (0.25 + 0.75 * len(doc_terms) / self._mean_terms)
        return (
            self._idf(self.df[term], len(self.documents))
            * tf
            * 2.2
            / (tf + length_norm)
        )

    def best(
        self, query_terms, all_terms: bool = False, combine=sum, k: int = 10
    ) -> list[tuple]:
        """Return (rank, key, score) for the top ``k`` documents matching any query term, or all if ``all_terms``."""
        query_terms = set(query_terms)
        candidates = (
            (key, doc_terms, query_terms.intersection(doc_terms))
            for key, doc_terms in self.documents.items()
        )
        scores = {
            key: combine(self._share(term, doc_terms) for term in matched_terms)
            for key, doc_terms, matched_terms in candidates
            if matched_terms and (matched_terms == query_terms or not all_terms)
        }
        ranked_keys = sorted(scores, key=lambda key: (-round(scores[key], 6), key))
        return [(rank, key, scores[key]) for rank, key in enumerate(ranked_keys[:k], 1)]
