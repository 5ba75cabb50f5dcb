"""Reference term selection in pure Python with exact fractions, for checks SQL cannot express."""

import json
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property

from tests.corpora import read_rows

SYMBOLS = "()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"


def tokens(text):
    lowered = (text or "").lower()
    cleaned = (" " if char.isdecimal() or char in SYMBOLS else char for char in lowered)
    return "".join(cleaned).split()


def chi2(a, f_t, n_c, n):
    return Fraction(n * (a * n - f_t * n_c) ** 2, f_t * (n - f_t) * n_c * (n - n_c))


def classify(line):
    """Parse a raw review line into ``(status, category, text)``."""
    if not line.strip(" \t"):
        return "blank", None, None
    try:
        record = json.loads(line)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    string_fields = {
        name: value for name, value in record.items() if isinstance(value, str)
    }
    if not string_fields.get("category"):
        return "unlabelled", None, None
    return "accepted", string_fields["category"], string_fields.get("reviewText", "")


class Corpus:
    """An in-memory labelled corpus with document counts and chi-squared scores."""

    def __init__(self, labelled_texts, stopwords=frozenset()):
        self.documents = [
            (
                category,
                {token for token in tokens(text) if len(token) > 1} - set(stopwords),
            )
            for category, text in labelled_texts
            if category
        ]
        self.n = len(self.documents)
        self.n_c = Counter(category for category, _ in self.documents)
        self.a = Counter(
            (category, term) for category, terms in self.documents for term in terms
        )
        self.holders = defaultdict(set)
        for doc_index, (_, terms) in enumerate(self.documents):
            for term in terms:
                self.holders[term].add(doc_index)

    @classmethod
    def of_reviews(cls, data_dir):
        reviews = [
            (row["category"], row["review_text"])
            for row in read_rows(data_dir, "reviews")
        ]
        stopword_rows = read_rows(data_dir, "stopword_lines")
        return cls(reviews, {row["line"].strip().lower() for row in stopword_rows})

    @cached_property
    def scores(self):
        return {
            (category, term): chi2(
                a, len(self.holders[term]), self.n_c[category], self.n
            )
            for (category, term), a in self.a.items()
            if len(self.holders[term]) < self.n and self.n_c[category] < self.n
        }

    @cached_property
    def ranking(self):
        """The terms of each category, sorted by descending score."""
        ranking = defaultdict(list)
        for category, term in sorted(
            self.scores, key=lambda pair: (-self.scores[pair], pair)
        ):
            ranking[category].append(term)
        return dict(ranking)

    def dictionary(self, k=75):
        return sorted({term for terms in self.ranking.values() for term in terms[:k]})

    def count_table(self):
        rows = [("t", term, category, a) for (category, term), a in self.a.items()]
        rows += [("c", "", category, n_c) for category, n_c in self.n_c.items()]
        return rows + [("n", "", "", self.n)] * (self.n > 0)

    def report(self, k=75):
        lines = [
            [
                name,
                *(f"{term}:{float(self.scores[name, term]):.4f}" for term in terms[:k]),
            ]
            for name, terms in sorted(self.ranking.items())
        ]
        return "".join(" ".join(words) + "\n" for words in [*lines, self.dictionary(k)])
