"""Match the passages of a text to licence templates by sparse TF-IDF cosine similarity."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from stakewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A notice contains one of these keywords. The pattern is valid in both Python and RE2.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]e|rights reserved|permission|redistribut|public domain|creative commons"
    r"|\bcc[ -]?(?:by|0)\b|\b[al]?gpl"
)

# The SPDX value for licence terms that exist but were not recognised.
UNRECOGNISED = "NOASSERTION"

_NUMBER_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_TERM_PATTERN = re.compile(rf"{_NUMBER_PATTERN.pattern}|[al]?gpl|[^\W\d_]+")
_PARAGRAPH_PATTERN = re.compile(r"(?m)(?:^[^\w\n]*\w.*\n?)+")
_SENTENCE_PATTERN = re.compile(r"(?s)\w.*?(?:[.!?](?=\s)|\Z)")
_LINE_AND_CLAUSE_PATTERNS = (re.compile(r"\w.*"), re.compile(r"\w[^\n,;]*"))

# Maximum number of consecutive paragraphs in a candidate header or legal text.
_HEADER_PARAGRAPHS = 5


class Notice(NamedTuple):
    """A matched licence and the span of its passage, in code points with the end exclusive."""

    license: str
    similarity: float
    start: int
    end: int


def count_terms(text: str) -> Counter:
    """Count unigrams and bigrams, ignoring comment markers, case and line breaks."""
    tokens = _TERM_PATTERN.findall(text.lower().replace("licence", "license"))
    words = [token.removesuffix(".0") for token in tokens]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _find_candidate_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each sentence, line and clause that contains a licence keyword.

    Also yields each run of consecutive paragraphs whose first paragraph contains one.
    """
    paragraphs = [match.span() for match in _PARAGRAPH_PATTERN.finditer(text)]
    keyword_pattern = re.compile(LICENSE_KEYWORD_PATTERN)
    for i, (start, end) in enumerate(paragraphs):
        if keyword_pattern.search(text, start, end):
            yield from (
                (start, stop) for _, stop in paragraphs[i : i + _HEADER_PARAGRAPHS]
            )
            for sentence in _SENTENCE_PATTERN.finditer(text, start, end):
                parts = (
                    part
                    for pattern in _LINE_AND_CLAUSE_PATTERNS
                    for part in pattern.finditer(text, *sentence.span())
                )
                if keyword_pattern.search(sentence[0]):
                    yield from (
                        match.span()
                        for match in (sentence, *parts)
                        if keyword_pattern.search(match[0])
                    )


class TemplateIndex:
    """An inverted index over templates of (license, text, strength).

    Terms are weighted by inverse document frequency across licences. Out-of-vocabulary terms get
    the maximum weight, so "Released under the Acme License" matches no template. Versions of a
    licence differ in only one term, so a passage must also contain the numbers of its closest
    template. A passage that matches except for the numbers is still reported as a notice, with an
    ``UNRECOGNISED`` licence.
    """

    def __init__(self, templates: Sequence[tuple[str, str, int]]):
        self._labels = [(strength, license) for license, _, strength in templates]
        term_counts = [count_terms(text) for _, text, _ in templates]
        self._numbers = [
            set(filter(_NUMBER_PATTERN.fullmatch, terms)) for terms in term_counts
        ]
        term_license_pairs = {
            (term, name)
            for terms, (_, name) in zip(term_counts, self._labels)
            for term in terms
        }
        self._licenses_using = Counter(term for term, _ in term_license_pairs)
        self._licenses = len({name for _, name in term_license_pairs})
        self._postings = defaultdict(list)
        for template_id, terms in enumerate(term_counts):
            for term, weight in self.unit_vector(terms).items():
                self._postings[term].append((template_id, weight))
        unnumbered = [
            (name, _NUMBER_PATTERN.sub(" ", text), strength)
            for name, text, strength in templates
        ]
        self._unnumbered = TemplateIndex(unnumbered) if any(self._numbers) else self

    def unit_vector(self, terms: Counter) -> dict[str, float]:
        def idf(term: str) -> float:
            return math.log(1 + self._licenses / max(self._licenses_using[term], 1))

        weights = {
            term: (1 + math.log(count)) * idf(term) for term, count in terms.items()
        }
        norm = math.hypot(*weights.values()) or 1.0
        return {term: weight / norm for term, weight in weights.items()}

    def cosines(self, terms: Counter) -> dict[int, float]:
        """Return the cosine similarity to each template that shares a term, keyed by its index."""
        scores = defaultdict(float)
        for term, weight in self.unit_vector(terms).items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        return scores

    def _closest(self, passage: str) -> tuple[float, int, str]:
        """Return the similarity, strength and licence of the template closest to a passage."""
        terms = count_terms(passage)
        scores = self.cosines(terms)
        if not scores:
            return 0.0, 0, UNRECOGNISED
        version_mismatches = {i for i in scores if not self._numbers[i] <= terms.keys()}
        best_id = min(scores, key=lambda i: (-scores[i], i in version_mismatches, i))
        strength, license = self._labels[best_id]
        return (
            scores[best_id],
            strength,
            UNRECOGNISED if best_id in version_mismatches else license,
        )

    def notices(
        self, text: str, is_license_file: bool, min_similarity: float
    ) -> list[Notice]:
        """Return non-overlapping matches, selected greedily by rank.

        Recognised licences rank first, then the strongest, the most similar and the earliest match.
        """
        passages = set(_find_candidate_passages(text)) | (
            {(0, len(text))} if is_license_file else set()
        )
        matches = []
        for start, end in passages:
            similarity, strength, license = self._closest(text[start:end])
            if similarity < min_similarity:
                # Retry without numbers: a different version number can outweigh matching words.
                similarity, strength, _ = self._unnumbered._closest(
                    _NUMBER_PATTERN.sub(" ", text[start:end])
                )
                license = UNRECOGNISED
            if similarity and similarity >= min_similarity:
                rank = (license == UNRECOGNISED, -strength)
                matches.append((rank, -round(similarity, 6), start, end, license))
        covered, selected = bytearray(len(text)), []
        for _, neg_similarity, start, end, license in sorted(matches):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                selected.append(Notice(license, -neg_similarity, start, end))
        return selected
